"""Regex rules for detecting credentials, based on the formats their issuers publish."""

from typing import NamedTuple


class SecretRule(NamedTuple):
    """A detection rule whose `pattern` is valid in both Java and Python regex syntax.

    Group 1 captures the secret and must end the match. Secrets shorter than `min_length` are
    ignored. If `reports_match` is set, scans report the span of the full match, but only the secret
    is ever masked.
    """

    kind: str
    pattern: str
    min_length: int = 1
    reports_match: bool = False


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""

BASE_RULES = (
    SecretRule(
        "assign",
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        min_length=6,
        reports_match=True,
    ),
    SecretRule("access", r"(AKIA[A-Z0-9]+)", 20),
    SecretRule("hex", r"([0-9a-f]{24,})"),
)

RULES = (
    *BASE_RULES,
    SecretRule("aws-session", r"\b(ASIA[A-Z0-9]{16})\b"),
    SecretRule(
        "aws-secret",
        rf"(?i:secret_access_key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/]{{40}})",
    ),
    SecretRule("azure-storage", r"AccountKey=([A-Za-z0-9+/]{86}==)"),
    SecretRule("google-api", r"\b(AIza[A-Za-z0-9_-]{35})"),
    SecretRule(
        "github", r"\b(gh[pousr]_[A-Za-z0-9]{36,}|github_pat_[A-Za-z0-9_]{50,})"
    ),
    SecretRule("gitlab", r"\b(glpat-[A-Za-z0-9_-]{20,})"),
    SecretRule("slack", r"\b(xox[abprs]-[A-Za-z0-9-]{20,})"),
    SecretRule("stripe", r"\b([sr]k_live_[A-Za-z0-9]{20,})"),
    SecretRule("sendgrid", r"\b(SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43})"),
    SecretRule("npm", r"\b(npm_[A-Za-z0-9]{36})"),
    SecretRule("pypi", r"\b(pypi-[A-Za-z0-9_-]{50,})"),
    SecretRule("hugging-face", r"\b(hf_[A-Za-z]{34})\b"),
    SecretRule("jwt", r"(?<![\w-])(eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{16,})"),
    SecretRule("bearer", r"\bBearer ([A-Za-z0-9._~+/-]{24,}=*)"),
    SecretRule("url-password", r"://[^\s:/@]{1,64}:([^\s/@\[]{3,128})(?=@)"),
    SecretRule(
        "private-key",
        r"(?s)(-----BEGIN [A-Z ]{0,20}PRIVATE KEY.{16,16384}?-----END [A-Z ]{1,32}-----)",
    ),
)
