"""Tests for secret scanning. All credentials in this file are fake."""

import re
from hashlib import sha256

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.secret_rules import RULES
from flagfall.llm.trigram_index import build_index, search_index
from flagfall.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.llm.corpus import make_documents_df

EXAMPLES = {
    "assign": "API_Key' : 'made-up'",
    "access": "AKIA" + "MADEUP42" * 2,
    "hex": "0123abcd" * 3,
    "aws-session": "ASIA" + "MADEUP42" * 2,
    "aws-secret": "aws_secret_access_key = " + "MadeUp42" * 5,
    "azure-storage": "AccountKey=" + "z" * 86 + "==",
    "google-api": "AIza" + "z" * 35,
    "github": "ghp_" + "z" * 36,
    "gitlab": "glpat-" + "z" * 20,
    "slack": "xoxb-" + "z" * 20,
    "stripe": "sk_live_" + "z" * 24,
    "sendgrid": "SG." + "z" * 22 + "." + "z" * 43,
    "npm": "npm_" + "z" * 36,
    "pypi": "pypi-" + "z" * 50,
    "hugging-face": "hf_" + "z" * 34,
    "jwt": "eyJzzzzzzzz.eyJzzzzzzzz." + "z" * 16,
    "bearer": "Bearer " + "z" * 24,
    "url-password": "db://user:made-up@example.com",
    "private-key": "-----BEGIN RSA PRIVATE KEY-----\nzzzz\n-----END RSA PRIVATE KEY-----",
}
DOCUMENTS_WITH_SECRETS = [
    *(
        (doc_id, f"é😀 {text} and {text}")
        for doc_id, text in enumerate(EXAMPLES.values(), 60)
    ),
    (8, "token=token = swallowed, secret: short, AKIASHORT, " + "a" * 23),
    (8, f"token={EXAMPLES['access']} passwd={EXAMPLES['hex']}"),
    (None, "İK " + "PASSWORD=made-up😀 " * 3000),
]
BASE = (
    (
        "assign",
        "(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
REFERENCE_RULES = [
    (rule.kind, f"(?a){rule.pattern}", 1, rule.min_length) for rule in RULES
]


def find_secret_spans(text, rules, whole=()):
    return sorted(
        (match.start(0 if kind in whole else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )


def expected_row(doc_id, text):
    def format_spans(spans):
        return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)

    base_spans = find_secret_spans(text, BASE, whole=["assign"])
    counts = (sum(span[3] == kind for span in base_spans) for kind, *_ in BASE)
    digest = sha256(format_spans(base_spans).encode()).hexdigest()
    return (
        doc_id,
        *counts,
        digest,
        format_spans(find_secret_spans(text, REFERENCE_RULES, whole=["assign"])),
    )


def satisfies_term(term, text):
    if isinstance(term, str):
        return term in text.lower()
    return (all if term.needs_all else any)(
        satisfies_term(subterm, text) for subterm in term.terms
    )


@pytest.mark.parametrize(
    "pattern",
    [rule.pattern for rule in RULES]
    + ["ab(cd)?ef", "(abc|x)+yz", "a[bc]{2,}d*e", "[^abc]de(fgh)*"],
)
@settings(
    max_examples=15,
    deadline=None,
    suppress_health_check=list(HealthCheck),
    database=None,
)
@given(data=st.data())
def test_trigram_query_has_no_false_negatives(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII)))
    assert satisfies_term(build_trigram_query(pattern), text)


def test_only_rule_without_literals_requires_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_index_returns_only_documents_with_all_required_trigrams(spark):
    query = build_trigram_query("token|key")
    docs = make_documents_df(
        spark, [(0, "TOKEN"), (1, "tok"), (2, "ken oke tok"), (64, "key"), (130, "no")]
    )
    candidates_df = search_index(build_index(docs, query.trigrams()), [query])
    assert dict(candidates_df.collect()) == {0: [0b101], 1: [1]}
