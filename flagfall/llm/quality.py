"""Document quality rules, with results stored in a ledger of failure bitmasks.

Text metrics and rules are evaluated once. Applying another policy or measuring a rule's impact
then needs only bitwise operations on the stored ledger, without rescanning the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import bind_once
from flagfall.llm.corpus import sanitize_text
from flagfall.llm.text_measures import MEASURES, measure_texts
from flagfall.llm.workers import apply_arrow_udf

# Failure predicate for each rule, with thresholds adapted from Gopher, C4 and FineWeb. A rule's
# position is its bit index in stored ledgers, so to change a rule, append it under a new name.
RULES = {
    "too_few_words": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "too_many_words": lambda m: m.n_words > 100_000,
    "short_words": lambda m: m.word_chars < 3 * m.n_words,
    "long_words": lambda m: m.word_chars > 10 * m.n_words,
    "many_symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "few_letter_words": lambda m: 100 * m.n_letter_words < 80 * m.n_words,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "ellipsis_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "duplicate_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "unfinished_lines": lambda m: 100 * m.n_finished_lines < 12 * m.n_lines,
    "duplicate_line_words": lambda m: 100 * m.dup_line_words > 30 * m.n_words,
    "dominant_word": lambda m: 100 * m.n_top_word > 30 * m.n_words,
    "shouting": lambda m: 100 * m.n_upper_words > 60 * m.n_words,
    "many_digits": lambda m: 100 * m.n_digits > 30 * m.word_chars,
    "garbled": lambda m: 100 * m.n_garbled_words > 5 * m.n_words,
    "abusive": lambda m: (m.n_insults >= 2) & (200 * m.n_insults > m.n_words),
}


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must pass."""

    version: int
    rules: frozenset[str]

    def __post_init__(self) -> None:
        if unknown_rules := self.rules - RULES.keys():
            raise ValueError(f"there are no rules named {sorted(unknown_rules)}")

    @property
    def mask(self) -> int:
        """Bitmask of the rules in this policy."""
        return sum(1 << bit for bit, name in enumerate(RULES) if name in self.rules)

    def keeps(self, failure_bits: Column) -> Column:
        """Return a predicate that is true when none of this policy's rules failed."""
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, frozenset({"too_few_words", "repeated_phrases"}))
STRICT_POLICY = Policy(2, frozenset(RULES))
# Excludes rules with false positives on valid prose: books, repeated headings, single paragraphs.
CURRENT_POLICY = Policy(
    3, STRICT_POLICY.rules - {"too_many_words", "duplicate_lines", "unfinished_lines"}
)
POLICIES = (BASE_POLICY, STRICT_POLICY, CURRENT_POLICY)


def build_quality_ledger(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, all `MEASURES` and `failure_bits` per input row, to be persisted for reuse.

    Null or empty text has no words, so it fails `too_few_words`. Long text is never truncated. Null
    and duplicate `doc_id` values are passed through. Other columns are ignored, and empty input
    returns no rows.
    """
    measures_df = docs.select("doc_id", _compute_measures(docs).alias("measures"))
    failure_bits = _failure_bits(F.col("measures")).alias("failure_bits")
    return measures_df.select("doc_id", "measures.*", failure_bits)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add `kept`, `policy_version` and the names of the policy's `failed_rules` to the ledger."""
    rule_names = F.array(*map(F.lit, RULES))
    masked_bits = F.col("failure_bits").bitwiseAND(policy.mask)
    return ledger.withColumns(
        {
            "kept": policy.keeps(F.col("failure_bits")),
            "policy_version": F.lit(policy.version),
            "failed_rules": F.filter(
                rule_names, lambda _, bit: F.getbit(masked_bits, bit) == 1
            ),
        }
    )


def filter_by_quality(docs: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass the policy, with all columns. Rows are evaluated independently."""
    return docs.filter(policy.keeps(bind_once(_compute_measures(docs), _failure_bits)))


def compute_rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count the documents that fail the rule and that fail only it.

    `documents_regained` and `words_regained` count what removing that rule would recover.
    """
    policy_rules = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(name).alias("rule"),
            F.lit(policy.mask).cast("bigint").alias("mask"),
            F.lit(1 << bit).cast("bigint").alias("bit"),
        )
        for policy in policies
        for bit, name in enumerate(RULES)
        if name in policy.rules
    ]
    return (
        ledger.groupBy("failure_bits")
        .agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(if(failure_bits & mask = 0, documents, 0)) AS documents_kept"),
            F.expr(
                "sum(if(failure_bits & bit <> 0, documents, 0)) AS documents_failed"
            ),
            F.expr(
                "sum(if(failure_bits & mask = bit, documents, 0)) AS documents_regained"
            ),
            F.expr("sum(if(failure_bits & mask = bit, words, 0)) AS words_regained"),
        )
    )


def _compute_measures(docs: DataFrame) -> Column:
    schema = ", ".join(f"{name} bigint" for name in MEASURES)
    return apply_arrow_udf(docs.sparkSession, measure_texts, schema, sanitize_text())


def _failure_bits(measures: Column) -> Column:
    failures = (predicate(measures).cast("bigint") for predicate in RULES.values())
    return sum(F.shiftleft(failed, bit) for bit, failed in enumerate(failures))
