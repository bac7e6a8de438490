import re
from collections import Counter

import pytest

from flagfall.llm import quality, queries
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    make_documents_df,
    generate_prose,
)

# Synthetic low-quality texts, each keyed by a rule that it must fail.
WORDS = generate_prose(1, 120).split()
FAILING_TEXT_BY_RULE = {
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS[:40] * 2 + WORDS[60:]),
    "too_many_words": generate_prose(2, 100_001),
    "short_words": " ".join(word[:2] for word in WORDS),
    "long_words": " ".join(word * 3 for word in WORDS),
    "many_symbols": "### ".join(WORDS),
    "few_letter_words": " - ".join(WORDS),
    "bullet_lines": "• " + "\n• ".join(WORDS),
    "ellipsis_lines": "...\n".join(WORDS),
    "duplicate_lines": " ".join(WORDS) + "\nShare" * 3,
    "unfinished_lines": ",\n".join(WORDS),
    "duplicate_line_words": "\n".join([" ".join(WORDS)] * 2),
    "dominant_word": " buy ".join(WORDS),
    "shouting": " ".join(WORDS).upper(),
    "many_digits": "20240101 ".join(WORDS),
    "garbled": "� ".join(WORDS),
    "abusive": " ".join([*WORDS, "Idiot!", "morons,"]),
}


def expected_base_row(doc_id, text):
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


@pytest.fixture(scope="module")
def ledger(spark):
    documents = enumerate(
        [
            *FAILING_TEXT_BY_RULE.values(),
            generate_prose(1, 120),
            " ".join(WORDS[:50]) + ".",
        ]
    )
    return quality.build_quality_ledger(make_documents_df(spark, documents)).orderBy(
        "doc_id"
    )


def test_metrics_match_reference_implementation(spark, corpus):
    result = queries.quality_verdicts(spark, corpus.folder)
    expected = Counter(expected_base_row(*document) for document in corpus.documents)
    assert count_rows(result, *result.columns[:7]) == expected
    assert result.filter("base_failed AND kept").isEmpty()


def test_repetition_metrics_do_not_cross_document_boundaries(spark):
    texts = ["a b c a", "b c a b", "c a a a a", "a", "a a", "x\n \n \nx\r\nx", "x"] * 3
    result = quality.build_quality_ledger(
        make_documents_df(spark, enumerate(texts)).orderBy("doc_id").coalesce(1)
    )
    actual = [(row.n_dup_lines, row.n_repeat_words) for row in sorted(result.collect())]
    assert actual == [expected_base_row(0, text)[4:6] for text in texts]


def test_each_rule_rejects_its_failing_text_and_clean_prose_passes(ledger):
    *failing_rows, clean_row, min_length_row = quality.apply_policy(
        ledger, quality.STRICT_POLICY
    ).collect()
    for rule, row in zip(quality.RULES, failing_rows, strict=True):
        assert rule in row.failed_rules and not row.kept
    assert clean_row.kept and min_length_row.kept and clean_row.failure_bits == 0


def test_ablation_matches_policy_with_rule_removed(ledger):
    rows = ledger.collect()
    policies = {policy.version: policy for policy in quality.POLICIES}
    ablations = quality.compute_rule_ablations(ledger).collect()
    assert len(ablations) == sum(len(policy.rules) for policy in quality.POLICIES)
    for ablation in ablations:
        policy = policies[ablation.policy_version]
        ablated_policy = quality.Policy(0, policy.rules - {ablation.rule})
        retained = [row for row in rows if not row.failure_bits & policy.mask]
        regained = [
            row
            for row in rows
            if not row.failure_bits & ablated_policy.mask and row not in retained
        ]
        assert (ablation.documents_kept, ablation.documents_regained) == (
            len(retained),
            len(regained),
        )
        assert ablation.words_regained == sum(row.n_words for row in regained)


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    docs = make_documents_df(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.filter_by_quality(docs)
    expected_df = quality.apply_policy(quality.build_quality_ledger(docs)).filter(
        "kept"
    )
    assert (
        filtered_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert filtered_df.columns == docs.columns and count_rows(
        filtered_df, "doc_id"
    ) == count_rows(expected_df, "doc_id")


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="no rules named"):
        quality.Policy(9, frozenset({"spelling"}))
