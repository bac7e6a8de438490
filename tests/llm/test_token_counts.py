import random
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from flagfall.llm.byte_bpe import DEFAULT_VOCABULARY
from flagfall.llm.token_counts import count_tokens
from flagfall.llm.workers import vocabulary_path
from flagfall.session import create_local_df
from flagfall.sources.scratch import materialize
from tests.llm.corpus import FRAGMENTS, count_rows, make_documents_df, generate_prose

EDITS_SCHEMA = {
    "doc_id": "bigint",
    "edits": "array<struct<start:int, end:int, replacement:string>>",
}


@pytest.fixture(scope="module")
def count():
    tokenizer = Tokenizer.from_file(vocabulary_path(DEFAULT_VOCABULARY))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def count_tokens_with_edits(spark, trees_df, edits):
    edits_df = create_local_df(
        spark,
        [{"doc_id": i, "edits": doc_edits} for i, doc_edits in edits.items()],
        EDITS_SCHEMA,
    )
    return count_tokens(
        trees_df.join(edits_df, "doc_id", "left"), F.col("edits"), F.col("tree")
    )


def test_counts_match_reference_tokenizer(spark, corpus, count):
    result = count_tokens(make_documents_df(spark, corpus.documents))
    expected = Counter(
        (i, count(text), len(text or ""), 0) for i, text in corpus.documents
    )
    assert (
        count_rows(result, "doc_id", "n_tokens", "n_chars", "reencoded_chars")
        == expected
    )


def test_stored_trees_stay_consistent_across_incremental_edits(spark, count):
    rng = random.Random(5)

    def random_text(max_fragments):
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    texts = {doc_id: random_text(rng.choice([2, 400])) for doc_id in range(300)}
    trees_df = count_tokens(make_documents_df(spark, texts.items()))
    for _ in range(5):
        edits = {}
        for doc_id, text in texts.items():
            starts = sorted(
                {rng.randint(0, len(text)) for _ in range(rng.randint(0, 12))}
            )
            edits[doc_id] = [
                (
                    start,
                    min(start + rng.choice([0, 1, 3, 300]), max_end),
                    random_text(size),
                )
                for start, max_end in zip(
                    starts, [*starts[1:], len(text)], strict=False
                )
                for size in rng.choices([2, 600], [30, 1])
            ]
            for start, end, replacement in reversed(edits[doc_id]):
                texts[doc_id] = (
                    texts[doc_id][:start] + replacement + texts[doc_id][end:]
                )
        trees_df = materialize(count_tokens_with_edits(spark, trees_df, edits), "trees")
        for row in trees_df.collect():
            assert (row.text, row.n_tokens) == (
                texts[row.doc_id],
                count(texts[row.doc_id]),
            )
            for sums in row.tree:
                internal_nodes = range(1, len(sums) // 2)
                assert all(
                    sums[node] == sums[2 * node] + sums[2 * node + 1]
                    for node in internal_nodes
                )


def test_small_edit_to_long_text_reencodes_few_characters(spark, count):
    text = generate_prose(1, 50_000)
    trees_df = count_tokens(make_documents_df(spark, [(1, text)]))
    (row,) = count_tokens_with_edits(
        spark, trees_df, {1: [(9000, 9003, "x")]}
    ).collect()
    assert (row.n_tokens_before, row.n_tokens) == (count(text), count(row.text))
    assert 0 < row.reencoded_chars < 400


def test_handles_overlapping_out_of_range_and_null_edits(spark, count):
    cases = {
        "abXYf": [(3, 5, "Y"), (2, 4, "X")],
        "a21bcdef": [(1, None, "2"), (1, 0, "1")],
        "<abcdef>": [(-9, -3, "<"), (50, 60, ">")],
        "": [(0, 99, None), (0, 99, None)],
        "abcdef": [None, (None, 3, "ignored")],
    }
    trees_df = count_tokens(
        make_documents_df(
            spark, [(doc_id, "abcdef") for doc_id in range(len(cases) + 1)]
        )
    )
    rows = (
        count_tokens_with_edits(spark, trees_df, dict(enumerate(cases.values())))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.n_tokens) for row in rows] == [
        (t, count(t)) for t in [*cases, "abcdef"]
    ]


def test_rejects_tree_built_from_different_text(spark):
    mismatched_df = count_tokens(
        make_documents_df(spark, [(1, "one text")])
    ).withColumn("text", F.lit("another"))
    with pytest.raises(PythonException, match="another text"):
        count_tokens(mismatched_df, tree=F.col("tree")).collect()
