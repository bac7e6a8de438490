import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from flagfall.llm import queries
from flagfall.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    flag_contamination,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    count_rows,
    make_documents_df,
    generate_prose,
    read_documents,
)

ITEM_TOKENS = [f"w{index}" for index in range(30)]


def make_benchmark_df(spark, items):
    return make_documents_df(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_tokenize(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_overlap_starts(text, item):
    """Return the token offsets in `text` of windows that match a window of `item`, by brute force."""
    text_hashes, item_hashes = (
        np.array([hash(token) for token in reference_tokenize(x)]) for x in (text, item)
    )
    window_size, max_mismatches = (
        (13, 2) if len(item_hashes) >= 13 else (len(item_hashes), 0)
    )
    if window_size < 7 or len(text_hashes) < window_size:
        return set()
    mismatches = sliding_window_view(text_hashes, window_size)[
        :, None
    ] != sliding_window_view(item_hashes, window_size)
    return set(
        np.flatnonzero((mismatches.sum(axis=2) <= max_mismatches).any(axis=1)).tolist()
    )


def expected_rows(documents, items):
    starts_per_doc = [
        set().union(*(find_overlap_starts(text, item) for _, item in items))
        for _, text in documents
    ]
    return Counter(
        (doc_id, bool(starts), len(starts), min(starts, default=None))
        for (doc_id, _), starts in zip(documents, starts_per_doc, strict=True)
    )


def collect_contamination_flags(spark, documents, items):
    result = flag_contamination(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    return count_rows(result, "doc_id", "contaminated", "n_windows", "first_token")


def test_flags_overlaps_with_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    documents = [
        (
            doc_id,
            " ".join(
                "other" if i in positions else ITEM_TOKENS[doc_id % 18 + i]
                for i in range(13)
            ),
        )
        for doc_id, positions in enumerate(substitutions)
    ]
    flags = collect_contamination_flags(spark, documents, [(1, " ".join(ITEM_TOKENS))])
    assert {row[0] for row in flags if row[1]} == set(range(78))


@pytest.mark.parametrize("with_items", [True, False])
def test_edge_cases_match_brute_force_reference(spark, with_items):
    passage = " ".join(reference_tokenize(generate_prose(6, 70_000))[-20:])
    items = [
        (1, passage),
        (1, passage),
        (None, generate_prose(9, 90)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    items += [(6, " ".join(ITEM_TOKENS)), (7, "a b c d e f g h"), (8, "spam " * 40)]
    documents = [
        *EDGE_CASE_DOCUMENTS,
        (
            20,
            f"{generate_prose(1, 9)} {'!! '.join(ITEM_TOKENS[3:25]).upper()} {generate_prose(2, 9)}",
        ),
        (21, " ".join(ITEM_TOKENS[:12])),
        (22, "so: A, b c d e f g h"),
        (23, "a b c d e f g x"),
        (None, "spam " * 500),
    ]
    items = items if with_items else []
    assert collect_contamination_flags(spark, documents, items) == expected_rows(
        documents, items
    )
    assert not collect_contamination_flags(spark, [], items)


def test_flags_only_sample_documents_containing_full_items(spark, data_dirs):
    data_dir = data_dirs["medium"]
    items = (
        spark.read.parquet(f"{data_dir}/benchmark.parquet").orderBy("item_id").collect()
    )
    item_texts = {
        item.item_id: " ".join(reference_tokenize(item.text)) for item in items
    }
    doc_texts = {
        doc_id: " ".join(reference_tokenize(text))
        for doc_id, text in read_documents(data_dir)
    }
    expected = {
        doc_id: ",".join(
            str(item_id) for item_id, passage in item_texts.items() if passage in text
        )
        for doc_id, text in doc_texts.items()
    }
    rows = queries.benchmark_contamination(spark, data_dir).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected and any(
        expected.values()
    )


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    cjk_text = "吾輩は猫である名前はまだ無いどこで生れたか"
    docs_df = make_documents_df(
        spark, [*EDGE_CASE_DOCUMENTS, (30, f"「{cjk_text}」と言う")]
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(1, generate_prose(9, 90)), (2, cjk_text)])
    )
    expected = [
        document
        for document in EDGE_CASE_DOCUMENTS
        if document != (8, generate_prose(9, 90))
    ]
    assert clean_df.columns == docs_df.columns and count_rows(
        clean_df, "doc_id", "text"
    ) == Counter(expected)


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        OverlapRule(masks=("######",))
