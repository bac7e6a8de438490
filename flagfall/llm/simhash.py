"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from flagfall.llm.anchors import link_fingerprints
from flagfall.llm.corpus import (
    unique_column_name,
    text_hash,
    sanitize_text,
    join_findings,
)
from flagfall.llm.workers import apply_arrow_udf
from flagfall.operators.components import connected_components
from flagfall.operators.joins import skew_join
from flagfall.sources.scratch import materialize

_SEED = 42
_VOTE_BATCH_SIZE = (1 << 16) - 1


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, a 64-bit `fingerprint` and `component_id` per row.

    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in
    more than half of the XXH64 shingle hashes, counting duplicates. Fingerprints are linked when
    their Hamming distance is at most `max_distance`, and `component_id` is the lowest `doc_id` in
    the connected component.

    Text with fewer than `shingle_words` words forms a single shingle. Null or blank text has
    fingerprint 0, which is linked like any other. Long text is never truncated. Rows with a null or
    duplicate `doc_id` are grouped by their own text, and `component_id` is null if every id in the
    group is null. Other columns are ignored, and empty input returns no rows.
    """
    groups_df = _with_group_representative(docs, shingle_words, max_distance)
    return groups_df.select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all columns, per group from `find_near_duplicate_groups`.

    The row with the lowest `doc_id` is kept, with nulls sorting last. Ties are broken by the lowest
    text hash, then by the row's JSON representation.
    """
    is_representative = F.col("doc_id").eqNullSafe(F.col("first.doc_id"))
    is_representative &= F.col("text_hash") == F.col("first.text_hash")
    duplicates_df = materialize(
        _with_group_representative(docs, shingle_words, max_distance)
        .groupBy("doc_id", "text_hash")
        .agg(F.bool_or(is_representative).alias("stays"), F.count("*").alias("rows"))
        .filter("NOT stays OR rows > 1"),
        "near-duplicates",
    )
    verdict_col = unique_column_name(docs, "verdict")
    flagged_df = join_findings(docs, duplicates_df, verdict_col)
    deduped_df = flagged_df.filter(F.col(verdict_col).isNull())
    if not duplicates_df.filter("stays").isEmpty():
        tied_df = flagged_df.filter(F.col(verdict_col)["stays"]).select(
            F.struct("*").alias("row")
        )
        first_row = F.min_by("row", F.to_json("row")).alias("row")
        deduped_df = deduped_df.union(
            tied_df.groupBy(F.col("row")[verdict_col]).agg(first_row).select("row.*")
        )
    return deduped_df.drop(verdict_col)


def _with_group_representative(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, `fingerprint` and group representative (`first`)."""
    fingerprint = apply_arrow_udf(
        docs.sparkSession,
        partial(_compute_fingerprints, length=shingle_words),
        "bigint",
        sanitize_text(),
    )
    fingerprints_df = materialize(
        docs.select("doc_id", text_hash(), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    # Deduplicate fingerprints first so that exact copies add no comparisons.
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_hash"
    )
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("rows")
        ),
        "fingerprint-classes",
    )

    labels_df = connected_components(
        link_fingerprints(distinct_df, max_distance).distinct()
    )
    linked_df = materialize(
        distinct_df.join(labels_df.toDF("fingerprint", "component"), "fingerprint"),
        "linked-classes",
    )
    components_df = linked_df.groupBy("component").agg(
        F.min("first").alias("first"), F.count("*").alias("classes")
    )
    representatives_df = skew_join(
        linked_df.drop("first"), components_df, "component", "classes"
    )
    lookup_df = (
        distinct_df.unionByName(representatives_df.drop("component"))
        .groupBy("fingerprint")
        .agg(F.min("first").alias("first"), F.max("rows").alias("rows"))
    )
    return skew_join(
        fingerprints_df, materialize(lookup_df, "groups"), "fingerprint", "rows"
    )


def _compute_fingerprints(texts: pa.Array, length: int) -> pa.Array:
    utf8_texts = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    fingerprint_bits = np.array(
        [_majority_bits(text.lower().split(), length) for text in utf8_texts]
    )
    return pa.array(np.packbits(fingerprint_bits, axis=1).view(np.int64).ravel())


def _majority_bits(words: list[bytes], length: int) -> np.ndarray:
    shifted_words = (words[start:] for start in range(min(length, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return 2 * votes > len(hashes)
