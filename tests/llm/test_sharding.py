import zlib
from collections import Counter

import pytest

from flagfall.llm import queries
from flagfall.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import count_rows, make_documents_df, generate_prose


def assert_balanced_shard_boundaries(rows, n_shards):
    """Assert that shard and slot assignments match a sequential pass over the sorted rows."""
    rows = sorted(
        rows, key=lambda row: (row.doc_id is None, row.doc_id, row.shard, row.slot)
    )
    total_size = sum(row.size for row in rows)
    offset = 0
    rows_per_shard = Counter()
    for row in rows:
        shard = (2 * offset + row.size) * n_shards // (2 * total_size)
        assert (row.shard, row.slot) == (shard, rows_per_shard[shard])
        offset += row.size
        rows_per_shard[shard] += 1


def test_shards_match_sequential_assignment(spark, corpus):
    result = queries.balanced_shards(spark, corpus.folder)
    utf8_docs = [(doc_id, (text or "").encode()) for doc_id, text in corpus.documents]
    expected = Counter(
        (i, len(text) + 16, zlib.crc32(text), "bytes", None) for i, text in utf8_docs
    )
    assert (
        count_rows(result, "doc_id", "size", "text_crc32", "law", "grown_shard")
        == expected
    )
    assert_balanced_shard_boundaries(result.collect(), 40)


def test_written_shards_are_balanced_with_skewed_doc_ids(spark, tmp_path):
    documents = [(n if n % 3 else 500, generate_prose(n, n % 50)) for n in range(1500)]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    docs = make_documents_df(session, documents)
    write_shards(docs, 7, f"{tmp_path}/shards")
    shards_df = spark.read.parquet(f"{tmp_path}/shards")
    rows = shards_df.select("doc_id", "size", "shard", "slot").collect()
    assert_balanced_shard_boundaries(rows, 7)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(7)]
    assert max(abs(size - sum(sizes) / 7) for size in sizes) <= max(
        row.size for row in rows
    )
    assert set(shards_df.columns) == set(docs.columns)
    assert count_rows(shards_df, "doc_id", "text") == Counter(documents)


def test_assign_shards_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least 1"):
        assign_shards(make_documents_df(spark, []), 0)
