import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flagfall.llm import queries
from flagfall.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe
from flagfall.llm.columnar import flatten_bytes, to_list_array
from flagfall.llm.range_coder import CorruptBlockError, decode_block, encode_block
from flagfall.llm.token_store import read_token_ids, write_token_ids
from flagfall.llm.workers import vocabulary_path
from tests.llm.corpus import (
    FRAGMENTS,
    EDGE_CASE_DOCUMENTS,
    count_rows,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(vocabulary_path(DEFAULT_VOCABULARY))


@pytest.fixture(scope="module")
def chunked():
    return ByteBpe(Path(vocabulary_path(DEFAULT_VOCABULARY)).read_bytes())


def encode_with_eos(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_chunked_encoding_matches_reference_tokenizer(library, chunked, texts):
    encoded = chunked.encode(*flatten_bytes(pa.array(texts, pa.string())))
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert to_list_array(encoded.ids, encoded.text_ids()).to_pylist() == expected


def test_cache_overflow_does_not_change_ids(library, monkeypatch):
    monkeypatch.setattr("flagfall.llm.byte_bpe._CACHED_CHUNKS", 10)
    encoder = ByteBpe(Path(vocabulary_path(DEFAULT_VOCABULARY)).read_bytes())
    for text in (generate_prose(1, 200), generate_prose(2, 200)):
        ids = encoder.encode(*flatten_bytes(pa.array([text]))).ids
        assert [*ids, 0] == encode_with_eos(library, text)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe(Path(vocabulary_path("word_bpe_49k.json")).read_bytes())


@pytest.mark.parametrize("size", [1, 2, 50_257, 1 << 20])
@pytest.mark.parametrize("count", [0, 1, 512, 513, 40_000])
def test_blocks_round_trip(size, count):
    rng = np.random.default_rng(count)
    skewed_ids = np.minimum(rng.zipf(1.3, count), size) - 1
    for ids in (rng.integers(size, size=count), skewed_ids, np.full(count, size - 1)):
        assert np.array_equal(decode_block(encode_block(ids, size)), ids)


def test_each_context_order_improves_compression():
    def bits_per_token(ids):
        return 8 * len(encode_block(ids, 50_257)) / len(ids)

    rng = np.random.default_rng(1)
    order1_ids = np.tile(rng.permutation(257), 400)
    order2_ids = np.tile(rng.integers(256, size=2039), 50)
    assert 8 < bits_per_token(rng.permutation(order1_ids)) < 8.6
    assert bits_per_token(order1_ids) < 1 and bits_per_token(order2_ids) < 2


def test_detects_corrupt_and_truncated_blocks():
    # Deliberately corrupt the block with a bit flip and a truncation at every byte offset.
    block = encode_block(np.arange(40), 100)
    for offset in range(len(block)):
        with pytest.raises(CorruptBlockError):
            decode_block(
                block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :]
            )
        with pytest.raises(CorruptBlockError):
            decode_block(block[:offset])


def test_token_files_contain_all_documents_in_order(spark, corpus, library):
    result = queries.token_id_files(spark, corpus.folder)
    encoded_docs = [
        (doc_id, encode_with_eos(library, text)) for doc_id, text in corpus.documents
    ]
    expected = Counter(
        (i, len(ids), zlib.crc32(np.array(ids, "<u4"))) for i, ids in encoded_docs
    )
    assert count_rows(result, "doc_id", "n_tokens", "ids_crc32") == expected
    rows = sorted(
        result.collect(), key=lambda row: (row.doc_id is None, row.doc_id, row.start)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]


def test_ids_round_trip_with_small_blocks_and_multiple_partitions(
    spark, tmp_path, library
):
    documents = [
        *((n, generate_prose(n, 40)) for n in range(100, 400)),
        *EDGE_CASE_DOCUMENTS[:5],
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_ids(
        make_documents_df(session, documents), f"{tmp_path}/ids", block_ids=1000
    )
    blocks = spark.read.parquet(f"{tmp_path}/ids").select("part", "n_ids").collect()
    assert (
        len({part for part, _ in blocks}) > 1
        and max(n_ids for _, n_ids in blocks) <= 1000
    )
    rows = read_token_ids(spark, f"{tmp_path}/ids").collect()
    expected_ids = [
        token
        for _, text in sorted(documents)
        for token in encode_with_eos(library, text)
    ]
    assert sum(row.n_tokens for row in rows) == len(expected_ids)
    assert all(
        row.ids == expected_ids[row.start : row.start + row.n_tokens] for row in rows
    )
