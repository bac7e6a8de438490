"""Store a corpus as compressed token ids, in files sorted by document id.

The files are Parquet, so Spark can commit them safely on any storage backend. Each row is a block
of whole documents compressed with `range_coder`, plus an index to locate them without decoding:

    part        the id of the block's range partition, written by a single task
    part_start  the block's token offset within its partition
    doc_ids     the block's document ids, ascending
    lengths     the number of token ids in each document
    n_ids       the sum of `lengths`
    block       the compressed token ids
"""

import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.llm.byte_bpe import DEFAULT_VOCABULARY, ByteBpe, load_byte_bpe
from flagfall.llm.columnar import (
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    slice_by_size,
)
from flagfall.llm.corpus import text_hash, sanitize_text
from flagfall.llm.range_coder import decode_block, encode_block
from flagfall.llm.workers import shared_vocabulary, ship_package, vocabulary_path

_BLOCKS_SCHEMA = (
    "part int, part_start bigint, doc_ids array<bigint>, lengths array<bigint>, n_ids bigint, "
    "block binary"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
_SLICE_BYTES = 8 << 20
# Each row is megabytes in size, so the Parquet writer must check sizes after every row.
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_ids(
    docs: DataFrame,
    location: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    block_ids: int = 2_000_000,
) -> None:
    """Tokenize each text, append `end_id`, and write the compressed blocks to a new directory.

    A null or empty text encodes to just `end_id`. A block holds at most `block_ids` ids, unless a
    single document is longer. Every row is written: rows with the same `doc_id` are ordered by text
    hash, and null ids sort last. Other columns are ignored, and empty input writes no blocks.
    """
    spark = docs.sparkSession
    ship_package(spark)
    vocabulary = shared_vocabulary(
        spark, tokenizer_path or vocabulary_path(DEFAULT_VOCABULARY)
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_byte_bpe(vocabulary.value)
        part_start = 0
        for rows in _rebatch_by_block(_tokenize(batches, tokenizer, end_id), block_ids):
            ids, offsets = flatten_lists(rows["ids"])
            yield pa.record_batch(
                {
                    "part": rows["part"][:1],
                    "part_start": [part_start],
                    "doc_ids": to_list_array(rows["doc_id"], np.array([0, len(rows)])),
                    "lengths": [np.diff(offsets)],
                    "n_ids": [len(ids)],
                    "block": [
                        encode_block(ids.to_numpy(), max(tokenizer.size, end_id + 1))
                    ],
                }
            )
            part_start += len(ids)

    sort_keys = (F.col("doc_id").asc_nulls_last(), "text_hash")
    (
        docs.select(F.col("doc_id").cast("bigint"), "text", text_hash())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(
            F.spark_partition_id().alias("part"),
            "doc_id",
            sanitize_text().alias("text"),
        )
        .mapInArrow(encode_partition, _BLOCKS_SCHEMA)
        .write.options(**_FILE_OPTIONS)
        .parquet(location)
    )


def read_token_ids(
    spark: SparkSession, location: str, with_ids: bool = True
) -> DataFrame:
    """Decode and verify all blocks, and return one row per document.

    `start` is the document's token offset in the corpus, `n_tokens` is its length including the end
    id, and `ids_crc32` is the CRC-32 of its ids as little-endian 32-bit integers. A corrupt block
    fails the read.
    """
    ship_package(spark)
    blocks = spark.read.schema(_BLOCKS_SCHEMA).parquet(location)
    part_sizes = dict(sorted(blocks.groupBy("part").agg(F.sum("n_ids")).collect()))
    part_offsets = dict(
        zip(part_sizes, accumulate(part_sizes.values(), initial=0), strict=False)
    )

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_struct_array()):
            ids, lengths = decode_block(row["block"].as_py()), row["lengths"].values
            offsets = lengths_to_offsets(lengths.to_numpy())
            block_offset = part_offsets[row["part"].as_py()] + row["part_start"].as_py()
            columns = {
                "doc_id": row["doc_ids"].values,
                "start": block_offset + offsets[:-1],
                "n_tokens": lengths,
                "ids_crc32": [
                    zlib.crc32(doc_tokens)
                    for doc_tokens in np.split(ids, offsets[1:-1])
                ],
            }
            yield pa.record_batch(
                columns | ({"ids": to_list_array(ids, offsets)} if with_ids else {})
            )

    return blocks.mapInArrow(
        decode_blocks, _DOCUMENTS_SCHEMA + (", ids array<int>" if with_ids else "")
    )


def _tokenize(
    batches: Iterable[pa.RecordBatch], tokenizer: ByteBpe, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _SLICE_BYTES
        ):
            encoded = tokenizer.encode(*flatten_bytes(batch["text"][row_slice]))
            offsets = encoded.text_ids()
            terminated_ids = np.insert(encoded.ids, offsets[1:], end_id)
            ids = to_list_array(terminated_ids, offsets + np.arange(len(offsets)))
            yield batch[row_slice].select(["part", "doc_id"]).append_column("ids", ids)


def _rebatch_by_block(
    batches: Iterable[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the documents into one batch per block."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        *full_blocks, remainder = slice_by_size(
            rows["ids"].value_lengths().to_numpy(), block_ids
        )
        yield from (rows[block] for block in full_blocks)
        pending = [rows[remainder]]
    yield from pending
