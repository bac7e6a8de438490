"""Split documents into contiguous, size-balanced shards using a global prefix sum of bytes."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import nested_literal
from flagfall.llm.columnar import lengths_to_offsets
from flagfall.llm.corpus import text_hash
from flagfall.llm.workers import ship_package
from flagfall.sources.scratch import materialize


def assign_shards(
    docs: DataFrame, n_shards: int, *columns: Column | str, row_overhead: int = 16
) -> DataFrame:
    """Return the selected `columns` (default: all) plus `size`, `shard` and `slot` per input row.

    A row's size is the UTF-8 byte length of its text plus `row_overhead`. Rows are ordered by
    `doc_id`, the total size is split into `n_shards` equal byte ranges, and each row is assigned to
    the range containing its midpoint. A shard therefore deviates from the target size by at most
    the largest row. `slot` is the zero-based row index within the shard. Unselected columns are
    pruned before the shuffle.

    Null text counts as zero bytes. Documents are never split, so one larger than the target size
    can leave a shard empty. Ties on `doc_id` are broken by text hash, duplicate rows each get their
    own slot, and null ids sort last. Existing `size`, `shard` and `slot` columns are overwritten,
    and empty input returns no rows.
    """
    if n_shards < 1 or row_overhead < 1:
        raise ValueError(
            "the number of shards and the overhead of a row must be at least 1"
        )
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint") + row_overhead
    sized_df = docs.select(
        "doc_id",
        text_hash(),
        size.alias("size"),
        F.struct(*columns or "*").alias("row"),
    )
    offsets_df = materialize(_with_partition_offsets(sized_df), "shard-ranges")

    # Both collects below are small: one row per range partition and one row per shard.
    partition_stats = sorted(
        offsets_df.groupBy("range").agg(F.sum("size"), F.count("*")).collect()
    )
    partition_sizes = np.zeros(
        (2, partition_stats[-1][0] + 1 if partition_stats else 0), np.int64
    )
    for index, *stats in partition_stats:
        partition_sizes[:, index] = stats
    bytes_before, rows_before = (
        lengths_to_offsets(sizes).tolist() for sizes in partition_sizes
    )
    byte_offset = nested_literal(bytes_before, "array<bigint>")[F.col("range")] + F.col(
        "bytes_before"
    )
    index = nested_literal(rows_before, "array<bigint>")[F.col("range")] + F.col(
        "rows_before"
    )
    scaled_midpoint = (2 * byte_offset + F.col("size")).cast("decimal(20)") * n_shards
    shard = F.call_function(
        "div", scaled_midpoint, F.lit(max(1, 2 * bytes_before[-1]))
    ).cast("int")

    shard_starts = dict(offsets_df.groupBy(shard).agg(F.min(index)).collect())
    shard_start = nested_literal(
        [shard_starts.get(i, 0) for i in range(n_shards)], "array<bigint>"
    )[shard]
    output_row = F.col("row").withField("size", F.col("size"))
    output_row = output_row.withField("shard", shard).withField(
        "slot", index - shard_start
    )
    return offsets_df.select(output_row.alias("row")).select("row.*")


def write_shards(docs: DataFrame, n_shards: int, location: str) -> None:
    """Write documents to a new directory as Parquet, partitioned into `shard=N` subdirectories."""
    assign_shards(docs, n_shards).write.partitionBy("shard").parquet(location)


def _with_partition_offsets(sized_df: DataFrame) -> DataFrame:
    """Range-partition and sort the rows, adding byte and row offsets within each partition."""
    ship_package(sized_df.sparkSession)
    sort_keys = (F.col("doc_id").asc_nulls_last(), "text_hash")
    partitioned_df = (
        sized_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("row", "size", F.spark_partition_id().alias("range"))
    )

    def add_offsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_bytes = n_rows = 0
        for batch in batches:
            byte_offsets = n_bytes + lengths_to_offsets(batch["size"].to_numpy())
            row_offsets = n_rows + np.arange(len(batch))
            batch = batch.append_column("bytes_before", pa.array(byte_offsets[:-1]))
            yield batch.append_column("rows_before", pa.array(row_offsets))
            n_bytes = byte_offsets[-1]
            n_rows = n_rows + len(batch)

    schema = f"{partitioned_df.schema.toDDL()}, bytes_before bigint, rows_before bigint"
    return partitioned_df.mapInArrow(add_offsets, schema)
