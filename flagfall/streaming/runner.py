"""Helpers for reading a folder as a stream and writing streams to tables with `foreachBatch`."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flagfall.operators.joins import estimate_size_bytes
from flagfall.schemas import PARTITION_SCHEMA, to_ddl
from flagfall.session import INITIAL_PARTITIONS_SETTING, MAX_PARTITIONS

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
_STREAM_START_LOCK = Lock()

_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Shuffle size of trip data that takes about 100 MB to sort, and the matching Parquet input size.
_TASK_BYTES = 16 << 20
_BYTES_PER_PARTITION = 8 << 20
# Spark estimates exabytes for a source without size statistics.
_UNKNOWN_SIZE = 1 << 50


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location, trigger interval and state partitioning for a streaming query.

    `every` is the trigger interval, such as "1 minute". Without it, the query processes all
    available data and stops. Restarting with the same `checkpoint` resumes where it left off.

    Spark fixes the number of state partitions on the first start, and each one adds overhead to
    every micro-batch. `state_partitions` sets that number, overriding the session's shuffle
    partitions.
    """

    checkpoint: str
    every: str | None = None
    state_partitions: int | None = None


def read_folder_stream(
    spark: SparkSession,
    folder: str,
    schema: Mapping[str, str],
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Stream the Parquet files under a folder, oldest first, using an explicit schema.

    If the schema includes `year` or `month`, the value comes from the file or, as in Bronze, from
    its partition path. A row with neither fails the stream, since every rule would reject it.
    """
    reader = spark.readStream.schema(to_ddl(schema)).option("recursiveFileLookup", True)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    partition_columns = {
        name: _partition_value(name) for name in PARTITION_SCHEMA if name in schema
    }
    return reader.parquet(folder).withColumns(partition_columns)


def _partition_value(name: str) -> Column:
    path = F.col("_metadata.file_path")
    path_value = F.regexp_extract(
        path, f".*/{name}=(?!{_NULL_PARTITION_VALUE})([^/]+)/", 1
    )
    missing_error = F.raise_error(F.concat(F.lit(f"a row has no {name} in "), path))
    return F.coalesce(name, F.nullif(path_value, F.lit("")), missing_error)


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame], None],
    config: StreamConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that passes each micro-batch to `write_batch`.

    `write_batch` must be idempotent, because the last batch may be replayed after a restart.
    """
    trigger = (
        {"processingTime": config.every} if config.every else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(lambda batch, _: write_batch(batch))
        .option("checkpointLocation", config.checkpoint)
        .trigger(**trigger)
    )
    with _override_shuffle_partitions(stream.sparkSession, config.state_partitions):
        return writer.start()


def start_with_sized_shuffles(
    stream: DataFrame, write_batch: Callable[[DataFrame], None], config: StreamConfig
) -> StreamingQuery:
    """Like `start`, but scale the number of shuffle partitions with the micro-batch size.

    Sorting trips takes several times their shuffle size, so tasks of Spark's default size may spill.
    Existing settings that request more or smaller partitions take precedence.
    """
    spark = stream.sparkSession
    default_partitions = config.state_partitions or spark.conf.get(
        _SHUFFLE_PARTITIONS_SETTING
    )
    min_partitions = int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or default_partitions
    )
    task_bytes = min(_get_byte_setting(spark, _ADVISORY_SIZE_SETTING), _TASK_BYTES)

    def tune_and_write_batch(batch: DataFrame) -> None:
        size = estimate_size_bytes(batch)
        target_partitions = (
            min(size // _BYTES_PER_PARTITION, MAX_PARTITIONS)
            if size < _UNKNOWN_SIZE
            else 0
        )
        # Micro-batches run in the query's cloned session, so the settings must be applied there.
        batch.sparkSession.conf.set(
            INITIAL_PARTITIONS_SETTING, max(min_partitions, target_partitions)
        )
        batch.sparkSession.conf.set(_ADVISORY_SIZE_SETTING, task_bytes)
        write_batch(batch)

    return start(stream, tune_and_write_batch, config)


def _get_byte_setting(spark: SparkSession, name: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return java_utils.byteStringAsBytes(spark.conf.get(name))


@contextmanager
def _override_shuffle_partitions(
    spark: SparkSession, partitions: int | None
) -> Iterator[None]:
    """Temporarily override shuffle partitions. A streaming query copies the setting when it starts."""
    with _STREAM_START_LOCK:
        original = spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)
        spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, partitions or original)
        try:
            yield
        finally:
            spark.conf.set(_SHUFFLE_PARTITIONS_SETTING, original)
