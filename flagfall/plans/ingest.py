"""Promote uploads from the landing directory to Bronze and log the outcome of each."""

from collections.abc import Mapping
from functools import reduce
from itertools import batched

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions import object_keys as keys
from flagfall.functions.periods import with_partition_columns
from flagfall.operators.profiling import summarize_partitions
from flagfall.schemas import PARTITION_SCHEMA
from flagfall.session import create_local_df
from flagfall.sources.bronze import Bronze
from flagfall.sources.landing import UploadContent, list_uploads, read_upload
from flagfall.sources.tables import Table
from flagfall.sources.upserts import find_new_rows
from flagfall.sources.warehouse import AUDIT, Warehouse

UPLOAD_ORDER = ("uploaded_at", "upload_id")

# Each file is scanned with its own schema, so this limits the size of a job's query plan.
_FILES_PER_JOB = 48


def get_ingest_log_table(warehouse: Warehouse) -> Table:
    """Return the ingest log: one row per upload, with its run, outcome and replaced upload."""
    return warehouse.table(AUDIT, "ingest_log")


def ingest_landing(landing_dir: str, bronze: Bronze, log_table: Table) -> DataFrame:
    """Ingest new uploads from a landing directory and return the new log entries."""
    return ingest(list_uploads(bronze.spark, landing_dir), bronze, log_table)


def ingest(uploads_df: DataFrame, bronze: Bronze, log_table: Table) -> DataFrame:
    """Process uploads that are not yet in the ingest log and return the new log entries.

    Each month's partition holds its latest admitted upload, regardless of processing order. Invalid
    uploads are logged and overwrite nothing. The log is committed last, so after an interruption
    the same uploads are promoted again, which is idempotent.
    """
    log_state = log_table.state()
    pending_df = find_new_rows(log_table, uploads_df, ["upload_id"])
    contents = _read_admissible_uploads(pending_df, bronze)
    row_counts = {
        upload_id: content.row_count for upload_id, content in contents.items()
    }
    draft = log_table.draft(_build_log_entries(pending_df, row_counts, log_table))
    entries_df = log_table.read_draft(draft)
    if contents:
        _promote_uploads(entries_df.filter("promoted"), contents, bronze)
    log_table.commit(draft, onto=log_state)
    return entries_df


def filter_admissible_uploads(uploads_df: DataFrame) -> DataFrame:
    """Return the uploads with a valid object key and size."""
    outcome = keys.admission_outcome(F.col("object_key"), F.col("size_bytes"))
    return uploads_df.filter(outcome == keys.ADMITTED)


def summarize_ingested_months(bronze: Bronze, log_table: Table) -> DataFrame:
    """Return the current upload, row count and pickup time range of each ingested month."""
    return (
        log_table.read()
        .filter("promoted")
        .groupBy(*PARTITION_SCHEMA)
        .agg(F.max_by("upload_id", "run_no").alias("upload_id"))
        .join(summarize_partitions(bronze.read()), [*PARTITION_SCHEMA], "left")
        .fillna({"row_count": 0})
    )


def _read_admissible_uploads(
    pending_df: DataFrame, bronze: Bronze
) -> dict[int, UploadContent]:
    """Return the content of each admissible, fully readable upload, keyed by upload ID."""
    spark, columns = bronze.spark, bronze.columns()
    paths = dict(
        filter_admissible_uploads(pending_df).select("upload_id", "path").collect()
    )
    contents = run_concurrently(
        spark, lambda path: read_upload(spark, path, columns), paths.values()
    )
    return {
        upload_id: content
        for upload_id, content in zip(paths, contents, strict=True)
        if content is not None
    }


def _promote_uploads(
    entries_df: DataFrame, contents: Mapping[int, UploadContent], bronze: Bronze
) -> None:
    """Overwrite Bronze partitions with the uploads in the given log entries, one per month."""
    upload_dfs = []
    for entry in entries_df.collect():
        period = (entry["year"], entry["month"])
        if entry["row_count"]:
            upload_dfs.append(
                with_partition_columns(contents[entry["upload_id"]].rows, period)
            )
        else:
            bronze.promote_empty_month(period)
    for batch in batched(upload_dfs, _FILES_PER_JOB):
        bronze.promote(reduce(DataFrame.union, batch))


def _build_log_entries(
    pending_df: DataFrame, row_counts: Mapping[int, int], log_table: Table
) -> DataFrame:
    """Build this run's log entries. Only a month's latest admitted upload is marked `promoted`."""
    run_no = log_table.state().version + 1
    is_admitted = F.col("outcome") == keys.ADMITTED
    entries_df = _classify_uploads(pending_df, row_counts, run_no)
    if log_table.exists():
        entries_df = entries_df.unionByName(
            log_table.read().filter(is_admitted).select(*entries_df.columns)
        )
    # A skipped upload belongs to no month, so it gets its own window partition.
    partition_cols = (*PARTITION_SCHEMA, F.when(~is_admitted, F.col("upload_id")))
    upload_window = Window.partitionBy(*partition_cols).orderBy(*UPLOAD_ORDER)
    promotion_cols = {
        "replaced_upload_id": F.lag("upload_id").over(upload_window),
        "promoted": is_admitted & F.lead("upload_id").over(upload_window).isNull(),
    }
    return entries_df.withColumns(promotion_cols).filter(F.col("run_no") == run_no)


def _classify_uploads(
    pending_df: DataFrame, row_counts: Mapping[int, int], run_no: int
) -> DataFrame:
    """Assign each upload an `outcome`. Partition values and row count are null unless it was read."""
    counts_df = create_local_df(
        pending_df.sparkSession,
        [
            {"upload_id": upload_id, "row_count": row_count}
            for upload_id, row_count in row_counts.items()
        ],
        {"upload_id": "bigint", "row_count": "bigint"},
    )
    object_key = F.col("object_key")
    was_read = F.isnotnull("row_count")
    outcome = keys.admission_outcome(object_key, F.col("size_bytes"))
    outcome = F.when((outcome == keys.ADMITTED) & ~was_read, keys.UNREADABLE).otherwise(
        outcome
    )
    return (
        pending_df.distinct()
        .join(counts_df, "upload_id", "left")
        .select(
            "upload_id",
            "object_key",
            "uploaded_at",
            F.lit(run_no).alias("run_no"),
            outcome.alias("outcome"),
            *(
                F.when(was_read, value).alias(name)
                for name, value in keys.file_period(object_key).items()
            ),
            "row_count",
        )
    )
