"""Ingestion queries upstream of Bronze: notifications, file inventories and schema drift."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.operators import conform, inventory, notifications, profiling
from flagfall.plans.admission import get_partition_catalog_table, register_partitions
from flagfall.queries.inputs import create_warehouse
from flagfall.sources.dataset import read_source
from flagfall.sources.warehouse import AUDIT


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bucket_events")


def _read_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "bucket_objects")


def _read_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_source(spark, data_dir, "source_listing")


def event_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log of ingestion decisions from upload notifications.

    Returns one row per notified file, with its decoded key and either its Bronze location or a skip
    reason: an invalid name, no readable object, or an empty object. File sizes come from the bucket
    because the size in a message may be stale. Redelivered messages are deduplicated, and
    malformed ones are logged as `bad_message`.
    """
    messages_df = _read_messages(spark, data_dir)
    objects_df = _read_objects(spark, data_dir)
    decisions_df = notifications.build_admission_decisions(messages_df, objects_df)
    log_df = create_warehouse(spark).store(AUDIT, "admission_log", decisions_df)
    return log_df.drop("sent_at", "size_bytes")


def partition_registration(
    spark: SparkSession, data_dir: str, first_run_until: date = date(2024, 1, 1)
) -> DataFrame:
    """Register each bucket's Bronze partitions in a catalog, based on its notifications.

    Each month is registered once, with its location and first notification. Two overlapping runs,
    the second over all messages, show that duplicate messages and re-uploads add no rows.
    """
    messages_df = _read_messages(spark, data_dir)
    objects_df = _read_objects(spark, data_dir)
    catalog = get_partition_catalog_table(create_warehouse(spark))
    for batch_df in (
        messages_df.filter(F.col("sent_at") < timestamp_ntz_literal(first_run_until)),
        messages_df,
    ):
        register_partitions(
            catalog, notifications.parse_file_notifications(batch_df), objects_df
        )
    return catalog.read()


def unannounced_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid landing files that have no parseable notification.

    Event-driven ingestion misses these files, so they must be replayed.
    """
    return inventory.find_files_without_notification(
        _read_objects(spark, data_dir), _read_messages(spark, data_dir)
    )


def changed_source_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the source files to fetch because they are `missing` or differ in size.

    Only the publisher's latest successful response is used, since a failed request reports the
    content length of an error page. An existing copy of the same size is assumed to be up to date.
    """
    return inventory.find_files_to_fetch(
        _read_listing(spark, data_dir), _read_objects(spark, data_dir)
    )


def feed_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness and freshness of each bucket's monthly files.

    `months_missing` counts the gaps between the first and last valid file, which an incremental
    load never backfills. `months_behind` is the bucket's lag behind the publisher.
    """
    return inventory.compute_feed_completeness(
        _read_listing(spark, data_dir), _read_objects(spark, data_dir)
    )


def schema_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast uploaded integer columns, whose types drift between files, to their declared types.

    Fractional, non-finite and out-of-range values become null instead of being rounded or failing
    the job. The affected columns are listed in each row's `unfit_columns`.
    """
    return conform.cast_integer_columns(read_source(spark, data_dir, "landing_trips"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each upload's schema with the declared schema.

    Returns one row per column that is missing, extra, or mismatched in type or case. For a type
    mismatch, `unfit_values` counts the values a cast would lose; zero means the cast is safe.
    """
    return conform.detect_schema_drift(
        read_source(spark, data_dir, "landing_files"),
        read_source(spark, data_dir, "landing_trips"),
    )


def null_column_probe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column of each upload.

    A misnamed column is silently read as null, so `all_null` is the only indication of it.
    """
    return profiling.profile_nulls(
        read_source(spark, data_dir, "landing_trips"), "upload_id"
    )
