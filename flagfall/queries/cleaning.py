"""Queries for staging, validation and auditing the rows dropped during cleaning."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.operators import audits, cleaning
from flagfall.plans.models import publish_staged_trips
from flagfall.queries.inputs import (
    register_raw_source,
    create_warehouse,
    read_raw_trips,
    read_staged_trips,
)
from flagfall.sources.warehouse import AUDIT


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a staging view with readable column names over the raw trips, without copying them.

    All rows and values are preserved. Partition values are cast to the integer columns
    `partition_year` and `partition_month`, which are null for a malformed partition name.
    """
    warehouse = create_warehouse(spark)
    return publish_staged_trips(
        warehouse, register_raw_source(warehouse, data_dir).name
    )


def valid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows that are plausible trips within their partition's month.

    A valid trip is at most six hours and 100 miles long, has no negative cost, has 1 to 8
    passengers if a count is reported, and runs between known zones. See
    `flagfall.functions.validity` for the rules. Duplicates are not removed.
    """
    return cleaning.filter_valid_trips(read_staged_trips(spark, data_dir))


def rejected_trips_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write rejected rows to a quarantine table for inspection and replay.

    These are exactly the staged rows excluded from `valid_trips`, each with all the rules it
    violates listed in `failed_rules`. The table is overwritten, so reruns are idempotent.
    """
    rejected_df = cleaning.rejected_rows(read_staged_trips(spark, data_dir))
    return create_warehouse(spark).store(
        AUDIT, "rejected_trips_quarantine", rejected_df
    )


def rejects_by_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows rejected by each validation rule per month.

    A row is counted under every rule it fails. `sole_cause_rows` counts rows that fail only that
    rule and would become valid if it were removed.
    """
    return audits.rule_rejections(read_raw_trips(spark, data_dir))


def out_of_period_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's late-arriving and misdated rows by their actual pickup month.

    Returns one row per partition and pickup month. `otherwise_valid` counts rows rejected only for
    being in the wrong partition; `fct_trips_late_recovery` backfills the late-arriving ones.
    """
    return audits.out_of_period(read_raw_trips(spark, data_dir))


def duplicate_trip_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the valid trips that have duplicate rows.

    `copies` is the number of rows for a trip, and `versions` is the number of distinct sets of
    attribute values among them. With multiple versions, the tie-break decides which one is loaded
    into the fact table.
    """
    return audits.duplicate_groups(read_staged_trips(spark, data_dir))


def silver_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's raw rows into rejected, duplicate and retained counts.

    The three counts sum to the partition's row count, and `retention` is the fraction that reaches
    the fact table. Use `rejects_by_rule` to investigate a month with unusually low retention.
    """
    return audits.retention(read_raw_trips(spark, data_dir))
