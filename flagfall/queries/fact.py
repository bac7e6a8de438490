"""Queries that build the trip fact table and load new deliveries into it."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.concurrency import run_concurrently
from flagfall.functions.periods import in_periods_sql, periods_in
from flagfall.operators import deliveries
from flagfall.operators.cleaning import filter_valid_trips
from flagfall.operators.staging import stage_trips
from flagfall.plans import fact_loads
from flagfall.plans.quality import check_model
from flagfall.queries.inputs import (
    delivery,
    create_warehouse,
    read_raw_trips,
    load_initial_fact,
)
from flagfall.sources.bronze import preview_promotion
from flagfall.sources.dataset import read_with_inferred_schema
from flagfall.sources.upserts import with_merge_actions


def fct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the fact table: one row per valid trip, with its key and time columns.

    The feed has no trip ID, so vendor, timestamps, zones and total form the natural key.
    Deduplication keeps the entire first row per key, ordered by payment type and then by the other
    detail columns, so the result does not depend on input order.
    """
    return load_initial_fact(create_warehouse(spark), data_dir).read()


def fct_trips_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery incrementally, adding only trips after the fact table's latest pickup.

    This is cheap because earlier months are not read, but it misses corrections and late-arriving
    trips. The load runs twice to simulate a retry; the second run is a no-op.
    """
    fact = load_initial_fact(create_warehouse(spark), data_dir)
    bronze_df = preview_promotion(
        read_raw_trips(spark, data_dir), delivery(spark, data_dir)
    )
    for _ in range(2):
        fact_loads.load_incrementally(fact, bronze_df)
    return fact.read()


def fct_trips_new_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery that has new columns, evolving the fact table's schema.

    New columns are detected by comparing schemas and appended to the table. Existing files are not
    rewritten, so earlier trips have nulls in those columns.
    """
    fact = load_initial_fact(create_warehouse(spark), data_dir)
    delivery_df = read_with_inferred_schema(spark, data_dir, "refresh_trips")
    fact_loads.load_incrementally(
        fact, preview_promotion(read_raw_trips(spark, data_dir), delivery_df)
    )
    return fact.read()


def fct_trips_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a delivery by key, applying corrections and allowing months to arrive out of order.

    Returns the full fact table with `merge_action`: updated, inserted or kept. Nothing is deleted,
    so a trip with a corrected total, and therefore a new key, appears twice.
    """
    fact = load_initial_fact(create_warehouse(spark), data_dir)
    merge_result = fact_loads.merge_delivery(fact, delivery(spark, data_dir))
    # Each key maps to one month, so only the merged months can contain new duplicates.
    merged_df = fact.read(fact.span(merge_result.days).months)
    check_model("fct_trips", {"fct_trips": merged_df}, only=["unique"]).require_sound()
    return with_merge_actions(fact, merge_result)


def fct_trips_restate_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the delivered months in the fact table, leaving other months unchanged.

    Unlike a merge, this also deletes withdrawn trips, so the result matches a full rebuild while
    processing only the delivered months.
    """
    fact = load_initial_fact(create_warehouse(spark), data_dir)
    delivery_df = delivery(spark, data_dir)
    fact_loads.restate_months(fact, delivery_df, periods_in(delivery_df))
    return fact.read()


def fct_trips_late_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert valid trips that arrived in a later month's file into the fact table, and return them.

    Cleaning normally drops these rows. Here they are assigned to their own month regardless of
    delay, unless that month's file also contained the trip. Each row includes `months_late`, and
    trips over a year late are flagged as `suspected_wrong_clock`.
    """
    fact = load_initial_fact(create_warehouse(spark), data_dir)
    return fact_loads.recover_late_trips(fact, read_raw_trips(spark, data_dir))


def redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff redelivered months against their existing versions before they are overwritten.

    Returns one row per added, withdrawn or changed trip, with `changed_columns` for changed trips.
    The total is part of the key, so a corrected total appears as one withdrawn and one added trip.
    """
    versions = read_raw_trips(spark, data_dir), delivery(spark, data_dir)
    existing_periods, delivered_periods = run_concurrently(spark, periods_in, versions)
    overlap_filter = in_periods_sql(set(existing_periods) & set(delivered_periods))
    return deliveries.diff_trip_versions(
        *(stage_trips(df.filter(overlap_filter)) for df in versions)
    )


def watermark_missed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new trips in a delivery that an incremental load would silently skip.

    `reason` is `at_mark` if the pickup time equals the watermark, `month_not_loaded` if the entire
    month is missing from the fact table, and `late` otherwise. A merge or restatement loads them.
    """
    existing_df = read_raw_trips(spark, data_dir)
    delivery_df = delivery(spark, data_dir)
    overlap_df = existing_df.filter(in_periods_sql(periods_in(delivery_df)))
    new_keys_df = deliveries.find_new_trip_keys(
        stage_trips(overlap_df), stage_trips(delivery_df)
    )
    return deliveries.find_missed_by_watermark(
        new_keys_df, loaded=filter_valid_trips(stage_trips(existing_df))
    )
