"""Standalone builds of the dimensions and aggregates in the serving layer."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from flagfall.functions.clock import is_on_days
from flagfall.operators import dimensions, marts
from flagfall.plans.fact_loads import merge_delivery
from flagfall.plans.models import publish_staged_zones
from flagfall.plans.quality import check_model
from flagfall.plans.refresh import publish_aggregate, refresh_days
from flagfall.queries.inputs import (
    delivery,
    create_warehouse,
    load_initial_fact,
    trips,
    read_zones,
)
from flagfall.sources.dataset import read_lookups, read_source
from flagfall.sources.exports import export_to_folder
from flagfall.sources.scratch import new_scratch_location
from flagfall.sources.warehouse import MARTS


def dim_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the zone lookup as a staging view and write it as the zone dimension.

    Only column names change. Zone names are not unique, so `zone_id` is the only safe grouping key.
    """
    warehouse = create_warehouse(spark)
    staged_df = publish_staged_zones(
        warehouse, read_source(spark, data_dir, "taxi_zones")
    )
    return warehouse.store(MARTS, "dim_zone", staged_df)


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and compare it with the dates that have trips.

    Returns one row per date on either side. A calendar date without trips may be a gap in the feed.
    Trips on a date that is not `in_calendar` fail subsequent builds until the calendar is extended.
    """
    calendar_df = create_warehouse(spark).store(
        MARTS, "dim_date", dimensions.calendar(spark)
    )
    return dimensions.calendar_coverage(trips(spark, data_dir), calendar_df)


def agg_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily mart: trip count, revenue, average fare and percentage paid by card.

    Returns one row per pickup date with trips. Only the percentage is rounded (half up, to one
    decimal place). Unknown payment types count as non-card payments.
    """
    fact_df = trips(spark, data_dir, "payment_type_id", "fare_amount")
    fact_df = fact_df.select(
        "pickup_date", "payment_type_id", "fare_amount", "total_amount"
    )
    return publish_aggregate(
        create_warehouse(spark), "agg_daily_kpis", fact_df, marts.daily_kpis
    )


def agg_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the zone mart: trip count and revenue per pickup zone, with its borough and name.

    Trips whose zone is missing from the lookup are excluded, which the mart's quality check reports.
    """
    fact_df = trips(spark, data_dir).select("pickup_location_id", "total_amount")
    aggregate_by_zone = partial(
        marts.pickups_by_zone, zones=read_zones(spark, data_dir)
    )
    return publish_aggregate(
        create_warehouse(spark), "agg_pickup_zone", fact_df, aggregate_by_zone
    )


def agg_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly mart: trip count per wall-clock hour and day of week (Monday = 1)."""
    fact_df = trips(spark, data_dir).select("pickup_hour", "pickup_dow")
    return publish_aggregate(
        create_warehouse(spark), "agg_hour_of_day", fact_df, marts.trips_by_hour
    )


def first_days_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five days of the stored daily mart as a post-build sanity check."""
    return marts.get_first_days(agg_daily_kpis(spark, data_dir))


def daily_kpis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery and recompute only the affected days of the daily mart.

    Affected days are flagged as `refreshed` and recomputed from the merged fact table, so updated
    trips are not double-counted and the mart matches a full rebuild.
    """
    warehouse = create_warehouse(spark)
    fact = load_initial_fact(warehouse, data_dir)
    mart = warehouse.table(MARTS, "agg_daily_kpis")
    mart.replace(marts.daily_kpis(fact.read()))

    merge_result = merge_delivery(fact, delivery(spark, data_dir))
    refresh_days(mart, fact, merge_result.days, marts.daily_kpis)
    daily_kpis_df = mart.read()
    model_dfs = {"agg_daily_kpis": daily_kpis_df, "fct_trips": fact.read()}
    check_model("agg_daily_kpis", model_dfs).require_sound()
    return daily_kpis_df.withColumn(
        "refreshed", is_on_days("trip_date", merge_result.days)
    )


def trip_star_export(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Export trips denormalized with all dimension labels, for tools that do not support joins.

    Writes one row per trip as plain Parquet, overwriting any previous export in `folder` (a new
    directory by default). Trips with an unmatched code or date are kept, with null labels.
    """
    dimension_dfs = dimensions.build_dimensions(spark, read_lookups(spark, data_dir))
    fact_df = trips(
        spark,
        data_dir,
        "payment_type_id",
        "rate_code_id",
        *dimensions.EXPORTED_MEASURES
    )
    denormalized_df = dimensions.denormalize_trips(fact_df, dimension_dfs)
    return export_to_folder(
        denormalized_df, folder or new_scratch_location(spark, "trip-star-export")
    )
