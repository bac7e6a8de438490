"""Diff a new delivery against existing trips, and find rows an incremental load would miss."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import month_start
from flagfall.functions.flags import concat_matching_names, first_matching_name
from flagfall.functions.identity import (
    DETAIL_COLUMNS,
    NATURAL_KEY,
    SORT_KEY,
    nulls_last_struct,
)
from flagfall.operators.cleaning import (
    to_fact_schema,
    deduplicate,
    filter_valid_trips,
    get_tie_break_columns,
)
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize


def _union_valid_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Union the valid staged rows of both inputs, flagging existing rows with `is_held`."""
    old_df = existing_df.withColumn("is_held", F.lit(True))
    new_df = incoming_df.withColumn("is_held", F.lit(False))
    return filter_valid_trips(old_df.unionByName(new_df, allowMissingColumns=True))


def preview_merged_fact(
    existing_df: DataFrame, incoming_df: DataFrame, details: Collection[str]
) -> DataFrame:
    """Build the fact table that merging a delivery would give, from staged rows in one shuffle."""
    incoming_first_order = ["is_held", *get_tie_break_columns(existing_df, details)]
    return to_fact_schema(
        deduplicate(
            _union_valid_versions(existing_df, incoming_df), incoming_first_order
        ).drop("is_held")
    )


def diff_trip_versions(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the trips added, withdrawn or changed between two versions of staged rows.

    A single aggregation deduplicates each side and pairs the results, so rows are shuffled once.
    """
    is_existing = F.col("is_held")
    old = F.col("old")
    new = F.col("new")
    change_type = first_matching_name(
        {"added": old.isNull(), "withdrawn": new.isNull()}, "changed"
    )
    changed_columns = concat_matching_names(
        {name: F.expr(f"NOT old.{name} <=> new.{name}") for name in DETAIL_COLUMNS}
    )
    return (
        _union_valid_versions(existing_df, incoming_df)
        .groupBy(*SORT_KEY)
        .agg(
            F.min(F.when(is_existing, nulls_last_struct(DETAIL_COLUMNS))).alias("old"),
            F.min(F.when(~is_existing, nulls_last_struct(DETAIL_COLUMNS))).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            *NATURAL_KEY,
            change_type.alias("change_type"),
            F.when(change_type == "changed", changed_columns).alias("changed_columns"),
        )
    )


def find_new_trip_keys(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Return the natural keys of valid trips found only in the incoming staged rows."""
    grouped = _union_valid_versions(existing_df, incoming_df).groupBy(*NATURAL_KEY)
    return (
        grouped.agg(F.bool_or("is_held").alias("is_held"))
        .filter("NOT is_held")
        .drop("is_held")
    )


def find_missed_by_watermark(new_trips: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the new trips at or before the latest `loaded` pickup, each with a `reason`."""
    month = month_start("pickup_at")
    pickup = F.col("pickup_at")
    watermark = F.col("mark")
    # Valid trips have four-digit years, so there are at most 120,000 months.
    months_df = loaded.groupBy(month.alias("month")).agg(
        F.max(pickup).alias("last_pickup")
    )
    months_df = materialize(months_df, "loaded-months")
    reasons = {
        "at_mark": pickup == watermark,
        "month_not_loaded": F.isnull("last_pickup"),
    }
    return (
        new_trips.withColumn("mark", months_df.agg(F.max("last_pickup")).scalar())
        .filter(~(pickup > watermark).eqNullSafe(True))
        .join(broadcast_if_small(months_df), month == F.col("month"), "left")
        .select(
            *NATURAL_KEY, first_matching_name(reasons, otherwise="late").alias("reason")
        )
    )
