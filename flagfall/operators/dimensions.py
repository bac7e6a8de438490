"""Build the dimension tables and denormalize the fact table with their labels."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import is_weekend, iso_weekday
from flagfall.functions.identity import NATURAL_KEY
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.staging import stage_zones

# Default date range of the calendar, inclusive at both ends.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2026, 12, 31)

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_zone": "zone_id",
    "dim_vendor": "vendor_id",
    "dim_payment_type": "payment_type_id",
    "dim_rate_code": "rate_code_id",
}

# Dimensions that are direct copies of a lookup table.
CODE_LOOKUPS = {
    "dim_vendor": "meter_vendors",
    "dim_payment_type": "payment_types",
    "dim_rate_code": "rate_codes",
}

CODED_DIMENSIONS = ("dim_zone", *CODE_LOOKUPS)

# Foreign keys of the fact table, mapped to the dimensions they reference.
FOREIGN_KEYS = {
    "pickup_date": "dim_date",
    "vendor_id": "dim_vendor",
    "payment_type_id": "dim_payment_type",
    "rate_code_id": "dim_rate_code",
    "pickup_location_id": "dim_zone",
    "dropoff_location_id": "dim_zone",
}

EXPORTED_MEASURES = ("trip_distance", "fare_amount", "tip_amount")


def calendar(
    spark: SparkSession,
    start_date: date = CALENDAR_START,
    end_date: date = CALENDAR_END,
) -> DataFrame:
    """Build the date dimension, with one row per day from `start_date` to `end_date` inclusive."""
    day = F.date_add(F.lit(start_date), F.col("id").cast("int"))
    return spark.range(0, (end_date - start_date).days + 1, numPartitions=1).select(
        day.alias("date_key"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.dayofmonth(day).alias("day"),
        F.quarter(day).alias("quarter"),
        iso_weekday(day).alias("day_of_week"),
        F.date_format(day, "EEEE").alias("day_name"),
        F.date_format(day, "MMMM").alias("month_name"),
        is_weekend(day).alias("is_weekend"),
    )


def calendar_coverage(fact: DataFrame, days: DataFrame) -> DataFrame:
    """Return every date in the calendar or fact table, with `trips` and an `in_calendar` flag."""
    daily_trips_df = fact.groupBy(F.col("pickup_date").alias("date_key")).agg(
        F.count("*").alias("trips")
    )
    calendar_df = days.withColumn("in_calendar", F.lit(True))
    return calendar_df.join(daily_trips_df, "date_key", "full").fillna(
        {"in_calendar": False, "trips": 0}
    )


def summarize_code_usage(fact: DataFrame) -> DataFrame:
    """Return the trip count and `first_pickup` for each referenced `dimension` and `code`."""
    references = (
        F.struct(
            F.lit(dimension).alias("dimension"), F.col(key).cast("bigint").alias("code")
        )
        for key, dimension in FOREIGN_KEYS.items()
        if dimension in CODED_DIMENSIONS
    )
    # Avoid double-counting a trip that starts and ends in the same zone.
    dropoff_if_different = F.nullif(
        F.col("dropoff_location_id"), F.col("pickup_location_id")
    )
    return (
        fact.withColumn("dropoff_location_id", dropoff_if_different)
        .select("pickup_at", F.inline(F.array(*references)))
        .filter(F.isnotnull("code"))
        .groupBy("dimension", "code")
        .agg(F.count("*").alias("trips"), F.min("pickup_at").alias("first_pickup"))
    )


def build_dimensions(
    spark: SparkSession, lookups: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Build the five dimension tables, keyed by name."""
    return {
        "dim_date": calendar(spark),
        "dim_zone": stage_zones(lookups["taxi_zones"]),
        **{
            dimension: lookups[lookup_name]
            for dimension, lookup_name in CODE_LOOKUPS.items()
        },
    }


def denormalize_trips(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join dimension labels to each trip. Trips with unknown codes get null labels."""
    labels_by_key = {
        "vendor_id": {"vendor_name": "vendor_name"},
        "payment_type_id": {"payment_type_name": "payment_type_name"},
        "rate_code_id": {"rate_code_name": "rate_code_name"},
        "pickup_location_id": {"borough": "pickup_borough", "zone_name": "pickup_zone"},
        "dropoff_location_id": {
            "borough": "dropoff_borough",
            "zone_name": "dropoff_zone",
        },
        "pickup_date": {"day_name": "day_name", "is_weekend": "is_weekend"},
    }
    for foreign_key, aliases in labels_by_key.items():
        dimension = FOREIGN_KEYS[foreign_key]
        renames = {DIMENSION_KEYS[dimension]: foreign_key, **aliases}
        lookup_df = dimensions[dimension].select(*renames).withColumnsRenamed(renames)
        fact = fact.join(broadcast_if_small(lookup_df), foreign_key, "left")
    label_columns = [
        name for aliases in labels_by_key.values() for name in aliases.values()
    ]
    return fact.select(*NATURAL_KEY, *label_columns, *EXPORTED_MEASURES)
