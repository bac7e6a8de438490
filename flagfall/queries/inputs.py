"""Shared input readers and warehouse setup helpers for queries."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.clock import timestamp_ntz_literal
from flagfall.functions.periods import (
    from_period_sql,
    period_from_date,
    through_period_sql,
)
from flagfall.operators.cleaning import build_trip_fact
from flagfall.operators.staging import stage_trips, stage_zones
from flagfall.plans.fact_loads import load_incrementally
from flagfall.sources.bronze import Bronze, RawTable, register_export
from flagfall.sources.dataset import read_source, get_source_location
from flagfall.sources.scratch import new_scratch_location
from flagfall.sources.tables import Table
from flagfall.sources.warehouse import RAW, Warehouse


def read_raw_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing raw trips."""
    return read_source(spark, data_dir, "bronze_trips")


def delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips in the next delivery."""
    return read_source(spark, data_dir, "refresh_trips")


def read_staged_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing trips with staging column names."""
    return stage_trips(read_raw_trips(spark, data_dir))


def trips(spark: SparkSession, data_dir: str, *detail_columns: str) -> DataFrame:
    """Build the trip fact on the fly, with only the `detail_columns` that a report needs."""
    return build_trip_fact(read_staged_trips(spark, data_dir), detail_columns)


def split_trips_at(
    spark: SparkSession, data_dir: str, cutoff: date, *detail_columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split `trips` into pickups before `cutoff` and the rest, pruning partitions on each side."""
    raw_df = read_raw_trips(spark, data_dir)
    period = period_from_date(cutoff)
    is_before_cutoff = F.col("tpep_pickup_datetime") < timestamp_ntz_literal(cutoff)
    earlier_df = raw_df.filter(through_period_sql(period)).filter(is_before_cutoff)
    later_df = raw_df.filter(from_period_sql(period)).filter(~is_before_cutoff)
    return build_trip_fact(stage_trips(earlier_df), detail_columns), build_trip_fact(
        stage_trips(later_df), detail_columns
    )


def read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the zone dimension."""
    return stage_zones(read_source(spark, data_dir, "taxi_zones"))


def create_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with its own directory and namespaces."""
    return Warehouse(
        spark, new_scratch_location(spark, "warehouse"), f"adhoc_{uuid4().hex[:12]}"
    )


def register_raw_source(
    warehouse: Warehouse, data_dir: str, name: str = "bronze_trips"
) -> RawTable:
    """Register raw trips as an external table for read-only jobs."""
    location = get_source_location(data_dir, name)
    return register_export(warehouse.spark, warehouse.sql_name(RAW, name), location)


def load_initial_bronze(warehouse: Warehouse, data_dir: str) -> Bronze:
    """Load the existing raw trips into the warehouse's Bronze table and return it."""
    bronze = warehouse.bronze()
    bronze.promote(read_raw_trips(warehouse.spark, data_dir))
    return bronze


def load_initial_fact(warehouse: Warehouse, data_dir: str) -> Table:
    """Run the initial load of the warehouse's fact table and return it."""
    fact = warehouse.fact()
    load_incrementally(fact, read_raw_trips(warehouse.spark, data_dir))
    return fact
