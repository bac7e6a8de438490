"""Queries that write, read and profile the Bronze table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flagfall.functions.periods import in_periods_sql
from flagfall.operators import profiling
from flagfall.queries.inputs import (
    delivery,
    create_warehouse,
    read_raw_trips,
    load_initial_bronze,
)

log = logging.getLogger(__name__)


def bronze_month_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promote an incoming batch to Bronze and return the updated table.

    The publisher corrects a month by resending it in full, so each month in the batch overwrites
    its partition, removing rows missing from the new version. Other partitions are untouched.
    Columns outside the Bronze schema are dropped; nothing else is filtered.
    """
    bronze = load_initial_bronze(create_warehouse(spark), data_dir)
    bronze.promote(delivery(spark, data_dir))
    return bronze.read()


def bronze_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify that Bronze exists and is queryable, and count the rows in each partition.

    Reads through the catalog and returns one row per partition, with its earliest and latest pickup
    and the table's total row count. Pickups far outside the month indicate incorrect timestamps or
    a misnamed file. Logs an error if Bronze is empty.
    """
    bronze = load_initial_bronze(create_warehouse(spark), data_dir)
    if not bronze.is_present():
        log.error("Bronze at %s has no partition", bronze.location)
    bronze_df = bronze.read()
    total_row_count = bronze_df.agg(F.count("*")).scalar()
    return profiling.summarize_partitions(bronze_df).withColumn(
        "table_rows", total_row_count
    )


def bronze_month_scan(
    spark: SparkSession, data_dir: str, year: str = "2024", month: str = "01"
) -> DataFrame:
    """Read the raw rows of one monthly partition for ad hoc analysis.

    `year` and `month` are compared as strings. The filter uses the source file's partition, not the
    trip timestamps. Invalid and duplicate rows are returned unchanged.
    """
    return read_raw_trips(spark, data_dir).filter(in_periods_sql([(year, month)]))


def bronze_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return a few arbitrary raw rows to verify that the data reads with the declared schema."""
    return read_raw_trips(spark, data_dir).limit(rows)


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each numeric column by month to detect bad batches early.

    Returns one row per partition and column with the number of missing values (null, NaN or
    infinite) and, for the remaining values, the negative, zero and distinct counts plus the minimum
    and maximum. All counts are exact.
    """
    return profiling.numeric_profile(read_raw_trips(spark, data_dir))
