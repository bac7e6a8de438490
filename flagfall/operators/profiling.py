"""Profile raw data to detect a bad delivery before it is modelled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.numbers import is_finite
from flagfall.schemas import (
    DOUBLE_COLUMNS,
    INTEGER_COLUMNS,
    PARTITION_SCHEMA,
    TRIP_FILE_SCHEMA,
)


def summarize_partitions(bronze: DataFrame) -> DataFrame:
    """Return the row count and pickup time range of each partition."""
    return bronze.groupBy(*PARTITION_SCHEMA).agg(
        F.count("*").alias("row_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_pickup_datetime").alias("last_pickup"),
    )


def profile_nulls(df: DataFrame, group_column: str) -> DataFrame:
    """Count nulls per trip column in each group; `all_null` suggests a name or type mismatch."""
    return (
        df.groupBy(group_column)
        .agg(
            F.count("*").alias("row_count"),
            *((F.count("*") - F.count(name)).alias(name) for name in TRIP_FILE_SCHEMA),
        )
        .unpivot(
            [group_column, "row_count"],
            list(TRIP_FILE_SCHEMA),
            "column_name",
            "null_count",
        )
        .select(group_column, "column_name", "row_count", "null_count")
        .withColumn("all_null", F.col("null_count") == F.col("row_count"))
    )


def numeric_profile(bronze: DataFrame) -> DataFrame:
    """Compute missing, negative, zero and distinct counts, min and max per partition and column.

    One scan builds a histogram of all numeric columns. Values repeat, so partial aggregation
    shrinks it before the shuffle. Integers are unpivoted into a separate bigint column because a
    double loses precision on large values.
    """
    value_exprs = {name: f"bigint({name}), double(NULL)" for name in INTEGER_COLUMNS}
    value_exprs |= {name: f"bigint(NULL), {name}" for name in DOUBLE_COLUMNS}
    stack_args = ", ".join(
        f"{index}, {expr}" for index, expr in enumerate(value_exprs.values())
    )
    stack_sql = f"stack({len(value_exprs)}, {stack_args}) AS (column_no, whole, real)"
    value = F.coalesce(
        F.col("whole").cast("double"), F.when(is_finite("real"), F.col("real"))
    )
    frequency = F.col("count")
    return (
        bronze.selectExpr(*PARTITION_SCHEMA, stack_sql)
        .groupBy(*PARTITION_SCHEMA, "column_no", "whole", "real")
        .count()
        .groupBy(
            *PARTITION_SCHEMA,
            F.get(F.lit(list(value_exprs)), "column_no").alias("column_name"),
        )
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum(F.when(value < 0, frequency).otherwise(0)).alias("negative_count"),
            F.sum(F.when(value == 0, frequency).otherwise(0)).alias("zero_count"),
            F.count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
