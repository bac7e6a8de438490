"""Compute exact percentiles per group without sorting a whole group in a single task.

Values are counted in narrow histogram bins (bands), and the cumulative count identifies the band
containing the target rank. If that band has multiple distinct values, it is subdivided and counted
again. Prices, distances and whole seconds are coarser than the bands, so one scan usually suffices.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.numbers import integer_divide
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize

_NUM_BANDS = 32768


def percentile_position(percent: Column | int, group_size: Column) -> Column:
    """Return the 1-based nearest rank: `percent` percent of `group_size`, rounded up."""
    return integer_divide(group_size * percent + 99, 100)


def with_running_counts(
    bands_df: DataFrame, group_keys: Sequence[str], totals: Sequence[str] = ()
) -> DataFrame:
    """Add the cumulative `count` of preceding bands (`before`) and the group `size` to each `band`.

    The columns in `totals` are replaced by their sums over the group.
    """
    ordered_window = Window.partitionBy(*group_keys).orderBy("band")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.col("count")
    return bands_df.withColumns(
        {
            "before": F.sum(row_count).over(running_window) - row_count,
            "size": F.sum(row_count).over(group_window),
            **{name: F.sum(name).over(group_window) for name in totals},
        }
    )


def find_band_at_position(bands_df: DataFrame, position: Column) -> DataFrame:
    """Use running counts to find the band containing `position`, and the position within it."""
    positioned_df = bands_df.withColumn("position", position - F.col("before"))
    return positioned_df.filter(F.col("position").between(1, F.col("count")))


def exact_percentiles(
    df: DataFrame,
    group_keys: Sequence[str],
    percents: Column,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Return the percentile `value` and group `size` per group and `percent` in array `percents`.

    `df` must have non-null group keys and a non-negative double column `value`. The columns in
    `totals` are summed per group in the same pass, which saves the caller another scan.
    """
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    target_columns = [*group_keys, "percent", "group_size", *totals]

    def select_target_band(bands_df: DataFrame, position: Column) -> DataFrame:
        return find_band_at_position(bands_df, position).select(
            *target_columns, "position", "low", "high"
        )

    initial_bands_df = _count_bands(df, group_keys, F.log1p(value), totals).select(
        "*", F.col("size").alias("group_size"), F.explode(percents).alias("percent")
    )
    position = percentile_position(F.col("percent"), F.col("size"))
    bounds_df = materialize(
        select_target_band(initial_bands_df, position), "percentiles"
    )
    while not (unresolved_df := bounds_df.filter(low < high)).isEmpty():
        candidates_df = df.select(*group_keys, value).join(
            broadcast_if_small(unresolved_df), list(group_keys)
        )
        in_range_df = candidates_df.filter(value.between(low, high))
        refined_bands_df = _count_bands(
            in_range_df, [*target_columns, "position"], (value - low) / (high - low)
        )
        resolved_df = bounds_df.filter(low == high)
        bounds_df = materialize(
            resolved_df.union(select_target_band(refined_bands_df, F.col("position"))),
            "percentiles",
        )
    size = F.col("group_size").alias("size")
    return bounds_df.select(*group_keys, "percent", size, *totals, low.alias("value"))


def _count_bands(
    df: DataFrame,
    group_keys: Sequence[str],
    scaled_value: Column,
    totals: Sequence[str] = (),
) -> DataFrame:
    """Bin rows by `scaled_value` and compute each band's `count` and `low` and `high` values."""
    bands_df = df.groupBy(
        *group_keys, F.floor(scaled_value * _NUM_BANDS).alias("band")
    ).agg(
        F.count("*").alias("count"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *(F.sum(name).alias(name) for name in totals),
    )
    return with_running_counts(bands_df, group_keys, totals)
