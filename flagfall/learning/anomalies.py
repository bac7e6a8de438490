"""Score trips for anomalies relative to their peer groups.

Four measures are each compared with the median and spread of similar trips. Medians are used
because the outliers being detected would skew a mean. A peer group is defined by two keys; groups
that are too small fall back to the wider family of trips that share the first key.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import trip_seconds
from flagfall.functions.flags import first_matching_name
from flagfall.functions.identity import NATURAL_KEY, ROUTE_KEY
from flagfall.functions.numbers import is_finite
from flagfall.learning.features import log_bucket
from flagfall.operators.joins import broadcast_if_small
from flagfall.operators.order_statistics import exact_percentiles
from flagfall.sources.scratch import materialize

MIN_PEERS = 5
# Sentinel for invalid amounts. It exceeds any deviation that a finite double can produce.
IMPLAUSIBLE_DEVIATION = 10_000.0

# Measures are log-scaled, so this is a spread of about 10 percent. Without a floor, any
# departure from a flat fare would have an infinite deviation.
_MIN_SPREAD = 0.1
# In a normal distribution these percentiles lie one standard deviation around the median.
_LOW, _MEDIAN, _HIGH = 16, 50, 84

_MEASURED_FACTORS = ("distance", "duration", "fare", "tip")
_OUTPUT_COLUMNS = (
    *NATURAL_KEY,
    "trip_distance",
    "duration_seconds",
    "fare_amount",
    "tip_amount",
)


def _with_measures(fact: DataFrame) -> DataFrame:
    """Add each factor's log-scaled `<factor>_value` and its peer group key `<factor>_peers`."""
    distance_bucket = log_bucket("trip_distance", per_doubling=4, bands=27).value
    hour_bucket = F.floor(F.col("pickup_hour") / 3)
    fare_bucket = log_bucket("fare_amount", per_doubling=2, bands=20).value
    factor_specs = {
        "distance": (F.col("trip_distance"), *map(F.col, ROUTE_KEY)),
        "duration": (F.col("duration_seconds"), distance_bucket, hour_bucket),
        "fare": (F.col("fare_amount"), distance_bucket, F.col("rate_code_id")),
        "tip": (F.zeroifnull("tip_amount"), fare_bucket, F.col("payment_type_id")),
    }
    columns = {}
    for factor, (amount, family, kind) in factor_specs.items():
        is_valid = is_finite(amount) & (amount >= 0)
        columns[f"{factor}_value"] = F.when(
            is_valid, F.rint(F.log1p(amount) * 100) / 100
        )
        columns[f"{factor}_peers"] = F.struct(family, kind).cast(
            "struct<family:int, kind:bigint>"
        )
    return fact.withColumn("duration_seconds", trip_seconds()).withColumns(columns)


def _compute_peer_baselines(trips: DataFrame) -> DataFrame:
    """Compute `size`, `median` and `spread` for each factor and peer group."""
    stack_args = (
        f"{i}, {factor}_peers, {factor}_value"
        for i, factor in enumerate(_MEASURED_FACTORS)
    )
    stack_expr = f"stack({len(_MEASURED_FACTORS)}, {', '.join(stack_args)}) AS (factor, peers, value)"
    unpivoted = trips.selectExpr(stack_expr).filter(F.isnotnull("value"))

    def percentile_value(percent: int) -> Column:
        return F.max(F.when(F.col("percent") == percent, F.col("value")))

    spread = F.greatest(
        (percentile_value(_HIGH) - percentile_value(_LOW)) / 2, F.lit(_MIN_SPREAD)
    )
    return (
        exact_percentiles(unpivoted, ["factor", "peers"], F.lit([_LOW, _MEDIAN, _HIGH]))
        .groupBy("factor", "peers", "size")
        .agg(percentile_value(_MEDIAN).alias("median"), spread.alias("spread"))
    )


def _with_pooled_baselines(baselines: DataFrame) -> DataFrame:
    """Add each group's `rarity` in its family; small groups get the family's pooled baseline."""
    family_window = Window.partitionBy("factor", "peers.family")
    size = F.col("size")
    median = F.col("median")
    spread = F.col("spread")
    family_size = F.sum(size).over(family_window)

    def weighted_mean(value: Column) -> Column:
        return F.sum(value * size).over(family_window) / family_size

    pooled_stats = {
        "size": family_size,
        "median": weighted_mean(median),
        "spread": F.sqrt(
            weighted_mean(spread**2 + median**2) - weighted_mean(median) ** 2
        ),
    }
    stats = {
        name: F.when(size < MIN_PEERS, pooled_stat).otherwise(F.col(name))
        for name, pooled_stat in pooled_stats.items()
    }
    return baselines.withColumns(
        {"rarity": F.sqrt(F.ln(F.max(size).over(family_window) / size)), **stats}
    )


def anomaly_scores(fact: DataFrame) -> DataFrame:
    """Return each trip's signed deviations, their combined `anomaly_score`, and its `main_factor`.

    Deviations are in units of the peer group's spread. The route deviation grows as the route gets
    rarer relative to the most frequent route from the same pickup zone.
    """
    trips = _with_measures(fact)
    measure_columns = [
        name for name in trips.columns if name.endswith(("_value", "_peers"))
    ]
    trips = materialize(
        trips.select(*_OUTPUT_COLUMNS, *measure_columns), "measured-trips"
    )
    baselines = materialize(
        _with_pooled_baselines(_compute_peer_baselines(trips)), "trip-norms"
    )

    for index, factor in enumerate(_MEASURED_FACTORS):
        factor_baselines = broadcast_if_small(baselines).filter(
            F.col("factor") == index
        )
        factor_baselines = factor_baselines.withColumnRenamed(
            "rarity", f"{factor}_rarity"
        )
        trips = (
            trips.join(
                factor_baselines, F.col(f"{factor}_peers") == F.col("peers"), "left"
            )
            .withColumn(f"{factor}_deviation", _deviation(F.col(f"{factor}_value")))
            .drop(*baselines.columns)
        )

    deviation_columns = {
        factor: f"{factor}_deviation" for factor in (*_MEASURED_FACTORS, "route")
    }
    score = F.sqrt(
        reduce(add, (F.col(name) * F.col(name) for name in deviation_columns.values()))
    )
    is_main = {
        factor: F.abs(name) == F.col("largest")
        for factor, name in deviation_columns.items()
    }
    return (
        trips.withColumnRenamed("distance_rarity", "route_deviation")
        .withColumn("largest", F.greatest(*map(F.abs, deviation_columns.values())))
        .select(
            *_OUTPUT_COLUMNS,
            *deviation_columns.values(),
            score.alias("anomaly_score"),
            first_matching_name(is_main).alias("main_factor"),
        )
    )


def _deviation(value: Column) -> Column:
    """Return the robust z-score of a value against the baseline joined to its row."""
    z_score = (value - F.col("median")) / F.col("spread")
    return (
        F.when(value.isNull(), IMPLAUSIBLE_DEVIATION)
        .when(F.col("size") < MIN_PEERS, 0.0)
        .otherwise(z_score)
    )
