"""Test percentiles, sketches and samples against exact results."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flagfall.analytics.sampling import stratified_sample
from flagfall.operators.order_statistics import exact_percentiles
from flagfall.queries import estimates, sql
from flagfall.queries.inputs import trips
from flagfall.session import create_local_df
from tests.builders import values
from tests.compare import collect_rows, run_sql

FACT_SUBQUERY = f"({sql.statement('fct_trips')})"


def test_percentiles_are_exact_for_closely_spaced_values(spark):
    rng = random.Random(4)
    groups = [
        [5.0],
        [0.0, -0.0, 5e-324, 1e-300, 1e308, math.inf, math.inf],
        [round(rng.expovariate(0.1), 2) for _ in range(1000)],
        [1 + rng.random() * 10.0 ** -rng.randrange(5, 16) for _ in range(1000)],
    ]
    rows = [
        {"key": key, "value": value}
        for key, group in enumerate(groups)
        for value in group
    ]
    df = create_local_df(spark, rows, {"key": "int", "value": "double"})
    percents = [1, 40, 50, 100]
    percentiles_df = exact_percentiles(df, ["key"], F.lit(percents))
    assert values(percentiles_df, "key", "percent", "size", "value") == [
        (
            key,
            percent,
            len(group),
            sorted(group)[math.ceil(percent * len(group) / 100) - 1],
        )
        for key, group in enumerate(groups)
        for percent in percents
    ]


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_fare_quantile_rank_error_is_within_half_a_percent(spark, data_dirs, data):
    query = (
        f"SELECT pickup_location_id, list_sort(list(fare_amount)) FROM {FACT_SUBQUERY}"
    )
    fares_by_zone = dict(
        run_sql(f"{query} GROUP BY ROLLUP (pickup_location_id)", data_dirs[data])[1]
    )
    actual = collect_rows(estimates.approx_fare_quantiles(spark, data_dirs[data]))
    assert len(actual) == len(fares_by_zone)
    for zone, size, *quantiles in actual:
        fares = fares_by_zone[zone]
        assert size == len(fares)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((probability - 0.005) * size)
            max_rank = math.ceil((probability + 0.005) * size)
            assert (
                fares[max(min_rank, 1) - 1]
                <= estimate
                <= fares[min(max_rank, size) - 1]
            )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_approx_distinct_route_counts_are_within_five_percent(spark, data_dirs, data):
    query = f"""
        SELECT period, count(*), count(DISTINCT (pickup_location_id, dropoff_location_id))
        FROM (SELECT *, unnest([pickup_date::varchar, strftime(pickup_date, '%Y-%m'), 'all'])
            AS period FROM {FACT_SUBQUERY})
        GROUP BY period"""
    expected = sorted(run_sql(query, data_dirs[data])[1])
    actual = sorted(
        collect_rows(estimates.approx_distinct_routes(spark, data_dirs[data]))
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=0.05, abs=2
    )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_stratified_sample_contains_one_percent_of_each_zone(spark, data_dirs, data):
    sample_df = estimates.stratified_trip_sample(spark, data_dirs[data])
    fact_rows = run_sql(
        f"SELECT {', '.join(sample_df.columns[:-1])} FROM {FACT_SUBQUERY}",
        data_dirs[data],
    )[1]
    zone_sizes = Counter(row[3] for row in fact_rows)
    sample_rows = collect_rows(sample_df)
    quotas = {zone: math.ceil(size / 100) for zone, size in zone_sizes.items()}
    assert (
        Counter(row[3] for row in set(sample_rows))
        == Counter(row[3] for row in sample_rows)
        == quotas
    )
    assert {row[:-1] for row in sample_rows} <= set(fact_rows)
    assert all(row[-1] == zone_sizes[row[3]] / quotas[row[3]] for row in sample_rows)


def test_stratified_sample_is_deterministic_and_unbiased(spark, data_dirs):
    fact_df = trips(spark, data_dirs["medium"], "trip_distance")
    sample_df = stratified_sample(fact_df, seed=1, percent=20)
    keys = values(sample_df, "trip_key")
    assert (
        values(
            stratified_sample(fact_df.repartition(3), seed=1, percent=20), "trip_key"
        )
        == keys
    )
    assert values(stratified_sample(fact_df, seed=2, percent=20), "trip_key") != keys

    measures = (F.col("trip_distance"), F.col("pickup_hour"), F.month("pickup_date"))
    estimated_totals = sample_df.agg(
        *(F.sum(measure * F.col("weight")) for measure in measures)
    ).first()
    assert list(estimated_totals) == pytest.approx(
        list(fact_df.agg(*map(F.sum, measures)).first()), rel=0.04
    )
