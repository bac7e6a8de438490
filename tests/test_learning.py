"""Evaluate the machine learning models on held-out trips."""

import math
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from flagfall.learning.anomalies import anomaly_scores
from flagfall.learning.forecast import backtest_demand, forecast_demand
from flagfall.learning.holdout import get_metrics_table, split_by_date, train_and_score
from flagfall.learning.regressions import duration_regression, fare_regression
from flagfall.learning.tipping import TipClassifier
from flagfall.learning.zone_profiles import cluster_zones
from flagfall.queries import predictions, sql
from flagfall.session import create_local_df
from flagfall.sources.warehouse import ANALYTICS
from tests.builders import make_fact_df, make_route_trips, make_trip, values
from tests.compare import collect_rows, run_sql

CUTOFF = date(2024, 10, 1)


def to_pandas(df):
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def city(data_dirs):
    columns, rows = run_sql(sql.statement("fct_trips"), data_dirs["medium"])
    fact_pdf = pd.DataFrame(rows, columns=list(columns))
    fact_pdf["duration_seconds"] = (
        fact_pdf.dropoff_at - fact_pdf.pickup_at
    ) // timedelta(seconds=1)
    return fact_pdf


@pytest.mark.parametrize(
    ("query", "actual", "predicted", "limit"),
    [
        (predictions.fare_model, "fare_amount", "predicted_fare", 0.1),
        (predictions.duration_model, "duration_seconds", "predicted_seconds", 0.4),
    ],
)
def test_regressions_outperform_median_baseline(
    spark, data_dirs, city, query, actual, predicted, limit
):
    scored_pdf = to_pandas(query(spark, data_dirs["medium"]))
    is_train = city.pickup_date < CUTOFF
    assert sorted(scored_pdf[actual]) == sorted(city[actual][~is_train])
    baseline_mae = (scored_pdf[actual] - city[actual][is_train].median()).abs().mean()
    assert (
        scored_pdf[actual] - scored_pdf[predicted]
    ).abs().mean() < limit * baseline_mae


def test_tip_classifier_auc_exceeds_threshold(spark, data_dirs, city):
    scored_pdf = to_pandas(predictions.tip_model(spark, data_dirs["medium"]))
    is_eligible = (
        (city.payment_type_id == 1) & (city.fare_amount > 0) & city.tip_amount.notna()
    )
    holdout_pdf = city[is_eligible & (city.pickup_date >= CUTOFF)]
    assert sorted(scored_pdf.generous) == sorted(
        5 * holdout_pdf.tip_amount >= holdout_pdf.fare_amount
    )
    positives, negatives = (
        scored_pdf.probability[scored_pdf.generous == label].values
        for label in (True, False)
    )
    assert (np.sign(positives[:, None] - negatives).mean() + 1) / 2 > 0.7


@pytest.mark.parametrize("model", [fare_regression, duration_regression, TipClassifier])
def test_edge_case_trips_are_scored_without_label_leakage(spark, warehouse, model):
    train_rows = [
        make_trip(seconds=60 * n, trip_distance=n, fare_amount=3.0 * n)
        for n in range(1, 30)
    ]
    train_rows += [
        make_trip(vendorid=2, fare_amount=math.inf),
        make_trip(vendorid=3, fare_amount=1e300),
    ]
    edge_case = {
        "vendorid": None,
        "ratecodeid": 2**60,
        "passenger_count": None,
        "pulocationid": 265,
    }
    label_overrides = {
        fare_regression: {"fare_amount": 900.0},
        duration_regression: {"seconds": 20000},
        TipClassifier: {"tip_amount": 0.0},
    }

    def predict(**overrides):
        holdout_rows = [
            make_trip("2024-10-01", **overrides),
            make_trip("2024-11-01", **edge_case, **overrides),
        ]
        splits = split_by_date(make_fact_df(spark, train_rows + holdout_rows), CUTOFF)
        scored_df = train_and_score(warehouse, model(), *splits, CUTOFF)
        return [
            value for _, value in values(scored_df, "pickup_at", scored_df.columns[-1])
        ]

    original_predictions = predict()
    assert len(original_predictions) == 2 and all(
        0 <= value <= 21600 for value in original_predictions
    )
    assert predict(**label_overrides[model]) == pytest.approx(original_predictions)
    assert (
        get_metrics_table(warehouse).read().select("location").distinct().count() == 2
    )


@pytest.mark.parametrize("scale", [1, 100])
def test_fare_regression_fits_arbitrary_tariffs_despite_outliers(
    spark, warehouse, scale
):
    def make_tariff_trips(day):
        tariffs = {1: (3, 2.5), 500: (40, 9.0), -7: (70, 0.0)}
        return [
            make_trip(
                day,
                60 * n + code,
                ratecodeid=code,
                trip_distance=n,
                fare_amount=fare * scale,
            )
            for code, (base, per_mile) in tariffs.items()
            for n in range(1, 91)
            for fare in [base + per_mile * n]
        ]

    outliers = [
        make_trip(vendorid=power, fare_amount=10.0**power) for power in (7, 9, 30, 308)
    ]
    fact_df = make_fact_df(
        spark,
        make_tariff_trips("2024-01-01") + outliers + make_tariff_trips("2024-11-01"),
    )
    splits = split_by_date(fact_df, CUTOFF)
    scored_pdf = to_pandas(
        train_and_score(warehouse, fare_regression(), *splits, CUTOFF)
    )
    baseline_mae = (
        (scored_pdf.fare_amount - scored_pdf.fare_amount.median()).abs().mean()
    )
    assert (
        scored_pdf.fare_amount - scored_pdf.predicted_fare
    ).abs().mean() < 0.02 * baseline_mae


def test_tip_classifier_distinguishes_large_vendor_ids(spark, warehouse):
    rows = [
        make_trip(day, seconds, vendorid=vendor, tip_amount=tip)
        for day in ("2024-01-01", "2024-11-01")
        for vendor, tip in ((700, 0.0), (800, 5.0))
        for seconds in range(1, 400)
    ]
    splits = split_by_date(make_fact_df(spark, rows), CUTOFF)
    scored_df = train_and_score(warehouse, TipClassifier(), *splits, CUTOFF)
    probabilities = dict(values(scored_df, "vendor_id", "probability"))
    assert probabilities[700] < 0.1 and probabilities[800] > 0.9


@pytest.mark.parametrize("model", [fare_regression, TipClassifier])
def test_model_trains_on_single_trip(spark, warehouse, model):
    fact_df = make_fact_df(spark, [make_trip(), make_trip("2024-12-01")])
    [row] = collect_rows(
        train_and_score(warehouse, model(), *split_by_date(fact_df, CUTOFF), CUTOFF)
    )
    assert row[-1] == pytest.approx(float(row[-2]), abs=0.01)


def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dirs, city):
    forecast_pdf = to_pandas(
        predictions.zone_demand_forecast(spark, data_dirs["medium"])
    )
    counts = city.groupby(["pickup_location_id", "pickup_date"]).size().to_dict()
    train_zones = {zone for zone, day in counts if day < date(2024, 12, 1)}
    assert (
        len(forecast_pdf)
        == len(forecast_pdf.groupby(["zone_id", "forecast_date"]))
        == 14 * len(train_zones)
    )
    for zone, day, _, actual, naive in forecast_pdf.itertuples(index=False):
        assert actual == counts.get((zone, day), 0)
        assert naive == counts.get((zone, date(2024, 11, 24 + (day.day - 1) % 7)), 0)
    errors = forecast_pdf[["predicted_trips", "naive_trips"]].sub(
        forecast_pdf.actual_trips, axis=0
    )
    model_rmse, naive_rmse = np.sqrt((errors**2).mean())
    assert model_rmse < 0.8 * naive_rmse and forecast_pdf.predicted_trips.min() >= 0


def test_backtest_extends_weekly_pattern_without_using_future_data(spark, warehouse):
    start = datetime(2024, 12, 1)
    days = [start - timedelta(days=lag) for lag in range(1, 22)]
    rows = [make_trip(day, vendorid=n) for day in days for n in range(day.weekday())]
    rows += [make_trip(start, vendorid=n, pulocationid=1 + n % 2) for n in range(50)]
    forecast_df = backtest_demand(
        warehouse, make_fact_df(spark, rows), start.date(), 14
    )
    predicted = dict(values(forecast_df, "forecast_date", "predicted_trips"))
    assert forecast_df.count() == 14
    assert predicted == pytest.approx({day: day.weekday() for day in predicted})


@pytest.mark.parametrize(
    "in_season, slack", [(90_000, 0.001), (30_000, 0.005), (250_000, 0.005)]
)
def test_forecast_repeats_prior_year_seasonal_shift(spark, in_season, slack):
    start = date(2024, 12, 1)
    trips_by_lag = {
        lag: in_season if 350 < lag <= 364 else 100_000 for lag in range(1, 400)
    }
    rows = [
        {"zone_id": 1, "day": start - timedelta(lag), "trips": trips_by_lag[lag]}
        for lag in trips_by_lag
    ]
    daily_df = create_local_df(
        spark, rows, {"zone_id": "int", "day": "date", "trips": "bigint"}
    )
    predicted = values(forecast_demand(daily_df, start, 14), "predicted_trips")
    assert predicted == pytest.approx([in_season] * 14, rel=slack)


def test_zones_are_assigned_to_nearest_centroid(spark, data_dirs, city):
    clusters_pdf = to_pandas(
        predictions.zone_profile_clusters(spark, data_dirs["medium"])
    )
    clusters_pdf = clusters_pdf.set_index("zone_id").sort_index()
    counts = pd.crosstab(city.pickup_location_id, city.pickup_hour)
    counts = counts[counts.sum(axis=1) >= 30]
    assert clusters_pdf.trips.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    assert all(
        zones.min() == cluster_id
        for cluster_id, zones in clusters_pdf.groupby("cluster_id").groups.items()
    )
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assert len(centroids) == 4 and clusters_pdf.distance.values == pytest.approx(
        distances.min(axis=1)
    )
    assert (clusters_pdf.distance**2).sum() < 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize(
    ("hours", "clusters"), [((8, 8), [1, 1]), ((8, 9, 8, 22), [1, 2, 1, 4])]
)
def test_cluster_count_is_capped_at_distinct_profile_count(
    spark, warehouse, hours, clusters
):
    rows = [
        make_trip(datetime(2024, 1, 1, hour, minute), pulocationid=zone)
        for zone, hour in enumerate(hours, start=1)
        for minute in range(30)
    ]
    clusters_df = cluster_zones(
        warehouse, make_fact_df(spark, rows + make_route_trips({(9, 9): 29}))
    )
    assert [
        row[1:] for row in values(clusters_df, "zone_id", "cluster_id", "distance")
    ] == [(cluster, 0.0) for cluster in clusters]
    assert warehouse.find(ANALYTICS, "zone_type_centres").count() == len(set(clusters))


def test_injected_anomalies_get_highest_scores(spark):
    anomalies = {
        "distance": {"trip_distance": 40.0},
        "duration": {"seconds": 15},
        "fare": {"fare_amount": math.inf},
        "tip": {"tip_amount": 80.0},
        "route": {"dolocationid": 99},
    }
    anomaly_rows = [
        make_trip(vendorid=100 + n, **overrides)
        for n, overrides in enumerate(anomalies.values())
    ]
    scores_pdf = to_pandas(
        anomaly_scores(
            make_fact_df(spark, make_route_trips({(1, 2): 200}) + anomaly_rows)
        )
    )
    top_pdf = scores_pdf.nlargest(len(anomalies), "anomaly_score").sort_values(
        "vendor_id"
    )
    assert list(top_pdf.vendor_id) == [100, 101, 102, 103, 104]
    assert list(top_pdf.main_factor) == list(anomalies)


def test_anomaly_score_increases_with_outlier_magnitude(spark):
    fares = [1e6, 1e12, 1e300, math.inf]
    anomaly_rows = [
        make_trip(vendorid=100 + n, fare_amount=fare) for n, fare in enumerate(fares)
    ]
    scores_df = anomaly_scores(
        make_fact_df(spark, make_route_trips({(1, 2): 200}) + anomaly_rows)
    )
    ranked = values(scores_df.where("vendor_id >= 100"), "anomaly_score", "fare_amount")
    assert list(dict(ranked).values()) == fares


def test_every_trip_gets_a_finite_anomaly_score(spark, data_dirs):
    scores_pdf = to_pandas(predictions.trip_anomaly_scores(spark, data_dirs["awkward"]))
    assert len(scores_pdf) == len(
        run_sql(sql.statement("fct_trips"), data_dirs["awkward"])[1]
    )
    assert np.isfinite(scores_pdf.anomaly_score).all()
