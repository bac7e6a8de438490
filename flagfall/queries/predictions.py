"""Machine learning queries. Predictive models are evaluated on a time-based holdout set."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from flagfall.learning import anomalies, forecast, regressions, tipping, zone_profiles
from flagfall.learning.holdout import train_and_score
from flagfall.queries.inputs import create_warehouse, trips, split_trips_at

HOLDOUT_START = date(2024, 10, 1)


def fare_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each trip's expected fare, for auditing the fares in new months.

    Fits and saves a regression on distance and duration per rate code, using trips before `cutoff`.
    Returns each holdout trip with its actual fare and `predicted_fare`.
    """
    splits = split_trips_at(
        spark, data_dir, cutoff, "trip_distance", "rate_code_id", "fare_amount"
    )
    return train_and_score(
        create_warehouse(spark), regressions.fare_regression(), *splits, cutoff
    )


def duration_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict trip duration from features available at pickup.

    Trains on the route, distance and pickup hour of trips before `cutoff`. Returns each holdout
    trip with its actual duration and `predicted_seconds`.
    """
    splits = split_trips_at(spark, data_dir, cutoff, "trip_distance")
    return train_and_score(
        create_warehouse(spark), regressions.duration_regression(), *splits, cutoff
    )


def tip_model(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Estimate the probability that a rider paying by card tips at least 20% of the fare.

    Trains on card trips before `cutoff`. Returns each holdout card trip with its predicted
    `probability` and its actual label, `generous`.
    """
    splits = split_trips_at(
        spark, data_dir, cutoff, "payment_type_id", "fare_amount", "tip_amount"
    )
    return train_and_score(
        create_warehouse(spark), tipping.TipClassifier(), *splits, cutoff
    )


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2024, 12, 1), days: int = 14
) -> DataFrame:
    """Forecast daily pickups per zone for `days` days from `start`, using only earlier trips.

    Each forecast is returned with the actual trip count and a seasonal naive baseline: the count
    for the same weekday in the week before `start`.
    """
    return forecast.backtest_demand(
        create_warehouse(spark), trips(spark, data_dir), start, days
    )


def zone_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster zones into four types, such as office or nightlife, by hourly pickup profile.

    Runs k-means on the 24 hourly pickup shares of zones with at least 30 trips and saves the
    centroids. `distance` measures how far a zone is from its cluster's centroid.
    """
    return zone_profiles.cluster_zones(create_warehouse(spark), trips(spark, data_dir))


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip, to detect errors that rule-based checks miss.

    Distance, duration, fare and tip are each compared with similar trips, and the route with other
    routes from the same zone. `anomaly_score` combines the five deviations, and `main_factor`
    identifies the largest.
    """
    return anomalies.anomaly_scores(trips(spark, data_dir, "fare_amount", "tip_amount"))
