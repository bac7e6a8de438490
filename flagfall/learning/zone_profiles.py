"""Cluster zones into types, such as office or nightlife, by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.concurrency import run_concurrently
from flagfall.functions.clock import HOURS_PER_DAY
from flagfall.sources.scratch import materialize
from flagfall.sources.warehouse import ANALYTICS, Warehouse

MIN_ZONE_TRIPS = 30
NUM_ZONE_CLUSTERS = 4
_NUM_RESTARTS = 4


def build_hourly_profiles(fact: DataFrame) -> DataFrame:
    """Return total `trips` and their hourly shares (`profile`) for each zone with enough trips."""
    trip_count = F.col("count")
    hourly_shares = (
        F.sum(F.when(F.col("pickup_hour") == hour, trip_count).otherwise(0))
        / F.sum(trip_count)
        for hour in range(HOURS_PER_DAY)
    )
    return (
        fact.groupBy(F.col("pickup_location_id").alias("zone_id"), "pickup_hour")
        .count()
        .groupBy("zone_id")
        .agg(F.sum(trip_count).alias("trips"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("trips") >= MIN_ZONE_TRIPS)
    )


def cluster_zones(
    warehouse: Warehouse, fact: DataFrame, num_clusters: int = NUM_ZONE_CLUSTERS
) -> DataFrame:
    """Store the centroids, and return each zone's cluster and distance to its centroid.

    A cluster's ID is its lowest zone ID.
    """
    profiles = materialize(build_hourly_profiles(fact), "zone-profiles")
    clustered = _assign_clusters(profiles, num_clusters)
    mean_profile = F.array(
        *(F.avg(F.col("profile")[hour]) for hour in range(HOURS_PER_DAY))
    )
    centroids = clustered.groupBy("group").agg(
        F.min("zone_id").alias("cluster_id"), mean_profile.alias("centre")
    )
    centroids = warehouse.store(ANALYTICS, "zone_type_centres", centroids)
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "group").select(
        "zone_id", "trips", "cluster_id", distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means from several seeds, preferring the fewest empty clusters, then the lowest cost."""
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("group", F.xxhash64("profile"))

    features_df = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        params = {
            "k": num_clusters,
            "seed": seed,
            "initSteps": num_clusters,
            "maxIter": 300,
            "tol": 1e-9,
        }
        return KMeans(predictionCol="group", **params).fit(features_df)

    models = run_concurrently(profiles.sparkSession, fit, range(_NUM_RESTARTS))
    best_model = min(
        models, key=lambda m: (m.summary.clusterSizes.count(0), m.summary.trainingCost)
    )
    return best_model.transform(features_df)
