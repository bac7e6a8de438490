"""Graph queries over zones and trips."""

from pyspark.sql import DataFrame, SparkSession

from flagfall.analytics import chains, near_duplicates, network, service_areas
from flagfall.queries.inputs import trips, read_zones


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the pickup-to-dropoff graph.

    `score` uses a damping factor of 0.85, and scores sum to 1. Unlike a dropoff count, it also
    weights trips by the rank of their origin zone.
    """
    return network.flow_rank(trips(spark, data_dir))


def zone_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips.

    Each route with at least three trips is an edge weighted by its median duration. For each
    connected pair, returns the shortest time, the number of `legs`, and the direct time if any.
    """
    return network.travel_times(trips(spark, data_dir))


def zone_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas by community detection, as an alternative to boroughs.

    Each area is identified by its lowest zone ID. Modularity is at least that of the boroughs, and
    cannot be improved by moving one zone or merging two areas.
    """
    return service_areas.service_areas(
        trips(spark, data_dir), read_zones(spark, data_dir)
    )


def near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate trips that were probably resent with clock drift.

    These trips have distinct keys in the fact table. Trips with the same vendor and route are
    linked if both timestamps match within five seconds, and clusters are the connected components.
    Each member is returned with its cluster's size and earliest (lead) trip.
    """
    return near_duplicates.resend_clusters(trips(spark, data_dir))


def cab_trip_chains(
    spark: SparkSession, data_dir: str, wait_seconds: int = 1800
) -> DataFrame:
    """Build trip chains that one cab could have driven, to estimate fares per chain and idle time.

    A cab stays available in its dropoff zone for up to `wait_seconds`. Each trip is assigned to the
    longest-waiting cab of the same vendor in its pickup zone, or starts a new chain if there is none.
    """
    return chains.trip_chains(trips(spark, data_dir), wait_seconds)
