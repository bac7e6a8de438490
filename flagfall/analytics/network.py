"""Graph analytics over zones. Trips are aggregated to routes once, before any iteration."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flagfall.analytics.routes import compute_route_medians
from flagfall.functions.clock import trip_seconds
from flagfall.functions.identity import ROUTE_KEY
from flagfall.functions.numbers import integer_divide
from flagfall.functions.validity import MAX_ZONE_ID
from flagfall.functions.zones import lookup_by_zone
from flagfall.session import cached
from flagfall.sources.scratch import materialize

DAMPING = 0.85
_RANK_TOLERANCE = 1e-11

MIN_LEG_TRIPS = 3
# Path cost is seconds * _LEG_RADIX + legs, so a single min() orders by time, then by leg count.
_LEG_RADIX = 2 * MAX_ZONE_ID


def flow_rank(fact: DataFrame) -> DataFrame:
    """Compute each zone's PageRank, with routes as edges weighted by trip count."""
    origin, destination = map(F.col, ROUTE_KEY)
    trip_count = F.col("count")
    zone = F.col("zone_id")
    # A zone has at most 265 inbound edges, which bounds the collected list.
    inbound_edge = F.struct(origin.alias("origin"), "share")
    zones = (
        fact.groupBy(*ROUTE_KEY)
        .count()
        .withColumn(
            "share", trip_count / F.sum(trip_count).over(Window.partitionBy(origin))
        )
        .withColumn(
            "zone_id", F.explode(F.array_distinct(F.array(origin, destination)))
        )
        .groupBy(zone)
        .agg(
            F.sum(F.when(zone == origin, trip_count).otherwise(0)).alias("pickups"),
            F.sum(F.when(zone == destination, trip_count).otherwise(0)).alias(
                "dropoffs"
            ),
            F.collect_list(F.when(zone == destination, inbound_edge)).alias("inbound"),
        )
    )
    with cached(materialize(zones, "zone-flows")) as zones:
        scores = _compute_pagerank(zones)
    return zones.select(
        zone, "pickups", "dropoffs", lookup_by_zone(scores, zone).alias("score")
    )


def _compute_pagerank(zones: DataFrame) -> dict[int, float]:
    """Run power iteration. Edges stay on the executors; only scores are collected to the driver."""
    zone_ids = [zone_id for (zone_id,) in zones.select("zone_id").collect()]
    scores = {zone_id: 1 / len(zone_ids) for zone_id in zone_ids}
    while scores:
        inflow = F.aggregate(
            "inbound",
            F.lit(0.0),
            lambda acc, edge: acc
            + edge["share"] * lookup_by_zone(scores, edge["origin"]),
        )
        damped_inflow = dict(zones.select("zone_id", inflow * DAMPING).collect())
        teleport = (1 - sum(damped_inflow.values())) / len(zone_ids)
        prev_scores, scores = scores, {
            zone_id: damped_inflow[zone_id] + teleport for zone_id in zone_ids
        }
        if (
            sum(abs(scores[zone_id] - prev_scores[zone_id]) for zone_id in zone_ids)
            < _RANK_TOLERANCE
        ):
            break
    return scores


def travel_times(fact: DataFrame) -> DataFrame:
    """Compute all-pairs shortest travel times over routes with at least `MIN_LEG_TRIPS` trips.

    Unreachable pairs are omitted. Each iteration self-joins the current shortest paths, doubling
    the maximum number of legs. Once no shortest path reaches that maximum, longer paths cannot
    improve the result.
    """
    cost = F.col("cost")
    direct_routes = (
        compute_route_medians(fact, trip_seconds(), MIN_LEG_TRIPS)
        .select(*ROUTE_KEY, F.col("median").cast("bigint"))
        .toDF("from_zone", "to_zone", "direct_seconds")
        .filter(F.col("from_zone") != F.col("to_zone"))
    )
    key_cols = ["from_zone", "to_zone"]
    best_paths = direct_routes.select(
        *key_cols, (F.col("direct_seconds") * _LEG_RADIX + 1).alias("cost")
    )
    # The paths fit in one partition, but the join fans out, so repartition before it.
    num_partitions = min(fact.sparkSession.sparkContext.defaultParallelism, MAX_ZONE_ID)
    max_legs = 1
    while not (frontier := best_paths.filter(cost % _LEG_RADIX == max_legs)).isEmpty():
        # Safe to broadcast: at most 265 x 264 rows of three numeric columns.
        onward_paths = F.broadcast(best_paths.toDF("via", "to_zone", "onward_cost"))
        candidate_paths = (
            frontier.toDF("from_zone", "via", "cost")
            .repartition(num_partitions, "from_zone")
            .join(onward_paths, "via")
            .filter(F.col("from_zone") != F.col("to_zone"))
            .select(*key_cols, cost + F.col("onward_cost"))
        )
        best_paths = (
            best_paths.union(candidate_paths)
            .groupBy(key_cols)
            .agg(F.min(cost).alias("cost"))
        )
        best_paths = materialize(best_paths, "chains")
        max_legs *= 2
    return best_paths.join(direct_routes, key_cols, "left").select(
        *key_cols,
        integer_divide(cost, _LEG_RADIX).alias("best_seconds"),
        (cost % _LEG_RADIX).cast("int").alias("legs"),
        "direct_seconds",
    )
