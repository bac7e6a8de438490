"""Detect trips resent with clock drift, which exact-key deduplication misses.

Two trips with the same blocking key (`lane`: vendor and route) match if their pickup and dropoff
times both differ by at most the tolerance. To avoid pairwise comparison, trips are bucketed into a
grid over pickup and dropoff time, with cells as wide as the tolerance. All trips in a cell match
each other, and any other match is between adjacent cells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.functions.clock import (
    MICROS_PER_SECOND,
    to_ordinal_micros,
    to_ordinal_seconds,
)
from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.numbers import integer_divide
from flagfall.functions.validity import MAX_TRIP_SECONDS, MAX_ZONE_ID
from flagfall.operators.components import connected_components
from flagfall.sources.scratch import materialize

_SURVIVOR_ORDER = ("pickup_at", "dropoff_at", "total_amount")

# (pickup, dropoff) bucket offsets to half of a cell's neighbours; symmetry covers the other half.
_NEIGHBOR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))

# Sentinel for a null vendor id, outside the 32-bit int range.
_NULL_VENDOR_ID = 2**31


def resend_clusters(fact: DataFrame, tolerance_seconds: int = 5) -> DataFrame:
    """Return every trip that has a near-duplicate, with its cluster's size and lead trip."""
    trips = fact.select(*NATURAL_KEY, _blocking_key().alias("lane"))
    candidates = _filter_candidate_trips(trips, tolerance_seconds)
    trips = materialize(
        _assign_grid_cells(candidates, tolerance_seconds), "crowded-trips"
    )
    components = connected_components(_find_cell_edges(trips), within=["lane"])
    cells = (
        trips.groupBy("cell", "lane")
        .agg(
            F.count("*").alias("trips"),
            F.min(F.struct(*_SURVIVOR_ORDER)).alias("first"),
        )
        .join(components.withColumnRenamed("node", "cell"), ["cell", "lane"], "left")
        .withColumn("cluster", F.coalesce("component", "cell"))
    )
    cells = materialize(cells, "cells")
    clusters = (
        cells.groupBy("cluster", "lane")
        .agg(F.sum("trips").alias("cluster_size"), F.min("first").alias("lead"))
        .filter(F.col("cluster_size") > 1)
    )
    # Materialize first: AQE only splits a skewed join key if neither side ends in an aggregation.
    cluster_cells = cells.join(materialize(clusters, "clusters"), ["cluster", "lane"])
    return trips.join(cluster_cells, ["cell", "lane"]).select(
        *NATURAL_KEY,
        "cluster_size",
        *(F.col(f"lead.{name}").alias(f"lead_{name}") for name in _SURVIVOR_ORDER),
        (F.struct(*_SURVIVOR_ORDER) == F.col("lead")).alias("is_lead"),
    )


def _blocking_key() -> Column:
    """Encode vendor and route as a single integer."""
    vendor_id = F.coalesce("vendor_id", F.lit(_NULL_VENDOR_ID))
    radix = MAX_ZONE_ID + 1
    return (vendor_id * radix + F.col("pickup_location_id")) * radix + F.col(
        "dropoff_location_id"
    )


def _encode_cell_id[Slot: (Column, int)](
    pickup_bucket: Slot, dropoff_bucket: Slot
) -> Slot:
    """Encode a cell or cell offset as one integer. The multiplier exceeds any trip duration."""
    return pickup_bucket * 2 * MAX_TRIP_SECONDS + dropoff_bucket


def _filter_candidate_trips(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Keep trips that share a `lane` with another trip in the same or an adjacent pickup bucket.

    This prunes many trips early. The blocking key and bucket are hashed into a single integer; a
    collision only adds a false-positive candidate.
    """
    bucket = integer_divide(to_ordinal_seconds("pickup_at"), tolerance_seconds)
    bucket += F.shiftright(F.xxhash64("lane"), 1)
    boundary = F.col("border")
    candidate_buckets = (
        trips.select(F.explode(F.array(bucket, bucket + 1)).alias("border"))
        .groupBy(boundary)
        .count()
        .filter(F.col("count") > 1)
        .select(F.explode(F.array(boundary - 1, boundary)).alias("crowded_slot"))
    )
    # An inner join on distinct buckets is not pushed below the deduplication of a derived fact
    # table, so both sides can reuse the deduplication shuffle.
    return trips.join(
        candidate_buckets.distinct().hint("rebalance"), bucket == F.col("crowded_slot")
    )


def _assign_grid_cells(trips: DataFrame, tolerance_seconds: int) -> DataFrame:
    """Add each trip's grid `cell` and its offsets from the cell origin in microseconds."""
    cell_width = tolerance_seconds * MICROS_PER_SECOND
    pickup = to_ordinal_micros("pickup_at")
    dropoff = to_ordinal_micros("dropoff_at")
    return trips.select(
        *NATURAL_KEY,
        "lane",
        _encode_cell_id(
            integer_divide(pickup, cell_width), integer_divide(dropoff, cell_width)
        ).alias("cell"),
        (pickup % cell_width).alias("pickup_offset"),
        (dropoff % cell_width).alias("dropoff_offset"),
    )


def _find_cell_edges(trips: DataFrame) -> DataFrame:
    """Return the pairs of adjacent cells, `a` and `b`, that contain matching trips.

    With offsets signed by the direction from `a` to `b`, a trip in `b` matches a trip in `a` if and
    only if neither of its offsets is greater. A running minimum detects such trips.
    """
    stack_rows = [
        f"{_encode_cell_id(p, d)}, {p}, {d}, {in_b}"
        for p, d in _NEIGHBOR_OFFSETS
        for in_b in (False, True)
    ]
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (step, by_pickup, by_dropoff, in_b)"
    running_window = Window.partitionBy("a", "b", "lane").orderBy("along_pickup")
    return (
        trips.selectExpr("*", stack_expr)
        .selectExpr(
            "if(in_b, cell - step, cell) AS a",
            "if(in_b, cell, cell + step) AS b",
            "lane",
            "in_b",
            "pickup_offset * by_pickup AS along_pickup",
            "dropoff_offset * by_dropoff AS along_dropoff",
        )
        .groupBy("a", "b", "lane", "along_pickup")
        .agg(
            F.expr("max(along_dropoff) FILTER (WHERE NOT in_b) AS highest_in_a"),
            F.expr("min(along_dropoff) FILTER (WHERE in_b) AS lowest_in_b"),
        )
        .withColumn(
            "linked", F.min("lowest_in_b").over(running_window) <= F.col("highest_in_a")
        )
        .filter("linked")
        .select("a", "b", "lane")
        .distinct()
    )
