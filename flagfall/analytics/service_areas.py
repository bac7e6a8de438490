"""Cluster zones into service areas with dense internal traffic by greedy modularity optimization.

In each iteration, Spark uses the zone graph's edges to compute the best move for every zone or
every whole area. Only the area assignments and those moves, at most 265 of each, reach the driver.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flagfall.functions.identity import ROUTE_KEY
from flagfall.functions.zones import lookup_by_zone
from flagfall.session import cached
from flagfall.sources.scratch import materialize

_MIN_GAIN = 1e-9

AreaMapping = Mapping[int, int]


class _Move(NamedTuple):
    """A candidate move of `unit` (a zone or a whole area) into `area`, with its modularity `gain`."""

    gain: float
    unit: int
    area: int


class _Clustering(NamedTuple):
    areas: AreaMapping
    modularity: float
    zone_moves: list[_Move]
    area_moves: list[_Move]


def service_areas(fact: DataFrame, zones: DataFrame) -> DataFrame:
    """Assign each zone to a service area, identified by the area's lowest zone ID.

    The modularity is at least that of grouping by borough, and is a local optimum: neither moving
    one zone nor merging two areas improves it.
    """
    origin, destination = map(F.col, ROUTE_KEY)
    edges = (
        fact.filter(origin != destination)
        .groupBy(F.least(*ROUTE_KEY).alias("low"), F.greatest(*ROUTE_KEY).alias("high"))
        .agg(F.count("*").alias("trips"))
        .selectExpr("stack(2, low, high, high, low) AS (zone_id, neighbour)", "trips")
    )
    edges = materialize(edges, "zone-links")
    # A zero-weight self-loop gives each zone an affinity to its own area, even with no trips to it.
    self_loops = edges.selectExpr(
        "zone_id", "zone_id AS neighbour", "0L AS trips"
    ).distinct()
    with cached(materialize(edges.union(self_loops), "zone-links")) as edges:
        degrees_df = edges.groupBy("zone_id").agg(F.sum("trips").alias("trip_ends"))
        nodes_df = degrees_df.join(zones, "zone_id", "left").select(
            "zone_id", "trip_ends", "borough"
        )
        nodes = sorted(nodes_df.collect())
        degrees = {zone: degree for zone, degree, _ in nodes}
        boroughs = _label_by_min_zone({zone: borough for zone, _, borough in nodes})
        areas = _find_best_clustering(edges, degrees, boroughs) if nodes else {}
    return degrees_df.select(
        "zone_id", lookup_by_zone(areas, "zone_id", "int").alias("area_id"), "trip_ends"
    )


def _label_by_min_zone(groups: Mapping[int, object]) -> AreaMapping:
    min_zone_by_group = {groups[zone]: zone for zone in sorted(groups, reverse=True)}
    return {zone: min_zone_by_group[group] for zone, group in groups.items()}


def _find_best_clustering(
    edges: DataFrame, degrees: Mapping[int, int], boroughs: AreaMapping
) -> AreaMapping:
    """Optimize from singleton clusters, restarting from the boroughs if they beat the result."""
    singletons = _evaluate_clustering(edges, degrees, {zone: zone for zone in degrees})
    best = _optimize_modularity(edges, degrees, singletons)
    by_borough = _evaluate_clustering(edges, degrees, boroughs)
    if best.modularity < by_borough.modularity:
        best = _optimize_modularity(edges, degrees, by_borough)
    return best.areas


def _optimize_modularity(
    edges: DataFrame, degrees: Mapping[int, int], clustering: _Clustering
) -> _Clustering:
    """Apply batches of moves until no move improves modularity.

    If a batch does not improve it, retry with the higher-gain half. A single move always does.
    """
    while moves := clustering.zone_moves or clustering.area_moves:
        unit_by_zone = (
            {zone: zone for zone in degrees}
            if clustering.zone_moves
            else clustering.areas
        )
        while True:
            candidate = _evaluate_clustering(
                edges, degrees, _apply_moves(clustering.areas, unit_by_zone, moves)
            )
            if (
                candidate.modularity > clustering.modularity + _MIN_GAIN
                or len(moves) == 1
            ):
                break
            moves = moves[: len(moves) // 2]
        clustering = candidate
    return clustering


def _apply_moves(
    areas: AreaMapping, unit_by_zone: AreaMapping, moves: Sequence[_Move]
) -> AreaMapping:
    """Apply moves in descending order of gain, skipping those that would only swap singletons."""
    area_by_unit = {unit_by_zone[zone]: area for zone, area in areas.items()}
    area_sizes = Counter(area_by_unit.values())
    vacated_areas = set()
    target_areas = set()
    for _, unit, target in moves:
        source = area_by_unit[unit]
        is_singleton = area_sizes[source] == 1
        if target in vacated_areas or (is_singleton and source in target_areas):
            continue
        area_by_unit[unit] = target
        target_areas.add(target)
        if is_singleton:
            vacated_areas.add(source)
    return _label_by_min_zone(
        {zone: area_by_unit[unit] for zone, unit in unit_by_zone.items()}
    )


def _evaluate_clustering(
    edges: DataFrame, degrees: Mapping[int, int], areas: AreaMapping
) -> _Clustering:
    """Compute a clustering's modularity and improving moves (highest gain first) in one job."""
    affinities = _compute_area_affinities(edges, degrees, areas).collect()

    def get_improving_moves(for_areas: bool) -> list[_Move]:
        # A moved zone loses its affinity to its current area; a merged area keeps its internal trips.
        moves = (
            _Move(
                best_other["pull"] - (0.0 if is_area else own_affinity),
                unit,
                best_other["area"],
            )
            for is_area, unit, own_affinity, best_other in affinities
            if is_area == for_areas and best_other
        )
        return sorted((move for move in moves if move.gain > _MIN_GAIN), reverse=True)

    modularity = sum(row["home"] for row in affinities if row["is_area"]) / 2
    return _Clustering(
        areas, modularity, get_improving_moves(False), get_improving_moves(True)
    )


def _compute_area_affinities(
    edges: DataFrame, degrees: Mapping[int, int], areas: AreaMapping
) -> DataFrame:
    """Compute each unit's affinity to its own area (`home`) and to the best other area (`away`).

    A unit is a zone or a whole area. Affinity (`pull`) is the share of all trips that run between
    the unit and an area, minus the share expected by chance.
    """
    total_degree = sum(degrees.values())
    area_degrees = Counter()
    for zone, area in areas.items():
        area_degrees[area] += degrees[zone]

    is_area, unit, area, is_own_area = map(
        F.col, ("is_area", "unit", "area", "at_home")
    )
    unit_degree = F.when(is_area, lookup_by_zone(area_degrees, unit)).otherwise(
        lookup_by_zone(degrees, unit)
    )
    other_degree = lookup_by_zone(area_degrees, area) - F.when(
        is_own_area & ~is_area, unit_degree
    ).otherwise(0)
    affinity = (
        (F.col("trips") - unit_degree * other_degree / total_degree) * 2 / total_degree
    )
    source_unit = F.when(is_area, lookup_by_zone(areas, "zone_id", "int")).otherwise(
        F.col("zone_id")
    )
    return (
        edges.withColumn("is_area", F.explode(F.lit([False, True])))
        .groupBy(
            is_area,
            source_unit.alias("unit"),
            lookup_by_zone(areas, "neighbour", "int").alias("area"),
        )
        .agg(F.sum("trips").alias("trips"))
        .withColumn("at_home", area == lookup_by_zone(areas, unit, "int"))
        .withColumn("pull", affinity)
        .groupBy(is_area, unit)
        .agg(
            F.sum(F.when(is_own_area, F.col("pull"))).alias("home"),
            F.max(F.when(~is_own_area, F.struct("pull", area))).alias("away"),
        )
    )
