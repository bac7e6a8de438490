"""Test the iterative graph algorithms against single-machine reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest

from flagfall.analytics.near_duplicates import resend_clusters
from flagfall.analytics.network import flow_rank, travel_times
from flagfall.analytics.service_areas import service_areas
from flagfall.operators.components import connected_components
from flagfall.queries import graphs, sql
from flagfall.session import create_local_df
from tests.builders import make_fact_df, make_route_trips, make_trip, values
from tests.compare import assert_same_rows, collect_rows, run_sql


def get_route_metrics(data_dir, columns):
    routes_sql = sql.statement("route_statistics")
    statement = (
        f"SELECT pickup_location_id, dropoff_location_id, {columns} FROM ({routes_sql})"
    )
    return run_sql(statement, data_dir)[1]


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def expected_ranks(route_counts):
    zones = sorted({zone for route in route_counts for zone in route})
    trips = np.array([[route_counts.get((a, b), 0) for b in zones] for a in zones])
    out_degrees = trips.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degrees > 0, trips / np.maximum(out_degrees, 1), 1 / len(zones)
    )
    scores = np.linalg.solve(
        np.eye(len(zones)) - 0.85 * transitions.T, np.full(len(zones), 0.15)
    )
    columns = (trips.sum(axis=1), trips.sum(axis=0), scores / len(zones))
    return list(zip(zones, *(column.tolist() for column in columns), strict=True))


def expected_travel_times(leg_seconds):
    cost = np.full((266, 266), np.inf)
    for route, seconds in leg_seconds.items():
        cost[route] = seconds * 1000 + 1
    for via in range(266):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    reachable = (route for route in map(tuple, np.argwhere(np.isfinite(cost)).tolist()))
    return [
        (*r, *divmod(int(cost[r]), 1000), leg_seconds.get(r))
        for r in reachable
        if r[0] != r[1]
    ]


def assert_locally_optimal(areas_df, route_counts, boroughs):
    weights = np.zeros((266, 266))
    for (a, b), trips in route_counts.items():
        weights[[a, b], [b, a]] += trips * (a != b)
    degrees = weights.sum(axis=1)
    modularity_matrix = (
        weights - np.outer(degrees, degrees) / degrees.sum()
    ) / degrees.sum()

    def group_zones(labels):
        return [
            [zone for zone in labels if labels[zone] == label]
            for label in set(labels.values())
        ]

    def sum_modularity(zones_a, zones_b):
        return modularity_matrix[np.ix_(zones_a, zones_b)].sum()

    areas = dict(values(areas_df, "zone_id", "area_id"))
    assert values(areas_df, "zone_id", "trip_ends") == [
        (z, n) for z, n in enumerate(degrees) if n
    ]
    assert all(areas[zones[0]] == min(zones) for zones in group_zones(areas))
    by_borough = group_zones({zone: boroughs.get(zone) for zone in areas})
    modularity = sum(sum_modularity(zones, zones) for zones in group_zones(areas))
    assert (
        modularity >= sum(sum_modularity(zones, zones) for zones in by_borough) - 1e-9
    )
    assert all(
        sum_modularity(a, b) < 1e-8 for a, b in combinations(group_zones(areas), 2)
    )
    for zone, area in areas.items():
        gains = {
            areas[zones[0]]: sum_modularity([zone], zones)
            for zones in group_zones(areas)
        }
        gains[area] -= modularity_matrix[zone, zone]
        assert max(gains.values()) < gains[area] + 1e-8


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, 1000 + n) for n in range(1, 200)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(170)
    ]
    edges_df = create_local_df(
        spark, [{"a": a, "b": b} for a, b in edges * 2], {"a": "int", "b": "int"}
    )
    actual = values(connected_components(edges_df), "node", "component")
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert [node for node, _ in actual] == sorted(expected)
    assert all(component in expected[node] for node, component in actual)
    assert len({component for _, component in actual}) == len(set(expected.values()))


def test_resend_clusters_match_brute_force_pairwise_comparison(spark):
    rng = random.Random(3)
    start = datetime(1969, 12, 31, 23, 59)
    offsets = (-1e-6, 0, 0, 1e-6)
    trip_times = {
        tuple(
            start + timedelta(seconds=base + rng.randrange(100) + rng.choice(offsets))
            for base in (0, 500)
        )
        for _ in range(220)
    }
    rows = [
        make_trip(pickup, tpep_dropoff_datetime=dropoff, vendorid=None)
        for pickup, dropoff in trip_times
    ]
    matching_pairs = [
        (a, b)
        for a, b in combinations(trip_times, 2)
        if max(abs(a[0] - b[0]), abs(a[1] - b[1])) <= timedelta(seconds=5)
    ]
    expected = [
        (
            None,
            *times,
            1,
            2,
            16.0,
            len(cluster),
            *min(cluster),
            16.0,
            times == min(cluster),
        )
        for times, cluster in find_connected_components(
            trip_times, matching_pairs
        ).items()
        if len(cluster) > 1
    ]
    other_key_rows = [rows[0] | {"vendorid": 1}, rows[0] | {"dolocationid": 3}]
    assert_same_rows(
        collect_rows(resend_clusters(make_fact_df(spark, rows + other_key_rows))),
        expected,
    )


def test_flow_rank_handles_dangling_node_self_loop_and_source_node(spark):
    route_counts = {(1, 2): 3, (2, 1): 1, (2, 2): 2, (2, 265): 1, (7, 1): 1}
    ranks_df = flow_rank(make_fact_df(spark, make_route_trips(route_counts)))
    assert_same_rows(collect_rows(ranks_df), expected_ranks(route_counts))


def test_zone_flow_rank_query_matches_reference(spark, data_dirs):
    route_counts = {
        (a, b): trips
        for a, b, trips in get_route_metrics(data_dirs["awkward"], "trips")
    }
    actual = collect_rows(graphs.zone_flow_rank(spark, data_dirs["awkward"]))
    assert_same_rows(actual, expected_ranks(route_counts))


def test_travel_times_follow_long_paths_and_break_ties_by_fewest_legs(spark):
    leg_seconds = {(zone, zone + 1): 10 for zone in range(1, 20)} | {
        (1, 3): 20,
        (1, 9): 500,
        (9, 4): 0,
    }
    rows = [
        row
        for leg, seconds in leg_seconds.items()
        for row in make_route_trips({leg: 3}, seconds + 0.5)
    ]
    rows += make_route_trips({(20, 1): 2, (5, 5): 3})
    assert_same_rows(
        collect_rows(travel_times(make_fact_df(spark, rows))),
        expected_travel_times(leg_seconds),
    )


def test_zone_travel_times_query_matches_reference(spark, data_dirs):
    routes = get_route_metrics(data_dirs["medium"], "trips, median_seconds")
    leg_seconds = {
        (a, b): seconds for a, b, trips, seconds in routes if a != b and trips >= 3
    }
    actual = collect_rows(graphs.zone_travel_times(spark, data_dirs["medium"]))
    assert_same_rows(actual, expected_travel_times(leg_seconds))


@pytest.mark.parametrize("seed", range(2))
def test_service_areas_are_locally_optimal_on_sparse_graph(spark, seed):
    rng = random.Random(seed)
    route_counts = Counter((rng.randint(1, 40), rng.randint(1, 40)) for _ in range(70))
    boroughs = {zone: rng.choice([None, "a", "A"]) for zone in range(1, 30)}
    zone_rows = [{"zone_id": zone, "borough": name} for zone, name in boroughs.items()]
    zones_df = create_local_df(
        spark, zone_rows, {"zone_id": "bigint", "borough": "string"}
    )
    assert_locally_optimal(
        service_areas(make_fact_df(spark, make_route_trips(route_counts)), zones_df),
        route_counts,
        boroughs,
    )


def test_zone_service_areas_query_is_locally_optimal(spark, data_dirs):
    data_dir = data_dirs["medium"]
    route_counts = {
        (a, b): trips for a, b, trips in get_route_metrics(data_dir, "trips")
    }
    boroughs = dict(run_sql("SELECT locationid, borough FROM taxi_zones", data_dir)[1])
    assert_locally_optimal(
        graphs.zone_service_areas(spark, data_dir), route_counts, boroughs
    )
