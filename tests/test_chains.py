"""Test trip chaining against a sequential FIFO queue simulation."""

import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from flagfall.analytics.chains import trip_chains
from flagfall.queries.graphs import cab_trip_chains
from flagfall.queries.inputs import trips
from tests.builders import make_fact_df, count_rows_on_disk, make_trip
from tests.compare import collect_rows


def assert_matches_queue_simulation(rows, wait_seconds):
    queues, expected = defaultdict(list), {}
    for order, key in enumerate(
        sorted((row[:6] for row in rows), key=lambda key: key[1:])
    ):
        vendor, pickup, dropoff, origin, destination, _ = key
        queue = queues[vendor, origin]
        queue[:] = sorted(
            cab for cab in queue if (pickup - cab[0]).total_seconds() <= wait_seconds
        )
        expected[key] = (key, 1, None)
        if queue and queue[0][0] <= pickup:
            available_at, _, (head_key, position, _) = queue.pop(0)
            expected[key] = (
                head_key,
                position + 1,
                (pickup - available_at) // timedelta(seconds=1),
            )
        queues[vendor, destination].append((dropoff, order, expected[key]))

    chain_lengths = Counter(head_key for head_key, *_ in expected.values())
    chain_ids = {row[:6]: row[6] for row in rows}
    assert len(set(chain_ids.values())) == len(chain_lengths)
    for row in rows:
        head_key, position, idle_seconds = expected[row[:6]]
        assert row[6:] == (
            chain_ids[head_key],
            position,
            chain_lengths[head_key],
            idle_seconds,
        )


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_cab_trip_chains_match_queue_simulation(spark, data_dirs, data):
    rows = collect_rows(cab_trip_chains(spark, data_dirs[data]))
    assert len(rows) == trips(spark, data_dirs[data]).count()
    assert_matches_queue_simulation(rows, 1800)


@pytest.mark.parametrize("wait_seconds", [0, 180])
def test_chains_match_simulation_with_busy_queues_and_tied_timestamps(
    spark, monkeypatch, wait_seconds
):
    monkeypatch.setattr("flagfall.operators.scans._BLOCK_ROWS", 16)
    rng = random.Random(wait_seconds)
    synthetic_trips = [
        make_trip(
            datetime(2024, 1, 31, 23) + timedelta(minutes=rng.randrange(150)),
            seconds=60 * rng.randint(1, 5),
            vendorid=rng.choice([1, None]),
            pulocationid=rng.randint(1, 2),
            dolocationid=rng.randint(1, 2),
            total_amount=float(n),
        )
        for n in range(1500)
    ]
    rows = collect_rows(trip_chains(make_fact_df(spark, synthetic_trips), wait_seconds))
    assert len(rows) == 1500 and max(row[8] for row in rows) > 8
    assert_matches_queue_simulation(rows, wait_seconds)


def test_queues_and_chains_span_block_and_slice_boundaries(spark, monkeypatch):
    monkeypatch.setattr("flagfall.analytics.chains._BLOCK_EVENTS", 5)
    monkeypatch.setattr("flagfall.analytics.chains._SLICE_TRIPS", 30)
    monkeypatch.setattr("flagfall.operators.joins.BROADCAST_LIMIT_BYTES", 0)
    rng = random.Random(1)
    synthetic_trips = [
        make_trip(
            datetime(2024, 1, 31, 23) + timedelta(seconds=30.25 * rng.randrange(300)),
            seconds=30.25 * rng.randint(1, 20),
            vendorid=rng.choice([1, None]),
            pulocationid=rng.randint(1, 2),
            dolocationid=rng.choice([1, 1, 2]),
            total_amount=float(n),
        )
        for n in range(800)
    ]
    rows = collect_rows(trip_chains(make_fact_df(spark, synthetic_trips), 605))
    assert len(rows) == 800
    assert_matches_queue_simulation(rows, 605)


def test_long_chain_is_not_rewritten_on_each_pointer_doubling_iteration(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(
        "flagfall.sources.scratch._shared_folder", lambda _: str(tmp_path)
    )
    pickup_times = (
        datetime(2024, 1, 1) + timedelta(minutes=15 * n) for n in range(2000)
    )
    rows = collect_rows(
        trip_chains(
            make_fact_df(spark, [make_trip(ts, dolocationid=1) for ts in pickup_times])
        )
    )
    assert sorted(row[7:9] for row in rows) == [(n + 1, 2000) for n in range(2000)]
    assert count_rows_on_disk(str(tmp_path)) < 4 * 2000
