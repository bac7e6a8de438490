"""Infer chains of trips that a single cab could have driven, since the source has no cab id.

Each vendor's cabs join a FIFO queue in their dropoff zone and expire after a timeout. Each pickup
is matched to the longest-waiting cab. The rule is sequential, but no queue is replayed in a single
task: matches are computed with running counts and a parallel prefix scan over blocks of events.

Chains are then resolved locally within slices of consecutive trips, and only those that cross a
slice boundary need a distributed join. The number of shuffles per trip is therefore independent of
chain length.

Functions that run on executors are nested, so the package need not be installed there.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.functions.clock import MICROS_PER_SECOND, to_ordinal_micros
from flagfall.functions.identity import NATURAL_KEY
from flagfall.functions.numbers import integer_divide
from flagfall.operators.joins import broadcast_if_small, skew_join
from flagfall.operators.scans import (
    compose_clamp_steps,
    with_clamped_state,
    with_running_totals,
)
from flagfall.sources.scratch import materialize

# Sort order for events with equal timestamps. It makes both ends of the wait window inclusive.
_ARRIVES, _PICKS_UP, _GIVES_UP = _KINDS = range(3)

_BLOCK_EVENTS = 2500
_SLICE_TRIPS = 500_000
_ROWS_PER_TASK = 1_000_000


def trip_chains(fact: DataFrame, wait_seconds: int = 1800) -> DataFrame:
    """Return each trip's `chain_id`, `trip_no`, `chain_trips` and preceding `idle_seconds`.

    The chain id is the sequence number of its first arrival, which is independent of partitioning.
    """
    trips = _with_surrogate_key(fact)
    trip_count = trips.count()
    blocks = _with_queue_state(_event_blocks(trips, trip_count, wait_seconds))
    arrivals = blocks.select("arrived_before", F.posexplode("ending")).selectExpr(
        "col AS trip", "arrived_before + pos + 1 AS arrival"
    )
    segments = _build_chain_segments(
        trips, _link_previous_trips(blocks), arrivals, trip_count
    )

    idle_seconds = integer_divide(
        to_ordinal_micros("pickup_at") - to_ordinal_micros("free_at"), MICROS_PER_SECOND
    )
    complete_chains = segments.where("piece IS NULL").select(
        *NATURAL_KEY, "first_arrival", "piece_no", "piece_trips", "idle_seconds"
    )
    partial_chains = segments.where("piece IS NOT NULL")
    stitched_chains = partial_chains.join(
        broadcast_if_small(_stitch_segments(partial_chains)), "piece"
    ).select(
        *NATURAL_KEY,
        "chain_id",
        (F.col("behind") + F.col("piece_no")).alias("trip_no"),
        "chain_trips",
        F.coalesce("idle_seconds", idle_seconds).alias("idle_seconds"),
    )
    return stitched_chains.union(complete_chains).withColumn(
        "chain_id", F.col("chain_id").cast("string")
    )


def _num_partitions(df: DataFrame, row_count: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK
    )


def _with_surrogate_key(fact: DataFrame) -> DataFrame:
    """Return each natural key with a numeric surrogate key, `trip`, in the same sort order."""
    partitioned_df = fact.select(*NATURAL_KEY).repartitionByRange(*NATURAL_KEY)
    sorted_df = partitioned_df.sortWithinPartitions(*NATURAL_KEY)
    return materialize(
        sorted_df.withColumn("trip", F.monotonically_increasing_id()), "trips"
    )


def _event_blocks(trips: DataFrame, trip_count: int, wait_seconds: int) -> DataFrame:
    """Return one row per `block` of consecutive events, with its `ending` and `starting` trips.

    Queues are FIFO, so a queue's state is the number of departed cabs. A pickup sets that to
    min(max(departed, `expired`) + 1, `arrived`). Subtracting `pickups` reduces the update to a
    clamp, whose bounds `lows` and `highs` are relative to the start of the block.
    """

    def make_event(zone_col: str, event_time: Column, kind: int) -> Column:
        trip_id = F.lit(0).cast("bigint") if kind == _GIVES_UP else F.col("trip")
        fields = {
            "zone": F.col(zone_col),
            "at": event_time,
            "kind": F.lit(kind),
            "trip": trip_id,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_EVENTS):
                event_ids, kinds, trip_ids = (
                    c.to_numpy() for c in batch.slice(start, _BLOCK_EVENTS)
                )
                arrived, pickups, expired = (
                    np.cumsum(kinds == kind) for kind in _KINDS
                )
                is_pickup = kinds == _PICKS_UP
                arrays = {
                    "ending": trip_ids[kinds == _ARRIVES],
                    "starting": trip_ids[is_pickup],
                    "lows": (expired - pickups + 1)[is_pickup],
                    "highs": (arrived - pickups)[is_pickup],
                }
                totals = {
                    "arrived": arrived[-1:],
                    "pickups": pickups[-1:],
                    "expired": expired[-1:],
                }
                arrays = {
                    name: pa.array([values], pa.list_(pa.int64()))
                    for name, values in arrays.items()
                }
                yield pa.record_batch({"block": event_ids[:1], **totals, **arrays})

    dropoff_micros = to_ordinal_micros("dropoff_at")
    events = F.array(
        make_event("dropoff_location_id", dropoff_micros, _ARRIVES),
        make_event("pickup_location_id", to_ordinal_micros("pickup_at"), _PICKS_UP),
        make_event(
            "dropoff_location_id",
            dropoff_micros + wait_seconds * MICROS_PER_SECOND,
            _GIVES_UP,
        ),
    )
    sort_cols = ["vendor_id", "zone", "at", "kind", "trip"]
    blocks = (
        trips.select("vendor_id", F.inline(events))
        .repartitionByRange(
            _num_partitions(trips, len(_KINDS) * trip_count), *sort_cols
        )
        .sortWithinPartitions(*sort_cols)
        .select(F.monotonically_increasing_id().alias("place"), "kind", "trip")
        .mapInArrow(
            pack_blocks,
            "block bigint, arrived bigint, pickups bigint, expired bigint, ending array<bigint>,"
            " starting array<bigint>, lows array<bigint>, highs array<bigint>",
        )
    )
    return materialize(blocks, "cab-events")


def _with_queue_state(blocks: DataFrame) -> DataFrame:
    """Add the cumulative event counts and the clamp `state` at the start of each block.

    Counts need no reset between queues, because every queue is empty after its last event.
    """
    count_cols = ("arrived", "pickups", "expired")
    increments = {
        "index": F.lit(1),
        **{f"{name}_before": F.col(name) for name in count_cols},
    }
    offsets = with_running_totals(
        blocks.select("block", *count_cols), ["block"], increments
    ).select(
        "block",
        *(
            (F.col(name) - increment).alias(name)
            for name, increment in increments.items()
        ),
    )
    offsets = materialize(offsets, "block-starts")
    blocks = blocks.join(broadcast_if_small(offsets), "block")

    def to_global_bounds(low: Column, high: Column) -> Column:
        return F.struct(
            (low + F.col("expired_before") - F.col("pickups_before")).alias("low"),
            (high + F.col("arrived_before") - F.col("pickups_before")).alias("high"),
        )

    steps = blocks.select(
        "index", F.zip_with("lows", "highs", to_global_bounds).alias("steps")
    )
    steps = materialize(
        steps.select("index", *compose_clamp_steps("steps")), "block-steps"
    )
    states = with_clamped_state(steps, steps.count()).select("index", "state")
    return blocks.join(broadcast_if_small(materialize(states, "block-states")), "index")


def _link_previous_trips(blocks: DataFrame) -> DataFrame:
    """Return each `trip` that is matched to a waiting cab, with that cab's `previous` trip.

    A `cab` is identified by its arrival sequence number. Matches within a block are resolved
    locally; only cabs still waiting at the end of their block require a join.
    """

    def make_batch(**columns: np.ndarray) -> pa.RecordBatch:
        nulls = pa.nulls(max(map(len, columns.values())), pa.int64())
        return pa.record_batch(
            dict.fromkeys(("trip", "previous", "cab"), nulls) | columns
        )

    def match_pickups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            row for batch in batches for row in batch.to_pandas().itertuples()
        ):
            lows = block.lows + block.expired_before - block.pickups_before
            highs = block.highs + block.arrived_before - block.pickups_before
            states = [block.state]
            for low, high in zip(lows.tolist(), highs.tolist(), strict=True):
                states.append(min(max(states[-1], low), high))
            states = np.array(states)
            departed = states + block.pickups_before + np.arange(len(states))
            is_matched = np.maximum(states[:-1], lows) <= highs
            trips = block.starting[is_matched]
            cabs = departed[1:][is_matched]
            first_cab = block.arrived_before + 1
            is_local = cabs >= first_cab
            block_cabs = first_cab + np.arange(len(block.ending))
            is_waiting = block_cabs > max(
                departed[-1], block.expired_before + block.expired
            )
            yield make_batch(
                trip=trips[is_local], previous=block.ending[cabs[is_local] - first_cab]
            )
            yield make_batch(trip=trips[~is_local], cab=cabs[~is_local])
            yield make_batch(
                previous=block.ending[is_waiting], cab=block_cabs[is_waiting]
            )

    links = blocks.mapInArrow(match_pickups, "trip bigint, previous bigint, cab bigint")
    links = materialize(links, "cab-links")
    cross_block_links = links.where("cab IS NOT NULL")
    pickups = cross_block_links.where("trip IS NOT NULL").drop("previous")
    waiting_cabs = cross_block_links.where("trip IS NULL").drop("trip")
    return (
        links.where("cab IS NULL")
        .unionByName(pickups.join(waiting_cabs, "cab"))
        .drop("cab")
    )


def _build_chain_segments(
    trips: DataFrame, links: DataFrame, arrivals: DataFrame, trip_count: int
) -> DataFrame:
    """Assign each trip to a segment, the part of its chain that lies within one slice.

    Each trip gets its position (`piece_no`) and the segment's length (`piece_trips`) and
    `first_arrival`. `idle_seconds` is null for a segment's first trip. If the chain spans several
    slices, `piece` is the id of that first trip, and the last trip references any `next_piece`.
    """

    def build_segments(trip_table: pa.Table, link_table: pa.Table) -> pa.Table:
        trip_table = trip_table.sort_by("trip")
        size = len(trip_table)
        base_id = trip_table["trip"][0].as_py()
        edges, arrival_table = (
            link_table.select(["trip", name]).drop_null()
            for name in ("previous", "arrival")
        )
        dst, src = (edges[name].to_numpy() - base_id for name in ("trip", "previous"))
        is_inbound, is_outbound = src < 0, dst >= size
        is_internal = ~(is_inbound | is_outbound)
        parent = np.arange(size)
        next_segment = np.full(size, -1)
        parent[dst[is_internal]] = src[is_internal]
        next_segment[src[is_outbound]] = dst[is_outbound] + base_id

        root = parent
        depth = (parent != np.arange(size)).astype(np.int64)
        for _ in range(size.bit_length()):
            root, depth = root[root], depth + depth[root]
        is_partial = np.zeros(size, bool)
        is_partial[dst[is_inbound]] = is_partial[root[src[is_outbound]]] = True
        pickup, dropoff = (
            trip_table[name].cast("int64").to_numpy()
            for name in ("pickup_at", "dropoff_at")
        )
        idle_seconds = (pickup - dropoff[parent]) // MICROS_PER_SECOND
        return pa.table(
            {
                **{name: trip_table[name] for name in NATURAL_KEY},
                "first_arrival": arrival_table.sort_by("trip")["arrival"].take(root),
                "piece": pa.array(root + base_id, mask=~is_partial[root]),
                "piece_no": depth + 1,
                "piece_trips": np.bincount(root)[root],
                "idle_seconds": pa.array(idle_seconds, mask=depth == 0),
                "next_piece": pa.array(next_segment, mask=next_segment < 0),
            }
        )

    trip_slice, previous_slice = (
        F.expr(f"{name} DIV {_SLICE_TRIPS}") for name in ("trip", "previous")
    )
    link_slices = F.explode(
        F.array_distinct(F.array(trip_slice, F.coalesce(previous_slice, trip_slice)))
    )
    grouped_trips, grouped_links = (
        df.withColumn("slice", slice_id)
        .repartition(_num_partitions(trips, trip_count), "slice")
        .groupBy("slice")
        for df, slice_id in (
            (trips, trip_slice),
            (links.unionByName(arrivals, True), link_slices),
        )
    )
    segments = grouped_trips.cogroup(grouped_links).applyInArrow(
        build_segments,
        f"{trips.drop('trip').schema.toDDL()}, first_arrival bigint, piece bigint,"
        " piece_no bigint, piece_trips bigint, idle_seconds bigint, next_piece bigint",
    )
    return materialize(segments, "chain-pieces")


def _stitch_segments(partial_chains: DataFrame) -> DataFrame:
    """Return each segment's chain id, offset, chain length and preceding dropoff (`free_at`)."""
    predecessors = partial_chains.where("next_piece IS NOT NULL").selectExpr(
        "next_piece AS piece",
        "piece AS previous",
        "piece_trips AS gap",
        "dropoff_at AS free_at",
    )
    segments = partial_chains.where("piece_no = 1").select(
        "piece", "piece_trips", "first_arrival"
    )
    offsets = _compute_segment_offsets(
        materialize(segments.join(predecessors, "piece", "left"), "cut-pieces")
    )
    chains = offsets.groupBy("first").agg(
        F.count("*").alias("count"),
        F.min_by("first_arrival", "behind").alias("chain_id"),
        F.sum("piece_trips").alias("chain_trips"),
    )
    offsets = offsets.drop("piece_trips", "first_arrival")
    return materialize(skew_join(offsets, chains, "first", "count"), "joined-pieces")


def _compute_segment_offsets(segments: DataFrame) -> DataFrame:
    """Find each segment's root (`first`) and offset in trips (`behind`) by pointer jumping."""
    offsets = segments.selectExpr(
        "piece",
        "coalesce(previous, piece) AS first",
        "coalesce(gap, 0) AS behind",
        "previous IS NULL AS is_settled",
    )
    while not (unresolved := offsets.where("NOT is_settled")).isEmpty():
        ancestors = offsets.toDF("first", "further", "more", "is_settled")
        updated = unresolved.drop("is_settled").join(ancestors, "first")
        updated = updated.selectExpr("piece", "further", "behind + more", "is_settled")
        offsets = materialize(
            offsets.where("is_settled").union(updated), "chain-places"
        )
    return offsets.drop("is_settled").join(segments.drop("previous", "gap"), "piece")
