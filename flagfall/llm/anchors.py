"""Link 64-bit fingerprints within a small Hamming distance using anchor points.

This follows Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using
MapReduce" (2014). The anchors are the codewords of a Hamming code, whose covering radius is 1.

A single code over all 64 bits would replicate each fingerprint to about ten thousand anchors at
distance 3. Instead, fingerprints are split into just enough blocks that any linked pair differs by
at most one bit in some block, and each block is covered separately. A block's home anchor is the
one within distance 1. The block is replicated to every anchor within distance 1 + 1, which includes
the home anchor of each neighbour. At distance 3 there are two 31-bit blocks with 2**26 anchors
each, and 32 replicas per fingerprint.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.llm.arrays import nested_literal
from flagfall.llm.columnar import concat_ranges, slice_by_size, segment_sums
from flagfall.llm.workers import ship_package
from flagfall.operators.joins import broadcast_if_small
from flagfall.sources.scratch import materialize

_COMPARISON_BATCH_SIZE = 1 << 20


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that connect distinct `fingerprint` values within `max_distance`.

    Each anchor compares its home fingerprints with all fingerprints replicated to it, and emits a
    spanning forest, which has the same connected components as the full set of matching pairs. An
    anchor with more than `tile_size` of either is split into tiles of about that size.
    """
    if not 0 <= max_distance <= 15:
        raise ValueError("the distance must lie between 0 and 15 bits")
    ship_package(fingerprints.sparkSession)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in _rebatch_by_tile(batches):
            is_home = batch["is_home"].to_numpy(zero_copy_only=False)
            a, b = _build_spanning_forest(
                batch["fingerprint"].to_numpy(), is_home, offsets, max_distance
            )
            yield pa.record_batch({"a": a, "b": b})

    return (
        _tile_skewed_anchors(
            replicate_to_anchors(fingerprints, max_distance), tile_size
        )
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("is_home"))
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return one row per `fingerprint` and target `anchor`, with `is_home` marking home anchors."""
    num_blocks = max_distance // 2 + 1
    num_checks = (64 // num_blocks + 1).bit_length() - 1
    width = (1 << num_checks) - 1
    # Bit positions start at 1. A word's syndrome is the XOR of its set bits' positions, and is 0
    # for an anchor. So flipping bit s, or any two bits whose positions XOR to s, reaches an anchor.
    bit_masks = [0, *(1 << shift for shift in range(width))]
    flip_masks = [
        [bit_masks[i] ^ bit_masks[i ^ s] for i in range(width + 1) if i < i ^ s]
        for s in range(width + 1)
    ]
    flip_masks[0] = [0]

    def extract_block(index: int) -> Column:
        return F.shiftrightunsigned("fingerprint", index * width).bitwiseAND(
            (1 << width) - 1
        )

    def parity(check: int) -> Column:
        check_mask = sum(
            bit_masks[position]
            for position in range(width + 1)
            if position >> check & 1
        )
        return F.bit_count(F.col("word").bitwiseAND(check_mask)).bitwiseAND(1)

    syndrome = sum(F.shiftleft(parity(check), check) for check in range(num_checks))
    words = F.posexplode(F.array(*map(extract_block, range(num_blocks)))).alias(
        "block", "word"
    )
    routes = F.posexplode(
        nested_literal(flip_masks, "array<array<bigint>>")[syndrome]
    ).alias("route", "flip")
    return (
        fingerprints.select("fingerprint", words)
        .select("*", routes)
        .select(
            (
                F.col("word").bitwiseXOR(F.col("flip")) * num_blocks + F.col("block")
            ).alias("anchor"),
            (F.col("route") == 0).alias("is_home"),
            "fingerprint",
        )
    )


def _tile_skewed_anchors(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split each skewed anchor into a grid of tiles.

    Each home fingerprint is copied across one row, and every replica down one column. Tile IDs are
    hashes; colliding tiles are compared as one, which loses no edges.
    """
    grid_sizes = replicas.groupBy("anchor").agg(
        F.ceil(F.count_if("is_home") / tile_size).alias("rows"),
        F.ceil(F.count("*") / tile_size).alias("columns"),
    )
    skewed_anchors = broadcast_if_small(
        materialize(grid_sizes.filter("columns > 1"), "crowded-anchors")
    )

    def make_tile(row: Column, column: Column, is_home: Column) -> Column:
        return F.struct(
            F.xxhash64("anchor", row, column).alias("tile"), is_home.alias("is_home")
        )

    def hash_bucket(dimension: str) -> Column:
        return F.pmod(F.xxhash64("fingerprint"), F.col(dimension)) + 1

    def all_buckets(dimension: str) -> Column:
        return F.sequence(F.lit(1), F.col(dimension))

    row_tiles = F.transform(
        all_buckets("columns"),
        lambda column: make_tile(hash_bucket("rows"), column, F.lit(True)),
    )
    column_tiles = F.transform(
        all_buckets("rows"),
        lambda row: make_tile(row, hash_bucket("columns"), F.lit(False)),
    )
    tiles = (
        F.when(
            F.col("rows").isNull(),
            F.array(make_tile(F.lit(0), F.lit(0), F.col("is_home"))),
        )
        .when(F.col("is_home"), F.concat(row_tiles, column_tiles))
        .when(F.col("rows") > 0, column_tiles)
    )
    return replicas.join(skewed_anchors, "anchor", "left").select(
        F.inline(tiles), "fingerprint"
    )


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch sorted rows on tile boundaries, yielding each batch with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tiles = rows["tile"].to_numpy()
        offsets = np.flatnonzero(np.append(True, tiles[1:] != tiles[:-1]))
        yield rows[: offsets[-1]], offsets
        pending = [rows[offsets[-1] :]]
    yield from ((rows, np.array([0, len(rows)])) for rows in pending)


def _build_spanning_forest(
    fingerprints: np.ndarray,
    is_home: np.ndarray,
    offsets: np.ndarray,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Use union-find to pair each linked fingerprint with its component's minimum in this batch.

    Home fingerprints must come first within each tile.
    """
    home_indices = np.flatnonzero(is_home)
    pair_counts = offsets[1:].repeat(segment_sums(is_home, offsets)) - home_indices - 1
    values, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(values))
    bits = fingerprints.view(np.uint64)
    for chunk in slice_by_size(pair_counts, _COMPARISON_BATCH_SIZE):
        left = home_indices[chunk].repeat(pair_counts[chunk])
        right = concat_ranges(home_indices[chunk] + 1, pair_counts[chunk])
        is_match = np.bitwise_count(bits[left] ^ bits[right]) <= max_distance
        a = roots[nodes[left[is_match]]]
        b = roots[nodes[right[is_match]]]
        while (a != b).any():
            np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
            while (roots != roots[roots]).any():
                roots = roots[roots]
            a, b = roots[a], roots[b]
    has_parent = roots != np.arange(len(values))
    return values[roots[has_parent]], values[has_parent]
