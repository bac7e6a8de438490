"""Array and regex column expressions that have no built-in Spark equivalent."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often it is referenced."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def nested_literal(value: object, spark_type: str) -> Column:
    """Build a nested literal that is sent to the JVM in one call and constant-folded there."""
    return F.from_json(F.lit(json.dumps(value)), spark_type)


def greater(a: Column, b: Column) -> Column:
    """Wrap `greatest` in the two-parameter signature that higher-order functions require."""
    return F.greatest(a, b)


def prefix_scan(
    values: Column, zero: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the exclusive prefix scan of `values`, followed by the overall total.

    `combine` must be associative. Appending to an array copies it, so the scan runs in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(starts, lambda start: F.slice(items, start, _BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        prefixes = F.slice(scan(totals, zero), 1, F.size(blocks))
        scanned = F.zip_with(
            blocks,
            prefixes,
            lambda block, prefix: F.slice(scan(block, prefix), 1, _BLOCK_SIZE),
        )
        return F.flatten(scanned)

    return bind_once(bind_once(values, split_into_blocks), scan_blocks)


def match_spans(
    text: Column,
    pattern: Column,
    last_group: int = 0,
    measure: Callable[[Column], Column] = F.length,
) -> Column:
    """Return the `start` and `end` of the leftmost non-overlapping matches, which must be non-empty.

    With `last_group`, each span covers that capture group, which must end the match; `match_start`
    is where the whole match begins. Offsets are in the unit of `measure`, and are computed as a
    cumulative sum of the lengths of the matches and the gaps between them.
    """
    segments = F.arrays_zip(
        F.split(text, pattern).alias("gap"),
        F.regexp_extract_all(text, pattern, 0).alias("match"),
        F.regexp_extract_all(text, pattern, last_group).alias("group"),
    )

    def compute_spans(matches: Column) -> Column:
        lengths = F.transform(
            matches, lambda segment: measure(segment["gap"]) + measure(segment["match"])
        )
        ends = F.slice(
            prefix_scan(lengths, F.lit(0), lambda a, b: a + b), 2, F.size(matches)
        )
        return F.zip_with(
            matches,
            ends,
            lambda segment, end: F.struct(
                (end - measure(segment["group"])).alias("start"),
                end.alias("end"),
                (end - measure(segment["match"])).alias("match_start"),
            ),
        )

    return bind_once(
        F.filter(segments, lambda segment: segment["match"].isNotNull()), compute_spans
    )
