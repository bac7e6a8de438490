"""Distributed prefix scans over a globally ordered table, without a single-partition window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flagfall.session import create_local_df
from flagfall.sources.scratch import materialize

_BLOCK_ROWS = 256
_LOWEST, _HIGHEST = -(1 << 62), 1 << 62


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add the inclusive running total of each integer amount. `order_by` must have no ties."""
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges").withColumns(amounts)
    offsets, cumulative = [], dict.fromkeys(amounts, 0)
    for partition_id, *totals in sorted(
        partitioned_df.groupBy("range").sum(*amounts).collect()
    ):
        offsets.append({"range": partition_id, "start": cumulative})
        cumulative = {
            name: cumulative[name] + total
            for name, total in zip(amounts, totals, strict=True)
        }

    # One row per shuffle partition.
    offsets = create_local_df(
        df.sparkSession, offsets, {"range": "int", "start": "map<string, bigint>"}
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals = {
        name: F.col("start")[name] + F.sum(name).over(window) for name in amounts
    }
    return (
        partitioned_df.join(F.broadcast(offsets), "range")
        .withColumns(running_totals)
        .drop("range", "start")
    )


def with_clamped_state(steps_df: DataFrame, num_steps: int) -> DataFrame:
    """Add the `state` before each of `num_steps` steps, which are numbered by a 0-based `index`.

    The state starts at 0, and each step applies `min(max(state, low), high)`. A block of clamps
    composes into a single clamp, so blocks are reduced recursively and then expanded into rows.
    """
    blocks_df = steps_df.groupBy(F.expr(f"index DIV {_BLOCK_ROWS}").alias("index")).agg(
        F.sort_array(
            F.collect_list(F.struct("index", *steps_df.drop("index").columns))
        ).alias("steps")
    )
    if num_steps > _BLOCK_ROWS:
        blocks_df = materialize(blocks_df, "blocks")
        reduced_df = blocks_df.select("index", *compose_clamp_steps("steps"))
        blocks_df = blocks_df.join(
            with_clamped_state(reduced_df, -(-num_steps // _BLOCK_ROWS)), "index"
        )
    else:
        blocks_df = blocks_df.withColumn("state", F.lit(0).cast("bigint"))
    states = F.aggregate(
        "steps",
        F.array("state"),
        lambda acc, step: F.array_append(
            acc, _apply_clamp_step(F.element_at(acc, -1), step)
        ),
    )
    steps_with_state = F.zip_with(
        "steps", states, lambda step, state: step.withField("state", state)
    )
    return blocks_df.select(F.inline(F.array_compact(steps_with_state)))


def compose_clamp_steps(steps_column: str) -> tuple[Column, Column]:
    """Compose an array of clamp steps into one equivalent step and return its `low` and `high`."""
    low, high = (
        F.aggregate(steps_column, F.lit(bound), _apply_clamp_step)
        for bound in (_LOWEST, _HIGHEST)
    )
    return low.alias("low"), high.alias("high")


def _apply_clamp_step(state: Column, step: Column) -> Column:
    return F.least(F.greatest(state, step["low"]), step["high"])
