"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flagfall.sources.scratch import materialize


def connected_components(edges: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Label each `node` of the edges (`a`, `b`) with its `component`, the id of a member node.

    Nodes are integers. Each group defined by the `within` columns is a separate graph.

    In each iteration, every node merges into the node with the lowest hash among itself and its
    neighbors. This shrinks the graph by a constant factor, so even a long chain converges in a
    logarithmic number of iterations.
    """
    mappings = []
    edges = materialize(edges.select("a", "b", *within), "edges")
    while not edges.isEmpty():
        mappings.append(
            materialize(
                _find_representatives(edges, within, salt=len(mappings)), "merges"
            )
        )
        edges = materialize(_contract_edges(edges, mappings[-1], within), "edges")

    # Compose the mappings in reverse so each join is only as large as the graph at that iteration.
    labels = mappings.pop() if mappings else edges.toDF("node", "component", *within)
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final", *within)
        labels = mapping.join(final_labels, ["component", *within], "left").select(
            "node", F.coalesce("final", "component").alias("component"), *within
        )
    return labels


def _find_representatives(
    edges: DataFrame, within: Sequence[str], salt: int
) -> DataFrame:
    """Map each `node` to the `component` it merges into in this iteration."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(salt), column)

    min_hash_endpoint = F.when(hash_node("a") < hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    return (
        edges.withColumn("lower_end", min_hash_endpoint)
        .withColumn("node", F.explode(F.array("a", "b")))
        .groupBy("node", *within)
        .agg(F.min_by("lower_end", hash_node("lower_end")).alias("component"))
        .select("node", "component", *within)
    )


def _contract_edges(
    edges: DataFrame, representatives: DataFrame, within: Sequence[str]
) -> DataFrame:
    """Replace edge endpoints with their representatives, dropping self-loops and duplicates."""
    return (
        edges.join(representatives.toDF("a", "new_a", *within), ["a", *within])
        .join(representatives.toDF("b", "new_b", *within), ["b", *within])
        .filter("new_a <> new_b")
        .selectExpr("least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b", *within)
        .distinct()
    )
