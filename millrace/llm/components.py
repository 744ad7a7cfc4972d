"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.scratch import ScratchSpace


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return one ``(node, label)`` row per 64-bit node id in the undirected edges ``(a, b)``.

    Two nodes share a label if and only if they are connected, and the label is a node of their
    component. Nodes with no edge to another node are omitted.

    Each iteration maps every node to the node with the lowest hash among itself and its
    neighbours. This is expected to eliminate a constant fraction of the nodes, so chains converge
    in O(log n) iterations. Only partial aggregates and splittable joins are used, so a high-degree
    node does not need a dedicated task.
    """
    a, b = F.col("a"), F.col("b")
    edges = scratch.write(edges.select(a, b).where(a != b))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mappings.append(
            scratch.write(_label_by_min_neighbour(edges, seed=len(mappings)))
        )
        mapped = relabel(relabel(edges, mappings[-1], "a"), mappings[-1], "b").where(
            a != b
        )
        contracted = mapped.select(
            F.least(a, b).alias("a"), F.greatest(a, b).alias("b")
        ).distinct()
        previous_edges = edges
        edges = scratch.write(contracted)
        scratch.drop(previous_edges)

    labels = mappings[-1] if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings[:-1]):
        labels = relabel(mapping, labels, "label")
    labels = scratch.write(labels)
    scratch.drop(edges, *mappings)
    return labels


def relabel(df: DataFrame, labels: DataFrame, node_col: str) -> DataFrame:
    """Replace the nodes in ``node_col`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(labels.toDF(node_col, "new_label"), node_col, "left")
    return joined.withColumn(node_col, F.coalesce("new_label", node_col)).select(
        df.columns
    )


def _label_by_min_neighbour(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(node: Column) -> Column:
        return F.xxhash64(node, F.lit(seed))

    node, other = F.col("node"), F.col("other")
    adjacency = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    )
    is_leaf = (F.min(other) == F.max(other)).alias("is_leaf")
    min_neighbours = adjacency.groupBy(node).agg(
        F.min_by(other, hash_node(other)).alias("other"), is_leaf
    )
    # Merging all leaves collapses a star in one iteration. Only do so on alternate iterations,
    # or an isolated pair would swap labels forever.
    should_merge = (hash_node(other) < hash_node(node)) | (
        F.col("is_leaf") & F.lit(seed % 2 == 0)
    )
    return min_neighbours.select(
        node, F.when(should_merge, other).otherwise(node).alias("label")
    )
