"""Connected components of a graph with 64-bit integer node ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from loanloom.operators.skew import skew_aware_join
from loanloom.session import choose_task_count
from loanloom.sources.scratch import materialize

# Target (minimum, maximum) number of edges per task.
EDGES_PER_TASK = (20_000, 2_000_000)


def contract_local_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a task's edges to one per non-root node, linking it to the smallest node in its local component."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_leaf = nodes[roots] != nodes
    return nodes[roots][is_leaf], nodes[is_leaf]


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``left``, ``right``) edges with a representative node of its ``component``.

    Each iteration merges every node into the lowest-hash member of its neighbourhood, which shrinks any
    graph by a constant factor (Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local
    Contractions", 2018). Neighbour lists are never collected, so high-degree nodes are not a bottleneck.
    Each iteration is materialized, so an executor failure recomputes at most that iteration, and the
    task count shrinks with the graph.
    """
    iterations: list[tuple[DataFrame, int]] = []
    remaining_df = materialize(_distinct_edges(edges_df))
    while n_edges := remaining_df.count():
        n_tasks = choose_task_count(edges_df.sparkSession, n_edges, *EDGES_PER_TASK)
        mapping_df = materialize(
            _find_min_neighbours(remaining_df, seed=len(iterations)).coalesce(n_tasks)
        )
        contracted_df = _relabel_nodes(
            _relabel_nodes(remaining_df, "left", mapping_df), "right", mapping_df
        )
        remaining_df = materialize(_distinct_edges(contracted_df).coalesce(n_tasks))
        iterations.append((mapping_df, n_tasks))

    components_df = (
        iterations.pop()[0] if iterations else remaining_df.toDF("node", "component")
    )
    for prev_mapping_df, n_tasks in reversed(iterations):
        components_df = materialize(
            _relabel_nodes(prev_mapping_df, "component", components_df).coalesce(
                n_tasks
            )
        )
    return components_df


def _distinct_edges(edges_df: DataFrame) -> DataFrame:
    ordered_df = edges_df.select(
        least("left", "right").alias("left"), greatest("left", "right").alias("right")
    )
    return ordered_df.filter(col("left") != col("right")).distinct()


def _find_min_neighbours(edges_df: DataFrame, seed: int) -> DataFrame:
    left_hash, right_hash, choice_hash = (
        xxhash64(lit(seed), name) for name in ("left", "right", "choice")
    )
    min_hash_node = when(left_hash < right_hash, col("left")).otherwise(col("right"))
    candidates_df = edges_df.select(
        explode(array("left", "right")).alias("node"), min_hash_node.alias("choice")
    )
    return candidates_df.groupBy("node").agg(
        min_by("choice", choice_hash).alias("component")
    )


def _relabel_nodes(df: DataFrame, column_name: str, mapping_df: DataFrame) -> DataFrame:
    """Replace the node ids in ``column_name`` using ``mapping_df``, leaving unmapped ids unchanged."""
    joined_df = skew_aware_join(
        df, mapping_df.toDF(column_name, "merged_into"), [column_name], "left"
    )
    return joined_df.withColumn(
        column_name, coalesce("merged_into", column_name)
    ).select(*df.columns)
