"""Gradient boosting on examples that are binned once and cached on the executors, at one byte per feature value.

Each tree level is one Spark job that aggregates histograms. Only the smaller sibling is aggregated; the larger
is derived by subtracting it from the parent. Trees follow MLlib's rules, and ties go to the first split.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from operator import add

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, inline

from loanloom.models.blocks import (
    EXAMPLE_FIELDS,
    PACKED_SCHEMA,
    ROWS,
    HISTOGRAM_STATS,
    TARGET,
    WEIGHT,
    FlatTree,
    HistogramPass,
    pack,
    unpack,
)
from loanloom.session import choose_task_count
from loanloom.sources.files import delete_folder, generate_unique_name
from loanloom.sources.library import ship_library
from loanloom.sources.scratch import get_checkpoint_folder

# Each task sends one histogram per node, so only use more tasks than cores when memory requires it.
CELLS_PER_TASK = (2_000_000, 500_000_000)
# Maximum histogram bytes that a pass builds in one task or sends to the driver.
PASS_BYTES = 48 << 20
_TREE_CLASSES = (
    "ml.regression.DecisionTreeRegressionModel",
    "ml.tree.InternalNode",
    "ml.tree.LeafNode",
    "ml.tree.ContinuousSplit",
    "mllib.tree.impurity.VarianceCalculator",
)


@dataclass
class _Node:
    """A tree node. For a leaf, ``left`` is its own index and ``border`` is a threshold that no bin exceeds."""

    left: int
    depth: int
    sums: np.ndarray
    feature: int = 0
    border: int = np.iinfo(np.int32).max
    gain: float = 0.0

    @property
    def mean(self) -> float:
        return float(self.sums[TARGET] / self.sums[WEIGHT])


class BinnedExamples:
    """Examples with ``features`` and ``EXAMPLE_FIELDS``, binned at ``bin_edges``. Margins include ``rounds`` trees."""

    def __init__(
        self,
        examples: DataFrame,
        bin_edges: Sequence[np.ndarray],
        n_rows: int,
        rounds: int,
    ):
        self.rounds = rounds
        self._spark = examples.sparkSession
        self._borders = bin_edges
        self._shape = len(bin_edges), 1 + max(map(len, bin_edges))
        self._node_bytes = 8 * len(HISTOGRAM_STATS) * math.prod(self._shape)
        # Balanced weights average less than 2 and a squared target is at most 16, so no sum exceeds 2**62.
        self._scale = 2.0 ** (62 - (32 * n_rows).bit_length())
        # Checkpointing margins avoids traversing the same trees in later passes, but wide rows take longer to write.
        self._rounds_per_store = math.isqrt(len(bin_edges))
        self._recent: list[FlatTree] = []

        ship_library(self._spark)
        get_checkpoint_folder(self._spark)
        bin_dtype = np.min_scalar_type(self._shape[1])
        features_df = examples.select(
            vector_to_array(col("features")).alias("cells"), *EXAMPLE_FIELDS
        )
        packed = features_df.mapInArrow(
            partial(pack, bin_edges, bin_dtype), PACKED_SCHEMA
        )
        n_tasks = choose_task_count(
            self._spark, n_rows * len(bin_edges), *CELLS_PER_TASK
        )
        self._blocks = (
            packed.coalesce(n_tasks)
            .rdd.map(partial(unpack, bin_dtype))
            .persist(StorageLevel.MEMORY_AND_DISK)
        )

    def add_tree(
        self, weight: float, depth: int, min_leaf_rows: int, min_weight_fraction: float
    ) -> DecisionTreeRegressionModel:
        """Fit the next round's tree and add it to the margins with the given ``weight``."""
        if len(self._recent) >= self._rounds_per_store:
            self._store_margins()
        nodes = self._grow(depth, min_leaf_rows, min_weight_fraction)
        model = self._as_model(nodes, self._squares(nodes))
        self._recent, self.rounds = [
            *self._recent,
            _flatten_tree(nodes, weight),
        ], self.rounds + 1
        return model

    def margins(self) -> DataFrame:
        """Return each example's ``flag`` and ``margin``. Consume the result before adding the next tree."""
        pending_trees = self._recent
        rdd = self._blocks.map(
            lambda block: (
                block.flag.astype(int).tolist(),
                block.after(pending_trees).margin.tolist(),
            )
        )
        df = self._spark.createDataFrame(
            rdd, "flag array<tinyint>, margin array<double>", verifySchema=False
        )
        return df.select(inline(arrays_zip("flag", "margin")))

    def close(self) -> None:
        """Unpersist the examples and delete their checkpoint files."""
        self._free(self._blocks)

    def _grow(
        self, depth: int, min_leaf_rows: int, min_weight_fraction: float
    ) -> list[_Node]:
        nodes = [_Node(0, 0, np.ones(len(HISTOGRAM_STATS)))]
        pending = []
        histograms = self._histograms(nodes, [0])
        nodes[0].sums = histograms[0][:, 0].sum(axis=1)
        # Each duplicate counts as a rounded fraction of one distinct row, so allow half a row of tolerance.
        min_rows = (min_leaf_rows - 0.5) * self._scale
        min_weight = min_weight_fraction * nodes[0].sums[WEIGHT]
        nodes_per_pass = max(1, PASS_BYTES // self._node_bytes)
        while True:
            for node_id, histogram in histograms.items():
                children = _split_leaf(
                    nodes[node_id], histogram, len(nodes), min_rows, min_weight
                )
                nodes += children
                if children and children[0].depth < depth:
                    smaller, larger = sorted(
                        children, key=lambda child: child.sums[ROWS]
                    )
                    pending.append((smaller.left, larger.left, histogram))
            if not pending:
                return nodes
            pending, batch = pending[:-nodes_per_pass], pending[-nodes_per_pass:]
            histograms = self._histograms(nodes, [smaller for smaller, _, _ in batch])
            histograms |= {
                larger: parent - histograms[smaller]
                for smaller, larger, parent in batch
            }

    def _histograms(
        self, nodes: list[_Node], node_ids: list[int]
    ) -> dict[int, np.ndarray]:
        aggregator = HistogramPass(
            _flatten_tree(nodes, 0.0),
            node_ids,
            self._recent,
            self.rounds == 0,
            self._scale,
            *self._shape,
        )
        histograms = self._blocks.mapPartitions(aggregator)
        if (
            histograms.getNumPartitions() * len(node_ids) * self._node_bytes
            > PASS_BYTES
        ):
            histograms = histograms.reduceByKey(
                add, min(len(node_ids), histograms.getNumPartitions()), node_ids.index
            )
        return histograms.reduceByKeyLocally(add)

    def _squares(self, nodes: list[_Node]) -> np.ndarray:
        """Sum the weighted squared targets per node. Splits do not depend on these, so the histograms omit them."""
        tree = _flatten_tree(nodes, 0.0)
        pending_trees = self._recent
        is_first = self.rounds == 0
        scale = self._scale
        square_sums = self._blocks.map(
            lambda block: block.after(pending_trees).squares(tree, is_first, scale)
        ).reduce(add)
        for node_id, node in reversed(list(enumerate(nodes))):
            if node.gain:
                square_sums[node_id] = (
                    square_sums[node.left] + square_sums[node.left + 1]
                )
        return square_sums

    def _store_margins(self) -> None:
        old_blocks = self._blocks
        pending_trees = self._recent
        self._blocks = old_blocks.map(lambda block: block.after(pending_trees)).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        self._blocks.checkpoint()
        self._blocks.count()
        self._recent = []
        self._free(old_blocks)

    def _free(self, blocks: RDD) -> None:
        blocks.unpersist()
        if checkpoint_path := blocks.getCheckpointFile():
            delete_folder(self._spark, checkpoint_path)

    def _as_model(
        self, nodes: list[_Node], square_sums: np.ndarray
    ) -> DecisionTreeRegressionModel:
        """Convert the tree to a standard MLlib model using JVM constructors that have no Python equivalents."""
        gateway = self._spark.sparkContext._gateway
        model_cls, internal_cls, leaf_cls, split_cls, stats_cls = (
            getattr(gateway.jvm, f"org.apache.spark.{name}") for name in _TREE_CLASSES
        )
        double = gateway.jvm.double

        def build_node(node_id: int) -> object:
            node = nodes[node_id]
            n_rows, weight, target_sum, square_sum = (
                np.append(node.sums, square_sums[node_id]) / self._scale
            ).tolist()
            moments = gateway.new_array(double, 3)
            variance = square_sum / weight - node.mean**2
            moments[0], moments[1], moments[2] = weight, target_sum, square_sum
            if not node.gain:
                return leaf_cls(node.mean, variance, stats_cls(moments, round(n_rows)))
            split = split_cls(
                node.feature, float(self._borders[node.feature][node.border])
            )
            children = map(build_node, (node.left, node.left + 1))
            return internal_cls(
                node.mean,
                variance,
                node.gain,
                *children,
                split,
                stats_cls(moments, round(n_rows)),
            )

        return DecisionTreeRegressionModel(
            model_cls(generate_unique_name("tree"), build_node(0), len(self._borders))
        )


def _split_leaf(
    node: _Node, histogram: np.ndarray, next_id: int, min_rows: float, min_weight: float
) -> list[_Node]:
    """Split a leaf to maximize weighted variance reduction. Return its children, if any, numbered from ``next_id``."""
    left = histogram.cumsum(axis=2)
    right = node.sums[:, None, None] - left
    smaller = np.minimum(left[:TARGET], right[:TARGET])
    features, thresholds = np.nonzero(
        (smaller[ROWS] >= min_rows) & (smaller[WEIGHT] >= min_weight)
    )
    left, right, total_weight = (
        left[:, features, thresholds],
        right[:, features, thresholds],
        node.sums[WEIGHT],
    )
    mean_diffs = left[TARGET] / left[WEIGHT] - right[TARGET] / right[WEIGHT]
    gains = (
        (left[WEIGHT] / total_weight) * (right[WEIGHT] / total_weight) * mean_diffs**2
    )
    if not gains.any():
        return []
    best = gains.argmax()
    node.left, node.feature, node.border, node.gain = (
        next_id,
        int(features[best]),
        int(thresholds[best]),
        float(gains[best]),
    )
    return [
        _Node(next_id + side, node.depth + 1, sums[:, best].copy())
        for side, sums in enumerate((left, right))
    ]


def _flatten_tree(nodes: list[_Node], weight: float) -> FlatTree:
    columns = zip(
        *((node.feature, node.border, node.left, weight * node.mean) for node in nodes)
    )
    return FlatTree(*map(np.array, columns), max(node.depth for node in nodes))
