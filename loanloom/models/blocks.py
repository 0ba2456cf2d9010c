"""Executor-side operations on blocks of binned examples: tree traversal and aggregation by node and bin."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from loanloom.errors import TrainingError

PACKED_SCHEMA = "bins binary, facts binary"
EXAMPLE_FIELDS = ("flag", "class_weight", "copies", "margin")
# The first axis of a histogram: distinct example count, total weight and weighted target sum.
HISTOGRAM_STATS = ROWS, WEIGHT, TARGET = range(3)
# Small enough for a batch and its intermediate arrays to fit in the CPU cache.
MAX_CELLS_PER_BATCH = 100_000


class FlatTree(NamedTuple):
    """A tree as arrays indexed by node id. A row goes to ``left``, or to ``left + 1`` if its bin exceeds ``border``."""

    feature: np.ndarray
    border: np.ndarray
    left: np.ndarray
    value: np.ndarray
    depth: int

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf id for each row. Leaves point to themselves, so extra iterations have no effect."""
        offsets = np.arange(len(bins)) * bins.shape[1]
        nodes = np.zeros(len(bins), np.intp)
        for _ in range(self.depth):
            nodes = self.left.take(nodes) + (
                bins.take(offsets + self.feature.take(nodes)) > self.border.take(nodes)
            )
        return nodes


class ExampleBlock(NamedTuple):
    """A block of a few thousand examples, each with a row of bin indices and its ``EXAMPLE_FIELDS``."""

    bins: np.ndarray
    flag: np.ndarray
    class_weight: np.ndarray
    copies: np.ndarray
    margin: np.ndarray

    def after(self, trees: Iterable[FlatTree]) -> ExampleBlock:
        """Return a new block with the predictions of ``trees`` added to the margins."""
        return self._replace(
            margin=sum(
                (tree.value.take(tree.leaves(self.bins)) for tree in trees), self.margin
            )
        )

    def terms(self, is_first: bool, scale: float) -> np.ndarray:
        """Return each example's ``HISTOGRAM_STATS`` as fixed-point integers, so sums are order-independent."""
        weight = scale * self.class_weight
        return np.rint(
            [scale / self.copies, weight, weight * self._target(is_first)]
        ).astype(np.int64)

    def squares(self, tree: FlatTree, is_first: bool, scale: float) -> np.ndarray:
        """Sum the weighted squared targets in each leaf as fixed-point integers, indexed by node id."""
        weighted_squares = np.rint(
            scale * self.class_weight * self._target(is_first) ** 2
        ).astype(np.int64)
        sums = np.zeros(len(tree.left), np.int64)
        np.add.at(sums, tree.leaves(self.bins), weighted_squares)
        return sums

    def _target(self, is_first: bool) -> np.ndarray:
        """Return the label as -1 or 1 for the first tree, and the negative log-loss gradient for later trees."""
        sign = 2 * self.flag - 1
        return sign if is_first else 4 * sign / (1 + np.exp(2 * sign * self.margin))


def pack(
    borders: Sequence[np.ndarray], kind: np.dtype, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each batch's ``cells`` and serialize them with its ``EXAMPLE_FIELDS`` into one ``PACKED_SCHEMA`` row."""
    for batch in batches:
        features = (
            batch["cells"].flatten().to_numpy().reshape(batch.num_rows, len(borders))
        )
        if not np.isfinite(features).all():
            raise TrainingError("features must not be NaN or infinite")
        bins = np.array(
            [
                np.searchsorted(edges, values).astype(kind)
                for edges, values in zip(borders, features.T)
            ]
        )
        fields = np.array(
            [batch[name].to_numpy() for name in EXAMPLE_FIELDS], np.float64
        )
        yield pa.record_batch({"bins": [bins.T.tobytes()], "facts": [fields.tobytes()]})


def unpack(kind: np.dtype, packed: tuple[bytes, bytes]) -> ExampleBlock:
    """Deserialize a row produced by ``pack`` into an ``ExampleBlock``."""
    fields = np.frombuffer(packed[1]).reshape(len(EXAMPLE_FIELDS), -1)
    return ExampleBlock(
        np.frombuffer(packed[0], kind).reshape(fields.shape[1], -1), *fields
    )


class HistogramPass(NamedTuple):
    """One histogram pass over selected leaves of the ``growing`` tree. Stored margins exclude the ``recent`` trees."""

    growing: FlatTree
    nodes: list[int]
    recent: list[FlatTree]
    is_first: bool
    scale: float
    width: int
    bins: int

    def __call__(
        self, blocks: Iterable[ExampleBlock]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each node id with its ``HISTOGRAM_STATS`` by feature and bin.

        Each feature's default bin (its median in the first batch) is the node total minus the other bins.
        """
        node_to_slot = np.full(len(self.growing.left), -1, np.int32)
        node_to_slot[self.nodes] = np.arange(len(self.nodes))
        totals = np.zeros((len(HISTOGRAM_STATS), len(self.nodes)), np.int64)
        histograms = np.zeros((*totals.shape, self.width, self.bins), np.int64)
        default_bins = None
        for slots, block in self._reaching(blocks, node_to_slot):
            if default_bins is None:
                default_bins = np.median(block.bins, axis=0).astype(block.bins.dtype)
            non_default = np.flatnonzero(block.bins != default_bins)
            rows = non_default // self.width
            offsets = (slots - np.arange(len(slots))) * self.width
            flat_indices = (
                non_default + offsets.take(rows)
            ) * self.bins + block.bins.take(non_default)
            for histogram, total, values in zip(
                histograms,
                totals,
                block.after(self.recent).terms(self.is_first, self.scale),
            ):
                np.add.at(histogram.reshape(-1), flat_indices, values.take(rows))
                np.add.at(total, slots, values)
        if default_bins is not None:
            histograms[:, :, np.arange(self.width), default_bins] = totals[
                :, :, None
            ] - histograms.sum(axis=3)
            yield from (
                (node, histograms[:, slot]) for slot, node in enumerate(self.nodes)
            )

    def _reaching(
        self, blocks: Iterable[ExampleBlock], node_to_slot: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ExampleBlock]]:
        """Yield small batches of the examples routed to the selected nodes, with their node slots."""
        batch_size = max(1, MAX_CELLS_PER_BATCH // self.width)
        for block in blocks:
            slots = node_to_slot.take(self.growing.leaves(block.bins))
            rows = np.flatnonzero(slots >= 0)
            if len(rows) > batch_size:
                rows = rows[np.argsort(slots[rows], kind="stable")]
            for start in range(0, len(rows), batch_size):
                batch_rows = rows[start : start + batch_size]
                yield slots.take(batch_rows), ExampleBlock(
                    *(field.take(batch_rows, axis=0) for field in block)
                )
