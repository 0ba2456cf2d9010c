"""Tests for the per-task aggregates computed from binned examples."""

import numpy as np

from loanloom.models.blocks import ExampleBlock, FlatTree, HistogramPass

STUMP = FlatTree(
    np.zeros(3, int), np.array([0, 9, 9]), np.array([1, 1, 2]), np.zeros(3), 1
)


def test_squared_targets_are_summed_by_leaf_and_not_by_bin():
    bins = np.array([[0], [1], [1]], np.uint8)
    labels = np.array([0.0, 1.0, 0.0])
    weights = np.array([1.0, 2.0, 1.0])
    block = ExampleBlock(bins, labels, weights, np.ones(3), np.zeros(3))
    ((_, histogram),) = HistogramPass(STUMP, [2], [], True, 1.0, 1, 2)([block])
    assert histogram.tolist() == [[[0, 2]], [[0, 3]], [[0, 1]]]
    assert block.squares(STUMP, False, 1.0).tolist() == [0, 4, 12]
