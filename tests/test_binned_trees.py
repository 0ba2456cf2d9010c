"""Tests that pre-binning large tables before training produces the same trees as MLlib."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector

from loanloom.models import binned, boosting
from loanloom.models.boosting import TreeSettings, fit_trees, with_score
from loanloom.sources.scratch import materialize
from tests.support import assert_same_rows

SETTINGS = TreeSettings(depth=3, rounds=4, leaf_penalty=400, min_leaf_share=0.03)


@pytest.fixture(scope="module")
def examples(spark):
    """Training data larger than the split threshold sample, with null ids, duplicates and a constant feature."""
    features_sql = "pmod(hash(n, 1), 9973) / 7D, pmod(hash(n, 2), 5) - 2D, greatest(0D, hash(n, 3) % 300 - 150D), 1D"
    base_df = spark.range(0, 16_000, 1, 3).selectExpr("IF(id < 900, id % 300, id) AS n")
    labelled_df = base_df.selectExpr(
        "IF(n % 50 = 0, NULL, n) AS id",
        f"array({features_sql}) AS x",
        "tinyint(x[0] / 500 + x[1] * x[1] / 2 + x[2] / 60 + pmod(hash(n, 4), 100) / 20 > 7) AS flag",
    )
    return materialize(
        labelled_df.select("id", "flag", array_to_vector("x").alias("features"))
    )


@pytest.fixture(scope="module")
def expected(examples):
    return fit_trees(examples, SETTINGS)


@pytest.fixture(autouse=True)
def every_table_is_large(expected, monkeypatch):
    """Force binned training and remove the step that shuffles and sorts the feature vectors."""
    monkeypatch.setattr(boosting, "MAX_UNBINNED_EXAMPLES", 0)
    monkeypatch.setattr(binned, "CELLS_PER_TASK", (1_000, 30_000))
    monkeypatch.delattr(boosting, "balance")


def assert_same_scores(model, expected, examples):
    assert_same_rows(
        *(with_score(gbt, examples).drop("features") for gbt in (model, expected))
    )


def test_saved_binned_model_matches_mllib(examples, expected, folder):
    fit_trees(examples, SETTINGS).save(folder("model"))
    model = GBTClassificationModel.load(folder("model"))
    assert_same_scores(model, expected, examples)
    np.testing.assert_allclose(
        model.featureImportances.toArray(), expected.featureImportances.toArray(), 1e-9
    )


def test_resumed_training_with_shuffled_histograms_matches_mllib(
    examples, expected, monkeypatch
):
    monkeypatch.setattr(binned, "PASS_BYTES", 1)
    model = boosting.resume_training(
        boosting.truncate_model(expected, 2), examples.repartition(2), SETTINGS
    )
    assert_same_scores(model, expected, examples)


def test_too_few_examples_to_split_produce_single_leaf_trees(examples):
    model = fit_trees(examples.filter("id < 200"), replace(SETTINGS, rounds=2))
    assert [tree.numNodes for tree in model.trees] == [1, 1]
