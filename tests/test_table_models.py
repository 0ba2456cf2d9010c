"""Tests for models trained on the stored model table, using accuracy, exact round-trip and brute-force checks."""

import json
import re
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector, vector_to_array

from loanloom.errors import TrainingError
from loanloom.models import boosting, importance, validation
from loanloom.models.boosting import TreeSettings, truncate_model, fit_trees, with_score
from loanloom.models.stages import build_table_examples
from loanloom.operators.sampling import with_holdout
from loanloom.queries.training import fit_staged_model
from loanloom.sources.scratch import materialize
from tests.support import assert_same_rows, to_pandas

FAST_SETTINGS = TreeSettings(depth=2, rounds=4)


@pytest.fixture(scope="module")
def facts(small_dir):
    return f"{small_dir}/application_facts.parquet"


@pytest.fixture(scope="module")
def examples(spark, facts):
    return materialize(build_table_examples(spark.read.parquet(facts)))


@pytest.fixture(scope="module")
def trees(examples):
    return fit_trees(examples, FAST_SETTINGS)


def score_examples(model, examples):
    return with_score(model, examples).select("id", "flag", "score")


def test_training_requires_both_classes(examples):
    with pytest.raises(TrainingError, match="both classes"):
        fit_trees(examples.where("flag = 0"), FAST_SETTINGS)


def test_invalid_settings_are_rejected():
    with pytest.raises(TrainingError):
        TreeSettings(rounds=0)


def test_model_does_not_depend_on_row_order(examples, trees):
    assert_same_rows(
        score_examples(fit_trees(examples.repartition(5), FAST_SETTINGS), examples),
        score_examples(trees, examples),
    )


def test_resumed_training_uses_same_bins_when_mllib_samples_input(
    spark, data_root, monkeypatch
):
    large_df = materialize(
        build_table_examples(
            spark.read.parquet(f"{data_root}/sf0.1/application_facts.parquet")
        )
    )
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 1)
    resumed_model = boosting.resume_training(
        fit_trees(large_df, replace(FAST_SETTINGS, rounds=1)), large_df, FAST_SETTINGS
    )
    assert_same_rows(
        score_examples(resumed_model, large_df),
        score_examples(fit_trees(large_df, FAST_SETTINGS), large_df),
    )


def test_model_does_not_depend_on_core_count(data_root):
    command = [
        sys.executable,
        "-m",
        "tests.score_digests",
        f"{data_root}/sf0.1/application_facts.parquet",
    ]
    repo_root = Path(__file__).parents[1]
    processes = [
        subprocess.Popen([*command, cores], stdout=subprocess.PIPE, cwd=repo_root)
        for cores in "24"
    ]
    two_core_digests, four_core_digests = (
        process.communicate(timeout=600)[0].split() for process in processes
    )
    assert two_core_digests == four_core_digests and len(set(two_core_digests)) == 2


def test_saved_pipeline_downcasts_before_scoring(spark, tmp_path):
    # Both values round to the same 32-bit float, so the classes are only separable without downcasting.
    facts = spark.range(100).selectExpr(
        "id", "0.5D + id % 2 * 1e-12 AS amount", "tinyint(id % 2) AS flag"
    )
    facts.write.parquet(str(tmp_path / "application_facts.parquet"))
    assert to_pandas(fit_staged_model(spark, str(tmp_path))).score.nunique() == 1
    full_precision_df = build_table_examples(facts)
    assert (
        to_pandas(
            score_examples(
                fit_trees(full_precision_df, FAST_SETTINGS), full_precision_df
            )
        ).score.nunique()
        == 2
    )


def test_fold_is_scored_by_model_trained_on_other_folds(examples):
    scored_df = materialize(
        validation.out_of_fold_scores(examples, FAST_SETTINGS, folds=2)
    )
    test_df, train_df = (
        examples.join(scored_df.where(f"fold = {fold}"), "id", "left_semi")
        for fold in (0, 1)
    )
    assert_same_rows(
        scored_df.where("fold = 0").drop("fold"),
        score_examples(fit_trees(train_df, FAST_SETTINGS), test_df),
    )


def test_shuffling_permutes_only_one_feature(examples):
    variants = importance.shuffle_each_feature(examples, 2, seed=1).withColumn(
        "features", vector_to_array("features")
    )
    by_variant = to_pandas(variants).sort_values("id").groupby("shuffled")
    baseline, shuffled = (
        np.stack(by_variant.get_group(key).features)
        for key in (importance.NOT_SHUFFLED, 0)
    )
    np.testing.assert_array_equal(shuffled[:, 1:], baseline[:, 1:])
    np.testing.assert_array_equal(np.sort(shuffled[:, 0]), np.sort(baseline[:, 0]))
    assert (shuffled[:, 0] != baseline[:, 0]).mean() > 0.9


def test_backward_selection_keeps_only_informative_features(spark):
    feature_exprs = ", ".join(f"double(pmod(xxhash64(id, {i}), 4))" for i in range(8))
    df = spark.range(2_000).selectExpr(
        "id", f"array({feature_exprs}) AS x", "tinyint(x[2] + x[5] > 4) AS flag"
    )
    synthetic_examples = with_holdout(df.withColumn("features", array_to_vector("x")))
    steps = to_pandas(
        importance.backward_selection(
            synthetic_examples, list("abcdefgh"), FAST_SETTINGS
        )
    )
    (chosen,) = steps[steps.chosen].itertuples()
    assert sorted(chosen.features.split(",")) == ["c", "f"]
    assert chosen.holdout_auc >= steps.holdout_auc.max() - 0.005


def test_tied_trials_prefer_simpler_settings():
    trials = [
        validation.Trial(TreeSettings(depth, 1, rate), None, None, None)
        for depth in (8, 5)
        for rate in (0.1, 0.001)
    ]
    assert validation.select_best_trial(trials) is trials[-1]
