"""Tests that each backward selection step reads only the remaining features."""

from pyspark.ml.functions import array_to_vector

from loanloom.models import importance
from loanloom.models.boosting import TreeSettings
from loanloom.sources.scratch import materialize


def test_each_step_reads_materialized_vectors_of_remaining_features(spark, monkeypatch):
    features_expr = "array(0D, 0D, id % 3, 0D, 0D, id % 7) AS x"
    df = spark.range(840).selectExpr(
        "id",
        features_expr,
        "tinyint(x[5] > 3 AND x[2] > 0) AS flag",
        "id % 5 = 0 AS held_out",
    )
    examples_df = materialize(df.withColumn("features", array_to_vector("x")))
    vector_sizes = []
    original_run_trial = importance.run_trial

    def spy_run_trial(trial_df, settings):
        vector_sizes.append(
            len(spark.read.parquet(*trial_df.inputFiles()).first().features)
        )
        return original_run_trial(trial_df, settings)

    monkeypatch.setattr(importance, "run_trial", spy_run_trial)
    steps = importance.backward_selection(
        examples_df, list("abcdef"), TreeSettings(depth=2, rounds=1)
    ).collect()
    assert vector_sizes == [step.feature_count for step in steps] == [6, 2, 1]
    assert [(step.features, step.chosen) for step in steps[1:]] == [
        ("f,c", True),
        ("f", False),
    ]
    assert steps[1].holdout_auc == 1 and examples_df.count() == 840
