"""Feature importance and feature selection. Input examples must have a ``held_out`` column."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, transform, when

from loanloom.models.boosting import TreeSettings, fit_trees, with_score
from loanloom.models.validation import select_best_trial, run_trial
from loanloom.operators.metrics import compute_roc_auc
from loanloom.operators.running import with_rank
from loanloom.operators.sampling import split_holdout, seeded_id_hash
from loanloom.sources.scratch import (
    materialize,
    release_materialized,
    create_small_dataframe,
)

NOT_SHUFFLED = -1
AUC_TOLERANCE = 0.005


def permutation_importance(
    examples: DataFrame, names: Sequence[str], settings: TreeSettings
) -> DataFrame:
    """Train once and rank the features by ``auc_drop``, the decrease in holdout AUC when each is permuted."""
    train_df, holdout_df = split_holdout(examples)
    scored_df = with_score(
        fit_trees(train_df, settings),
        shuffle_each_feature(holdout_df, len(names), settings.seed),
    )
    aucs = dict(
        compute_roc_auc(scored_df, ["shuffled"]).select("shuffled", "auc").collect()
    )
    base_auc = aucs.get(NOT_SHUFFLED)
    auc_drops = {
        name: None if base_auc is None else base_auc - aucs[position]
        for position, name in enumerate(names)
    }
    ranking = sorted(names, key=lambda name: (-(auc_drops[name] or 0.0), name))
    return create_small_dataframe(
        examples.sparkSession,
        [
            (name, base_auc, auc_drops[name], rank)
            for rank, name in enumerate(ranking, start=1)
        ],
        "feature string, base_auc double, auc_drop double, importance_rank int",
    )


def shuffle_each_feature(
    examples: DataFrame, num_features: int, seed: int
) -> DataFrame:
    """Return the original examples plus one copy per feature, with the feature at index ``shuffled`` permuted.

    Joining two random rankings on rank pairs the rows one-to-one, so values are permuted rather than
    resampled. The seeds differ from the one used to select the rows.
    """
    df = examples.select("id", "flag", vector_to_array(col("features")).alias("own"))
    permuted_df = with_rank(df, [], seeded_id_hash(seed + 1)).select(
        "rank", col("own").alias("donated")
    )
    permuted_features = transform(
        "own",
        lambda value, i: when(i == col("shuffled"), col("donated")[i]).otherwise(value),
    )
    return (
        with_rank(df, [], seeded_id_hash(seed + 2))
        .join(permuted_df, "rank")
        .repartition(examples.sparkSession.sparkContext.defaultParallelism, "rank")
        .withColumn(
            "shuffled", explode(sequence(lit(NOT_SHUFFLED), lit(num_features - 1)))
        )
        .select(
            "id",
            "flag",
            "shuffled",
            array_to_vector(permuted_features).alias("features"),
        )
    )


def backward_selection(
    examples: DataFrame,
    names: Sequence[str],
    settings: TreeSettings,
    tolerance: float = AUC_TOLERANCE,
) -> DataFrame:
    """Repeatedly drop the least important features and retrain until the holdout AUC degrades.

    Each step drops all unused features, and at least the bottom half by gain. Selection continues
    while the AUC is at least ``required_auc``: the best AUC so far minus ``tolerance``, or minus one
    standard error if the holdout set is too small to measure a drop of that size.

    Returns one row per ``step`` with its ``feature_count``, ``holdout_auc`` and comma-separated
    ``features``, most important first. ``chosen`` marks the last step where ``holds`` is true.
    """
    steps, trials = [], []
    selected_indices = current_indices = list(range(len(names)))
    df = examples.select("id", "flag", "held_out", "features")
    while selected_indices:
        if selected_indices != current_indices:
            df, current_indices = (
                _select_features(
                    df, [bisect_left(current_indices, i) for i in selected_indices]
                ),
                selected_indices,
            )
        trial = run_trial(df, settings)
        trials.append(trial)
        best_trial = select_best_trial(trials)
        required_auc = (
            None
            if best_trial.auc is None
            else best_trial.auc - max(tolerance, best_trial.std_error or 0.0)
        )
        meets_threshold = required_auc is None or trial.auc >= required_auc

        gains = dict(zip(selected_indices, trial.model.featureImportances.toArray()))
        ranking = sorted(selected_indices, key=gains.get, reverse=True)
        steps.append(
            (
                len(steps),
                len(selected_indices),
                trial.auc,
                required_auc,
                meets_threshold,
                ",".join(names[i] for i in ranking),
            )
        )
        if required_auc is None or not meets_threshold:
            break
        selected_indices = sorted(
            i for i in ranking[: len(selected_indices) // 2] if gains[i] > 0
        )

    release_materialized(df)
    chosen_step = len(steps) - (1 if meets_threshold else 2)
    schema = "step int, feature_count int, holdout_auc double, required_auc double, holds boolean, features string"
    return create_small_dataframe(examples.sparkSession, steps, schema).withColumn(
        "chosen", col("step") == chosen_step
    )


def _select_features(df: DataFrame, indices: list[int]) -> DataFrame:
    """Materialize the sliced feature vectors and release the input, so later passes do not read dropped features."""
    slicer = VectorSlicer(
        inputCol="all_features", outputCol="features", indices=indices
    )
    sliced_df = materialize(
        slicer.transform(df.withColumnRenamed("features", "all_features")).drop(
            "all_features"
        )
    )
    release_materialized(df)
    return sliced_df
