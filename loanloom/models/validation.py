"""Out-of-sample model evaluation: out-of-fold scores and hyperparameter comparison."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from loanloom.models.boosting import TreeSettings, fit_trees, with_score
from loanloom.operators.columns import union_by_name
from loanloom.operators.metrics import compute_auc_interval
from loanloom.operators.sampling import split_holdout, with_folds
from loanloom.session import run_concurrently
from loanloom.sources.scratch import materialize


@dataclass(frozen=True)
class Trial:
    """A fitted model with its settings and holdout metrics. ``auc`` is None if the holdout set is missing a class."""

    settings: TreeSettings
    model: GBTClassificationModel
    auc: float | None
    std_error: float | None


def run_trial(examples: DataFrame, settings: TreeSettings) -> Trial:
    """Train on the rows not marked ``held_out`` and evaluate AUC on the holdout set."""
    train_df, holdout_df = split_holdout(examples)
    model = fit_trees(train_df, settings)
    metrics = compute_auc_interval(
        with_score(model, holdout_df), keys=[], min_class_cases=1
    ).first()
    return Trial(settings, model, metrics.auc, metrics.std_error)


def compare_settings(
    examples: DataFrame, candidates: Sequence[TreeSettings]
) -> list[Trial]:
    """Run one trial per candidate concurrently, all on the same train/holdout split."""
    return run_concurrently(
        examples.sparkSession,
        lambda settings: run_trial(examples, settings),
        candidates,
    )


def select_best_trial(trials: Sequence[Trial]) -> Trial:
    """Return the trial with the highest AUC, breaking ties by lower depth, then lower learning rate."""
    return min(
        trials,
        key=lambda trial: (
            -(trial.auc or 0.0),
            trial.settings.depth,
            trial.settings.learning_rate,
        ),
    )


def out_of_fold_scores(
    examples: DataFrame, settings: TreeSettings, folds: int = 5
) -> DataFrame:
    """Return ``id``, ``flag``, ``fold`` and the ``score`` from a model trained only on the other folds."""
    folds_df = materialize(with_folds(examples, folds, settings.seed))

    def score_fold(fold: int) -> DataFrame:
        model = fit_trees(folds_df.filter(col("fold") != fold), settings)
        return with_score(model, folds_df.filter(col("fold") == fold)).select(
            "id", "flag", "fold", "score"
        )

    return union_by_name(
        run_concurrently(examples.sparkSession, score_fold, range(folds))
    )
