"""Class-balanced gradient-boosted trees.

The functions in this module take examples: rows with an ``id``, a binary ``flag`` label and a ``features`` vector.
All returned models are standard ``GBTClassificationModel`` instances.

Small datasets are trained with MLlib. This requires shuffling and sorting the vectors, and uses four bytes per
feature value, so large datasets are binned in their existing partitions and trained with ``BinnedExamples``.
Both paths use the same thresholds and split rules, and can differ only in how they break ties between splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, exp, first, lit, struct, xxhash64

from loanloom.errors import TrainingError
from loanloom.functions.sql import quoted
from loanloom.models.binned import BinnedExamples
from loanloom.models.borders import find_bin_thresholds
from loanloom.operators.labels import CLASSES, collect_class_counts, class_weight
from loanloom.operators.sampling import DEFAULT_SEED
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.files import generate_unique_name
from loanloom.sources.scratch import (
    cached,
    get_checkpoint_folder,
    checkpointed,
    materialize,
    release_materialized,
)

# Each task sends one histogram per node, so the task count scales with sqrt(rows) unless memory requires more.
MAX_SINGLE_TASK_EXAMPLES = 5_000
MAX_CELLS_PER_TASK = 20_000_000
ROUNDS_PER_CHECKPOINT = 10
MAX_UNBINNED_EXAMPLES = 100_000
_GBT_MODEL = "org.apache.spark.ml.classification.GBTClassificationModel"
_TREE_MODEL = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"


@dataclass(frozen=True)
class TreeSettings:
    """Boosting hyperparameters. Each tree level costs a distributed pass, so the defaults use a few large steps.

    Attributes:
        depth: Maximum tree depth.
        rounds: Maximum number of boosting rounds (trees).
        learning_rate: Weight of every tree after the first.
        leaf_penalty: Minimum number of distinct rows per leaf. MLlib cannot apply L2 regularisation
            to the values of small leaves, so such leaves are disallowed instead.
        min_leaf_share: Minimum fraction of the class-weighted rows per leaf. No minimum by default.
        patience: Rounds without AUC improvement before early stopping, when a holdout set is used.
        seed: Seed for the sample MLlib uses to find split candidates, which fixes the bins for all rounds.
    """

    depth: int = 5
    rounds: int = 10
    learning_rate: float = 0.2
    leaf_penalty: float = 13.0
    min_leaf_share: float = 0.0
    patience: int = 500
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if (
            min(self.depth, self.rounds, self.patience) < 1
            or not 0 < self.learning_rate <= 1
        ):
            raise TrainingError(
                f"counts must be positive and the learning rate in (0, 1]: {self}"
            )

    @property
    def leaf_rows(self) -> int:
        """Minimum number of rows per leaf, derived from ``leaf_penalty``."""
        return max(1, math.ceil(self.leaf_penalty))

    def tree_params(self) -> dict[str, object]:
        """Return the parameters shared by MLlib's tree estimators. Every split considers all features."""
        return {
            "maxDepth": self.depth,
            "minInstancesPerNode": self.leaf_rows,
            "minWeightFractionPerNode": self.min_leaf_share,
            "seed": self.seed,
            "weightCol": "class_weight",
        }


TABLE_SETTINGS = TreeSettings()
HISTORY_SETTINGS = TreeSettings(depth=8, patience=5)


class BoostingStep(NamedTuple):
    """The tree and weight added by one boosting round."""

    tree: DecisionTreeRegressionModel
    weight: float


class MarginTracker:
    """Track each example's cumulative ``margin`` across boosting steps.

    Each step evaluates only its own tree. Rows are checkpointed every few rounds, which keeps the
    cost per round constant and limits recomputation after an executor failure to those rounds.
    """

    def __init__(
        self, examples: DataFrame, model: GBTClassificationModel | None = None
    ):
        self.rows = (
            examples.withColumn("margin", lit(0.0))
            if model is None
            else with_margin(model, examples)
        )
        self.rounds = 0 if model is None else model.getNumTrees
        self._saved_rounds = 0

    def save(self) -> None:
        """Checkpoint the current rows."""
        self.rows, self._saved_rounds = checkpointed(self.rows), self.rounds

    def add(self, steps: Sequence[BoostingStep]) -> DataFrame:
        """Apply up to ``ROUNDS_PER_CHECKPOINT`` steps and return the rows with ``margins``, one entry per step."""
        if self.rounds - self._saved_rounds >= ROUNDS_PER_CHECKPOINT:
            self.save()
        df, terms = self.rows, ["margin"]
        other_cols = [quoted(name) for name in df.columns if name != "margin"]
        for i, (tree, weight) in enumerate(steps):
            df = tree.transform(df).withColumnRenamed(
                tree.getPredictionCol(), f"tree_{i}"
            )
            terms.append(f"{weight!r}D * tree_{i}")
        margin_exprs = list(accumulate(terms, lambda acc, term: f"{acc} + {term}"))
        self.rows, self.rounds = df.selectExpr(
            *other_cols, f"{margin_exprs[-1]} AS margin"
        ), self.rounds + len(steps)
        return df.selectExpr(
            *other_cols, f"array({', '.join(margin_exprs[1:])}) AS margins"
        )


def balance(examples: DataFrame) -> DataFrame:
    """Add ``class_weight``, then partition and sort the examples deterministically.

    MLlib samples split candidates per partition, so a different partitioning or order would change the model.
    Duplicate examples are merged into one row with their total weight, which also reduces skew from repeated ids.
    """
    class_counts, num_features = _get_dataset_stats(examples)
    distinct_df = examples.groupBy(
        "id", "flag", xxhash64("features").alias("content")
    ).agg(
        first("features").alias("features"),
        (count("*") * class_weight(class_counts)).alias("class_weight"),
    )
    return _partition_examples(
        distinct_df, sum(class_counts.values()), num_features
    ).select("flag", "features", "class_weight")


def _get_dataset_stats(examples: DataFrame) -> tuple[dict[int, int], int]:
    """Return the row count per class and the number of features."""
    counts = collect_class_counts(examples)
    if set(counts) != set(CLASSES):
        raise TrainingError(
            f"training needs rows of both classes, 0 and 1, but the row counts by flag are {counts}"
        )
    return counts, len(examples.first().features)


def _partition_examples(
    distinct_df: DataFrame, num_rows: int, num_features: int
) -> DataFrame:
    num_partitions = math.ceil(
        max(
            math.sqrt(num_rows / MAX_SINGLE_TASK_EXAMPLES),
            num_rows * num_features / MAX_CELLS_PER_TASK,
        )
    )
    return distinct_df.repartition(
        num_partitions, "id", "content"
    ).sortWithinPartitions("id", "flag", "content")


def requires_binning(examples: DataFrame) -> bool:
    """Return whether the dataset is large enough to require binning before training."""
    return examples.count() > MAX_UNBINNED_EXAMPLES


def bin_examples(
    examples: DataFrame, seed: int, model: GBTClassificationModel | None = None
) -> BinnedExamples:
    """Bin all examples, with weights as in ``balance`` and margins from ``model``. Close the result after use.

    Duplicate examples stay in their partitions and together count as one distinct row.
    """
    class_counts, num_features = _get_dataset_stats(examples)
    num_rows = sum(class_counts.values())
    key = struct("id", "flag", xxhash64("features").alias("content"))
    tracker = MarginTracker(examples.select("id", "flag", "features"), model)
    keyed_df = tracker.rows.withColumns(
        {"key": key, "class_weight": class_weight(class_counts)}
    )
    key_counts_df = materialize(keyed_df.groupBy("key").agg(count("*").alias("copies")))
    weighted_df = key_counts_df.select("*", "key.*").withColumn(
        "class_weight", col("copies") * class_weight(class_counts)
    )
    thresholds = find_bin_thresholds(
        keyed_df,
        _partition_examples(weighted_df, num_rows, num_features).select(
            "key", "class_weight"
        ),
        num_features,
        seed,
    )
    duplicates_df = materialize(key_counts_df.filter(col("copies") > 1))
    release_materialized(key_counts_df)
    joined_df = skew_aware_join(keyed_df, duplicates_df, ["key"], "left").fillna(
        {"copies": 1}
    )
    return BinnedExamples(joined_df, thresholds, num_rows, tracker.rounds)


def iter_binned_steps(
    binned: BinnedExamples, settings: TreeSettings
) -> Iterator[BoostingStep]:
    """Lazily fit and yield the remaining boosting steps on the binned examples."""
    while binned.rounds < settings.rounds:
        weight = settings.learning_rate if binned.rounds else 1.0
        yield BoostingStep(
            binned.add_tree(
                weight, settings.depth, settings.leaf_rows, settings.min_leaf_share
            ),
            weight,
        )


def fit_trees(examples: DataFrame, settings: TreeSettings) -> GBTClassificationModel:
    """Fit boosted trees for ``settings.rounds`` rounds, minimising the class-balanced log loss."""
    if requires_binning(examples):
        with closing(bin_examples(examples, settings.seed)) as binned:
            return build_ensemble(list(iter_binned_steps(binned, settings)))
    # MLlib truncates the lineage of a long run only if a checkpoint directory is set.
    get_checkpoint_folder(examples.sparkSession)
    classifier = GBTClassifier(
        labelCol="flag",
        maxIter=settings.rounds,
        stepSize=settings.learning_rate,
        **settings.tree_params(),
    )
    with cached(balance(examples)) as train_df:
        return classifier.fit(train_df)


def iter_remaining_steps(
    model: GBTClassificationModel, examples: DataFrame, settings: TreeSettings
) -> Iterator[BoostingStep]:
    """Lazily fit and yield the steps that extend a fitted model to ``settings.rounds`` rounds.

    ``GBTClassifier`` does not support warm starts, so this reproduces its next step by fitting one
    regression tree to the negative gradient of the log loss. Given the same rows, partitioning, order
    and seed, that tree uses the same bins as the first round.
    """
    if model.getNumTrees < settings.rounds and requires_binning(examples):
        with closing(bin_examples(examples, settings.seed, model)) as binned:
            yield from iter_binned_steps(binned, settings)
        return
    regressor = DecisionTreeRegressor(labelCol="gradient", **settings.tree_params())
    sign = 2 * col("flag") - 1
    gradient = 4 * sign / (1 + exp(2 * sign * col("margin")))
    tracker = MarginTracker(balance(examples), model)
    tracker.save()
    while tracker.rounds < settings.rounds:
        step = BoostingStep(
            regressor.fit(tracker.rows.withColumn("gradient", gradient)),
            settings.learning_rate,
        )
        yield step
        tracker.add([step])


def resume_training(
    model: GBTClassificationModel, examples: DataFrame, settings: TreeSettings
) -> GBTClassificationModel:
    """Extend a fitted model to ``settings.rounds`` rounds without refitting its existing trees."""
    return build_ensemble(
        [*get_boosting_steps(model), *iter_remaining_steps(model, examples, settings)]
    )


def get_boosting_steps(model: GBTClassificationModel) -> list[BoostingStep]:
    """Return the tree and weight of each boosting round."""
    return [
        BoostingStep(*step) for step in zip(model.trees, model.treeWeights, strict=True)
    ]


def truncate_model(
    model: GBTClassificationModel, rounds: int
) -> GBTClassificationModel:
    """Return the model truncated to its first ``rounds`` trees."""
    return (
        model
        if rounds >= model.getNumTrees
        else build_ensemble(get_boosting_steps(model)[:rounds])
    )


def build_ensemble(steps: Sequence[BoostingStep]) -> GBTClassificationModel:
    """Build a model from boosting steps using the JVM constructor, which has no Python equivalent."""
    gateway = SparkSession.active().sparkContext._gateway
    java_trees = gateway.new_array(getattr(gateway.jvm, _TREE_MODEL), len(steps))
    java_weights = gateway.new_array(gateway.jvm.double, len(steps))
    for i, (tree, weight) in enumerate(steps):
        java_trees[i], java_weights[i] = tree._java_obj, float(weight)
    constructor_args = (
        generate_unique_name("trees"),
        java_trees,
        java_weights,
        steps[-1].tree.numFeatures,
        len(CLASSES),
    )
    return GBTClassificationModel(getattr(gateway.jvm, _GBT_MODEL)(*constructor_args))


def with_score(model: Transformer, df: DataFrame, name: str = "score") -> DataFrame:
    """Add the probability of default predicted by a classifier, or by a pipeline that ends in one."""
    return _with_output(model, df, "probability", name)


def with_margin(model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    """Add ``margin``, the weighted sum of the tree predictions, equal to half the log-odds of default."""
    return _with_output(model, df, "rawPrediction", "margin")


def _with_output(
    model: Transformer, df: DataFrame, output: str, name: str
) -> DataFrame:
    scored_df = model.transform(df).withColumn(name, vector_to_array(col(output))[1])
    return scored_df.selectExpr(*map(quoted, [*df.columns, name]))
