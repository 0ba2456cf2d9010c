"""Model evaluation reports built from logged scores and training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnan,
    lag,
    lit,
    struct,
    when,
)

from loanloom.functions.scores import is_probability
from loanloom.operators.labels import deduplicate_labels
from loanloom.operators.metrics import compute_roc_auc
from loanloom.operators.running import with_running_max
from loanloom.operators.skew import broadcast_if_small, join_lookup
from loanloom.sources.scratch import materialize

# Number of boosting rounds without AUC improvement before early stopping.
DEFAULT_PATIENCE = 500
# Minimum history length (the client's maximum loan number) for each band.
HISTORY_BANDS = {"11+": 11, "6-10": 6, "3-5": 3, "1-2": 1}


def compute_auc_by_history_length(
    scores: DataFrame, labels: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute AUC per model and history length ``band``. Clients without a numbered loan fall into ``none``."""
    lengths_df = history.groupBy("id").agg(F.max("rn").alias("length"))
    band_exprs = (
        when(col("length") >= min_length, name)
        for name, min_length in HISTORY_BANDS.items()
    )
    band = coalesce(*band_exprs, lit("none")).alias("band")
    clients = (
        deduplicate_labels(labels)
        .join(lengths_df, "id", "left")
        .select("id", "flag", band)
    )
    predictions = join_lookup(
        scores.filter(is_probability(col("score"))), clients, "id"
    )
    return compute_roc_auc(predictions, ["model_id", "band"])


def compare_versions(
    models: DataFrame, scores: DataFrame, labels: DataFrame
) -> DataFrame:
    """Compare each model with the previous version of the same name, on labelled clients scored by both.

    Uses the latest valid score per model and client.
    """
    version_window = Window.partitionBy("name").orderBy(
        "version", "created_at", "model_id"
    )
    pairs_df = models.select(
        "model_id",
        lag("model_id").over(version_window).alias("previous_model_id"),
        "name",
    )
    pairs_df = pairs_df.filter(col("previous_model_id").isNotNull())

    latest_df = materialize(
        scores.filter(is_probability(col("score")))
        .groupBy("model_id", "id")
        .agg(F.max(struct("scored_at", "score"))["score"].alias("score"))
        .join(deduplicate_labels(labels), "id")
    )
    previous_df = latest_df.select(
        col("model_id").alias("previous_model_id"),
        "id",
        col("score").alias("previous_score"),
    )
    lookup_df = broadcast_if_small(pairs_df.drop("name"))
    matched_df = materialize(
        latest_df.join(lookup_df, "model_id").join(
            previous_df, ["previous_model_id", "id"]
        )
    )

    unpivoted_df = matched_df.unpivot(
        ["model_id", "flag"], ["score", "previous_score"], "side", "value"
    )
    auc_df = (
        compute_roc_auc(
            unpivoted_df.withColumnRenamed("value", "score"), ["model_id", "side"]
        )
        .groupBy("model_id")
        .pivot("side", ["score", "previous_score"])
        .max("auc")
        .toDF("model_id", "auc", "previous_auc")
    )
    changes_df = matched_df.groupBy("model_id").agg(
        count("*").alias("clients"),
        avg(F.abs(col("score") - col("previous_score"))).alias("mean_abs_change"),
    )
    report_df = (
        pairs_df.join(changes_df, "model_id", "left")
        .join(auc_df, "model_id", "left")
        .fillna({"clients": 0})
    )
    return report_df.select(
        *pairs_df.columns, "clients", "auc", "previous_auc", "mean_abs_change"
    )


def find_early_stopping_rounds(
    training_log: DataFrame, patience: int = DEFAULT_PATIENCE
) -> DataFrame:
    """Simulate early stopping on each logged run to find its stopping round and best boosting round.

    A run stops at the first logged round at least ``patience`` rounds after its best so far. Ties go
    to the earlier round. ``missed_better`` is true if a round after the stop achieved a higher AUC.
    """
    valid_df = training_log.filter(col("eval_auc").isNotNull() & ~isnan("eval_auc"))
    sort_key = struct(
        F.max("eval_auc").alias("auc"),
        (-col("round_no").cast("bigint")).alias("earliness"),
    )
    rounds_df = valid_df.groupBy("run_id", "round_no").agg(sort_key.alias("result"))

    round_state = struct("round_no", col("result_so_far").alias("best"))
    should_stop = col("round_no") + col("result_so_far.earliness") >= patience
    runs_df = (
        with_running_max(rounds_df, ["run_id"], "round_no", "result")
        .groupBy("run_id")
        .agg(
            F.min(when(should_stop, round_state)).alias("early"),
            F.max(round_state).alias("last"),
        )
    )
    return runs_df.withColumn("stop", coalesce("early", "last")).select(
        "run_id",
        col("stop.round_no").alias("stop_round"),
        col("early").isNotNull().alias("stopped_early"),
        (-col("stop.best.earliness")).cast("int").alias("best_round"),
        col("stop.best.auc").alias("best_auc"),
        (col("last.best.auc") > col("stop.best.auc")).alias("missed_better"),
    )
