"""Reason codes: per-feature contributions to a score.

Each split on a client's decision path changes the tree's expected output, and that change is
attributed to the split feature. A client's contributions sum to the log-odds of its score, minus
a base value shared by all clients.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    get,
    posexplode_outer,
    row_number,
    when,
)

from loanloom.functions.sql import name_at
from loanloom.models.bundle import Bundle
from loanloom.models.nodes import read_tree_nodes
from loanloom.sources.scratch import create_small_dataframe


def compute_path_contributions(
    spark: SparkSession, model: GBTClassificationModel
) -> DataFrame:
    """Return each ancestor split's feature ``position`` and log-odds contribution (``credit``) per tree and leaf."""
    contributions = []
    for tree_idx, (nodes, weight) in enumerate(
        zip(read_tree_nodes(spark, model), model.treeWeights, strict=True)
    ):
        stack, leaf_idx = [(nodes[0], [])], 0
        while stack:
            node, path = stack.pop()
            if node.leftChild < 0:
                contributions += [(tree_idx, leaf_idx, *split) for split in path]
                leaf_idx += 1
                continue
            for child in (nodes[node.rightChild], nodes[node.leftChild]):
                contribution = 2 * weight * (child.prediction - node.prediction)
                stack.append((child, [*path, (node.split.featureIndex, contribution)]))
    return create_small_dataframe(
        spark, contributions, "tree int, leaf double, position int, credit double"
    )


def compute_feature_contributions(
    model: GBTClassificationModel, df: DataFrame
) -> DataFrame:
    """Return ``score``, ``feature_value`` and ``contribution`` per ``id`` and feature ``position`` on its paths.

    A tree with no splits produces a row with a null feature.
    """
    predictions_df = model.transform(df, {model.leafCol: "leaves"}).select(
        "id",
        vector_to_array(col("probability"))[1].alias("score"),
        vector_to_array(col("features")).alias("values"),
        vector_to_array(col("leaves")).alias("leaves"),
    )
    leaves_df = predictions_df.select(
        "id", "score", "values", posexplode_outer("leaves").alias("tree", "leaf")
    )
    # Broadcast to avoid storing or shuffling vectors. The lookup scales only with the model, which every task holds.
    joined_df = leaves_df.join(
        broadcast(compute_path_contributions(df.sparkSession, model)),
        ["tree", "leaf"],
        "left",
    )
    feature_value = get("values", "position").alias("feature_value")
    return joined_df.groupBy("id", "position", "score", feature_value).agg(
        F.sum("credit").alias("contribution")
    )


def top_reasons(bundle: Bundle, history: DataFrame, count: int = 4) -> DataFrame:
    """Return the ``count`` features that most increased each client's default score, ranked by ``reason_rank``.

    ``contribution`` is in log-odds. A client with no positive contributions gets a single row with a
    null feature.
    """
    features_df = bundle.narrower.transform(bundle.encoder.transform(history)).select(
        "id", "features"
    )
    rank_window = Window.partitionBy("id").orderBy(desc("contribution"), "position")
    rank = col("reason_rank")
    increases_score = col("contribution") > 0
    reason_cols = {
        "feature": name_at(bundle.feature_names(), "position"),
        "feature_value": col("feature_value"),
        "contribution": col("contribution"),
    }
    return (
        compute_feature_contributions(bundle.trees, features_df)
        .withColumn("reason_rank", row_number().over(rank_window))
        .filter((rank <= count) & (increases_score | (rank == 1)))
        .select(
            "id",
            "score",
            rank,
            *(
                when(increases_score, expr).alias(name)
                for name, expr in reason_cols.items()
            ),
        )
    )
