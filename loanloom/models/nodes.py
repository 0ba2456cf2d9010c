"""Export a model's trees as a flat table so other systems can audit the model and reproduce its scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, posexplode

from loanloom.sources.scratch import new_scratch_path, create_small_dataframe

NODE_SCHEMA = (
    "tree_no int, node_no int, feature string, threshold double, left_node int, right_node int, "
    "leaf_value double, train_rows bigint"
)


def read_tree_nodes(
    spark: SparkSession, model: GBTClassificationModel
) -> list[list[Row]]:
    """Save the model and read back each tree's nodes, which the Python API does not expose.

    Nodes are numbered depth-first from 0, the same order in which MLlib numbers the leaves.
    """
    model_path = new_scratch_path(spark, "trees")
    model.save(model_path)
    trees: list[list[Row]] = [[] for _ in range(model.getNumTrees)]
    for row in sorted(
        spark.read.parquet(f"{model_path}/data").collect(),
        key=lambda row: row.nodeData.id,
    ):
        trees[row.treeID].append(row.nodeData)
    return trees


def build_node_table(
    model: GBTClassificationModel, feature_names: Sequence[str], examples: DataFrame
) -> DataFrame:
    """Return one row per node, numbered from 1, with the number of ``examples`` that reach it.

    An example goes to ``left_node`` if its ``feature`` is at most ``threshold``. The values of the
    leaves it reaches sum to the log-odds of its score.
    """
    spark = examples.sparkSession
    leaves_df = model.transform(examples, {model.leafCol: "leaves"}).select(
        posexplode(vector_to_array(col("leaves")))
    )
    leaf_counts = {
        (tree_idx, int(leaf_idx)): count
        for tree_idx, leaf_idx, count in leaves_df.groupBy("pos", "col")
        .count()
        .collect()
    }
    records = []
    for tree_idx, (nodes, weight) in enumerate(
        zip(read_tree_nodes(spark, model), model.treeWeights, strict=True)
    ):
        leaf_ids = [node.id for node in nodes if node.leftChild < 0]
        row_counts = {
            node_id: leaf_counts.get((tree_idx, leaf_idx), 0)
            for leaf_idx, node_id in enumerate(leaf_ids)
        }
        for node in reversed(nodes):
            if node.leftChild < 0:
                node_fields = (None, None, None, None, 2 * weight * node.prediction)
            else:
                row_counts[node.id] = (
                    row_counts[node.leftChild] + row_counts[node.rightChild]
                )
                (threshold,) = node.split.leftCategoriesOrThreshold
                node_fields = (
                    feature_names[node.split.featureIndex],
                    threshold,
                    node.leftChild + 1,
                    node.rightChild + 1,
                    None,
                )
            records.append(
                (tree_idx + 1, node.id + 1, *node_fields, row_counts[node.id])
            )
    return create_small_dataframe(spark, sorted(records), NODE_SCHEMA)
