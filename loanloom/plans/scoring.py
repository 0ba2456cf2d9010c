"""Jobs that apply saved models."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.errors import StorageError
from loanloom.models.boosting import with_score
from loanloom.models.bundle import Bundle
from loanloom.models.nodes import build_node_table
from loanloom.models.reasons import top_reasons
from loanloom.models.stages import build_table_examples
from loanloom.operators.columns import KEY_AND_LABEL, cast_key_label
from loanloom.sources.deliveries import read_shards
from loanloom.sources.plain import PlainTable, write_table
from loanloom.sources.saved_models import SavedModel, load_model
from loanloom.sources.stored import read_table


def score_history(
    spark: SparkSession, model: str, shards: list[str], output: str
) -> PlainTable:
    """Score clients from their raw loans with a saved bundle, overwriting any existing scores in ``output``."""
    saved = load_model(spark, model)
    bundle = Bundle.from_model(saved.model)
    scores = bundle.score(read_shards(spark, shards, bundle.encoder.layout()))
    return write_table(with_model_metadata(scores, saved), output)


def score_table(spark: SparkSession, model: str, table: str, output: str) -> PlainTable:
    """Score the rows of a model table with a saved model, overwriting any existing scores in ``output``."""
    saved = load_model(spark, model)
    df = cast_key_label(read_table(spark, table))
    scores = with_score(saved.model, df).select(
        *(name for name in KEY_AND_LABEL if name in df.columns), "score"
    )
    return write_table(with_model_metadata(scores, saved), output)


def explain_history(
    spark: SparkSession, model: str, shards: list[str], output: str, reasons: int = 4
) -> PlainTable:
    """Write each client's reason codes: the history features that increased its default score the most."""
    saved = load_model(spark, model)
    bundle = Bundle.from_model(saved.model)
    explanations = top_reasons(
        bundle, read_shards(spark, shards, bundle.encoder.layout()), reasons
    )
    return write_table(with_model_metadata(explanations, saved), output)


def export_trees(
    spark: SparkSession, model: str, table: str, output: str
) -> PlainTable:
    """Export a table model's tree nodes, with the number of labelled rows in ``table`` that reach each node."""
    saved = load_model(spark, model)
    *stages, classifier = saved.model.stages
    if "features" not in saved.metadata or not isinstance(
        classifier, GBTClassificationModel
    ):
        raise StorageError(f"{model} holds no trees that were trained on a model table")
    nodes = build_node_table(
        classifier,
        saved.metadata["features"],
        build_table_examples(read_table(spark, table), stages),
    )
    return write_table(with_model_metadata(nodes, saved), output)


def with_model_metadata(df: DataFrame, saved: SavedModel) -> DataFrame:
    """Add ``model_name`` and ``model_version`` columns so that output rows can be traced to their model."""
    return df.withColumns(
        {"model_name": lit(saved.card.name), "model_version": lit(saved.card.version)}
    )
