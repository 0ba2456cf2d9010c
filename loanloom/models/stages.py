"""The library's operations as ``pyspark.ml`` pipeline stages, which can be chained with other stages and saved."""

from __future__ import annotations

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from loanloom.functions.sql import finite_or_zero
from loanloom.layout import HistoryLayout
from loanloom.models.boosting import TABLE_SETTINGS, TreeSettings, fit_trees
from loanloom.operators.columns import feature_columns, require_numeric
from loanloom.operators.features import feature_array_expr
from loanloom.operators.labels import filter_labelled_rows
from loanloom.operators.narrowing import narrow_types
from loanloom.operators.totals import (
    compute_client_totals,
    compute_packed_totals,
    unpack_totals,
)
from loanloom.operators.vocabulary import Vocabulary


class HistoryEncoder(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Aggregate raw loan history into per-client totals using the training vocabulary."""

    vocabulary_json = Param(
        Params._dummy(), "vocabulary_json", "the training vocabulary"
    )
    layout_json = Param(
        Params._dummy(), "layout_json", "the roles of the history's columns"
    )

    @classmethod
    def of(cls, vocabulary: Vocabulary, layout: HistoryLayout) -> HistoryEncoder:
        """Create an encoder from a fitted vocabulary and a history layout."""
        return cls()._set(
            vocabulary_json=vocabulary.to_json(), layout_json=layout.to_json()
        )

    def vocabulary(self) -> Vocabulary:
        """Return the training vocabulary."""
        return Vocabulary.from_json(self.getOrDefault(self.vocabulary_json))

    def layout(self) -> HistoryLayout:
        """Return the column roles of the history table."""
        return HistoryLayout.from_json(self.getOrDefault(self.layout_json))

    def joined(self, history: DataFrame, clients: DataFrame) -> DataFrame:
        """Encode as in ``transform`` and join to ``clients`` (one row per ``id``), sorting totals before unpacking."""
        vocabulary = self.vocabulary()
        packed_df = compute_packed_totals(history, vocabulary, self.layout())
        return unpack_totals(packed_df.join(clients.hint("merge"), "id"), vocabulary)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return compute_client_totals(dataset, self.vocabulary(), self.layout())


class FeatureNarrower(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Add the ``features`` vector to client totals, downcasting every feature to a 32-bit float.

    This is the smallest type that fits the ratios and counts of unseen clients. An integer type
    inferred from the training data could overflow on new data, and inferring one per batch would
    make a client's score depend on the other clients in the batch.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "features", array_to_vector(feature_array_expr().cast("array<float>"))
        )


class TypeNarrower(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Stateless stage that applies ``narrow_types``, downcasting each DataFrame based on its own values."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return narrow_types(dataset)


class BalancedTrees(Estimator):
    """Estimator that wraps ``fit_trees`` for use as the final pipeline stage."""

    def __init__(self, settings: TreeSettings = TABLE_SETTINGS):
        super().__init__()
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> GBTClassificationModel:
        return fit_trees(filter_labelled_rows(dataset), self.settings)


def build_table_stages(df: DataFrame) -> list[Transformer]:
    """Build stages that assemble a model table's feature columns, replacing null, NaN and infinity with 0.

    Both stages are built into Spark, so a table model can be loaded without installing this library.
    """
    feature_cols = feature_columns(df)
    require_numeric(df, feature_cols, "the model table")
    cleaned_exprs = {
        f"_feature_{position}": finite_or_zero(name)
        for position, name in enumerate(feature_cols)
    }
    select_list = ", ".join(
        f"{expression} AS {alias}" for alias, expression in cleaned_exprs.items()
    )
    return [
        SQLTransformer(statement=f"SELECT *, {select_list} FROM __THIS__"),
        VectorAssembler(inputCols=list(cleaned_exprs), outputCol="features"),
    ]


def build_table_examples(
    df: DataFrame, stages: list[Transformer] | None = None
) -> DataFrame:
    """Convert a model table's labelled rows to ``id``, ``flag`` and ``features``, building ``stages`` if omitted."""
    pipeline = PipelineModel(stages or build_table_stages(df))
    return pipeline.transform(filter_labelled_rows(df)).select("id", "flag", "features")
