"""Queries that train, save and apply credit default models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from loanloom.models import curves, importance, validation
from loanloom.models.boosting import TABLE_SETTINGS, with_score
from loanloom.models.bundle import Bundle, fit_encoder, history_examples
from loanloom.models.stages import (
    BalancedTrees,
    TypeNarrower,
    build_table_examples,
    build_table_stages,
)
from loanloom.operators.columns import feature_columns
from loanloom.operators.features import feature_names
from loanloom.operators.labels import (
    CLASSES,
    collect_class_counts,
    class_weight,
    filter_labelled_rows,
)
from loanloom.operators.sampling import with_holdout
from loanloom.plans import promotion, scoring
from loanloom.plans import training as jobs
from loanloom.plans.features import build_feature_table
from loanloom.queries.deliveries import merged_label_table
from loanloom.queries.tables import TableReader
from loanloom.session import run_concurrently
from loanloom.sources.saved_models import (
    ModelCard,
    load_model,
    read_metadata,
    save_model,
)
from loanloom.sources.scratch import materialize, create_small_dataframe
from loanloom.sources.stored import read_table

FACTS_TABLE = "application_facts"
TWENTY_ROUND_SETTINGS = replace(TABLE_SETTINGS, rounds=20)


def train_from_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the model table, reload the model and return each training row's class weight and score."""
    tables = TableReader(spark, data_dir)
    saved = load_model(
        spark,
        jobs.train_from_table(
            spark, tables.path(FACTS_TABLE), tables.scratch("models")
        ),
    )
    labelled_df = filter_labelled_rows(tables.read(FACTS_TABLE))
    weight = class_weight(collect_class_counts(labelled_df)).alias("class_weight")
    return with_score(saved.model, labelled_df).select("id", "flag", weight, "score")


def fit_staged_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit type downcasting and the classifier as one pipeline, then reload it and score every row."""
    tables = TableReader(spark, data_dir)
    facts = tables.read(FACTS_TABLE)
    pipeline_model = Pipeline(
        stages=[TypeNarrower(), *build_table_stages(facts), BalancedTrees()]
    ).fit(facts)
    saved = load_model(
        spark, save_model(spark, pipeline_model, tables.scratch("models"), ModelCard())
    )
    return with_score(saved.model, facts).select("id", "flag", "score")


def train_and_save_bundle(
    spark: SparkSession, tables: TableReader, split: str | None = None
) -> str:
    """Train a bundle on the loan history and its labels, save it and return its path."""
    history_paths = [tables.path("loan_history")]
    return jobs.train_from_history(
        spark, history_paths, tables.label_csv(), tables.scratch("models"), split
    )


def train_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a bundle, reload it and return each labelled client's split assignment and score."""
    tables = TableReader(spark, data_dir)
    split_path = tables.scratch("split")
    bundle = Bundle.from_model(
        load_model(spark, train_and_save_bundle(spark, tables, split_path)).model
    )
    return read_table(spark, split_path).join(
        bundle.score(tables.read("loan_history")).select("id", "score"), "id"
    )


def shards_to_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart of the two-stage job and score the stored feature table with the reloaded model.

    The first run stops after writing the feature table. The second reuses it and trains the model.
    """
    tables = TableReader(spark, data_dir)
    shard_paths = tables.shards()
    labels_path = tables.label_csv()
    features_path = tables.scratch("features")
    build_feature_table(spark, shard_paths, labels_path, features_path)
    saved = load_model(
        spark,
        jobs.train_from_shards(
            spark, shard_paths, labels_path, features_path, tables.scratch("models")
        ),
    )
    return with_score(saved.model, read_table(spark, features_path)).select(
        "id", "flag", "score"
    )


def score_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each applicant with a saved bundle and count its attribute values that were not seen in training."""
    tables = TableReader(spark, data_dir)
    applicant_paths = [tables.path("applicant_history")]
    scores = scoring.score_history(
        spark,
        train_and_save_bundle(spark, tables),
        applicant_paths,
        tables.scratch("scores"),
    )
    return scores.read().select("id", "loan_rows", "unseen_cells", "score")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to four reasons for each applicant's score."""
    tables = TableReader(spark, data_dir)
    applicant_paths = [tables.path("applicant_history")]
    return scoring.explain_history(
        spark,
        train_and_save_bundle(spark, tables),
        applicant_paths,
        tables.scratch("reasons"),
    ).read()


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a model trained on the initial history with one retrained to include the applicants and later labels."""
    tables = TableReader(spark, data_dir)
    return promotion.retrain_and_promote(
        spark,
        shards=[tables.path("loan_history")],
        labels=tables.label_csv(),
        newer_shards=[tables.path("applicant_history")],
        label_table=merged_label_table(spark, tables).folder,
        models=tables.scratch("models"),
    )


def resume_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training row's score from a run stopped halfway, the resumed run and an uninterrupted run."""
    tables = TableReader(spark, data_dir)
    table_path = tables.path(FACTS_TABLE)
    models_dir = tables.scratch("models")

    def train_interrupted() -> dict[str, str]:
        partial_path = jobs.train_from_table(
            spark, table_path, models_dir, stop_after=10, settings=TWENTY_ROUND_SETTINGS
        )
        return {
            "score_at_stop": partial_path,
            "score_resumed": jobs.resume_training(
                spark, partial_path, table_path, models_dir
            ),
        }

    def train_uninterrupted() -> dict[str, str]:
        return {
            "score_unbroken": jobs.train_from_table(
                spark, table_path, models_dir, settings=TWENTY_ROUND_SETTINGS
            )
        }

    interrupted_paths, uninterrupted_paths = run_concurrently(
        spark, lambda run: run(), [train_interrupted, train_uninterrupted]
    )
    df = filter_labelled_rows(tables.read(FACTS_TABLE))
    for score_column, model_path in (interrupted_paths | uninterrupted_paths).items():
        df = with_score(load_model(spark, model_path).model, df, score_column)
    return df.select("id", "flag", *interrupted_paths, *uninterrupted_paths)


def train_long_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for 200 boosting rounds and return the training loss and AUC recorded every 30 rounds."""
    tables = TableReader(spark, data_dir)
    metadata = read_metadata(
        spark,
        jobs.train_long_run(spark, tables.path(FACTS_TABLE), tables.scratch("models")),
    )
    row_count = filter_labelled_rows(tables.read(FACTS_TABLE)).count()
    return create_small_dataframe(
        spark,
        [
            (point["round_no"], row_count, point["balanced_log_loss"], point["auc"])
            for point in metadata["training_curve"]
        ],
        "round_no int, train_rows bigint, train_loss double, train_auc double",
    )


def export_model_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the model table and export every tree node for use outside the cluster."""
    tables = TableReader(spark, data_dir)
    model_path = jobs.train_from_table(
        spark, tables.path(FACTS_TABLE), tables.scratch("models")
    )
    nodes_table = scoring.export_trees(
        spark, model_path, tables.path(FACTS_TABLE), tables.scratch("nodes")
    )
    return nodes_table.read().drop("model_name", "model_version")


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and holdout loss and AUC on the model table after each of 20 boosting rounds."""
    examples = with_holdout(
        materialize(
            build_table_examples(TableReader(spark, data_dir).read(FACTS_TABLE))
        )
    )
    return curves.learning_curve(examples, TWENTY_ROUND_SETTINGS)


def cross_validated_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an out-of-fold score for every labelled row of the model table."""
    return validation.out_of_fold_scores(
        build_table_examples(TableReader(spark, data_dir).read(FACTS_TABLE)),
        TABLE_SETTINGS,
    )


def tune_tree_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search two tree depths and two learning rates, save the best model and return the holdout AUCs."""
    tables = TableReader(spark, data_dir)
    return jobs.tune_trees(spark, tables.path(FACTS_TABLE), tables.scratch("models"))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model table's features by permutation importance, measured as the drop in holdout AUC."""
    facts = TableReader(spark, data_dir).read(FACTS_TABLE)
    examples = with_holdout(build_table_examples(facts))
    return importance.permutation_importance(
        examples, feature_columns(facts), TABLE_SETTINGS
    )


def backward_feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holdout AUC of successively smaller history feature sets, marking the smallest that preserves it."""
    tables = TableReader(spark, data_dir)
    history = tables.read("loan_history")
    encoder = fit_encoder(history)
    examples = with_holdout(
        history_examples(encoder, history, tables.read("default_labels"))
    )
    return importance.backward_selection(
        examples, feature_names(encoder.vocabulary()), TABLE_SETTINGS
    )


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each labelled row with the saved logistic baseline, or return no rows if either class is missing."""
    tables = TableReader(spark, data_dir)
    labelled_df = filter_labelled_rows(tables.read(FACTS_TABLE))
    if set(collect_class_counts(labelled_df)) != set(CLASSES):
        return create_small_dataframe(
            spark, [], "id bigint, flag tinyint, score double"
        )
    saved = load_model(
        spark,
        jobs.train_linear(spark, tables.path(FACTS_TABLE), tables.scratch("models")),
    )
    return with_score(saved.model, labelled_df).select("id", "flag", "score")
