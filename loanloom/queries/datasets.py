"""Queries for profiling, screening, downcasting and splitting training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from loanloom.operators import drift, narrowing, profiling, sampling, screening
from loanloom.operators.columns import unpivot_features, feature_columns, union_by_name
from loanloom.plans import datasets as jobs
from loanloom.queries.tables import TableReader


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each model table feature: missing and infinite counts, range, and whether it has fractional values."""
    facts = TableReader(spark, data_dir).read("application_facts")
    profile = profiling.profile_columns(facts, feature_columns(facts))
    return profile.select(
        "column_name",
        "missing_cells",
        "infinite_cells",
        "min_value",
        "max_value",
        "has_fraction",
    )


def plan_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the narrowest type for each model table feature and the number of values the cast would change."""
    return narrowing.plan_types(TableReader(spark, data_dir).read("application_facts"))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table with downcast types, then read it back and unpivot its features."""
    tables = TableReader(spark, data_dir)
    narrowed_table = jobs.narrow_table(
        spark, tables.path("application_facts"), tables.scratch("narrowed")
    )
    return unpivot_features(narrowed_table.read()).select(
        "id", "column_name", "stored_type", "cell"
    )


def overflow_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the model table columns that would overflow a 16-bit integer."""
    return profiling.overflow_audit(
        TableReader(spark, data_dir).read("application_facts")
    )


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each history feature for sparsity, range, fractional values and 16-bit overflow."""
    profile = screening.profile_features(
        TableReader(spark, data_dir).read("loan_history")
    )
    return profile.withColumn("overflows", profiling.exceeds())


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality, and hence the encoded width, of each loan history and model table column."""
    tables = TableReader(spark, data_dir)
    return union_by_name(
        [
            profiling.estimate_distinct(tables.read(name)).select(
                lit(name).alias("table_name"), "*"
            )
            for name in ("loan_history", "application_facts")
        ]
    )


def approx_feature_borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the boundaries that split each model table feature into 32 quantile bins."""
    facts = TableReader(spark, data_dir).read("application_facts")
    return profiling.quantile_borders(facts, feature_columns(facts))


def code_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each attribute's distribution drift between the training and applicant histories."""
    tables = TableReader(spark, data_dir)
    return drift.compute_code_drift(tables.loans(), tables.loans("applicant_history"))


def default_rate_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the client default rate and lift for each category value."""
    tables = TableReader(spark, data_dir)
    return screening.compute_default_rates(
        tables.read("loan_history"), tables.read("default_labels")
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each share and count feature against the default label."""
    tables = TableReader(spark, data_dir)
    return screening.compute_feature_aucs(
        tables.read("loan_history"), tables.read("default_labels")
    )


def redundant_feature_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find highly correlated pairs of share features."""
    return screening.find_correlated_shares(
        TableReader(spark, data_dir).read("loan_history")
    )


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``id`` and ``flag`` for a stratified validation sample of the model table."""
    return sampling.stratified_sample(
        TableReader(spark, data_dir).read("application_facts")
    ).select("id", "flag")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the loan history's training and validation splits and return each client's assignment."""
    tables = TableReader(spark, data_dir)
    return jobs.split_history(
        spark,
        [tables.path("loan_history")],
        tables.label_csv(),
        tables.scratch("split"),
    )


def export_training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the model table as a zero-filled, class-weighted training matrix and read it back."""
    tables = TableReader(spark, data_dir)
    return jobs.export_training_matrix(
        spark, tables.path("application_facts"), tables.scratch("matrix")
    ).read()
