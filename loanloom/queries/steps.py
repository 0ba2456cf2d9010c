"""Individual steps of the feature pipeline, for inspecting inputs and intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import OVERDUE_FLAGS, STANDARD_LAYOUT
from loanloom.operators import columns, encoding, history, labels
from loanloom.operators.codes import count_codes
from loanloom.operators.features import join_feature_tables
from loanloom.operators.vocabulary import fit_vocabulary
from loanloom.queries.tables import TableReader
from loanloom.sources.deliveries import read_shards
from loanloom.sources.label_files import read_labels
from loanloom.sources.plain import write_table


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the model table from Parquet."""
    return TableReader(spark, data_dir).read("application_facts")


def shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loan history from its shards."""
    return read_shards(spark, TableReader(spark, data_dir).shards())


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels from CSV."""
    return read_labels(spark, TableReader(spark, data_dir).label_csv())


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model table to Parquet and read it back."""
    tables = TableReader(spark, data_dir)
    return write_table(tables.read("application_facts"), tables.scratch("facts")).read()


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop uninformative columns from the loan history and rename ``rn`` to ``loan_number``."""
    loans = TableReader(spark, data_dir).read("loan_history")
    return columns.drop_and_rename_columns(
        loans, drop=[*STANDARD_LAYOUT.dropped, "shard"], rename={"rn": "loan_number"}
    )


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the loan key and the payment status columns, which are matched by name."""
    loans = TableReader(spark, data_dir).read("loan_history")
    return loans.select("id", "rn", *STANDARD_LAYOUT.payments(loans))


def invert_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invert each loan's overdue flags so that 1 means overdue."""
    flags = (
        TableReader(spark, data_dir)
        .read("loan_history")
        .select("id", "rn", *OVERDUE_FLAGS)
    )
    return columns.invert_flags(flags, OVERDUE_FLAGS)


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing feature values in the model table with 0."""
    facts = TableReader(spark, data_dir).read("application_facts")
    return columns.fill_missing(facts, columns.feature_columns(facts))


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count applicant loans per distinct value of each numeric or string attribute."""
    loans = TableReader(spark, data_dir).loans("applicant_history")
    return count_codes(loans, STANDARD_LAYOUT.attributes(loans))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the loan attributes, replacing them with one indicator column per observed value."""
    loans = TableReader(spark, data_dir).loans()
    return encoding.one_hot_encode(loans, fit_vocabulary(loans))


def append_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each loan's overdue flags, keeping the original columns."""
    flags = TableReader(spark, data_dir).loans().select("id", "rn", *OVERDUE_FLAGS)
    return encoding.one_hot_encode(flags, fit_vocabulary(flags), keep_attributes=True)


def scale_by_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multiply each loan's ordinal attributes by its share of the client's total weight."""
    loans = TableReader(spark, data_dir).loans()
    ordinal_columns = history.get_ordinal_attributes(loans)
    return history.scale_by_weight(
        loans.select("id", "rn", *ordinal_columns), ordinal_columns
    )


def join_feature_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join history depth, weighted means and overdue profile into one row per client."""
    loans = TableReader(spark, data_dir).loans()
    means = history.compute_weighted_means(loans, history.get_ordinal_attributes(loans))
    return join_feature_tables(
        [
            history.compute_history_depth(loans),
            means,
            history.build_overdue_profile(loans),
        ]
    )


def join_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each client's history depth to its labels, returning one row per valid label row."""
    tables = TableReader(spark, data_dir)
    return labels.join_labels(
        history.compute_history_depth(tables.loans()), tables.read("default_labels")
    )
