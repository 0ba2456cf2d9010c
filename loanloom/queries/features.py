"""Queries for client-level and loan-level features."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, lit, size, transform

from loanloom.functions.sql import name_at
from loanloom.layout import STANDARD_LAYOUT
from loanloom.operators import history, shares
from loanloom.operators.columns import nonzero_features
from loanloom.operators.features import build_client_features, summary_feature_exprs
from loanloom.operators.feed import apply_updates, names_a_loan, winning_updates
from loanloom.plans import features as jobs
from loanloom.queries.tables import TableReader
from loanloom.sources.files import Record
from loanloom.sources.label_files import read_labels
from loanloom.sources.plain import write_table
from loanloom.sources.scratch import materialize


def entity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled feature table in long format, with one row per label row and non-zero feature."""
    tables = TableReader(spark, data_dir)
    return nonzero_features(
        build_client_features(
            tables.read("loan_history"), read_labels(spark, tables.label_csv())
        )
    )


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downcast feature table for all shards and return its non-zero values with their ``stored_type``."""
    tables = TableReader(spark, data_dir)
    feature_table = jobs.build_feature_table(
        spark, tables.shards(), tables.label_csv(), tables.scratch("features")
    )
    return nonzero_features(feature_table.read(), with_types=True)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed attribute value with its indicator name, slot and loan count."""
    tables = TableReader(spark, data_dir)
    return jobs.save_vocabulary(
        spark, [tables.path("loan_history")], tables.scratch("vocabulary")
    ).read()


def encode_with_saved_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode applicants with the vocabulary fitted on the training history and return their non-zero features."""
    tables = TableReader(spark, data_dir)
    vocabulary_table = jobs.save_vocabulary(
        spark, [tables.path("loan_history")], tables.scratch("vocabulary")
    )
    vocabulary = jobs.load_vocabulary(spark, vocabulary_table.folder)
    return nonzero_features(
        build_client_features(tables.read("applicant_history"), vocabulary=vocabulary)
    )


def one_hot_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-hot encoded loans and return each loan's active ``indicators``."""
    tables = TableReader(spark, data_dir)
    matrix = jobs.encode_loans(
        spark, [tables.path("loan_history")], tables.scratch("indicators")
    )
    names = matrix.notes["indicators"]
    active_indicators = array_join(
        transform("slots", lambda slot: name_at(names, slot)), ","
    )
    return matrix.read().select(
        "id",
        "rn",
        active_indicators.alias("indicators"),
        lit(len(names)).alias("width"),
    )


def client_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and recency-weighted share of each category value observed for each client."""
    loans = TableReader(spark, data_dir).loans()
    return shares.compute_category_shares(loans, STANDARD_LAYOUT.attributes(loans))


def text_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each applicant's count and share per sales channel, flagging name collisions."""
    return shares.compute_text_shares(
        TableReader(spark, data_dir).loans("applicant_history"), "channel"
    )


def loan_payment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and standard deviation of each loan's monthly payment statuses."""
    return history.compute_payment_stats(TableReader(spark, data_dir).loans())


def loan_recency_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's recency weight, along with its client's history length and total weight."""
    return history.with_recency_weights(
        TableReader(spark, data_dir).loans().select("id", "rn")
    )


def client_history_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each client's history length, total weight, and gaps and duplicates in loan sequence numbers."""
    return history.compute_history_depth(TableReader(spark, data_dir).loans())


def client_weighted_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the recency-weighted mean of each ordinal attribute per client."""
    loans = TableReader(spark, data_dir).loans()
    return history.compute_weighted_means(loans, history.get_ordinal_attributes(loans))


def client_overdue_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's overdue shares and counts, total weight and payment statistics."""
    return history.build_overdue_profile(TableReader(spark, data_dir).loans())


def features_as_of_each_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the main point-in-time client features as of each loan. Overdue means more than 90 days past due."""
    return history.build_point_in_time_features(
        TableReader(spark, data_dir).loans(), "is_zero_loans90"
    )


def append_shards_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a shard loader failure and restart, then summarise each client's stored row.

    The load is interrupted after the middle shard is written but before it is committed, then restarted
    with all shards. Finally, the first shard is replayed to exercise idempotency.
    """
    tables = TableReader(spark, data_dir)
    shards = tables.shards()
    output = tables.scratch("features")

    def fail_at_middle_shard(metadata: Record) -> None:
        if len(metadata["shards"]) > len(shards) // 2:
            raise InterruptedError

    with suppress(InterruptedError):
        jobs.append_shards(spark, shards, output, before_commit=fail_at_middle_shard)
    jobs.append_shards(spark, shards, output)
    totals = jobs.append_shards(spark, shards[:1], output).totals()
    return totals.withColumns(summary_feature_exprs()).select(
        "id",
        col("deliveries").alias("shards"),
        "loan_rows",
        size(F.filter("term_rows", lambda count: count > 0))
        .cast("bigint")
        .alias("distinct_codes"),
        "total_weight",
        "enc_paym_means",
    )


def refresh_changed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all clients' features, apply the loan feed, and return the affected clients' non-zero features."""
    tables = TableReader(spark, data_dir)
    shards = [tables.path("loan_history")]
    output = tables.scratch("features")
    jobs.append_shards(spark, shards, output)
    store = jobs.refresh_features(spark, shards, tables.path("loan_feed"), output)
    affected_clients = (
        tables.read("loan_feed").filter(names_a_loan()).select("id").distinct()
    )
    return store.nonzero_features(affected_clients)


def republish_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a publish failure and retry, summarising each feature in two releases read as plain Parquet.

    The second release includes the loan feed and label updates. It is interrupted once after the write
    but before the commit, and then retried.
    """
    tables = TableReader(spark, data_dir)
    shards = [tables.path("loan_history")]
    labels = tables.label_csv()
    output = tables.scratch("features")
    inputs = (shards, tables.path("loan_feed"), labels, tables.path("label_lines"))

    def fail_before_commit(metadata: Record) -> None:
        raise InterruptedError

    jobs.build_feature_table(spark, shards, labels, output)
    first_summary = _summarise_release(spark.read.parquet(output), 1)
    with suppress(InterruptedError):
        jobs.republish_feature_table(
            spark, *inputs, output, before_commit=fail_before_commit
        )
    jobs.republish_feature_table(spark, *inputs, output)
    return first_summary.union(_summarise_release(spark.read.parquet(output), 2))


def _summarise_release(table: DataFrame, release_no: int) -> DataFrame:
    row_counts = (
        table.selectExpr("count(*) AS table_rows", "count_if(flag = 1) AS default_rows")
        .first()
        .asDict()
    )
    feature_values = nonzero_features(table, with_types=True).withColumn(
        "release_no", lit(release_no)
    )
    return materialize(
        feature_values.groupBy("release_no", "feature", "stored_type").agg(
            *(
                lit(count).cast("bigint").alias(name)
                for name, count in row_counts.items()
            ),
            F.count("*").alias("nonzero_rows"),
            F.sum("feature_value").alias("value_sum"),
        )
    )


def reconcile_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the clients, columns and values in the feature table that change when the loan feed is applied."""
    tables = TableReader(spark, data_dir)
    loans = tables.read("loan_history")
    latest_updates = materialize(winning_updates(tables.read("loan_feed")))
    updated = materialize(apply_updates(loans, latest_updates.drop("update_id")))
    old_path, new_path = (
        write_table(build_client_features(df), tables.scratch("features")).folder
        for df in (loans, updated)
    )
    return jobs.reconcile_tables(
        spark, old_path, new_path, tables.scratch("differences")
    )
