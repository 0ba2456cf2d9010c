"""Jobs that prepare stored tables for training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from loanloom.functions.sql import finite_or_zero, quoted
from loanloom.operators.columns import feature_columns, forbid_columns, require_numeric
from loanloom.operators.labels import (
    collect_class_counts,
    class_weight,
    deduplicate_labels,
    filter_labelled_rows,
)
from loanloom.operators.narrowing import narrow_types
from loanloom.operators.sampling import (
    DEFAULT_SEED,
    VALIDATION_ROWS,
    stratified_sample,
    with_holdout,
)
from loanloom.operators.skew import join_lookup
from loanloom.sources.deliveries import BOOKKEEPING_KEY, read_shards
from loanloom.sources.label_files import read_labels
from loanloom.sources.plain import PlainTable, write_table
from loanloom.sources.scratch import materialize
from loanloom.sources.stored import StoredTable, read_table


def compact_table(spark: SparkSession, table: str) -> StoredTable:
    """Compact a keyed table's upserts into its base files so that reads need only a plain scan."""
    bucketed_table = StoredTable(spark, table)
    bucketed_table.compact()
    return bucketed_table


def export_table(spark: SparkSession, table: str, output: str) -> PlainTable:
    """Export the current snapshot of a keyed table as plain Parquet for external tools."""
    bucketed_table = StoredTable(spark, table)
    return write_table(bucketed_table.read(), output, bucketed_table.notes)


def narrow_table(spark: SparkSession, table: str, output: str) -> PlainTable:
    """Rewrite a model table with its columns downcast to the narrowest types that fit their values."""
    return write_table(narrow_types(read_table(spark, table)), output)


def sample_table(
    spark: SparkSession,
    table: str,
    output: str,
    size: int = VALIDATION_ROWS,
    seed: int = DEFAULT_SEED,
) -> PlainTable:
    """Write a sample of a model table, stratified by class."""
    return write_table(stratified_sample(read_table(spark, table), size, seed), output)


def export_training_matrix(spark: SparkSession, table: str, output: str) -> PlainTable:
    """Export the labelled rows of a model table with zero-filled double features and a ``class_weight`` column.

    External trainers can read ``output`` as plain Parquet. The ``features`` metadata entry in its ``_table.json``
    lists the feature names in order.
    """
    labelled = filter_labelled_rows(read_table(spark, table))
    features = feature_columns(labelled)
    require_numeric(labelled, features, table)
    matrix = labelled.selectExpr(
        "id",
        *(f"{finite_or_zero(name)} AS {quoted(name)}" for name in features),
        "flag",
    )
    return write_table(
        matrix.withColumn("class_weight", class_weight(collect_class_counts(labelled))),
        output,
        {"features": features},
    )


def split_history(
    spark: SparkSession,
    shards: list[str],
    labels: str,
    output: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split the labelled loans by client and write them to the ``side=training`` and ``side=validation`` partitions.

    Both partitions are written in a single pass and committed together. Returns each client's ``flag``,
    ``loan_rows`` and ``held_out``.
    """
    history = read_shards(spark, shards)
    added_columns = ["flag", "side"]
    forbid_columns(history, added_columns, "the loan history")
    loan_counts = history.groupBy("id").agg(count("*").alias("loan_rows"))
    clients = with_holdout(
        materialize(
            deduplicate_labels(read_labels(spark, labels)).join(loan_counts, "id")
        ),
        seed,
    )
    side = when(col("held_out"), "validation").otherwise("training").alias("side")
    write_table(
        join_lookup(history, clients.select("id", "flag", side), "id"),
        output,
        {BOOKKEEPING_KEY: added_columns},
        ["side"],
    )
    return clients
