"""Shared test helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from loanloom.session import STARTUP_SETTINGS, apply_defaults
from loanloom.sources.scratch import create_small_dataframe

CAPTURED_PLANS: ContextVar[list[str]] = ContextVar("plans")


def create_local_session() -> SparkSession:
    """Create a small local Spark session. Its time zone is far from UTC, which must not affect results."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.driver.memory", "4g")
        # Tests are too short to benefit from the JVM's optimizing JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    apply_defaults(spark)
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


@dataclass(frozen=True)
class QueryRun:
    """A query's result, the physical plans of its steps, and its input directory."""

    rows: pa.Table
    plan: str
    data_dir: str

    def sql(self, statement: str) -> pa.Table:
        """Run a SQL statement in DuckDB against the same input tables."""
        return run_duckdb_sql(self.data_dir, statement)


def run_query(
    query: Callable[[SparkSession, str], DataFrame], spark: SparkSession, data_dir: str
) -> QueryRun:
    """Run a query, collecting its full result and physical plans."""
    CAPTURED_PLANS.set([])
    result_df = query(spark, data_dir)
    return QueryRun(
        result_df.toArrow(),
        "\n".join([*CAPTURED_PLANS.get(), get_physical_plan(result_df)]),
        data_dir,
    )


def run_duckdb_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                1e-9,
                1e-12,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def _sort_table(table: pa.Table) -> pa.Table:
    sortable_fields = [
        field for field in table.schema if not pa.types.is_list(field.type)
    ]
    exact_keys = {
        field.name: table[field.name]
        for field in sortable_fields
        if not pa.types.is_floating(field.type)
    }
    float_keys = {
        field.name: table[field.name].cast(pa.float32())
        for field in sortable_fields
        if field.name not in exact_keys
    }
    sort_keys = pa.table(exact_keys | float_keys)
    return table.take(
        pc.sort_indices(
            sort_keys,
            [(pc.field(i), "ascending") for i in range(sort_keys.num_columns)],
        )
    )


def to_pandas(table: DataFrame) -> pd.DataFrame:
    """Collect a Spark DataFrame into pandas via Arrow."""
    return table.toArrow().to_pandas()


def collect_sorted_rows(table: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, table.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def compute_pairwise_auc(labels: object, scores: object) -> float:
    """Compute ROC AUC by comparing every pair of positive and negative examples."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((score_diffs > 0).mean() + (score_diffs == 0).mean() / 2)


def compute_balanced_log_loss(labels: object, scores: object) -> float:
    """Compute log loss with both classes weighted equally."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    return float(
        -(np.log(scores[labels == 1]).mean() + np.log(1 - scores[labels == 0]).mean())
        / 2
    )


def get_physical_plan(table: DataFrame) -> str:
    """Return the physical plan as a string."""
    return table._jdf.queryExecution().executedPlan().toString()


def get_max_partition_rows(table: DataFrame) -> int:
    """Return the row count of the largest output partition."""
    partition_ids = table.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist())


def create_df(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given schema and rows."""
    return create_small_dataframe(spark, rows, schema)
