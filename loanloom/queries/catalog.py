"""Discover and run the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from loanloom.errors import LoanloomError
from loanloom.queries import (
    datasets,
    deliveries,
    evaluation,
    features,
    steps,
    streams,
    training,
)
from loanloom.sources.plain import write_table


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query modules' public functions with the signature ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in (
            deliveries,
            steps,
            features,
            datasets,
            training,
            evaluation,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def run_query(
    spark: SparkSession, name: str, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a built-in query on the tables in ``data_dir``, also writing the result to ``output`` if given."""
    queries = discover_queries()
    if name not in queries:
        raise LoanloomError(
            f"there is no query {name}; choose from: {', '.join(queries)}"
        )
    result = queries[name](spark, data_dir)
    return write_table(result, output).read() if output else result
