"""Spark session configuration required by the jobs, and helpers for scaling parallelism to data size."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Streams checkpoint every batch, so the checkpoint files would otherwise accumulate.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression costs several calls into the JVM.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Keep generated code cached for jobs that rerun the same plan for every shard or batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
WIDE_TABLE_SETTINGS = {
    # Whole-stage codegen over forty columns produces one huge method that the JVM takes many seconds to
    # compile, or never compiles. Above this limit Spark runs the operators separately, up to 8x faster.
    "spark.sql.codegen.hugeMethodLimit": "2500",
    # Constraint propagation is quadratic in the number of projected columns and takes seconds for a feature table.
    "spark.sql.constraintPropagation.enabled": "false",
}
SESSION_DEFAULTS = {
    **WIDE_TABLE_SETTINGS,
    # The streams never drop late rows, so their state must be able to exceed the heap size.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
MAX_CONCURRENT_JOBS = 8
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_lock = Lock()


def start_session(app_name: str = "loanloom") -> SparkSession:
    """Get or create a Spark session. The master and resources are configured through ``spark-submit``."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=STARTUP_SETTINGS)
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply any ``SESSION_DEFAULTS`` that are not already set on the session."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def lent_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply settings until the last concurrent context using them exits, without overriding existing session values."""
    with _lock:
        managed_keys = [
            key
            for key in settings
            if (spark, key) in _ref_counts or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
            _ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes. It is based on file sizes and is very large if unknown."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def choose_task_count(
    spark: SparkSession, work_units: int, min_per_task: int, max_per_task: int
) -> int:
    """Choose a task count for ``work_units``, targeting ``min_per_task`` to ``max_per_task`` units per task.

    Adaptive query execution sizes tasks by shuffle bytes, which underestimates compute-heavy stages
    with small rows. Those stages use this function instead.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(work_units / min_per_task)
    )
    return max(1, parallelism, math.ceil(work_units / max_per_task))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs concurrently and return their results in the order of ``items``."""
    items = list(items)
    if len(items) == 1:
        return [job(items[0])]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
