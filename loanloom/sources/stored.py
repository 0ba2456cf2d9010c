"""Keyed Parquet tables with atomic upserts.

Each write creates a new directory, partitioned by a hash bucket of the key, and commits by appending
one record to ``_commits``. A job that fails before committing leaves the previous version intact, and
writes never delete files that a reader might be using. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import IntegerType, StructField, StructType

from loanloom.errors import StorageError
from loanloom.functions.sql import column
from loanloom.operators.skew import skew_aware_join
from loanloom.sources.files import CommitLog, Record, list_names, generate_unique_name
from loanloom.sources.partitioned import MAX_OPEN_FILES, write_partitioned
from loanloom.sources.plain import PlainTable
from loanloom.sources.scratch import create_small_dataframe

# The index column that pandas writes with the data. It must not be treated as a feature.
PANDAS_INDEX_COLUMN = "__index_level_0__"
BUCKETS_SETTING = "spark.loanloom.tableBuckets"
DEFAULT_BUCKETS = 8
MAX_LAYERS = 16
LAYER_FIELD = StructField("_layer", IntegerType())
BUCKET_COLUMN = "_bucket"


class StoredTable:
    """A merge-on-read table in ``folder``. Each bucket has a base plus a delta layer per upsert that affected it.

    The number of buckets is read from ``spark.loanloom.tableBuckets`` when the table is created.

    A commit can include metadata (``notes``), such as the batches already loaded. It is committed
    atomically with the rows, so a restarted job can tell where to resume. ``before_commit`` is called
    with the metadata once the data files are written, and can raise to abort the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        before_commit: Callable[[Record], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._journal = CommitLog(spark, f"{folder}/_commits")
        self.keys = list(keys) or (self._state["keys"] if self.exists else [])
        self._before_commit = before_commit

    @property
    def exists(self) -> bool:
        """Whether the table has at least one commit."""
        return self._journal.latest is not None

    @property
    def notes(self) -> Record:
        """The metadata of the latest commit."""
        return self._state["notes"] if self.exists else {}

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows. If given, filter to ``keys`` (must be distinct) and scan only their buckets."""
        if keys is None:
            return self._read(range(self._state["buckets"]))
        keys = keys.to(self._key_schema)
        matching_buckets = keys.select(self._bucket(self._state)).distinct().collect()
        return self._read({bucket for (bucket,) in matching_buckets}, keys)

    def replace(
        self, df: DataFrame, notes: Record | None = None, tasks: int | None = None
    ) -> None:
        """Overwrite the table with ``df`` and its metadata with ``notes``. See ``upsert`` for ``tasks``."""
        if not self.keys:
            raise StorageError(
                f"{self.folder} was opened without the keys to store rows by"
            )
        num_buckets = int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        state = {
            "keys": self.keys,
            "buckets": num_buckets,
            "layer": 0,
            "notes": notes or {},
        }
        self._commit(state, [self._write(df, "base", state, tasks)], df.schema)

    def upsert(
        self,
        df: DataFrame,
        deleted: DataFrame | None = None,
        notes: Record | None = None,
        tasks: int | None = None,
    ) -> None:
        """Delete the keys in ``deleted``, then upsert ``df``, replacing all rows with matching keys.

        Only the delta is written, until a bucket exceeds ``MAX_LAYERS`` and is compacted. Null keys never
        match, and new columns are null in existing rows. ``notes`` is merged into the existing metadata.

        If ``df`` is already evenly distributed, set ``tasks`` to write it with at most that many tasks and
        no shuffle. Each task writes one file per bucket.
        """
        if not self.exists:
            self.replace(df, notes, tasks)
            return
        current_schema = self._schema
        schema = StructType(
            [
                *current_schema,
                *(
                    field
                    for field in df.schema
                    if field.name not in current_schema.names
                ),
            ]
        )
        state = self._state | {
            "layer": self._state["layer"] + 1,
            "notes": self.notes | (notes or {}),
        }
        layer_col = {LAYER_FIELD.name: lit(state["layer"])}
        parts = [
            *state["parts"],
            self._write(df.to(schema).withColumns(layer_col), "rows", state, tasks),
        ]
        if deleted is not None:
            parts.append(
                self._write(
                    deleted.to(self._key_schema).withColumns(layer_col),
                    "deleted",
                    state,
                )
            )
        self._commit(state, parts, schema)
        layer_counts = Counter(bucket for part in parts for bucket in part["buckets"])
        self.compact(
            [bucket for bucket, count in layer_counts.items() if count > MAX_LAYERS]
        )

    def compact(self, buckets: Collection[int] | None = None) -> None:
        """Compact all or the given buckets into a new base, so that reads no longer need to merge delta layers."""
        state = self._state
        to_compact = {
            bucket
            for part in state["parts"]
            if part["kind"] != "base"
            for bucket in part["buckets"]
        }
        to_compact = to_compact if buckets is None else to_compact.intersection(buckets)
        if to_compact:
            remaining_parts = [
                part | {"buckets": sorted(set(part["buckets"]) - to_compact)}
                for part in state["parts"]
            ]
            self._commit(
                state,
                [*remaining_parts, self._write(self._read(to_compact), "base", state)],
                self._schema,
            )

    def unused_folders(self) -> list[str]:
        """List directories left by old versions and interrupted jobs, for cleanup by the owner's retention policy."""
        active_parts = {part["name"]: part for part in self._state["parts"]}
        unused = [
            name
            for name in list_names(self.spark, self.folder)
            if name.startswith("data-") and name not in active_parts
        ]
        for name, part in active_parts.items():
            unused += [
                f"{name}/{BUCKET_COLUMN}={bucket}"
                for bucket in part["written"]
                if bucket not in part["buckets"]
            ]
        return [f"{self.folder}/{name}" for name in unused]

    @property
    def _state(self) -> Record:
        if self._journal.latest is None:
            raise StorageError(f"{self.folder} holds no complete table")
        return self._journal.latest

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    @property
    def _key_schema(self) -> StructType:
        return StructType([field for field in self._schema if field.name in self.keys])

    def _bucket(self, state: Record) -> Column:
        return pmod(xxhash64(*map(column, self.keys)), lit(state["buckets"])).alias(
            BUCKET_COLUMN
        )

    def _read(
        self, buckets: Collection[int], keys: DataFrame | None = None
    ) -> DataFrame:
        """Merge the layers of ``buckets``, dropping rows whose key is updated or deleted in a later layer."""
        schema = self._schema
        base_paths, upsert_paths, delete_paths = (
            self._paths(kind, buckets) for kind in ("base", "rows", "deleted")
        )
        df = scanned_df = self._scan(base_paths + upsert_paths, [*schema, LAYER_FIELD])
        if keys is not None:
            df = skew_aware_join(df, keys, self.keys, "left_semi")
        if upsert_paths or delete_paths:
            changes_df = self._scan(
                upsert_paths + delete_paths, [*self._key_schema, LAYER_FIELD]
            )
            latest_layer_df = changes_df.groupBy(*self.keys).agg(
                F.max(LAYER_FIELD.name).alias("_latest")
            )
            df = skew_aware_join(
                df, latest_layer_df, self.keys, "left", key_source=scanned_df
            )
            df = df.where(
                col("_latest").isNull() | (col(LAYER_FIELD.name) == col("_latest"))
            )
        return df.to(schema)

    def _paths(self, kind: str, buckets: Collection[int]) -> list[str]:
        subdirs = []
        for part in self._state["parts"]:
            selected = [
                bucket
                for bucket in part["buckets"]
                if part["kind"] == kind and bucket in buckets
            ]
            subdirs += (
                [part["name"]]
                if selected == part["written"]
                else [f"{part['name']}/{BUCKET_COLUMN}={b}" for b in selected]
            )
        return [f"{self.folder}/{subdir}" for subdir in subdirs]

    def _scan(self, paths: Sequence[str], fields: Iterable[StructField]) -> DataFrame:
        schema = StructType(list(fields))
        if not paths:
            return create_small_dataframe(self.spark, [], schema.toDDL())
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _write(
        self, df: DataFrame, kind: str, state: Record, tasks: int | None = None
    ) -> Record:
        name = generate_unique_name("data")
        bucketed_df = df.select("*", self._bucket(state))
        if tasks and state["buckets"] < MAX_OPEN_FILES:
            partitioned_df = bucketed_df.coalesce(tasks)
        else:
            # Rebalance to keep the file count per bucket low and to split buckets skewed by hot or null keys.
            partitioned_df = bucketed_df.hint("rebalance", BUCKET_COLUMN)
        write_partitioned(partitioned_df, f"{self.folder}/{name}", [BUCKET_COLUMN])
        entries = list_names(self.spark, f"{self.folder}/{name}")
        written = sorted(
            int(entry.removeprefix(f"{BUCKET_COLUMN}="))
            for entry in entries
            if entry.startswith(BUCKET_COLUMN)
        )
        return {"name": name, "kind": kind, "written": written, "buckets": written}

    def _commit(self, state: Record, parts: list[Record], schema: StructType) -> None:
        if self._before_commit:
            self._before_commit(state["notes"])
        active_parts = [part for part in parts if part["buckets"]]
        self._journal.append(
            state | {"parts": active_parts, "schema": schema.toNullable().jsonValue()}
        )


def open_table(spark: SparkSession, path: str) -> StoredTable | PlainTable:
    """Open the table written by this library at ``path``. If there is none, the result's ``exists`` is false."""
    bucketed_table = StoredTable(spark, path)
    return bucketed_table if bucketed_table.exists else PlainTable(spark, path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by this library, or any Parquet file or directory."""
    table = open_table(spark, path)
    return (
        table.read()
        if table.exists
        else spark.read.parquet(path).drop(PANDAS_INDEX_COLUMN)
    )
