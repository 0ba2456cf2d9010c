"""Output tables that any Parquet reader can load directly from the table path.

Each release (a table version) is fully written to a staging directory next to the table, hidden from
readers by a leading underscore, and then renamed into place. Readers see the old release, the new one,
or no table between the two renames, but never partial or mixed data. This requires a file system with
atomic directory renames.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from loanloom.errors import StorageError
from loanloom.sources import files
from loanloom.sources.files import Record
from loanloom.sources.partitioned import write_partitioned

MANIFEST_FILE = "_table.json"
# Releases written by this process. It must not delete any others.
_own_releases: set[str] = set()


class PlainTable:
    """A Parquet table in ``folder``, with metadata (``notes``) that is replaced together with its rows.

    ``before_commit`` is called with the metadata once a release is staged, and can raise to abort the commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        before_commit: Callable[[Record], None] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._before_commit = before_commit

    @property
    def exists(self) -> bool:
        """Whether a published release exists."""
        return files.exists(self.spark, f"{self.folder}/{MANIFEST_FILE}")

    @property
    def notes(self) -> Record:
        """The metadata of the current release."""
        return self._manifest()["notes"] if self.exists else {}

    def read(self) -> DataFrame:
        """Read the table, preserving the column order and types it was written with."""
        schema = StructType.fromJson(self._manifest()["schema"])
        df = self.spark.read.schema(schema).parquet(self.folder)
        return df if df.columns == schema.names else df.to(schema)

    def replace(
        self,
        df: DataFrame,
        notes: Record | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with ``df``. Fails if the directory contains files that are not part of a release."""
        self._refuse_foreign_files()
        release = files.generate_unique_name("release")
        notes = notes or {}
        staging_path = f"{self._side_folder}/{release}"
        write_partitioned(df, staging_path, partition_by)
        manifest = {
            "release": release,
            "entries": files.list_names(self.spark, staging_path),
            "files": files.count_files(self.spark, staging_path) + 1,
            "schema": df.schema.toNullable().jsonValue(),
            "notes": notes,
        }
        files.write_record(self.spark, f"{staging_path}/{MANIFEST_FILE}", manifest)
        _own_releases.add(release)
        if self._before_commit:
            self._before_commit(notes)

        self._refuse_foreign_files()
        if files.exists(self.spark, self.folder):
            previous_release = (
                self._manifest()["release"]
                if self.exists
                else files.generate_unique_name("empty")
            )
            files.move(
                self.spark, self.folder, f"{self._side_folder}/{previous_release}"
            )
        files.move(self.spark, staging_path, self.folder)
        for name in _own_releases.intersection(
            files.list_names(self.spark, self._side_folder)
        ):
            files.delete_folder(self.spark, f"{self._side_folder}/{name}")

    def unused_folders(self) -> list[str]:
        """List superseded and incomplete releases from earlier runs, for cleanup by the owner's retention policy."""
        return [
            f"{self._side_folder}/{name}"
            for name in files.list_names(self.spark, self._side_folder)
        ]

    @property
    def _side_folder(self) -> str:
        parent, _, name = files.canonicalise_path(self.spark, self.folder).rpartition(
            "/"
        )
        return f"{parent}/_releases/{name}"

    def _manifest(self) -> Record:
        if not self.exists:
            raise StorageError(f"{self.folder} holds no complete table")
        return files.read_record(self.spark, f"{self.folder}/{MANIFEST_FILE}")

    def _refuse_foreign_files(self) -> None:
        entries = set(files.list_names(self.spark, self.folder))
        if self.exists:
            manifest = self._manifest()
            file_count_ok = (
                files.count_files(self.spark, self.folder) <= manifest["files"]
            )
            if file_count_ok and entries <= {MANIFEST_FILE, *manifest["entries"]}:
                return
        if entries:
            raise StorageError(
                f"{self.folder} holds files that no job of this library published there"
            )


def write_table(
    df: DataFrame,
    folder: str,
    notes: Record | None = None,
    partition_by: Sequence[str] = (),
) -> PlainTable:
    """Publish ``df`` as Parquet in ``folder``, overwriting any previously published table."""
    table = PlainTable(df.sparkSession, folder)
    table.replace(df, notes, partition_by)
    return table
