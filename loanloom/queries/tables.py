"""Access to the input tables used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.layout import STANDARD_LAYOUT
from loanloom.sources.deliveries import write_shards
from loanloom.sources.label_files import write_labels
from loanloom.sources.scratch import new_scratch_path
from loanloom.sources.stored import read_table


class TableReader:
    """Reader for the tables in ``data_dir``, each a Parquet file or directory named ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        """Read the named table without preprocessing."""
        return read_table(self._spark, self.path(name))

    def loans(self, name: str = "loan_history") -> DataFrame:
        """Read a history table and prepare its loans for the feature operators."""
        return STANDARD_LAYOUT.loans(self.read(name))

    def shards(self) -> list[str]:
        """Write ``loan_history`` as shards, its delivery format, and return their paths."""
        return write_shards(self.read("loan_history"), self.scratch("shards"))

    def label_csv(self) -> str:
        """Write ``default_labels`` as CSV, its delivery format, and return the path."""
        return write_labels(self.read("default_labels"), self.scratch("labels"))

    def scratch(self, label: str) -> str:
        """Return an unused scratch path for a job's output."""
        return new_scratch_path(self._spark, label)
