"""A persisted feature table that supports incremental updates without a full rebuild."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, posexplode

from loanloom.errors import StorageError
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.features import build_long_features, build_wide_features
from loanloom.operators.totals import merge_totals, compute_client_totals, writing_tasks
from loanloom.operators.vocabulary import Vocabulary, fit_vocabulary
from loanloom.session import run_concurrently
from loanloom.sources.files import Record
from loanloom.sources.scratch import checkpointed
from loanloom.sources.stored import StoredTable


class FeatureStore:
    """A table with one row per client, storing the numerators and denominators of its features.

    Storing client totals instead of ratios allows new loans to be added without rereading old ones.
    The vocabulary and layout are committed atomically with the rows. A new vocabulary value is
    assigned the next slot and defaults to 0 for clients whose rows were written before it was added.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layout: HistoryLayout | None = None,
        before_commit: Callable[[Record], None] | None = None,
    ):
        """Open the store. ``layout`` defaults to the stored layout, or to the standard layout for a new store."""
        self.table = StoredTable(spark, folder, ["id"], before_commit)
        stored_layout = (
            HistoryLayout.from_json(self.table.notes["layout"])
            if self.table.exists
            else None
        )
        if stored_layout and layout and stored_layout != layout:
            raise StorageError(
                f"{folder} was built with another layout: {stored_layout.to_json()}"
            )
        self.layout = stored_layout or layout or STANDARD_LAYOUT

    def totals(self, clients: DataFrame | None = None) -> DataFrame:
        """Return totals for all or the given clients. ``deliveries`` counts the batches merged into each row."""
        return self.table.read(clients)

    def features(self, clients: DataFrame | None = None) -> DataFrame:
        """Return wide-format features for all or the given clients. The result matches a full rebuild."""
        return build_wide_features(
            self.totals(clients), self._vocabulary(), self.layout
        )

    def nonzero_features(self, clients: DataFrame | None = None) -> DataFrame:
        """Return the nonzero features in long format, which scales to any vocabulary size."""
        return build_long_features(
            self.totals(clients), self._vocabulary(), self.layout
        )

    def add_loans(self, history: DataFrame, notes: Record) -> None:
        """Merge new loans into their clients' totals, in a single commit that includes ``notes``."""
        vocabulary = self._extended_by([history])[0]
        totals_df = self._totals_of(history, vocabulary)
        self._add_totals(
            totals_df,
            self.layout.clients(history),
            vocabulary,
            notes,
            writing_tasks(history),
        )

    def add_in_turn(
        self, histories: Sequence[DataFrame], notes: Sequence[Record]
    ) -> None:
        """Add several batches as in ``add_loans``, aggregating them concurrently and committing them in order."""
        if len(histories) == 1:
            self.add_loans(*histories, *notes)
            return
        vocabularies = self._extended_by(histories)
        batches = zip(histories, vocabularies)
        batch_totals = run_concurrently(
            self.table.spark,
            lambda batch: checkpointed(self._totals_of(*batch)),
            batches,
        )
        task_counts = run_concurrently(self.table.spark, writing_tasks, histories)
        for totals_df, vocabulary, batch_notes, tasks in zip(
            batch_totals, vocabularies, notes, task_counts, strict=True
        ):
            self._add_totals(
                totals_df, totals_df.select("id"), vocabulary, batch_notes, tasks
            )

    def replace_clients(self, clients: DataFrame, history: DataFrame) -> None:
        """Rebuild ``clients`` (distinct ids) from their full loan ``history``. Clients with no loans are deleted."""
        old_counts_df = self.totals(clients).select(
            posexplode("term_rows").alias("slot", "rows")
        )
        vocabulary = self._extended_by([history])[0].reduced(
            dict(old_counts_df.groupBy("slot").sum("rows").collect())
        )
        self.table.upsert(
            self._totals_of(history, vocabulary), clients, self._notes(vocabulary)
        )

    def _notes(self, vocabulary: Vocabulary) -> Record:
        return {"vocabulary": vocabulary.to_json(), "layout": self.layout.to_json()}

    def _vocabulary(self) -> Vocabulary:
        return Vocabulary.from_json(self.table.notes["vocabulary"])

    def _extended_by(self, histories: Sequence[DataFrame]) -> list[Vocabulary]:
        """Return the cumulative vocabulary after each batch."""
        fitted = run_concurrently(
            self.table.spark,
            lambda history: fit_vocabulary(self.layout.loans(history)),
            histories,
        )
        stored = [self._vocabulary()] if self.table.exists else []
        return list(accumulate(stored + fitted, Vocabulary.extended))[len(stored) :]

    def _add_totals(
        self,
        totals_df: DataFrame,
        clients: DataFrame,
        vocabulary: Vocabulary,
        notes: Record,
        tasks: int | None = None,
    ) -> None:
        merged_df = (
            merge_totals(totals_df, self.totals(clients))
            if self.table.exists
            else totals_df
        )
        self.table.upsert(merged_df, notes=notes | self._notes(vocabulary), tasks=tasks)

    def _totals_of(self, history: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        return compute_client_totals(history, vocabulary, self.layout).withColumn(
            "deliveries", lit(1).cast("bigint")
        )
