"""Incrementally update client features and scores from a stream of loans.

A client's loans may arrive in any order and across any number of micro-batches. Each batch is
aggregated separately and merged into the stored client totals, so earlier loans are never reread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanloom.errors import StorageError
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.models.bundle import Bundle
from loanloom.operators.totals import merge_totals, writing_tasks
from loanloom.plans.scoring import with_model_metadata
from loanloom.sources.feature_store import FeatureStore
from loanloom.sources.files import Record
from loanloom.sources.saved_models import SavedModel
from loanloom.sources.stored import StoredTable
from loanloom.streaming.runner import start_commit_stream


def maintain_features(
    history: DataFrame,
    store: str,
    interval: str | None = None,
    layout: HistoryLayout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Upsert the clients in each micro-batch of ``history`` into the feature store at ``store``."""
    layout.check(history)
    feature_store = FeatureStore(history.sparkSession, store, layout)
    return start_commit_stream(
        history, feature_store.table, feature_store.add_loans, interval
    )


def maintain_scores(
    history: DataFrame, output: str, saved: SavedModel, interval: str | None = None
) -> StreamingQuery:
    """Rescore the clients in each micro-batch from their cumulative totals, upserting one row per client."""
    bundle = Bundle.from_model(saved.model)
    layout = bundle.encoder.layout()
    vocabulary = bundle.encoder.vocabulary().to_json()
    layout.check(history)
    table = StoredTable(history.sparkSession, output, ["id"])
    if table.notes.get("vocabulary", vocabulary) != vocabulary:
        raise StorageError(
            f"{output} holds totals under another model's vocabulary; backfill a new table instead"
        )

    def rescore_batch(batch_df: DataFrame, notes: Record) -> None:
        totals_df = bundle.encoder.transform(batch_df)
        if table.exists:
            totals_df = merge_totals(totals_df, table.read(layout.clients(batch_df)))
        scores_df = with_model_metadata(bundle.score_totals(totals_df), saved)
        table.upsert(
            scores_df,
            notes={**notes, "vocabulary": vocabulary},
            tasks=writing_tasks(batch_df),
        )

    return start_commit_stream(history, table, rescore_batch, interval)
