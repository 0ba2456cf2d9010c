"""Streaming queries over the loan feed.

Messages can be duplicated or arrive weeks late, and none may be lost. These queries therefore use no
watermark: they deduplicate against every ``update_id`` seen and update stored rows regardless of age.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from loanloom.functions.sql import name_at
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.codes import explode_codes
from loanloom.operators.columns import invert_flags
from loanloom.operators.feed import (
    LOAN_KEY,
    is_withdrawal,
    names_a_loan,
    winning_updates,
)
from loanloom.operators.skew import broadcast_if_small
from loanloom.sources.files import Record
from loanloom.sources.scratch import materialize
from loanloom.sources.stored import StoredTable
from loanloom.streaming.runner import (
    deduplicate_stream,
    merge_into,
    deduplicate_batch,
    start_commit_stream,
    start_merge_stream,
)

LATENESS_THRESHOLD = "INTERVAL 24 HOURS"
TERM_KEY = ["attribute", "code"]


def maintain_current_loans(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the latest update for each loan, with its update count in ``updates``.

    Withdrawn loans are kept as tombstones, so a late-arriving older update cannot restore them. For
    superseded messages, only the ids are retained.
    """
    table = StoredTable(feed.sparkSession, output, LOAN_KEY)
    seen_ids = StoredTable(feed.sparkSession, f"{output}/_seen", ["update_id"])

    def upsert_batch(batch_df: DataFrame, notes: Record) -> None:
        updates_df = deduplicate_batch(seen_ids, batch_df, notes).withColumns(
            {"withdrawn": is_withdrawal(), "updates": lit(1)}
        )
        merge_into(
            table, updates_df, lambda df: winning_updates(df, summed=["updates"]), notes
        )

    return start_commit_stream(
        feed.filter(names_a_loan()), table, upsert_batch, interval
    )


def maintain_daily_quality(
    feed: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Count total, late, missing-key, withdrawal and 90+ days overdue updates per ``report_day``."""
    conditions = {
        "updates": lit(True),
        "late_updates": col("received_at")
        > col("reported_at") + expr(LATENESS_THRESHOLD),
        "keyless_updates": ~names_a_loan(),
        "withdrawals": is_withdrawal(),
        "overdue90_updates": (col("is_zero_loans90") == 0) & ~is_withdrawal(),
    }
    flagged_df = feed.select(
        "update_id",
        coalesce("reported_at", "received_at").cast("date").alias("report_day"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in conditions.items()
        ),
    )
    return start_merge_stream(
        deduplicate_stream(flagged_df, ["update_id"]),
        StoredTable(feed.sparkSession, output, ["report_day"]),
        lambda df: df.groupBy("report_day").agg(
            *(F.sum(name).alias(name) for name in conditions)
        ),
        interval,
    )


def watch_unseen_codes(
    feed: DataFrame,
    output: str,
    known: DataFrame,
    attributes: Sequence[str],
    interval: str | None = None,
    layout: HistoryLayout = STANDARD_LAYOUT,
) -> StreamingQuery:
    """Track values of ``attributes`` missing from ``known``, with their counts and first and last arrival times.

    ``known`` is a DataFrame of any size with ``attribute`` and ``code`` columns. Known values are filtered
    out before any stateful operation, so only the rare unseen values take up streaming state.
    """
    attributes = [name for name in attributes if name in feed.columns]
    reports_df = invert_flags(
        feed.filter(col("id").isNotNull() & ~is_withdrawal()), layout.flags
    )
    unseen_df = (
        explode_codes(
            reports_df,
            attributes,
            ["update_id", "received_at"],
            dict(known.dtypes)["code"],
        )
        .filter(col("code").isNotNull())
        .select(
            "update_id",
            name_at(attributes, "position").alias("attribute"),
            "code",
            "received_at",
        )
        .join(
            broadcast_if_small(materialize(known.select(*TERM_KEY))),
            TERM_KEY,
            "left_anti",
        )
    )
    occurrences_df = deduplicate_stream(
        unseen_df, ["update_id", *TERM_KEY]
    ).withColumns(
        {
            "updates": lit(1),
            "first_received_at": col("received_at"),
            "last_received_at": col("received_at"),
        }
    )

    def aggregate_codes(df: DataFrame) -> DataFrame:
        return df.groupBy(*TERM_KEY).agg(
            F.sum("updates").alias("updates"),
            F.min("first_received_at").alias("first_received_at"),
            F.max("last_received_at").alias("last_received_at"),
        )

    return start_merge_stream(
        occurrences_df,
        StoredTable(feed.sparkSession, output, TERM_KEY),
        aggregate_codes,
        interval,
    )
