"""Recency weights and per-client aggregates that do not require a vocabulary.

These functions expect ``loans`` as returned by ``HistoryLayout.loans``. Rows are not deduplicated,
and a null ``rn`` does not contribute to sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from loanloom.functions.numbers import ratio_or_zero, recency
from loanloom.functions.sql import column
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.columns import transform_columns
from loanloom.operators.features import COUNT_SUFFIX, SHARE_SUFFIX
from loanloom.operators.row_stats import with_row_stats
from loanloom.operators.running import with_running_totals
from loanloom.operators.skew import join_lookup, aggregate_by_key


def get_ordinal_attributes(loans: DataFrame) -> list[str]:
    """Return the ordinal (binned) attributes, which can be meaningfully averaged."""
    return [name for name in loans.columns if name.endswith("_bin")]


def compute_payment_stats(
    loans: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute each loan's number of reported ``months`` and its payment status mean, median and standard deviation."""
    return with_row_stats(loans, layout.payments(loans)).select(
        "id",
        "rn",
        col("row_values").alias("months"),
        col("row_mean").alias(f"{layout.payment_marker}_means"),
        col("row_median").alias(f"{layout.payment_marker}_median"),
        col("row_std").alias(f"{layout.payment_marker}_std"),
    )


def with_recency_weights(loans: DataFrame) -> DataFrame:
    """Add each loan's recency weight and the underlying client aggregates. Undefined values are null.

    ``count_of_loans`` is the client's maximum ``rn``, ``weight`` is ``rn / count_of_loans``,
    ``total_weight`` is the sum of the client's weights and ``weight_share`` is the loan's fraction of it.
    """
    totals = loans.groupBy("id").agg(
        F.max("rn").alias("count_of_loans"), F.sum(recency()).alias("_rn_sum")
    )
    weight_exprs = {
        "weight": try_divide("rn", "count_of_loans"),
        "total_weight": try_divide("_rn_sum", "count_of_loans"),
        "weight_share": try_divide("rn", "_rn_sum"),
    }
    return join_lookup(loans, totals, "id").withColumns(weight_exprs).drop("_rn_sum")


def scale_by_weight(loans: DataFrame, names: Sequence[str]) -> DataFrame:
    """Multiply the named columns by the loan's weight share, so per-client sums match ``compute_weighted_means``."""
    scaled_df = transform_columns(
        with_recency_weights(loans), dict.fromkeys(names, "{0} * weight_share")
    )
    return scaled_df.select(*map(column, loans.columns))


def compute_weighted_means(loans: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute each client's recency-weighted mean of the named columns, treating missing values as 0."""
    mean_exprs = (
        ratio_or_zero(F.sum(column(name) * recency()), F.sum(recency())).alias(name)
        for name in names
    )
    return loans.groupBy("id").agg(*mean_exprs)


def compute_history_depth(loans: DataFrame) -> DataFrame:
    """Compute each client's history length and total weight, plus the ``rn`` gaps and duplicates that distort them."""
    return aggregate_by_key(loans.select("id", "rn"), "id", _aggregate_depth)


def _aggregate_depth(loans: DataFrame) -> DataFrame:
    rn_counts_df = loans.groupBy("id", "rn").agg(count("*").alias("copies"))
    max_rn = coalesce(F.max("rn"), lit(0))
    return rn_counts_df.groupBy("id").agg(
        F.sum("copies").alias("loan_rows"),
        max_rn.alias("count_of_loans"),
        ratio_or_zero(F.sum(recency() * col("copies")), max_rn).alias("total_weight"),
        (greatest(max_rn, lit(0)) - count_if(col("rn") >= 1)).alias("missing_numbers"),
        count_if(col("rn").isNotNull() & (col("copies") > 1)).alias("repeated_numbers"),
    )


def build_overdue_profile(
    loans: DataFrame, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Build one row per client with a compact, fixed schema of overdue and summary features."""
    rn_sum = F.sum(recency())
    overdue_conditions = {
        f"{flag_col}_1": column(flag_col) == 1 for flag_col in layout.flags
    }
    stat_cols = {"std": "row_std", "means": "row_mean", "median": "row_median"}
    share_exprs = [
        ratio_or_zero(F.sum(when(condition, recency())), rn_sum).alias(
            name + SHARE_SUFFIX
        )
        for name, condition in overdue_conditions.items()
    ]
    count_exprs = [
        count_if(condition).alias(name + COUNT_SUFFIX)
        for name, condition in overdue_conditions.items()
    ]
    payment_exprs = [
        coalesce(avg(source_col), lit(0.0)).alias(f"{layout.payment_marker}_{name}")
        for name, source_col in stat_cols.items()
    ]
    grouped = with_row_stats(loans, layout.payments(loans)).groupBy("id")
    return grouped.agg(
        *share_exprs,
        *count_exprs,
        ratio_or_zero(rn_sum, F.max("rn")).alias("total_weight"),
        *payment_exprs,
    )


def build_point_in_time_features(
    loans: DataFrame, flag_col: str, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Compute each client's main features as of each ``rn``, so later loans do not leak into a backtest.

    The features are the loan count, the total weight, the share and count of loans marked
    overdue in ``flag_col``, and the average payment status.
    """
    is_overdue = column(flag_col) == 1
    agg_exprs = {
        "loans": count("*"),
        "rn_sum": count("*") * recency(),
        "overdue": count_if(is_overdue),
        "overdue_rn_sum": count_if(is_overdue) * recency(),
        "mean_sum": coalesce(F.sum("row_mean"), lit(0.0)),
        "mean_rows": count("row_mean"),
    }
    loan_stats_df = with_row_stats(
        loans.filter(col("rn").isNotNull()), layout.payments(loans)
    )
    rn_totals_df = loan_stats_df.groupBy("id", "rn").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return with_running_totals(rn_totals_df, ["id"], "rn", list(agg_exprs)).select(
        "id",
        "rn",
        col("loans_so_far").alias("loan_rows"),
        ratio_or_zero("rn_sum_so_far", "rn").alias("total_weight"),
        ratio_or_zero("overdue_rn_sum_so_far", "rn_sum_so_far").alias(
            f"{flag_col}_1{SHARE_SUFFIX}"
        ),
        col("overdue_so_far").alias(f"{flag_col}_1{COUNT_SUFFIX}"),
        ratio_or_zero("mean_sum_so_far", "mean_rows_so_far").alias(
            f"{layout.payment_marker}_means"
        ),
    )
