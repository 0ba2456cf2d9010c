"""Build model features from client totals.

Each vocabulary term produces two features: ``<indicator>_x``, the recency-weighted share of the
client's loans that match the term, and ``<indicator>_y``, their count. ``total_weight`` is the sum
of the recency weights, and three more features average the loans' payment statistics. Undefined
feature values default to 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from loanloom.functions.numbers import ratio_or_zero
from loanloom.functions.sql import column, name_at, quoted
from loanloom.layout import STANDARD_LAYOUT, HistoryLayout
from loanloom.operators.columns import (
    KEY_AND_LABEL,
    columns_except,
    forbid_columns,
    require_columns,
    transform_columns,
)
from loanloom.operators.labels import join_labels
from loanloom.operators.narrowing import narrowest_type
from loanloom.operators.profiling import value_range
from loanloom.operators.totals import compute_client_totals
from loanloom.operators.vocabulary import Vocabulary, fit_vocabulary

# Column name suffixes for each term's share and count features.
SHARE_SUFFIX = "_x"
COUNT_SUFFIX = "_y"
EXTRA_LABELS_COLUMN = "further_labels"


def summary_feature_exprs(layout: HistoryLayout = STANDARD_LAYOUT) -> dict[str, Column]:
    """Return the vocabulary-independent features as expressions over client totals."""
    return {
        "total_weight": ratio_or_zero("rn_sum", "rn_max"),
        f"{layout.payment_marker}_std": ratio_or_zero("std_sum", "std_rows"),
        f"{layout.payment_marker}_means": ratio_or_zero("mean_sum", "mean_rows"),
        f"{layout.payment_marker}_median": ratio_or_zero("median_sum", "mean_rows"),
    }


def share_array_expr() -> Column:
    """Return an expression over client totals for the array of shares, in slot order."""
    return transform("term_rn_sums", lambda rn_sum: ratio_or_zero(rn_sum, "rn_sum"))


def get_share_names(vocabulary: Vocabulary) -> list[str]:
    """Return the share feature names in ``share_array_expr`` order."""
    return [indicator + SHARE_SUFFIX for indicator in vocabulary.indicators]


def feature_array_expr() -> Column:
    """Return an expression over client totals that assembles all features into one array of doubles."""
    return concat(
        share_array_expr(),
        col("term_rows").cast("array<double>"),
        array(*summary_feature_exprs().values()),
    )


def feature_names(
    vocabulary: Vocabulary, layout: HistoryLayout = STANDARD_LAYOUT
) -> list[str]:
    """Return the feature names in ``feature_array_expr`` order."""
    count_names = [indicator + COUNT_SUFFIX for indicator in vocabulary.indicators]
    return [*get_share_names(vocabulary), *count_names, *summary_feature_exprs(layout)]


def depth_feature_exprs() -> dict[str, Column]:
    """Return expressions for ``count_of_loans`` (max ``rn``) and ``weight`` (recency-weighted mean recency weight)."""
    return {
        "count_of_loans": coalesce("rn_max", lit(0)),
        "weight": ratio_or_zero("rn_square_sum", col("rn_max") * col("rn_sum")),
    }


def join_labels_to_totals(totals: DataFrame, labels: DataFrame) -> DataFrame:
    """Apply ``join_labels`` to client totals, nesting extra label columns in a struct to avoid name collisions."""
    require_columns(labels, KEY_AND_LABEL, "the label table")
    extra_cols = [column(name) for name in columns_except(labels, KEY_AND_LABEL)]
    struct_cols = [struct(*extra_cols).alias(EXTRA_LABELS_COLUMN)] if extra_cols else []
    return join_labels(totals, labels.select(*KEY_AND_LABEL, *struct_cols))


def build_wide_features(
    totals: DataFrame,
    vocabulary: Vocabulary,
    layout: HistoryLayout = STANDARD_LAYOUT,
    with_depth: bool = False,
) -> DataFrame:
    """Build a wide table of ``id``, shares, counts, summary features and any columns from ``join_labels_to_totals``.

    ``with_depth`` adds ``count_of_loans`` before the shares, and ``weight`` after them.
    """
    summary_exprs = summary_feature_exprs(layout)
    depth_exprs = depth_feature_exprs() if with_depth else {}
    slots = vocabulary.column_order()
    indicators = vocabulary.indicators
    extra_cols = (
        [f"{EXTRA_LABELS_COLUMN}.*"] if EXTRA_LABELS_COLUMN in totals.columns else []
    )
    forbid_columns(
        totals.select(*extra_cols),
        [*feature_names(vocabulary, layout), *depth_exprs],
        "the label table",
    )

    def build_slot_exprs(template: str, suffix: str) -> list[str]:
        return [
            f"coalesce({template.format(slot)}, 0) AS {quoted(indicators[slot] + suffix)}"
            for slot in slots
        ]

    return totals.withColumns({**summary_exprs, **depth_exprs}).selectExpr(
        "id",
        *(["count_of_loans"] if with_depth else []),
        *build_slot_exprs("try_divide(get(term_rn_sums, {}), rn_sum)", SHARE_SUFFIX),
        *(["weight"] if with_depth else []),
        *build_slot_exprs("get(term_rows, {})", COUNT_SUFFIX),
        *map(quoted, summary_exprs),
        *extra_cols,
        *(["flag"] if "flag" in totals.columns else []),
    )


def build_long_features(
    totals: DataFrame,
    vocabulary: Vocabulary,
    layout: HistoryLayout = STANDARD_LAYOUT,
    with_depth: bool = False,
) -> DataFrame:
    """Return non-zero features as ``id``, ``feature`` and ``feature_value``, without building the wide table."""
    depth_exprs = depth_feature_exprs() if with_depth else {}
    feature = name_at(
        [*feature_names(vocabulary, layout), *depth_exprs], "position"
    ).alias("feature")
    return _explode_nonzero_features(
        totals, len(vocabulary), depth_exprs.values()
    ).select("id", feature, "feature_value")


def _explode_nonzero_features(
    totals: DataFrame, num_slots: int, extra_exprs: Iterable[Column]
) -> DataFrame:
    """Return ``id``, ``position`` and ``feature_value`` per non-zero value in ``feature_array_expr`` and ``extra_exprs``.

    Shares are computed after the explode because a lambda would prevent whole-stage code generation.
    """
    scalar_features = array(*summary_feature_exprs().values(), *extra_exprs)
    values = concat(
        "term_rn_sums", col("term_rows").cast("array<double>"), scalar_features
    )
    exploded_df = totals.select(
        "id", "rn_sum", size("term_rows").alias("slots"), posexplode_outer(values)
    )
    value = when(col("pos") < col("slots"), ratio_or_zero("col", "rn_sum")).otherwise(
        col("col")
    )
    # Totals stored with a smaller vocabulary have shorter arrays, so offset their positions.
    preceding_arrays = (col("pos") >= col("slots")).cast("int") + (
        col("pos") >= 2 * col("slots")
    ).cast("int")
    position = col("pos") + preceding_arrays * (num_slots - col("slots"))
    return exploded_df.filter(value != 0).select(
        "id", position.alias("position"), value.alias("feature_value")
    )


def build_downcast_features(
    totals: DataFrame, vocabulary: Vocabulary, layout: HistoryLayout = STANDARD_LAYOUT
) -> DataFrame:
    """Build wide features, including depth, downcast to the narrowest types that fit. Scans ``totals`` twice."""
    names = [*feature_names(vocabulary, layout), *depth_feature_exprs()]
    nonzero_df = _explode_nonzero_features(
        totals, len(vocabulary), depth_feature_exprs().values()
    )
    ranges_df = nonzero_df.groupBy("position").agg(*value_range(col("feature_value")))
    dtypes = {
        names[position]: dtype
        for position, dtype in ranges_df.select("position", narrowest_type()).collect()
    }
    wide_df = build_wide_features(totals, vocabulary, layout, with_depth=True)
    feature_cols = set(wide_df.columns).intersection(names)
    return transform_columns(
        wide_df,
        {
            name: f"CAST({{0}} AS {dtypes.get(name, 'tinyint')})"
            for name in feature_cols
        },
    )


def join_feature_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Join one-row-per-client tables on ``id``. Overlapping columns are suffixed ``_x`` (left) and ``_y`` (right)."""

    def join_with_suffixes(left: DataFrame, right: DataFrame) -> DataFrame:
        common_cols = set(left.columns) & set(right.columns) - {"id"}
        left = left.withColumnsRenamed(
            {name: name + SHARE_SUFFIX for name in common_cols}
        )
        return left.join(
            right.withColumnsRenamed(
                {name: name + COUNT_SUFFIX for name in common_cols}
            ),
            "id",
        )

    return reduce(join_with_suffixes, dfs)


def build_client_features(
    history: DataFrame,
    labels: DataFrame | None = None,
    vocabulary: Vocabulary | None = None,
    layout: HistoryLayout = STANDARD_LAYOUT,
    size_limit: int | None = None,
) -> DataFrame:
    """Aggregate loan history into one wide row per client, or per valid label row if ``labels`` is given.

    Pass the training ``vocabulary`` to reproduce the training schema for new clients. If omitted,
    a vocabulary is fitted on ``history``, subject to ``size_limit``.
    """
    if vocabulary is None:
        vocabulary = fit_vocabulary(layout.loans(history), size_limit)
    totals = compute_client_totals(history, vocabulary, layout)
    return build_wide_features(
        totals if labels is None else join_labels_to_totals(totals, labels),
        vocabulary,
        layout,
    )
