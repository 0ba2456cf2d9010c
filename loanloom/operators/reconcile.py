"""Cell-level comparison of two wide feature tables. Rows are matched by ``id`` and columns by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode_outer,
    get,
    lit,
    transform,
    when,
)

from loanloom.errors import SchemaError
from loanloom.functions.sql import array_of, name_at, quoted
from loanloom.operators.columns import feature_columns, require_columns, require_numeric
from loanloom.sources.scratch import create_small_dataframe

DEFAULT_TOLERANCE = 1e-6


def count_clients(old_df: DataFrame, new_df: DataFrame) -> dict[str, int]:
    """Count shared, added and removed clients. Raise ``SchemaError`` if either table has null or duplicate ids."""
    for df, table_name in ((old_df, "the old table"), (new_df, "the new table")):
        require_columns(df, ["id"], table_name)
        require_numeric(df, feature_columns(df), table_name)
    tagged_ids = old_df.selectExpr("id", "1 AS old", "0 AS new").union(
        new_df.selectExpr("id", "0", "1")
    )
    id_counts = tagged_ids.groupBy("id").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    conditions = {
        "shared_clients": "old = new",
        "added_clients": "old = 0",
        "removed_clients": "new = 0",
    }
    invalid_id_count, *counts = id_counts.selectExpr(
        "count_if(id IS NULL OR old > 1 OR new > 1)",
        *(f"count_if({condition})" for condition in conditions.values()),
    ).first()
    if invalid_id_count:
        raise SchemaError(
            f"rows cannot be matched by id, because {invalid_id_count} ids are null or repeated"
        )
    return dict(zip(conditions, counts, strict=True))


def diff_feature_tables(
    old_df: DataFrame, new_df: DataFrame, tolerance: float = DEFAULT_TOLERANCE
) -> DataFrame:
    """Return ``id`` and ``change`` for each ``added`` or ``removed`` client and each ``changed`` cell.

    Changed cells also have ``feature``, ``old_value`` and ``new_value``. A cell has changed if its
    values differ by more than ``tolerance`` or exactly one is null. Missing columns are treated as 0.
    """
    feature_names = list(_get_feature_presence(old_df, new_df))

    def to_feature_array(df: DataFrame, alias: str) -> DataFrame:
        columns = set(df.columns)
        array_sql = array_of(
            (
                f"double({quoted(name)})" if name in columns else "0D"
                for name in feature_names
            ),
            "double",
        )
        return df.selectExpr("id", f"{array_sql} AS {alias}")

    def has_changed(position: Column) -> Column:
        old_value = get("old", position)
        new_value = get("new", position)
        return ~old_value.eqNullSafe(new_value) & coalesce(
            F.abs(old_value - new_value) > tolerance, lit(True)
        )

    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    changed_positions = F.filter(
        transform("old", lambda _, position: position), has_changed
    )
    # Higher-order functions are interpreted, so a compiled array comparison skips unchanged rows first.
    positions_if_changed = when(col("old") != col("new"), changed_positions)
    joined_df = to_feature_array(old_df, "old").join(
        to_feature_array(new_df, "new"), "id", "full"
    )
    exploded_df = joined_df.withColumn("listed", positions_if_changed).withColumn(
        "position", explode_outer("listed")
    )
    return exploded_df.filter(
        col("position").isNotNull() | (change_type != "changed")
    ).select(
        "id",
        change_type.alias("change"),
        name_at(feature_names, "position").alias("feature"),
        get("old", "position").alias("old_value"),
        get("new", "position").alias("new_value"),
    )


def summarise_changes_by_feature(
    old_df: DataFrame, new_df: DataFrame, diff_df: DataFrame
) -> DataFrame:
    """Summarise a diff as one row per ``feature``, with ``presence``, ``changed_clients`` and ``max_change``."""
    features = create_small_dataframe(
        old_df.sparkSession,
        _get_feature_presence(old_df, new_df).items(),
        "feature string, presence string",
    )
    abs_diff = F.abs(col("old_value") - col("new_value"))
    changes = diff_df.groupBy("feature").agg(
        count("*").alias("changed_clients"), F.max(abs_diff).alias("max_change")
    )
    return features.join(changes, "feature", "left").fillna(0)


def _get_feature_presence(old_df: DataFrame, new_df: DataFrame) -> dict[str, str]:
    presence = dict.fromkeys(feature_columns(old_df), "old_only")
    return presence | {
        name: "both" if name in presence else "new_only"
        for name in feature_columns(new_df)
    }
