"""Tests that diffing wide tables compares individual columns only for rows that differ."""

from math import nan

from loanloom.operators.reconcile import diff_feature_tables
from tests.support import create_df, get_physical_plan, collect_sorted_rows


def test_diff_skips_equal_rows_and_reports_all_changes(spark):
    schema = "id long, a double, b double"
    old_df = create_df(
        spark, schema, (1, nan, None), (2, 1.0, 2.0), (3, 0.0, 2.0), (4, 1.0, 1.0)
    )
    new_df = create_df(
        spark,
        schema,
        (1, nan, None),
        (2, 1.0 + 1e-9, 2.0),
        (3, None, 5.0),
        (5, 1.0, 1.0),
    )
    diff_df = diff_feature_tables(old_df, new_df)
    assert "WHEN NOT (old" in get_physical_plan(diff_df)
    assert collect_sorted_rows(diff_df) == [
        (3, "changed", "a", 0.0, None),
        (3, "changed", "b", 2.0, 5.0),
        (4, "removed", None, None, None),
        (5, "added", None, None, None),
    ]
