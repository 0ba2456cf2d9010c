"""Tests that skew handling changes query plans and partitioning without affecting results."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sin, sqrt

from loanloom.operators import skew
from loanloom.operators.running import with_running_max, with_running_totals, with_rank
from loanloom.session import choose_task_count
from tests.support import (
    assert_same_rows,
    get_max_partition_rows,
    get_physical_plan,
    collect_sorted_rows,
)

NUM_ROWS = 3_000
pytestmark = pytest.mark.usefixtures("hot_keys")


@pytest.fixture(scope="module")
def skewed(spark):
    """Skewed data where 50% of rows have key 0 and 10% have a null key. Other keys have a few rows each."""
    key_sql = (
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 <> 1 THEN id DIV 10 + 1 END AS key"
    )
    return spark.range(0, NUM_ROWS, 1, 8).selectExpr(
        key_sql, "id * id AS moment", "id % 7 - 3 AS amount"
    )


def test_key_profile_detects_hot_keys(skewed):
    profile = skew.profile_key_distribution(skewed, "key")
    assert (profile.rows, profile.hot_keys) == (NUM_ROWS, {0: 1500, None: 300})


def test_key_profile_handles_empty_input(skewed):
    profile = skew.profile_key_distribution(skewed.filter("moment < 0"), "key")
    assert (profile.rows, profile.hot_keys) == (0, {})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("plain_shuffles")
def test_lookup_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(200).selectExpr("id AS key", "id * 2 AS value")
    joined_df = skew.join_lookup(skewed, lookup_df, "key", how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 8


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.usefixtures("plain_shuffles")
def test_salted_join_on_mixed_key_types_matches_plain_join_and_balances_partitions(
    spark, skewed, how
):
    lookup_df = spark.range(200).selectExpr("int(id) AS key", "id * 2 AS salt")
    joined_df = skew.skew_aware_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )
    assert get_max_partition_rows(joined_df) < NUM_ROWS / 3


def test_keys_beyond_hot_key_limit_fall_back_to_plain_join(spark, skewed, monkeypatch):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", 1)
    lookup_df = spark.range(200).toDF("key")
    assert collect_sorted_rows(
        skew.join_lookup(skewed, lookup_df, "key", "left")
    ) == collect_sorted_rows(skewed)


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.usefixtures("plain_shuffles")
def test_running_totals_match_plain_window_and_balance_partitions(skewed, descending):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy(desc("moment") if descending else "moment")
    expected_df = skewed.withColumns(
        {
            "amount_so_far": F.sum("amount").over(ordered_window),
            "amount_overall": F.sum("amount").over(key_window),
        }
    )
    result_df = with_running_totals(skewed, ["key"], "moment", ["amount"], descending)
    assert_same_rows(result_df, expected_df)
    assert (
        get_max_partition_rows(result_df)
        < NUM_ROWS / 3
        < get_max_partition_rows(expected_df)
    )


def test_running_max_propagates_across_slices(skewed):
    oscillating_df = skewed.withColumn("amount", sin("moment") * sqrt("moment"))
    key_window = Window.partitionBy("key")
    expected_df = oscillating_df.withColumns(
        {
            "amount_so_far": F.max("amount").over(key_window.orderBy("moment")),
            "amount_overall": F.max("amount").over(key_window),
        }
    )
    assert_same_rows(
        with_running_max(oscillating_df, ["key"], "moment", "amount"), expected_df
    )


def test_rank_is_global_without_partition_keys(skewed):
    ranked_df = with_rank(skewed.select("moment"), [], -col("moment"))
    assert collect_sorted_rows(ranked_df) == [
        (i * i, NUM_ROWS - i) for i in range(NUM_ROWS)
    ]


@pytest.mark.usefixtures("plain_shuffles")
def test_broadcasts_only_tables_within_row_limit(spark, skewed):
    small_df, large_df = (
        spark.range(skew.MAX_BROADCAST_ROWS + extra_rows).toDF("key")
        for extra_rows in (0, 1)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        skewed.join(skew.broadcast_if_small(small_df), "key")
    )
    assert "BroadcastHashJoin" not in get_physical_plan(
        skewed.join(skew.broadcast_if_small(large_df), "key")
    )


def test_task_count_scales_with_workload(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert [
        choose_task_count(spark, workload, 10, 100)
        for workload in (0, 50 * num_cores, 10**9)
    ] == [1, num_cores, 10**7]
