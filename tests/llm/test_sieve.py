"""Tests for the bitmap membership filter that prunes texts before joins."""

import pytest
from pyspark.sql.functions import col, lit

from loanloom.llm.sieve import FILTER_SIZE_CONF_KEY, split_by_membership
from tests.support import setting


def test_filter_has_no_false_negatives_and_few_false_positives(spark):
    absent_df, candidates_df = split_by_membership(
        spark.range(-30_000, 30_000), col("id"), spark.range(-30_000, 30_000, 3)
    )
    assert candidates_df.filter("id % 3 = 0").count() == 20_000
    assert absent_df.count() == 60_000 - candidates_df.count() > 39_000


@pytest.mark.parametrize("keys", [0, 200_000])
def test_empty_or_saturated_bitmap_preserves_all_rows(spark, keys):
    df = spark.range(-1_000, 1_000).withColumns(
        dict.fromkeys(("address", "page", "bitmap"), lit("extra"))
    )
    with setting(spark, FILTER_SIZE_CONF_KEY, 1):
        absent_df, candidates_df = split_by_membership(df, col("id"), spark.range(keys))
    assert sorted(absent_df.union(candidates_df).collect()) == df.collect()
    assert absent_df.filter(col("id").between(0, keys - 1)).isEmpty()
    assert candidates_df.count() > 1_950 if keys else candidates_df.isEmpty()
