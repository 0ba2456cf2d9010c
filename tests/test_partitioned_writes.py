"""Tests that writes partitioned by shard do not require a task to buffer all its rows."""

from loanloom.sources.deliveries import write_shards
from loanloom.sources.partitioned import MAX_OPEN_FILES, MAX_OPEN_FILES_SETTING
from tests.support import collect_sorted_rows


def get_last_physical_plan(spark):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def test_write_shards_avoids_sort_and_restores_session_config(spark, folder):
    df = spark.range(0, 200, 1, 1).selectExpr(
        "id", f"int(id % {MAX_OPEN_FILES + 2}) AS shard"
    )
    assert len(write_shards(df, folder("shards"))) == MAX_OPEN_FILES + 2
    plan = get_last_physical_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    assert collect_sorted_rows(
        spark.read.parquet(folder("shards"))
    ) == collect_sorted_rows(df)
