"""Tests that large-batch totals are written by the tasks that aggregate them, without an extra shuffle."""

import pytest

from loanloom.sources import stored
from loanloom.sources.stored import StoredTable
from tests.support import create_df, get_physical_plan, collect_sorted_rows


@pytest.fixture
def written_plans(monkeypatch):
    plans = []
    original_write = stored.write_partitioned
    monkeypatch.setattr(
        stored,
        "write_partitioned",
        lambda df, *args: plans.append(get_physical_plan(df))
        or original_write(df, *args),
    )
    return plans


def test_evenly_distributed_rows_are_upserted_without_shuffle(
    spark, folder, written_plans
):
    table = StoredTable(spark, folder("table"), ["id"])
    schema = "id long, score double"
    table.upsert(create_df(spark, schema, (1, 0.1), (2, 0.2), (None, 0.3)), tasks=2)
    table.upsert(create_df(spark, schema, (2, 0.4), (3, 0.5)), tasks=2)
    assert collect_sorted_rows(table.read()) == [
        (None, 0.3),
        (1, 0.1),
        (2, 0.4),
        (3, 0.5),
    ]
    assert collect_sorted_rows(table.read(create_df(spark, "id long", (2,)))) == [
        (2, 0.4)
    ]
    assert ["Exchange" in plan for plan in written_plans] == [False, False]
