"""Tests that feature store writes avoid unnecessary shuffles and checkpoints."""

import pytest

from loanloom.layout import HistoryLayout
from loanloom.operators.features import build_client_features
from loanloom.sources.feature_store import FeatureStore
from tests.support import CAPTURED_PLANS, assert_same_rows

LAYOUT = HistoryLayout(flags=(), dropped=())


@pytest.fixture
def history(spark):
    return spark.range(3_000).selectExpr(
        "id % 700 AS id", "id DIV 700 + 1 AS rn", "id % 3 AS code"
    )


@pytest.mark.usefixtures("recorded_plans")
def test_large_batches_are_written_without_bucket_shuffle(
    spark, folder, history, monkeypatch
):
    monkeypatch.setattr("loanloom.operators.totals.LOANS_PER_WRITER", (1, 500))
    store = FeatureStore(spark, folder("store"), LAYOUT)
    CAPTURED_PLANS.set([])
    for predicate in ("rn <= 2", "rn > 2"):
        store.add_loans(history.filter(predicate), {})
    assert CAPTURED_PLANS.get() and not [
        plan for plan in CAPTURED_PLANS.get() if "REBALANCE" in plan
    ]
    assert_same_rows(store.features(), build_client_features(history, layout=LAYOUT))


@pytest.mark.usefixtures("recorded_plans")
def test_large_shards_are_written_without_bucket_shuffle(
    spark, folder, history, monkeypatch
):
    monkeypatch.setattr("loanloom.operators.totals.LOANS_PER_WRITER", (1, 500))
    store = FeatureStore(spark, folder("store"), LAYOUT)
    CAPTURED_PLANS.set([])
    store.add_in_turn([history.filter("rn <= 2"), history.filter("rn > 2")], [{}, {}])
    assert CAPTURED_PLANS.get() and not [
        plan for plan in CAPTURED_PLANS.get() if "REBALANCE" in plan
    ]
    assert_same_rows(store.features(), build_client_features(history, layout=LAYOUT))


def test_single_delivery_is_written_without_checkpoint(
    spark, folder, history, monkeypatch
):
    monkeypatch.delattr("loanloom.sources.feature_store.checkpointed")
    store = FeatureStore(spark, folder("store"), LAYOUT)
    store.add_in_turn([history], [{"shards": ["only"]}])
    assert store.table.notes["shards"] == ["only"]
    assert_same_rows(store.features(), build_client_features(history, layout=LAYOUT))
