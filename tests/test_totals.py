"""Tests that client totals are exact within and beyond the packed-sum limits, and efficient for typical clients."""

import re

import pytest

from loanloom.layout import HistoryLayout
from loanloom.operators import skew
from loanloom.operators.row_stats import with_row_stats
from loanloom.operators.totals import compute_client_totals
from loanloom.operators.vocabulary import fit_vocabulary
from tests.support import create_df, get_physical_plan, collect_sorted_rows

LAYOUT = HistoryLayout(flags=(), dropped=())
SCHEMA = "id long, rn long, code long, kind long"
NUMBERS = [
    [1] * 1_023,
    [1] * 1_024,
    [2**19 - 1],
    [1 - 2**19],
    [2**19],
    [-(2**40), 3],
    [None],
    range(-70, 9),
]


@pytest.fixture(autouse=True)
def every_history_is_large(monkeypatch):
    monkeypatch.setattr("loanloom.operators.totals.MIN_LANE_ROWS", 0)


@pytest.mark.parametrize("listed_keys", [1, skew.MAX_HOT_KEYS])
def test_totals_are_exact_for_many_loans_and_large_negative_or_null_rn(
    spark, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", listed_keys)
    loans = [
        (client_id, rn, i % 95, 0)
        for client_id, rn_values in enumerate(NUMBERS)
        for i, rn in enumerate(rn_values)
    ]
    history = create_df(spark, SCHEMA, *loans)
    totals = compute_client_totals(history, fit_vocabulary(history), LAYOUT)
    expected = []
    for client_id, rn_values in enumerate(NUMBERS):
        rn_by_term = [*(rn_values[code::95] for code in range(95)), rn_values]
        expected.append(
            (
                client_id,
                [sum(filter(None, values)) for values in rn_by_term],
                [len(values) for values in rn_by_term],
            )
        )
    assert (
        collect_sorted_rows(totals.select("id", "term_rn_sums", "term_rows"))
        == expected
    )


def test_typical_loans_are_aggregated_without_explode(spark):
    history = create_df(spark, SCHEMA, (1, 1, 5, 0), (1, 2, 6, 0))
    plan = get_physical_plan(
        compute_client_totals(history, fit_vocabulary(history), LAYOUT)
    )
    assert "Generate" not in plan and "collect_list" not in plan


def test_row_stats_codegen_stays_below_jvm_huge_method_limit(spark, folder):
    columns = [f"month_{i}" for i in range(24)]
    spark.range(3).selectExpr(*(f"id AS {name}" for name in columns)).write.parquet(
        folder("loans")
    )
    plan = with_row_stats(
        spark.read.parquet(folder("loans")), columns
    )._jdf.queryExecution()
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        spark._jvm.PythonSQLUtils.explainString(plan, "codegen"),
    )
    assert max(map(int, method_sizes)) < 8_000
