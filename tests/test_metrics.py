"""Tests for model evaluation metrics against hand-computed and brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest
from loanloom.operators import metrics
from loanloom.operators.calibration import fit_calibration
from loanloom.operators.model_reports import find_early_stopping_rounds
from loanloom.queries import evaluation, evaluation_sql
from loanloom.queries.shared_sql import CASES_CTE
from tests.support import (
    assert_same_rows,
    create_df,
    compute_pairwise_auc,
    collect_sorted_rows,
    run_duckdb_sql,
    to_pandas,
)

CASE_SCHEMA = "score double, flag tinyint"


def test_auc_gives_half_credit_to_tied_scores(spark):
    cases_df = create_df(spark, CASE_SCHEMA, (0.1, 0), (0.5, 0), (0.5, 1), (0.9, 1))
    assert collect_sorted_rows(metrics.compute_roc_auc(cases_df)) == [(4, 2, 0.875)]


def test_auc_is_null_for_single_class(spark):
    assert collect_sorted_rows(
        metrics.compute_roc_auc(create_df(spark, CASE_SCHEMA, (0.1, 1), (0.2, 1)))
    ) == [(2, 2, None)]


def test_log_loss_is_ln_2_when_all_scores_are_one_half(spark):
    cases_df = create_df(spark, CASE_SCHEMA, (0.5, 0), (0.5, 0), (0.5, 1))
    assert metrics.compute_log_loss(cases_df).first() == pytest.approx(
        (3, math.log(2), math.log(2))
    )


def test_auc_estimate_is_within_tolerance_for_continuous_tied_and_clustered_scores(
    spark,
):
    rng = np.random.default_rng(5)
    labels = (rng.random(30_000) < 0.03).astype("int8")
    scores = 1 / (1 + np.exp(-rng.normal(labels)))
    distributions = {
        "smooth": scores,
        "tied": scores.round(1),
        "crowded": 0.3 + scores * 1e-9,
    }
    table = pa.concat_tables(
        pa.table({"shape": [k] * len(v), "score": v, "flag": labels})
        for k, v in distributions.items()
    )
    for row in metrics.estimate_roc_auc(
        spark.createDataFrame(table), ["shape"]
    ).collect():
        assert (row.cases, row.defaults) == (len(labels), labels.sum())
        assert row.auc_estimate == pytest.approx(
            compute_pairwise_auc(labels, distributions[row.shape]), abs=0.003
        )


def test_monthly_auc_estimate_is_close_to_exact_auc(spark, odd_dir):
    sort_keys = [("model_id", "ascending"), ("month_start", "ascending")]
    estimated = evaluation.approx_roc_auc(spark, odd_dir).toArrow().sort_by(sort_keys)
    exact = run_duckdb_sql(odd_dir, evaluation_sql.EXACT_MONTHLY_AUC).sort_by(sort_keys)
    assert_same_rows(estimated.drop_columns("auc_estimate"), exact.drop_columns("auc"))
    np.testing.assert_allclose(
        estimated["auc_estimate"].to_numpy(), exact["auc"].to_numpy(), atol=0.003
    )


def assert_calibrated(fit, cases_pdf):
    """Assert that the convex loss has zero gradient at the fit, or that the fit is null if classes do not overlap."""
    clipped_scores = cases_pdf.score.clip(1e-6, 1 - 1e-6)
    x = np.log(clipped_scores / (1 - clipped_scores))
    defaulted = cases_pdf.flag == 1
    assert fit.cases == len(cases_pdf)
    if not (
        x[defaulted].max() > x[~defaulted].min()
        and x[~defaulted].max() > x[defaulted].min()
    ):
        assert (fit.intercept, fit.slope, fit.calibrated_log_loss) == (None, None, None)
        return
    log_odds = fit.intercept + fit.slope * x
    residuals = cases_pdf.flag - np.exp(-np.logaddexp(0, -log_odds))
    assert (
        residuals.mean(),
        (residuals * (x - x.mean()) / x.std()).mean(),
    ) == pytest.approx((0, 0), abs=1e-8)
    losses = np.logaddexp(0, np.where(defaulted, -log_odds, log_odds))
    assert fit.calibrated_log_loss == pytest.approx(losses.mean(), rel=1e-8)


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_calibration_minimises_log_loss(spark, tables, request):
    data_dir = request.getfixturevalue(tables)
    cases_pdf = run_duckdb_sql(data_dir, f"WITH {CASES_CTE} FROM cases").to_pandas()
    fits = evaluation.calibrate_scores(spark, data_dir).collect()
    assert sorted(fit.model_id for fit in fits) == sorted(set(cases_pdf.model_id))
    for fit in fits:
        assert_calibrated(fit, cases_pdf[cases_pdf.model_id == fit.model_id])


def test_calibration_handles_edge_cases(spark):
    groups = {
        "nearly separable": [(0.0, 0)] * 20 + [(0.5001, 0), (0.5, 1)] + [(1.0, 1)] * 20,
        "rare and extreme": [(0.1, 0)] * 400
        + [(0.1, 1), (1.0, 1), (1.0, 1), (0.999, 0)],
        "uninformative": [(0.2, 0), (0.2, 1), (0.9, 0), (0.9, 1)],
        "touching": [(0.2, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
    }
    cases_df = create_df(
        spark,
        f"name string, {CASE_SCHEMA}",
        *((name, *case) for name in groups for case in groups[name]),
    )
    fits = {fit.name: fit for fit in fit_calibration(cases_df, ["name"]).collect()}
    for name, group_pdf in to_pandas(cases_df).groupby("name"):
        assert_calibrated(fits[name], group_pdf)
    assert (fits["uninformative"].intercept, fits["uninformative"].slope) == (0, 0)
