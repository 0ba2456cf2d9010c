"""Tests for reports on small tables with hand-calculated expected values."""

from datetime import date, datetime
from math import log, sqrt

import pytest

from loanloom.layout import HistoryLayout
from loanloom.operators import (
    drift,
    history,
    labels,
    metrics,
    model_reports,
    screening,
    shares,
)
from tests.support import create_df, collect_sorted_rows

MINIMAL_LAYOUT = HistoryLayout(flags=(), dropped=())
JANUARY = datetime(2024, 1, 31, 23)
FEBRUARY = datetime(2024, 2, 1)
SCORE_SCHEMA = "model_id long, id long, scored_at timestamp_ntz, score double"


@pytest.fixture(scope="module")
def loans(spark):
    """Return loans where kind 1 has per-client shares of 1, 1/4, 1/2 and 0, and counts of 1, 1, 2 and 0."""
    rows = [(1, 1, 1), (2, 1, 1), (2, 3, 2), (3, 1, 1), (3, 2, 1), (3, 3, 2), (4, 1, 2)]
    return create_df(spark, "id long, rn long, kind long", *rows)


@pytest.fixture(scope="module")
def outcomes(spark):
    return create_df(spark, "id long, flag tinyint", (1, 1), (2, 1), (3, 0), (4, 0))


@pytest.fixture(scope="module")
def cases(spark):
    return create_df(
        spark, "score double, flag tinyint", (0.9, 1), (0.6, 0), (0.4, 1), (0.1, 0)
    )


def assert_rows_approx_equal(df, *expected):
    assert collect_sorted_rows(df) == [pytest.approx(row) for row in expected]


def test_default_rates(loans, outcomes):
    assert_rows_approx_equal(
        screening.compute_default_rates(loans, outcomes, MINIMAL_LAYOUT),
        ("kind", 1, 3, 2, 2 / 3, 4 / 3),
        ("kind", 2, 3, 1, 1 / 3, 2 / 3),
    )


def test_feature_aucs(loans, outcomes):
    assert_rows_approx_equal(
        screening.compute_feature_aucs(loans, outcomes, MINIMAL_LAYOUT),
        ("kind", 1, 3 / 4, 1 / 2),
        ("kind", 2, 1 / 4, 1 / 4),
    )


def test_correlated_shares(loans):
    assert_rows_approx_equal(
        screening.find_correlated_shares(loans, layout=MINIMAL_LAYOUT),
        ("kind_1_x", "kind_2_x", -1.0),
    )


def test_code_drift(spark, loans):
    recent_loans = create_df(spark, "id long, rn long, kind long", (9, 1, 1), (9, 2, 5))
    expected_psi = (
        (1 / 2 - 4 / 7) * log(7 / 8)
        + (1e-4 - 3 / 7) * log(7e-4 / 3)
        + (1 / 2 - 1e-4) * log(5_000)
    )
    assert_rows_approx_equal(
        drift.compute_code_drift(loans, recent_loans), ("kind", expected_psi, 1, 1)
    )


def test_label_coverage(spark, loans):
    raw_labels = create_df(
        spark,
        "id long, flag tinyint",
        (1, 1),
        (2, 0),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 1),
        (None, 1),
    )
    assert_rows_approx_equal(
        labels.compute_label_coverage(loans, raw_labels),
        ("clean", 1, 1, 1, 1),
        ("conflicting", 1, 3, 2, 2),
        ("no_history", 1, 0, 1, 0),
        ("repeated", 1, 2, 2, 2),
        ("unlabelled", 1, 1, 1, 0),
    )


def test_text_shares(spark):
    loans_df = create_df(
        spark,
        "id long, rn long, via string",
        (1, 1, "web"),
        (1, 3, None),
        (2, 1, "Web"),
        (2, 4, "shop"),
    )
    assert_rows_approx_equal(
        shares.compute_text_shares(loans_df, "via"),
        (1, "web", "via_web", 1, 1 / 4, True),
        (2, "Web", "via_Web", 1, 1 / 5, True),
        (2, "shop", "via_shop", 1, 4 / 5, False),
    )


def test_point_in_time_features(spark):
    loans_df = create_df(
        spark,
        "id long, rn long, late long, enc_paym_0 long",
        (1, 1, 1, 4),
        (1, 2, 0, None),
        (1, 4, 1, 1),
    )
    assert_rows_approx_equal(
        history.build_point_in_time_features(loans_df, "late"),
        (1, 1, 1, 1.0, 1.0, 1, 4.0),
        (1, 2, 2, 3 / 2, 1 / 3, 1, 4.0),
        (1, 4, 3, 7 / 4, 5 / 7, 2, 2.5),
    )


def test_roc_points(cases):
    assert_rows_approx_equal(
        metrics.compute_roc_curve(cases, []),
        (0.1, 2, 2, 1.0, 1.0, False),
        (0.4, 2, 1, 1.0, 0.5, False),
        (0.6, 1, 1, 0.5, 0.5, False),
        (0.9, 1, 0, 0.5, 0.0, True),
    )


def test_decile_gains(cases):
    gains = metrics.compute_decile_gains(cases, []).select(
        "decile", "mean_score", "default_rate", "captured"
    )
    assert_rows_approx_equal(
        gains,
        (1, 0.9, 1.0, 0.5),
        (3, 0.6, 0.0, 0.5),
        (6, 0.4, 1.0, 1.0),
        (8, 0.1, 0.0, 1.0),
    )


def test_auc_interval(cases):
    # The DeLong placement values are 1 and 1/2 in both classes, so each class adds a variance of 1/8 divided by its 2 cases.
    std_error = sqrt(1 / 8)
    assert_rows_approx_equal(
        metrics.compute_auc_interval(cases, [], min_class_cases=2),
        (0.75, std_error, 0.75 - 1.96 * std_error, 1.0),
    )


def test_score_stability(spark):
    scores = [
        (JANUARY, 0.05),
        (JANUARY, 1.0),
        (JANUARY, 1.5),
        *[(FEBRUARY, 0.9)] * 3,
        (FEBRUARY, 0.0),
    ]
    assert_rows_approx_equal(
        drift.compute_score_stability(
            create_df(spark, SCORE_SCHEMA, *((1, 1, *row) for row in scores))
        ),
        (1, date(2024, 1, 1), 2, 0.525, 0.0),
        (1, date(2024, 2, 1), 4, 0.675, log(3) / 4),
    )


def test_auc_by_history_length(spark, loans, outcomes):
    scores = create_df(
        spark,
        SCORE_SCHEMA,
        *(
            (1, client_id, JANUARY, score)
            for client_id, score in enumerate([0.9, 0.3, 0.6, 0.1], 1)
        ),
    )
    bands = model_reports.compute_auc_by_history_length(scores, outcomes, loans)
    assert_rows_approx_equal(bands, (1, "1-2", 2, 1, 1.0), (1, "3-5", 2, 1, 0.0))


def test_version_comparison(spark, outcomes):
    schema = "model_id long, name string, version int, created_at date"
    models = create_df(spark, schema, (8, "m", 1, None), (7, "m", 2, None))
    v1_scores = [(8, 1, JANUARY, 0.2), (8, 3, JANUARY, 0.5), (8, 4, JANUARY, 0.5)]
    v2_scores = [(7, 1, JANUARY, 0.1), (7, 1, FEBRUARY, 0.8), (7, 3, JANUARY, 0.3)]
    comparison = model_reports.compare_versions(
        models, create_df(spark, SCORE_SCHEMA, *v1_scores, *v2_scores), outcomes
    )
    assert_rows_approx_equal(comparison, (7, 8, "m", 2, 1.0, 0.0, 0.4))
