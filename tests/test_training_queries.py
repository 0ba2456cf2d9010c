"""Tests for model training queries, using holdout accuracy, brute-force references and query invariants."""

import numpy as np
import pytest

from loanloom.queries import datasets_sql, deliveries_sql, streams, training
from loanloom.queries.shared_sql import CLIENT_LABELS_CTE, build_cells_cte
from tests.support import (
    assert_same_rows,
    compute_balanced_log_loss,
    compute_pairwise_auc,
)

LABELLED_CLIENTS_SQL = (
    f"WITH {CLIENT_LABELS_CTE} FROM client_labels SEMI JOIN loan_history USING (id)"
)
UNSEEN_CELLS_SQL = f"""
WITH {build_cells_cte("loan_history", "training_")}, {build_cells_cte("applicant_history")},
unseen AS (SELECT id, count(*) AS cells FROM cells ANTI JOIN training_cells USING (attribute, code) GROUP BY id)
SELECT id, count(*) AS loan_rows, coalesce(any_value(cells), 0) AS unseen_cells
FROM loans LEFT JOIN unseen USING (id) GROUP BY id
"""
query = pytest.mark.query


@query(training.backward_feature_selection, "medium_dir")
def test_backward_selection_preserves_auc_with_at_most_half_the_features(run):
    steps = run.rows.to_pandas().sort_values("step")
    feature_sets = [set(names.split(",")) for names in steps.features]
    assert all(
        current < previous for previous, current in zip(feature_sets, feature_sets[1:])
    )
    assert [len(names) for names in feature_sets] == list(steps.feature_count)
    (chosen,) = steps[steps.chosen].itertuples()
    assert chosen.feature_count <= len(feature_sets[0]) / 2
    assert chosen.holdout_auc >= max(0.7, chosen.required_auc)


@query(training.retrain_and_promote, "medium_dir")
def test_both_model_versions_meet_auc_threshold_on_test_set(run):
    first, second = run.rows.to_pandas().sort_values("version").itertuples()
    history_filter = (
        "id IN (SELECT id FROM loan_history UNION SELECT id FROM applicant_history)"
    )
    labels = (
        run.sql(f"FROM ({deliveries_sql.MERGED_LABELS}) WHERE {history_filter}")
        .to_pandas()
        .flag
    )
    assert first.labelled_clients == len(run.sql(LABELLED_CLIENTS_SQL))
    assert second.labelled_clients == len(labels)
    assert (
        first.test_clients == second.test_clients == (labels.value_counts() // 5).sum()
    )
    assert min(first.test_auc, second.test_auc) >= 0.7


@query(training.train_from_history, "medium_dir")
def test_holdout_scores_meet_auc_threshold(run):
    assert_same_rows(run.rows.select(["id", "flag"]), run.sql(LABELLED_CLIENTS_SQL))
    holdout = run.rows.filter(run.rows["held_out"])
    assert len(run.rows) // 5 - 1 <= len(holdout) <= len(run.rows) // 5
    assert compute_pairwise_auc(holdout["flag"], holdout["score"]) >= 0.7


@query(training.score_applicants, "medium_dir")
def test_applicant_scores_predict_later_outcomes(run):
    outcomes = (
        run.sql(deliveries_sql.MERGED_LABELS)
        .to_pandas()
        .merge(run.rows.to_pandas(), on="id")
    )
    assert compute_pairwise_auc(outcomes.flag, outcomes.score) >= 0.7


@query(training.score_applicants, "odd_dir")
def test_every_edge_case_applicant_gets_score_and_unseen_cell_count(run):
    assert_same_rows(run.rows.drop_columns("score"), run.sql(UNSEEN_CELLS_SQL))
    assert run.rows.to_pandas().score.between(0, 1).all()


@query(streams.stream_rescore_applicants, "odd_dir")
def test_streaming_scores_match_batch_scores(run):
    assert_same_rows(
        run.rows.select(["id", "loan_rows"]),
        run.sql(UNSEEN_CELLS_SQL).select(["id", "loan_rows"]),
    )
    assert len(run.rows["score"].unique()) > 1
    np.testing.assert_allclose(
        run.rows["score"].to_numpy(), run.rows["batch_score"].to_numpy(), atol=1e-9
    )


@query(training.shards_to_saved_model, "odd_dir")
def test_two_stage_job_scores_every_label_row(run):
    label_rows = run.sql(
        "FROM default_labels SEMI JOIN loan_history USING (id) WHERE flag IN (0, 1)"
    )
    assert_same_rows(run.rows.select(["id", "flag"]), label_rows)
    assert run.rows.to_pandas().groupby("id").score.nunique().max() == 1
    assert compute_pairwise_auc(run.rows["flag"], run.rows["score"]) >= 0.75


@query(training.explain_scores, "small_dir")
def test_every_applicant_gets_reasons_in_descending_contribution_order(run):
    reasons = run.rows.to_pandas().sort_values("reason_rank")
    assert set(reasons.id) == set(run.sql(UNSEEN_CELLS_SQL)["id"].to_pylist())
    assert (reasons.contribution.dropna() > 0).all()
    for _, group in reasons.dropna().groupby("id"):
        assert list(group.reason_rank) == [1, 2, 3, 4][: len(group)]
        assert group.feature.is_unique and group.contribution.is_monotonic_decreasing


def assert_minimises_penalised_loss(run):
    matrix = run.sql(datasets_sql.TRAINING_MATRIX).to_pandas().sort_values("id")
    features = matrix.drop(columns=["id", "flag", "class_weight"])
    x = np.column_stack(
        [
            np.ones(len(features)),
            ((features - features.mean()) / features.std(ddof=0)).fillna(0),
        ]
    )
    weights = matrix.class_weight.to_numpy()
    penalty = np.diag([0] + [13.0] * features.shape[1])
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ beta))
        gradient = (
            x.T @ (weights * (probabilities - matrix.flag.to_numpy())) + penalty @ beta
        )
        beta -= np.linalg.solve(
            x.T * (weights * probabilities * (1 - probabilities)) @ x + penalty,
            gradient,
        )
    np.testing.assert_allclose(
        run.rows.to_pandas().sort_values("id").score, probabilities, rtol=1e-7
    )


@query(training.logistic_baseline, "medium_dir")
def test_logistic_baseline_minimises_penalised_loss(run):
    assert_minimises_penalised_loss(run)


@query(training.logistic_baseline, "odd_dir")
def test_logistic_baseline_minimises_penalised_loss_on_edge_cases(run):
    assert_minimises_penalised_loss(run)


@query(training.train_from_table, "small_dir")
def test_table_model_separates_classes_in_training_data(run):
    matrix = run.sql(datasets_sql.TRAINING_MATRIX)
    assert_same_rows(
        run.rows.drop_columns("score"), matrix.select(["id", "flag", "class_weight"])
    )
    assert compute_pairwise_auc(run.rows["flag"], run.rows["score"]) >= 0.75
    assert compute_balanced_log_loss(run.rows["flag"], run.rows["score"]) < np.log(2)


@query(training.fit_staged_model, "odd_dir")
def test_staged_model_handles_edge_case_values_and_column_names(run):
    assert_same_rows(
        run.rows.drop_columns("score"),
        run.sql("SELECT id, flag FROM application_facts"),
    )
    assert compute_balanced_log_loss(run.rows["flag"], run.rows["score"]) < np.log(2)


@query(training.resume_training, "small_dir")
def test_resumed_training_matches_uninterrupted_loss(run):
    stopped, resumed, uninterrupted = (
        compute_balanced_log_loss(run.rows["flag"], scores)
        for scores in run.rows.columns[2:]
    )
    assert resumed == pytest.approx(uninterrupted, rel=0.01)
    assert max(resumed, uninterrupted) < stopped


@query(training.learning_curve, "medium_dir")
def test_learning_curve_loss_decreases_and_best_round_is_flagged(run):
    curve = run.rows.to_pandas().set_index("round_no").sort_index()
    assert list(curve.index) == list(range(1, 21))
    assert list(curve.index[curve.is_best]) == [curve.holdout_auc.idxmax()]
    assert curve.holdout_auc.max() >= 0.7
    assert curve.train_loss[20] < curve.train_loss[1]


@query(training.cross_validated_scores, "medium_dir")
def test_out_of_fold_scores_meet_auc_threshold(run):
    scores = run.rows.to_pandas()
    assert scores.id.is_unique and set(scores.fold) == {0, 1, 2, 3, 4}
    assert compute_pairwise_auc(scores.flag, scores.score) >= 0.7


@query(training.tune_tree_settings, "medium_dir")
def test_tuning_selects_trial_with_highest_holdout_auc(run):
    trials = run.rows.to_pandas()
    assert list(zip(trials.depth, trials.learning_rate)) == [
        (5, 0.001),
        (5, 0.1),
        (8, 0.001),
        (8, 0.1),
    ]
    assert list(trials.index[trials.chosen]) == [trials.holdout_auc.idxmax()]
    assert trials.holdout_auc.max() >= 0.7


@query(training.feature_importance, "medium_dir")
def test_permutation_importance_finds_top_feature_and_is_zero_for_constants(run):
    ranking = run.rows.to_pandas().sort_values("importance_rank")
    auc_drops = ranking.set_index("feature").auc_drop
    assert auc_drops.index[0] == "card_usage" and auc_drops.is_monotonic_decreasing
    assert auc_drops["form_revision"] == auc_drops["retired_field"] == 0
    assert list(ranking.importance_rank) == list(range(1, 24))
