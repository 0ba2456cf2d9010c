"""DuckDB reference SQL that computes the expected output of the streaming jobs as batch queries."""

from loanloom.queries.shared_sql import (
    LOG_LOSS_EXPR,
    CLIENT_LABELS_CTE,
    LATEST_UPDATES_CTE,
    build_cells_cte,
    build_features_cte,
)

CLIENT_FEATURES = f"""
WITH {build_features_cte("loan_history")} SELECT id, feature, feature_value FROM features WHERE feature_value <> 0
"""

CURRENT_LOANS = f"""
WITH {LATEST_UPDATES_CTE}
SELECT id, rn, update_id, reported_at, withdrawn IS TRUE AS withdrawn, loan_status, enc_paym_0, updates
FROM winners JOIN (SELECT id, rn, count(DISTINCT update_id) AS updates FROM loan_feed GROUP BY ALL) USING (id, rn)
"""

FEED_DAILY_QUALITY = """
SELECT coalesce(reported_at, received_at)::DATE AS report_day, count(*) AS updates,
       count(*) FILTER (received_at > reported_at + INTERVAL 24 HOURS) AS late_updates,
       count(*) FILTER (id IS NULL OR rn IS NULL) AS keyless_updates,
       count(*) FILTER (withdrawn) AS withdrawals,
       count(*) FILTER (is_zero_loans90 = 0 AND withdrawn IS NOT TRUE) AS overdue90_updates
FROM (SELECT DISTINCT * FROM loan_feed) GROUP BY report_day
"""

UNSEEN_CODES = f"""
WITH reports AS (SELECT * EXCLUDE (reported_at, withdrawn) FROM loan_feed WHERE withdrawn IS NOT TRUE),
{build_cells_cte("loan_history", "training_")}, {build_cells_cte("reports")}
SELECT attribute, code, count(DISTINCT update_id) AS updates, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at
FROM cells ANTI JOIN training_cells USING (attribute, code) GROUP BY ALL
"""

WEEKLY_MODEL_QUALITY = f"""
WITH {CLIENT_LABELS_CTE},
scorings AS (
    SELECT *, coalesce(score BETWEEN 0 AND 1 AND NOT isnan(score), false) AS valid
    FROM score_log LEFT JOIN client_labels USING (id)
)
SELECT model_id, date_trunc('week', scored_at)::DATE AS week_start, count(*) AS scorings,
       count(*) FILTER (NOT valid) AS invalid_scores, avg(score) FILTER (valid) AS mean_score,
       count(flag) FILTER (valid) AS cases, count(*) FILTER (valid AND flag = 1) AS defaults,
       avg({LOG_LOSS_EXPR}) FILTER (valid AND flag IS NOT NULL) AS log_loss
FROM scorings GROUP BY ALL
"""
