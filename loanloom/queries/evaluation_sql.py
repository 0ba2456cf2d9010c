"""Reference implementations of the evaluation queries in DuckDB SQL."""

from loanloom.queries.shared_sql import LOG_LOSS_EXPR, CASES_CTE, build_auc_query

MODEL_ROC_AUC = f"WITH {CASES_CTE} {build_auc_query('cases', 'model_id')}"

EXACT_MONTHLY_AUC = f"""
WITH {CASES_CTE}, dated AS (SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM cases)
{build_auc_query("dated", "model_id, month_start")}
"""

MODEL_LOG_LOSS = f"""
WITH {CASES_CTE},
losses AS (SELECT model_id, {LOG_LOSS_EXPR} AS loss, 1 / count(*) OVER (PARTITION BY model_id, flag) AS weight FROM cases)
SELECT model_id, count(*) AS cases, avg(loss) AS log_loss, sum(weight * loss) / sum(weight) AS balanced_log_loss
FROM losses GROUP BY model_id
"""

ROC_CUTOFFS = f"""
WITH {CASES_CTE},
points AS (
    SELECT DISTINCT model_id, score AS cutoff, sum(flag) OVER at_least AS hits, sum(1 - flag) OVER at_least AS alarms,
           sum(flag) OVER (PARTITION BY model_id) AS defaults, sum(1 - flag) OVER (PARTITION BY model_id) AS repaid
    FROM cases WINDOW at_least AS (PARTITION BY model_id ORDER BY score DESC)
)
SELECT model_id, cutoff, hits::BIGINT AS true_positives, alarms::BIGINT AS false_positives,
       hits / nullif(defaults, 0) AS true_rate, alarms / nullif(repaid, 0) AS false_rate,
       defaults * repaid > 0
       AND row_number() OVER (PARTITION BY model_id ORDER BY hits * repaid - alarms * defaults DESC, cutoff DESC) = 1
           AS is_best
FROM points
"""

DECILE_GAINS = f"""
WITH {CASES_CTE},
placed AS (
    SELECT *, 1 + 10 * (rank() OVER (PARTITION BY model_id ORDER BY score DESC) - 1)
                  // count(*) OVER (PARTITION BY model_id) AS decile
    FROM cases
)
SELECT model_id, decile::INT AS decile, count(*) AS cases, sum(flag)::BIGINT AS defaults, avg(score) AS mean_score,
       avg(flag) AS default_rate,
       sum(sum(flag)) OVER (PARTITION BY model_id ORDER BY decile)
           / nullif(sum(sum(flag)) OVER (PARTITION BY model_id), 0) AS captured
FROM placed GROUP BY model_id, decile
"""

AUC_INTERVALS = f"""
WITH {CASES_CTE},
ranked AS (
    SELECT model_id, flag,
           (rank() OVER (PARTITION BY model_id ORDER BY score) + count(*) OVER (PARTITION BY model_id, score) / 2
            - rank() OVER (PARTITION BY model_id, flag ORDER BY score)
            - count(*) OVER (PARTITION BY model_id, flag, score) / 2)
           / nullif(count(*) OVER (PARTITION BY model_id) - count(*) OVER (PARTITION BY model_id, flag), 0) AS placement
    FROM cases
),
classes AS (
    SELECT model_id, flag, avg(placement) AS mean, var_samp(placement) / count(*) AS variance
    FROM ranked GROUP BY ALL HAVING count(*) >= 30
)
SELECT model_id, max(mean) FILTER (flag = 1) AS auc, sqrt(sum(variance)) AS std_error,
       greatest(auc - 1.96 * std_error, 0) AS ci_low, least(auc + 1.96 * std_error, 1) AS ci_high
FROM classes GROUP BY model_id HAVING count(*) = 2
"""

AUC_BY_HISTORY_LENGTH = f"""
WITH {CASES_CTE},
banded AS (
    SELECT *, CASE WHEN coalesce(highest, 0) < 1 THEN 'none' WHEN highest <= 2 THEN '1-2' WHEN highest <= 5 THEN '3-5'
                   WHEN highest <= 10 THEN '6-10' ELSE '11+' END AS band
    FROM cases LEFT JOIN (SELECT id, max(rn) AS highest FROM loan_history GROUP BY id) USING (id)
)
{build_auc_query("banded", "model_id, band")}
"""

VERSION_COMPARISON = f"""
WITH {CASES_CTE},
pairs AS (
    SELECT model_id, lag(model_id) OVER (PARTITION BY name ORDER BY version, created_at, model_id) AS previous_model_id,
           name
    FROM saved_models QUALIFY previous_model_id IS NOT NULL
),
latest AS (FROM cases QUALIFY row_number() OVER (PARTITION BY model_id, id ORDER BY scored_at DESC, score DESC) = 1),
shared AS (
    SELECT pairs.model_id, own.flag, own.score, other.score AS previous_score
    FROM pairs JOIN latest own USING (model_id)
    JOIN latest other ON other.model_id = previous_model_id AND other.id = own.id
)
SELECT model_id, previous_model_id, name, coalesce(own.cases, 0) AS clients, own.auc, other.auc AS previous_auc,
       (SELECT avg(abs(score - previous_score)) FROM shared WHERE shared.model_id = pairs.model_id) AS mean_abs_change
FROM pairs
LEFT JOIN ({build_auc_query("shared", "model_id")}) own USING (model_id)
LEFT JOIN ({build_auc_query("shared", "model_id", "previous_score")}) other USING (model_id)
"""

SCORE_STABILITY = """
WITH months AS (
    SELECT model_id, date_trunc('month', scored_at)::DATE AS month_start, count(*) AS scorings,
           avg(score) AS mean_score, histogram(least(floor(10 * score), 9)::BIGINT) AS bins
    FROM score_log WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) GROUP BY ALL
),
shares AS (
    SELECT *, greatest(coalesce(bins[bin], 0) / scorings, 1e-4) AS q,
           first_value(q) OVER (PARTITION BY model_id, bin ORDER BY month_start) AS p
    FROM (SELECT *, unnest(range(10)) AS bin FROM months)
)
SELECT model_id, month_start, scorings, mean_score, sum((q - p) * ln(q / p)) AS stability_index FROM shares GROUP BY ALL
"""

STOPPING_POINTS = """
WITH logged AS (
    SELECT run_id, round_no, max(eval_auc) AS auc FROM training_log WHERE NOT isnan(eval_auc) GROUP BY ALL
),
marked AS (
    SELECT *, coalesce(auc > max(auc) OVER (PARTITION BY run_id ORDER BY round_no
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS improves
    FROM logged
),
waiting AS (
    SELECT *, round_no::BIGINT - max(round_no) FILTER (improves) OVER (PARTITION BY run_id ORDER BY round_no) AS waited
    FROM marked
),
stops AS (
    SELECT run_id, coalesce(min(round_no) FILTER (waited >= 500), max(round_no)) AS stop_round,
           bool_or(waited >= 500) AS stopped_early
    FROM waiting GROUP BY run_id
)
SELECT run_id, stop_round, stopped_early, max(round_no) FILTER (improves AND round_no <= stop_round) AS best_round,
       max(auc) FILTER (round_no <= stop_round) AS best_auc,
       bool_or(improves AND round_no > stop_round) AS missed_better
FROM marked JOIN stops USING (run_id) GROUP BY ALL
"""
