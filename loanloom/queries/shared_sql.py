"""Common table expressions shared by the DuckDB reference queries."""

from loanloom.layout import OVERDUE_FLAGS

INVERTED_FLAG_EXPRS = ", ".join(
    f"CASE {flag} WHEN 0 THEN 1 WHEN 1 THEN 0 ELSE {flag} END AS {flag}"
    for flag in OVERDUE_FLAGS
)
NON_ATTRIBUTE_COLUMNS = "('id', 'rn', 'shard', 'pre_loans_total_overdue', 'channel', 'update_id', 'received_at', 'row_no')"
ORDINAL_ATTRIBUTES = [
    f"{name}_bin"
    for name in (
        "opened",
        "term",
        "limit",
        "balance",
        "next_due",
        "rate",
        "usage",
        "worst_overdue",
    )
]

CLIENT_LABELS_CTE = """
client_labels AS (
    SELECT id, max(flag) AS flag FROM default_labels WHERE id IS NOT NULL AND flag IN (0, 1) GROUP BY id
)"""

CASES_CTE = f"""{CLIENT_LABELS_CTE},
cases AS (SELECT * FROM score_log JOIN client_labels USING (id) WHERE score BETWEEN 0 AND 1 AND NOT isnan(score))"""

LOG_LOSS_EXPR = "-ln(greatest(CASE flag WHEN 1 THEN score ELSE 1 - score END, 1e-15))"

LATEST_UPDATES_CTE = """
winners AS (
    SELECT * FROM loan_feed WHERE id IS NOT NULL AND rn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, rn ORDER BY reported_at DESC NULLS LAST, update_id DESC) = 1
)"""

MERGED_HISTORY_CTE = f"""{LATEST_UPDATES_CTE},
merged_history AS (
    SELECT * EXCLUDE (shard), NULL::BIGINT AS update_id FROM loan_history ANTI JOIN winners USING (id, rn)
    UNION ALL BY NAME
    SELECT * EXCLUDE (reported_at, received_at, withdrawn) FROM winners WHERE withdrawn IS NOT TRUE
)"""


def build_positions_cte(table: str) -> str:
    """Build the ``positions`` CTE, which lists the name, type and ordinal position of each column in a table."""
    return f"positions AS (SELECT column_name, column_type, row_number() OVER () AS position FROM (DESCRIBE {table}))"


def build_cells_cte(history_table: str, prefix: str = "") -> str:
    """Build the ``loans`` CTE (non-null client IDs, inverted flags) and ``cells`` (unpivoted non-null attributes)."""
    return f"""
{prefix}loans AS (SELECT * REPLACE ({INVERTED_FLAG_EXPRS}) FROM {history_table} WHERE id IS NOT NULL),
{prefix}cells AS (
    UNPIVOT {prefix}loans ON COLUMNS(lambda c: c NOT IN {NON_ATTRIBUTE_COLUMNS})::BIGINT INTO NAME attribute VALUE code
)"""


def build_features_cte(history_table: str) -> str:
    """Extend ``build_cells_cte`` with per-loan ``payments``, ``clients``, ``shares`` and long-format ``features``."""
    return f"""{build_cells_cte(history_table)},
payments AS (
    SELECT id, rn, list_count(statuses)::INT AS months, list_avg(statuses) AS enc_paym_means,
           list_median(statuses) AS enc_paym_median, list_stddev_samp(statuses) AS enc_paym_std
    FROM (SELECT id, rn, list_value(*COLUMNS('enc_paym'))::DOUBLE[] AS statuses FROM loans)
),
clients AS (
    SELECT id, count(*) AS loan_rows, sum(rn)::DOUBLE AS rn_sum, coalesce(max(rn), 0) AS count_of_loans,
           coalesce(sum(rn) / nullif(max(rn), 0), 0) AS total_weight,
           coalesce(sum(rn::HUGEINT * rn) / nullif(max(rn) * sum(rn), 0), 0) AS weight,
           coalesce(avg(enc_paym_std), 0) AS enc_paym_std,
           coalesce(avg(enc_paym_means), 0) AS enc_paym_means,
           coalesce(avg(enc_paym_median), 0) AS enc_paym_median
    FROM payments GROUP BY id
),
shares AS (
    SELECT id, attribute, code, count(*) AS loan_rows, coalesce(sum(rn) / nullif(any_value(rn_sum), 0), 0) AS share
    FROM cells JOIN clients USING (id) GROUP BY ALL
),
features AS (
    SELECT id, attribute, code, attribute || '_' || code || '_x' AS feature, share AS feature_value FROM shares
    UNION ALL
    SELECT id, attribute, code, attribute || '_' || code || '_y', loan_rows FROM shares
    UNION ALL
    SELECT id, NULL, NULL, name, value
    FROM (UNPIVOT clients ON total_weight, enc_paym_std, enc_paym_means, enc_paym_median)
)"""


def build_auc_query(
    cases_table: str, group_keys: str, score_expr: str = "score"
) -> str:
    """Build a query for ``cases``, ``defaults`` and ``auc`` per group, using the rank sum of the positive class."""
    return f"""
SELECT {group_keys}, count(*) AS cases, sum(flag)::BIGINT AS defaults,
       (sum(flag * mid_rank) - defaults * (defaults + 1) / 2) / nullif(defaults * (count(*) - defaults), 0) AS auc
FROM (
    SELECT {group_keys}, flag, rank() OVER (PARTITION BY {group_keys} ORDER BY {score_expr})
                         + (count(*) OVER (PARTITION BY {group_keys}, {score_expr}) - 1) / 2 AS mid_rank
    FROM {cases_table}
)
GROUP BY {group_keys}"""
