"""DuckDB reference SQL for the feature queries."""

from loanloom.layout import OVERDUE_FLAGS
from loanloom.queries.deliveries_sql import MERGED_LABELS
from loanloom.queries.shared_sql import (
    MERGED_HISTORY_CTE,
    ORDINAL_ATTRIBUTES,
    build_cells_cte,
    build_features_cte,
    build_positions_cte,
)

_FEATURES_CTE = build_features_cte("loan_history")

ENTITY_FEATURES = f"""
WITH {_FEATURES_CTE}
SELECT id, flag, feature, feature_value
FROM features JOIN default_labels USING (id) WHERE flag IN (0, 1) AND feature_value <> 0
"""


def _downcast_table_sql(features_cte: str, labels: str) -> str:
    return f"""
WITH {features_cte},
labelled AS (
    SELECT id, flag, feature, feature_value
    FROM (
        SELECT id, feature, feature_value FROM features
        UNION ALL SELECT id, 'count_of_loans', count_of_loans FROM clients
        UNION ALL SELECT id, 'weight', weight FROM clients
    ) JOIN {labels} USING (id)
    WHERE flag IN (0, 1) AND feature_value <> 0
),
stored_types AS (
    SELECT feature,
           CASE WHEN bool_or(feature_value <> floor(feature_value)) THEN 'float'
                WHEN bool_and(feature_value BETWEEN -128 AND 127) THEN 'tinyint'
                WHEN bool_and(feature_value BETWEEN -32768 AND 32767) THEN 'smallint'
                WHEN bool_and(feature_value BETWEEN -2147483648 AND 2147483647) THEN 'int'
                ELSE 'bigint' END AS stored_type
    FROM labelled GROUP BY feature
)
SELECT id, flag, feature, if(stored_type = 'float', feature_value::FLOAT::DOUBLE, feature_value) AS feature_value,
       stored_type
FROM labelled JOIN stored_types USING (feature)
"""


def _release_summary_sql(release_no: int, history: str, labels: str) -> str:
    return f"""
SELECT {release_no} AS release_no, feature, stored_type, table_rows, default_rows,
       count(*) AS nonzero_rows, sum(feature_value) AS value_sum
FROM ({_downcast_table_sql(build_features_cte(history), labels)}),
     (SELECT count(*) AS table_rows, count(*) FILTER (flag = 1) AS default_rows
      FROM {labels} SEMI JOIN {history} USING (id) WHERE flag IN (0, 1))
GROUP BY ALL"""


NARROWED_FEATURE_TABLE = _downcast_table_sql(_FEATURES_CTE, "default_labels")

PUBLISHED_RELEASES = f"""
WITH {MERGED_HISTORY_CTE}, merged_labels AS (SELECT id, flag FROM ({MERGED_LABELS}))
{_release_summary_sql(1, "loan_history", "default_labels")} UNION ALL {_release_summary_sql(2, "merged_history", "merged_labels")}
"""

FEATURE_CHANGES = f"""
WITH {MERGED_HISTORY_CTE},
compared AS MATERIALIZED (
    SELECT id, feature, earlier.feature_value AS was, later.feature_value AS becomes
    FROM (WITH {_FEATURES_CTE} FROM features) earlier
    FULL JOIN (WITH {build_features_cte("merged_history")} FROM features) later USING (id, feature)
),
sides AS (SELECT id, count(was) > 0 AS in_old, count(becomes) > 0 AS in_new FROM compared GROUP BY id)
SELECT feature,
       CASE WHEN count(was) = 0 THEN 'new_only' WHEN count(becomes) = 0 THEN 'old_only' ELSE 'both' END AS presence,
       (SELECT count(*) FROM sides WHERE in_old AND in_new) AS shared_clients,
       (SELECT count(*) FROM sides WHERE NOT in_old) AS added_clients,
       (SELECT count(*) FROM sides WHERE NOT in_new) AS removed_clients,
       count(*) FILTER (gap > 1e-6) AS changed_clients, coalesce(max(gap) FILTER (gap > 1e-6), 0) AS max_change
FROM (SELECT feature, was, becomes, if(in_old AND in_new, abs(coalesce(was, 0) - coalesce(becomes, 0)), 0) AS gap
      FROM compared JOIN sides USING (id))
GROUP BY feature
"""

CATEGORY_VOCABULARY = f"""
WITH {build_cells_cte("loan_history")}, {build_positions_cte("loan_history")}
SELECT attribute, code, attribute || '_' || code AS indicator,
       (row_number() OVER (ORDER BY position, code) - 1)::INT AS slot, count(*) AS loan_rows
FROM cells JOIN positions ON column_name = attribute GROUP BY attribute, position, code
"""

APPLICANT_FEATURES = f"""
WITH {build_cells_cte("loan_history", "training_")}, {build_features_cte("applicant_history")}
SELECT id, feature, feature_value FROM features
WHERE feature_value <> 0 AND (attribute IS NULL OR (attribute, code) IN (SELECT (attribute, code) FROM training_cells))
"""

LOAN_INDICATORS = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM loan_history),
{build_cells_cte("numbered")}, {build_positions_cte("loan_history")},
named AS (
    SELECT row_no, string_agg(attribute || '_' || code, ',' ORDER BY position) AS indicators
    FROM cells JOIN positions ON column_name = attribute GROUP BY row_no
)
SELECT id, rn, coalesce(indicators, '') AS indicators,
       (SELECT count(DISTINCT (attribute, code)) FROM cells)::INT AS width
FROM loans LEFT JOIN named USING (row_no)
"""

CLIENT_CATEGORY_SHARES = f"WITH {_FEATURES_CTE} FROM shares"

TEXT_CATEGORY_SHARES = """
WITH loans AS (
    SELECT id, rn, channel, sum(rn) OVER (PARTITION BY id) AS rn_sum,
           translate(channel, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
    FROM applicant_history WHERE id IS NOT NULL
),
spellings AS (SELECT folded, count(DISTINCT channel) AS spellings FROM loans GROUP BY folded)
SELECT id, channel, 'channel_' || channel AS indicator, count(*) AS loan_rows,
       coalesce(sum(rn) / nullif(any_value(rn_sum), 0), 0) AS share, any_value(spellings) > 1 AS name_clash
FROM loans JOIN spellings USING (folded) GROUP BY id, channel
"""

LOAN_PAYMENT_STATS = f"WITH {_FEATURES_CTE} FROM payments"

LOAN_RECENCY_WEIGHTS = """
SELECT id, rn, max(rn) OVER client AS count_of_loans, rn / nullif(count_of_loans, 0) AS weight,
       sum(rn) OVER client / nullif(count_of_loans, 0) AS total_weight,
       rn / nullif(sum(rn) OVER client, 0) AS weight_share
FROM loan_history WHERE id IS NOT NULL WINDOW client AS (PARTITION BY id)
"""

CLIENT_HISTORY_DEPTH = """
SELECT id, count(*) AS loan_rows, coalesce(max(rn), 0) AS count_of_loans,
       coalesce(sum(rn) / nullif(max(rn), 0), 0) AS total_weight,
       greatest(count_of_loans, 0) - count(DISTINCT rn) FILTER (rn >= 1) AS missing_numbers,
       count(DISTINCT rn) FILTER (copies > 1) AS repeated_numbers
FROM (SELECT id, rn, count(*) OVER (PARTITION BY id, rn) AS copies FROM loan_history WHERE id IS NOT NULL)
GROUP BY id
"""

_WEIGHTED_MEAN_EXPRS = ", ".join(
    f"coalesce(sum({name} * rn) / nullif(sum(rn), 0), 0) AS {name}"
    for name in ORDINAL_ATTRIBUTES
)
CLIENT_WEIGHTED_MEANS = f"SELECT id, {_WEIGHTED_MEAN_EXPRS} FROM loan_history WHERE id IS NOT NULL GROUP BY id"

_OVERDUE_SHARE_EXPRS = ", ".join(
    f"coalesce(sum(rn) FILTER ({flag} = 1) / nullif(sum(rn), 0), 0) AS {flag}_1_x"
    for flag in OVERDUE_FLAGS
)
_OVERDUE_COUNT_EXPRS = ", ".join(
    f"count(*) FILTER ({flag} = 1) AS {flag}_1_y" for flag in OVERDUE_FLAGS
)
CLIENT_OVERDUE_PROFILE = f"""
WITH {_FEATURES_CTE}, overdue AS (SELECT id, {_OVERDUE_SHARE_EXPRS}, {_OVERDUE_COUNT_EXPRS} FROM loans GROUP BY id)
SELECT overdue.*, total_weight, enc_paym_std, enc_paym_means, enc_paym_median FROM overdue JOIN clients USING (id)
"""

FEATURES_AS_OF_EACH_LOAN = """
SELECT DISTINCT ON (id, rn)
       id, rn, count(*) OVER so_far AS loan_rows, coalesce(sum(rn) OVER so_far / nullif(rn, 0), 0) AS total_weight,
       coalesce(sum(rn) FILTER (is_zero_loans90 = 0) OVER so_far / nullif(sum(rn) OVER so_far, 0), 0)
           AS is_zero_loans90_1_x,
       count(*) FILTER (is_zero_loans90 = 0) OVER so_far AS is_zero_loans90_1_y,
       coalesce(avg(row_mean) OVER so_far, 0) AS enc_paym_means
FROM (SELECT id, rn, is_zero_loans90, list_avg(list_value(*COLUMNS('enc_paym'))) AS row_mean FROM loan_history)
WHERE id IS NOT NULL AND rn IS NOT NULL
WINDOW so_far AS (PARTITION BY id ORDER BY rn)
"""

STORED_CLIENT_SUMMARY = f"""
WITH {_FEATURES_CTE}
SELECT id, (SELECT count(DISTINCT shard) FROM loans WHERE loans.id = clients.id) AS shards, loan_rows,
       (SELECT count(*) FROM shares WHERE shares.id = clients.id) AS distinct_codes, total_weight, enc_paym_means
FROM clients
"""

REFRESHED_FEATURES = f"""
WITH {MERGED_HISTORY_CTE}, {build_features_cte("merged_history")}
SELECT id, feature, feature_value FROM features
WHERE feature_value <> 0 AND id IN (SELECT id FROM winners)
"""
