"""Reference implementations of the delivery queries in DuckDB SQL."""

from loanloom.layout import OVERDUE_FLAGS
from loanloom.queries.shared_sql import CLIENT_LABELS_CTE, MERGED_HISTORY_CTE

_PARSED_LINES_CTE = """
split_lines AS (
    SELECT *, ' ' || chr(9) || chr(13) AS padding,
           [if(length(f) >= 2 AND f[1] = '"' AND f[-1] = '"', f[2:-2], f)
            FOR f IN [trim(raw, padding) FOR raw IN string_split(line_text, ',')]] AS fields
    FROM label_lines WHERE line_no <> 1
),
parsed AS (
    SELECT line_id, file_name, delivered_at,
           CASE WHEN trim(line_text, padding) = '' THEN 'blank'
                WHEN len(fields) <> 2 THEN 'field_count'
                WHEN NOT regexp_full_match(fields[1], '[0-9]{1,18}') THEN 'bad_id'
                WHEN fields[2] NOT IN ('0', '1', '0.0', '1.0') THEN 'bad_flag'
                ELSE 'ok' END AS status,
           if(status = 'ok', try_cast(fields[1] AS BIGINT), NULL) AS id,
           if(status = 'ok', try_cast(fields[2] AS TINYINT), NULL) AS flag
    FROM split_lines
)"""

PARSED_LABEL_LINES = (
    f"WITH {_PARSED_LINES_CTE} SELECT line_id, file_name, status, id, flag FROM parsed"
)

MERGED_LABELS = f"""
WITH {CLIENT_LABELS_CTE}, {_PARSED_LINES_CTE},
newest AS (
    FROM parsed WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT id, coalesce(newest.flag, earlier.flag) AS flag, earlier.flag AS old_flag, line_id,
       CASE WHEN old_flag IS NULL THEN 'inserted' WHEN newest.flag <> old_flag THEN 'updated' ELSE 'unchanged' END
           AS change_kind
FROM client_labels earlier FULL JOIN newest USING (id)
"""

COMBINED_DELIVERIES = """
SELECT 'loan_history' AS delivery, * FROM loan_history
UNION ALL BY NAME
SELECT 'applicant_history' AS delivery, * FROM applicant_history
"""

_INVALID_FLAG_CONDITION = " OR ".join(
    f"coalesce({flag} NOT IN (0, 1), false)" for flag in OVERDUE_FLAGS
)
SHARD_REPORT = f"""
WITH marked AS (
    SELECT shard, id, loan_history AS whole_row, id IS NULL AS null_id, coalesce(rn < 1, true) AS bad_rn,
           {_INVALID_FLAG_CONDITION} AS bad_flag, min(shard) OVER (PARTITION BY id) < max(shard) OVER (PARTITION BY id) AS is_split
    FROM loan_history
)
SELECT shard, count(*) AS loan_rows, count(*) FILTER (null_id) AS null_id_rows,
       count(*) FILTER (bad_rn) AS bad_rn_rows, count(*) FILTER (bad_flag) AS bad_flag_rows,
       count(*) FILTER (null_id OR bad_rn OR bad_flag) AS quarantined_rows,
       count(*) - count(DISTINCT whole_row) AS surplus_copies,
       count(DISTINCT id) AS clients, count(DISTINCT id) FILTER (is_split) AS split_clients
FROM marked GROUP BY shard
"""

UPSERTED_HISTORY = f"WITH {MERGED_HISTORY_CTE} FROM merged_history"

LABEL_COVERAGE = """
WITH per_client AS (
    SELECT id, count(*) FILTER (is_loan) AS loans, count(*) FILTER (NOT is_loan) AS labels,
           count(*) FILTER (flag IN (0, 1)) AS usable, count(DISTINCT flag) FILTER (flag IN (0, 1)) AS outcomes
    FROM (SELECT id, true AS is_loan, NULL AS flag FROM loan_history
          UNION ALL SELECT id, false, flag FROM default_labels)
    WHERE id IS NOT NULL GROUP BY id
)
SELECT CASE WHEN loans = 0 THEN 'no_history' WHEN usable = 0 THEN 'unlabelled' WHEN outcomes = 2 THEN 'conflicting'
            WHEN usable > 1 THEN 'repeated' ELSE 'clean' END AS status,
       count(*) AS clients, sum(loans)::BIGINT AS loan_rows, sum(labels)::BIGINT AS label_rows,
       sum(if(loans = 0, 0, usable))::BIGINT AS joined_rows
FROM per_client GROUP BY status
"""

CLASS_BALANCE = """
SELECT flag, count(*) AS label_rows, count(*) / sum(count(*)) OVER () AS share,
       max(count(*)) OVER () / count(*) AS class_weight
FROM default_labels WHERE flag IS NOT NULL GROUP BY flag
"""
