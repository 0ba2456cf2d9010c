"""Reference implementations of the dataset queries in DuckDB SQL."""

from loanloom.queries.shared_sql import (
    CLIENT_LABELS_CTE,
    build_auc_query,
    build_features_cte,
    build_positions_cte,
)

_FEATURES_CTE = build_features_cte("loan_history")

_FACT_CELLS_CTE = f"""{build_positions_cte("application_facts")},
fact_cells AS (
    SELECT id, column_name, if(isnan(cell), NULL, cell) AS cell, if(isfinite(cell), cell, NULL) AS finite
    FROM (SELECT id, COLUMNS(* EXCLUDE (id))::DOUBLE FROM application_facts)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
profile AS (
    SELECT column_name, position, lower(column_type) AS present_type,
           count(id) - count(cell) AS missing_cells, count(cell) - count(finite) AS infinite_cells,
           min(finite) AS min_value, max(finite) AS max_value,
           coalesce(bool_or(finite <> floor(finite)), false) AS has_fraction,
           count(*) FILTER (finite IS DISTINCT FROM try_cast(finite AS FLOAT)::DOUBLE) AS inexact_cells,
           coalesce(bool_or(cell NOT BETWEEN -32768 AND 32767), false) AS overflows
    FROM positions LEFT JOIN fact_cells USING (column_name) WHERE column_name <> 'id' GROUP BY ALL
)"""

COLUMN_PROFILE = f"""
WITH {_FACT_CELLS_CTE}
SELECT column_name, missing_cells, infinite_cells, min_value, max_value, has_fraction
FROM profile WHERE column_name <> 'flag'
"""

_TYPE_PLAN_CTE = """
type_plan AS (
    SELECT column_name,
           CASE WHEN min_value IS NULL OR infinite_cells > 0 THEN 'none'
                WHEN has_fraction THEN 'float32'
                WHEN min_value >= 0 AND max_value <= 255 THEN 'uint8'
                WHEN min_value >= 0 AND max_value <= 65535 THEN 'uint16'
                WHEN min_value >= 0 AND max_value <= 4294967295 THEN 'uint32'
                WHEN min_value >= -128 AND max_value <= 127 THEN 'int8'
                WHEN min_value >= -32767 AND max_value <= 32767 THEN 'int16'
                WHEN min_value >= -2147483647 AND max_value <= 2147483647 THEN 'int32'
                ELSE 'none' END AS type_class,
           CASE WHEN type_class = 'none' THEN present_type
                WHEN type_class = 'float32' THEN 'float'
                WHEN min_value >= -128 AND max_value <= 127 THEN 'tinyint'
                WHEN min_value >= -32768 AND max_value <= 32767 THEN 'smallint'
                WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 'int'
                ELSE 'bigint' END AS stored_type,
           if(stored_type = 'float', inexact_cells, 0) AS altered_cells
    FROM profile WHERE column_name <> 'flag'
)"""

TYPE_PLAN = f"WITH {_FACT_CELLS_CTE}, {_TYPE_PLAN_CTE} FROM type_plan"

NARROWED_CELLS = f"""
WITH {_FACT_CELLS_CTE}, {_TYPE_PLAN_CTE}
SELECT id, column_name, stored_type, if(stored_type = 'float', cell::FLOAT::DOUBLE, cell) AS cell
FROM fact_cells JOIN type_plan USING (column_name)
"""

OVERFLOW_AUDIT = f"""
WITH {_FACT_CELLS_CTE}
SELECT count(*)::INT AS columns_checked, (count(*) FILTER (overflows))::INT AS overflow_columns,
       coalesce(string_agg(column_name, ',' ORDER BY position) FILTER (overflows), '') AS overflow_names
FROM profile
"""

FEATURE_TABLE_PROFILE = f"""
WITH {_FEATURES_CTE},
with_zeros AS (
    SELECT feature, feature_value FROM features
    UNION ALL SELECT feature, 0 FROM features GROUP BY feature HAVING count(*) < (SELECT count(*) FROM clients)
    UNION ALL SELECT unnest(['total_weight', 'enc_paym_std', 'enc_paym_means', 'enc_paym_median']), NULL
)
SELECT feature, count(*) FILTER (feature_value <> 0) AS nonzero_clients,
       min(feature_value) AS min_value, max(feature_value) AS max_value,
       count(*) FILTER (feature_value <> floor(feature_value)) > 0 AS has_fraction,
       count(*) FILTER (feature_value NOT BETWEEN -32768 AND 32767) > 0 AS overflows
FROM with_zeros GROUP BY feature
"""

CODE_DRIFT = """
WITH shared AS (
    SELECT column_name AS attribute FROM (DESCRIBE loan_history) JOIN (DESCRIBE applicant_history) USING (column_name)
    WHERE column_name NOT IN ('id', 'rn', 'pre_loans_total_overdue')
),
loans AS (
    SELECT * EXCLUDE (channel)
    FROM (SELECT false AS is_new, * FROM loan_history UNION ALL BY NAME SELECT true AS is_new, * FROM applicant_history)
    WHERE id IS NOT NULL
),
codes AS (
    SELECT attribute, code, count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
           old_rows / nullif(sum(old_rows) OVER (PARTITION BY attribute), 0) AS p,
           new_rows / nullif(sum(new_rows) OVER (PARTITION BY attribute), 0) AS q
    FROM loans UNPIVOT INCLUDE NULLS (code FOR attribute IN (COLUMNS(* EXCLUDE (is_new)))) GROUP BY attribute, code
)
SELECT attribute,
       sum((greatest(q, 1e-4) - greatest(p, 1e-4)) * ln(greatest(q, 1e-4) / greatest(p, 1e-4)))
           FILTER (p + q IS NOT NULL) AS stability_index,
       count(code) FILTER (old_rows = 0) AS unseen_codes,
       coalesce(sum(new_rows) FILTER (old_rows = 0 AND code IS NOT NULL), 0)::BIGINT AS unseen_rows
FROM shared LEFT JOIN codes USING (attribute) GROUP BY attribute
"""

DEFAULT_RATE_BY_CODE = f"""
WITH {_FEATURES_CTE}, {CLIENT_LABELS_CTE}
SELECT attribute, code, count(*) AS clients, sum(flag)::BIGINT AS defaults, avg(flag) AS default_rate,
       avg(flag) / (SELECT nullif(avg(flag), 0) FROM clients JOIN client_labels USING (id)) AS lift
FROM shares JOIN client_labels USING (id) GROUP BY attribute, code
"""

FEATURE_AUCS = f"""
WITH {_FEATURES_CTE}, {CLIENT_LABELS_CTE},
wanted AS (
    SELECT id, flag,
           unnest((SELECT list(DISTINCT struct_pack(attribute, code)) FROM shares JOIN client_labels USING (id)),
                  recursive := true)
    FROM clients JOIN client_labels USING (id)
),
dense AS (
    SELECT attribute, code, flag, coalesce(share, 0) AS share, coalesce(loan_rows, 0) AS loan_rows
    FROM wanted LEFT JOIN shares USING (id, attribute, code)
)
SELECT attribute, code, by_share.auc AS share_auc, by_count.auc AS count_auc
FROM ({build_auc_query("dense", "attribute, code", "share")}) by_share
JOIN ({build_auc_query("dense", "attribute, code", "loan_rows")}) by_count USING (attribute, code)
"""

CORRELATED_SHARES = f"""
WITH {_FEATURES_CTE},
wanted AS (
    SELECT id, unnest((SELECT list(DISTINCT feature) FROM features WHERE suffix(feature, '_x'))) AS feature FROM clients
),
dense AS (SELECT id, feature, coalesce(feature_value, 0) AS share FROM wanted LEFT JOIN features USING (id, feature)),
centred AS (
    SELECT feature, list(deviation ORDER BY id) AS deviations
    FROM (SELECT *, share - avg(share) OVER (PARTITION BY feature) AS deviation FROM dense)
    GROUP BY feature HAVING min(share) < max(share)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, list_cosine_similarity(a.deviations, b.deviations) AS correlation
FROM centred a JOIN centred b ON a.feature < b.feature WHERE abs(correlation) >= 0.7
"""

TRAINING_MATRIX = r"""
WITH labelled AS (SELECT *, count(*) OVER (PARTITION BY flag) AS class_rows FROM application_facts WHERE flag IN (0, 1))
SELECT id,
       if(isfinite(COLUMNS(* EXCLUDE (id, flag, class_rows))),
          COLUMNS(* EXCLUDE (id, flag, class_rows)), 0)::DOUBLE AS "\0",
       flag, max(class_rows) OVER () / class_rows AS class_weight
FROM labelled
"""
