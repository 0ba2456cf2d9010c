"""DuckDB reference SQL for the individual feature pipeline steps."""

from loanloom.queries.features_sql import (
    CLIENT_HISTORY_DEPTH,
    CLIENT_OVERDUE_PROFILE,
    CLIENT_WEIGHTED_MEANS,
)
from loanloom.queries.shared_sql import ORDINAL_ATTRIBUTES, INVERTED_FLAG_EXPRS

MODEL_TABLE = "FROM application_facts"

SHARD_ROWS = "SELECT * EXCLUDE (shard) FROM loan_history"

LABEL_ROWS = "FROM default_labels"

PROJECTED_HISTORY = "SELECT * EXCLUDE (shard, pre_loans_total_overdue) RENAME (rn AS loan_number) FROM loan_history"

PAYMENT_COLUMNS = "SELECT id, rn, COLUMNS('enc_paym') FROM loan_history"

INVERTED_FLAGS = f"SELECT id, rn, {INVERTED_FLAG_EXPRS} FROM loan_history"

FILLED_MODEL_TABLE = r"""
SELECT id, CASE WHEN NOT isnan(COLUMNS(* EXCLUDE (id, flag))) THEN COLUMNS(* EXCLUDE (id, flag)) ELSE 0 END AS "\0",
       flag
FROM application_facts
"""

DISTINCT_VALUES = f"""
WITH loans AS (SELECT * REPLACE ({INVERTED_FLAG_EXPRS}) FROM applicant_history WHERE id IS NOT NULL),
texts AS (SELECT COLUMNS(* EXCLUDE (id, rn, pre_loans_total_overdue))::VARCHAR FROM loans)
SELECT attribute, code, count(*) AS loan_rows
FROM texts UNPIVOT INCLUDE NULLS (code FOR attribute IN (COLUMNS(*))) GROUP BY ALL
"""

_SCALED_ATTRIBUTE_EXPRS = ", ".join(
    f"{name} * rn / nullif(sum(rn) OVER (PARTITION BY id), 0) AS {name}"
    for name in ORDINAL_ATTRIBUTES
)
SCALED_BY_WEIGHT = (
    f"SELECT id, rn, {_SCALED_ATTRIBUTE_EXPRS} FROM loan_history WHERE id IS NOT NULL"
)

JOINED_FEATURE_BLOCKS = f"""
FROM (SELECT * RENAME (total_weight AS total_weight_x) FROM ({CLIENT_HISTORY_DEPTH}))
JOIN ({CLIENT_WEIGHTED_MEANS}) USING (id)
JOIN (SELECT * RENAME (total_weight AS total_weight_y) FROM ({CLIENT_OVERDUE_PROFILE})) USING (id)
"""

LABELLED_HISTORY_DEPTH = (
    f"FROM default_labels JOIN ({CLIENT_HISTORY_DEPTH}) USING (id) WHERE flag IN (0, 1)"
)
