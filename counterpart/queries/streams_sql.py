"""DuckDB reference queries for the monitors' output tables after all input has been processed."""

from counterpart.queries.accounts_sql import DIFFERING_CELLS, N_DIFFERING
from counterpart.queries.exports_sql import PARSING_CTES
from counterpart.queries.postings_sql import (
    UNIONED_SIDES,
    CENTS_PER_SIDE,
    HAS_KEY,
    KEY,
    KEY_COUNTS,
    ROWS_PER_SIDE,
)
from counterpart.queries.repairs_sql import LATEST_FIXES

ARRIVED_CELLS = f"""
{DIFFERING_CELLS}
UNION ALL
SELECT account_id, '*', NULL, NULL FROM accounts_right ANTI JOIN accounts_left USING (account_id)
"""

INTAKE_COUNTS = f"""
WITH {PARSING_CTES}
SELECT dataset, side, count(DISTINCT file_name) AS n_files,
    (SELECT count(*) FROM records r WHERE r.dataset = f.dataset AND r.side = f.side) AS n_records,
    (SELECT count(*) FROM malformed m WHERE m.dataset = f.dataset AND m.side = f.side) AS n_malformed
FROM listed f GROUP BY dataset, side
"""

OPEN_BREAKS = f"SELECT * FROM {KEY_COUNTS} WHERE left_rows <> right_rows"

HOURLY_TOTALS = f"""
SELECT date_trunc('hour', posted_at) AS hour_start, {ROWS_PER_SIDE}, {CENTS_PER_SIDE}
FROM {UNIONED_SIDES} WHERE posted_at IS NOT NULL GROUP BY 1
"""

LAG_ALERTS = f"""
WITH arrivals AS (
    SELECT {KEY}, min(loaded_at) FILTER (is_left) AS left_loaded_at,
        min(loaded_at) FILTER (NOT is_left) AS right_loaded_at,
        epoch_us(right_loaded_at) - epoch_us(left_loaded_at) AS micros
    FROM {UNIONED_SIDES} WHERE {HAS_KEY} GROUP BY 1, 2
)
SELECT {KEY}, if(micros IS NULL, 'NEVER', 'LATE') AS status, left_loaded_at, right_loaded_at,
    micros // 1000000 AS lag_seconds
FROM arrivals WHERE left_loaded_at IS NOT NULL AND (micros IS NULL OR micros > 3600000000)
"""

FIX_STATUSES = f"""
SELECT account_id, fix_id,
    CASE WHEN op = 'delete' THEN if(l.account_id IS NULL, 'GONE', 'ONLY_LEFT')
        WHEN l.account_id IS NULL THEN 'ONLY_RIGHT' WHEN {N_DIFFERING} > 0 THEN 'CHANGED' ELSE 'SAME' END AS status,
    CASE WHEN status IN ('CHANGED', 'SAME') THEN {N_DIFFERING} END AS n_differing
FROM {LATEST_FIXES} r LEFT JOIN accounts_left l USING (account_id)
"""
