"""DuckDB reference queries for the expected results of the repair jobs."""

from counterpart.queries import rules_sql as sql
from counterpart.queries.accounts_sql import FULL_JOIN, N_DIFFERING, RESOLVED_MOVES

LATEST_FIXES = """(
    FROM account_fixes WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY issued_at DESC, fix_id DESC) = 1
)"""

SYNC_PATCH = f"""
SELECT CASE WHEN r.account_id IS NULL THEN 'insert' WHEN l.account_id IS NULL THEN 'delete'
        WHEN {N_DIFFERING} > 0 THEN 'update' END AS op,
    account_id, l.* EXCLUDE (account_id)
FROM {FULL_JOIN} WHERE op IS NOT NULL
"""

FIXED_ACCOUNTS = f"""
SELECT * FROM accounts_right ANTI JOIN {LATEST_FIXES} USING (account_id)
UNION ALL
SELECT * EXCLUDE (fix_id, op, issued_at) FROM {LATEST_FIXES} WHERE op = 'upsert'
"""


def _findings_sql(right_table: str) -> str:
    return f"""
    SELECT account_id, column_name
    FROM ({sql.select_differing_cells("account_id", sql.ACCOUNT_COLUMNS, f"accounts_left l JOIN {right_table} r USING (account_id)")})
    UNION ALL
    SELECT account_id, '*' FROM accounts_left l FULL JOIN {right_table} r USING (account_id)
    WHERE l.account_id IS NULL OR r.account_id IS NULL"""


FINDING_STATES = f"""
WITH fixed AS ({FIXED_ACCOUNTS}), earlier AS ({_findings_sql("accounts_right")}), later AS ({_findings_sql("fixed")})
SELECT account_id, column_name,
    CASE WHEN later.account_id IS NULL THEN 'RESOLVED' WHEN earlier.account_id IS NULL THEN 'NEW'
        ELSE 'PERSISTING' END AS state,
    account_id IN (SELECT account_id FROM {LATEST_FIXES}) AS was_fixed
FROM earlier FULL JOIN later USING (account_id, column_name)
"""

# Build a full snapshot for each day and compare it from scratch.
FINDING_HISTORY = f"""
WITH days AS (
    SELECT day, row_number() OVER in_time AS step, lead(day) OVER in_time AS next_day
    FROM (SELECT NULL::DATE AS day UNION SELECT issued_at::DATE FROM account_fixes)
    WINDOW in_time AS (ORDER BY day NULLS FIRST)
),
deciding AS (
    FROM days JOIN account_fixes ON issued_at::DATE <= day WHERE op IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY step, account_id ORDER BY issued_at DESC, fix_id DESC) = 1
),
l AS (SELECT step, accounts_left.* FROM days, accounts_left),
r AS (
    FROM (SELECT step, accounts_right.* FROM days, accounts_right) ANTI JOIN deciding USING (step, account_id)
    UNION ALL SELECT * EXCLUDE (day, next_day, fix_id, op, issued_at) FROM deciding WHERE op = 'upsert'
),
findings AS (
    SELECT step, account_id,
        unnest(string_split(if(l.account_id = r.account_id, {sql.pattern(sql.ACCOUNT_COLUMNS)}, '*'), ','))
            AS column_name
    FROM l FULL JOIN r USING (step, account_id)
),
spells AS (
    SELECT account_id, column_name, min(step) AS first, max(step) AS last
    FROM (
        SELECT *, step - row_number() OVER (PARTITION BY account_id, column_name ORDER BY step) AS run
        FROM findings WHERE column_name <> ''
    )
    GROUP BY account_id, column_name, run
)
SELECT account_id, column_name,
    row_number() OVER (PARTITION BY account_id, column_name ORDER BY first)::INT AS spell_no,
    a.day AS opened_day, b.next_day AS closed_day
FROM spells JOIN days a ON a.step = first JOIN days b ON b.step = last
"""

SIGN_OFF_STATUSES = f"""
WITH fixed AS ({FIXED_ACCOUNTS}),
l AS (
    SELECT *, if(account_id IN (SELECT account_id FROM fixed), account_id, final_id) AS partner
    FROM accounts_left LEFT JOIN ({RESOLVED_MOVES}) ON old_id = account_id
),
reviews AS (
    FROM account_reviews WHERE verdict IN ('defect', 'harmless')
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY reviewed_at DESC, review_id DESC) = 1
)
SELECT l.account_id AS left_id, r.account_id AS right_id,
    CASE WHEN l.account_id IS NULL THEN 'EXTRA' WHEN r.account_id IS NULL THEN 'MISSING'
        WHEN count(*) OVER (PARTITION BY r.account_id) > 1 THEN 'MERGED' WHEN {N_DIFFERING} = 0 THEN 'SAME'
        WHEN verdict = 'harmless' AND coalesce(reviewed_at >= issued_at, true) THEN 'ACCEPTED'
        ELSE 'CHANGED' END AS status,
    if(partner = r.account_id, {N_DIFFERING}, NULL) AS n_differing
FROM l FULL JOIN fixed r ON partner = r.account_id
LEFT JOIN reviews ON reviews.account_id = l.account_id
LEFT JOIN {LATEST_FIXES} fix ON fix.account_id = r.account_id
"""
