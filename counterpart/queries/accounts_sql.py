"""DuckDB reference queries that define the expected output of the account jobs."""

from counterpart.queries import rules_sql as sql
from counterpart.queries.rules_sql import ACCOUNT_COLUMNS

INNER_JOIN = "accounts_left l JOIN accounts_right r USING (account_id)"
FULL_JOIN = "accounts_left l FULL JOIN accounts_right r USING (account_id)"
N_DIFFERING = sql.count_differing_cells(ACCOUNT_COLUMNS)

DIFFERING_CELLS = sql.select_differing_cells("account_id", ACCOUNT_COLUMNS, INNER_JOIN)

_CUSTOM_RULE_PREDICATES = {
    **{
        name: sql.differs(kind, f"l.{name}", f"r.{name}")
        for name, kind in ACCOUNT_COLUMNS.items()
    },
    "balance": sql.differs(
        "double", "l.balance", "r.balance", decimals=0, tolerated_units=5
    ),
    "rate": sql.differs("double", "l.rate", "r.rate", decimals=3, tolerated_units=0),
    "holder": f"coalesce(l.holder <> r.holder, {sql.differs('text', 'l.holder', 'r.holder')})",
    "updated_at": "l.updated_at IS DISTINCT FROM r.updated_at",
    "note": "false",
    "branch_no": "false",
}
CUSTOM_RULE_MISMATCHES = sql.union_all(
    f"SELECT account_id, '{name}' AS column_name FROM {INNER_JOIN} WHERE {predicate}"
    for name, predicate in _CUSTOM_RULE_PREDICATES.items()
)

ROW_STATUSES = f"""
SELECT account_id,
    CASE WHEN r.account_id IS NULL THEN 'ONLY_LEFT' WHEN l.account_id IS NULL THEN 'ONLY_RIGHT'
        WHEN {N_DIFFERING} > 0 THEN 'CHANGED' ELSE 'SAME' END AS status,
    CASE WHEN l.account_id = r.account_id THEN {N_DIFFERING} END AS n_differing,
    CASE WHEN l.account_id = r.account_id THEN {sql.pattern(ACCOUNT_COLUMNS)} END AS differing_columns
FROM {FULL_JOIN}
"""

DOUBLE_DIFFS = sql.union_all(
    f"""SELECT account_id, '{name}' AS column_name,
            {sql.rounded(f"l.{name}")} AS left_value, {sql.rounded(f"r.{name}")} AS right_value,
            CASE WHEN isfinite(left_value) AND isfinite(right_value) THEN coalesce(
                ({sql.to_scaled_integer(f"r.{name}")} - {sql.to_scaled_integer(f"l.{name}")})::DOUBLE / 100, right_value - left_value
            ) END AS gap
        FROM {INNER_JOIN} WHERE {sql.differs("double", f"l.{name}", f"r.{name}")}"""
    for name in ("balance", "rate")
)

_DIFFERING_NUMBERS = sql.union_all(
    f"""SELECT account_id, '{name}' AS column_name, l.{name} AS left_value, r.{name} AS right_value
        FROM {INNER_JOIN} WHERE {sql.differs("double", f"l.{name}", f"r.{name}")}"""
    for name in ("balance", "rate")
)
NUMERIC_MISMATCHES = f"""
SELECT * EXCLUDE (a, b), CASE
    WHEN left_value IS NULL OR right_value IS NULL THEN 'ONE_NULL'
    WHEN a IS NULL OR b IS NULL THEN 'OUT_OF_RANGE'
    WHEN b = 0 THEN 'ZEROED'
    WHEN a + b = 0 THEN 'SIGN_FLIPPED'
    WHEN b BETWEEN a - 5 AND a + 5 THEN 'SMALL'
    WHEN a <> 0 AND list_min([least(abs(b / f - a), abs(a / f - b)) FOR f IN [10, 100, 1000]]) <= 0.5 THEN 'POINT_MOVED'
    ELSE 'OTHER' END AS kind
FROM (SELECT *, {sql.to_cents("left_value")} AS a, {sql.to_cents("right_value")} AS b FROM ({_DIFFERING_NUMBERS}))
"""

_TEXT_COLUMNS = {name: kind for name, kind in ACCOUNT_COLUMNS.items() if kind == "text"}
TEXT_MISMATCHES = f"""
SELECT *, CASE
    WHEN left_value IS NULL OR right_value IS NULL THEN 'ONE_NULL'
    WHEN {sql.fold_case("trim(left_value, ' ')")} = {sql.fold_case("trim(right_value, ' ')")} THEN 'SPACING'
    WHEN {sql.fold_case("nfc_normalize(left_value)")} = {sql.fold_case("nfc_normalize(right_value)")} THEN 'UNICODE_FORM'
    WHEN starts_with({sql.fold_case("left_value")}, {sql.fold_case("right_value")}) THEN 'TRUNCATED'
    ELSE 'OTHER' END AS kind
FROM ({sql.select_differing_cells("account_id", _TEXT_COLUMNS, INNER_JOIN)})
"""

EXACT_MISMATCHES = sql.select_differing_cells(
    "account_id",
    dict.fromkeys(["branch_no", "owner_ref", "active", "credit_limit"], "exact"),
    INNER_JOIN,
)

_TOLERANCE_REASONS = {
    "double": "'ROUNDING'",
    "day": "'TIME_OF_DAY'",
    "text": "if(l.{0} || r.{0} IS NULL, 'NULL_TEXT', 'CASE')",
}
_TOLERATED_CELLS = sql.union_all(
    f"""SELECT account_id, '{name}' AS column_name, {_TOLERANCE_REASONS[kind].format(name)} AS reason FROM {INNER_JOIN}
        WHERE l.{name} IS DISTINCT FROM r.{name} AND NOT {sql.differs(kind, f"l.{name}", f"r.{name}")}"""
    for name, kind in ACCOUNT_COLUMNS.items()
    if kind in _TOLERANCE_REASONS
)
TOLERATED_COUNTS = f"""
SELECT column_name, reason, count(*) AS n_cells, min(account_id) AS first_account_id
FROM (
    {_TOLERATED_CELLS}
    UNION ALL
    SELECT account_id, 'credit_limit', 'SKIPPED_TYPE' FROM {INNER_JOIN} WHERE l.credit_limit IS DISTINCT FROM r.credit_limit
)
GROUP BY ALL
"""

POSITIONAL_CELLS = f"""
WITH l AS ({sql.with_row_index("accounts_left", ["account_id"])}),
     r AS ({sql.with_row_index("accounts_right", ["account_id"])})
SELECT *
FROM ({sql.select_differing_cells("row_index, l.account_id", {"account_id": "exact", **ACCOUNT_COLUMNS}, "l JOIN r USING (row_index)")})
WHERE (SELECT count(*) FROM l) = (SELECT count(*) FROM r)
"""

SHIFT_RUNS = f"""
WITH l AS ({sql.with_row_index("accounts_left", ["account_id"])}),
     r AS ({sql.with_row_index("accounts_right", ["account_id"])}),
shifts AS (SELECT account_id, r.row_index - l.row_index AS shift FROM l JOIN r USING (account_id)),
starts AS (SELECT *, shift IS DISTINCT FROM lag(shift) OVER (ORDER BY account_id) AS starts_run FROM shifts),
runs AS (SELECT *, sum(starts_run::INT) OVER (ORDER BY account_id) AS run FROM starts)
SELECT min(account_id) AS first_id, max(account_id) AS last_id, shift, count(*) AS n_rows
FROM runs WHERE shift <> 0 GROUP BY run, shift
"""

_ALL_COLUMNS = ["account_id", *ACCOUNT_COLUMNS, "credit_limit"]
_ANY_COLUMN_DIFFERS = " OR ".join(
    f"l.{name} IS DISTINCT FROM r.{name}" for name in _ALL_COLUMNS
)
DIFFERING_RANGES = f"""
SELECT width, account_id - (account_id % width + width) % width AS range_start,
    count(l.account_id) AS left_rows, count(r.account_id) AS right_rows
FROM {FULL_JOIN}, unnest([16777216, 1048576, 65536, 4096, 256]::BIGINT[]) widths(width)
GROUP BY 1, 2 HAVING bool_or({_ANY_COLUMN_DIFFERS})
"""

RESOLVED_MOVES = """
WITH RECURSIVE valid AS (
    SELECT old_id, new_id FROM account_moves
    QUALIFY row_number() OVER (PARTITION BY old_id ORDER BY moved_at DESC, move_id DESC) = 1
),
steps AS (SELECT * FROM valid WHERE new_id <> old_id),
reaches(id, final_id, hops) AS (
    SELECT id, id, 0 FROM (SELECT old_id AS id FROM valid UNION SELECT new_id FROM steps)
    WHERE id NOT IN (SELECT old_id FROM steps)
    UNION ALL
    SELECT old_id, final_id, hops + 1 FROM steps JOIN reaches ON new_id = id
)
SELECT old_id, final_id, hops, final_id IS NULL AS circular FROM valid LEFT JOIN reaches ON old_id = id
"""

STATUSES_ACROSS_MOVES = f"""
SELECT l.account_id, coalesce(final_id, l.account_id) AS target_id,
    CASE WHEN r.account_id IS NULL THEN 'MISSING' WHEN {N_DIFFERING} > 0 THEN 'CHANGED' ELSE 'SAME' END AS status,
    CASE WHEN r.account_id IS NOT NULL THEN {N_DIFFERING} END AS n_differing
FROM accounts_left l
LEFT JOIN ({RESOLVED_MOVES}) ON old_id = l.account_id
LEFT JOIN accounts_right r ON r.account_id = coalesce(final_id, l.account_id)
"""

_TOKENS = f"""list_distinct(regexp_extract_all({sql.fold_case("concat_ws(' ', holder, address)")}, '[^ ,]+'))"""
SIMILAR_UNMATCHED = f"""
WITH l AS (SELECT account_id, {_TOKENS} AS words FROM accounts_left ANTI JOIN accounts_right USING (account_id)),
     r AS (SELECT account_id, {_TOKENS} AS words FROM accounts_right ANTI JOIN accounts_left USING (account_id))
SELECT left_id, right_id, count(*) / (left_size + right_size - count(*)) AS similarity
FROM (SELECT account_id AS left_id, len(words) AS left_size, unnest(words) AS word FROM l)
JOIN (SELECT account_id AS right_id, len(words) AS right_size, unnest(words) AS word FROM r) USING (word)
GROUP BY left_id, right_id, left_size, right_size
HAVING 5 * count(*) >= 3 * (left_size + right_size - count(*))
"""
