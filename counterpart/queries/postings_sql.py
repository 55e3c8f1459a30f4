"""DuckDB reference queries for the expected results of the ledger jobs."""

from itertools import combinations

from counterpart.queries import rules_sql as sql
from counterpart.queries.rules_sql import POSTING_COLUMNS

KEY = "account_id, entry_no"
HAS_KEY = "account_id IS NOT NULL AND entry_no IS NOT NULL"
CONTENT_COLUMNS = {"account_id": "exact", "entry_no": "exact", **POSTING_COLUMNS}
CENTS = sql.to_cents("amount")

UNIONED_SIDES = "(SELECT true AS is_left, * FROM postings_left UNION ALL SELECT false, * FROM postings_right)"
ROWS_PER_SIDE = "count(*) FILTER (is_left) AS left_rows, count(*) FILTER (NOT is_left) AS right_rows"
CENTS_PER_SIDE = f"""coalesce(sum({CENTS}) FILTER (is_left), 0)::BIGINT AS left_cents,
    coalesce(sum({CENTS}) FILTER (NOT is_left), 0)::BIGINT AS right_cents"""
KEY_COUNTS = (
    f"(SELECT {KEY}, {ROWS_PER_SIDE} FROM {UNIONED_SIDES} WHERE {HAS_KEY} GROUP BY ALL)"
)

_NUMBERED_CTES = f"""l AS ({sql.with_occurrence("postings_left", KEY, [*POSTING_COLUMNS, "loaded_at"])}),
    r AS ({sql.with_occurrence("postings_right", KEY, [*POSTING_COLUMNS, "loaded_at"])})"""
_PAIR_JOIN_CONDITION = f"USING ({KEY}, occurrence)"
_INNER_JOIN = f"l JOIN r {_PAIR_JOIN_CONDITION}"
_IS_CHANGED = f"{sql.count_differing_cells(POSTING_COLUMNS)} > 0"

DIFFERING_CELLS = f"WITH {_NUMBERED_CTES} {sql.select_differing_cells(f'{KEY}, occurrence', POSTING_COLUMNS, _INNER_JOIN)}"

CELLS_AND_UNPAIRED_ROWS = f"""
WITH {_NUMBERED_CTES}
SELECT 'CELL' AS kind, * FROM ({sql.select_differing_cells(f"{KEY}, occurrence", POSTING_COLUMNS, _INNER_JOIN)})
UNION ALL
SELECT 'ONLY_LEFT', {KEY}, occurrence, NULL, NULL, NULL FROM l ANTI JOIN r {_PAIR_JOIN_CONDITION}
UNION ALL
SELECT 'ONLY_RIGHT', {KEY}, occurrence, NULL, NULL, NULL FROM r ANTI JOIN l {_PAIR_JOIN_CONDITION}
"""

SHIFT_COUNTS = f"""
WITH {_NUMBERED_CTES}
SELECT epoch_us(r.posted_at) - epoch_us(l.posted_at) AS shift_micros, count(*) AS n_pairs,
    count(*) FILTER (l.posted_at::DATE <> r.posted_at::DATE) AS n_other_day,
    min(l.posted_at)::DATE AS first_day, max(l.posted_at)::DATE AS last_day
FROM {_INNER_JOIN} WHERE shift_micros <> 0 GROUP BY 1
"""

DAY_SHIFTS = f"""
WITH {_NUMBERED_CTES}
SELECT {KEY}, occurrence, l.posted_at::DATE AS left_day, r.posted_at::DATE AS right_day,
    (right_day - left_day)::INT AS days_apart, epoch_us(r.posted_at) - epoch_us(l.posted_at) AS shift_micros
FROM {_INNER_JOIN} WHERE left_day IS DISTINCT FROM right_day
"""

INDEXED_ROWS = sql.with_row_index("postings_left", [*CONTENT_COLUMNS, "loaded_at"])

MISSING_KEYS = f"""
SELECT 'right' AS missing_from, {KEY} FROM postings_left ANTI JOIN postings_right USING ({KEY})
UNION ALL
SELECT 'left', {KEY} FROM postings_right ANTI JOIN postings_left USING ({KEY})
"""

MISSING_RANGES = sql.union_all(
    f"""SELECT '{other}' AS missing_from, account_id,
            min(entry_no) AS first_entry_no, max(entry_no) AS last_entry_no, count(*) AS n_keys
        FROM (
            SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY entry_no)
                - row_number() OVER (PARTITION BY account_id, {other}_rows = 0 ORDER BY entry_no) AS island
            FROM {KEY_COUNTS} WHERE {side}_rows > 0
        )
        WHERE {other}_rows = 0 GROUP BY account_id, island"""
    for side, other in (("left", "right"), ("right", "left"))
)

DUPLICATE_KEYS = f"""
SELECT {KEY}, {ROWS_PER_SIDE},
    count(DISTINCT ({", ".join(POSTING_COLUMNS)})) FILTER (is_left) AS left_versions,
    count(DISTINCT ({", ".join(POSTING_COLUMNS)})) FILTER (NOT is_left) AS right_versions
FROM {UNIONED_SIDES} WHERE {HAS_KEY} GROUP BY ALL HAVING left_rows > 1 OR right_rows > 1
"""

COUNT_BREAKDOWN = sql.union_all(
    f"""SELECT '{side}' AS side, (SELECT count(*) FROM postings_{side}) AS n_rows,
            (SELECT count(*) FROM postings_{side} WHERE NOT ({HAS_KEY})) AS null_key_rows,
            coalesce(sum({side}_rows) FILTER ({other}_rows = 0), 0)::BIGINT AS missing_key_rows,
            coalesce(sum(greatest({side}_rows - {other}_rows, 0)) FILTER ({other}_rows > 0), 0)::BIGINT AS surplus_rows,
            coalesce(sum(least(left_rows, right_rows)), 0)::BIGINT AS paired_rows
        FROM {KEY_COUNTS}""" for side, other in (("left", "right"), ("right", "left"))
)

ROW_MULTISET_DIFFS = f"""
SELECT * REPLACE (amount + 0.0 AS amount)
FROM (SELECT {", ".join(CONTENT_COLUMNS)}, {ROWS_PER_SIDE} FROM {UNIONED_SIDES} GROUP BY ALL HAVING left_rows <> right_rows)
"""

UNPAIRED_ROWS = f"WITH {_NUMBERED_CTES} " + sql.union_all(
    f"""SELECT '{side}' AS side, CASE
            WHEN NOT ({HAS_KEY}) THEN 'NULL_KEY'
            WHEN EXISTS (FROM postings_{other} o WHERE o.account_id = p.account_id AND o.entry_no = p.entry_no)
                THEN 'SURPLUS_REPEAT'
            WHEN account_id NOT IN (SELECT account_id FROM accounts_{other}) THEN 'ACCOUNT_ABSENT'
            ELSE 'KEY_ABSENT' END AS reason, * EXCLUDE (occurrence)
        FROM (SELECT * FROM {side[0]} ANTI JOIN {other[0]} {_PAIR_JOIN_CONDITION}) p"""
    for side, other in (("left", "right"), ("right", "left"))
)

COLUMN_SUMMARY = f"WITH {_NUMBERED_CTES} " + sql.union_all(
    f"""SELECT '{name}' AS column_name, count(*) AS n_pairs, count(*) FILTER (differs) AS n_mismatches,
            count(*) FILTER (differs AND b IS NULL) AS n_lost, count(*) FILTER (differs AND a IS NULL) AS n_filled,
            count(*) FILTER (differs AND a IS NOT NULL AND b IS NOT NULL) AS n_changed,
            n_mismatches / nullif(n_pairs, 0) AS mismatch_rate
        FROM (SELECT l.{name} AS a, r.{name} AS b, {sql.differs(kind, "a", "b")} AS differs FROM {_INNER_JOIN})"""
    for name, kind in POSTING_COLUMNS.items()
)

PATTERN_COUNTS = f"""
WITH {_NUMBERED_CTES}
SELECT pattern, count(*) AS n_pairs, count(DISTINCT account_id) AS n_accounts, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT account_id, {sql.pattern(POSTING_COLUMNS)} AS pattern FROM {_INNER_JOIN}) WHERE pattern <> '' GROUP BY pattern
"""

TOP_SUBSTITUTIONS = f"""
SELECT column_name,
    row_number() OVER (PARTITION BY column_name ORDER BY n_cells DESC, {sql.order_nulls_first(["left_value", "right_value"])})
        ::INT AS rank,
    left_value, right_value, n_cells, n_cells / sum(n_cells) OVER (PARTITION BY column_name) AS share
FROM (SELECT column_name, left_value, right_value, count(*) AS n_cells FROM ({DIFFERING_CELLS}) GROUP BY ALL)
QUALIFY rank <= 10
"""

FIRST_MISMATCHES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY {KEY}, occurrence)::INT AS rank,
    {KEY}, occurrence, left_value, right_value, count(*) OVER (PARTITION BY column_name) AS n_total
FROM ({DIFFERING_CELLS}) QUALIFY rank <= 20
"""

_LEFT_ROW_STATUSES = f"""(
    WITH {_NUMBERED_CTES}
    SELECT l.posted_at, l.channel, r.occurrence IS NULL AS unpaired, NOT unpaired AND {_IS_CHANGED} AS changed
    FROM l LEFT JOIN r {_PAIR_JOIN_CONDITION}
)"""

MISMATCH_CUBE = f"""
SELECT ['MONTH_CHANNEL', 'MONTH', 'CHANNEL', 'ALL'][grouping(month, channel) + 1] AS level, month, channel,
    count(*) AS n_rows, count(*) FILTER (unpaired) AS n_unpaired, count(*) FILTER (changed) AS n_changed,
    (n_unpaired + n_changed) / n_rows AS fault_rate
FROM (SELECT *, strftime(posted_at, '%Y-%m') AS month FROM {_LEFT_ROW_STATUSES})
GROUP BY CUBE (month, channel) HAVING n_rows > 0
"""

OUTLIER_DAYS = f"""
WITH days AS (
    SELECT posted_at::DATE AS day, count(*) AS n_rows, count(*) FILTER (unpaired OR changed) AS n_faulty,
        n_faulty * 1000000 // n_rows AS rate_ppm
    FROM {_LEFT_ROW_STATUSES} WHERE posted_at IS NOT NULL GROUP BY 1
),
centred AS (SELECT *, (SELECT median(rate_ppm::DOUBLE) FROM days) AS median_ppm FROM days),
spread AS (SELECT *, (SELECT median(abs(rate_ppm - median_ppm)) FROM centred) AS spread_ppm FROM centred)
SELECT *, rate_ppm > median_ppm + 5 * spread_ppm AS unusual FROM spread
"""

CONTROL_TOTALS = f"""
SELECT *, left_rows = right_rows AND left_cents = right_cents AS balanced
FROM (SELECT posted_at::DATE AS day, currency, {ROWS_PER_SIDE}, {CENTS_PER_SIDE} FROM {UNIONED_SIDES} GROUP BY 1, 2)
"""

AMOUNT_DIFFS = f"""
WITH {_NUMBERED_CTES}
SELECT l.currency, abs({sql.to_cents("r.amount")} - {sql.to_cents("l.amount")}) AS gap FROM {_INNER_JOIN} WHERE gap IS NOT NULL
"""

TOLERANCE_SWEEP = f"""
SELECT tolerance_cents, count(gap) AS n_compared, count(*) FILTER (gap > tolerance_cents) AS n_over,
    coalesce(sum(gap) FILTER (gap <= tolerance_cents), 0)::BIGINT AS hidden_cents
FROM unnest([0, 1, 2, 5, 10, 100, 1000, 10000]) tolerances(tolerance_cents) LEFT JOIN ({AMOUNT_DIFFS}) ON true
GROUP BY 1
"""

LARGEST_DIFFS = f"""
WITH {_NUMBERED_CTES},
stakes AS (
    SELECT account_id, abs(coalesce({sql.to_cents("r.amount")}, 0) - coalesce({sql.to_cents("l.amount")}, 0)) AS changed,
        0 AS unpaired
    FROM {_INNER_JOIN} WHERE {sql.differs("double", "l.amount", "r.amount")}
    UNION ALL SELECT account_id, 0, abs(coalesce({CENTS}, 0)) FROM l ANTI JOIN r {_PAIR_JOIN_CONDITION}
    UNION ALL SELECT account_id, 0, abs(coalesce({CENTS}, 0)) FROM r ANTI JOIN l {_PAIR_JOIN_CONDITION}
),
totals AS (
    SELECT account_id, sum(changed)::BIGINT AS changed_cents, sum(unpaired)::BIGINT AS unpaired_cents,
        changed_cents + unpaired_cents AS total_cents
    FROM stakes WHERE account_id IS NOT NULL GROUP BY 1
)
SELECT row_number() OVER (ORDER BY total_cents DESC, account_id)::INT AS rank, *
FROM totals WHERE total_cents > 0 QUALIFY rank <= 100
"""

DISTRIBUTION_DISTANCES = f"""
WITH counts AS (
    SELECT currency, {CENTS} AS cents, {ROWS_PER_SIDE}
    FROM {UNIONED_SIDES} WHERE currency IS NOT NULL AND cents IS NOT NULL GROUP BY 1, 2
),
shares AS (
    SELECT currency, cents, sum(left_rows) OVER whole AS n_left, sum(right_rows) OVER whole AS n_right,
        abs(sum(left_rows) OVER below * n_right - sum(right_rows) OVER below * n_left) AS numerator
    FROM counts WINDOW whole AS (PARTITION BY currency), below AS (PARTITION BY currency ORDER BY cents)
)
SELECT currency, n_left::BIGINT AS left_rows, n_right::BIGINT AS right_rows,
    numerator / (n_left * n_right) AS distance, cents AS at_cents
FROM shares WHERE n_left > 0 AND n_right > 0
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY numerator DESC, cents) = 1
"""

DIVERGING_TOTALS = f"""
WITH steps AS (SELECT {KEY}, {CENTS_PER_SIDE} FROM {UNIONED_SIDES} WHERE {HAS_KEY} GROUP BY 1, 2),
gaps AS (SELECT *, sum(right_cents - left_cents) OVER (PARTITION BY account_id ORDER BY entry_no) AS gap FROM steps)
SELECT account_id, min(entry_no) FILTER (abs(gap) > 1) AS first_entry_no,
    count(*) FILTER (abs(gap) > 1) AS n_entries_off, max(abs(gap))::BIGINT AS peak_gap_cents,
    arg_max(gap, entry_no)::BIGINT AS final_gap_cents
FROM gaps GROUP BY 1 HAVING n_entries_off > 0
"""

_UNIQUE_KEY_CTES = f"""l AS (FROM postings_left WHERE {HAS_KEY} QUALIFY count(*) OVER (PARTITION BY {KEY}) = 1),
    r AS (FROM postings_right WHERE {HAS_KEY} QUALIFY count(*) OVER (PARTITION BY {KEY}) = 1)"""

DRIFT_REGRESSIONS = f"""
WITH {_UNIQUE_KEY_CTES}
SELECT l.currency, count(*) AS n_pairs, round(regr_slope(r.amount, l.amount), 6) + 0.0 AS slope,
    round(regr_intercept(r.amount, l.amount), 2) + 0.0 AS intercept,
    CASE WHEN count(DISTINCT r.amount) > 1 THEN round(regr_r2(r.amount, l.amount), 6) END AS r_squared
FROM l JOIN r USING ({KEY}) WHERE l.currency IS NOT NULL AND abs(l.amount) < 1e12 AND abs(r.amount) < 1e12
GROUP BY 1 HAVING count(DISTINCT l.amount) > 1
"""

LEFTOVER_CANDIDATES = f"""
WITH {_UNIQUE_KEY_CTES},
lost AS (SELECT *, {CENTS} AS cents FROM l ANTI JOIN postings_right USING ({KEY})),
added AS (SELECT *, {CENTS} AS cents FROM r ANTI JOIN postings_left USING ({KEY}))
SELECT account_id, lost.entry_no AS left_entry_no, added.entry_no AS right_entry_no,
    abs(epoch_us(lost.posted_at) - epoch_us(added.posted_at)) AS gap_micros
FROM lost JOIN added USING (account_id, cents) WHERE gap_micros <= 600000000
ORDER BY gap_micros, left_entry_no, right_entry_no
"""


def _build_profile_query(name: str, kind: str) -> str:
    value = f"({name} + 0.0)" if kind == "double" else name
    side_filters = {"left": "FILTER (is_left)", "right": "FILTER (NOT is_left)"}
    aggregates = [
        *(
            f"count(*) {clause} - count({name}) {clause} AS {side}_nulls"
            for side, clause in side_filters.items()
        ),
        *(
            f"count(DISTINCT {name}) {clause} AS {side}_distinct"
            for side, clause in side_filters.items()
        ),
        *(
            f"{sql.format_cell(kind, f'({agg_func}({value}) {clause})')} AS {side}_{agg_func}"
            for agg_func in ("min", "max")
            for side, clause in side_filters.items()
        ),
    ]
    return (
        f"SELECT '{name}' AS column_name, {', '.join(aggregates)} FROM {UNIONED_SIDES}"
    )


COLUMN_PROFILES = sql.union_all(
    _build_profile_query(name, kind) for name, kind in CONTENT_COLUMNS.items()
)

VALUE_FREQUENCIES = sql.union_all(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS value, {ROWS_PER_SIDE},
            left_rows / nullif((SELECT count(*) FROM postings_left), 0) AS left_share,
            right_rows / nullif((SELECT count(*) FROM postings_right), 0) AS right_share,
            CASE WHEN left_rows = 0 THEN 'ONLY_RIGHT' WHEN right_rows = 0 THEN 'ONLY_LEFT' ELSE 'BOTH' END AS presence
        FROM {UNIONED_SIDES} GROUP BY {name}"""
    for name in ("currency", "channel", "tax_code", "cleared")
)

_CANDIDATE_SCORES = sql.union_all(
    f"""SELECT '{",".join(key_columns)}' AS key_columns, count(*) FILTER (left_rows = 1) AS left_unique,
            count(*) FILTER (right_rows = 1) AS right_unique,
            count(*) FILTER (left_rows = 1 AND right_rows = 1) AS n_pairable
        FROM (
            SELECT {ROWS_PER_SIDE} FROM {UNIONED_SIDES}
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in key_columns)} GROUP BY {", ".join(key_columns)}
        )"""
    for n_columns in (1, 2)
    for key_columns in combinations(
        ["account_id", "entry_no", "posted_at", "amount", "memo"], n_columns
    )
)
CANDIDATE_KEYS = f"""
SELECT *, row_number() OVER (ORDER BY n_pairable DESC, key_columns)::INT AS rank FROM ({_CANDIDATE_SCORES})
"""

IDENTICAL_ACCOUNTS = f"""
SELECT account_id, sum(left_rows)::BIGINT AS left_rows, sum(right_rows)::BIGINT AS right_rows,
    bool_and(left_rows = right_rows) AS identical
FROM (SELECT {", ".join(CONTENT_COLUMNS)}, {ROWS_PER_SIDE} FROM {UNIONED_SIDES} GROUP BY ALL) GROUP BY 1
"""

ORPHAN_REFERENCES = """
WITH l AS (SELECT account_id, count(*) AS n FROM (FROM postings_left UNION ALL FROM manual_postings_left) GROUP BY 1),
     r AS (SELECT account_id, count(*) AS n FROM (FROM postings_right UNION ALL FROM manual_postings_right) GROUP BY 1),
facts AS (
    SELECT account_id, coalesce(l.n, 0) AS left_rows, coalesce(r.n, 0) AS right_rows,
        account_id IN (SELECT account_id FROM accounts_left) AS in_left_accounts,
        account_id IN (SELECT account_id FROM accounts_right) AS in_right_accounts
    FROM l FULL JOIN r USING (account_id) WHERE account_id IS NOT NULL
)
SELECT account_id, if(on_right, if(on_left, 'INHERITED', 'INTRODUCED'), 'CLEARED') AS origin,
    * EXCLUDE (account_id, on_left, on_right)
FROM (
    SELECT *, left_rows > 0 AND NOT in_left_accounts AS on_left, right_rows > 0 AND NOT in_right_accounts AS on_right
    FROM facts
) WHERE on_left OR on_right
"""
