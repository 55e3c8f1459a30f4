"""DuckDB reference queries for the expected results of the three-way account diff and merge jobs."""

from counterpart.queries import rules_sql as sql
from counterpart.queries.rules_sql import ACCOUNT_COLUMNS

_THREE_WAY_JOIN = "accounts_base b FULL JOIN accounts_left l USING (account_id) FULL JOIN accounts_right r USING (account_id)"
_IN_ALL = "(b.account_id IS NOT NULL AND l.account_id IS NOT NULL AND r.account_id IS NOT NULL)"
_PAIRS = ["bl", "br", "lr"]
_ALL_COLUMNS = [*list(ACCOUNT_COLUMNS)[:-1], "credit_limit", "note"]


def _changes(
    name: str, diff_predicates: list[str], values: list[str], condition: str
) -> str:
    left_changed, right_changed, sides_differ = diff_predicates
    return f"""SELECT account_id, '{name}' AS column_name,
        CASE WHEN {left_changed} AND {right_changed} THEN if({sides_differ}, 'CONFLICT', 'BOTH_ALIKE')
            WHEN {left_changed} THEN 'LEFT' WHEN {right_changed} THEN 'RIGHT' WHEN {sides_differ} THEN 'NEITHER' END AS changed_by,
        {values[0]} AS base_value, {values[1]} AS left_value, {values[2]} AS right_value
    FROM {_THREE_WAY_JOIN} WHERE {condition} AND changed_by IS NOT NULL"""


def _rows_differ(alias_a: str, alias_b: str) -> str:
    any_cell_differs = " OR ".join(
        sql.differs(kind, f"{alias_a}.{name}", f"{alias_b}.{name}")
        for name, kind in ACCOUNT_COLUMNS.items()
    )
    return f"({alias_a}.account_id IS DISTINCT FROM {alias_b}.account_id OR {any_cell_differs})"


def _cell_changes(name: str, kind: str) -> str:
    diff_predicates = [
        sql.differs(kind, f"{alias_a}.{name}", f"{alias_b}.{name}")
        for alias_a, alias_b in _PAIRS
    ]
    return _changes(
        name,
        diff_predicates,
        [sql.format_cell(kind, f"{side}.{name}") for side in "blr"],
        _IN_ALL,
    )


_PRESENCE = [f"if({side}.account_id IS NULL, NULL, 'present')" for side in "blr"]
CHANGED_CELLS = sql.union_all(
    [
        *(_cell_changes(name, kind) for name, kind in ACCOUNT_COLUMNS.items()),
        _changes(
            "*",
            [_rows_differ(*aliases) for aliases in _PAIRS],
            _PRESENCE,
            f"NOT {_IN_ALL}",
        ),
    ]
)


def _columns_differ(aliases: str, columns: list[str]) -> str:
    return (
        "("
        + " OR ".join(
            f"{aliases[0]}.{name} IS DISTINCT FROM {aliases[1]}.{name}"
            for name in columns
        )
        + ")"
    )


def _conflict_flag(columns: list[str]) -> str:
    return (
        "("
        + " AND ".join(_columns_differ(aliases, columns) for aliases in _PAIRS)
        + ")::INT"
    )


_WHOLE_ROW = ["account_id", *_ALL_COLUMNS]
_MERGED_COLUMNS = ", ".join(
    f"if(if({_IN_ALL}, {_columns_differ('bl', [name])}, {_columns_differ('bl', _WHOLE_ROW)}), l.{name}, r.{name}) AS {name}"
    for name in _WHOLE_ROW
)
MERGED_ACCOUNTS = f"""
FROM (
    SELECT {_MERGED_COLUMNS},
        if({_IN_ALL}, {" + ".join(_conflict_flag([name]) for name in _ALL_COLUMNS)}, {_conflict_flag(_WHOLE_ROW)}) AS n_conflicts
    FROM {_THREE_WAY_JOIN}
) WHERE account_id IS NOT NULL
"""
