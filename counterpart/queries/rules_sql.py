"""The comparison rules as DuckDB SQL fragments, used to build the other ``*_sql`` modules.

These are deliberately simple, using ``printf`` for rounding and one window per row numbering, so that they stay
independent of the Spark implementation they validate. A column's comparison kind is double, day, text or exact.
"""

from collections.abc import Iterable, Mapping

ACCOUNT_COLUMNS = {
    "holder": "text",
    "address": "text",
    "segment": "text",
    "branch_no": "exact",
    "owner_ref": "exact",
    "balance": "double",
    "rate": "double",
    "active": "exact",
    "opened_on": "day",
    "updated_at": "day",
    "note": "text",
}
POSTING_COLUMNS = {
    "posted_at": "day",
    "amount": "double",
    "currency": "text",
    "channel": "text",
    "tax_code": "exact",
    "cleared": "exact",
    "memo": "text",
}


def to_scaled_integer(value: str, decimals: int = 2) -> str:
    """Round a double and scale it by ``10**decimals``; null if it is not finite or exceeds 38 digits."""
    return f"TRY_CAST(replace(printf('%.{decimals}f', {value}), '.', '') AS HUGEINT)"


def rounded(value: str) -> str:
    return f"CAST(printf('%.2f', {value}) AS DOUBLE)"


def to_cents(amount: str) -> str:
    return (
        f"CASE WHEN abs({amount}) < 1e12 THEN {to_scaled_integer(amount)}::BIGINT END"
    )


def fold_case(text: str) -> str:
    return f"lower(upper({text}))"


def format_double(value: str) -> str:
    """Format a double in its shortest form, using scientific notation for magnitudes of 1e7 and above."""
    abs_text = f"abs({value})::VARCHAR"
    digits = f"rtrim(replace(split_part({abs_text}, 'e', 1), '.', ''), '0')"
    exponent = f"coalesce(TRY_CAST(split_part({abs_text}, 'e', 2) AS INT), strpos({abs_text}, '.') - 2)"
    return f"""CASE
        WHEN isnan({value}) THEN 'NaN'
        WHEN isinf({value}) THEN if({value} > 0, 'Infinity', '-Infinity')
        WHEN abs({value}) < 1e7 THEN {value}::VARCHAR
        ELSE if({value} < 0, '-', '') || {digits}[1] || '.' || coalesce(nullif({digits}[2:], ''), '0')
            || 'E' || {exponent}
    END"""


def differs(
    kind: str, left: str, right: str, decimals: int = 2, tolerated_units: int = 1
) -> str:
    """Build a null-safe predicate that is true when two cells of the given kind differ."""
    if kind == "double":
        exceeds_tolerance = f"abs({to_scaled_integer(left, decimals)} - {to_scaled_integer(right, decimals)}) > {tolerated_units}"
        return (
            f"({left} IS DISTINCT FROM {right} AND coalesce({exceeds_tolerance}, true))"
        )
    if kind == "day":
        return f"({left}::DATE IS DISTINCT FROM {right}::DATE)"
    if kind == "text":
        return f"(coalesce({fold_case(left)}, 'null') <> coalesce({fold_case(right)}, 'null'))"
    return f"({left} IS DISTINCT FROM {right})"


def format_cell(kind: str, value: str) -> str:
    """Format a cell of the given kind as it appears in reports."""
    if kind == "double":
        return format_double(rounded(value))
    return f"{value}::DATE::VARCHAR" if kind == "day" else f"{value}::VARCHAR"


def try_parse(text: str, sql_type: str) -> str:
    """Parse text as ``sql_type``; null if it does not match that type's format."""
    regex_by_type = {
        "DOUBLE": r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity",
        "BOOLEAN": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
        "TIMESTAMP": "[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
    }
    if sql_type == "VARCHAR":
        return text
    if sql_type == "DATE":
        return f"({try_parse(text, 'TIMESTAMP')})::DATE"
    regex = regex_by_type.get(sql_type, "[+-]?[0-9]+")
    return f"CASE WHEN regexp_full_match({text}, '{regex}') THEN TRY_CAST({text} AS {sql_type}) END"


def order_nulls_first(names: Iterable[str]) -> str:
    return ", ".join(f"{name} NULLS FIRST" for name in names)


def union_all(queries: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(queries)


def count_differing_cells(columns: Mapping[str, str]) -> str:
    """Count the cells that differ between rows ``l`` and ``r``."""
    return (
        "("
        + " + ".join(
            f"{differs(kind, f'l.{name}', f'r.{name}')}::INT"
            for name, kind in columns.items()
        )
        + ")"
    )


def pattern(columns: Mapping[str, str]) -> str:
    """Build a comma-separated list of the columns that differ between rows ``l`` and ``r``."""
    name_exprs = (
        f"CASE WHEN {differs(kind, f'l.{name}', f'r.{name}')} THEN '{name}' END"
        for name, kind in columns.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"


def select_differing_cells(
    id_columns: str, columns: Mapping[str, str], join_clause: str
) -> str:
    """Select one row per differing cell from a join of ``l`` and ``r``."""
    return union_all(
        f"""SELECT {id_columns}, '{name}' AS column_name,
                {format_cell(kind, f"l.{name}")} AS left_value, {format_cell(kind, f"r.{name}")} AS right_value
            FROM {join_clause} WHERE {differs(kind, f"l.{name}", f"r.{name}")}"""
        for name, kind in columns.items()
    )


def with_occurrence(table: str, keys: str, order_by: Iterable[str]) -> str:
    """Add an ``occurrence`` column that numbers the rows within each key, starting at 1."""
    return f"SELECT *, row_number() OVER (PARTITION BY {keys} ORDER BY {order_nulls_first(order_by)}) AS occurrence FROM {table}"


def with_row_index(table: str, order_by: Iterable[str]) -> str:
    """Add a global, zero-based ``row_index`` column."""
    return f"SELECT row_number() OVER (ORDER BY {order_nulls_first(order_by)}) - 1 AS row_index, * FROM {table}"
