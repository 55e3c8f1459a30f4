"""DuckDB reference queries for the expected results of the sign-off check."""

from collections.abc import Mapping

from counterpart.queries import rules_sql as sql


def verdict(
    name: str,
    key_columns: Mapping[str, str],
    value_columns: Mapping[str, str],
    right: str | None = None,
) -> str:
    """Build the verdict query comparing ``<name>_left`` with ``right``, which defaults to ``<name>_right``."""
    columns = {**key_columns, **value_columns}
    right = right or f"{name}_right"
    join_condition = f"USING ({', '.join(key_columns)})"
    return f"""(
    WITH l AS ({sql.with_row_index(f"{name}_left", columns)}), r AS ({sql.with_row_index(right, columns)}),
    facts AS (
        SELECT (SELECT count(*) FROM l) AS count1, (SELECT count(*) FROM r) AS count2,
            (SELECT coalesce(sum({sql.count_differing_cells(columns)}), 0)::BIGINT FROM l JOIN r USING (row_index)) AS n_cells,
            (SELECT count(*) FROM l ANTI JOIN r {join_condition}) AS lost,
            (SELECT count(*) FROM r ANTI JOIN l {join_condition}) AS added
    )
    SELECT '{name}' AS dataset,
        CASE WHEN count1 <> count2 THEN 'COUNT_MISMATCH' WHEN n_cells > 0 THEN 'MISMATCH' ELSE 'MATCH' END AS status,
        count1, count2, CASE WHEN count1 = count2 THEN n_cells END AS n_mismatches,
        CASE WHEN count1 <> count2 THEN lost END AS only_in_1, CASE WHEN count1 <> count2 THEN added END AS only_in_2
    FROM facts
    )"""


TABLE_VERDICTS = sql.union_all(
    [
        verdict("accounts", {"account_id": "exact"}, sql.ACCOUNT_COLUMNS),
        verdict(
            "postings",
            {"account_id": "exact", "entry_no": "exact"},
            sql.POSTING_COLUMNS,
        ),
    ]
)
