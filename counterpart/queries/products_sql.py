"""DuckDB reference queries for the expected results of the product catalogue jobs."""

from counterpart.queries import rules_sql as sql

# Comparison kind and SQL type of each column other than sku.
LEFT_COLUMNS = {
    "title": ("text", "VARCHAR"),
    "category": ("text", "VARCHAR"),
    "price": ("double", "DOUBLE"),
    "stock": ("exact", "INTEGER"),
    "listed": ("exact", "BOOLEAN"),
    "launched_on": ("day", "DATE"),
    "weight_g": ("exact", "INTEGER"),
    "barcode": ("exact", "BIGINT"),
    "origin": ("text", "VARCHAR"),
}
_RIGHT_NAMES = [
    "category",
    "title",
    "ext_code",
    "price",
    "listed",
    "stock",
    "mass",
    "launched_on",
    "shelf",
]

SHARED_COLUMNS = {
    name: kind for name, (kind, _) in LEFT_COLUMNS.items() if name in _RIGHT_NAMES
}
_CONVERTED = (
    f"{sql.try_parse(f'{name}::VARCHAR', LEFT_COLUMNS[name][1])} AS {name}"
    for name in SHARED_COLUMNS
)
CONVERTED_RIGHT = f"(SELECT sku, {', '.join(_CONVERTED)} FROM products_right)"
DIFFERING_CELLS = f"""
WITH l AS ({sql.with_occurrence("products_left", "sku", SHARED_COLUMNS)}),
     r AS ({sql.with_occurrence(CONVERTED_RIGHT, "sku", SHARED_COLUMNS)})
{sql.select_differing_cells("sku, occurrence", SHARED_COLUMNS, "l JOIN r USING (sku, occurrence)")}
"""

_COLUMN_MATCH_COUNTS = sql.union_all(
    f"""SELECT '{left_name}' AS left_column, '{right_name}' AS right_column, count(l.{left_name}) AS n_filled,
            count(*) FILTER ({sql.fold_case(sql.format_cell(kind, f"l.{left_name}"))} = {sql.fold_case(f"r.{right_name}::VARCHAR")}) AS n_agree
        FROM l JOIN r USING (sku)"""
    for left_name, (kind, _) in LEFT_COLUMNS.items()
    for right_name in _RIGHT_NAMES
)
COLUMN_MAPPING = f"""
WITH l AS (FROM products_left QUALIFY count(*) OVER (PARTITION BY sku) = 1),
     r AS (FROM products_right QUALIFY count(*) OVER (PARTITION BY sku) = 1),
best AS (
    FROM ({_COLUMN_MATCH_COUNTS}) QUALIFY row_number() OVER (PARTITION BY left_column ORDER BY n_agree DESC, right_column) = 1
)
SELECT * REPLACE (CASE WHEN n_agree > 0 AND 2 * n_agree >= n_filled THEN right_column END AS right_column) FROM best
"""

NEAR_MISS_KEYS = f"""
WITH l AS (SELECT sku, count(*) AS n_rows FROM products_left WHERE sku IS NOT NULL GROUP BY 1),
     r AS (SELECT sku, count(*) AS n_rows FROM products_right WHERE sku IS NOT NULL GROUP BY 1)
SELECT l.sku AS left_sku, r.sku AS right_sku,
    CASE WHEN {sql.fold_case("l.sku")} = {sql.fold_case("r.sku")} THEN 'CASE'
        WHEN trim(l.sku, ' ') = trim(r.sku, ' ') THEN 'SPACES' ELSE 'BOTH' END AS cause,
    l.n_rows AS left_rows, r.n_rows AS right_rows
FROM l JOIN r ON {sql.fold_case("trim(l.sku, ' ')")} = {sql.fold_case("trim(r.sku, ' ')")}
WHERE l.sku NOT IN (SELECT sku FROM r) OR r.sku NOT IN (SELECT sku FROM l)
"""
