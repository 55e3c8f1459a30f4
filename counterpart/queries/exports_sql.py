"""DuckDB reference queries that define the expected output of the file export jobs."""

from counterpart.queries import rules_sql as sql
from counterpart.queries.products_sql import LEFT_COLUMNS

_IS_NOT_BLANK = r"NOT regexp_full_match(line, '[ \t]*')"


def _fields(delimiter: str) -> str:
    """Build a SQL expression that splits ``line`` on a single-character delimiter."""
    escaped_delimiter = f"regexp_escape({delimiter})"
    return rf"""list_transform(
        regexp_extract_all({delimiter} || line, {escaped_delimiter} || '((?:"(?:\\"|[^"])*"?)?[^' || {escaped_delimiter} || ']*)', 1),
        lambda raw: nullif(
            if(raw[1] = '"', replace(regexp_replace(raw, '^"((?:\\"|[^"])*)"?', '\1'), '\"', '"'), raw), ''
        )
    )"""


_MANIFEST_CTE = rf"""manifest AS (
    SELECT fields[2] AS dataset, row_number() OVER (ORDER BY line_no)::INT AS position,
        list_transform(string_split(fields[1], ','), lambda name: trim(name, ' ')) AS key_columns,
        if(fields[3] = '\t', chr(9), fields[3]) AS delimiter, lower(fields[4]) = 'true' AS has_header
    FROM (
        FROM (SELECT line_no, {_fields("'~'")} AS fields FROM manifest_lines WHERE {_IS_NOT_BLANK} ORDER BY line_no OFFSET 1)
        WHERE len(fields) = 4 AND list_count(fields) = 4 AND lower(fields[4]) IN ('true', 'false')
        QUALIFY row_number() OVER (PARTITION BY fields[2] ORDER BY line_no) = 1
    )
)"""

PARSING_CTES = f"""{_MANIFEST_CTE},
listed AS (FROM export_lines JOIN manifest USING (dataset) WHERE side IN (1, 2) AND starts_with(file_name, 'part-')),
cut AS (
    SELECT *, {_fields("delimiter")} AS fields,
        row_number() OVER (PARTITION BY dataset, side, file_name ORDER BY line_no) AS place_in_file,
        row_number() OVER (PARTITION BY dataset, side ORDER BY file_name, line_no) AS record_id
    FROM listed WHERE {_IS_NOT_BLANK}
),
layouts AS (
    SELECT dataset, side, len(fields)::INT AS width,
        if(has_header, fields, list_transform(range(len(fields)), lambda place: '_c' || place)) AS names
    FROM cut WHERE record_id = 1
),
data_lines AS (FROM cut JOIN layouts USING (dataset, side) WHERE NOT (has_header AND place_in_file = 1)),
records AS (SELECT dataset, side, record_id, fields FROM data_lines WHERE len(fields) = width),
malformed AS (FROM data_lines WHERE len(fields) <> width)"""

_SQL_TYPES = {
    "integer": "INTEGER",
    "long": "BIGINT",
    "decimal": "DECIMAL(38, 0)",
    "double": "DOUBLE",
    "timestamp": "TIMESTAMP",
    "boolean": "BOOLEAN",
}
_TYPE_INFERENCE_CASES = " ".join(
    f"WHEN count({sql.try_parse('text', sql_type)}) THEN '{name}'"
    for name, sql_type in _SQL_TYPES.items()
)
_INFERENCE_CTES = f"""{PARSING_CTES},
texts AS (
    SELECT dataset, side, record_id, unnest(range(len(fields)))::INT AS position, unnest(fields) AS text FROM records
),
column_types AS (
    SELECT dataset, side, position, column_name,
        CASE count(text) WHEN 0 THEN 'string' {_TYPE_INFERENCE_CASES} ELSE 'string' END AS inferred_type
    FROM (SELECT dataset, side, unnest(range(width))::INT AS position, unnest(names) AS column_name FROM layouts)
    LEFT JOIN texts USING (dataset, side, position) GROUP BY 1, 2, 3, 4
)"""

_VALIDATION_CTES = f"""key_places AS (
    SELECT dataset, key_no, count(position) AS n_places, min(position) AS position
    FROM (SELECT dataset, unnest(key_columns) AS key_name, unnest(range(len(key_columns))) AS key_no FROM manifest) k
    LEFT JOIN (
        SELECT dataset AS owner, unnest(range(width)) AS position, unnest(names) AS name FROM layouts WHERE side = 1
    ) ON owner = dataset AND {sql.fold_case("name")} = {sql.fold_case("key_name")}
    GROUP BY 1, 2
),
findings AS (
    SELECT m.dataset, CASE
        WHEN a.width IS NULL AND b.width IS NULL THEN 'NO_FILES'
        WHEN a.width IS NULL THEN 'NO_FILES_1'
        WHEN b.width IS NULL THEN 'NO_FILES_2'
        WHEN m.dataset IN (SELECT dataset FROM key_places WHERE n_places <> 1) THEN 'UNKNOWN_KEY'
        WHEN b.width < a.width THEN 'TOO_FEW_COLUMNS'
        ELSE 'OK' END AS finding, a.width AS width1, b.width AS width2
    FROM manifest m
    LEFT JOIN layouts a ON a.dataset = m.dataset AND a.side = 1
    LEFT JOIN layouts b ON b.dataset = m.dataset AND b.side = 2
)"""

MANIFEST_ENTRIES = f"WITH {_MANIFEST_CTE} SELECT * FROM manifest"

ENTRY_FINDINGS = f"WITH {PARSING_CTES}, {_VALIDATION_CTES} SELECT * FROM findings"

RECORDS = f"WITH {PARSING_CTES} SELECT dataset, side, fields FROM records"

MALFORMED_LINES = f"""
WITH {PARSING_CTES}
SELECT dataset, side, file_name, line_no, line, width AS expected_fields, len(fields)::INT AS found_fields
FROM malformed
"""

RECORD_COUNTS = f"""
WITH {PARSING_CTES}
SELECT dataset,
    count(*) FILTER (side = 1 AND len(fields) = width) AS count1,
    count(*) FILTER (side = 2 AND len(fields) = width) AS count2,
    count(*) FILTER (side = 1 AND len(fields) <> width) AS malformed1,
    count(*) FILTER (side = 2 AND len(fields) <> width) AS malformed2,
    count1 = count2 AS counts_equal
FROM manifest LEFT JOIN data_lines USING (dataset) GROUP BY dataset
"""

COLUMN_TYPES = f"WITH {_INFERENCE_CTES} SELECT * FROM column_types"

SCHEMA_DRIFT = f"""
WITH {_INFERENCE_CTES},
places AS (
    SELECT dataset, position, a.column_name AS name1, a.inferred_type AS type1,
        b.column_name AS name2, b.inferred_type AS type2
    FROM (FROM column_types WHERE side = 1) a FULL JOIN (FROM column_types WHERE side = 2) b USING (dataset, position)
)
SELECT *, CASE
    WHEN type2 IS NULL THEN 'ONLY_IN_1'
    WHEN type1 IS NULL THEN 'ONLY_IN_2'
    WHEN {sql.fold_case("name1")} IS DISTINCT FROM {sql.fold_case("name2")} THEN if(type1 = type2, 'NAME', 'NAME_AND_TYPE')
    ELSE if(type1 = type2, 'NONE', 'TYPE') END AS drift
FROM places WHERE dataset IN (SELECT dataset FROM layouts GROUP BY 1 HAVING count(*) = 2)
"""

FILE_INVENTORY = f"""
WITH {_MANIFEST_CTE}
SELECT dataset, side, file_name,
    CASE WHEN NOT starts_with(file_name, 'part-') THEN 'NOT_DATA'
        WHEN dataset NOT IN (SELECT dataset FROM manifest) THEN 'UNLISTED' ELSE 'DATA' END AS role,
    count(*) AS n_lines, sum(strlen(line) + 1)::BIGINT AS n_bytes
FROM export_lines GROUP BY 1, 2, 3
"""

FILE_LAYOUTS = f"""
WITH data AS (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n_lines,
        row_number() OVER (PARTITION BY dataset, side, file_name ORDER BY line_no) = 1 AS starts_file
    FROM export_lines WHERE starts_with(file_name, 'part-') AND {_IS_NOT_BLANK}
),
winners AS (
    SELECT dataset, delimiter, len(string_split(line, delimiter))::INT AS width, n_lines, count(*) AS n_fitting
    FROM data, (VALUES (1, ','), (2, '|'), (3, ';'), (4, chr(9)), (5, '~')) candidates(place, delimiter)
    WHERE width > 1 GROUP BY dataset, place, delimiter, width, n_lines
    QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY n_fitting DESC, place, width) = 1
)
SELECT dataset, delimiter, width,
    bool_and(list_bool_and([regexp_matches(piece, '^[A-Za-z_]') FOR piece IN string_split(line, delimiter)]))
        AS has_header,
    n_lines, n_fitting
FROM winners JOIN data USING (dataset, n_lines) WHERE starts_file GROUP BY dataset, delimiter, width, n_lines, n_fitting
"""

# Schemas vary by dataset, so each typed value is stored across integer, double and string fields,
# at most one of which is non-null. A list of these values then sorts and compares like a typed row.
_TYPED_RECORD_CTES = f"""{_INFERENCE_CTES}, {_VALIDATION_CTES},
slots AS (
    SELECT t.*, column_name, inferred_type,
        CASE inferred_type
            WHEN 'integer' THEN ({sql.try_parse("text", "INTEGER")})::HUGEINT
            WHEN 'long' THEN ({sql.try_parse("text", "BIGINT")})::HUGEINT
            WHEN 'decimal' THEN ({sql.try_parse("text", "DECIMAL(38, 0)")})::HUGEINT END AS whole,
        CASE inferred_type WHEN 'double' THEN {sql.try_parse("text", "DOUBLE")} END AS fraction,
        CASE inferred_type
            WHEN 'timestamp' THEN ({sql.try_parse("text", "TIMESTAMP")})::VARCHAR
            WHEN 'boolean' THEN ({sql.try_parse("text", "BOOLEAN")})::VARCHAR
            WHEN 'string' THEN text END AS word
    FROM texts t JOIN column_types c ON c.dataset = t.dataset AND c.position = t.position AND c.side = 1
    WHERE t.dataset IN (SELECT dataset FROM findings WHERE finding = 'OK')
),
typed AS (
    SELECT *, coalesce(whole::VARCHAR, {sql.format_double("fraction")}, word) AS in_full,
        CASE inferred_type WHEN 'double' THEN {sql.format_cell("double", "fraction")} WHEN 'timestamp' THEN word[:10]
            ELSE in_full END AS printed,
        {{'filled': in_full IS NOT NULL, 'whole': coalesce(whole, 0), 'fraction': coalesce(fraction, 0),
            'word': coalesce(word, '')}} AS sortable
    FROM slots
),
record_keys AS (
    SELECT dataset, side, record_id, list(sortable ORDER BY key_no) AS key, bool_and(sortable.filled) AS complete,
        string_agg(coalesce(in_full || if(inferred_type = 'timestamp', '.0', ''), 'null'), '|' ORDER BY key_no)
            AS key_in_line,
        string_agg(coalesce(if(inferred_type = 'double', in_full, printed), ''), '|' ORDER BY key_no) AS key_text
    FROM typed JOIN key_places USING (dataset, position) GROUP BY 1, 2, 3
),
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY dataset, side ORDER BY key, content) AS row_index,
        row_number() OVER (PARTITION BY dataset, side, key ORDER BY content) AS occurrence
    FROM record_keys
    JOIN (SELECT dataset, side, record_id, list(sortable ORDER BY position) AS content FROM typed GROUP BY 1, 2, 3)
    USING (dataset, side, record_id)
),
counts AS (
    SELECT dataset, count(*) FILTER (side = 1) AS count1, count(*) FILTER (side = 2) AS count2
    FROM findings LEFT JOIN ordered USING (dataset) WHERE finding = 'OK' GROUP BY 1
)"""


def _build_cell_diff_ctes(predicate: str, join_keys: str) -> str:
    """Build CTEs that pair records satisfying ``predicate`` on ``join_keys`` (``pairs``) and diff them (``cells``)."""
    return f"""pairs AS MATERIALIZED (
    SELECT dataset, arg_min(record_id, side) AS left_id, arg_max(record_id, side) AS right_id,
        arg_min(key_in_line, side) AS key_in_line
    FROM ordered JOIN counts USING (dataset) WHERE {predicate} GROUP BY dataset, {join_keys} HAVING count(*) = 2
),
left_cells AS MATERIALIZED (
    SELECT a.*, left_id, right_id, key_in_line
    FROM pairs p JOIN typed a ON a.dataset = p.dataset AND a.side = 1 AND a.record_id = left_id
),
cells AS (
    SELECT a.dataset, left_id, key_in_line, a.column_name, a.inferred_type,
        a.printed AS left_value, b.printed AS right_value
    FROM left_cells a
    JOIN typed b ON b.dataset = a.dataset AND b.side = 2 AND b.record_id = right_id AND b.position = a.position
    WHERE CASE a.inferred_type
        WHEN 'decimal' THEN false
        WHEN 'double' THEN {sql.differs("double", "a.fraction", "b.fraction")}
        WHEN 'string' THEN {sql.differs("text", "a.word", "b.word")}
        ELSE a.printed IS DISTINCT FROM b.printed END
)"""


_COMPARISON_CTES = f"""{_TYPED_RECORD_CTES}, {_build_cell_diff_ctes("count1 = count2", "row_index")},
missing AS (
    SELECT own.* FROM ordered own JOIN counts USING (dataset)
    WHERE count1 <> count2 AND NOT (complete AND EXISTS (
        FROM ordered other WHERE other.dataset = own.dataset AND other.side = 3 - own.side AND other.key = own.key
    ))
)"""

DIRECTORY_VERDICTS = f"""
WITH {_COMPARISON_CTES},
facts AS (
    SELECT *, (SELECT count(*) FROM cells WHERE cells.dataset = findings.dataset) AS n_cells,
        (SELECT count(*) FROM missing WHERE missing.dataset = findings.dataset AND side = 1) AS lost,
        (SELECT count(*) FROM missing WHERE missing.dataset = findings.dataset AND side = 2) AS added
    FROM findings LEFT JOIN counts USING (dataset)
)
SELECT dataset,
    CASE WHEN finding <> 'OK' THEN 'ERROR' WHEN count1 <> count2 THEN 'COUNT_MISMATCH'
        WHEN n_cells > 0 THEN 'MISMATCH' ELSE 'MATCH' END AS status,
    count1, count2, CASE WHEN count1 = count2 THEN n_cells END AS n_mismatches,
    CASE WHEN count1 <> count2 THEN lost END AS only_in_1, CASE WHEN count1 <> count2 THEN added END AS only_in_2
FROM facts
"""

MISMATCH_LINES = f"""
WITH {_COMPARISON_CTES}
SELECT dataset, coalesce(column_name, 'null') || '~' || key_in_line || '~1~' || coalesce(
    CASE WHEN inferred_type = 'timestamp' THEN left_value || '~' || right_value END,
    coalesce(right_value, 'null') || '~' || coalesce(left_value, 'null')
) AS line
FROM cells
"""

MISSING_KEY_LINES = f"""
WITH {_COMPARISON_CTES}
SELECT dataset, dataset || '_notFoundRecordsInFile' || (3 - side) AS folder, key_text FROM missing
"""

KEYED_DIRECTORY_VERDICTS = f"""
WITH {_TYPED_RECORD_CTES}, {_build_cell_diff_ctes("complete", "key, occurrence")},
facts AS (
    SELECT *, (SELECT count(*) FROM pairs WHERE pairs.dataset = counts.dataset) AS n_pairs,
        (SELECT count(DISTINCT left_id) FROM cells WHERE cells.dataset = counts.dataset) AS n_changed,
        (SELECT count(*) FROM cells WHERE cells.dataset = counts.dataset) AS n_mismatches
    FROM counts
)
SELECT dataset,
    CASE WHEN finding <> 'OK' THEN 'ERROR' WHEN count1 + count2 = 2 * n_pairs AND n_changed = 0 THEN 'MATCH'
        ELSE 'MISMATCH' END AS status,
    n_pairs, count1 - n_pairs AS unpaired_1, count2 - n_pairs AS unpaired_2, n_changed, n_mismatches
FROM findings LEFT JOIN facts USING (dataset)
"""

# The same comparison using a manifest inferred from the files, first without key columns and then with them.
_DRAFT_MANIFEST_CTE = (
    "manifest AS (SELECT *, []::VARCHAR[] AS key_columns FROM drafted)"
)
_BEST_KEYS = f"""
WITH {_TYPED_RECORD_CTES.replace(_MANIFEST_CTE, _DRAFT_MANIFEST_CTE)},
nameable AS (
    FROM column_types WHERE side = 1
    QUALIFY count(*) OVER (PARTITION BY dataset, {sql.fold_case("column_name")}) = 1
        AND column_name = trim(column_name, ' ') AND NOT contains(column_name, ',')
),
filled AS MATERIALIZED (FROM typed SEMI JOIN nameable USING (dataset, position) WHERE sortable.filled),
unique_values AS (
    SELECT dataset, [(a.position < b.position)::INT, a.position, b.position] AS places,
        if(a.position < b.position, [a.column_name, b.column_name], [a.column_name]) AS key_columns
    FROM filled a JOIN filled b USING (dataset, side, record_id) WHERE a.position <= b.position
    GROUP BY 1, 2, 3, a.sortable, b.sortable HAVING count(*) = 2 AND sum(side) = 3
)
SELECT dataset, key_columns FROM unique_values GROUP BY dataset, places, key_columns
QUALIFY row_number() OVER (PARTITION BY dataset ORDER BY count(*) DESC, places) = 1
"""
DISCOVERED_VERDICTS = f"""
WITH drafted AS MATERIALIZED (SELECT dataset, delimiter, has_header FROM ({FILE_LAYOUTS})),
discovered AS MATERIALIZED (FROM drafted LEFT JOIN ({_BEST_KEYS}) USING (dataset))
SELECT * REPLACE (array_to_string(key_columns, ',') AS key_columns, coalesce(status, 'ERROR') AS status)
FROM discovered LEFT JOIN (
    {KEYED_DIRECTORY_VERDICTS.replace(_MANIFEST_CTE, "manifest AS (FROM discovered WHERE key_columns IS NOT NULL)")}
) USING (dataset)
"""


def _csv_lines_subquery(dataset: str) -> str:
    """Build a subquery for a CSV dataset's data lines, with the header's field count as ``width``."""
    return f"""(
    SELECT side, {_fields("','")} AS fields,
        first_value(len(fields)) OVER (PARTITION BY side ORDER BY file_name, line_no) AS width
    FROM export_lines WHERE dataset = '{dataset}' AND side IN (1, 2) AND starts_with(file_name, 'part-') AND {_IS_NOT_BLANK}
    QUALIFY row_number() OVER (PARTITION BY side, file_name ORDER BY line_no) > 1
)"""


def _cast_fields_by_position(column_types: dict[str, str]) -> str:
    columns = enumerate(column_types.items(), start=1)
    return ", ".join(
        f"{sql.try_parse(f'fields[{index}]', sql_type)} AS {name}"
        for index, (name, sql_type) in columns
    )


_INVOICE_TYPES = {
    "invoice_id": "BIGINT",
    "customer": "VARCHAR",
    "issued_on": "DATE",
    "paid_at": "TIMESTAMP",
    "line_count": "INTEGER",
    "total": "DOUBLE",
    "settled": "BOOLEAN",
    "bank_ref": "DECIMAL(38, 0)",
    "remark": "VARCHAR",
}
TYPED_INVOICES = f"""
SELECT side, {_cast_fields_by_position(_INVOICE_TYPES)} FROM {_csv_lines_subquery("invoices")} WHERE len(fields) = 9
"""

_PRODUCT_TYPES = {
    "sku": "VARCHAR",
    **{name: sql_type for name, (_, sql_type) in LEFT_COLUMNS.items()},
}
_PRODUCT_KINDS = {name: kind for name, (kind, _) in LEFT_COLUMNS.items()}
EXPORT_FINDINGS = f"""
WITH exported AS (
    SELECT {_cast_fields_by_position(_PRODUCT_TYPES)} FROM {_csv_lines_subquery("products")} WHERE side = 2 AND len(fields) = width
),
l AS ({sql.with_occurrence("products_left", "sku", LEFT_COLUMNS)}),
r AS ({sql.with_occurrence("exported", "sku", LEFT_COLUMNS)})
{sql.select_differing_cells("'CELL' AS kind, sku", _PRODUCT_KINDS, "l JOIN r USING (sku, occurrence)")}
UNION ALL SELECT 'ONLY_LEFT', sku, NULL, NULL, NULL FROM l ANTI JOIN r USING (sku, occurrence)
UNION ALL SELECT 'ONLY_RIGHT', sku, NULL, NULL, NULL FROM r ANTI JOIN l USING (sku, occurrence)
"""
