"""DuckDB reference queries for validating the results of the corpus jobs on small tables."""

import string


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _ngrams_sql(table: str, key: str, ngram_size: int) -> str:
    """Build SQL for each word n-gram with its start and length. A text shorter than ``ngram_size`` is one n-gram."""
    return f"""
    SELECT {key}, unnest([
        {{'start': i, 'length': least(len(words), {ngram_size}), 'run': array_to_string(words[i:i + {ngram_size - 1}], ' ')}}
        FOR i IN range(1, 1 + greatest(len(words) - {ngram_size - 1}, least(len(words), 1)))
    ], recursive := true)
    FROM {table}"""


_TEXT = "coalesce(text, '')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_NORMALIZED_WORDS = (
    rf"regexp_extract_all({_ascii_lower(_TEXT)}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE texts AS (SELECT doc_id, regexp_extract_all({_ascii_lower(_TEXT)}, {_WORD_PATTERN}) AS words FROM documents),
shingles AS (SELECT DISTINCT doc_id, run FROM ({_ngrams_sql("texts", "doc_id", 3)})),
sizes AS (SELECT doc_id, count(run) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n FROM shingles a JOIN shingles b USING (run) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)
),
paths AS (
    SELECT doc_id, doc_id AS reached FROM documents
    UNION SELECT doc_id, other FROM paths JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM paths JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

ARCHIVED_RECORDS = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
firsts AS (SELECT *, if(strlen(html) >= 100, min(page_id) OVER (PARTITION BY html), page_id) AS first FROM payloads)
SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
    if(first = page_id, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM firsts
"""

TEXTS_WITHOUT_BOILERPLATE = r"""
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
wordings AS (
    SELECT doc_id, md5(string_agg(bare, chr(10) ORDER BY place) FILTER (bare <> '')) AS wording
    FROM lines GROUP BY doc_id
),
spread AS (
    SELECT bare, count(DISTINCT source) AS n_sites, count(DISTINCT wording) AS n_texts,
        bare <> '' AND (n_sites >= 10 OR n_sites >= 5 AND n_texts >= 5) AS goes
    FROM lines LEFT JOIN wordings USING (doc_id) GROUP BY bare
),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT goes), '') AS text,
        count(*) FILTER (goes) AS n
    FROM lines JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n, 0) AS n_removed_lines FROM documents LEFT JOIN cleaned USING (doc_id)
"""

# All columns except `kept`, which depends on a fitted model.
BASE_STATISTICS = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_TEXT}, {_WORD_PATTERN}) AS words,
        len(regexp_extract_all({_TEXT}, '[#*$%&|<>]')) AS n_symbols,
        [line FOR line IN string_split({_TEXT}, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
repeated AS (SELECT * FROM ({_ngrams_sql("texts", "doc_id", 3)}) QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, unnest(range(start, start + length)) AS place FROM repeated) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

# The verdict comes from the matching site rule and is null when the mined rules apply instead.
SITE_RULE_VERDICTS = f"""
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
),
parts AS (
    SELECT page_id, {_ascii_lower("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, verdict
FROM parts p LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

BENCHMARK_LEAKS = f"""
WITH texts AS (SELECT doc_id, {_NORMALIZED_WORDS} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_NORMALIZED_WORDS} AS words FROM benchmark),
wanted AS ({_ngrams_sql("items", "item_id", 10)}),
offered AS (
    SELECT doc_id, length, unnest([
        {{'start': i, 'run': array_to_string(words[i:i + length - 1], ' ')}} FOR i IN range(1, len(words) - length + 2)
    ], recursive := true)
    FROM texts, (SELECT DISTINCT length FROM wanted)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS ids
    FROM (
        SELECT doc_id, item_id, unnest(range(offered.start, offered.start + length)) AS place
        FROM offered JOIN wanted USING (run, length)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(ids, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
"""
