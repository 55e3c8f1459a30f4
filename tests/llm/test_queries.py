"""Test the built-in jobs on realistic tables against SQL, brute-force or tokenizers library references."""

import hashlib
import struct
import zlib

import pyarrow.parquet as pq
import pytest
import tokenizers
from pyspark.sql import functions as F

from counterpart.llm import queries, queries_sql
from counterpart.llm.vocabulary import vocabulary_path
from tests.llm.test_repeated_passages import brute_force_remove_passages
from tests.support import assert_matches_sql, assert_same_rows

JOBS = {
    queries.group_near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.archive_pages: queries_sql.ARCHIVED_RECORDS,
    queries.strip_boilerplate: queries_sql.TEXTS_WITHOUT_BOILERPLATE,
    queries.find_benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
}


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def documents(tables):
    return [
        (row["doc_id"], row["text"] or "")
        for row in pq.read_table(f"{tables}/documents.parquet").to_pylist()
    ]


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    assert_matches_sql(job(spark, tables), tables, JOBS[job])


def test_quality_statistics_match_reference_sql(spark, tables):
    assert_matches_sql(
        queries.evaluate_document_quality(spark, tables).drop("kept"),
        tables,
        queries_sql.BASE_STATISTICS,
    )


def test_site_rule_verdicts_match_reference_sql(spark, tables):
    classified_df = queries.classify_page_urls(spark, tables)
    site_verdicts_df = classified_df.withColumn(
        "verdict", F.when(F.isnotnull("rule"), F.col("verdict"))
    ).drop("token_rule")
    assert_matches_sql(site_verdicts_df, tables, queries_sql.SITE_RULE_VERDICTS)


def test_shards_all_documents_and_expansion_moves_rows_only_to_new_shard(
    spark, tables, documents
):
    assignments = queries.shard_documents(spark, tables).collect()
    expected = [
        (doc_id, len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in documents
    ]
    assert_same_rows([row[:3] for row in assignments], expected)
    assert {row.shard for row in assignments} == set(range(24))
    assert {row.grown_shard for row in assignments if row.grown_shard != row.shard} == {
        24
    }


def test_repeated_passages_match_brute_force(spark, tables, documents):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes),
        )
        for (_, text), (doc_id, spans, kept_bytes) in zip(
            documents, brute_force_remove_passages(documents, 200)
        )
    ]
    assert_same_rows(queries.dedup_document_passages(spark, tables), expected)


def test_tokens_match_tokenizers_library(spark, tables, documents):
    tokenizer = tokenizers.Tokenizer.from_file(vocabulary_path(queries.VOCABULARY_FILE))
    expected = []
    for doc_id, text in documents:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(struct.pack(f"<{len(ids)}I", *ids)),
                sha256(decoded.encode()),
            )
        )
    assert_same_rows(queries.tokenize_documents(spark, tables), expected)
