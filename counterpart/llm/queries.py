"""Predefined jobs that apply each operator to a full table stored as ``<data_dir>/<name>.parquet``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html), ``labels``
(doc_id, quality, toxic; doc_id joins to page_id), ``benchmark`` (item_id, text) and ``conversations``
(conv_id, turn, role, text). When an operator's output is as large as its input, the job returns digests instead,
which is enough to check whether two runs match.
"""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from counterpart.llm import (
    boilerplate,
    decontamination,
    near_duplicates,
    quality,
    repeated_passages,
    url_filter,
    warc,
)
from counterpart.llm.arrays import flatten_lists
from counterpart.llm.bpe import Tokenizer
from counterpart.llm.columns import total_length, utf8_or_empty
from counterpart.llm.minhash import SimilarityConfig
from counterpart.llm.sharding import Shard, ShardTree, assign_shards
from counterpart.llm.urls import ALLOW, BLOCK, SiteRule
from counterpart.llm.vocabulary import vocabulary_path
from counterpart.queries.tables import read_table
from counterpart.runtime.workspace import new_scratch_path

SHARD_TREE = ShardTree.uniform(regions=2, racks_per_region=3, shards_per_rack=4)
NEXT_SHARD = Shard(24, "region-0", "rack-0")
# Per-row storage overhead in addition to the text.
ROW_OVERHEAD_BYTES = 8
NEAR_DUPLICATE_CONFIG = SimilarityConfig(shingle_words=3, threshold=0.85)
SITE_RULES = [
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
]
VOCABULARY_FILE = "byte_bpe_50k.json"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 shards, and report its assignment if one more shard were added."""
    body = utf8_or_empty("text")
    doc_sizes = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(body).cast("long") + ROW_OVERHEAD_BYTES).alias("size"),
        F.crc32(body).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_expansion = SHARD_TREE.expanded(NEXT_SHARD).shard_of(F.col("doc_id"))
    return assign_shards(doc_sizes, SHARD_TREE).withColumn(
        "grown_shard", shard_after_expansion
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir, "documents"), NEAR_DUPLICATE_CONFIG
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC files to shared scratch storage, then read them back and return the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    warc.write_warc(read_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir, with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def strip_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in at least ten sources, or in at least five sources and five distinct texts."""
    cleaned = boilerplate.remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "n_removed_lines")


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document statistics, apply the base rules and flag outliers within each language and source."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the site rules, falling back to rules mined from low-quality or toxic pages."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    is_bad = (F.col("quality") == 0) | (F.col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").select(
        F.col("doc_id").alias("page_id"), is_bad.alias("bad")
    )
    token_rules = url_filter.mine_token_rules(pages.join(labels, "page_id"))
    return url_filter.filter_urls(pages, token_rules, SITE_RULES).select(
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
        F.array_join("token_rule", " ").alias("token_rule"),
    )


def dedup_document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 200+ bytes and return per-document removal counts and a digest of the remaining bytes."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        F.octet_length(utf8_or_empty("text")).cast("long").alias("n_bytes"),
        total_length(F.col("removed_spans")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning the token count and digests of the token ids and decoded text."""
    tokenizer = Tokenizer(spark, vocabulary_path(VOCABULARY_FILE))
    return tokenizer.encode(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        _ids_sha256(F.col("token_ids")).alias("ids_sha256"),
        F.sha2(tokenizer.decoded(F.col("token_ids")), 256).alias("decoded_sha256"),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, count the words covered by benchmark 10-grams and the benchmark items matched."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def _ids_sha256(token_ids: Column) -> Column:
    """Return the SHA-256 of the token ids as little-endian 32-bit integers, the format a training job reads."""

    @F.arrow_udf("string")
    def hash_token_ids(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        flat_ids = values.to_numpy().astype("<i4", copy=False)
        digests = [
            hashlib.sha256(flat_ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        return pa.array(digests, pa.string())

    return hash_token_ids(token_ids)
