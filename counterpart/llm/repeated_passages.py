"""Remove passages of a minimum length that occur more than once in the corpus, using a distributed suffix sort.

This implements the exact substring deduplication of Lee et al. ("Deduplicating training data makes language models
better", 2022). Suffixes are range-partitioned by sampled splitters, and each bucket is sorted by multikey quicksort.
Adjacent suffixes that match over the full window, within a bucket or across a bucket boundary, are duplicates.

Two optimizations shrink the sort input without changing the result: identical texts are deduplicated first, and
suffixes whose anchor (see ``suffix_runs``) appears in no other run are pruned, since they cannot have a match.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from counterpart.functions.barriers import evaluate_once, let
from counterpart.functions.names import column, unique_column_name
from counterpart.llm import suffix_buckets
from counterpart.llm.columns import (
    binary_literals,
    count_up_to,
    fingerprint,
    index_range,
    utf8_or_empty,
)
from counterpart.llm.lookup import Lookup, checkpoint_with_metrics
from counterpart.llm.suffix_runs import anchor_bytes
from counterpart.operators.ordering import number_rows
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    persist_with_metrics,
    get_shuffle_partitions,
    persist_as_parquet,
    temporary_folder,
)

# Limits the size of the splitter broadcast. Once the limit is reached, buckets get larger instead.
MAX_BUCKETS = 100_000

_SAMPLES_PER_BUCKET = 32
_RUN_SCHEMA = from_arrow_schema(suffix_buckets.RUN_SCHEMA)
_BUCKETED_RUN_SCHEMA = from_arrow_schema(suffix_buckets.BUCKETED_RUN_SCHEMA)
_SPAN_COLUMNS = ["text_key", "start", "end"]


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 200,
    doc_id: str = "doc_id",
    text: str = "text",
    bucket_suffixes: int = 4 << 20,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` that occurs more than once, within a text or across texts.

    All occurrences are removed. They may overlap but never cross text boundaries. Adds ``removed_spans``, the maximal
    removed ranges as half-open UTF-8 byte offsets, and ``kept_bytes``, which is binary because a span can split a
    multi-byte character. Null text is treated as empty. Each row counts as a separate occurrence regardless of its id,
    so duplicate rows match each other. ``bucket_suffixes`` is the approximate maximum number of suffixes sorted per task.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    body = utf8_or_empty(text)
    texts = docs.select(
        fingerprint(body).alias("text_key"),
        column(doc_id).alias("id"),
        body.alias("body"),
    )
    texts = texts.where(F.length("body") >= min_bytes).withColumn(
        "holder", F.xxhash64("text_key", "id")
    )
    with temporary_folder(docs.sparkSession, "suffixes") as temp_dir:
        span_lookup = Lookup(
            _merge_text_spans(
                _find_repeated_spans(texts, min_bytes, bucket_suffixes, temp_dir)
            ),
            "text_key",
        )
    match_col = unique_column_name(docs, "_spans")
    spans = F.coalesce(F.col(match_col)["spans"], F.array())
    output_cols = {
        "removed_spans": spans,
        "kept_bytes": F.when(F.isnull(match_col), body).otherwise(
            _remove_spans(body, spans)
        ),
    }
    return (
        span_lookup.attach(docs, fingerprint(body), match_col)
        .withColumns(output_cols)
        .drop(match_col)
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, bucket_suffixes: int, temp_dir: str
) -> DataFrame:
    distinct_texts = persist_as_parquet(
        _distinct_texts(texts, window), storage.join(temp_dir, "anchors")
    )
    full_text_spans = distinct_texts.where("n_copies > 1").select(
        "text_key", F.lit(0).alias("start"), F.col("n_bytes").alias("end")
    )

    n_suffixes = F.length("context") - (window - 1)
    runs = _with_shared_anchors(texts, distinct_texts).mapInArrow(
        partial(suffix_buckets.cut_runs, window), _RUN_SCHEMA
    )
    runs, metrics = persist_with_metrics(
        runs, {"total": F.zeroifnull(F.sum(n_suffixes))}, storage.join(temp_dir, "runs")
    )
    known_repeats = runs.where(F.isnull("lead"))
    candidate_runs = runs.where(F.isnotnull("lead"))

    n_buckets = max(
        get_shuffle_partitions(texts.sparkSession),
        math.ceil(metrics["total"] / bucket_suffixes),
    )
    stride = math.ceil(
        metrics["total"] / min(n_buckets, MAX_BUCKETS) / _SAMPLES_PER_BUCKET
    )
    matches = _sort_and_compare(
        candidate_runs,
        _sample_splitters(candidate_runs, window, max(1, stride)),
        window,
    )
    return (
        matches.select(*_SPAN_COLUMNS)
        .union(known_repeats.select(*_SPAN_COLUMNS))
        .union(full_text_spans)
    )


def _distinct_texts(texts: DataFrame, window: int) -> DataFrame:
    """Return each distinct text's anchor hashes and ``holder``, the key of its representative row in the sort."""

    @F.arrow_udf("array<bigint>")
    def hash_anchors(bodies: pa.Array) -> pa.Array:
        return suffix_buckets.anchor_hashes(bodies, window)

    with_anchors = texts.select(
        "text_key",
        "holder",
        F.length("body").alias("n_bytes"),
        hash_anchors("body").alias("hashes"),
    )
    return with_anchors.groupBy("text_key", "n_bytes").agg(
        F.min("holder").alias("holder"),
        F.count("*").alias("n_copies"),
        F.first("hashes").alias("hashes"),
    )


def _with_shared_anchors(texts: DataFrame, distinct_texts: DataFrame) -> DataFrame:
    """Join texts to the ``hashes`` of their non-unique anchors. Hash collisions only add suffixes to the sort."""
    anchors = distinct_texts.select("holder", F.explode("hashes").alias("hash"))
    shared_hashes = Lookup(
        anchors.groupBy("hash").count().where("count > 1").select("hash"), "hash"
    )
    anchors_by_text = shared_hashes.matching(anchors, F.col("hash"), "shared").groupBy(
        "holder"
    )
    anchor_lookup = Lookup(
        anchors_by_text.agg(F.collect_set("hash").alias("hashes")), "holder"
    )
    return anchor_lookup.matching(texts, F.col("holder"), "listed").select(
        "text_key", "body", "listed.hashes"
    )


def _sample_splitters(runs: DataFrame, window: int, stride: int) -> np.ndarray:
    """Sample one in every ``stride`` suffixes and return evenly spaced sort keys as range partition boundaries."""
    with_offsets = runs.withColumn(
        "pick", F.pmod(F.xxhash64("text_key", "start"), F.lit(stride))
    )
    sampled = with_offsets.where(
        F.col("start") + F.col("pick") + window <= F.col("end")
    )
    keys, _ = checkpoint_with_metrics(
        sampled.mapInArrow(partial(suffix_buckets.sample_keys, window), "key binary")
    )
    splitters = number_rows(keys, [], ["key"], "rank").where(
        F.col("rank") % _SAMPLES_PER_BUCKET == 0
    )
    return np.array(sorted({bytes(row.key) for row in splitters.collect()}), np.bytes_)


def _sort_and_compare(runs: DataFrame, splitters: np.ndarray, window: int) -> DataFrame:
    """Range-partition, sort and compare runs. Only runs that share an anchor with a splitter are split in Python."""
    anchor_width = anchor_bytes(window)
    bounds = [
        bytes(splitter).ljust(anchor_width, b"\0")[:anchor_width]
        for splitter in splitters
    ]
    anchor = F.substring("context", F.col("lead") + 1, anchor_width)
    bucketed = runs.withColumn(
        "bucket", evaluate_once(let(anchor, partial(count_up_to, bounds)))
    )
    is_on_boundary = F.get(binary_literals(bounds), F.col("bucket") - 1).eqNullSafe(
        anchor
    )

    broadcast_splitters = runs.sparkSession.sparkContext.broadcast(splitters)
    return (
        bucketed.where(is_on_boundary)
        .drop("bucket")
        .mapInArrow(
            lambda batches: suffix_buckets.bucket_runs(
                window, broadcast_splitters.value, batches
            ),
            _BUCKETED_RUN_SCHEMA,
        )
        .union(bucketed.where(~is_on_boundary))
        .repartitionById(len(splitters) + 1, "bucket")
        .withColumn("anchor", anchor)
        .sortWithinPartitions(*suffix_buckets.GROUP_KEY)
        .mapInArrow(partial(suffix_buckets.compare_runs, window), _RUN_SCHEMA)
    )


def _merge_text_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text. A text's span count is bounded by its byte length."""
    window_spec = Window.partitionBy("text_key").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flags = spans.withColumn("opens", F.col("start") > prev_max_end)
    with_island_ids = with_gap_flags.withColumn(
        "island", F.count_if("opens").over(window_spec)
    )
    islands = with_island_ids.groupBy("text_key", "island").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return islands.groupBy("text_key").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    )


def _remove_spans(body: Column, spans: Column) -> Column:
    def concat_gaps(data: Column) -> Column:
        def extract_gap(index: Column) -> Column:
            start = F.zeroifnull(F.get(spans, index - 1)["end"])
            end = F.coalesce(F.get(spans, index)["start"], F.length(data))
            return F.substring(data, start + 1, end - start).cast("string")

        return F.array_join(
            F.transform(index_range(F.size(spans) + 1), extract_gap), ""
        ).cast("binary")

    return let(body, concat_gaps)
