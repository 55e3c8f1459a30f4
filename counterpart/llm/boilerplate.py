"""Remove boilerplate lines that appear on many sites, such as cookie notices, licences and share buttons.

Lines are classified by distinct site count, not total frequency. The count is estimated with one HyperLogLog
sketch per line, built within each task and merged by the aggregation, so even the most frequent line costs at
most one sketch per task. Exact counts are computed only for lines whose estimate is near the threshold.
A line on only a few sites must also appear in enough distinct texts, since it may be part of a copied article.

There are few boilerplate lines relative to documents. If the measured size of their hashes is within the broadcast
limit, texts are cleaned without a shuffle. Otherwise, each text is joined to the line positions to remove.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.barriers import evaluate_once, let
from counterpart.functions.names import column, quote_all, unique_column_name
from counterpart.llm.arrays import flatten_lists, list_array, lengths_to_offsets
from counterpart.llm.columns import WHITE_SPACE, fingerprint, index_range
from counterpart.llm.lookup import Lookup
from counterpart.runtime.workspace import materialize

MIN_SITES = 5
# A line on at least this many sites is removed even if all texts containing it are duplicates.
EXACT_COUNT_SITES = 10

# Standard errors (about 1.04 / sqrt(m) for m registers) an estimate must be from the threshold to be trusted.
_ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    text: str = "text",
    site: str = "source",
    count: str = "n_removed_lines",
    sketch_bits: int = 10,
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` sites, and add the number removed as column ``count``.

    Below :data:`EXACT_COUNT_SITES` sites, a line must also appear in ``min_sites`` distinct texts, so an article
    copied to a few sites keeps its lines. Texts are considered equal if their non-blank lines match.

    Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. Blank lines are preserved.
    No rows are dropped: null and empty texts are unchanged, and boilerplate-only texts become empty.
    Null sites are not counted, but their documents are still cleaned. Duplicate rows do not affect site counts.
    """
    if min_sites < 1:
        raise ValueError("min_sites must be positive")
    body = column(text).cast("string")
    line_hashes = F.transform(F.split(body, "\n"), _line_hash)
    site_hash = F.when(column(site).isNotNull(), F.xxhash64(column(site)))
    hashed = materialize(
        docs.select(site_hash.alias("site"), line_hashes.alias("lines"))
    )
    with_text_hash = hashed.withColumn("wording", F.xxhash64("lines"))
    lines = with_text_hash.select("site", "wording", F.explode("lines").alias("line"))
    boilerplate = Lookup(
        _find_boilerplate_lines(
            lines.filter(F.isnotnull("line")), min_sites, sketch_bits
        ),
        "line",
    )

    positions_column = unique_column_name(docs, "_removals")
    if boilerplate.is_small:
        with_positions = docs.withColumn(
            positions_column, _find_line_positions(boilerplate.table, line_hashes)
        )
    else:
        with_positions = _with_joined_positions(
            docs, boilerplate, fingerprint(body), line_hashes, positions_column
        )
    n_removed = F.zeroifnull(F.array_size(positions_column)).cast("long")
    cleaned = F.when(n_removed == 0, body).otherwise(
        _remove_lines(body, F.col(positions_column))
    )
    return with_positions.withColumns({text: cleaned, count: n_removed}).drop(
        positions_column
    )


def drop_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    count: str = "n_removed_lines",
) -> DataFrame:
    """Apply :func:`remove_boilerplate`, then restore and deduplicate the documents that it emptied.

    An article republished on many sites looks entirely like boilerplate. For each text that would lose all its
    lines, the row with the smallest id is therefore kept intact and its duplicates, including identical rows,
    are dropped. Null ids sort last. Texts that were already null or blank pass through unchanged.
    """
    original_column = unique_column_name(docs, "_original")
    cleaned = remove_boilerplate(
        docs.withColumn(original_column, column(text).cast("string")),
        min_sites,
        text,
        site,
        count,
    )
    is_emptied = (column(count) > 0) & (F.btrim(column(text), F.lit(WHITE_SPACE)) == "")
    restored = cleaned.filter(is_emptied).withColumns(
        {text: F.col(original_column), count: F.lit(0).cast("long")}
    )
    retained = cleaned.filter(~is_emptied).drop(original_column)
    min_id_row = F.min_by(
        F.struct(*quote_all(retained.columns)),
        F.struct(column(doc_id).isNull(), column(doc_id)),
    )
    return retained.union(
        restored.groupBy(fingerprint(F.col(original_column)))
        .agg(min_id_row.alias("row"))
        .select("row.*")
    )


def find_frequent_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int = 10
) -> DataFrame:
    """Return the lines that appear on at least ``min_sites`` distinct sites, given ``line`` and ``site`` rows.

    ``n_sites`` is an exact count where ``exact`` is true, and otherwise an estimate well above the threshold.
    """
    occurrences = occurrences.filter(F.isnotnull("site"))
    margin = 1 + min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(1 << sketch_bits)
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("site", sketch_bits))
    estimates = occurrences.groupBy("line").agg(estimate.alias("n_sites"))
    candidates = materialize(estimates.filter(F.col("n_sites") >= min_sites - margin))

    exceeds_margin = F.col("n_sites") > min_sites + margin
    borderline = Lookup(
        candidates.filter(~exceeds_margin).select("line"), "line"
    ).matching(occurrences, F.col("line"), "found")
    exact_counts = borderline.groupBy("line").agg(
        F.count_distinct("site").alias("n_sites")
    )
    confirmed = exact_counts.filter(F.col("n_sites") >= min_sites).withColumn(
        "exact", F.lit(True)
    )
    return confirmed.unionByName(
        candidates.filter(exceeds_margin).withColumn("exact", F.lit(False))
    )


def _find_boilerplate_lines(
    occurrences: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line`` to remove, given rows of ``line``, ``site`` and full-text hash (``wording``)."""

    def filter_by_distinct_count(
        df: DataFrame, column_name: str, min_count: int
    ) -> DataFrame:
        return find_frequent_lines(
            df.select("line", F.col(column_name).alias("site")), min_count, sketch_bits
        ).select("line")

    frequent_lines = filter_by_distinct_count(occurrences, "site", min_sites)
    if min_sites >= EXACT_COUNT_SITES:
        return frequent_lines
    candidates = materialize(
        Lookup(frequent_lines, "line")
        .matching(occurrences, F.col("line"), "found")
        .drop("found")
    )
    return (
        filter_by_distinct_count(candidates, "wording", min_sites)
        .union(filter_by_distinct_count(candidates, "site", EXACT_COUNT_SITES))
        .distinct()
    )


def _line_hash(line: Column) -> Column:
    return let(
        F.btrim(line, F.lit(WHITE_SPACE)),
        lambda trimmed: F.when(trimmed != "", F.xxhash64(trimmed)),
    )


def _find_line_positions(boilerplate: DataFrame, line_hashes: Column) -> Column:
    """Return the positions of boilerplate in ``line_hashes``, by binary search of a small broadcast table."""
    broadcast_hashes = boilerplate.sparkSession.sparkContext.broadcast(
        np.sort(boilerplate.toArrow()["line"].to_numpy())
    )

    @F.arrow_udf("array<int>")
    def find_boilerplate_positions(hash_lists: pa.Array) -> pa.Array:
        hashes, offsets = flatten_lists(hash_lists)
        lower, upper = (
            np.searchsorted(
                broadcast_hashes.value, hashes.fill_null(0).to_numpy(), side
            )
            for side in ("left", "right")
        )
        is_match = (lower < upper) & hashes.is_valid().to_numpy(zero_copy_only=False)
        positions = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
        return list_array(
            positions[is_match].astype(np.int32), lengths_to_offsets(is_match)[offsets]
        )

    return evaluate_once(find_boilerplate_positions(line_hashes))


def _with_joined_positions(
    docs: DataFrame,
    boilerplate: Lookup,
    join_key: Column,
    line_hashes: Column,
    output_column: str,
) -> DataFrame:
    """Add each document's boilerplate line positions (null if none), using joins to handle any number of lines."""
    hashed = materialize(docs.select(join_key.alias("key"), line_hashes.alias("lines")))
    lines = hashed.select(
        "key", F.posexplode("lines").alias("position", "line")
    ).filter(F.isnotnull("line"))
    matched_lines = boilerplate.matching(lines, F.col("line"), "found")
    positions_lookup = Lookup(
        matched_lines.groupBy("key").agg(F.collect_set("position").alias("positions")),
        "key",
    )
    return positions_lookup.attach(docs, join_key, output_column).withColumn(
        output_column, F.col(output_column)["positions"]
    )


def _remove_lines(body: Column, positions: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(index_range(F.size(lines)), positions)
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return let(F.split(body, "\n"), join_remaining_lines)
