"""Near-duplicate document clustering using MinHash LSH, Bayesian pruning and exact verification.

1. Deduplicate documents with identical shingle sets.
2. Hash each signature band to an LSH bucket and compare every member with the bucket's pivot (its smallest
   id). This resolves a cluster of near-duplicates at a cost linear in its size.
3. If a bucket still spans multiple components, compare the members outside its largest component with all
   members, so no candidate pair that could change the result is skipped.

Both passes run in bounded-size tiles: prune by signature, then verify the remaining candidates on full shingle sets.
"""

import math

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from counterpart.functions.names import column, quote_all, unique_column_name
from counterpart.llm.columns import text_or_empty, utf8_or_empty
from counterpart.llm.components import connected_components
from counterpart.llm.lookup import Lookup, checkpoint_with_metrics
from counterpart.llm.minhash import (
    SIGNATURE_TYPE,
    SimilarityConfig,
    permutations,
    shingle_sets,
    compute_signature,
)
from counterpart.llm.tiles import LINK_SCHEMA, TILE_KEY, TileComparer
from counterpart.operators.skew import get_tile_size
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    materialize,
    get_shuffle_partitions,
    persist_as_parquet,
    temporary_folder,
)

# Number of shingles per additional tile slot, so long documents count more toward the tile size.
_SHINGLES_PER_SLOT = 1000
_SKETCH_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its integer id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents share an edge if the Jaccard similarity of their 64-bit shingle hash sets meets the threshold.
    ``component_id`` is the smallest id in the connected component, and the document with that id is ``kept``.
    Texts that are null or have no words never match. Neither do rows with a null id, which are kept with no component.
    Rows with the same id are deduplicated to the one with the lexicographically greatest text.
    """
    return _cluster_documents(
        _deduplicate_by_id(docs, doc_id, text), similarity, doc_id, text
    ).withColumnRenamed("id", doc_id)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, preserving the input columns."""
    docs = _deduplicate_by_id(docs, doc_id, text)
    duplicate_ids = (
        _cluster_documents(docs, similarity, doc_id, text)
        .where(~F.col("kept"))
        .select("id")
    )
    return Lookup(duplicate_ids, "id").without(docs, column(doc_id).cast("long"))


def _deduplicate_by_id(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    key = column(doc_id).cast("long")
    duplicate_ids = Lookup(
        docs.groupBy(key.alias("id")).count().where("count > 1").select("id").dropna(),
        "id",
    )
    if not duplicate_ids.n_rows:
        return docs
    max_text_row = F.max_by(F.struct(*quote_all(docs.columns)), text_or_empty(text))
    duplicates_by_id = duplicate_ids.matching(
        docs, key, unique_column_name(docs, "_found")
    ).groupBy(key.alias("id"))
    return duplicate_ids.without(docs, key).union(
        duplicates_by_id.agg(max_text_row.alias("row")).select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    texts = docs.select(
        column(doc_id).cast("long").alias("id"), utf8_or_empty(text).alias("body")
    )
    with temporary_folder(docs.sparkSession, "minhash") as temp_dir:
        sketched = texts.select(
            "id", _sketch(F.col("body"), similarity).alias("sketch")
        ).select("id", "sketch.*")
        sketches = persist_as_parquet(sketched, storage.join(temp_dir, "sketches"))
        is_matchable = F.isnotnull("id") & (F.col("n_shingles") > 0)
        distinct_sketches = (
            sketches.where(is_matchable)
            .groupBy("digest", "n_shingles")
            .agg(
                F.min("id").alias("id"),
                F.count("*").alias("n_copies"),
                F.first("signature").alias("signature"),
            )
        )
        distinct_sketches = persist_as_parquet(
            distinct_sketches, storage.join(temp_dir, "distinct")
        )
        components = _SimilaritySearch(
            texts, distinct_sketches, similarity
        ).components()

        exact_duplicates = Lookup(
            distinct_sketches.where("n_copies > 1").select("digest", "id"), "digest"
        )
        canonical_id = F.coalesce("copy.id", "id")
        clustered = exact_duplicates.attach(
            sketches.drop("signature"), F.when(is_matchable, F.col("digest")), "copy"
        )
        clustered = components.attach(clustered, canonical_id, "group")
        component_id = F.coalesce("group.component", canonical_id)
        is_kept = component_id.eqNullSafe(F.col("id"))
        return materialize(
            clustered.select(
                "id",
                "n_shingles",
                component_id.alias("component_id"),
                is_kept.alias("kept"),
            )
        )


class _SimilaritySearch:
    """Find edges between documents with distinct shingle sets. Buckets, signatures and sets are never broadcast."""

    def __init__(
        self,
        texts: DataFrame,
        distinct_sketches: DataFrame,
        similarity: SimilarityConfig,
    ):
        self._texts = texts
        self._similarity = similarity
        self._comparer = TileComparer(similarity)
        n_slots = 1 + F.floor(F.col("n_shingles") / _SHINGLES_PER_SLOT)
        buckets = F.posexplode(_lsh_buckets(F.col("signature"), similarity)).alias(
            "band", "bucket"
        )
        banded = distinct_sketches.select("id", n_slots.alias("places"), buckets)
        bucket_stats = banded.groupBy("bucket").agg(
            F.min("id").alias("pivot"), F.count("*").alias("size")
        )
        candidate_buckets = Lookup(
            bucket_stats.where("size > 1").drop("size"), "bucket", may_broadcast=False
        )
        members = candidate_buckets.matching(banded, F.col("bucket"), "shared")
        self._members, _ = checkpoint_with_metrics(
            members.select("bucket", "band", "id", "places", "shared.pivot")
        )
        signatures = _filter_by_ids(
            distinct_sketches.select("id", "signature"), self._members
        )
        self._signatures = Lookup(signatures, "id", may_broadcast=False)

    def components(self) -> Lookup:
        pivot_components = connected_components(
            self._links(self._tiles_around_pivots())
        )
        new_edges, metrics = checkpoint_with_metrics(
            self._links(self._tiles_of_unsettled_buckets(pivot_components))
        )
        return (
            connected_components(pivot_components.table.union(new_edges))
            if metrics["n_rows"]
            else pivot_components
        )

    def _tiles_around_pivots(self) -> DataFrame:
        members, _ = checkpoint_with_metrics(
            self._members.select(
                F.col("pivot").alias("group"), "id", "places"
            ).distinct()
        )
        group_sizes = members.groupBy("group").agg(
            F.sum("places").alias("all_places"), F.lit(1).alias("open_places")
        )
        with_sizes = Lookup(group_sizes, "group").attach(
            members, F.col("group"), "size"
        )
        return _assign_tiles(
            with_sizes.withColumns(
                {
                    "band": F.lit(0),
                    "component": F.col("id"),
                    "open": F.expr("id = group"),
                }
            )
        )

    def _tiles_of_unsettled_buckets(self, components: Lookup) -> DataFrame:
        members = components.attach(
            self._members.withColumnRenamed("bucket", "group"), F.col("id"), "known"
        )
        members = members.withColumn("component", F.coalesce("known.component", "id"))
        component_sizes = members.groupBy("group", "component").agg(
            F.sum("places").alias("places")
        )
        group_sizes = component_sizes.groupBy("group").agg(
            F.sum("places").alias("all_places"),
            (F.sum("places") - F.max("places")).alias("open_places"),
            F.max_by("component", "places").alias("largest"),
        )
        unresolved_buckets = Lookup(
            group_sizes.where("open_places > 0"), "group", may_broadcast=False
        )
        with_sizes = unresolved_buckets.matching(members, F.col("group"), "size")
        return _assign_tiles(
            with_sizes.withColumn("open", F.col("component") != F.col("size.largest"))
        )

    def _links(self, tiles: DataFrame) -> DataFrame:
        with_signatures = self._signatures.attach(tiles, F.col("id"), "found").select(
            *tiles.columns, "found.signature"
        )
        candidates, _ = checkpoint_with_metrics(
            _partition_by_tile(with_signatures).mapInArrow(
                self._comparer.screen, with_signatures.schema
            )
        )
        shingles = _shingles(F.col("body"), self._similarity).alias("shingles")
        shingle_lookup = Lookup(
            _filter_by_ids(self._texts, candidates).select("id", shingles),
            "id",
            may_broadcast=False,
        )
        with_shingles = shingle_lookup.attach(candidates, F.col("id"), "found").select(
            *candidates.columns, "found.shingles"
        )
        return _partition_by_tile(with_shingles).mapInArrow(
            self._comparer.verify, LINK_SCHEMA
        )


def _filter_by_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    return (
        Lookup(ids_df.select("id").distinct(), "id")
        .matching(df, F.col("id"), "wanted")
        .drop("wanted")
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash each group's ``open`` members into probe blocks and all members into target blocks, one tile per pair."""
    # Every member is replicated once per probe block, but only the few open members once per target block.
    tile_size = get_tile_size(members.sparkSession)
    n_probe_blocks = F.ceil(F.col("size.open_places") / tile_size)
    n_target_blocks = F.ceil(F.col("size.all_places") / math.ceil(tile_size / 3))
    probe_block, target_block = (
        F.pmod(F.xxhash64("id"), n_blocks)
        for n_blocks in (n_probe_blocks, n_target_blocks)
    )

    def make_tile(probe_index: Column, target_index: Column) -> Column:
        return F.struct(
            probe_index.alias("probe_block"), target_index.alias("target_block")
        )

    probe_tiles = F.transform(
        F.sequence(F.lit(0), n_target_blocks - 1),
        lambda block: make_tile(probe_block, block),
    )
    target_tiles = F.transform(
        F.sequence(F.lit(0), n_probe_blocks - 1),
        lambda block: make_tile(block, target_block),
    )
    target_only_tiles = F.filter(
        target_tiles, lambda tile: tile["probe_block"] != probe_block
    )
    tiled = members.select(
        "*",
        F.inline(
            F.when(F.col("open"), F.concat(probe_tiles, target_only_tiles)).otherwise(
                target_tiles
            )
        ),
    )
    is_probe = F.col("open") & (F.col("probe_block") == probe_block)
    is_target = F.col("target_block") == target_block
    return tiled.select(
        *TILE_KEY,
        "id",
        "band",
        "component",
        "open",
        is_probe.alias("probe"),
        is_target.alias("target")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    # Tiles are compute-heavy relative to their input, so Spark must not derive the partition count from data size.
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), *TILE_KEY
    ).sortWithinPartitions(*TILE_KEY)


def _lsh_buckets(signature: Column, similarity: SimilarityConfig) -> Column:
    band_width = similarity.band_width()
    band_bytes = band_width * SIGNATURE_TYPE.itemsize
    bands = F.sequence(F.lit(0), F.lit(similarity.n_hashes // band_width - 1))
    return F.transform(
        bands,
        lambda band: F.xxhash64(
            band, F.substring(signature, band * band_bytes + 1, band_bytes)
        ),
    )


def _sketch(body: Column, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def compute_sketches(texts: pa.Array) -> pa.Array:
        multipliers = permutations(similarity.n_hashes)
        sketches = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                compute_signature(shingles, multipliers),
            )
            for shingles in shingle_sets(texts, similarity.shingle_words)
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    return compute_sketches(body)


def _shingles(body: Column, similarity: SimilarityConfig) -> Column:
    @F.arrow_udf("binary")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.tobytes()
                for shingles in shingle_sets(texts, similarity.shingle_words)
            ],
            pa.binary(),
        )

    return compute_shingles(body)
