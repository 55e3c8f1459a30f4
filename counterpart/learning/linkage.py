"""Link records whose keys changed, using a model trained on records with unchanged keys.

Uses the Fellegi-Sunter model (1969). Each column of a record pair has an agreement level, weighted by
the log ratio of that level's probability among true matches to its probability among random pairs.
"""

import math
from collections import Counter
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.literals import matrix_literal
from counterpart.functions.names import column, non_key_columns
from counterpart.functions.rules import STANDARD
from counterpart.functions.text import fold_case
from counterpart.learning.blocking import candidate_pairs
from counterpart.learning.rivals import ColumnWeights, find_competing_pairs, split_words
from counterpart.operators.pairing import left_value, pair_by_key, right_value
from counterpart.operators.skew import find_hot_keys, salted_left_join
from counterpart.runtime.workspace import (
    persist_iteration,
    materialize,
    materialize_and_count,
)

# Agreement levels between two values.
MISSING, DIFFERENT, SHARED_WORD, EQUAL = LEVELS = range(4)
MIN_SCORE = 0.5

_ROWS_PER_SHUFFLE_GROUP = 1000


@dataclass(frozen=True)
class LinkModel:
    """Fellegi-Sunter parameters estimated from records whose key exists on both sides."""

    # Log-likelihood ratio of match to non-match, per column and agreement level.
    weights: list[list[float]]
    # Negative log probability that two random records have the same value, per column.
    information: list[float]

    def log_odds(self, levels: Column) -> Column:
        """Return the total match weight of a pair with the given agreement levels."""
        terms = F.zip_with(
            matrix_literal(self.weights),
            levels,
            lambda weights, level: F.get(weights, level),
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)

    def column_weights(self, schema: StructType) -> list[ColumnWeights]:
        """Return each column's weights for the agreement levels that apply to its type."""
        return [
            ColumnWeights(
                missing,
                different,
                shared_word if isinstance(field.dataType, StringType) else None,
                equal,
            )
            for field, (missing, different, shared_word, equal) in zip(
                schema, self.weights
            )
        ]


def _stringify_rows(df: DataFrame, key: str, schema: StructType) -> DataFrame:
    """Select the key as ``id`` and the other columns as ``texts``, an array of normalized strings."""

    def normalize(field: StructField) -> Column:
        value = column(field.name)
        return (
            fold_case(value)
            if isinstance(field.dataType, StringType)
            else STANDARD.show(value, field.dataType)
        )

    return df.select(
        column(key).alias("id"), F.array(*map(normalize, schema)).alias("texts")
    )


def _levels(schema: StructType) -> Column:
    """Return the agreement level between ``left_texts`` and ``right_texts`` for each column."""
    levels = []
    for index, field in enumerate(schema):
        left = F.get("left_texts", index)
        right = F.get("right_texts", index)
        level = F.when(left == right, EQUAL).when(
            F.isnull(left) | F.isnull(right), MISSING
        )
        if isinstance(field.dataType, StringType):
            level = level.when(
                F.arrays_overlap(split_words(left), split_words(right)), SHARED_WORD
            )
        levels.append(level.otherwise(DIFFERENT))
    return F.array(*levels)


def _train(
    left: DataFrame, right: DataFrame, agreement: Column, n_columns: int
) -> LinkModel:
    """Fit the model, using rows that share an id as matches and random pairings of those rows as non-matches."""
    matched = left.toDF("id", "left_texts").join(right.toDF("id", "own"), "id")
    id_hash = F.xxhash64("id")
    n_groups = left.count() // _ROWS_PER_SHUFFLE_GROUP + 1
    non_match = F.lead("own").over(
        Window.partitionBy(F.pmod(id_hash, F.lit(n_groups))).orderBy(id_hash)
    )
    labelled_texts = F.stack(
        F.lit(2), F.lit(True), "own", F.lit(False), "stranger"
    ).alias("same", "right_texts")
    examples = matched.withColumn("stranger", non_match).select(
        "left_texts", labelled_texts
    )
    levels = examples.select("same", F.posexplode(agreement).alias("place", "level"))
    count_rows = levels.groupBy("same", "place", "level").count().collect()
    counts = Counter(
        {
            (is_match, index, level): count
            for is_match, index, level, count in count_rows
        }
    )

    def level_probability(is_match: bool, index: int, level: int) -> float:
        total = sum(counts[is_match, index, any_level] for any_level in LEVELS)
        return (counts[is_match, index, level] + 0.5) / (total + 0.5 * len(LEVELS))

    def match_weight(index: int, level: int) -> float:
        return math.log(
            level_probability(True, index, level)
            / level_probability(False, index, level)
        )

    information = [
        -math.log(level_probability(False, index, EQUAL)) for index in range(n_columns)
    ]
    return LinkModel(
        [
            [match_weight(index, level) for level in LEVELS]
            for index in range(n_columns)
        ],
        information,
    )


def _find_unmatched(df: DataFrame, other: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows whose id is not in ``other``, with a ``content`` hash of their values, and the row count."""
    content_hash = F.xxhash64(F.transform("texts", lambda text: F.xxhash64(text)))
    return materialize_and_count(
        df.join(other, "id", "left_anti").withColumn("content", content_hash)
    )


def _score_candidates(
    candidates: DataFrame, left: DataFrame, right: DataFrame, log_odds: Column
) -> DataFrame:
    """Score candidate pairs of content hashes and keep those whose ``score`` exceeds ``MIN_SCORE``."""
    return (
        candidates.join(left.toDF("left_content", "left_texts"), "left_content")
        .join(right.toDF("right_content", "right_texts"), "right_content")
        .select(
            "left_content", "right_content", evaluate_once(log_odds).alias("evidence")
        )
        .withColumn("score", 1 / (1 + F.exp(-F.col("evidence"))))
        .filter(F.col("score") > MIN_SCORE)
    )


def _link_mutual_best(
    scored_pairs: DataFrame, left: DataFrame, right: DataFrame, n_rows: int
) -> DataFrame:
    """Link mutual best matches. Rows with the same content hash are indistinguishable, so pair them by position."""
    hash_columns = ["left_content", "right_content"]
    sort_keys = [
        F.desc("evidence"),
        F.col("left_content") != F.col("right_content"),
        F.xxhash64(*hash_columns),
        *hash_columns,
    ]
    ranks = [
        F.row_number().over(Window.partitionBy(name).orderBy(*sort_keys))
        for name in hash_columns
    ]
    mutual_best = materialize(
        scored_pairs.withColumn("worse_rank", F.greatest(*ranks)).filter(
            "worse_rank = 1"
        )
    )

    def attach_links(df: DataFrame, side: str) -> DataFrame:
        links = mutual_best.select(
            F.col(side).alias("content"),
            F.col("left_content").alias("link"),
            "score",
            "evidence",
        )
        hot_keys = find_hot_keys(df, ["content"], n_rows)
        return salted_left_join(df, links, ["content"], hot_keys, ["id"]).select(
            "link", "id", "score", "evidence"
        )

    pairs = pair_by_key(
        *map(attach_links, (left, right), hash_columns), ["link"], n_rows=n_rows
    )
    id_columns = left_value("id").alias("left_id"), right_value("id").alias("right_id")
    return pairs.select(
        *id_columns, *(left_value(name).alias(name) for name in ("score", "evidence"))
    )


def _link_all(
    scored_pairs: DataFrame, lost: DataFrame, added: DataFrame, n_rows: int
) -> DataFrame:
    """Repeatedly link mutual best matches until no scored pair has an unlinked row on both sides."""
    link_batches: list[DataFrame] = []
    unlinked = {
        "left": lost.select("id", "content"),
        "right": added.select("id", "content"),
    }
    while True:
        link_batches.append(
            materialize(_link_mutual_best(scored_pairs, *unlinked.values(), n_rows))
        )
        for side, df in unlinked.items():
            unlinked[side] = materialize(
                df.join(
                    link_batches[-1], F.col("id") == F.col(f"{side}_id"), "left_anti"
                )
            )
            content_hashes = (
                unlinked[side]
                .select(F.col("content").alias(f"{side}_content"))
                .distinct()
            )
            scored_pairs = scored_pairs.join(
                content_hashes, f"{side}_content", "left_semi"
            )
        scored_pairs, n_remaining = persist_iteration(scored_pairs)
        if not n_remaining:
            return reduce(DataFrame.union, link_batches)


def _with_score_thresholds(
    contents: DataFrame, records: DataFrame, links: DataFrame, side: str, prior: float
) -> DataFrame:
    """Add ``floor``: each content hash's lowest link weight, or the minimum needed to link if a row is unlinked."""
    joined = records.join(links, F.col("id") == F.col(f"{side}_id"), "left")
    thresholds = joined.groupBy("content").agg(
        (F.min(F.zeroifnull("evidence")) - prior).alias("floor")
    )
    return contents.join(thresholds, "content")


def link_records(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the matching ``right_id`` and a ``score`` for each ``left_id`` missing from the right table.

    ``key`` is a primary key and is never used as a feature. The score is the match probability; it and
    ``right_id`` are null where no candidate scores above 0.5. Mutual best matches are linked repeatedly
    until no likely pair has two unlinked rows, so no right id is used twice.

    Initial candidates come from blocking. Any other pair that could replace a link or match two unlinked rows
    is then added until none remain, so the result is the same as scoring all pairs.
    """
    schema = StructType([left.schema[name] for name in non_key_columns(left, [key])])
    left, right = _stringify_rows(left, key, schema), _stringify_rows(
        right, key, schema
    )
    agreement = _levels(schema)
    model = _train(left, right, agreement, len(schema))
    (lost, n_lost), (added, n_added) = _find_unmatched(left, right), _find_unmatched(
        right, left
    )
    n_rows = n_lost + n_added
    prior = -math.log(max(n_added, 1))
    log_odds = model.log_odds(agreement) + prior
    left, right = (
        materialize(df.select("content", "texts").distinct()) for df in (lost, added)
    )
    candidates = candidate_pairs(left, right, model.information, n_rows)
    scored_pairs, _ = persist_iteration(
        _score_candidates(candidates, left, right, log_odds)
    )

    while True:
        links = _link_all(scored_pairs, lost, added, n_rows)
        with_thresholds = _with_score_thresholds(
            left, lost, links, "left", prior
        ), _with_score_thresholds(right, added, links, "right", prior)
        competing_pairs = find_competing_pairs(
            *with_thresholds, model.column_weights(schema), n_rows
        ).distinct()
        new_candidates = competing_pairs.join(
            scored_pairs, ["left_content", "right_content"], "left_anti"
        )
        new_pairs, n_new_pairs = persist_iteration(
            _score_candidates(new_candidates, left, right, log_odds)
        )
        if not n_new_pairs:
            return lost.select(F.col("id").alias("left_id")).join(
                links.drop("evidence"), "left_id", "left"
            )
        scored_pairs = scored_pairs.unionByName(new_pairs)
