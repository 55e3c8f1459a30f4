"""Quality filtering that rejects documents whose statistics are outliers for their language and source.

Two base rules are applied first. Documents that pass are represented by six transformed statistics and scored by
Mahalanobis distance, using a robust estimate of location and covariance. Low-quality documents cannot mask
themselves by inflating that estimate while they are less than half of their group. All steps are Spark expressions.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import column
from counterpart.llm.columns import fingerprint, text_or_empty
from counterpart.llm.lookup import Lookup, checkpoint_with_metrics
from counterpart.llm.robust_covariance import (
    chi_square_quantile,
    fit_mcd,
    squared_distance,
)
from counterpart.llm.text_statistics import text_statistics

# (numerator, denominator, unit) per ratio. A deviation of one unit on the arcsine scale is never an outlier.
_RATIO_FEATURES = [
    ("n_symbols", "word_chars", 0.04),
    ("n_capitals", "word_chars", 0.08),
    ("n_signs", "word_chars", 0.08),
    ("n_dup_lines", "n_lines", 0.25),
    ("n_repeat_words", "n_words", 0.2),
]
_LOG_WORD_LENGTH_UNIT = 0.1
_DIMENSIONS = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings.

    A group smaller than ``min_group_docs`` falls back to its parent group, which omits the last ``group_by`` column,
    and so on up to the whole corpus. ``coverage`` is the fraction of normally distributed documents that would be kept.
    """

    min_words: int = 50
    max_repeated_percent: int = 50
    group_by: Sequence[str] = ("lang", "source")
    min_group_docs: int = 30
    coverage: float = 0.9999


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per document with its id, statistics, ``base_failed``, squared ``distance`` and ``kept``.

    A null text has no words and fails the base rules. Failing documents have no distance and are excluded from fitting.
    A null language or source forms its own group, and ids may be null. Duplicate rows are counted separately and get
    the same result. If the corpus is too small to fit any model, only the base rules apply.
    """
    return _apply_quality_rules(docs, column(doc_id), rules, text).withColumnRenamed(
        "key", doc_id
    )


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Return the documents kept by :func:`evaluate_quality`, preserving the input columns."""
    key = fingerprint(F.concat(_group_keys(rules)[0], text_or_empty(text)))
    rejected_keys = (
        _apply_quality_rules(docs, key, rules, text)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return Lookup(rejected_keys, "key").without(docs, key)


def _apply_quality_rules(
    docs: DataFrame, key: Column, rules: QualityRules, text: str
) -> DataFrame:
    group_hashes = F.array(*map(F.xxhash64, _group_keys(rules)))
    statistics = F.inline(F.array(text_statistics(text_or_empty(text))))
    doc_stats = docs.select(key.alias("key"), group_hashes.alias("groups"), statistics)
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < max(1, rules.min_words)) | is_repetitive
    feature_vector = F.when(~base_failed, _feature_vector())
    doc_features, _ = checkpoint_with_metrics(
        doc_stats.withColumns({"base_failed": base_failed, "point": feature_vector})
    )

    training_points = doc_features.filter(~F.col("base_failed")).select(
        F.explode("groups").alias("group"), "point"
    )
    models = fit_mcd(training_points, _DIMENSIONS, rules.min_group_docs)
    model_cols = [f"model_{level}" for level in range(len(rules.group_by) + 1)]
    for level, model_col in enumerate(model_cols):
        doc_features = models.attach(doc_features, F.col("groups")[level], model_col)
    distance = squared_distance(F.col("point"), F.col("model"), _DIMENSIONS)
    scored = doc_features.withColumn("model", F.coalesce(*model_cols)).withColumn(
        "distance", distance
    )
    is_kept = ~F.col("base_failed") & (
        F.zeroifnull("distance") <= chi_square_quantile(rules.coverage, _DIMENSIONS)
    )
    return scored.withColumn("kept", is_kept).drop(
        "groups", "point", "model", *model_cols
    )


def _group_keys(rules: QualityRules) -> list[Column]:
    """Return a document's group keys as strings, from the most specific group to the whole corpus."""
    values = [column(name).cast("string") for name in rules.group_by]
    return [
        F.to_json(F.array(F.lit(""), *values[:depth]))
        for depth in reversed(range(len(values) + 1))
    ]


def _feature_vector() -> Column:
    """Build the feature vector, using variance-stabilizing transforms to make the statistics approximately normal."""
    ratios = [
        F.asin(F.sqrt(F.least(F.col(numerator) / F.col(denominator), F.lit(1.0))))
        / unit
        for numerator, denominator, unit in _RATIO_FEATURES
    ]
    return F.array(
        F.log(F.col("word_chars") / F.col("n_words")) / _LOG_WORD_LENGTH_UNIT, *ratios
    )
