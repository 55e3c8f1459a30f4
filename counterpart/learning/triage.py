"""Train a classifier on reviewer verdicts to predict which mismatched rows are real defects."""

from dataclasses import dataclass

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from counterpart.functions.digests import in_hash_sample
from counterpart.functions.names import quote_all
from counterpart.functions.parsing import TEMPORAL_TYPES
from counterpart.functions.rules import Rules
from counterpart.functions.text import fold_case
from counterpart.operators.cells import Cell, explode_cells, compared_columns
from counterpart.operators.pairing import pair_id_columns
from counterpart.operators.reviews import DEFECT, HARMLESS, get_latest_reviews
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    materialize,
    create_small_df,
    persist_as_parquet,
)

TEST_FRACTION = 0.2
# Score assigned to every row unless the training set contains both classes.
DEFAULT_SCORE = 0.5
# Subfolder of the model path that stores the test set metrics.
QUALITY_FOLDER = "quality"

_MAX_LOG_SIZE = 50.0


@dataclass(frozen=True)
class TriageResult:
    """Defect scores and the model's evaluation metrics on the held-out test set."""

    # One row per mismatched pair: its key, ``label``, ``split`` (train, test or unlabelled) and ``defect_score``.
    scores: DataFrame
    # Area under the ROC curve on the test set; None unless the test set contains both classes.
    test_auc: float | None
    # The stored report: one row of ``test_auc``, ``n_test_defects``, ``n_test_harmless`` and ``n_train``.
    quality: DataFrame


def _log_size(delta: Column) -> Column:
    """Return ``log1p(abs(delta))``, capped. NaN and infinity compare above all finite values, so they get the cap."""
    return F.when(
        F.isnotnull(delta), F.least(F.log1p(F.abs(delta)), F.lit(_MAX_LOG_SIZE))
    )


def _change_size(cell: Cell) -> Column:
    """Return the log-scaled difference in value, days or string length, depending on the data type."""
    if isinstance(cell.data_type, NumericType):
        return _log_size(cell.right.cast("double") - cell.left.cast("double"))
    if isinstance(cell.data_type, TEMPORAL_TYPES):
        return _log_size(F.datediff(cell.right, cell.left))
    if isinstance(cell.data_type, StringType):
        return _log_size(F.length(cell.right) - F.length(cell.left))
    return F.lit(0.0)


def _bigram_distance(cell: Cell) -> Column:
    """Return the Jaccard distance over character bigrams, or 0 for non-string types. Runs in linear time."""
    if not isinstance(cell.data_type, StringType):
        return F.lit(0.0)
    left, right = (
        F.regexp_extract_all(fold_case(text), F.lit("(?s)(?=(..?))"))
        for text in (cell.left, cell.right)
    )
    return 1 - F.try_divide(
        F.array_size(F.array_intersect(left, right)),
        F.array_size(F.array_union(left, right)),
    )


def _cell_features(cell: Cell) -> dict[str, Column]:
    """Build a mismatched cell's features: state (1 = changed, 2 = became null), change size and bigram distance."""
    return {
        "state": F.when(F.isnull(cell.right), 2.0).otherwise(1.0),
        "size": F.coalesce(_change_size(cell), F.lit(0.0)),
        "replaced": F.coalesce(_bigram_distance(cell), F.lit(0.0)),
    }


def build_difference_features(
    pairs: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Return the key and a ``features`` vector for each mismatched pair. The key is not used as a feature."""
    columns = compared_columns(pairs, rules)
    column_features = [
        F.max(
            F.when(F.col("column_name") == column.name, F.col(feature_name)).otherwise(
                0.0
            )
        )
        for column in columns
        for feature_name in ("state", "size", "replaced")
        if feature_name != "replaced" or isinstance(column.data_type, StringType)
    ]
    features = array_to_vector(F.array(F.max("state"), F.count("*"), *column_features))
    cells = explode_cells(pairs, columns, Cell.differs, _cell_features)
    return cells.groupBy(*quote_all(pair_id_columns(pairs))).agg(
        features.alias("features")
    )


def triage_differences(
    pairs: DataFrame, reviews: DataFrame, model_path: str, rules: Rules | None = None
) -> TriageResult:
    """Train a random forest on 80% of the reviewed pairs, save it, and score every mismatched pair.

    Metrics for the held-out 20% are saved with the model, as the Parquet table ``<model_path>/quality``.
    """
    keys = pair_id_columns(pairs)
    label = F.col("label")
    is_test = in_hash_sample(keys, TEST_FRACTION, "test rows")
    split = (
        F.when(F.isnull(label), "unlabelled").when(is_test, "test").otherwise("train")
    )
    dataset = materialize(
        build_difference_features(pairs, rules)
        .join(
            get_latest_reviews(reviews, keys).withColumnRenamed("verdict", "label"),
            keys,
            "left",
        )
        .withColumns({"split": split, "is_defect": (label == DEFECT).cast("double")})
    )
    counts = {
        (row.split, row.label): row["count"]
        for row in dataset.groupBy("split", "label").count().collect()
    }
    train_counts, test_counts = (
        [counts.get((split_name, verdict), 0) for verdict in (DEFECT, HARMLESS)]
        for split_name in ("train", "test")
    )

    if all(train_counts):
        classifier = RandomForestClassifier(
            labelCol="is_defect",
            numTrees=30,
            maxDepth=8,
            minInstancesPerNode=3,
            featureSubsetStrategy="0.5",
            seed=0,
        )
        classifier.fit(dataset.filter("split = 'train'")).write().save(model_path)
        scored = RandomForestClassificationModel.load(model_path).transform(dataset)
        scored = scored.withColumn(
            "defect_score", vector_to_array(F.col("probability"))[1]
        )
    else:
        scored = dataset.withColumn("defect_score", F.lit(DEFAULT_SCORE))

    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="defect_score", labelCol="is_defect"
    )
    test_auc = (
        evaluator.evaluate(scored.filter("split = 'test'"))
        if all(test_counts)
        else None
    )
    schema = (
        "test_auc double, n_test_defects bigint, n_test_harmless bigint, n_train bigint"
    )
    report = create_small_df(
        pairs.sparkSession, [(test_auc, *test_counts, sum(train_counts))], schema
    )
    quality = persist_as_parquet(report, storage.join(model_path, QUALITY_FOLDER))
    return TriageResult(
        scored.select(*quote_all(keys), "label", "split", "defect_score"),
        test_auc,
        quality,
    )
