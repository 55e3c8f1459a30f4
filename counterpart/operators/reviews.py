"""Manual reviews of row differences, each with a ``review_id``, the key, ``reviewed_at`` and ``verdict``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all

DEFECT, HARMLESS = "defect", "harmless"


def get_latest_reviews(reviews: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each key's latest defect or harmless ``verdict`` and its ``reviewed_at``; the highest id breaks ties."""
    conclusive_reviews = reviews.filter(F.col("verdict").isin(DEFECT, HARMLESS))
    latest_verdict = F.max_by("verdict", F.struct("reviewed_at", "review_id")).alias(
        "verdict"
    )
    return conclusive_reviews.groupBy(*quote_all(keys)).agg(
        latest_verdict, F.max("reviewed_at").alias("reviewed_at")
    )
