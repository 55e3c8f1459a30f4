"""Comparison jobs for the product catalogue, whose columns were renamed, reordered and retyped."""

import logging

from pyspark.sql import DataFrame, SparkSession

from counterpart.operators.cells import differing_cells
from counterpart.operators.keys import find_near_miss_keys
from counterpart.operators.pairing import pair_by_key
from counterpart.operators.schemas import conform_by_name, map_columns
from counterpart.queries.tables import PRODUCT_KEY, read_products

log = logging.getLogger(__name__)


def drifted_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differing cells in columns that share a name, logging a warning for what cannot be compared."""
    aligned = conform_by_name(*read_products(spark, data_dir))
    if aligned.only_left or aligned.only_right:
        log.warning(
            "columns only on the left: %s; only on the right: %s",
            aligned.only_left,
            aligned.only_right,
        )
    if cast_failures := dict(aligned.unconverted.filter("n_unconverted > 0").collect()):
        log.warning("right values that did not convert, by column: %s", cast_failures)
    return differing_cells(pair_by_key(aligned.left, aligned.right, PRODUCT_KEY))


def infer_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which right column corresponds to each left column, using only their values."""
    return map_columns(*read_products(spark, data_dir), PRODUCT_KEY)


def folded_key_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SKUs that are unmatched only because of case or leading and trailing spaces."""
    return find_near_miss_keys(*read_products(spark, data_dir), "sku")
