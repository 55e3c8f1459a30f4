"""Sign-off check for the migrated tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from counterpart.plans.tables import Verdict, compare_tables, verdict_schema
from counterpart.queries.tables import (
    ACCOUNT_KEY,
    POSTING_KEY,
    read_accounts,
    read_postings,
)
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import new_scratch_path, create_small_df

log = logging.getLogger(__name__)


def compare_table_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one verdict for the accounts and one for the postings, persisting the findings of each as a table."""
    table_pairs = {
        "accounts": (*read_accounts(spark, data_dir), ACCOUNT_KEY),
        "postings": (*read_postings(spark, data_dir), POSTING_KEY),
    }

    def compare_pair(name: str) -> tuple:
        comparison = compare_tables(
            *table_pairs[name], output=new_scratch_path(spark, f"{name}-findings")
        )
        if comparison.skipped_columns:
            log.warning(
                "%s: skipped for their type: %s",
                name,
                ", ".join(comparison.skipped_columns),
            )
        return name, *comparison.verdict

    return create_small_df(
        spark,
        run_concurrently(spark, compare_pair, table_pairs),
        verdict_schema(Verdict),
    )
