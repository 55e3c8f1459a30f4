"""Machine learning jobs that train on comparison results."""

from pyspark.sql import DataFrame, SparkSession

from counterpart.learning.clusters import cluster_mismatches
from counterpart.learning.explanations import by_day, by_magnitude, explain_mismatches
from counterpart.learning.linkage import link_records
from counterpart.learning.triage import triage_differences
from counterpart.queries.accounts import load_account_pairs
from counterpart.queries.postings import load_posting_pairs
from counterpart.queries.tables import read_accounts, read_table
from counterpart.runtime.workspace import new_scratch_path, persist_as_parquet


def learn_mismatch_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on manual review labels, print the model's metrics, and return a defect score per differing account."""
    reviews = read_table(spark, data_dir, "account_reviews")
    triage = triage_differences(
        load_account_pairs(spark, data_dir),
        reviews,
        new_scratch_path(spark, "triage-model"),
    )
    triage.quality.show()
    return triage.scores


def learn_record_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run record linkage between left-only and right-only accounts, and persist the resulting key mapping."""
    return persist_as_parquet(
        link_records(*read_accounts(spark, data_dir), "account_id"),
        new_scratch_path(spark, "links"),
    )


def cluster_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group differing accounts into at most eight clusters so that each likely root cause is investigated once."""
    return cluster_mismatches(load_account_pairs(spark, data_dir))


def explain_mismatch_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn readable rules that explain each ledger column's mismatches, such as one channel from a given date on."""
    categorical_columns = ["channel", "currency", "tax_code", "cleared"]
    return explain_mismatches(
        load_posting_pairs(spark, data_dir),
        categorical_columns,
        [by_day("posted_at"), by_magnitude("amount")],
    )
