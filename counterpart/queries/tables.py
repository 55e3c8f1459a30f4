"""Readers for the migration tables at ``<data_dir>/<name>.parquet``. Left is the source, right the migrated copy."""

from pyspark.sql import DataFrame, SparkSession

from counterpart.runtime import storage
from counterpart.sources.archive import ARCHIVE_SCHEMA

ACCOUNT_KEY = ["account_id"]
POSTING_KEY = ["account_id", "entry_no"]
PRODUCT_KEY = ["sku"]

ACCOUNT_SCHEMA = (
    "account_id bigint, holder string, address string, segment string, branch_no int, owner_ref bigint, "
    "balance double, rate double, active boolean, opened_on date, updated_at timestamp_ntz, "
    "credit_limit decimal(12,2), note string"
)
POSTING_KEY_SCHEMA = "account_id bigint, entry_no bigint"
POSTING_SCHEMA = (
    f"{POSTING_KEY_SCHEMA}, posted_at timestamp_ntz, amount double, currency string, channel string, "
    "tax_code int, cleared boolean, memo string, loaded_at timestamp_ntz"
)

# An explicit schema avoids an inference job per read. The catalogue has none because its jobs examine schema drift.
SCHEMAS = {
    "accounts_left": ACCOUNT_SCHEMA,
    "accounts_right": ACCOUNT_SCHEMA,
    "accounts_base": ACCOUNT_SCHEMA,
    "postings_left": POSTING_SCHEMA,
    "postings_right": POSTING_SCHEMA,
    "manual_postings_left": POSTING_SCHEMA,
    "manual_postings_right": POSTING_SCHEMA,
    "account_fixes": f"fix_id bigint, op string, issued_at timestamp_ntz, {ACCOUNT_SCHEMA}",
    "account_moves": "move_id bigint, old_id bigint, new_id bigint, moved_at timestamp_ntz",
    "account_reviews": "review_id bigint, account_id bigint, reviewed_at timestamp_ntz, verdict string",
    "manifest_lines": "line_no bigint, line string",
    "export_lines": ARCHIVE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(storage.join(data_dir, f"{name}.parquet"))


def read_sides(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[DataFrame, DataFrame]:
    """Read the tables ``<name>_left`` and ``<name>_right``."""
    return read_table(spark, data_dir, f"{name}_left"), read_table(
        spark, data_dir, f"{name}_right"
    )


def read_accounts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both account snapshots. Their key is unique and never null."""
    return read_sides(spark, data_dir, "accounts")


def read_postings(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both ledgers and drop ``loaded_at``, which is expected to differ between the sides."""
    left, right = read_sides(spark, data_dir, "postings")
    return left.drop("loaded_at"), right.drop("loaded_at")


def read_products(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both product catalogues. The right side's columns were renamed, reordered and retyped."""
    return read_sides(spark, data_dir, "products")
