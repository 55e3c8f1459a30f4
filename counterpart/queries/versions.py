"""Three-way diff and merge jobs that compare both account snapshots with their common base version."""

from pyspark.sql import DataFrame, SparkSession

from counterpart.operators.three_way import align_versions, changed_cells
from counterpart.plans.repair import merge_versions
from counterpart.queries.tables import ACCOUNT_KEY, read_accounts, read_table
from counterpart.runtime.workspace import new_scratch_path


def three_way_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cell that differs between any two versions, along with which side or sides changed it."""
    base = read_table(spark, data_dir, "accounts_base")
    return changed_cells(
        align_versions(base, *read_accounts(spark, data_dir), ACCOUNT_KEY)
    )


def three_way_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge both sides' changes and return the persisted table. Conflicts are written alongside it."""
    base = read_table(spark, data_dir, "accounts_base")
    return merge_versions(
        base,
        *read_accounts(spark, data_dir),
        ACCOUNT_KEY,
        new_scratch_path(spark, "merge")
    )
