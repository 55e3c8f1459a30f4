"""Repair the target table and keep the stored findings up to date. All keys in this module are primary keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import differing_cells
from counterpart.operators.pairing import pair_by_primary_key
from counterpart.operators.patches import (
    get_latest_fixes,
    is_valid_fix,
    is_upsert,
    build_sync_patch,
)
from counterpart.operators.sides import count_sides_by
from counterpart.operators.three_way import (
    align_versions,
    find_merge_conflicts,
    merge_rows,
)
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    broadcast_if_small,
    materialize,
    persist_as_parquet,
)
from counterpart.sources.tables import UpsertTable, VersionedTable


class SyncVerificationError(Exception):
    """Raised when the tables still differ after the patch is applied."""


def compute_findings(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rules: Rules | None = None
) -> DataFrame:
    """Return the key and ``column_name`` of each differing cell, using ``*`` for keys missing from one side."""
    pairs = pair_by_primary_key(left, right, keys, "full")
    return differing_cells(pairs, rules, unpaired_too=True).select(
        *quote_all(keys), "column_name"
    )


def synchronize(
    source: DataFrame, target: UpsertTable, patch_path: str, rules: Rules | None = None
) -> DataFrame:
    """Write, apply, verify and return the patch that syncs ``target`` with ``source``."""
    patch = persist_as_parquet(
        build_sync_patch(source, target.read(), target.keys, rules), patch_path
    )
    target.upsert(patch, target.next_version(), is_upsert())
    n_remaining = build_sync_patch(source, target.read(), target.keys, rules).count()
    if n_remaining:
        raise SyncVerificationError(f"{n_remaining} rows of {target.path} still differ")
    return patch


def merge_feed(
    table: UpsertTable, fixes: DataFrame, rejects: VersionedTable
) -> DataFrame:
    """Merge the latest fix per key into a new version of the table, and return the updated table.

    Fixes with an unknown op are written to the same version of ``rejects``. Readers see the previous
    version until the new one is complete, and a failed merge is safe to retry.
    """
    version = table.next_version()
    rejects.write(fixes.filter(~is_valid_fix()), version)
    table.upsert(get_latest_fixes(fixes, table.keys), version, is_upsert())
    return table.read()


def merge_versions(
    base: DataFrame, left: DataFrame, right: DataFrame, keys: Sequence[str], output: str
) -> DataFrame:
    """Three-way merge two versions derived from ``base`` into ``<output>/merged``, and return the result.

    On a cell or row conflict the left version takes precedence, and all three versions are recorded in
    ``<output>/conflicts``. Only conflicting or deleted keys are realigned to build that report.
    """
    merged = persist_as_parquet(
        merge_rows(align_versions(base, left, right, keys)),
        storage.join(output, "merged"),
    )
    key_columns = quote_all(keys)
    deleted_keys = base.select(*key_columns).join(merged, list(keys), "left_anti")
    candidate_keys = broadcast_if_small(
        merged.filter("n_conflicts > 0").select(*key_columns).union(deleted_keys)
    )
    filtered_versions = (
        df.join(candidate_keys, list(keys), "left_semi") for df in (base, left, right)
    )
    persist_as_parquet(
        find_merge_conflicts(align_versions(*filtered_versions, keys)),
        storage.join(output, "conflicts"),
    )
    return merged


def recompare_fixed(
    findings: VersionedTable,
    version: int,
    left: DataFrame,
    fixes: DataFrame,
    keys: Sequence[str],
    rules: Rules | None = None,
) -> DataFrame:
    """Build ``version`` of the stored :func:`compute_findings` output from the previous version and a feed of fixes.

    Each fix contains the full row, so only the fixed keys are compared and the right table is never
    read. The write is skipped if the version already exists. Returns every finding from either version
    with its ``state`` (RESOLVED, PERSISTING or NEW) and a ``was_fixed`` flag.
    """
    latest_fixes = materialize(get_latest_fixes(fixes, keys))
    fixed_keys = broadcast_if_small(latest_fixes.select(*quote_all(keys)))

    def filter_to_fixed_keys(df: DataFrame) -> DataFrame:
        return df.join(fixed_keys, list(keys), "left_semi")

    previous = findings.read(version - 1)
    unaffected = previous.join(fixed_keys, list(keys), "left_anti")
    if version not in findings.folders():
        fixed_rows = latest_fixes.filter(is_upsert()).select(*quote_all(left.columns))
        findings.write(
            unaffected.union(
                compute_findings(filter_to_fixed_keys(left), fixed_rows, keys, rules)
            ),
            version,
        )

    counts = count_sides_by(
        filter_to_fixed_keys(previous),
        filter_to_fixed_keys(findings.read(version)),
        previous.columns,
    )
    state = (
        F.when(F.col("right_rows") == 0, "RESOLVED")
        .when(F.col("left_rows") == 0, "NEW")
        .otherwise("PERSISTING")
    )
    affected = counts.select(
        *quote_all(previous.columns),
        state.alias("state"),
        F.lit(True).alias("was_fixed"),
    )
    return affected.union(unaffected.select("*", F.lit("PERSISTING"), F.lit(False)))
