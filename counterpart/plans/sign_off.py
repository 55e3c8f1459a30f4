"""Run a migration's final reconciliation, reporting what is still open after fixes, ID remappings and reviews."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.names import column, quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import differing_cells, row_status
from counterpart.operators.moves import pair_across_moves, resolve_moves
from counterpart.operators.patches import get_latest_fixes, is_upsert
from counterpart.operators.reviews import HARMLESS, get_latest_reviews
from counterpart.runtime import storage
from counterpart.runtime.workspace import (
    broadcast_if_small,
    persist_with_metrics,
    materialize,
    create_small_df,
    persist_as_parquet,
)

SETTLED = ("SAME", "ACCEPTED")
OPEN = ("CHANGED", "MISSING", "MERGED", "EXTRA")


@dataclass(frozen=True)
class SignOff:
    """Sign-off result: whether it passed (no open rows), the row count per status, and each row's status."""

    passed: bool
    counts: dict[str, int]
    # Columns: ``left_id``, ``right_id``, ``status`` and ``n_differing``.
    statuses: DataFrame


def sign_off(
    left: DataFrame,
    right: DataFrame,
    key: str,
    fixes: DataFrame,
    moves: DataFrame,
    reviews: DataFrame,
    output: str,
    rules: Rules | None = None,
) -> SignOff:
    """Apply fixes to ``right``, compare it with ``left``, and write ``open_rows``, ``changed_cells`` and ``summary``.

    Each left row is matched on its primary key, falling back to its remapped key from ``moves``. It is MISSING if it
    has no match and MERGED if another left row has the same match. A difference is ACCEPTED if the latest conclusive
    review marks it harmless and no fix was issued afterwards; otherwise it is CHANGED. Unmatched right rows are EXTRA.
    """
    latest_fixes = materialize(get_latest_fixes(fixes, [key]))
    fixed_rows = latest_fixes.filter(is_upsert()).select(*quote_all(right.columns))
    right = right.join(
        broadcast_if_small(latest_fixes.select(column(key))), key, "left_anti"
    ).unionByName(fixed_rows)
    left_ids, right_ids = (df.select(column(key).alias("id")) for df in (left, right))
    resolved_moves = materialize(_resolve_missing_id_moves(moves, left_ids, right_ids))
    match_counts = (
        left_ids.union(resolved_moves.select("final_id")).groupBy("id").count()
    )
    # Right IDs matched by zero or multiple left rows.
    anomalous_ids = materialize(
        right_ids.join(match_counts, "id", "left").filter("NOT count <=> 1")
    )

    def pair_with_right(df: DataFrame) -> DataFrame:
        id_renames = {key: "left_id", "target_id": "right_id"}
        return pair_across_moves(df, right, key, resolved_moves).withColumnsRenamed(
            id_renames
        )

    classified = materialize(
        _mark_merges(
            row_status(pair_with_right(left), rules),
            resolved_moves,
            anomalous_ids.filter("count > 1"),
        )
    )
    reviewed = _apply_reviews(
        classified.filter("status = 'CHANGED'"), reviews, latest_fixes, key
    )
    extra = anomalous_ids.filter("count IS NULL").select(
        F.col("id").alias("right_id"), F.lit("EXTRA").alias("status")
    )
    statuses = (
        classified.filter("status != 'CHANGED'")
        .union(reviewed)
        .unionByName(extra, allowMissingColumns=True)
    )
    metrics = {name: F.count_if(F.col("status") == name) for name in SETTLED + OPEN}
    statuses, counts = persist_with_metrics(statuses, metrics)
    result = SignOff(not any(counts[name] for name in OPEN), counts, statuses)

    changed_keys = broadcast_if_small(
        statuses.filter("status = 'CHANGED'").select(F.col("left_id").alias(key))
    )
    _write_sign_off(
        result,
        differing_cells(
            pair_with_right(left.join(changed_keys, key, "left_semi")), rules
        ),
        output,
    )
    return result


def _resolve_missing_id_moves(
    moves: DataFrame, left_ids: DataFrame, right_ids: DataFrame
) -> DataFrame:
    """Return the resolved moves for left IDs that are missing from the right table."""
    missing_ids = left_ids.join(right_ids, "id", "left_anti").toDF("old_id")
    return (
        resolve_moves(moves)
        .filter("NOT circular")
        .join(missing_ids, "old_id", "left_semi")
    )


def _mark_merges(
    statuses: DataFrame, resolved_moves: DataFrame, shared_ids: DataFrame
) -> DataFrame:
    """Return each left row's pre-review status, marking rows whose right ID is in ``shared_ids`` as MERGED."""
    moves_to_shared = resolved_moves.join(
        shared_ids, F.col("final_id") == F.col("id"), "left_semi"
    )
    merged_left_ids = broadcast_if_small(
        moves_to_shared.select("old_id").union(shared_ids.select("id"))
    )
    is_missing = F.col("status") == "ONLY_LEFT"
    status = (
        F.when(is_missing, "MISSING")
        .when(F.isnotnull("old_id"), "MERGED")
        .otherwise(F.col("status"))
    )
    return statuses.join(
        merged_left_ids, F.col("left_id") == F.col("old_id"), "left"
    ).select(
        "left_id",
        F.when(~is_missing, F.col("right_id")).alias("right_id"),
        status.alias("status"),
        "n_differing",
    )


def _apply_reviews(
    changed: DataFrame, reviews: DataFrame, latest_fixes: DataFrame, key: str
) -> DataFrame:
    latest_reviews = get_latest_reviews(reviews, [key]).withColumnRenamed(
        key, "left_id"
    )
    fix_times = latest_fixes.select(column(key).alias("right_id"), "issued_at")
    is_accepted = (F.col("verdict") == HARMLESS) & (
        F.isnull("issued_at") | (F.col("reviewed_at") >= F.col("issued_at"))
    )
    joined = changed.join(latest_reviews, "left_id", "left").join(
        fix_times, "right_id", "left"
    )
    return joined.withColumn(
        "status", F.when(is_accepted, "ACCEPTED").otherwise("CHANGED")
    ).select(*changed.columns)


def _write_sign_off(result: SignOff, cells: DataFrame, output: str) -> None:
    """Write the sign-off tables. The summary is written last so that it acts as a completion marker."""
    persist_as_parquet(
        result.statuses.filter(F.col("status").isin(*OPEN)),
        storage.join(output, "open_rows"),
    )
    persist_as_parquet(cells, storage.join(output, "changed_cells"))
    summary = [
        (status, count, result.passed) for status, count in result.counts.items()
    ]
    schema = "status string, n_rows bigint, passed boolean"
    persist_as_parquet(
        create_small_df(cells.sparkSession, summary, schema),
        storage.join(output, "summary"),
    )
