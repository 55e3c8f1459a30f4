"""Compare rows by position in key order, and detect where positions are misaligned."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from counterpart.functions.rules import Rules
from counterpart.operators.cells import differing_cells
from counterpart.operators.ordering import with_running_sums
from counterpart.operators.pairing import pair_by_position
from counterpart.operators.sides import count_sides_by, rows_per_side, union_sides


def diff_cells_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str], rules: Rules | None = None
) -> DataFrame:
    """Return the differing cells of rows paired by ``row_index``. The result is empty if the row counts differ."""
    left_count, right_count = union_sides(left, right, []).agg(*rows_per_side()).first()
    if left_count != right_count:
        left, right = left.limit(0), right.limit(0)
    return differing_cells(pair_by_position(left, right, keys, left_count), rules)


def find_shift_runs(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Find maximal runs of shared primary keys whose left and right positions differ by the same nonzero ``shift``.

    The shift is the number of preceding right-only keys minus the number of preceding left-only keys.
    Shared keys with no unmatched key between them are first aggregated into segments.
    """
    left_count = F.col("left_rows")
    right_count = F.col("right_rows")
    is_shared = left_count == right_count
    increments = {
        "shift": right_count - left_count,
        "shared": is_shared.cast("int"),
        "one_sided": (~is_shared).cast("int"),
    }
    key_shifts = with_running_sums(
        count_sides_by(left, right, [key]).toDF("id", "left_rows", "right_rows"),
        [],
        ["id"],
        increments,
    )
    segments = (
        key_shifts.filter(is_shared & (F.col("shift") != 0))
        .groupBy("shift", "one_sided")
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("n_rows"),
            F.max("shared").alias("shared"),
        )
    )
    # Gaps and islands: segments form one run while the count of preceding shared keys with another shift is constant.
    running_counts = with_running_sums(
        segments, ["shift"], ["first_id"], {"same_shift": F.col("n_rows")}
    )
    runs = running_counts.groupBy("shift", F.col("shared") - F.col("same_shift")).agg(
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
        F.sum("n_rows").alias("n_rows"),
    )
    return runs.select("first_id", "last_id", "shift", "n_rows")
