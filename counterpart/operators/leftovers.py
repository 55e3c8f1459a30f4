"""Match rows that appear to be missing from each side but are the same record under a different id.

Rows that can be matched, here those with the same owner and amount, form a time-ordered group keyed by the
``line`` columns. The result equals greedy closest-first matching over all candidate pairs, without ever
enumerating them. A normal group is solved in a single task. A hot (skewed) group is reduced by cycling through
three exact, distributed steps until the remainder is no longer hot.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from counterpart.functions.names import column, all_not_null, quote_all
from counterpart.functions.numbers import to_cents
from counterpart.functions.times import MICROS_PER_SECOND, wall_clock_micros
from counterpart.operators import timeline
from counterpart.operators.chains import find_chained_instants
from counterpart.operators.ordering import number_rows, with_running_sums
from counterpart.operators.pairing import (
    IN_LEFT,
    is_paired,
    left_value,
    pair_by_key,
    pair_unique_keys,
    right_value,
)
from counterpart.operators.sides import (
    IS_LEFT,
    count_left,
    count_right,
    on_left,
    on_right,
)
from counterpart.operators.skew import (
    find_hot_keys,
    get_hot_key_threshold,
    salted_left_join,
)
from counterpart.runtime.workspace import (
    persist_iteration,
    materialize,
    materialize_and_count,
)

# Pickle the tile solver by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(timeline)

_ROW_COLUMNS = ["time", IS_LEFT, "id"]
_MATCH_COLUMNS = ["left_id", "right_id", "gap"]
_TILE_RESULT_SCHEMA = f"left_id bigint, right_id bigint, gap bigint, time bigint, {IS_LEFT} boolean, id bigint"


def match_leftovers(
    left: DataFrame,
    right: DataFrame,
    owner_col: str,
    id_col: str,
    amount: str,
    time_col: str,
    max_seconds: int = 600,
) -> DataFrame:
    """Match, one to one, rows whose key ``(owner_col, id_col)`` occurs once on their side and never on the other.

    Matched rows have the same owner and amount in cents and are at most ``max_seconds`` apart. The closest
    pairs are matched first, with ties broken by the smaller left id, then the smaller right id.
    """
    required_cols = quote_all([owner_col, id_col, amount, time_col])
    unpaired = pair_unique_keys(
        left.select(*required_cols), right.select(*required_cols), [owner_col, id_col]
    ).where(~is_paired())
    rows = unpaired.select(
        column(owner_col).alias("owner"),
        to_cents(F.coalesce(left_value(amount), right_value(amount))).alias("cents"),
        wall_clock_micros(
            F.coalesce(left_value(time_col), right_value(time_col))
        ).alias("time"),
        F.col(IN_LEFT).alias(IS_LEFT),
        column(id_col).alias("id"),
    )
    group_cols = ["owner", "cents"]
    matches = match_closest_first(
        rows.where(all_not_null(["cents", "time"])),
        group_cols,
        max_seconds * MICROS_PER_SECOND,
    )
    return matches.select("owner", *_MATCH_COLUMNS).toDF(
        owner_col, f"left_{id_col}", f"right_{id_col}", "gap_micros"
    )


def match_closest_first(
    rows: DataFrame, line: Sequence[str], max_gap: int
) -> DataFrame:
    """Match unioned rows with an integer ``time`` and ``id`` per group, returning ``left_id``, ``right_id``, ``gap``."""
    match_dfs = []
    rows, n_rows = materialize_and_count(rows)
    # A normal group is held in memory, so its absolute size matters regardless of the partition size.
    while hot_keys := find_hot_keys(rows, line, n_rows, partition_share=0):
        match_dfs.append(
            _match_whole_groups(rows.where(~hot_keys.may_be_hot(line)), line, max_gap)
        )
        rows = rows.where(hot_keys.may_be_hot(line))
        for step in (_match_across_borders, _match_along_chains, _match_in_tiles):
            matches, rows = step(rows, line, max_gap)
            match_dfs.append(matches)
            rows, n_rows = persist_iteration(rows)
            if n_rows < get_hot_key_threshold(rows.sparkSession):
                break
    return reduce(DataFrame.union, match_dfs, _match_whole_groups(rows, line, max_gap))


def _solve(
    tiles: DataFrame, line: Sequence[str], max_gap: int, tile_rows: int | None
) -> DataFrame:
    """Apply the tile solver to rows that are already partitioned by tile."""
    schema = StructType(
        [*tiles.select(*line).schema, *StructType.fromDDL(_TILE_RESULT_SCHEMA)]
    )
    solver = partial(
        timeline.match_tiles,
        schema=to_arrow_schema(schema),
        max_gap=max_gap,
        tile_rows=tile_rows,
    )
    sort_cols = [*line, "tile", *_ROW_COLUMNS]
    return (
        tiles.select(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(solver, schema)
    )


def _match_whole_groups(
    rows: DataFrame, line: Sequence[str], max_gap: int
) -> DataFrame:
    """Solve each group as a whole. Only groups with multiple rows on both sides go to Python, as a single tile.

    If one side has a single row, that row is matched with the best candidate on the other side.
    """
    group_window = Window.partitionBy(*line)
    current_row = F.struct("time", "id")
    min_side_count = F.least(
        count_left().over(group_window), count_right().over(group_window)
    )
    left, right = (
        F.coalesce(on_side(current_row), F.min(on_side(current_row)).over(group_window))
        for on_side in (on_left, on_right)
    )
    with_counts = rows.withColumns(
        {"fewest": min_side_count, "left": left, "right": right}
    )
    candidate = F.expr(
        "struct(abs(left.time - right.time) AS gap, left.id AS left_id, right.id AS right_id)"
    )
    best_matches = (
        with_counts.where("fewest = 1")
        .groupBy(*line)
        .agg(F.min(candidate).alias("best"))
        .select(*line, "best.*")
    )
    solver_matches = _solve(
        with_counts.where("fewest > 1").withColumn("tile", F.lit(0)),
        line,
        max_gap,
        None,
    )
    return solver_matches.select(*line, *_MATCH_COLUMNS).unionByName(
        best_matches.where(F.col("gap") <= max_gap)
    )


def _match_along_chains(
    rows: DataFrame, line: Sequence[str], max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Match chains of dependent neighbours in one step, since tiles can only resolve them sequentially."""
    instant_keys = [*line, "time", IS_LEFT]
    instants = find_chained_instants(rows, line, max_gap)
    chained = materialize(
        salted_left_join(
            rows, instants, instant_keys, find_hot_keys(rows, instant_keys), ["id"]
        )
    )
    sides = (
        chained.where(F.col(IS_LEFT) == is_left).select(*line, "pair", "id", "time")
        for is_left in (True, False)
    )
    gap = F.abs(left_value("time") - right_value("time"))
    matches = pair_by_key(*sides, [*line, "pair"]).select(
        *line, left_value("id"), right_value("id"), gap
    )
    return matches.toDF(*line, *_MATCH_COLUMNS), chained.where(F.isnull("pair")).select(
        *line, *_ROW_COLUMNS
    )


def _match_in_tiles(
    rows: DataFrame, line: Sequence[str], max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Split groups into bounded tiles and return the matches no tile boundary can affect, plus the unresolved rows."""
    tile_size = get_hot_key_threshold(rows.sparkSession)
    tiles = number_rows(rows, line, _ROW_COLUMNS, "place", first=0).withColumn(
        "tile", F.expr(f"place div {tile_size}")
    )
    solved = materialize(
        _solve(tiles.repartition(*line, "tile"), line, max_gap, tile_size)
    )
    return solved.where("gap IS NOT NULL").select(*line, *_MATCH_COLUMNS), solved.where(
        "gap IS NULL"
    ).select(*line, *_ROW_COLUMNS)


def _match_across_borders(
    rows: DataFrame, line: Sequence[str], max_gap: int
) -> tuple[DataFrame, DataFrame]:
    """Match in bulk where a run of left rows borders a run of right rows. Return the matches and remaining rows.

    Counting outwards from the border, the n-th left row matches the n-th right row, as long as neither has
    a better candidate at the far end of its run. This resolves cases that tiles cannot, such as two huge
    batches a few seconds apart. It always matches a group's closest pair, so the loop makes progress.
    """
    gap_before = F.col("time") - F.col("before.time")
    gap_after = F.col("after.time") - F.col("time")
    matchable = materialize(
        _with_neighbours(rows, line).where(F.least(gap_before, gap_after) <= max_gap)
    )

    def build_candidate(
        near_col: str, near_gap: Column, far_col: str, far_gap: Column
    ) -> Column:
        alternative = F.when(
            F.isnotnull(far_col),
            F.struct(far_gap.alias("gap"), F.col(f"{far_col}.id").alias("id")),
        )
        return F.struct(
            F.col(f"{near_col}.border").alias("border"),
            near_gap.alias("reach"),
            alternative.alias("rival"),
        )

    both_directions = F.array(
        build_candidate("before", gap_before, "after", gap_after),
        build_candidate("after", gap_after, "before", gap_before),
    )
    candidates = matchable.select(
        *line, *_ROW_COLUMNS, F.inline(both_directions)
    ).where(F.col("reach") <= max_gap)
    left_candidates, right_candidates = (
        candidates.where(F.col(IS_LEFT) == is_left).select(
            *line, "border", "reach", "id", "time", "rival"
        )
        for is_left in (True, False)
    )
    gap = F.abs(left_value("time") - right_value("time"))

    def is_better_than(alternative: Column, partner_id: Column) -> Column:
        return F.isnull(alternative) | (
            F.struct(gap.alias("gap"), partner_id.alias("id")) < alternative
        )

    is_mutual_best = is_better_than(
        left_value("rival"), right_value("id")
    ) & is_better_than(right_value("rival"), left_value("id"))
    accepted = pair_by_key(left_candidates, right_candidates, [*line, "border"]).where(
        (gap <= max_gap) & is_mutual_best
    )
    matches = materialize(
        accepted.select(*line, left_value("id"), right_value("id"), gap).toDF(
            *line, *_MATCH_COLUMNS
        )
    )
    unpivot_expr = F.stack(F.lit(2), F.lit(True), "left_id", F.lit(False), "right_id")
    matched_ids = matches.select(*line, unpivot_expr.alias(IS_LEFT, "id"))
    return matches, matchable.join(
        matched_ids, [*line, IS_LEFT, "id"], "left_anti"
    ).select(*line, *_ROW_COLUMNS)


def _with_neighbours(rows: DataFrame, line: Sequence[str]) -> DataFrame:
    """Add ``before`` and ``after``: the best opposite-side row in each direction and the ``border`` crossed to reach it.

    A run of consecutive same-side rows is identified by its side and ``stretch``, the count of earlier opposite-side rows.
    """
    is_left = F.col(IS_LEFT)
    with_counts = with_running_sums(
        rows, line, _ROW_COLUMNS, {"place": F.lit(1), "lefts": is_left.cast("int")}
    )
    with_runs = with_counts.withColumn(
        "stretch",
        F.when(is_left, F.col("place") - F.col("lefts")).otherwise(F.col("lefts")),
    )
    with_runs = materialize(with_runs.select(*line, *_ROW_COLUMNS, "place", "stretch"))
    run_keys = [*line, IS_LEFT, "stretch"]
    run_bounds = with_runs.groupBy(*run_keys).agg(
        (F.min("place") - 1).alias("start"),
        F.max("place").alias("end"),
        F.min(F.struct("time", "id")).alias("earliest"),
        F.min_by(F.struct("time", "id"), F.struct(-F.col("time"), "id")).alias(
            "latest"
        ),
    )

    def build_neighbour_lookup(
        border_col: str, row_col: str, output_col: str
    ) -> DataFrame:
        adjacent_run = (F.col(border_col) - F.col("stretch")).alias("stretch")
        nearest = F.col(row_col).withField("border", F.col(border_col))
        return run_bounds.select(
            *line, (~is_left).alias(IS_LEFT), adjacent_run, nearest.alias(output_col)
        )

    neighbours = build_neighbour_lookup("end", "latest", "before").join(
        build_neighbour_lookup("start", "earliest", "after"), run_keys, "full"
    )
    return salted_left_join(
        with_runs,
        neighbours,
        run_keys,
        find_hot_keys(with_runs, run_keys),
        spread_by=["id"],
    )
