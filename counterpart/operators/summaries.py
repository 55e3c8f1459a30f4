"""Aggregate large diffs into human-readable summaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import alias_columns, quote, quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import (
    Cell,
    any_differs,
    find_changed_rows,
    column_struct,
    compared_columns,
)
from counterpart.operators.pairing import IN_LEFT, IN_RIGHT, is_paired, left_value
from counterpart.runtime.workspace import persist_with_metrics, materialize

_VALUE_COLUMNS = ["left_value", "right_value"]


def summarize_column_mismatches(
    pairs: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Count mismatches per compared column, split into lost (right is null), filled (left is null) and changed."""

    def count_mismatches(name: str, cell: Cell) -> Column:
        differs = cell.differs()
        return column_struct(
            name,
            n_pairs=F.count("*"),
            n_mismatches=F.count_if(differs),
            n_lost=F.count_if(differs & F.isnull(cell.right)),
            n_filled=F.count_if(differs & F.isnull(cell.left)),
        )

    column_counts = [
        count_mismatches(column.name, column.cell())
        for column in compared_columns(pairs, rules)
    ]
    return (
        pairs.filter(is_paired())
        .agg(F.array(*column_counts).alias("columns"))
        .select(F.inline("columns"))
        .withColumn(
            "n_changed", F.col("n_mismatches") - F.col("n_lost") - F.col("n_filled")
        )
        .withColumn("mismatch_rate", F.try_divide("n_mismatches", "n_pairs"))
    )


def count_mismatch_patterns(
    pairs: DataFrame, owner_column: str, rules: Rules | None = None
) -> DataFrame:
    """Return the pair count, distinct ``owner_column`` count and share for each ``pattern`` of mismatched columns."""
    grouped = find_changed_rows(pairs, rules).groupBy(
        F.col("differing_columns").alias("pattern")
    )
    pattern_counts = grouped.agg(
        F.count("*").alias("n_pairs"),
        F.count_distinct(quote(owner_column)).alias("n_owners"),
    )
    pattern_counts, metrics = persist_with_metrics(
        pattern_counts, {"n_pairs": F.sum("n_pairs")}
    )
    return pattern_counts.withColumn(
        "share", F.col("n_pairs") / F.lit(metrics["n_pairs"])
    )


def get_top_substitutions(cells: DataFrame, per_column: int = 10) -> DataFrame:
    """Return each column's most frequent value substitutions, with their ``share`` of its mismatches."""
    counts = cells.groupBy("column_name", *_VALUE_COLUMNS).agg(
        F.count("*").alias("n_cells")
    )
    top_df = _top_per_column(
        counts, [F.desc("n_cells"), *_VALUE_COLUMNS], per_column, total=F.sum("n_cells")
    )
    share = F.col("n_cells") / F.col("n_total")
    return top_df.select(
        "column_name", "rank", *_VALUE_COLUMNS, "n_cells", share.alias("share")
    )


def get_first_mismatches(cells: DataFrame, per_column: int = 20) -> DataFrame:
    """Return each column's first mismatches in key order, with its total mismatch count as ``n_total``."""
    key_columns = quote_all(
        name for name in cells.columns if name not in ("column_name", *_VALUE_COLUMNS)
    )
    top_df = _top_per_column(cells, key_columns, per_column, total=F.count("*"))
    return top_df.select(
        "column_name", "rank", *key_columns, *_VALUE_COLUMNS, "n_total"
    )


def _top_per_column(
    df: DataFrame, order_by: list[Column | str], limit: int, total: Column
) -> DataFrame:
    """Return the top rows per ``column_name`` with their ``rank`` and the ``total`` aggregate over the whole group.

    Spark applies the ``row_number`` limit within each partition before the shuffle, so no single task
    receives all rows for a column. The broadcast totals have only one row per column.
    """
    df = materialize(df)
    totals = df.groupBy("column_name").agg(total.alias("n_total"))
    ranked_df = df.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("column_name").orderBy(*order_by)),
    )
    return ranked_df.filter(F.col("rank") <= limit).join(
        F.broadcast(totals), "column_name"
    )


def _count_mismatched_rows(
    pairs: DataFrame, group_by: Mapping[str, Column], rules: Rules | None
) -> DataFrame:
    """Compute ``n_rows``, ``n_unpaired`` and ``n_changed`` for each group of left rows."""
    grouped = pairs.filter(IN_LEFT).groupBy(*alias_columns(group_by))
    return grouped.agg(
        F.count("*").alias("n_rows"),
        F.count_if(~F.col(IN_RIGHT)).alias("n_unpaired"),
        F.count_if(F.col(IN_RIGHT) & any_differs(pairs, rules)).alias("n_changed"),
    )


def build_mismatch_cube(
    pairs: DataFrame, dimensions: Mapping[str, Column], rules: Rules | None = None
) -> DataFrame:
    """Count unpaired and changed left rows for every combination of dimensions. ``pairs`` must include unpaired rows.

    ``level`` names each row's grouping set, such as MONTH_CHANNEL, MONTH or ALL, which distinguishes
    a subtotal from a group whose dimension value is null.
    """
    grouping_label = F.concat_ws(
        "_",
        *[F.when(F.grouping(quote(name)) == 0, name.upper()) for name in dimensions]
    )
    count_columns = ["n_rows", "n_unpaired", "n_changed"]
    cube = _count_mismatched_rows(pairs, dimensions, rules).cube(*quote_all(dimensions))
    totals = cube.agg(
        grouping_label.alias("level"),
        *[F.sum(name).alias(name) for name in count_columns]
    )
    level = F.when(F.col("level") == "", "ALL").otherwise(F.col("level"))
    fault_rate = (F.col("n_unpaired") + F.col("n_changed")) / F.col("n_rows")
    return totals.select(
        level.alias("level"),
        *quote_all(dimensions),
        *count_columns,
        fault_rate.alias("fault_rate")
    )


def detect_outlier_days(
    pairs: DataFrame,
    time_column: str,
    mad_threshold: float = 5,
    rules: Rules | None = None,
) -> DataFrame:
    """Compute the rate of unpaired or changed left rows per day of ``time_column``, flagging outliers as ``unusual``.

    A day is an outlier if its rate is more than ``mad_threshold`` median absolute deviations (MAD) above the
    median daily rate, a baseline that is robust to the outages themselves. ``pairs`` must include unpaired
    rows. The unpartitioned window holds only one row per calendar day, regardless of table size.
    """
    daily_counts = _count_mismatched_rows(
        pairs, {"day": left_value(time_column).cast("date")}, rules
    ).filter(F.isnotnull("day"))
    global_window = Window.partitionBy()
    rate = F.col("rate_ppm")
    median = F.col("median_ppm")
    return (
        daily_counts.select(
            "day",
            "n_rows",
            (F.col("n_unpaired") + F.col("n_changed")).alias("n_faulty"),
        )
        .withColumn("rate_ppm", F.expr("n_faulty * 1000000 div n_rows"))
        .withColumn("median_ppm", F.median(rate).over(global_window))
        .withColumn("spread_ppm", F.median(F.abs(rate - median)).over(global_window))
        .withColumn("unusual", rate > median + mad_threshold * F.col("spread_ppm"))
    )
