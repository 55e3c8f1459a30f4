"""Row numbers and running sums over groups of any size, up to a whole table.

A window processes each group in a single task. This module range-partitions the rows instead, numbers or
sums each partition independently, and adds an offset per partition and group for the preceding rows.
The partitions are checkpointed because range boundaries are sampled: recomputing them, for example
after an executor is lost, could produce boundaries that no longer match the offsets.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    MapType,
    StructField,
    StructType,
    VariantType,
)

from counterpart.functions.names import (
    all_of,
    column,
    non_key_columns,
    quote,
    quote_all,
    unique_column_name,
)
from counterpart.operators.skew import ANY_KEY_MAY_BE_HOT, HotKeys, find_hot_keys
from counterpart.runtime.workspace import broadcast_if_small, materialize

ROW_INDEX = "row_index"

_RANGE_PARTITION_ID = "_slice"


def total_order(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """Return sort keys for the named columns such that only indistinguishable rows tie.

    The order is ascending with nulls first and NaN last. Spark sorts 0.0 and -0.0 as equal although
    they print differently, so the sign of zero is the final tiebreaker. Maps and variants are not
    orderable and are skipped.
    """
    fields = [df.schema[name] for name in names]
    double_paths = _find_field_paths(
        fields, lambda data_type: isinstance(data_type, DoubleType)
    )
    zero_signs = ", ".join(
        f"IF({path} = 0, CAST({path} AS STRING), '')" for path in double_paths
    )
    return [
        *map(F.col, _find_field_paths(fields, _is_orderable)),
        F.expr(f"concat({zero_signs})"),
    ]


def number_rows(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    name: str,
    first: int = 1,
) -> DataFrame:
    """Add column ``name`` with the row number per ``group_by``, sorted by ``order_by`` and starting at ``first``.

    With no grouping columns the whole table is numbered. The input partition id is the last range key, so
    that even a large number of duplicate rows is split across several partitions.
    """
    sort_keys = total_order(df, [*group_by, *order_by])
    return _number_in_ranges(
        df, group_by, sort_keys, [*sort_keys, F.col(_RANGE_PARTITION_ID)], name, first
    )


def index_rows(
    df: DataFrame, keys: Sequence[str], name: str = ROW_INDEX, n_rows: int | None = None
) -> DataFrame:
    """Prepend a zero-based row index, ordered by key and then by the other columns.

    Spark collects a sample of the range-partitioning expressions, so rows are partitioned by key, and by the other
    columns only within a hot key. Hot key detection is skipped if ``n_rows`` shows that the table is small.
    """
    sort_keys = total_order(df, [*keys, *non_key_columns(df, keys)])
    hot_keys = find_hot_keys(df, keys, n_rows)
    hot_range_keys = (
        [F.when(hot_keys.may_be_hot(keys), F.struct(*sort_keys, _RANGE_PARTITION_ID))]
        if hot_keys
        else []
    )
    index_column = unique_column_name(df, "_index")
    indexed = _number_in_ranges(
        df, [], sort_keys, [*map(column, keys), *hot_range_keys], index_column, first=0
    )
    return indexed.select(F.col(index_column).alias(name), *quote_all(df.columns))


def with_running_sums(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column],
    hot_keys: HotKeys = ANY_KEY_MAY_BE_HOT,
) -> DataFrame:
    """Add a running sum of each expression in ``sums``. ``order_by`` must be unique within each group.

    Each name adds two columns: ``<name>`` is the group's sum up to and including the current row, and
    ``<name>_total`` is the group total. The values must not be null. Groups that are known not to be in
    ``hot_keys`` use a regular window.
    """
    group_window = Window.partitionBy(*quote_all(group_by))
    totals = {f"{name}_total": F.sum(name).over(group_window) for name in sums}

    def sum_over(window: WindowSpec) -> dict[str, Column]:
        return {name: F.sum(name).over(window) for name in sums}

    def sum_with_window(subset: DataFrame) -> DataFrame:
        return subset.withColumns(totals).withColumns(
            sum_over(_cumulative_window(group_by, order_by))
        )

    def sum_with_range_partitions(subset: DataFrame) -> DataFrame:
        repartitioned = subset.repartitionByRange(*quote_all([*group_by, *order_by]))
        checkpointed = materialize(
            repartitioned.withColumn(_RANGE_PARTITION_ID, F.spark_partition_id())
        )
        subtotals = checkpointed.groupBy(_RANGE_PARTITION_ID, *quote_all(group_by)).agg(
            *[F.sum(name).alias(name) for name in sums]
        )
        preceding_sums = {
            f"_{name}": total - F.col(name)
            for name, total in sum_over(
                _cumulative_window(group_by, [_RANGE_PARTITION_ID])
            ).items()
        }
        offsets = subtotals.withColumns(totals | preceding_sums).drop(*sums)
        local_sums = checkpointed.withColumns(
            sum_over(_cumulative_window([_RANGE_PARTITION_ID, *group_by], order_by))
        )
        joined = _join_partition_offsets(local_sums, offsets, group_by)
        return joined.withColumns(
            {name: F.col(name) + F.col(f"_{name}") for name in sums}
        ).drop(*preceding_sums)

    return hot_keys.route(
        df.withColumns(dict(sums)), group_by, sum_with_window, sum_with_range_partitions
    )


def _number_in_ranges(
    df: DataFrame,
    group_by: Sequence[str],
    sort_keys: list[Column],
    range_keys: list[Column],
    name: str,
    first: int,
) -> DataFrame:
    """Range-partition by ``range_keys`` and number rows by ``sort_keys``. The two orderings must be consistent."""
    partitioned = materialize(
        df.withColumn(_RANGE_PARTITION_ID, F.spark_partition_id())
        .repartitionByRange(*range_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {
                _RANGE_PARTITION_ID: F.spark_partition_id(),
                name: F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned.groupBy(
        _RANGE_PARTITION_ID, *quote_all(group_by)
    ).agg(F.count("*").alias("_rows"), F.max(quote(name)).alias("_last_id"))
    last_number = F.sum("_rows").over(
        _cumulative_window(group_by, [_RANGE_PARTITION_ID])
    ) + (first - 1)
    offsets = partition_stats.select(
        _RANGE_PARTITION_ID,
        *quote_all(group_by),
        (last_number - F.col("_last_id")).alias("_offset"),
    )
    return (
        _join_partition_offsets(partitioned, offsets, group_by)
        .withColumn(name, column(name) + F.col("_offset"))
        .drop("_offset")
    )


def _find_field_paths(
    fields: Iterable[StructField], predicate: Callable[[DataType], bool]
) -> Iterator[str]:
    """Yield the quoted paths of fields whose type matches ``predicate``, recursing into non-matching structs."""
    for field in fields:
        if predicate(field.dataType):
            yield quote(field.name)
        elif isinstance(field.dataType, StructType):
            yield from (
                f"{quote(field.name)}.{path}"
                for path in _find_field_paths(field.dataType, predicate)
            )


def _is_orderable(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _is_orderable(data_type.elementType)
    return not isinstance(data_type, (MapType, VariantType))


def _cumulative_window(group_by: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*quote_all(group_by)).orderBy(*quote_all(order_by))
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _join_partition_offsets(
    partitioned: DataFrame, offsets: DataFrame, group_by: Sequence[str]
) -> DataFrame:
    """Join each row to the offsets for its partition and group, using null-safe equality."""
    join_keys = [_RANGE_PARTITION_ID, *group_by]
    offset_columns = [
        f"_carries.{quote(name)}" for name in offsets.columns if name not in join_keys
    ]
    condition = all_of(
        F.equal_null(f"_slices.{name}", f"_carries.{name}")
        for name in quote_all(join_keys)
    )
    joined = partitioned.alias("_slices").join(
        broadcast_if_small(offsets).alias("_carries"), condition
    )
    return joined.select("_slices.*", *offset_columns).drop(_RANGE_PARTITION_ID)
