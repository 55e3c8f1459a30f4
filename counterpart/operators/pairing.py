"""Deciding which left row is compared with which right row.

Every function returns *pairs*: a DataFrame with the columns that identify a pair, the flags
``in_left`` and ``in_right``, and the structs ``left_row`` and ``right_row`` with the values to compare.
All values of an absent side are null. Both tables must have the same column names and types;
:mod:`counterpart.operators.schemas` brings them there.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from counterpart.functions.names import (
    column,
    named_struct,
    all_not_null,
    non_key_columns,
    quote,
    quote_all,
    check_key_collisions,
)
from counterpart.operators.ordering import (
    ROW_INDEX,
    index_rows,
    number_rows,
    total_order,
)
from counterpart.operators.sides import (
    IS_LEFT,
    on_left,
    on_right,
    rows_per_side,
    union_sides,
)
from counterpart.operators.skew import find_hot_keys
from counterpart.runtime.concurrency import run_concurrently
from counterpart.runtime.workspace import (
    get_broadcast_threshold,
    persist_with_metrics,
    estimate_size_bytes,
)

LEFT_ROW, RIGHT_ROW = "left_row", "right_row"
IN_LEFT, IN_RIGHT = "in_left", "in_right"
OCCURRENCE = "occurrence"

_SIDE_COLUMNS = (IN_LEFT, IN_RIGHT, LEFT_ROW, RIGHT_ROW)
PAIR_COLUMNS = (*_SIDE_COLUMNS, OCCURRENCE, ROW_INDEX)
# A row's values as one struct, which shuffles and windows move as a whole however many columns there are.
_ROW = "_row"
# False sorts first, so this flag puts a left row before its partner.
_IS_RIGHT = "_is_right"


def left_value(name: str) -> Column:
    """The left row's value in the named column."""
    return F.col(f"{LEFT_ROW}.{quote(name)}")


def right_value(name: str) -> Column:
    """The right row's value in the named column."""
    return F.col(f"{RIGHT_ROW}.{quote(name)}")


def is_paired() -> Column:
    """Whether both rows are present."""
    return F.col(IN_LEFT) & F.col(IN_RIGHT)


def pair_id_columns(pairs: DataFrame) -> list[str]:
    """The columns that say which pair a row of ``pairs`` is."""
    return [name for name in pairs.columns if name not in _SIDE_COLUMNS]


def pair_by_primary_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pair two tables in which no key repeats. ``how`` is the join type.

    ``carry`` names columns that only the right table has and that are kept beside the key.
    """
    values = quote_all(_value_columns(left, keys))
    flagged_left = left.withColumn("_in_left", F.lit(True)).alias("_left")
    flagged_right = right.withColumn("_in_right", F.lit(True)).alias("_right")
    return flagged_left.join(flagged_right, list(keys), how).select(
        *quote_all([*keys, *carry]),
        F.isnotnull("_in_left").alias(IN_LEFT),
        F.isnotnull("_in_right").alias(IN_RIGHT),
        F.struct(*[f"_left.{name}" for name in values]).alias(LEFT_ROW),
        F.struct(*[f"_right.{name}" for name in values]).alias(RIGHT_ROW),
    )


def pair_with_reference(
    trusted: DataFrame | Callable[[DataFrame], DataFrame],
    batch: DataFrame,
    keys: Sequence[str],
    carry: Sequence[str] = (),
) -> DataFrame:
    """Every row of a ``batch`` (right) with the row of its primary key in a far larger table (left), if there is one.

    Instead of that table, a function may be given that selects the part of it which a batch needs. The batch's
    key range is pushed down to the scan. Unless its keys are too many to broadcast, only their rows are shuffled.
    """
    key_schema = batch.select(*quote_all(keys)).schema
    first_key = column(keys[0])
    measures = {"key_bytes": estimate_size_bytes(key_schema)}
    if isinstance(key_schema[0].dataType, (IntegralType, StringType)):
        measures |= {"lowest": F.min(first_key), "highest": F.max(first_key)}
    batch, measured = persist_with_metrics(batch, measures)
    if callable(trusted):
        trusted = trusted(batch)
    if "lowest" in measured:
        trusted = trusted.filter(
            first_key.between(measured["lowest"], measured["highest"])
        )
    if measured["key_bytes"] <= get_broadcast_threshold(batch.sparkSession):
        trusted = trusted.join(
            F.broadcast(batch.select(*quote_all(keys))), list(keys), "left_semi"
        )
    return pair_by_primary_key(trusted, batch, keys, "right", carry)


def pair_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    keep_unpaired: bool = False,
    null_keys_pair: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Pair rows one to one on a key that may repeat or hold nulls.

    Within a key each side's rows are numbered from 1 (``occurrence``) in the order of their other
    columns, and equal numbers pair. A key with a null pairs with nothing unless ``null_keys_pair``.

    Ordinary keys cost one shuffle for both tables together. Hot keys are numbered in slices and then
    paired by key and occurrence, so no task ever holds all of one. Finding them takes a pass over the
    keys, which small tables are spared if ``n_rows``, the rows of both together, is known.
    """
    key_columns = quote_all(keys)
    values = F.struct(*quote_all(_value_columns(left, keys)))
    rows = union_sides(left, right).select(
        *key_columns, (~F.col(IS_LEFT)).alias(_IS_RIGHT), values.alias(_ROW)
    )
    ids = [*key_columns, OCCURRENCE]
    slot: list[Column | str] = list(ids)
    if not null_keys_pair and keep_unpaired:
        # True for every row except the left ones with a null in their key, which keeps those from the right ones.
        slot.append(all_not_null(keys) | F.col(_IS_RIGHT))
    elif not null_keys_pair:
        rows = rows.filter(all_not_null(keys))

    def in_one_task(part: DataFrame) -> DataFrame:
        # With the key's hash in front, the sorts settle nearly every comparison on their 8-byte prefix.
        gathered = part.repartition(*key_columns).withColumn(
            "_hash", F.xxhash64(*key_columns)
        )
        one_side = Window.partitionBy("_hash", *key_columns, _IS_RIGHT).orderBy(
            *total_order(part, [_ROW])
        )
        numbered = gathered.withColumn(
            OCCURRENCE, F.row_number().over(one_side).cast("bigint")
        )
        return _pivot_to_pairs(numbered, ["_hash", *slot], ids, keep_unpaired)

    def in_slices(part: DataFrame) -> DataFrame:
        return _pivot_to_pairs(
            number_rows(part, [*keys, _IS_RIGHT], [_ROW], OCCURRENCE),
            slot,
            ids,
            keep_unpaired,
        )

    return find_hot_keys(rows, keys, n_rows).route(rows, keys, in_one_task, in_slices)


def pair_by_position(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Sort each table by key, then by its other columns, and pair the rows of equal ``row_index``.

    The keys need not agree: a pair is named by its left key, and the key columns are among the values
    to compare. Rows beyond the end of the shorter table are left out. ``n_rows`` is the longer one's, if known.
    """
    check_key_collisions(keys, PAIR_COLUMNS)

    def numbered(side: DataFrame) -> DataFrame:
        return index_rows(side, keys, "_index", n_rows)

    pairs = pair_by_primary_key(
        *run_concurrently(left.sparkSession, numbered, [left, right]), ["_index"]
    )
    return pairs.select(
        F.col("_index").alias(ROW_INDEX),
        *[left_value(key).alias(key) for key in keys],
        *_SIDE_COLUMNS,
    )


def pair_unique_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row, paired or not, for each key without nulls that neither table has more than once."""
    values = _value_columns(left, keys)

    def only_row(on_side: Callable[[Column], Column]) -> Column:
        return named_struct(
            {name: F.first(on_side(column(name)), ignorenulls=True) for name in values}
        )

    per_key = (
        union_sides(left, right).filter(all_not_null(keys)).groupBy(*quote_all(keys))
    )
    merged = per_key.agg(
        *rows_per_side(),
        only_row(on_left).alias(LEFT_ROW),
        only_row(on_right).alias(RIGHT_ROW),
    )
    return merged.filter("left_rows <= 1 AND right_rows <= 1").select(
        *quote_all(keys),
        (F.col("left_rows") == 1).alias(IN_LEFT),
        (F.col("right_rows") == 1).alias(IN_RIGHT),
        LEFT_ROW,
        RIGHT_ROW,
    )


def _value_columns(table: DataFrame, keys: Sequence[str]) -> list[str]:
    """The columns outside the key. Those may have any name, but a key stands beside the pairs' own columns."""
    check_key_collisions(keys, PAIR_COLUMNS)
    return non_key_columns(table, keys)


def _pivot_to_pairs(
    rows: DataFrame,
    slot: Sequence[Column | str],
    ids: Sequence[str],
    keep_unpaired: bool,
) -> DataFrame:
    """Turn stacked rows into pairs, given a ``slot`` that holds at most one row of each side."""
    left_first = Window.partitionBy(*slot).orderBy(_IS_RIGHT)
    zipped = rows.withColumns(
        {
            "_next": F.lead(_ROW).over(left_first),
            "_previous": F.lag(_IS_RIGHT).over(left_first),
        }
    )
    return zipped.filter(
        "_previous IS NULL" if keep_unpaired else "_next IS NOT NULL"
    ).selectExpr(
        *ids,
        f"NOT {_IS_RIGHT} AS {IN_LEFT}",
        f"{_IS_RIGHT} OR _next IS NOT NULL AS {IN_RIGHT}",
        f"IF({_IS_RIGHT}, NULL, {_ROW}) AS {LEFT_ROW}",
        f"IF({_IS_RIGHT}, {_ROW}, _next) AS {RIGHT_ROW}",
    )
