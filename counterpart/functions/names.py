"""Helpers for column names that come from the data and may contain dots, spaces or backticks."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.text import fold_name


def quote(name: str) -> str:
    """Quote the name with backticks so that Spark treats it as a literal identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_all(names: Iterable[str]) -> list[str]:
    return [quote(name) for name in names]


def column(name: str) -> Column:
    """Reference a column by its literal name."""
    return F.col(quote(name))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a helper column name that does not collide with any column of ``df``, ignoring case."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def alias_columns(expressions: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in expressions.items()]


def named_struct(fields: Mapping[str, Column]) -> Column:
    return F.struct(*alias_columns(fields))


def require_columns(available: Sequence[str], required: Iterable[str]) -> None:
    """Raise ``ValueError`` if any required column is missing."""
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"unknown columns {missing}; the columns are {list(available)}"
        )


def matching_names(available: Iterable[str], name: str) -> list[str]:
    """Return all case-insensitive matches for ``name``."""
    return [
        candidate for candidate in available if fold_name(candidate) == fold_name(name)
    ]


def resolve_name(available: Sequence[str], name: str) -> str:
    """Resolve a column name case-insensitively. Raise ``ValueError`` if it is missing or ambiguous."""
    matches = matching_names(available, name)
    if len(matches) != 1:
        raise ValueError(
            f"{name!r} must match exactly one of the columns {list(available)}"
        )
    return matches[0]


def check_key_collisions(keys: Iterable[str], reserved: Collection[str]) -> None:
    """Raise ``ValueError`` if a key column collides with a reserved output column name."""
    collisions = [key for key in keys if key.lower() in reserved]
    if collisions:
        raise ValueError(
            f"the key columns {collisions} need other names, since the result has such columns of its own"
        )


def non_key_columns(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return the non-key columns in schema order. Raise ``ValueError`` if a key column is missing."""
    names = df.columns
    require_columns(names, keys)
    return [name for name in names if name not in keys]


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def all_not_null(names: Iterable[str]) -> Column:
    """Check whether all the named columns are non-null."""
    return all_of(F.isnotnull(name) for name in quote_all(names))
