"""Compare two tables and produce a verdict."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from counterpart.functions.digests import multiset_digest
from counterpart.functions.names import (
    alias_columns,
    quote_all,
    require_columns,
    resolve_name,
    unique_column_name,
)
from counterpart.functions.rules import Rules
from counterpart.operators.cells import (
    all_findings,
    resolve_column_rules,
    differing_cells,
    skipped_columns,
)
from counterpart.operators.keys import missing_keys
from counterpart.operators.pairing import (
    OCCURRENCE,
    PAIR_COLUMNS,
    ROW_INDEX,
    pair_by_key,
    pair_by_position,
)
from counterpart.operators.schemas import (
    conform_by_name,
    conform_by_position,
    widen_numbers,
)
from counterpart.operators.sides import IS_LEFT, union_sides
from counterpart.runtime.workspace import persist_with_metrics

MATCH = "MATCH"
MISMATCH = "MISMATCH"
COUNT_MISMATCH = "COUNT_MISMATCH"
ERROR = "ERROR"
NOT_COMPARED = "NOT_COMPARED"

_FINDING_COLUMNS = (
    "kind",
    "column_name",
    "left_value",
    "right_value",
    "missing_from",
    *PAIR_COLUMNS,
)


class Verdict(NamedTuple):
    """Status and metrics from :func:`compare_tables`. Metrics that do not apply to the status are None."""

    status: str
    count1: int | None = None
    count2: int | None = None
    n_mismatches: int | None = None
    only_in_1: int | None = None
    only_in_2: int | None = None


class KeyedVerdict(NamedTuple):
    """Status and metrics from :func:`compare_tables_by_key`.

    ``n_changed`` counts row pairs; ``n_mismatches`` counts cells.
    """

    status: str
    n_pairs: int | None = None
    unpaired_1: int | None = None
    unpaired_2: int | None = None
    n_changed: int | None = None
    n_mismatches: int | None = None


@dataclass(frozen=True)
class Comparison:
    """A verdict and its supporting findings."""

    verdict: Verdict | KeyedVerdict
    # Already materialized, so reading it again is cheap.
    findings: DataFrame
    # Columns excluded from the comparison because of their data type.
    skipped_columns: list[str]
    # Columns on each side with no matching column on the other.
    only_left: Sequence[str] = ()
    only_right: Sequence[str] = ()


@dataclass(frozen=True)
class Side:
    """A table with its row count and, if already computed, a digest of its keys."""

    rows: DataFrame
    count: int = 0
    key_digest: str | None = None

    @staticmethod
    def measures(keys: Sequence[str]) -> dict[str, Column]:
        """Return the aggregate expressions for ``count`` and, if keys are given, ``key_digest``."""
        return {"count": F.count("*")} | (
            {"key_digest": multiset_digest(keys)} if keys else {}
        )


def verdict_schema(verdict_type: type[Verdict] | type[KeyedVerdict]) -> str:
    """Return the DDL schema for a dataset name followed by the verdict's fields."""
    return ", ".join(
        [
            "dataset string",
            "status string",
            *(f"{name} bigint" for name in verdict_type._fields[1:]),
        ]
    )


def format_verdict(verdict: Verdict | KeyedVerdict) -> str:
    """Format a verdict as its status followed by its non-null metrics."""
    metrics = [
        f"{name}={value}"
        for name, value in verdict._asdict().items()
        if isinstance(value, int)
    ]
    return " ".join([verdict.status, *metrics])


def compare_tables(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rules: Rules | None = None,
    output: str | None = None,
    *,
    by_name: bool = False,
) -> Comparison:
    """Compare row counts, then find missing keys if the counts differ or differing cells if they match.

    Columns are matched by position unless ``by_name`` is set, and take the left table's names and types. Where
    precision matters, numbers are compared in the wider type. Key, rule and column names are case-insensitive.

    With unequal counts, the findings are ``missing_from`` and the key of each row whose key is absent from the other
    side. With equal counts, rows are paired by position in key order, and the findings are the left key,
    ``column_name``, ``left_value`` and ``right_value`` of each differing cell. A key column whose name collides with
    a findings column is prefixed with ``key_``. If ``output`` is given, the findings are written there as Parquet.
    """
    aligned = _validate_and_align(left, right, keys, rules, by_name)
    sides = _measure_sides(aligned.left, aligned.right, aligned.keys)
    return replace(
        compare_sides(*sides, aligned.keys, aligned.rules, output), **aligned.unmatched
    )


def compare_tables_by_key(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rules: Rules | None = None,
    output: str | None = None,
    *,
    by_name: bool = False,
) -> Comparison:
    """Compare rows by key regardless of row counts, so a missing row does not hide or shift cell differences.

    The findings include both differing cells and unpaired rows, distinguished by ``kind``.
    Columns are matched as in :func:`compare_tables`.
    """
    aligned = _validate_and_align(left, right, keys, rules, by_name)
    sides = Side(aligned.left, left.count()), Side(aligned.right, right.count())
    return replace(
        compare_sides_by_key(*sides, aligned.keys, aligned.rules, output),
        **aligned.unmatched,
    )


def compare_sides(
    left: Side,
    right: Side,
    keys: Sequence[str],
    rules: Rules | None = None,
    output: str | None = None,
) -> Comparison:
    """Like :func:`compare_tables`, for sides with the same schema and precomputed row counts.

    If both sides have the same multiset of keys (the common case), pairing by key produces the same
    pairs as pairing by position and avoids a global sort.
    """
    skipped = skipped_columns(left.rows.schema, rules)
    if left.count != right.count:
        metrics = {
            "only_in_1": F.count_if(F.col("missing_from") == "right"),
            "only_in_2": F.count_if(F.col("missing_from") == "left"),
        }
        missing, counts = persist_with_metrics(
            missing_keys(left.rows, right.rows, keys), metrics, output
        )
        return Comparison(
            Verdict(COUNT_MISMATCH, left.count, right.count, **counts), missing, skipped
        )

    if left.count and left.key_digest is None:
        left, right = _measure_sides(left.rows, right.rows, keys)
    if left.key_digest == right.key_digest:
        pairs = pair_by_key(
            left.rows,
            right.rows,
            keys,
            null_keys_pair=True,
            n_rows=left.count + right.count,
        )
        cells = differing_cells(pairs.drop(OCCURRENCE), _drop_key_rules(rules, keys))
    else:
        cells = differing_cells(
            pair_by_position(left.rows, right.rows, keys, left.count).drop(ROW_INDEX),
            rules,
        )
    cells, counts = persist_with_metrics(cells, {"n_mismatches": F.count("*")}, output)
    status = MISMATCH if counts["n_mismatches"] else MATCH
    return Comparison(
        Verdict(status, left.count, right.count, **counts), cells, skipped
    )


def compare_sides_by_key(
    left: Side,
    right: Side,
    keys: Sequence[str],
    rules: Rules | None = None,
    output: str | None = None,
) -> Comparison:
    """Like :func:`compare_tables_by_key`, for sides with the same schema and precomputed row counts."""
    skipped = skipped_columns(left.rows.schema, rules)
    pairs = pair_by_key(
        left.rows, right.rows, keys, keep_unpaired=True, n_rows=left.count + right.count
    )
    kind_by_metric = {
        "unpaired_1": "ONLY_LEFT",
        "unpaired_2": "ONLY_RIGHT",
        "n_mismatches": "CELL",
    }
    metrics = {
        name: F.count_if(F.col("kind") == kind) for name, kind in kind_by_metric.items()
    }
    findings, counts = persist_with_metrics(
        all_findings(pairs, _drop_key_rules(rules, keys)), metrics, output
    )

    changed_pairs = (
        findings.filter("kind = 'CELL'").select(*quote_all(keys), OCCURRENCE).distinct()
    )
    verdict = KeyedVerdict(
        status=MISMATCH if any(counts.values()) else MATCH,
        n_pairs=left.count - counts["unpaired_1"],
        n_changed=changed_pairs.count() if counts["n_mismatches"] else 0,
        **counts,
    )
    return Comparison(verdict, findings, skipped)


def _measure_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[Side, Side]:
    metrics_df = (
        union_sides(left, right, keys)
        .groupBy(IS_LEFT)
        .agg(*alias_columns(Side.measures(keys)))
    )
    metrics_by_side = {is_left: metrics for is_left, *metrics in metrics_df.collect()}
    return Side(left, *metrics_by_side.get(True, ())), Side(
        right, *metrics_by_side.get(False, ())
    )


def _drop_key_rules(rules: Rules | None, keys: Sequence[str]) -> Rules:
    """Drop the rules for key columns, since rows paired by key already have equal keys."""
    return {name: rule for name, rule in (rules or {}).items() if name not in keys}


class _AlignedTables(NamedTuple):
    """Two tables with a common schema, the keys and rules resolved against it, and the unmatched columns."""

    left: DataFrame
    right: DataFrame
    keys: list[str]
    rules: Rules
    unmatched: dict[str, list[str]]


def _validate_and_align(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    rules: Rules | None,
    by_name: bool,
) -> _AlignedTables:
    """Validate the arguments up front and align both tables to the same column names and types."""
    if not keys:
        raise ValueError("at least one key column is needed")
    keys = list(dict.fromkeys(resolve_name(left.columns, key) for key in keys))
    rules = {
        resolve_name(left.columns, name): rule for name, rule in (rules or {}).items()
    }
    if by_name:
        conformed = conform_by_name(left, right, rules)
        unmatched = {
            "only_left": conformed.only_left,
            "only_right": conformed.only_right,
        }
        left, right = conformed.left, conformed.right
    elif len(right.columns) < len(left.columns):
        raise ValueError(
            f"the right table lacks a column for each of {left.columns[len(right.columns) :]}"
        )
    else:
        unmatched = {"only_left": [], "only_right": right.columns[len(left.columns) :]}
        left, right = widen_numbers(left, right, rules)
        right = conform_by_position(right, left.schema)
    require_columns(left.columns, keys)
    resolve_column_rules(left.schema, rules)

    renames = {name: name for name in left.columns}
    renames |= {
        key: unique_column_name(left, f"key_{key}")
        for key in keys
        if key.lower() in _FINDING_COLUMNS
    }
    renamed_rules = {renames[name]: rule for name, rule in rules.items()}
    left, right = left.toDF(*renames.values()), right.toDF(*renames.values())
    return _AlignedTables(
        left, right, [renames[key] for key in keys], renamed_rules, unmatched
    )
