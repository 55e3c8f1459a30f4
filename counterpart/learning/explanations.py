"""Learn short predicates on row values that explain where each column's mismatches occur.

A rule has at most one category value and one range, such as ``channel = 'cash' AND posted_at >=
'2024-04-01'``. Rules are learned by sequential covering: each pass finds every column's best rule and
excludes the rows that it covers. All passes read one pre-aggregated counts table, not the source rows.
"""

import datetime
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from counterpart.functions.barriers import evaluate_once
from counterpart.functions.names import any_of
from counterpart.functions.numbers import is_valid_amount
from counterpart.functions.rules import Rules
from counterpart.operators.cells import compared_columns
from counterpart.operators.pairing import is_paired, left_value
from counterpart.runtime.workspace import materialize, create_small_df

RESULT_SCHEMA = (
    "column_name string, rank int, rule string, n_pairs bigint, n_mismatches bigint, "
    "mismatch_rate double, rate_elsewhere double"
)
# Log-likelihood penalty for each of a rule's two conditions, set high enough to reject gains due to chance.
_CONDITION_PENALTY = 12.0
_COUNT_COLUMNS = ("pairs", "faults")


@dataclass(frozen=True)
class Axis:
    """An ordered feature discretized into integer bins (``step``). ``bound(k)`` formats the lower bound of bin k."""

    label: str
    step: Column
    bound: Callable[[int], str]


def by_day(name: str) -> Axis:
    """Bin the left row's timestamp column ``name`` by calendar day."""
    epoch = datetime.date(1970, 1, 1)
    epoch_day = F.unix_date(left_value(name).cast("date"))
    return Axis(name, epoch_day, lambda day: f"'{epoch + datetime.timedelta(day)}'")


def by_magnitude(name: str) -> Axis:
    """Bin the left row's amount column ``name`` by order of magnitude. Absolute values below 1 share one bin."""
    abs_value = F.abs(left_value(name))
    exponent = (
        F.when(abs_value < 1, -1)
        .when(is_valid_amount(abs_value), F.floor(F.log10(abs_value)))
        .when(F.isnotnull(abs_value), 12)
    )
    return Axis(f"abs({name})", exponent, lambda bin_index: str(10**bin_index))


def explain_mismatches(
    pairs: DataFrame,
    categories: Sequence[str],
    axes: Sequence[Axis],
    rules_per_column: int = 3,
    rules: Rules | None = None,
) -> DataFrame:
    """For each column, find up to ``rules_per_column`` left-row predicates with a much higher mismatch rate.

    ``n_pairs`` and ``n_mismatches`` count the pairs that match a ``rule`` and no rule of lower ``rank``.
    ``rate_elsewhere`` is the mismatch rate of the pairs that remain unexplained after that rule.
    """
    columns = compared_columns(pairs, rules)
    # Index 0 of both arrays is a constant sentinel meaning "no condition of this kind".
    category_values = F.array(
        F.lit(""), *[left_value(name).cast("string") for name in categories]
    )
    bins = F.array(F.lit(0), *[axis.step.cast("int") for axis in axes])
    mismatch_counts = F.array(
        *[F.count_if(column.cell().differs()) for column in columns]
    )
    grouped = pairs.filter(is_paired()).groupBy(
        category_values.alias("values"), bins.alias("steps")
    )
    counts = materialize(
        grouped.agg(F.count("*").alias("pairs"), mismatch_counts.alias("faults"))
    )

    predicates: dict[int, list[Column]] = defaultdict(list)
    active_columns, learned_rules = range(len(columns)), []
    for rank in range(1, rules_per_column + 1):
        if not active_columns:
            break
        best_rules = _select_best_rules(
            _count_unexplained(
                counts, {index: any_of(predicates[index]) for index in active_columns}
            )
        ).collect()
        for rule in best_rules:
            predicates[rule.column].append(_rule_condition(rule))
            rates = (rule.faults / rule.pairs, rule.other_faults / rule.other_pairs)
            rule_sql = _rule_to_sql(rule, categories, axes)
            learned_rules.append(
                (
                    columns[rule.column].name,
                    rank,
                    rule_sql,
                    rule.pairs,
                    rule.faults,
                    *rates,
                )
            )
        active_columns = [rule.column for rule in best_rules]
    return create_small_df(pairs.sparkSession, sorted(learned_rules), RESULT_SCHEMA)


def _count_unexplained(
    counts: DataFrame, predicates: Mapping[int, Column]
) -> DataFrame:
    """Count the ``pairs`` and mismatches (``faults``) not yet covered, per column, category value and axis bin."""
    uncovered_counts = {}
    for index, is_covered in predicates.items():
        uncovered_counts[f"pairs{index}"] = F.when(is_covered, 0).otherwise(
            F.col("pairs")
        )
        uncovered_counts[f"faults{index}"] = F.when(is_covered, 0).otherwise(
            F.col("faults")[index]
        )
    group_keys = ["category", "value", "axis", "step"]
    aggregated = (
        counts.withColumns(uncovered_counts)
        .select("*", F.posexplode("values").alias("category", "value"))
        .select("*", F.posexplode("steps").alias("axis", "step"))
        .filter(F.isnotnull("step"))
        .groupBy(*group_keys)
        .agg(*[F.sum(name).alias(name) for name in uncovered_counts])
    )
    stack_args = [
        arg
        for index in predicates
        for arg in (F.lit(index), f"pairs{index}", f"faults{index}")
    ]
    unpivoted = F.stack(F.lit(len(predicates)), *stack_args).alias(
        "column", "pairs", "faults"
    )
    return aggregated.select(*group_keys, unpivoted).filter("pairs > 0")


def _select_best_rules(bin_counts: DataFrame) -> DataFrame:
    """Return the rule with the highest penalized log-likelihood gain for each column, if that gain is positive."""
    n_conditions = (F.col("category") > 0).cast("int") + (F.col("axis") > 0).cast("int")
    raw_gain = _log_likelihood("") + _log_likelihood("other_") - _log_likelihood("all_")
    gain = raw_gain - n_conditions * _CONDITION_PENALTY
    exceeds_baseline = F.expr("faults > usual_rate * pairs")
    complement_counts = {
        f"other_{name}": F.col(f"all_{name}") - F.col(name) for name in _COUNT_COLUMNS
    }
    candidates = (
        _candidate_ranges(materialize(bin_counts))
        .withColumns(complement_counts)
        .withColumn("gain", evaluate_once(F.when(exceeds_baseline, gain)))
        .filter("gain > 0")
    )
    rule = F.struct(
        "gain",
        "category",
        "value",
        "axis",
        "since",
        "until",
        *_COUNT_COLUMNS,
        *complement_counts,
    )
    return (
        candidates.groupBy("column")
        .agg(F.max(rule).alias("rule"))
        .select("column", "rule.*")
    )


def _candidate_ranges(bin_counts: DataFrame) -> DataFrame:
    """For each bin, find the range ending there whose mismatches most exceed twice the column's baseline rate.

    The range starts after the minimum cumulative excess before the bin. It is the half-open interval
    ``[since, until)``, where null means unbounded. Each window partition has one row per axis bin, and
    the broadcast totals have one row per column.
    """
    totals = bin_counts.filter("category = 0 AND axis = 0").selectExpr(
        "column",
        "pairs AS all_pairs",
        "faults AS all_faults",
        "faults / pairs AS usual_rate",
    )
    axis_window = Window.partitionBy("column", "category", "value", "axis").orderBy(
        "step"
    )
    preceding_bins = axis_window.rowsBetween(Window.unboundedPreceding, -1)
    excess = F.expr("faults - pairs * least(2 * usual_rate, (1 + usual_rate) / 2)")
    min_prefix = F.min(F.struct(excess.alias("excess"), *_COUNT_COLUMNS, "until")).over(
        preceding_bins
    )
    empty_prefix = F.expr(
        "struct(0D AS excess, 0L AS pairs, 0L AS faults, CAST(NULL AS INT) AS until)"
    )
    return (
        bin_counts.join(F.broadcast(totals), "column")
        .withColumns(
            {name: F.sum(name).over(axis_window) for name in _COUNT_COLUMNS}
            | {"until": F.lead("step").over(axis_window)}
        )
        .withColumn("start", F.least(min_prefix, empty_prefix))
        .withColumns(
            {name: F.col(name) - F.col(f"start.{name}") for name in _COUNT_COLUMNS}
        )
        .withColumn("since", F.col("start.until"))
    )


def _log_likelihood(prefix: str) -> Column:
    """Return the Bernoulli log-likelihood of a set of pairs under a single mismatch rate."""
    n_pairs = F.col(f"{prefix}pairs")
    n_mismatches = F.col(f"{prefix}faults")
    return sum(
        F.when(n > 0, n * F.log(n / n_pairs)).otherwise(0.0)
        for n in (n_mismatches, n_pairs - n_mismatches)
    )


def _rule_condition(rule: Row) -> Column:
    """Build a predicate matching the rows of the counts table that the rule covers."""
    condition = F.col("values")[rule.category].eqNullSafe(rule.value)
    bin_index = F.col("steps")[rule.axis]
    if rule.since is not None:
        condition &= bin_index >= rule.since
    if rule.until is not None:
        condition &= bin_index < rule.until
    return condition


def _rule_to_sql(rule: Row, categories: Sequence[str], axes: Sequence[Axis]) -> str:
    """Format the rule as a SQL predicate on the left table."""
    conditions = []
    if rule.category:
        comparison = (
            "IS NULL"
            if rule.value is None
            else "= '" + rule.value.replace("'", "''") + "'"
        )
        conditions.append(f"{categories[rule.category - 1]} {comparison}")
    for operator, bin_index in ((">=", rule.since), ("<", rule.until)):
        if bin_index is not None:
            axis = axes[rule.axis - 1]
            conditions.append(f"{axis.label} {operator} {axis.bound(bin_index)}")
    return " AND ".join(conditions)
