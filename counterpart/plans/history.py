"""Reconstruct when each finding opened and closed, as if the tables had been compared after each day's fixes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from counterpart.functions.names import quote_all
from counterpart.functions.rules import Rules
from counterpart.operators.cells import differing_cells
from counterpart.operators.pairing import IN_LEFT, IN_RIGHT, pair_with_reference
from counterpart.operators.patches import OP, get_latest_fixes, is_upsert
from counterpart.plans.repair import compute_findings
from counterpart.runtime.workspace import materialize


def build_finding_history(
    left: DataFrame,
    right: DataFrame,
    fixes: DataFrame,
    keys: Sequence[str],
    rules: Rules | None = None,
) -> DataFrame:
    """Return one row per contiguous interval in which a finding was open.

    Each row has the key, ``column_name``, ``spell_no``, ``opened_day`` and ``closed_day``. ``opened_day`` is null
    if the interval began before any fix, and ``closed_day`` is null if it is still open. The full tables are
    compared once. After that, only the latest fix per key and day is compared, since no other finding can have
    changed. This limits even a hot key to one row per day.
    """
    key_columns = quote_all(keys)
    daily_fixes = get_latest_fixes(
        fixes.withColumn("_from", F.col("issued_at").cast("date")), [*keys, "_from"]
    )
    next_fix_day = F.lead("_from").over(
        Window.partitionBy(*key_columns).orderBy("_from")
    )
    daily_fixes = materialize(daily_fixes.withColumn("_until", next_fix_day))

    pairs = pair_with_reference(
        left, daily_fixes, keys, carry=["_from", "_until", OP]
    ).withColumn(IN_RIGHT, is_upsert())
    post_fix_findings = differing_cells(
        pairs.filter(F.col(IN_LEFT) | F.col(IN_RIGHT)), rules, unpaired_too=True
    )
    first_fixes = daily_fixes.groupBy(*key_columns).agg(F.min("_from").alias("_until"))
    initial_findings = compute_findings(left, right, keys, rules).join(
        first_fixes, list(keys), "left"
    )
    finding_key = [*key_columns, "column_name"]
    periods = post_fix_findings.select(*finding_key, "_from", "_until").unionByName(
        initial_findings, allowMissingColumns=True
    )

    finding_window = Window.partitionBy(*finding_key).orderBy("_from")
    is_contiguous = F.coalesce(
        F.lag("_until").over(finding_window) == F.col("_from"), F.lit(False)
    )
    interval_number = F.count_if("_opens").over(finding_window).cast("int")
    numbered_periods = periods.withColumn("_opens", ~is_contiguous).withColumn(
        "spell_no", interval_number
    )
    sort_key = F.struct("_from")
    return numbered_periods.groupBy(*finding_key, "spell_no").agg(
        F.min_by("_from", sort_key).alias("opened_day"),
        F.max_by("_until", sort_key).alias("closed_day"),
    )
