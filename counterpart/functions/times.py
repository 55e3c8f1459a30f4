"""Timestamp arithmetic that is independent of the session time zone.

``date_trunc`` and ``timestamp_diff`` first convert a ``TIMESTAMP_NTZ`` to an instant, which shifts
values near a daylight saving time transition.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def micros_between(start: Column, end: Column) -> Column:
    """Return the microseconds from ``start`` to ``end``; negative if ``end`` is earlier."""
    return F.call_function("div", end - start, F.expr("INTERVAL '0.000001' SECOND"))


def wall_clock_micros(timestamp: Column) -> Column:
    """Return the wall-clock microseconds since 1970-01-01 00:00:00."""
    return micros_between(F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"), timestamp)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate the timestamp to the start of its wall-clock hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        F.lit(0), F.hour(timestamp)
    )
