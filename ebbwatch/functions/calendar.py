"""The 30-day cohort calendar, computed in UTC regardless of the session time zone."""

from __future__ import annotations

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from ebbwatch.functions.arithmetic import floor_divide

FIRST_SNAPSHOT = datetime.date(2024, 1, 1)
COHORT_DAYS = 30
REFERENCE_COHORT = 0

MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS
FIRST_SNAPSHOT_DAY = (FIRST_SNAPSHOT - datetime.date(1970, 1, 1)).days


def is_reference() -> Column:
    """Return whether a row belongs to the reference cohort, the baseline for all others."""
    return F.col("cohort") == REFERENCE_COHORT


def day_number(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp as days since the first snapshot."""
    return (
        floor_divide(F.unix_micros(timestamp), DAY_MICROS) - FIRST_SNAPSHOT_DAY
    ).cast("int")


def window_number(timestamp: Column | str, days: int = COHORT_DAYS) -> Column:
    """Return the index of a timestamp's ``days``-day tumbling window; window 0 starts at the first snapshot."""
    elapsed_micros = F.unix_micros(timestamp) - FIRST_SNAPSHOT_DAY * DAY_MICROS
    return floor_divide(elapsed_micros, days * DAY_MICROS).cast("int")


def window_start(timestamp: Column | str, days: int = COHORT_DAYS) -> Column:
    """Return the start of the window that contains a timestamp."""
    start_day = window_number(timestamp, days).cast("long") * days + FIRST_SNAPSHOT_DAY
    return F.timestamp_micros(start_day * DAY_MICROS)


def snapshot_date(cohort: Column) -> Column:
    """Return the date on which a cohort is scored."""
    return F.date_from_unix_date(cohort * COHORT_DAYS + FIRST_SNAPSHOT_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)
