"""Arithmetic on wall-clock timestamps (TIMESTAMP_NTZ).

Readings have no time zone. `date_trunc`, `timestampdiff` and `unix_timestamp` would interpret them
in the session time zone and give wrong results around DST transitions; these functions do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import as_column

# Durations in seconds.
MINUTE = 60
QUARTER_HOUR = 15 * MINUTE
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

READINGS_PER_HOUR = HOUR // QUARTER_HOUR
READINGS_PER_DAY = DAY // QUARTER_HOUR

# The origin is a Monday, so weekly slots start on Mondays.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def interval(seconds: int) -> Column:
    """Return an interval to add to a timestamp or compare with a timestamp difference."""
    return F.expr(f"INTERVAL {seconds} SECONDS")


def slot_index(timestamp: Column | str, seconds: int = QUARTER_HOUR) -> Column:
    """Return the index of the timestamp's slot, a fixed-width time bucket of `seconds`."""
    return F.floor((as_column(timestamp) - F.expr(_ORIGIN)).cast("long") / seconds)


def slot_start(slot: Column | str, seconds: int = QUARTER_HOUR) -> Column:
    """Return the start timestamp for a slot index."""
    return F.expr(_ORIGIN) + interval(seconds) * as_column(slot)


def floor_time(timestamp: Column | str, seconds: int = QUARTER_HOUR) -> Column:
    """Round a timestamp down to the start of its slot."""
    return slot_start(slot_index(timestamp, seconds), seconds)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from `start` to `end`, including fractional seconds."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)").cast("double")


def month_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return F.trunc(F.to_date(timestamp), "month")


def is_weekend(timestamp: Column | str) -> Column:
    """Return true for Saturdays and Sundays."""
    return F.weekday(F.to_date(timestamp)) >= 5
