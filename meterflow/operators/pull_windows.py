"""Splitting backfill requests into weekly or monthly pull windows.

A request has a `start_date`, an `amount` of `time_unit`s (`DAY` or `MONTH`) and `in_parallel`.
Consecutive windows are generated while they start before `start_date` plus `amount`, so the last
may extend past that date. A parallel request also includes a window that starts on that date. Each
window ends seven days or one month after its own start, so month-end clamping carries forward:
31 January, 29 February, 29 March. Requests whose windows could pass the year 9999 are rejected.
"""

from collections.abc import Sequence
from datetime import date, timedelta
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import month_start
from meterflow.functions.text import named
from meterflow.operators.frames import (
    evaluate_once,
    all_not_null,
    single_row_df,
    spread,
)
from meterflow.operators.ranges import filter_date_range, reading_time
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import materialize

DAY = "DAY"
MONTH = "MONTH"

# Report file names for weekly and monthly pulls.
ROLLING_REPORT = "rolling-report.csv"
MONTHLY_REPORT = "monthly-report-from-%s.csv"

_WEEK_DAYS = 7
_WINDOWS_PER_BLOCK = 1_000

# Any 24-month span includes a 28-day February, after which the day is never clamped again.
_MONTHS_UNTIL_SETTLED = 24


class PullWindow(NamedTuple):
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date


def invalid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that fail validation, each with its rejection `reason`."""
    return requests.withColumn("reason", _rejection_reason()).filter(
        all_not_null("reason")
    )


def plan_windows(requests: DataFrame) -> DataFrame:
    """Explode each valid request into one row per window, keeping the request's columns.

    Adds `window_no` (1-based), `window_start`, `window_end` and `report_name`. Long requests are
    distributed across tasks in blocks of windows.
    """
    window_no = F.col("window_no")
    block_start = F.col("_first")
    window_count = F.col("_windows")
    block_starts = F.sequence(
        F.lit(1), F.greatest(window_count, F.lit(1)), F.lit(_WINDOWS_PER_BLOCK)
    )
    blocks = _with_window_count(requests).withColumn("_first", F.explode(block_starts))
    window_numbers = F.sequence(
        block_start, F.least(block_start + _WINDOWS_PER_BLOCK - 1, window_count)
    )
    monthly_name = F.format_string(MONTHLY_REPORT, F.col("window_start").cast("string"))
    return (
        spread(blocks)
        .withColumn("window_no", F.explode(window_numbers))
        .withColumns(
            {
                "window_start": _window_boundary(window_no - 1),
                "window_end": _window_boundary(window_no),
            }
        )
        .withColumn(
            "report_name", F.when(_is_weekly(), ROLLING_REPORT).otherwise(monthly_name)
        )
        .drop("_windows", "_first")
    )


def weekly_windows(requests: DataFrame) -> DataFrame:
    """Return the seven-day windows that cover `amount` days from each `start_date`."""
    return _plan_windows_with_mode(requests, DAY, in_parallel=False)


def monthly_windows(requests: DataFrame) -> DataFrame:
    """Return the one-month windows that cover `amount` months from each `start_date`."""
    return _plan_windows_with_mode(requests, MONTH, in_parallel=False)


def monthly_windows_inclusive(requests: DataFrame) -> DataFrame:
    """Return the `monthly_windows`, plus any window that starts on the period's end date."""
    return _plan_windows_with_mode(requests, MONTH, in_parallel=True)


def period_windows(
    spark: SparkSession, start: date, amount: int, unit: str, in_parallel: bool = False
) -> list[PullWindow]:
    """Return the sorted windows of a single period. Raises ValueError if the period is invalid."""
    if unit not in (DAY, MONTH):
        raise ValueError(f"The unit of time must be {DAY} or {MONTH}, not {unit!r}")
    if in_parallel and unit != MONTH:
        raise ValueError("Only periods given in months can be pulled in parallel")
    request = single_row_df(spark).select(
        F.lit(start).alias("start_date"), F.lit(amount).alias("amount")
    )
    windows_df = _plan_windows_with_mode(request, unit, in_parallel).select(
        "window_start", "window_end"
    )
    windows = sorted(PullWindow(*window) for window in windows_df.collect())
    if amount > 0 and not windows:
        raise ValueError(f"The period from {start} runs past the calendar")
    return windows


def range_windows(start: date, end: date) -> list[PullWindow]:
    """Split a date range into weekly windows for parallel pulls, truncating the last at `end`."""
    starts = [
        start + timedelta(days) for days in range(0, (end - start).days, _WEEK_DAYS)
    ]
    return [PullWindow(*window) for window in pairwise([*starts, end])]


def window_array(windows: Sequence[PullWindow]) -> Column:
    """Convert windows to an array column of (`window_start`, `window_end`) structs."""
    bounds = ", ".join(f"(DATE '{start}', DATE '{end}')" for start, end in windows)
    return F.expr(f"array({bounds})").cast(
        "array<struct<window_start:date, window_end:date>>"
    )


def window_rows(spark: SparkSession, windows: Sequence[PullWindow]) -> DataFrame:
    """Convert windows to a DataFrame of `window_no` (1-based), `window_start` and `window_end`."""
    exploded = single_row_df(spark).select(F.posexplode(window_array(windows)))
    return exploded.selectExpr("pos + 1 AS window_no", "col.*")


def assign_windows(df: DataFrame, windows: Sequence[PullWindow]) -> DataFrame:
    """Prepend the `window_start` of each row's window, dropping rows that match no window.

    The overall date range is pushed down to the scan. The range join is implemented as an
    equi-join on date against a broadcast calendar of the windows.
    """
    if windows:
        df = filter_date_range(df, min(windows).start, max(end for _, end in windows))
    calendar = window_days(window_rows(df.sparkSession, windows).drop("window_no"))
    with_date = evaluate_once(df, {"flow_date": F.to_date(reading_time(df))})
    return with_date.join(F.broadcast(calendar), "flow_date").select(
        "window_start", *map(named, df.columns)
    )


def window_days(windows: DataFrame) -> DataFrame:
    """Explode each window into one row per `flow_date`."""
    days = F.sequence("window_start", F.date_sub("window_end", 1))
    return windows.withColumn("flow_date", F.explode(days))


def filter_requested(readings: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep the readings, typed or raw, that fall in a window of a valid request for their account.

    Requests are aggregated into one bitmask of requested days per account and month, so
    overlapping requests cause no join fan-out. If the bitmasks are too large to broadcast, readings
    are salted by day, which keeps similar rows together so they compress well in the shuffle.
    """
    month = F.col("_month")
    start_bit = F.greatest(F.datediff("start_date", month), F.lit(0))
    end_bit = F.least(F.datediff("_end", month), F.lit(31))
    month_offsets = F.sequence(F.lit(0), _months_apart("start_date", "_end"))
    day_masks = (
        _with_window_count(requests)
        .select(
            "account_id",
            "start_date",
            _window_boundary(F.col("_windows")).alias("_end"),
        )
        .withColumn("_step", F.explode(month_offsets))
        .withColumn("_month", F.add_months(month_start("start_date"), F.col("_step")))
        .groupBy("account_id", "_month")
        .agg(F.bit_or(_bit_mask(end_bit) - _bit_mask(start_bit)).alias("_days"))
    )
    with_time = evaluate_once(readings, {"_time": reading_time(readings)})
    with_date = with_time.withColumns(
        {"_month": month_start("_time"), "_day": F.dayofmonth("_time")}
    )
    day_masks = materialize(day_masks, "requested")
    return (
        join_dimension(
            with_date, day_masks, ["account_id", "_month"], "inner", deal_by="_day"
        )
        .filter(F.getbit("_days", F.col("_day") - 1) == 1)
        .select(*readings.columns)
    )


def _plan_windows_with_mode(
    requests: DataFrame, unit: str, in_parallel: bool
) -> DataFrame:
    mode_cols = {"time_unit": F.lit(unit), "in_parallel": F.lit(in_parallel)}
    return plan_windows(requests.withColumns(mode_cols)).drop(*mode_cols)


def _rejection_reason() -> Column:
    unit, amount = F.col("time_unit"), F.col("amount")
    max_days = F.datediff(F.lit(date.max), "start_date")
    max_months = (
        (date.max.year - F.year("start_date")) * 12 + 12 - F.month("start_date")
    )
    exceeds_max_date = F.when(
        _is_weekly(), F.ceil(amount / _WEEK_DAYS) * _WEEK_DAYS > max_days
    )
    return (
        F.when(F.col("start_date").isNull(), "no_start_date")
        .when(F.col("amount").isNull(), "no_amount")
        .when(unit.isNull() | ~unit.isin(DAY, MONTH), "unknown_unit")
        .when(_is_weekly() & _is_parallel(), "parallel_needs_months")
        .when(exceeds_max_date.otherwise(amount >= max_months), "past_the_calendar")
    )


def _with_window_count(requests: DataFrame) -> DataFrame:
    """Add the window count as `_windows`, keeping only valid requests with at least one window."""
    is_valid = _rejection_reason().isNull() & (F.col("amount") >= 0)
    amount = F.when(is_valid, F.col("amount")).otherwise(0)
    # After `amount` months the next window starts on the period's end date, or earlier if clamped.
    has_extra_window = _is_parallel() | (
        _window_boundary(amount) < F.add_months("start_date", amount)
    )
    window_count = F.when(_is_weekly(), F.ceil(amount / _WEEK_DAYS)).otherwise(
        amount + has_extra_window.cast("int")
    )
    with_count = requests.withColumn(
        "_windows", F.when(is_valid, window_count.cast("int"))
    )
    return with_count.filter(F.col("_windows") > 0)


def _window_boundary(offset: Column) -> Column:
    """Return the date `offset` windows after the request's `start_date`."""
    clamp_months = F.least(offset, F.lit(_MONTHS_UNTIL_SETTLED))
    clamped_date = F.aggregate(
        F.array_repeat(F.lit(1), clamp_months), "start_date", F.add_months
    )
    return F.when(
        _is_weekly(), F.date_add("start_date", offset * _WEEK_DAYS)
    ).otherwise(F.add_months(clamped_date, offset - clamp_months))


def _is_weekly() -> Column:
    return F.col("time_unit") == DAY


def _is_parallel() -> Column:
    return F.coalesce("in_parallel", F.lit(False))


def _months_apart(start: str, end: str) -> Column:
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def _bit_mask(position: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), position)
