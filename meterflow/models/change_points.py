"""Change point detection for persistent shifts in a meter's usage.

Each day's features are its mean rates per six-hour quarter, log-transformed and adjusted for the
meter's weekday/weekend effect. Every day is a candidate change point: the preceding week is
compared with the week starting on that day. This requires a single shuffle of the daily rows.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.models.features import HOURS_PER_DAY, hourly_rates, full_partition_window
from meterflow.operators.frames import all_of, safe_ratio, sum_columns

COMPARISON_DAYS = 7
MIN_DAYS = 3
# Significance threshold for the sum of the quarters' squared t-statistics.
MIN_STRENGTH = 25.0
# Minimum effect size: the factor by which the whole day, or one quarter of it, must change.
MIN_CHANGE_FACTOR = 1.3

_QUARTERS = ("night", "morning", "afternoon", "evening")
_HOURS_PER_QUARTER = HOURS_PER_DAY // len(_QUARTERS)
# A change is persistent if each boundary day is closer to its own week's mean than to the other's.
_WEEK_BOUNDS = ("first_before", "last_before", "first_after", "last_after")
# Lower bound on a meter's day-to-day variation, as a log ratio.
_MIN_VARIATION = 0.1
# Smoothing added before the log transform: a fraction of the meter's mean, plus gallons per hour.
_PADDING_SHARE = 0.1
_PADDING_RATE = 0.05


def detect_usage_segments(readings: DataFrame) -> DataFrame:
    """Split each meter's history into segments of stable usage.

    A segment's `change` is `start`, `rise`, `drop`, or `pattern` (similar volume at different
    hours), and `strength` is its test statistic. `gallons_per_day` and `night_share` use complete
    days only. A change that reverts within a week does not start a segment.
    """
    date_window = Window.partitionBy("meter_id").orderBy("flow_date")
    complete_day_gallons = F.when(F.col("whole"), F.col("gallons"))
    segments = (
        _with_change_points(_days(readings))
        .withColumn(
            "segment_no", (F.count("strength").over(date_window) + 1).cast("int")
        )
        .groupBy("meter_id", "segment_no")
        .agg(
            F.min("flow_date").alias("first_date"),
            F.max("flow_date").alias("last_date"),
            F.count("*").alias("days"),
            F.avg(complete_day_gallons).alias("gallons_per_day"),
            F.avg(F.when(F.col("whole"), F.col("night") * _HOURS_PER_QUARTER)).alias(
                "at_night"
            ),
            F.max("strength").alias("strength"),
        )
    )
    level = F.col("gallons_per_day")
    prev_level = F.lag(level).over(Window.partitionBy("meter_id").orderBy("segment_no"))
    change_type = (
        F.when(F.col("segment_no") == 1, "start")
        .when(level > prev_level * MIN_CHANGE_FACTOR, "rise")
        .when(level * MIN_CHANGE_FACTOR < prev_level, "drop")
        .otherwise("pattern")
    )
    derived_cols = {
        "night_share": safe_ratio("at_night", level),
        "level_ratio": safe_ratio(level, prev_level),
        "change": change_type,
    }
    return segments.withColumns(derived_cols).drop("at_night")


def _days(readings: DataFrame) -> DataFrame:
    """Compute the mean rate in each quarter of each meter-day.

    A day is complete (`whole`) if every quarter has readings for at least half its hours.
    """
    quarter_index = F.floor(F.col("hour_of_day") / _HOURS_PER_QUARTER)
    rate = F.greatest("rate", F.lit(0.0))
    rates = {name: F.when(quarter_index == i, rate) for i, name in enumerate(_QUARTERS)}
    is_complete = all_of(
        F.count(value) * 2 >= _HOURS_PER_QUARTER for value in rates.values()
    )
    return (
        hourly_rates(readings)
        .groupBy("meter_id", "flow_date", "weekend")
        .agg(
            *(F.round(F.avg(value), 9).alias(name) for name, value in rates.items()),
            is_complete.alias("whole"),
        )
        .withColumn("gallons", sum_columns(map(F.col, _QUARTERS)) * _HOURS_PER_QUARTER)
        .repartition("meter_id")
    )


def _with_change_points(meter_days: DataFrame) -> DataFrame:
    """Add `strength` on the first day of each persistent change, comparing only complete days."""
    meter_window = full_partition_window("meter_id", "whole", order_by="flow_date")
    day_type_window = full_partition_window(
        "meter_id", "whole", "weekend", order_by="flow_date"
    )
    date_window = Window.partitionBy("meter_id", "whole").orderBy("flow_date")
    before_window = date_window.rowsBetween(-COMPARISON_DAYS, -1)
    after_window = date_window.rowsBetween(0, COMPARISON_DAYS - 1)

    smoothing = (
        F.avg("gallons").over(meter_window) / HOURS_PER_DAY * _PADDING_SHARE
        + _PADDING_RATE
    )
    level_cols = [f"{name}_level" for name in _QUARTERS]
    log_levels = {
        level: F.log(F.col(name) + smoothing)
        for level, name in zip(level_cols, _QUARTERS)
    }
    centred_levels = {
        level: F.col(level) - F.avg(level).over(day_type_window) for level in level_cols
    }
    n = F.count("*").over(before_window)
    m = F.count("*").over(after_window)

    def compare_windows(level: str) -> Column:
        mean_before = F.avg(level).over(before_window)
        mean_after = F.avg(level).over(after_window)
        shift = mean_after - mean_before
        midpoint = (mean_before + mean_after) / 2
        sum_of_squares = n * F.var_pop(level).over(before_window) + m * F.var_pop(
            level
        ).over(after_window)
        variance = F.try_divide(sum_of_squares, n + m - 2) + _MIN_VARIATION**2
        margins = [
            midpoint - agg_fn(level).over(before_window) for agg_fn in (F.first, F.last)
        ]
        margins += [
            agg_fn(level).over(after_window) - midpoint for agg_fn in (F.first, F.last)
        ]
        return F.struct(
            F.abs(shift).alias("size"),
            (shift * shift / variance * n * m / (n + m)).alias("strength"),
            *(
                (margin * shift).alias(bound)
                for margin, bound in zip(margins, _WEEK_BOUNDS)
            ),
        )

    def sum_over_quarters(metric: str) -> Column:
        return sum_columns(F.col(level)[metric] for level in level_cols)

    is_change = (
        F.col("whole")
        & (F.col("shorter_side") >= MIN_DAYS)
        & (sum_over_quarters("strength") >= MIN_STRENGTH)
        & (
            F.greatest(*(F.col(level)["size"] for level in level_cols))
            >= math.log(MIN_CHANGE_FACTOR)
        )
        & (F.least(*map(sum_over_quarters, _WEEK_BOUNDS)) > 0)
    )
    strength = F.col("strength")
    preceding_max = F.zeroifnull(
        F.max(strength).over(date_window.rowsBetween(-MIN_DAYS, -1))
    )
    following_max = F.zeroifnull(
        F.max(strength).over(date_window.rowsBetween(1, MIN_DAYS))
    )
    is_local_max = (strength > preceding_max) & (strength >= following_max)
    return (
        meter_days.withColumns(log_levels)
        .withColumns(centred_levels)
        .withColumns(
            {
                "shorter_side": F.least(n, m),
                **{name: compare_windows(name) for name in level_cols},
            }
        )
        .withColumn("strength", F.when(is_change, sum_over_quarters("strength")))
        .withColumn("strength", F.when(is_local_max, strength))
    )
