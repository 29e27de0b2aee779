"""Coverage audits that find missing readings and plan backfills."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    QUARTER_HOUR,
    WEEK,
    interval,
    slot_index,
    slot_start,
)
from meterflow.operators.dedup import location_flows
from meterflow.operators.frames import all_not_null
from meterflow.operators.gaps import quarter_hour_flows, with_gap_before
from meterflow.operators.pull_windows import DAY, plan_windows, window_days
from meterflow.operators.skew import join_dimension
from meterflow.schema import KEY
from meterflow.sources.export_service import DONE
from meterflow.sources.recorded_exports import poll_state, requested_dates

MIN_SUCCESS_RATE = 0.98

_SLOTS_PER_WEEK = WEEK // QUARTER_HOUR


def reading_gaps(stored: DataFrame) -> DataFrame:
    """Find runs of missing 15-minute slots between each meter's first and last reading."""
    gaps = with_gap_before(quarter_hour_flows(stored)).filter(
        F.col("missing_readings") > 0
    )
    return gaps.select(
        "meter_id",
        (F.col("previous.flow_time") + interval(QUARTER_HOUR)).alias("gap_start"),
        F.col("flow_time").alias("gap_end"),
        "missing_readings",
    )


def read_success_rate(stored: DataFrame) -> DataFrame:
    """Return the fraction of expected 15-minute slots with a reading, per account and week.

    A location is expected to report in every slot from its first reading to its last.
    """
    location_key = ("account_id", "location_name")
    location_window = Window.partitionBy(*location_key).orderBy("week")
    week = F.col("week")
    span_week = F.col("span_week")
    filled_weeks = (
        stored.filter(all_not_null(*KEY, "flow"))
        .select(*location_key, slot_index("flow_time").alias("slot"))
        .distinct()
        .groupBy(*location_key, F.floor(F.col("slot") / _SLOTS_PER_WEEK).alias("week"))
        .agg(
            F.count("*").alias("filled"),
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
        )
        .withColumns(
            {
                "before": F.lag(week).over(location_window),
                "after": F.lead(week).over(location_window),
            }
        )
    )
    # Expand each week to include the empty weeks before the location's next week with readings.
    span_weeks = F.sequence(week, F.coalesce(F.col("after") - 1, week))
    start_slot = F.when(F.col("before").isNull() & (span_week == week), F.col("first"))
    end_slot = F.when(F.col("after").isNull(), F.col("last") + 1)
    week_slot = span_week * _SLOTS_PER_WEEK
    expected = F.coalesce(end_slot, week_slot + _SLOTS_PER_WEEK) - F.coalesce(
        start_slot, week_slot
    )
    return (
        filled_weeks.withColumn("span_week", F.explode(span_weeks))
        .groupBy(
            "account_id", F.to_date(slot_start(span_week, WEEK)).alias("week_start")
        )
        .agg(
            F.sum(expected).alias("expected_readings"),
            F.sum(F.when(span_week == week, F.col("filled")).otherwise(0)).alias(
                "filled_readings"
            ),
        )
        .withColumn(
            "success_rate", F.col("filled_readings") / F.col("expected_readings")
        )
    )


def plan_gap_backfills(
    stored: DataFrame, min_success_rate: float = MIN_SUCCESS_RATE
) -> DataFrame:
    """One backfill request for each run of weeks in which an account holds too few readings.

    The result can be served as it is. `missing_readings` says what a request may bring in.
    """
    account_window = Window.partitionBy("account_id").orderBy("week_start")
    missing_count = F.col("expected_readings") - F.col("filled_readings")
    return (
        read_success_rate(stored)
        .filter(F.col("success_rate") < min_success_rate)
        .withColumn(
            "run", F.col("week_start") - 7 * F.row_number().over(account_window)
        )
        .groupBy("account_id", "run")
        .agg(
            F.min("week_start").alias("start_date"),
            (7 * F.count("*")).cast("int").alias("amount"),
            F.lit(DAY).alias("time_unit"),
            F.lit(False).alias("in_parallel"),
            F.sum(missing_count).alias("missing_readings"),
        )
        .drop("run")
    )


def pull_coverage_gaps(requests: DataFrame, polls: DataFrame) -> DataFrame:
    """Find date ranges within each account's requested span that no completed export covers.

    Uses a sweep line: each completed range adds 1 at its start and subtracts 1 at its end. These
    deltas are summed per date first, so the window sorts one row per account and date regardless
    of the number of exports.
    """
    completed_exports = polls.filter(poll_state() == DONE).select(
        "export_id", F.lit(1).alias("step")
    )
    ranges = (
        requests.select("export_id", "account_id", *requested_dates())
        .filter(all_not_null("account_id") & (F.col("start_date") < F.col("end_date")))
        .join(completed_exports.distinct(), "export_id", "left")
        .fillna(0, ["step"])
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    is_covered = F.col("covered")
    is_transition = ~is_covered.eqNullSafe(F.lag(is_covered).over(account_window))
    is_last_day = F.lead("day").over(account_window).isNull()
    return (
        ranges.selectExpr(
            "account_id", "stack(2, start_date, step, end_date, -step) (day, step)"
        )
        .groupBy("account_id", "day")
        .agg(F.sum("step").alias("step"))
        .withColumn("covered", F.sum("step").over(account_window) > 0)
        .withColumn("boundary", is_transition | is_last_day)
        .filter("boundary")
        .withColumns(
            {"gap_start": F.col("day"), "gap_end": F.lead("day").over(account_window)}
        )
        .filter(~is_covered & all_not_null("gap_end"))
        .withColumn("gap_days", F.datediff("gap_end", "gap_start"))
        .select("account_id", "gap_start", "gap_end", "gap_days")
    )


def summarize_window_coverage(requests: DataFrame, stored: DataFrame) -> DataFrame:
    """Summarize the readings, locations and gallons already stored for each requested pull window.

    Readings are pre-aggregated by location and day, and each account's windows are deduplicated.
    A day therefore joins to at most 38 windows, however many requests overlap.
    """
    window_key = ["account_id", "window_start", "window_end"]
    planned_windows = plan_windows(requests).select("request_id", *window_key)
    daily_totals = (
        location_flows(stored)
        .groupBy(
            "account_id", "location_name", F.to_date("flow_time").alias("flow_date")
        )
        .agg(F.count("*").alias("readings"), F.sum("flow").alias("gallons"))
    )
    days = window_days(planned_windows.select(*window_key).distinct())
    window_totals = (
        daily_totals.join(days.hint("merge"), ["account_id", "flow_date"])
        .groupBy(*window_key)
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("location_name").alias("locations"),
            F.sum("gallons").cast("double").alias("gallons"),
        )
    )
    metric_cols = ["readings", "locations", "gallons"]
    coverage = join_dimension(
        planned_windows, window_totals, window_key, salts=1
    ).fillna(0, metric_cols)
    return coverage.select("request_id", "window_start", "window_end", *metric_cols)
