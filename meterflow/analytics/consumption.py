"""Water consumption reports by location and time period.

Window functions here run over daily or monthly aggregates, so partition size depends on the date
range rather than the number of readings.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR, month_start
from meterflow.operators.dedup import location_flows, meter_flows
from meterflow.operators.frames import safe_ratio
from meterflow.operators.series import calendar_day_window
from meterflow.operators.skew import join_dimension

_LOCATION = ("account_id", "location_name")
_MICROSECONDS_PER_SECOND = 1_000_000


def daily_consumption(stored: DataFrame) -> DataFrame:
    """Return gallons per location and day, with the peak reading and a rolling 7-day total."""
    peak = F.min(F.struct((-F.col("flow")).alias("negated"), "flow_time"))
    trailing_week_window = calendar_day_window(_LOCATION, "flow_date", -6, 0)
    return (
        location_flows(stored)
        .groupBy(*_LOCATION, F.to_date("flow_time").alias("flow_date"))
        .agg(
            F.count("*").alias("readings"),
            F.sum("flow").alias("total"),
            peak.alias("peak"),
        )
        .select(
            *_LOCATION,
            "flow_date",
            "readings",
            F.col("total").cast("double").alias("gallons"),
            (-F.col("peak.negated")).alias("peak_flow"),
            F.col("peak.flow_time").alias("peak_time"),
            F.sum("total")
            .over(trailing_week_window)
            .cast("double")
            .alias("gallons_7_days"),
        )
    )


def monthly_rollup(stored: DataFrame) -> DataFrame:
    """Roll up monthly gallons by location, account and overall, with month-on-month change."""
    sum_exprs = [F.sum("readings").alias("readings"), F.sum("total").alias("total")]
    grain = (
        F.when(F.col("account_id").isNull(), "all")
        .when(F.col("location_name").isNull(), "account")
        .otherwise("location")
    )
    # The previous month starts 28 to 31 days earlier.
    prior_month_window = calendar_day_window(_LOCATION, "month_start", -31, -28)
    grouping_sets = [["flow_date", *_LOCATION[:depth]] for depth in (2, 1, 0)]
    return (
        location_flows(stored)
        .groupBy(*_LOCATION, F.to_date("flow_time").alias("flow_date"))
        .agg(F.count("*").alias("readings"), F.sum("flow").alias("total"))
        .groupingSets(grouping_sets, "flow_date", *_LOCATION)
        .agg(*sum_exprs)
        .groupBy(*_LOCATION, month_start("flow_date").alias("month_start"))
        .agg(*sum_exprs, F.count("*").alias("active_days"))
        .select(
            grain.alias("grain"),
            "month_start",
            *_LOCATION,
            "readings",
            F.col("total").cast("double").alias("gallons"),
            "active_days",
            (F.col("total") - F.max("total").over(prior_month_window))
            .cast("double")
            .alias("change_gallons"),
        )
    )


def top_consumers(stored: DataFrame, meters: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` meters by usage per district and month, with their share of the total.

    Each task keeps only its local top N before the shuffle, so a large district is never ranked in
    full by a single task.
    """
    monthly_usage = (
        meter_flows(stored)
        .groupBy("meter_id", month_start("flow_time").alias("month_start"))
        .agg(F.sum("flow").alias("total"))
    )
    districts = meters.select("meter_id", "location_district")
    with_district = join_dimension(
        monthly_usage, districts, ["meter_id"], salts=1
    ).withColumn("league", F.struct("location_district", "month_start"))
    rank_window = Window.partitionBy("league").orderBy(F.desc("total"), "meter_id")
    ranked = with_district.withColumn("place", F.row_number().over(rank_window))
    top_meters = ranked.filter(F.col("place") <= top_n)
    district_totals = with_district.groupBy("league").agg(
        F.sum("total").alias("district_total")
    )
    return top_meters.join(district_totals, "league").select(
        "location_district",
        "month_start",
        "place",
        "meter_id",
        F.col("total").cast("double").alias("gallons"),
        safe_ratio("total", "district_total").alias("district_share"),
    )


def peak_hour_demand(stored: DataFrame) -> DataFrame:
    """Return each account's monthly peak demand over one-hour windows starting at its readings.

    Rows are partitioned by account and day. Each partition also gets a copy of the next day's
    first hour, so that windows can span midnight.
    """
    time = F.col("flow_time")
    day = F.to_date("flow_time")
    days = F.when(F.hour(time) == 0, F.array(day, F.date_sub(day, 1))).otherwise(
        F.array(day)
    )
    elapsed_micros = (time - F.col("day").cast("timestamp_ntz")).cast(
        "decimal(12,6)"
    ) * _MICROSECONDS_PER_SECOND
    day_window = Window.partitionBy("account_id", "day").orderBy("elapsed")
    hour_end_window = day_window.rangeBetween(
        Window.unboundedPreceding, HOUR * _MICROSECONDS_PER_SECOND - 1
    )
    # Subtracting running totals keeps the per-row cost independent of the readings per hour.
    hourly_totals = {
        name: F.sum(name).over(hour_end_window)
        - F.sum(name).over(day_window)
        + F.col(name)
        for name in ("gallons", "readings")
    }
    peak = F.min(F.struct((-F.col("gallons")).alias("negated"), time, "readings"))
    return (
        location_flows(stored)
        .groupBy("account_id", time)
        .agg(F.sum("flow").alias("gallons"), F.count("*").alias("readings"))
        .withColumn("day", F.explode(days))
        .withColumn("elapsed", elapsed_micros.cast("long"))
        .withColumns(hourly_totals)
        .filter(F.col("day") == day)
        .groupBy("account_id", month_start("day").alias("month_start"))
        .agg(peak.alias("peak"))
        .select(
            "account_id",
            "month_start",
            F.col("peak.flow_time").alias("peak_start"),
            (-F.col("peak.negated")).cast("double").alias("peak_gallons"),
            F.col("peak.readings").alias("peak_readings"),
        )
    )
