"""Leak and backflow reports, based on the service's leak flags or inferred from flow data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import DAY, HOUR, READINGS_PER_HOUR, interval
from meterflow.functions.geo import chord_length, position
from meterflow.functions.parsing import parse_time
from meterflow.operators.dedup import meter_flows
from meterflow.operators.frames import all_not_null, safe_ratio
from meterflow.operators.proximity import proximity_clusters
from meterflow.operators.series import calendar_day_window, runs
from meterflow.operators.skew import join_dimension

NIGHT_HOURS = (2, 3)
NEIGHBOUR_RADIUS_METRES = 500.0


def find_reported_leak_episodes(stored: DataFrame) -> DataFrame:
    """Return one row per leak flagged by the service, with its time range and gallons lost.

    A leak is `ongoing` if the meter's latest row still flags it.
    """
    valid_rows = stored.filter(all_not_null("meter_id", "flow_time"))
    episodes = (
        valid_rows.filter(F.col("current_leak_rate") > 0)
        .withColumn("leak_start", parse_time("current_leak_start_date"))
        .filter(all_not_null("leak_start"))
        .groupBy("meter_id", "leak_start", "flow_time")
        .agg(F.max("current_leak_rate").alias("rate"))
        .groupBy("meter_id", "leak_start")
        .agg(
            F.min("flow_time").alias("first_seen"),
            F.max("flow_time").alias("last_seen"),
            F.count("*").alias("readings"),
            F.max("rate").alias("peak_rate"),
            (F.sum("rate").cast("double") / READINGS_PER_HOUR).alias("lost_gallons"),
        )
    )
    latest_times = valid_rows.groupBy("meter_id").agg(
        F.max("flow_time").alias("latest")
    )
    joined = join_dimension(episodes, latest_times, ["meter_id"], salts=1)
    return joined.withColumn("ongoing", F.col("last_seen") == F.col("latest")).drop(
        "latest"
    )


def find_continuous_flow_episodes(stored: DataFrame) -> DataFrame:
    """Find each meter's runs of positive flow lasting at least a day, with no gap over an hour."""
    flow = F.col("flow")
    readings = meter_flows(stored).withColumns(
        {"flowing": flow > 0, "gallons": flow, "least_flow": flow}
    )
    aggregations = {"gallons": F.sum, "least_flow": F.min}
    return (
        runs(
            readings, ["meter_id"], "flow_time", ["flowing"], aggregations, max_gap=HOUR
        )
        .filter(
            F.col("flowing")
            & (F.col("last_time") - F.col("first_time") >= interval(DAY))
        )
        .select(
            "meter_id",
            F.col("first_time").alias("run_start"),
            F.col("last_time").alias("run_end"),
            F.col("row_count").alias("readings"),
            F.col("gallons").cast("double"),
            "least_flow",
        )
    )


def minimum_night_flow(stored: DataFrame) -> DataFrame:
    """Compare each meter's minimum hourly rate from 02:00 to 04:00 with its prior 7-day mean.

    `new_leak` is set when the rate is positive but was zero on each of those prior nights.
    """
    prior_week_window = calendar_day_window(["meter_id"], "flow_date", -7, -1)
    night_rate = F.greatest(F.min("flow"), F.lit(0)) * READINGS_PER_HOUR
    prior_rate = safe_ratio(
        F.sum("rate").over(prior_week_window), F.count("*").over(prior_week_window)
    )
    return (
        meter_flows(stored.filter(F.hour("flow_time").isin(*NIGHT_HOURS)))
        .groupBy("meter_id", F.to_date("flow_time").alias("flow_date"))
        .agg(F.count("*").alias("readings"), night_rate.alias("rate"))
        .withColumns(
            {"night_rate": F.col("rate").cast("double"), "prior_rate": prior_rate}
        )
        .withColumn("new_leak", (F.col("rate") > 0) & F.col("prior_rate").eqNullSafe(0))
        .drop("rate")
    )


def trailing_backflow(stored: DataFrame) -> DataFrame:
    """Return daily and rolling 30-day backflow per meter, omitting windows with no backflow."""
    trailing_window = calendar_day_window(["meter_id"], "flow_date", -29, 0)
    flow = F.col("flow")
    return (
        meter_flows(stored)
        .groupBy("meter_id", F.to_date("flow_time").alias("flow_date"))
        .agg(
            F.sum(F.greatest(-flow, F.lit(0))).alias("back"),
            F.count_if(flow < 0).alias("events"),
        )
        .select(
            "meter_id",
            "flow_date",
            F.col("back").cast("double").alias("day_gallons"),
            F.sum("back").over(trailing_window).cast("double").alias("gallons_30_days"),
            F.sum("events").over(trailing_window).alias("events_30_days"),
        )
        .filter(F.col("events_30_days") > 0)
    )


def leak_clusters(
    stored: DataFrame, meters: DataFrame, radius_metres: float = NEIGHBOUR_RADIUS_METRES
) -> DataFrame:
    """Cluster meters with reported leaks by transitively linking those within `radius_metres`."""
    latitude = F.col("service_point_latitude")
    longitude = F.col("service_point_longitude")
    leak_meter_ids = (
        stored.filter(F.col("current_leak_rate") > 0).select("meter_id").distinct()
    )
    points = (
        meters.filter(latitude.between(-90, 90) & longitude.between(-180, 180))
        .join(leak_meter_ids, "meter_id", "left_semi")
        .select(
            F.col("meter_id").alias("member"),
            position(latitude, longitude).alias("position"),
        )
    )
    return proximity_clusters(points, chord_length(radius_metres)).toDF(
        "meter_id", "cluster_id", "cluster_size"
    )
