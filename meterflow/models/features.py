"""Aggregated meter features shared by several models.

The features use exact sums, so they do not depend on how the readings are partitioned. They have
at most 24 rows per meter-day, which keeps per-meter windows small regardless of reading count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR, READINGS_PER_HOUR, floor_time, is_weekend
from meterflow.operators.dealing import repartition_by_group
from meterflow.operators.dedup import meter_flows
from meterflow.operators.frames import all_not_null, safe_ratio

HOURS_PER_DAY = 24

# Weight of a weekday when estimating a weekend, and vice versa, relative to a day of the same type.
OTHER_DAY_TYPE_WEIGHT = 0.1


def hourly_rates(readings: DataFrame) -> DataFrame:
    """Compute `rate` in gallons per hour for each meter and clock hour that has readings."""
    valid_readings = readings.filter(all_not_null("meter_id", "flow_time"))
    meter_day_key = ("meter_id", "flow_date")
    partitioned = repartition_by_group(
        valid_readings.withColumn("flow_date", F.to_date("flow_time")), meter_day_key
    )
    return (
        meter_flows(partitioned, "flow_date")
        .groupBy(*meter_day_key, floor_time("flow_time", HOUR).alias("hour_start"))
        .agg(
            (READINGS_PER_HOUR * safe_ratio(F.sum("flow"), F.count("*"))).alias("rate")
        )
        .select("meter_id", "hour_start", "rate", "flow_date")
        .withColumns(
            {"hour_of_day": F.hour("hour_start"), "weekend": is_weekend("hour_start")}
        )
    )


def day_shapes(readings: DataFrame) -> DataFrame:
    """Compute the daily load `shape` of each meter with readings in every hour of the day.

    A shape is the 24 hourly mean flows, with backflow clipped to 0, normalised by their `total`.
    It is all zeros if the total is 0.
    """
    mean = safe_ratio(F.sum(F.greatest("flow", F.lit(0))), F.count("*"))
    hourly_means = F.sort_array(F.collect_list(F.struct("hour_of_day", "mean")))["mean"]
    shares = F.transform(
        "means", lambda value: F.coalesce(safe_ratio(value, "total"), F.lit(0.0))
    )
    return (
        meter_flows(readings)
        .groupBy("meter_id", F.hour("flow_time").alias("hour_of_day"))
        .agg(mean.alias("mean"))
        .groupBy("meter_id")
        .agg(hourly_means.alias("means"))
        .filter(F.size("means") == HOURS_PER_DAY)
        .withColumn("total", array_sum(F.col("means")))
        .select("meter_id", "total", shares.alias("shape"))
    )


def full_partition_window(*partition_cols: str, order_by: str) -> WindowSpec:
    """Return an unbounded window, ordered so that floating-point sums are deterministic."""
    window = Window.partitionBy(*partition_cols).orderBy(order_by)
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def squared_distance(left: Column | str, right: Column | str) -> Column:
    """Return the squared Euclidean distance between two arrays."""
    return array_sum(F.zip_with(left, right, lambda a, b: (a - b) * (a - b)))
