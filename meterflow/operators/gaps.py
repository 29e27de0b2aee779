"""Gap detection and interpolation for quarter-hourly meter time series."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import QUARTER_HOUR, floor_time, interval
from meterflow.operators.frames import all_not_null
from meterflow.operators.series import with_previous

# Gaps of up to two hours are linearly interpolated; longer ones need the meter's daily profile.
SHORT_GAP_READINGS = 8


def floor_to_quarter_hours(readings: DataFrame) -> DataFrame:
    """Floor `flow_time` to the quarter hour, dropping rows with a null meter, time or flow."""
    valid_readings = readings.filter(all_not_null("meter_id", "flow_time", "flow"))
    return valid_readings.withColumn("flow_time", floor_time("flow_time"))


def quarter_hour_flows(readings: DataFrame) -> DataFrame:
    """Return the maximum flow per meter for each quarter hour that has a reading."""
    grouped = floor_to_quarter_hours(readings).groupBy("meter_id", "flow_time")
    return grouped.agg(F.max("flow").alias("flow"))


def with_gap_before(readings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Add each quarter-hourly row's `previous` row and the count of `missing_readings` between."""
    elapsed_seconds = (F.col("flow_time") - F.col("previous.flow_time")).cast("long")
    lagged = with_previous(readings, ["meter_id"], "flow_time", columns)
    return lagged.withColumn(
        "missing_readings", (elapsed_seconds / QUARTER_HOUR).cast("long") - 1
    )


def fill_short_gaps(
    readings: DataFrame, max_gap: int = SHORT_GAP_READINGS
) -> DataFrame:
    """Return quarter-hourly flows per meter, filling gaps of up to `max_gap` readings.

    Filled rows are linearly interpolated and flagged as `estimated`.
    """
    gap_size = F.col("missing_readings")
    steps_back = F.col("steps_back")
    flow = F.col("flow").cast("double")
    previous_flow = F.col("previous.flow").cast("double")
    fill_count = F.when(gap_size <= max_gap, gap_size).otherwise(0)
    interpolated = (flow * (gap_size + 1 - steps_back) + previous_flow * steps_back) / (
        gap_size + 1
    )
    return (
        with_gap_before(quarter_hour_flows(readings), ["flow"])
        .withColumn("steps_back", F.explode(F.sequence(F.lit(0), fill_count)))
        .select(
            "meter_id",
            (F.col("flow_time") - interval(QUARTER_HOUR) * steps_back).alias(
                "flow_time"
            ),
            F.when(steps_back > 0, interpolated).otherwise(flow).alias("flow"),
            (steps_back > 0).alias("estimated"),
        )
    )
