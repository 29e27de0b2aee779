"""Look up each meter's time zone and convert its local timestamps to UTC."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.skew import join_dimension

DEFAULT_ZONE = "America/New_York"


def with_zone(
    readings: DataFrame, meters: DataFrame, default: str = DEFAULT_ZONE
) -> DataFrame:
    """Add the meter's time zone as `zone`, using `default` if it is missing or unrecognised."""
    valid_zones = _known_zones(readings.sparkSession)
    if default not in valid_zones:
        raise ValueError(f"Unknown time zone {default!r}")
    meter_zones = meters.select(
        "meter_id", F.col("service_point_timezone").alias("zone")
    )
    meter_zones = meter_zones.filter("zone IN ('" + "', '".join(valid_zones) + "')")
    return join_dimension(readings, meter_zones, ["meter_id"]).fillna({"zone": default})


def to_utc(local_time: Column | str) -> Column:
    """Convert a local timestamp in the row's `zone` to UTC.

    Timestamps in a daylight saving gap or overlap use the offset from before the transition.
    """
    return F.convert_timezone(F.col("zone"), F.lit("UTC"), local_time)


def _known_zones(spark: SparkSession) -> list[str]:
    zone_ids = spark._jvm.java.time.ZoneId.getAvailableZoneIds()
    return sorted(spark._jvm.String.join(" ", zone_ids).split())
