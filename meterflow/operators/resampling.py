"""Resample radio messages, sent every few minutes in mixed units, to gallons per 15 minutes."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import QUARTER_HOUR, floor_time
from meterflow.functions.text import is_not_blank
from meterflow.functions.units import GALLONS_PER_UNIT, flow_in_gallons, has_known_unit
from meterflow.operators.dedup import distinct_reads
from meterflow.operators.frames import all_not_null
from meterflow.operators.skew import join_dimension
from meterflow.schema import RADIO_STATE

SERIES = ("meter_id", "register_number", "flow_unit")


def resample_quarter_hour(
    messages: DataFrame,
    keys: Sequence[str] = SERIES,
    bucket_seconds: int = QUARTER_HOUR,
) -> DataFrame:
    """Aggregate deduplicated reads to one row per series and non-empty time bucket.

    `flow_time` is the start of the bucket. Flows are summed without unit conversion, and the radio
    state comes from the latest read in the bucket.
    """
    valid_messages = messages.filter(all_not_null("meter_id", "read_time"))
    return (
        distinct_reads(valid_messages, *keys, "read_time", "flow", *RADIO_STATE)
        .groupBy(*keys, floor_time("read_time", bucket_seconds).alias("flow_time"))
        .agg(
            F.count("*").alias("read_count"),
            F.sum("flow").cast("double").alias("flow"),
            F.max(F.struct("read_time", "read_id", *RADIO_STATE)).alias("latest"),
        )
        .select(
            *keys,
            "flow_time",
            "read_count",
            "flow",
            *(f"latest.{name}" for name in RADIO_STATE),
        )
    )


def convert_to_gallons(
    messages: DataFrame, factors: Mapping[str, Decimal] = GALLONS_PER_UNIT
) -> DataFrame:
    """Return deduplicated reads in known units, with their `source_unit` and flow in `gallons`."""
    return distinct_reads(
        messages.filter(has_known_unit(factors)),
        "meter_id",
        "register_number",
        "read_time",
        F.col("flow_unit").alias("source_unit"),
        flow_in_gallons(factors).cast("double").alias("gallons"),
    )


def unconvertible_reads(
    messages: DataFrame, factors: Mapping[str, Decimal] = GALLONS_PER_UNIT
) -> DataFrame:
    """Return distinct reads in unknown units. These are never assumed to be gallons."""
    return messages.filter(~has_known_unit(factors)).distinct()


def resample_reads_to_report(messages: DataFrame, meters: DataFrame) -> DataFrame:
    """Sum gallons per account, location and 15-minute bucket across all meters and registers.

    Reads are pre-aggregated per meter before the join to the meter dimension, so `meter_count`
    does not need a distinct count.
    """
    valid_messages = messages.filter(
        has_known_unit() & all_not_null("meter_id", "flow", "read_time")
    )
    meter_totals = (
        distinct_reads(
            valid_messages, "meter_id", "read_time", flow_in_gallons().alias("gallons")
        )
        .groupBy("meter_id", floor_time("read_time").alias("flow_time"))
        .agg(F.sum("gallons").alias("gallons"), F.count("*").alias("read_count"))
    )
    meter_locations = meters.select("meter_id", "account_id", "location_name").filter(
        is_not_blank("account_id") & is_not_blank("location_name")
    )
    return (
        join_dimension(meter_totals, meter_locations, ["meter_id"], "inner")
        .groupBy("account_id", "location_name", "flow_time")
        .agg(
            F.sum("gallons").cast("double").alias("gallons"),
            F.sum("read_count").alias("read_count"),
            F.count("*").alias("meter_count"),
        )
    )
