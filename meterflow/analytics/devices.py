"""Status and history of physical meters and their radio endpoints, derived from readings."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterflow.functions.clock import DAY, QUARTER_HOUR, interval
from meterflow.functions.dials import encoder_delta, parse_encoder_read
from meterflow.functions.parsing import parse_number
from meterflow.functions.text import is_not_blank
from meterflow.operators.components import label_components
from meterflow.operators.dealing import repartition_by_group
from meterflow.operators.dedup import keep_max_per_key, meter_flows
from meterflow.operators.frames import (
    evaluate_once,
    all_not_null,
    safe_ratio,
    fraction_of_rows,
)
from meterflow.operators.series import runs, with_previous
from meterflow.operators.skew import join_dimension
from meterflow.schema import RADIO_STATE
from meterflow.sources.folders import materialize

_SERIAL_COLUMNS = ("meter_sn", "endpoint_sn")
_HIGH_PRECISION_DECIMAL = DecimalType(38, 24)
_REMAINDER_DECIMAL = DecimalType(26, 24)


def stopped_meters(stored: DataFrame) -> DataFrame:
    """Find meters whose readings end in at least a day of zeros, and estimate missed gallons."""
    readings = meter_flows(stored)
    is_idle = F.col("flow") == 0
    meter_stats = readings.groupBy("meter_id").agg(
        F.max(F.when(~is_idle, F.col("flow_time"))).alias("last_flowed"),
        F.count("*").alias("readings"),
        F.sum("flow").alias("total"),
    )
    n_zeros = F.count("*")
    return (
        join_dimension(readings.filter(is_idle), meter_stats, ["meter_id"], "inner")
        .filter(F.col("flow_time") > F.col("last_flowed"))
        .groupBy("meter_id")
        .agg(
            F.min("flow_time").alias("stopped_since"),
            F.max("flow_time").alias("last_seen"),
            n_zeros.alias("zero_readings"),
            (n_zeros * safe_ratio(F.max("total"), F.max("readings") - n_zeros)).alias(
                "missed_gallons"
            ),
        )
        .filter(F.col("last_seen") - F.col("stopped_since") >= interval(DAY))
    )


def reconcile_encoder_reads(stored: DataFrame, meters: DataFrame) -> DataFrame:
    """Compare gallons derived from encoder deltas with reported flows, per meter and day.

    Only readings 15 minutes apart from the same physical meter and register are paired. A pair is
    a mismatch if its encoder volume and reported flow differ by more than one encoder count.

    No single decimal type can hold every product of a delta and a resolution, so the resolution is
    split into a value rounded to six decimal places and a remainder, each multiplied separately.
    """
    register_key = ("meter_id", "meter_sn", "register_number")
    rounded = parse_number("register_resolution")
    precise = parse_number("register_resolution", _HIGH_PRECISION_DECIMAL)
    fraction_diff = (precise % F.lit(Decimal(1)).cast(_HIGH_PRECISION_DECIMAL)).cast(
        _REMAINDER_DECIMAL
    ) - (rounded % 1).cast(_REMAINDER_DECIMAL)
    remainder = F.when(rounded.isNotNull(), fraction_diff - F.round(fraction_diff))
    parsed_cols = {
        "count": parse_encoder_read(),
        "resolution": rounded,
        "rest": remainder.cast("decimal(24,24)"),
    }
    complete_rows = stored.filter(
        all_not_null("meter_id", "meter_sn", "flow_time", "flow")
    )
    encoder_reads = keep_max_per_key(
        evaluate_once(complete_rows, parsed_cols).filter(all_not_null(*parsed_cols)),
        [*register_key, "flow_time"],
        ["flow", *parsed_cols],
    )
    pairs = with_previous(encoder_reads, register_key, "flow_time", ["count"]).filter(
        F.col("flow_time") - F.col("previous.flow_time") == interval(QUARTER_HOUR)
    )
    delta = encoder_delta(F.col("previous.count"), F.col("count"), F.col("dials"))
    gallons = F.col("gallons")
    flow = F.col("flow")
    resolution = F.col("resolution")
    remainder_gallons = F.col("more_gallons")
    remainder = F.col("rest")

    def is_sum_positive(base: Column, correction: Column) -> Column:
        return F.when(F.abs(base) > 10**7, base > 0).otherwise(
            base.cast("decimal(14,6)") > -correction
        )

    is_encoder_high = is_sum_positive(
        gallons - flow - resolution, remainder_gallons - remainder
    )
    is_encoder_low = is_sum_positive(
        flow - gallons - resolution, -remainder_gallons - remainder
    )
    return (
        join_dimension(pairs, meters.select("meter_id", "dials"), ["meter_id"])
        .withColumn("gallons", delta.cast("decimal(13)") * resolution)
        .withColumn(
            "more_gallons",
            (delta.cast("decimal(13)") * remainder).cast("decimal(31,24)"),
        )
        .groupBy("meter_id", F.to_date("flow_time").alias("flow_date"))
        .agg(
            F.count("*").alias("pairs"),
            (F.sum(gallons) + F.sum(remainder_gallons).cast("double")).alias(
                "encoder_gallons"
            ),
            F.sum(flow).cast("double").alias("flow_gallons"),
            F.count_if(is_encoder_high | is_encoder_low).alias("mismatches"),
        )
    )


def build_device_history(stored: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the meter and endpoint serial numbers for each meter."""
    dedup_key = ("meter_id", "flow_time")
    deduped = keep_max_per_key(
        stored.filter(all_not_null(*dedup_key, *_SERIAL_COLUMNS)),
        dedup_key,
        _SERIAL_COLUMNS,
    )
    return runs(deduped, ["meter_id"], "flow_time", _SERIAL_COLUMNS).select(
        "meter_id",
        F.col("run_no").cast("int").alias("period_no"),
        *_SERIAL_COLUMNS,
        F.col("first_time").alias("valid_from"),
        F.col("next_time").alias("valid_to"),
        F.col("row_count").alias("readings"),
    )


def get_endpoint_states(stored: DataFrame) -> DataFrame:
    """Return one row per endpoint and timestamp, with `day`, meter and trimmed, lowercase state."""
    dedup_key = ("endpoint_sn", "flow_time")
    normalized_cols = {name: F.lower(F.trim(name)) for name in RADIO_STATE}
    states = stored.filter(all_not_null(*dedup_key)).withColumns(normalized_cols)
    partitioned = repartition_by_group(
        states.withColumn("day", F.to_date("flow_time")), ["endpoint_sn", "day"]
    )
    return keep_max_per_key(
        partitioned, [*dedup_key, "day"], ["meter_id", *RADIO_STATE]
    )


def endpoint_health(stored: DataFrame) -> DataFrame:
    """Return each endpoint's latest state, fault and poor-signal rates, and low-battery onset."""
    states = get_endpoint_states(stored)
    state_struct = F.struct(
        F.col("flow_time").alias("last_seen"), "meter_id", *RADIO_STATE
    )
    summary = states.groupBy("endpoint_sn").agg(
        F.max(state_struct).alias("latest"),
        fraction_of_rows(F.col("endpoint_status") != "active").alias("fault_share"),
        fraction_of_rows(F.col("signal_strength") == "poor").alias("poor_signal_share"),
    )
    is_low = F.col("battery_level") == "low"
    time = F.col("flow_time")
    last_charged = states.groupBy("endpoint_sn").agg(
        F.max(F.when(~is_low, time)).alias("last_charged")
    )
    low_battery_onsets = (
        join_dimension(
            states.filter(is_low).select("endpoint_sn", time),
            last_charged,
            ["endpoint_sn"],
        )
        .filter(F.col("last_charged").isNull() | (time > F.col("last_charged")))
        .groupBy("endpoint_sn")
        .agg(F.min(time).alias("low_battery_since"))
    )
    return summary.join(low_battery_onsets, "endpoint_sn", "left").select(
        "endpoint_sn",
        "latest.*",
        "fault_share",
        "poor_signal_share",
        "low_battery_since",
    )


def find_identity_groups(stored: DataFrame) -> DataFrame:
    """Group meters into connected components linked by shared serial numbers.

    Meters that share a serial each get an edge to their lowest meter id, instead of pairwise edges.
    """
    meter_serials = (
        stored.filter(all_not_null("meter_id"))
        .select("meter_id", *_SERIAL_COLUMNS)
        .distinct()
    )
    meter_serials = materialize(meter_serials, "fittings")
    device_key = ["kind", "serial"]
    unpivoted = meter_serials.unpivot("meter_id", _SERIAL_COLUMNS, *device_key).filter(
        is_not_blank("serial")
    )
    min_ids = unpivoted.groupBy(*device_key).agg(F.min("meter_id").alias("least_meter"))
    edges = join_dimension(unpivoted, min_ids, device_key, salts=1).select(
        "meter_id", "least_meter"
    )
    members = meter_serials.selectExpr(
        "meter_id AS member", "meter_id AS node"
    ).distinct()
    return label_components(members, edges).toDF("meter_id", "group_id", "group_size")
