"""Imputation of readings lost during long outages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    QUARTER_HOUR,
    READINGS_PER_DAY,
    interval,
    is_weekend,
)
from meterflow.functions.dials import encoder_delta, parse_encoder_read
from meterflow.functions.parsing import parse_number
from meterflow.models.features import OTHER_DAY_TYPE_WEIGHT
from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.frames import safe_ratio, spread
from meterflow.operators.gaps import (
    SHORT_GAP_READINGS,
    floor_to_quarter_hours,
    with_gap_before,
)
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import materialize


def estimate_long_gaps(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Impute `flow` for every missing quarter hour in gaps longer than two hours.

    Estimates follow the meter's mean flow by hour and day type. The register keeps counting during
    an outage, so if both ends of a gap have a count from the same register, the estimates are
    scaled to sum to the metered volume and `basis` is `dials`. Otherwise it is `profile`. Gaps are
    split into one-day chunks and repartitioned to avoid skew from long outages.
    """
    slots = _observed_slots(readings)
    gap_key = ["meter_id", "gap_start"]
    gaps = join_dimension(
        _find_long_gaps(slots, meters),
        _build_usage_profiles(slots),
        ["meter_id"],
        salts=1,
    )
    gaps = materialize(gaps, "gaps")
    mean_flow = safe_ratio(F.sum("learned"), F.count("learned")).alias("mean")
    gap_means = _missing_slots(gaps).groupBy(gap_key).agg(mean_flow)
    metered = F.col("metered")
    expected_flow = F.coalesce("learned", "mean", "flow_at_ends")
    share = F.coalesce(safe_ratio(expected_flow, "mean"), F.lit(1)) / F.col(
        "missing_readings"
    )
    return _missing_slots(gaps.join(gap_means, gap_key)).select(
        "meter_id",
        "flow_time",
        F.coalesce(metered * share, expected_flow).alias("flow"),
        "gap_start",
        "gap_end",
        F.when(metered.isNull(), "profile").otherwise("dials").alias("basis"),
    )


def _observed_slots(readings: DataFrame) -> DataFrame:
    """Deduplicate by meter and quarter hour, keeping the maximum flow and its register count."""
    register_reads = floor_to_quarter_hours(readings).withColumns(
        {
            "count": parse_encoder_read(),
            "register": F.struct("meter_sn", "register_number"),
        }
    )
    value_cols = ["flow", "count", "register", "register_resolution"]
    return keep_max_per_key(register_reads, ["meter_id", "flow_time"], value_cols)


def _find_long_gaps(slots: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each long gap, with `metered` gallons if its register counts are valid."""
    lagged_slots = with_gap_before(slots, ["flow", "count", "register"])
    gaps = lagged_slots.filter(F.col("missing_readings") > SHORT_GAP_READINGS)

    resolution = parse_number("register_resolution").cast("double")
    count_delta = encoder_delta(F.col("previous.count"), F.col("count"), F.col("dials"))
    # The closing count includes the closing reading's own flow, and may lag it by one count.
    gallons = count_delta * resolution - F.col("flow")
    is_same_register = F.col("register") == F.col("previous.register")
    is_valid_delta = (
        is_same_register
        & F.col("register.meter_sn").isNotNull()
        & (gallons >= -resolution)
    )
    mean_boundary_flow = (F.col("flow") + F.col("previous.flow")).cast("double") / 2
    return join_dimension(
        gaps, meters.select("meter_id", "dials"), ["meter_id"], salts=1
    ).select(
        "meter_id",
        (F.col("previous.flow_time") + interval(QUARTER_HOUR)).alias("gap_start"),
        F.col("flow_time").alias("gap_end"),
        "missing_readings",
        F.when(is_valid_delta, F.greatest(gallons, F.lit(0.0))).alias("metered"),
        F.greatest(mean_boundary_flow, F.lit(0.0)).alias("flow_at_ends"),
    )


def _missing_slots(gaps: DataFrame) -> DataFrame:
    """Explode gaps into missing quarter hours, with the profile flow as `learned` if available."""
    last_offset = F.col("missing_readings") - 1
    daily_chunks = gaps.withColumn(
        "first", F.explode(F.sequence(F.lit(0), last_offset, F.lit(READINGS_PER_DAY)))
    )
    chunk_offsets = F.sequence(
        "first", F.least(F.col("first") + READINGS_PER_DAY - 1, last_offset)
    )
    hour_profile = F.try_element_at("profile", F.hour("flow_time"))
    profile_flow = F.when(
        is_weekend("flow_time"), hour_profile["at_weekends"]
    ).otherwise(hour_profile["on_weekdays"])
    return (
        spread(daily_chunks, "meter_id", "gap_start", "first")
        .withColumn("step", F.explode(chunk_offsets))
        .withColumn(
            "flow_time", F.col("gap_start") + interval(QUARTER_HOUR) * F.col("step")
        )
        .withColumn("learned", profile_flow.cast("decimal(28,14)"))
    )


def _build_usage_profiles(slots: DataFrame) -> DataFrame:
    flow = F.greatest("flow", F.lit(0))
    weekend = is_weekend("flow_time")

    def weighted_mean(is_same_day_type: Column) -> Column:
        weighted_sum = F.zeroifnull(
            F.sum(F.when(is_same_day_type, flow))
        ) + OTHER_DAY_TYPE_WEIGHT * F.sum(flow)
        return weighted_sum / (
            F.count_if(is_same_day_type) + OTHER_DAY_TYPE_WEIGHT * F.count("*")
        )

    slots_by_hour = slots.groupBy("meter_id", F.hour("flow_time").alias("hour_of_day"))
    means = F.struct(
        weighted_mean(~weekend).alias("on_weekdays"),
        weighted_mean(weekend).alias("at_weekends"),
    )
    profile = F.map_from_entries(F.collect_list(F.struct("hour_of_day", "means")))
    return (
        slots_by_hour.agg(means.alias("means"))
        .groupBy("meter_id")
        .agg(profile.alias("profile"))
    )
