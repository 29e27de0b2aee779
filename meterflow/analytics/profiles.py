"""Usage baselines and outlier detection for meters and building types."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import READINGS_PER_DAY, is_weekend, month_start
from meterflow.operators.dealing import repartition_by_group
from meterflow.operators.dedup import meter_flows
from meterflow.operators.frames import all_not_null, safe_ratio
from meterflow.operators.medians import exact_medians, middle_values
from meterflow.operators.skew import hot_key_predicate, join_dimension
from meterflow.sources.folders import materialize

SPIKE_MAD_THRESHOLD = 10
MIN_BASELINE_READINGS = 8

# About 30 years of 15-minute readings. Larger meters avoid the single-task sort per hour of day.
SKEWED_METER_ROW_THRESHOLD = 1_000_000

_PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
_RANK_ERROR = 0.001
_METER_HOUR_KEY = ("meter_id", "hour_of_day")


def hourly_load_profile(stored: DataFrame, meters: DataFrame) -> DataFrame:
    """Return mean flow, exact median and idle share by building type, weekend flag and hour."""
    group_cols = ("location_building_type", "weekend", "hour_of_day")
    with_building_type = join_dimension(
        stored.select("meter_id", "flow_time", "flow"),
        meters.select("meter_id", "location_building_type"),
        ["meter_id"],
    )
    readings = (
        meter_flows(with_building_type, "location_building_type")
        .withColumns(
            {"weekend": is_weekend("flow_time"), "hour_of_day": F.hour("flow_time")}
        )
        .select(*group_cols, "meter_id", "flow")
    )
    summary = readings.groupBy(*group_cols).agg(
        F.count("*").alias("readings"),
        F.count_distinct("meter_id").alias("meter_count"),
        F.sum("flow").alias("total"),
        F.count_if(F.col("flow") == 0).alias("idle"),
    )
    medians = exact_medians(readings, group_cols, "flow").select(
        F.struct(*group_cols).alias("cell"), "median"
    )
    return (
        summary.withColumn("cell", F.struct(*group_cols))
        .join(medians, "cell")
        .select(
            *group_cols,
            "readings",
            "meter_count",
            safe_ratio("total", "readings").alias("mean_flow"),
            F.col("median").alias("median_flow"),
            safe_ratio("idle", "readings").alias("idle_share"),
        )
    )


def peer_comparison(stored: DataFrame, meters: DataFrame) -> DataFrame:
    """Compare each meter's daily gallons per person with the median for its building type.

    Meters with less than a day of readings, no building type or no occupants are excluded.
    """
    type_col = "location_building_type"
    usage_col = "gallons_per_person_day"
    per_meter = (
        meter_flows(stored)
        .groupBy("meter_id")
        .agg(F.count("*").alias("readings"), F.sum("flow").alias("total"))
        .filter(F.col("readings") >= READINGS_PER_DAY)
    )
    eligible_meters = meters.filter(
        all_not_null(type_col) & (F.col("location_population") > 0)
    )
    per_person = (
        READINGS_PER_DAY
        * safe_ratio("total", "readings")
        / F.col("location_population")
    )
    usage = per_meter.join(eligible_meters, "meter_id").select(
        "meter_id", type_col, per_person.alias(usage_col)
    )
    usage = materialize(usage, "usage")
    return join_dimension(
        usage, exact_medians(usage, [type_col], usage_col), [type_col]
    ).select(
        "meter_id",
        type_col,
        usage_col,
        F.col("size").alias("peers"),
        F.col("median").alias("peer_median"),
        safe_ratio(usage_col, "median").alias("peer_ratio"),
    )


def usage_spikes(
    stored: DataFrame, skew_threshold: int = SKEWED_METER_ROW_THRESHOLD
) -> DataFrame:
    """Find readings more than ten MADs above their meter's median flow for that hour of day.

    The baseline and the median absolute deviation (MAD) are both exact lower medians, computed in
    one shuffle. Meters with at least `skew_threshold` rows use a histogram instead, which takes
    more shuffles but distributes their rows across tasks.
    """
    is_hot_key = hot_key_predicate(stored, ["meter_id"], skew_threshold)
    if is_hot_key is None:
        with_mad = _with_median_abs_deviation(stored, _with_sorted_median)
    else:
        with_mad = _with_median_abs_deviation(
            stored.filter(~is_hot_key), _with_sorted_median
        ).unionByName(
            _with_median_abs_deviation(
                stored.filter(is_hot_key), _with_histogram_median
            )
        )
    excess = F.col("flow") - F.col("usual_flow")
    mad = F.col("spread")
    has_baseline = (F.col("size") >= MIN_BASELINE_READINGS) & (mad > 0)
    return with_mad.filter(has_baseline & (excess > SPIKE_MAD_THRESHOLD * mad)).select(
        "meter_id",
        "flow_time",
        "flow",
        F.col("usual_flow").cast("double"),
        mad.cast("double"),
        safe_ratio(excess, mad).alias("score"),
    )


def flow_quantiles(stored: DataFrame, meters: DataFrame) -> DataFrame:
    """Return approximate percentiles of positive flows per meter size, by month and overall."""
    flows = stored.filter(all_not_null("flow_time") & (F.col("flow") > 0)).select(
        "meter_id",
        month_start("flow_time").alias("month_start"),
        F.col("flow").cast("double"),
    )
    estimates = F.percentile_approx(
        "flow", list(_PERCENTILES.values()), round(1 / _RANK_ERROR)
    )
    group_cols = ["meter_size", "month_start"]
    return (
        join_dimension(flows, meters.select("meter_id", "meter_size"), ["meter_id"])
        .groupingSets([group_cols, ["meter_size"]], *group_cols)
        .agg(F.count("*").alias("row_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[i] for i, name in enumerate(_PERCENTILES)}
        )
        .drop("estimates")
    )


def _with_median_abs_deviation(
    stored: DataFrame, with_median: Callable[..., DataFrame]
) -> DataFrame:
    valid_rows = stored.filter(all_not_null("meter_id", "flow_time"))
    partitioned = repartition_by_group(
        valid_rows.withColumn("hour_of_day", F.hour("flow_time")), _METER_HOUR_KEY
    )
    readings = meter_flows(partitioned, "hour_of_day")
    with_baseline = with_median(readings, "flow", "usual_flow")
    abs_deviation = F.abs(F.col("flow") - F.col("usual_flow"))
    return with_median(
        with_baseline.withColumn("distance", abs_deviation), "distance", "spread"
    )


def _with_sorted_median(readings: DataFrame, value: str, name: str) -> DataFrame:
    rank_window = Window.partitionBy(*_METER_HOUR_KEY).orderBy(value)
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    group_size = F.count("*").over(full_window)
    is_median = F.row_number().over(rank_window) == F.ceil(group_size / 2)
    marked = readings.withColumns(
        {name: F.when(is_median, F.col(value)), "size": group_size}
    )
    return marked.withColumn(name, F.max(name).over(full_window))


def _with_histogram_median(readings: DataFrame, value: str, name: str) -> DataFrame:
    medians = middle_values(readings, _METER_HOUR_KEY, value).withColumnRenamed(
        "lower", name
    )
    return join_dimension(readings.drop("size"), medians.drop("upper"), _METER_HOUR_KEY)
