"""Anomaly scoring and ranking of meter-days."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.text import keyword
from meterflow.models.features import HOURS_PER_DAY, hourly_rates
from meterflow.operators.frames import (
    all_not_null,
    safe_ratio,
    fraction_of_rows,
    sum_columns,
)
from meterflow.operators.medians import exact_medians
from meterflow.operators.series import add_rank
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import ScratchFolder

_METER_DAY_KEY = ["meter_id", "flow_date"]
_PEER_GROUP_KEY = ["location_building_type", "flow_date"]

_LOOKBACK_DAYS = 7
_MIN_PEERS = 3
# Converts a median absolute deviation to a standard deviation.
_MAD_TO_SIGMA = 1.4826
# Lower bound on a meter's day-to-day variation, as a log ratio.
_MIN_VARIATION = 0.15
# An increase in the minimum hourly rate by this fraction of the mean rate scores 1.
_BASE_FLOW_STEP = 0.1
# Score for a full day with a faulty endpoint status.
_FAULT_SCORE = 4.0
# Smoothing term in gallons per hour, added before comparing rates so tiny flows are not anomalous.
_NEGLIGIBLE_RATE = 0.25


def anomaly_scores(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each meter-day's component scores and `anomaly_rank` (1 is the most anomalous).

    All scores are roughly in standard deviations:

    - `history_score`: deviation of the day's gallons from the meter's baseline for those hours;
    - `peer_score`: the same, minus the building type's median deviation that day (e.g. a holiday);
    - `base_flow_score`: increase in the minimum hourly rate over the baseline (e.g. a leak);
    - `device_score`: based on the fraction of the day the endpoint reported a fault.

    `anomaly_score` is the mean of the first two plus the others, and `main_reason` identifies its
    largest component. The first two scores and `excess_gallons` are null until the meter has an
    earlier day of the same type (weekday or weekend).
    """
    scratch = ScratchFolder(readings.sparkSession, "anomalies")
    building_types = meters.select("meter_id", "location_building_type")
    meter_days = scratch.save(
        join_dimension(
            _compute_history_deviation(readings), building_types, ["meter_id"], salts=1
        )
    )
    peer_medians = (
        exact_medians(
            meter_days.filter(all_not_null("deviation")), _PEER_GROUP_KEY, "deviation"
        )
        .filter(F.col("size") >= _MIN_PEERS)
        .select(*_PEER_GROUP_KEY, F.col("median").alias("shared"))
    )
    fault_shares = (
        readings.filter(all_not_null("meter_id", "flow_time"))
        .groupBy("meter_id", F.to_date("flow_time").alias("flow_date"))
        .agg(
            fraction_of_rows(keyword("endpoint_status") != "active").alias(
                "fault_share"
            )
        )
    )

    deviation = F.col("deviation")
    variation = F.col("variation")
    component_scores = {
        "history_score": F.abs(deviation) / variation,
        "peer_score": F.abs(deviation - F.zeroifnull("shared")) / variation,
        "base_flow_score": F.col("base_flow_rise") / _BASE_FLOW_STEP,
        "device_score": F.col("fault_share") * _FAULT_SCORE,
    }
    volume_score = F.zeroifnull(F.col("history_score") + F.col("peer_score")) / 2
    base_flow_score = F.col("base_flow_score")
    device_score = F.col("device_score")
    reason = (
        F.when(F.greatest(volume_score, base_flow_score, device_score) < 1, "ordinary")
        .when(device_score >= F.greatest(volume_score, base_flow_score), "device_fault")
        .when(base_flow_score >= volume_score, "base_flow")
        .when(deviation > 0, "high_use")
        .otherwise("low_use")
    )
    scored = scratch.save(
        join_dimension(meter_days, peer_medians, _PEER_GROUP_KEY)
        .join(fault_shares, _METER_DAY_KEY)
        .withColumns(
            {name: F.round(score, 6) for name, score in component_scores.items()}
        )
        .select(
            *_METER_DAY_KEY,
            F.round("gallons", 6).alias("gallons"),
            F.round("excess_gallons", 6).alias("excess_gallons"),
            *component_scores,
            (volume_score + base_flow_score + device_score).alias("anomaly_score"),
            reason.alias("main_reason"),
        )
    )
    return add_rank(scored, [F.desc("anomaly_score"), *_METER_DAY_KEY], "anomaly_rank")


def _compute_history_deviation(readings: DataFrame) -> DataFrame:
    """Compute each meter-day's log-ratio `deviation` from baseline and its expected `variation`.

    An hour's baseline is its median rate over the last few days of the same type (weekday or
    weekend). Later days are excluded, or a meter that stops would make its valid days anomalous.
    """
    meter_window = Window.partitionBy("meter_id")
    hour_window = Window.partitionBy("meter_id", "hour_of_day", "weekend").orderBy(
        "flow_date"
    )
    lagged_rates = (
        F.lag("rate", offset).over(hour_window)
        for offset in range(1, _LOOKBACK_DAYS + 1)
    )
    history_size = F.size("earlier")
    middle_rates = (
        F.get("earlier", F.floor(n / 2).cast("int"))
        for n in (history_size - 1, history_size)
    )
    comparable_rate = F.when(F.col("usual").isNotNull(), F.col("rate"))
    meter_days = (
        hourly_rates(readings)
        .withColumn("scale", F.avg(F.abs("rate")).over(meter_window) + _NEGLIGIBLE_RATE)
        .withColumn("earlier", F.sort_array(F.array_compact(F.array(*lagged_rates))))
        .withColumn("usual", sum_columns(middle_rates) / 2)
        .groupBy(*_METER_DAY_KEY, "scale")
        .agg(
            F.count("usual").alias("hours"),
            F.max(history_size).alias("days_known"),
            F.sum("rate").alias("gallons"),
            F.sum(comparable_rate).alias("compared_gallons"),
            F.sum("usual").alias("usual_gallons"),
            F.greatest(F.min(comparable_rate) - F.min("usual"), F.lit(0.0)).alias(
                "rise"
            ),
        )
    )
    smoothing = F.col("hours") * (F.col("scale") * _MIN_VARIATION + _NEGLIGIBLE_RATE)
    actual = F.greatest("compared_gallons", F.lit(0.0)) + smoothing
    baseline = F.greatest("usual_gallons", F.lit(0.0)) + smoothing
    robust_stddev = _MAD_TO_SIGMA * F.median(F.abs("deviation")).over(meter_window)
    # Partial days and days with little history get lower confidence.
    coverage = F.col("hours") / HOURS_PER_DAY
    confidence = F.sqrt(coverage * F.col("days_known") / (F.col("days_known") + 1))
    return meter_days.withColumn(
        "deviation", F.log(safe_ratio(actual, baseline))
    ).withColumns(
        {
            "variation": safe_ratio(
                F.greatest(robust_stddev, F.lit(_MIN_VARIATION)), confidence
            ),
            "base_flow_rise": F.col("rise") / F.col("scale") * coverage,
            "excess_gallons": F.col("compared_gallons") - F.col("usual_gallons"),
        }
    )
