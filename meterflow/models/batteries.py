"""Survival model that predicts when each radio's battery will reach the low level.

A battery transitions from good to fair to low, or sometimes directly from good to low. Each
transition has a daily hazard rate: observed transitions divided by days of exposure at that level.
This includes right-censored radios (no transition yet), which a mean over failures would miss.

The readings do not give the age of a good battery, so its hazard rates are constant. The hazard
rate of a fair battery may increase with time spent at that level, following a Weibull model.
"""

import math
from collections import Counter
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.devices import get_endpoint_states
from meterflow.functions.clock import DAY, seconds_between
from meterflow.operators.frames import fraction_of_rows
from meterflow.operators.series import with_previous
from meterflow.operators.skew import join_dimension
from meterflow.sources.folders import materialize

_STATE_TRANSITIONS = (("good", "fair"), ("good", "low"), ("fair", "low"))

# Candidate Weibull shape parameters. The first is a constant hazard, which is rejected only for a
# statistically significant gain in log-likelihood.
_SHAPES = [1.1**step for step in range(28)]
_MIN_LOG_LIKELIHOOD_GAIN = 2.0
_QUANTILES = 200

# Pseudocount for a transition never observed in the fleet, so that forecasts stay finite.
_PRIOR_TRANSITIONS = 0.5
# Expected transitions at which a cohort's hazard rate gets the same weight as the fleet's.
_SHRINKAGE_TRANSITIONS = 10.0


def forecast_battery_life(readings: DataFrame, meters: DataFrame) -> DataFrame:
    """Return each radio's battery level, expected `days_left` after `last_seen`, and `low_date`.

    Radios with a mostly poor signal transmit more often, so they form a separate cohort. If a
    battery is already low, `low_date` is the date it became low. `low_date` is null only beyond
    the year 9999. The meter's route is included for planning visits.
    """
    radios = materialize(_build_radio_histories(readings), "radios")
    shape = _fit_weibull_shape(radios)
    good_to_fair, good_to_low, fair_to_low = _estimate_hazard_rates(
        radios.withColumn("fair", F.col("fair") ** shape)
    )

    level = F.col("battery_level")
    days_left = F.col("days_left")
    days_fair = F.when(
        level == "fair", seconds_between("level_since", "last_seen") / DAY
    )
    days_left_if_fair = _expected_remaining_days(
        F.zeroifnull(days_fair), fair_to_low, shape
    )
    days_left_if_good = (1 + good_to_fair * days_left_if_fair) / (
        good_to_fair + good_to_low
    )
    last_seen_date = F.to_date("last_seen")
    low_date = F.when(level == "low", F.to_date("level_since")).when(
        days_left <= F.datediff(F.lit(date.max), last_seen_date),
        last_seen_date + F.ceil(days_left).cast("int"),
    )
    expected_days = (
        F.when(level == "good", days_left_if_good)
        .when(level == "fair", days_left_if_fair)
        .otherwise(0.0)
    )
    routes = meters.select("meter_id", "service_point_route")
    return (
        join_dimension(radios, routes, ["meter_id"], salts=1)
        .withColumn("days_left", F.round(expected_days, 3))
        .select(
            "endpoint_sn",
            "meter_id",
            "service_point_route",
            "battery_level",
            "level_since",
            "last_seen",
            "days_left",
            low_date.alias("low_date"),
        )
    )


def _build_radio_histories(readings: DataFrame) -> DataFrame:
    """Return each radio's latest battery level, days spent per level and observed transitions."""
    level = F.col("battery_level")
    prev_level = F.col("previous.battery_level")
    states = get_endpoint_states(readings).filter(level.isin("good", "fair", "low"))
    # Assume a transition occurs at the midpoint between consecutive readings.
    exposure_fraction = F.when(level == prev_level, 1).otherwise(0.5)
    seconds = (
        exposure_fraction * seconds_between("previous.flow_time", "flow_time")
    ).cast("long")
    latest = F.struct(F.col("flow_time").alias("last_seen"), "meter_id", level)
    return (
        with_previous(
            states, ["endpoint_sn"], "flow_time", ["battery_level"], day="day"
        )
        .groupBy("endpoint_sn")
        .agg(
            F.max(latest).alias("latest"),
            F.max(F.when(~level.eqNullSafe(prev_level), F.col("flow_time"))).alias(
                "level_since"
            ),
            (fraction_of_rows(F.col("signal_strength") == "poor") > 0.5).alias(
                "weak_signal"
            ),
            (F.sum(F.when(prev_level == "good", seconds).otherwise(0)) / DAY).alias(
                "good"
            ),
            (F.sum(F.when(prev_level == "fair", seconds).otherwise(0)) / DAY).alias(
                "fair"
            ),
            # Count each transition once, as radios sharing a serial number would appear to flap.
            *(
                (F.count_if((prev_level == a) & (level == b)) > 0)
                .cast("int")
                .alias(f"{a}_{b}")
                for a, b in _STATE_TRANSITIONS
            ),
        )
        .select("*", "latest.*")
        .drop("latest")
    )


def _fit_weibull_shape(radios: DataFrame) -> float:
    """Fit the Weibull shape to the days spent at the fair level by maximum likelihood."""
    days = F.col("fair")
    transitioned = F.col("fair_low")
    num_transitions, sum_log_days, *exposures = (
        radios.filter(days > 0)
        .agg(
            F.sum(transitioned),
            F.sum(transitioned * F.log(days)),
            *(F.sum(days**k) for k in _SHAPES),
        )
        .first()
    )
    if not num_transitions:
        return _SHAPES[0]
    log_likelihoods = {
        shape: num_transitions * math.log(shape / exposure) + shape * sum_log_days
        for shape, exposure in zip(_SHAPES, exposures)
    }
    log_likelihoods[_SHAPES[0]] += _MIN_LOG_LIKELIHOOD_GAIN
    return max(log_likelihoods, key=log_likelihoods.get)


def _estimate_hazard_rates(radios: DataFrame) -> list[Column]:
    """Return each transition's rate per unit of exposure, as an expression over `weak_signal`."""
    sum_cols = ["good", "fair", *(f"{a}_{b}" for a, b in _STATE_TRANSITIONS)]
    cohorts = (
        radios.groupBy("weak_signal")
        .agg(*(F.sum(c).alias(c) for c in sum_cols))
        .collect()
    )
    hazards = []
    for from_level, to_level in _STATE_TRANSITIONS:
        transitions = Counter(
            {
                cohort.weak_signal: cohort[f"{from_level}_{to_level}"]
                for cohort in cohorts
            }
        )
        exposure = Counter(
            {cohort.weak_signal: cohort[from_level] for cohort in cohorts}
        )
        fleet_rate = (transitions.total() or _PRIOR_TRANSITIONS) / (
            exposure.total() or 1
        )
        weak_signal_rate, other_rate = (
            (transitions[key] + _SHRINKAGE_TRANSITIONS)
            / (exposure[key] + _SHRINKAGE_TRANSITIONS / fleet_rate)
            for key in (True, False)
        )
        hazards.append(
            F.when(F.col("weak_signal"), weak_signal_rate).otherwise(other_rate)
        )
    return hazards


def _expected_remaining_days(age: Column, rate: Column, shape: float) -> Column:
    """Approximate the Weibull mean residual life at `age` by averaging evenly spaced quantiles."""

    def add_quantile(acc: Column, index: Column) -> Column:
        survival_prob = (index - 0.5) / _QUANTILES
        return acc + (age**shape - F.log(survival_prob) / rate) ** (1 / shape) - age

    indices = F.sequence(F.lit(1), F.lit(_QUANTILES))
    return F.aggregate(indices, F.lit(0.0), add_quantile) / _QUANTILES
