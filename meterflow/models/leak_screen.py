"""Classifier that predicts the service's leak flag from flows, to screen meters that lack it."""

from collections.abc import Mapping
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.frames import all_not_null, safe_ratio, sum_columns
from meterflow.operators.series import calendar_day_window
from meterflow.session import run_concurrently
from meterflow.sources.folders import materialize

MIN_READINGS = 48
FOLDS = 3

_FEATURES = (
    "flowing",
    "flowing_at_night",
    "never_stops",
    "floor",
    "flowing_day_before",
    "never_stops_day_before",
    "flowing_evening_before",
)
_NIGHT_END_HOUR = 5
_EVENING_START_HOUR = 21
_REGULARISATION = 0.003
_SCORE_DECIMALS = 6


def score_leak_days(readings: DataFrame) -> DataFrame:
    """Return each meter-day's flow-based `leak_score` and whether the service `flagged` a leak.

    Meters are hashed into folds. Each fold is scored by a logistic regression trained on the
    other folds, so no meter is scored by a model trained on its own labels.
    """
    days = materialize(_build_daily_features(readings), "meter-days")
    count_rows = days.groupBy("fold", "flagged").count().collect()
    class_counts = {(fold, flagged): count for fold, flagged, count in count_rows}
    fold_scores = run_concurrently(
        readings.sparkSession,
        *(
            partial(_fit_excluding_fold, fold, days, class_counts)
            for fold in range(FOLDS)
        )
    )
    # Round off floating-point noise that depends on the order in which gradients were summed.
    score = F.round(F.array(*fold_scores)[F.col("fold")], _SCORE_DECIMALS)
    return days.select("meter_id", "flow_date", "flagged", score.alias("leak_score"))


def _build_daily_features(readings: DataFrame) -> DataFrame:
    """Build the features, label and fold for each meter-day.

    A leak causes continuous flow and is flagged once that flow has lasted a day.
    """
    flow, hour = F.col("flow"), F.hour("flow_time")

    def positive_flow_fraction(in_period: Column) -> Column:
        return safe_ratio(
            F.count_if(in_period & (flow > 0)), F.count_if(in_period & flow.isNotNull())
        )

    def lag_one_day(name: str) -> Column:
        return F.zeroifnull(
            F.max(name).over(calendar_day_window(["meter_id"], "flow_date", -1, -1))
        )

    daily_fraction = positive_flow_fraction(F.lit(True))
    min_to_mean_ratio = safe_ratio(
        F.greatest(F.min(flow), F.lit(0)), safe_ratio(F.sum(flow), F.count(flow))
    )
    return (
        readings.filter(all_not_null("meter_id", "flow_time"))
        .groupBy("meter_id", "flow_time")
        .agg(F.max(flow).alias("flow"), F.max("current_leak_rate").alias("leak_rate"))
        .groupBy("meter_id", F.to_date("flow_time").alias("flow_date"))
        .agg(
            F.count(flow).alias("readings"),
            (F.count_if(F.col("leak_rate") > 0) > 0).alias("flagged"),
            daily_fraction.alias("flowing"),
            F.coalesce(
                positive_flow_fraction(hour < _NIGHT_END_HOUR), daily_fraction
            ).alias("flowing_at_night"),
            positive_flow_fraction(hour >= _EVENING_START_HOUR).alias(
                "flowing_evening"
            ),
            (F.min(flow) > 0).cast("double").alias("never_stops"),
            F.zeroifnull(min_to_mean_ratio).alias("floor"),
        )
        .withColumns(
            {
                "flowing_day_before": lag_one_day("flowing"),
                "never_stops_day_before": lag_one_day("never_stops"),
                "flowing_evening_before": lag_one_day("flowing_evening"),
                "fold": F.pmod(F.hash("meter_id"), F.lit(FOLDS)),
            }
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .select("meter_id", "flow_date", "flagged", "fold", *_FEATURES)
    )


def _fit_excluding_fold(
    fold: int, days: DataFrame, sizes: Mapping[tuple[int, bool], int]
) -> Column:
    """Fit a model on the other folds and return its score as an expression over the features."""
    num_positive, num_negative = (
        sum(
            count
            for (fold_id, flagged), count in sizes.items()
            if fold_id != fold and flagged == label
        )
        for label in (True, False)
    )
    if not num_positive or not num_negative:
        return F.lit((num_positive + 1) / (num_positive + num_negative + 2))

    training_data = days.filter(F.col("fold") != fold).select(
        array_to_vector(F.array(*_FEATURES)).alias("features"),
        F.col("flagged").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=_REGULARISATION, tol=1e-5).fit(training_data)
    terms = (
        F.col(name) * float(weight)
        for name, weight in zip(_FEATURES, model.coefficients)
    )
    return 1 / (1 + F.exp(-(sum_columns(terms) + model.intercept)))
