"""A day-ahead forecast of each meter's hourly demand."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.models.features import (
    OTHER_DAY_TYPE_WEIGHT,
    hourly_rates,
    full_partition_window,
)
from meterflow.operators.dealing import task_count_for_rows

MIN_TRAINING_HOURS = 48

# Weight, in hours, of the meter's overall mean, which is the fallback for hours with no history.
_BASELINE_WEIGHT = 0.01


def forecast_last_day(readings: DataFrame) -> DataFrame:
    """Return predicted and actual hourly rates for each meter's last day, trained on earlier days.

    The forecast is the meter's weighted mean for that hour of the day. Days of the same type
    (weekday or weekend) get full weight and others are downweighted. `baseline_rate` is the
    meter's mean over all training hours.
    """
    meter_window = full_partition_window("meter_id", order_by="hour_start")
    hour_window = full_partition_window(
        "meter_id", "hour_of_day", order_by="hour_start"
    )
    day_type_window = full_partition_window(
        "meter_id", "hour_of_day", "weekend", order_by="hour_start"
    )

    def weight_by_day_type(aggregate: Column) -> Column:
        same_type, all_types = (
            F.zeroifnull(aggregate.over(window))
            for window in (day_type_window, hour_window)
        )
        return (
            same_type * (1 - OTHER_DAY_TYPE_WEIGHT) + all_types * OTHER_DAY_TYPE_WEIGHT
        )

    weighted_sum = weight_by_day_type(F.sum("known")) + _BASELINE_WEIGHT * F.col(
        "baseline_rate"
    )
    total_weight = weight_by_day_type(F.count("known")) + _BASELINE_WEIGHT
    is_training_day = F.col("flow_date") < F.max("flow_date").over(meter_window)
    return (
        hourly_rates(readings)
        .repartition(
            task_count_for_rows(readings.sparkSession, readings.count()), "meter_id"
        )
        .withColumn("known", F.when(is_training_day, F.col("rate")))
        .withColumns(
            {
                "baseline_rate": F.avg("known").over(meter_window),
                "hours": F.count("known").over(meter_window),
            }
        )
        .withColumn(
            "predicted_rate", F.greatest(weighted_sum / total_weight, F.lit(0.0))
        )
        .filter(F.col("known").isNull() & (F.col("hours") >= MIN_TRAINING_HOURS))
        .withColumnRenamed("rate", "actual_rate")
        .select(
            "meter_id", "hour_start", "actual_rate", "baseline_rate", "predicted_rate"
        )
    )
