"""Entry points that run each model on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.models import (
    anomalies,
    batteries,
    building_types,
    change_points,
    demand,
    leak_screen,
    load_shapes,
    outages,
)
from meterflow.sources.datasets import load, load_all


def forecast_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter's hourly demand on its last day from the preceding days."""
    return demand.forecast_last_day(load(spark, data_dir, "stored_readings"))


def leak_day_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a leak flag for each meter-day from its flows."""
    return leak_screen.score_leak_days(load(spark, data_dir, "stored_readings"))


def infer_building_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each meter's building type from its usage pattern."""
    readings, meters = load_all(spark, data_dir, "stored_readings", "meters")
    return building_types.infer_building_type(readings, meters)


def load_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters into six clusters by daily load shape."""
    return load_shapes.load_shape_clusters(load(spark, data_dir, "stored_readings"))


def usage_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all meter-days by anomaly score."""
    return anomalies.anomaly_scores(
        *load_all(spark, data_dir, "stored_readings", "meters")
    )


def usage_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each meter's history into segments of stable usage."""
    return change_points.detect_usage_segments(load(spark, data_dir, "stored_readings"))


def estimate_long_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute readings for outages longer than two hours."""
    readings = load(spark, data_dir, "stored_readings")
    return outages.estimate_long_gaps(readings, load(spark, data_dir, "meters"))


def battery_life_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast when each radio's battery will reach the low level."""
    readings = load(spark, data_dir, "stored_readings")
    return batteries.forecast_battery_life(readings, load(spark, data_dir, "meters"))
