"""Entry points that run the usage, leak and device reports on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import consumption, devices, leaks, profiles
from meterflow.sources.datasets import load, load_all


def daily_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily usage per location, with the peak reading and a rolling 7-day total."""
    return consumption.daily_consumption(load(spark, data_dir, "stored_readings"))


def monthly_consumption_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly usage per location, per account and overall."""
    return consumption.monthly_rollup(load(spark, data_dir, "stored_readings"))


def top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five meters by usage in each district and month."""
    return consumption.top_consumers(
        *load_all(spark, data_dir, "stored_readings", "meters")
    )


def peak_hour_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's monthly peak demand over a sliding one-hour window."""
    return consumption.peak_hour_demand(load(spark, data_dir, "stored_readings"))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical usage by hour of day for each building type."""
    return profiles.hourly_load_profile(
        *load_all(spark, data_dir, "stored_readings", "meters")
    )


def peer_usage_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's daily usage per person with the median for its building type."""
    return profiles.peer_comparison(
        *load_all(spark, data_dir, "stored_readings", "meters")
    )


def usage_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings far above their meter's median flow for that hour of day."""
    return profiles.usage_spikes(load(spark, data_dir, "stored_readings"))


def approx_flow_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate flow percentiles per meter size."""
    return profiles.flow_quantiles(
        *load_all(spark, data_dir, "stored_readings", "meters")
    )


def reported_leak_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per leak flagged by the service."""
    return leaks.find_reported_leak_episodes(load(spark, data_dir, "stored_readings"))


def continuous_flow_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each meter's periods of continuous flow lasting at least a day."""
    return leaks.find_continuous_flow_episodes(load(spark, data_dir, "stored_readings"))


def minimum_night_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each meter's minimum night flow with its prior 7-day mean."""
    return leaks.minimum_night_flow(load(spark, data_dir, "stored_readings"))


def backflow_30_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily and rolling 30-day backflow per meter."""
    return leaks.trailing_backflow(load(spark, data_dir, "stored_readings"))


def leak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatial clusters of meters that have reported leaks."""
    return leaks.leak_clusters(*load_all(spark, data_dir, "stored_readings", "meters"))


def stopped_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meters that still report but no longer register flow."""
    return devices.stopped_meters(load(spark, data_dir, "stored_readings"))


def encoder_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reported flows with encoder deltas, per meter and day."""
    stored = load(spark, data_dir, "stored_readings")
    return devices.reconcile_encoder_reads(stored, load(spark, data_dir, "meters"))


def device_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of meter and endpoint serial numbers for each meter."""
    return devices.build_device_history(load(spark, data_dir, "stored_readings"))


def endpoint_health_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of every endpoint."""
    return devices.endpoint_health(load(spark, data_dir, "stored_readings"))


def device_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group meters that are linked through shared or reinstalled hardware."""
    return devices.find_identity_groups(load(spark, data_dir, "stored_readings"))
