"""Audit queries that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.audits import coverage, deliveries
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.sources.datasets import load, load_all, load_deliveries


def report_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the incomplete, invalid, duplicate and loaded rows in each report."""
    return deliveries.report_quality(load_deliveries(spark, data_dir))


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change that upserting all deliveries would make to each key."""
    stored_df = load(spark, data_dir, "stored_readings")
    return deliveries.preview_upsert(_load_usable_readings(spark, data_dir), stored_df)


def key_collision_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume lost per location to key collisions between registers or meters."""
    return deliveries.find_key_collisions(_load_usable_readings(spark, data_dir))


def repeated_hour_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the volume lost per location to key collisions in the repeated DST hour."""
    meters = load(spark, data_dir, "meters")
    return deliveries.repeated_hour_losses(
        _load_usable_readings(spark, data_dir), meters
    )


def reading_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of flow values delivered for each key."""
    return deliveries.build_revision_history(_load_usable_readings(spark, data_dir))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize first deliveries and corrections by their lag in weeks from the reading time."""
    return deliveries.delivery_lag(_load_usable_readings(spark, data_dir))


def reconcile_reports_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile deliveries with the stored table per account and day."""
    return deliveries.reconcile(
        _load_usable_readings(spark, data_dir), _load_stored_readings(spark, data_dir)
    )


def approx_distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct endpoints and readings delivered per day, per month and overall."""
    return deliveries.estimate_distinct_coverage(_load_usable_readings(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each meter's stored readings."""
    return coverage.reading_gaps(_load_stored_readings(spark, data_dir))


def read_success_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of stored to expected readings per account and week."""
    return coverage.read_success_rate(_load_stored_readings(spark, data_dir))


def plan_gap_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill requests for the weeks in which an account holds too few readings."""
    return coverage.plan_gap_backfills(_load_stored_readings(spark, data_dir))


def pull_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each account's date ranges that no completed export covers."""
    requests, polls = load_all(spark, data_dir, "export_requests", "export_polls")
    return coverage.pull_coverage_gaps(requests, polls)


def assign_pull_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings already stored in each requested pull window."""
    requests = load(spark, data_dir, "backfill_requests")
    return coverage.summarize_window_coverage(
        requests, _load_stored_readings(spark, data_dir)
    )


def _load_usable_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_valid_readings(load_deliveries(spark, data_dir))


def _load_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_readings")
