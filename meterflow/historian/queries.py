"""Historian feed and report queries that run on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.functions.clock import HOUR
from meterflow.historian import feed, reports
from meterflow.historian.layouts import (
    ARCHIVE_PATTERNS,
    HISTORIAN,
    INDEXED_HISTORIAN,
    conform_to_layout,
)
from meterflow.historian.samples import sample_rows
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.sources.datasets import load, load_all, load_deliveries
from meterflow.sources.folders import ScratchFolder

LOAD_DATE = date(2024, 3, 28)


def historian_feed(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Write the 46-column feed for all valid delivered readings and read it back."""
    readings = parse_valid_readings(load_deliveries(spark, data_dir))
    meters, assets = load_all(spark, data_dir, "meters", "assets")
    feed_dir = ScratchFolder(spark, "feed").path
    feed.write_feed(readings, meters, assets, feed_dir, load_date)
    return feed.read_feed(spark, feed_dir, load_date)


def map_to_historian(
    spark: SparkSession, data_dir: str, load_date: date = LOAD_DATE
) -> DataFrame:
    """Map every valid delivered reading to the 17-column layout."""
    readings = parse_valid_readings(load_deliveries(spark, data_dir))
    return feed.to_historian(readings, load(spark, data_dir, "meters"), load_date)


def conform_historian_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the archive's string columns to the 18-column layout."""
    archive = load(spark, data_dir, "historian_rows")
    return conform_to_layout(archive, INDEXED_HISTORIAN, ARCHIVE_PATTERNS)


def aggregate_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly low-side totals for each archived tag, in the 17-column layout."""
    return feed.aggregate_low(
        sample_rows(load(spark, data_dir, "historian_rows")), HOUR
    )


def aggregate_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly high-side totals for each archived tag, in the 17-column layout."""
    return feed.aggregate_high(
        sample_rows(load(spark, data_dir, "historian_rows")), HOUR
    )


def collect_low_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly totals for both sides of each archived tag, with a row index per tag."""
    return feed.collect_low_high(
        sample_rows(load(spark, data_dir, "historian_rows")), HOUR
    )


def enrich_with_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the archive to each tag's asset, producing the 45-column layout."""
    archive, assets = _load_archive_and_assets(spark, data_dir)
    return feed.enrich_with_assets(
        conform_to_layout(archive, HISTORIAN, ARCHIVE_PATTERNS), assets
    )


def layout_length_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the archive's columns for values that exceed their declared length."""
    return reports.check_column_lengths(load(spark, data_dir, "historian_rows"))


def asset_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tags with no asset or multiple assets, and water assets with no data."""
    return reports.asset_coverage(*_load_archive_and_assets(spark, data_dir))


def daily_low_high_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tag's daily low and high against its asset's limits."""
    return reports.check_daily_limits(*_load_archive_and_assets(spark, data_dir))


def water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare water inflow and outflow per property, system and day."""
    return reports.water_balance(*_load_archive_and_assets(spark, data_dir))


def lineage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals to every level of the asset hierarchy."""
    return reports.lineage_rollup(*_load_archive_and_assets(spark, data_dir))


def _load_archive_and_assets(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return load_all(spark, data_dir, "historian_rows", "assets")
