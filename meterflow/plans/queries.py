"""Entry points that run the batch jobs on the tables in a data directory.

The data directory is never modified. Each job runs in its own storage layout under the checkpoint
directory, seeded with a copy of the stored readings, and returns the output it wrote there.
"""

from collections.abc import Callable
from contextlib import nullcontext
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.pull_windows import DAY, MONTH, PullWindow, period_windows
from meterflow.operators.queries import RUN_DATE
from meterflow.plans import backfill, compaction, export, ingest, refresh
from meterflow.plans.site import Site
from meterflow.session import run_concurrently
from meterflow.sources.datasets import load, load_all, load_deliveries
from meterflow.sources.folders import ScratchFolder, materialize
from meterflow.sources.readings_table import create_table, read_table, upsert_table
from meterflow.sources.report_csv import read_by_position, read_monthly_reports


def loaded_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy plan that upserts all delivered reports into the stored readings."""
    return ingest.ingest_report(*_load_reports_and_table(spark, data_dir))


def backfilled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a lazy plan that backfills November and December 2023 into the stored readings."""
    reports, target = _load_reports_and_table(spark, data_dir)
    return backfill.backfill(reports, target, date(2023, 11, 1), 2, MONTH)


def upserted_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all delivered reports and return the readings table."""
    site = _create_site(spark, data_dir)
    upsert_table(parse_valid_readings(load_deliveries(spark, data_dir)), site.table)
    return read_table(spark, site.table)


def weekly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 60 days from 1 January 2024 and return the readings table."""
    return _backfill_and_read(spark, data_dir, date(2024, 1, 1), 60, DAY)


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill three months from 31 October 2023 and return the readings table."""
    return _backfill_and_read(spark, data_dir, date(2023, 10, 31), 3, MONTH)


def parallel_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill two months from December 2023 plus the next month, and return the readings table."""
    return _backfill_and_read(
        spark, data_dir, date(2023, 12, 1), 2, MONTH, in_parallel=True
    )


def requested_backfills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all valid backfill requests and return the readings table."""
    site = _create_site(spark, data_dir)
    requests = load(spark, data_dir, "backfill_requests")
    backfill.process_backfill_requests(load_deliveries(spark, data_dir), requests, site)
    return read_table(spark, site.table)


def report_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the downloaded CSV reports that pass validation and return the readings table."""
    site = _create_site(spark, data_dir)
    ingest.ingest_report_files(load(spark, data_dir, "report_files"), site)
    return read_table(spark, site.table)


def compact_stored_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings table after deduplicating by key and removing rows with a null key."""
    site = _create_site(spark, data_dir)
    compaction.compact(spark, site)
    return read_table(spark, site.table)


def quarantine_rejected_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Split the delivered rows into valid and rejected, and return the quarantined rows."""
    scratch = ScratchFolder(spark, "split")
    reports = load_deliveries(spark, data_dir)
    ingest.write_valid_and_rejected(
        reports, scratch / "accepted", scratch / "quarantine", strict
    )
    return spark.read.parquet(scratch / "quarantine")


def rolling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling report after weekly pulls covering 60 days from 1 January 2024."""
    windows = period_windows(spark, date(2024, 1, 1), 60, DAY)
    reports = load_deliveries(spark, data_dir)
    path = backfill.roll_report(reports, windows, ScratchFolder(spark, "reports").path)
    return read_by_position(spark, path)


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive six monthly reports from October 2023, rerun February, and return the archive."""
    reports = load_deliveries(spark, data_dir)
    output_dir = ScratchFolder(spark, "reports").path
    windows = period_windows(spark, date(2023, 10, 1), 6, MONTH)
    backfill.archive_reports(reports, windows, output_dir)
    february = [window for window in windows if window.start == date(2024, 2, 1)]
    return read_monthly_reports(
        spark, backfill.archive_reports(reports, february, output_dir)
    )


def _backfill_and_read(
    spark: SparkSession,
    data_dir: str,
    start: date,
    amount: int,
    unit: str,
    in_parallel: bool = False,
) -> DataFrame:
    site = _create_site(spark, data_dir)
    reports = load_deliveries(spark, data_dir)
    backfill.run_backfill(reports, site, start, amount, unit, in_parallel)
    return read_table(spark, site.table)


def _create_site(spark: SparkSession, data_dir: str) -> Site:
    site = Site.under(ScratchFolder(spark, "site").path)
    create_table(load(spark, data_dir, "stored_readings"), site.table)
    return site


def _load_reports_and_table(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_deliveries(spark, data_dir), load(spark, data_dir, "stored_readings")
