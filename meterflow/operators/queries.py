"""Query entry points that run individual operators on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import (
    cleaning,
    dedup,
    gaps,
    merge,
    pull_windows,
    ranges,
    resampling,
)
from meterflow.schema import KEY, READING_COLUMNS
from meterflow.sources.datasets import load, load_all, load_deliveries
from meterflow.sources.folders import ScratchFolder
from meterflow.sources.report_csv import read_by_position, write_report_csv

# Fixed as-of date, so that query results do not depend on the current date.
RUN_DATE = date(2024, 3, 15)

EXPORT_START = date(2023, 12, 1)
EXPORT_HEADER = "Account_ID,Meter_ID,Flow_Time,Flow, Location_Building_Type, Meter_Size,Service_Point_Route"

_WINDOW_COLUMNS = ("request_id", "window_no", "window_start", "window_end")


def select_export_columns(
    spark: SparkSession, data_dir: str, header_columns: str = EXPORT_HEADER
) -> DataFrame:
    """Select reading and meter columns from December 2023 to the run date, and write a CSV copy."""
    readings, meters = load_all(spark, data_dir, "stored_readings", "meters")
    filtered = ranges.filter_default_range(readings, RUN_DATE, start=EXPORT_START)
    export = ranges.select_export_columns(filtered, header_columns, meters)
    write_report_csv(export, ScratchFolder(spark, "export") / "export.csv")
    return export


def readings_this_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year-to-date stored readings, excluding the run date."""
    readings = load(spark, data_dir, "stored_readings")
    return ranges.filter_date_range(readings, date(RUN_DATE.year, 1, 1), RUN_DATE)


def recent_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows within the default lookback period as of the run date."""
    return ranges.filter_default_range(load(spark, data_dir, "report_rows"), RUN_DATE)


def default_leak_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delivered rows, filling blank leak rates with the default."""
    return cleaning.default_leak_rate(load(spark, data_dir, "report_rows"))


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered rows that have all required fields populated."""
    return cleaning.drop_incomplete_rows(load(spark, data_dir, "report_rows"))


def typed_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the valid delivered rows into the stored table's column types."""
    return cleaning.parse_valid_readings(load_deliveries(spark, data_dir))


def clean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all deliveries, write them to a single CSV report and read it back."""
    path = ScratchFolder(spark, "reports") / "report.csv"
    deliveries = load_deliveries(spark, data_dir).select(*READING_COLUMNS)
    write_report_csv(cleaning.clean_report(deliveries), path)
    return read_by_position(spark, path)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate typed readings by report and key, adding a `source_rows` count."""
    key = ("report_id", *KEY)
    return dedup.dedup_readings(
        typed_readings(spark, data_dir), key, count_as="source_rows"
    )


def merge_update_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that upserting all deliveries would update, with their new values."""
    return merge.merge_update_matched(*_load_target_and_source(spark, data_dir))


def merge_insert_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that upserting all deliveries would insert."""
    return merge.merge_insert_unmatched(*_load_target_and_source(spark, data_dir))


def plan_pull_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan windows and report names for valid backfill requests, and quarantine invalid ones."""
    requests = load(spark, data_dir, "backfill_requests")
    pull_windows.invalid_requests(requests).write.parquet(
        ScratchFolder(spark, "quarantine") / "requests"
    )
    return pull_windows.plan_windows(requests).select(*_WINDOW_COLUMNS, "report_name")


def weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven-day windows for valid `DAY` backfill requests."""
    requests = _load_requests_by_unit(spark, data_dir, pull_windows.DAY).filter(
        "in_parallel IS NOT TRUE"
    )
    return pull_windows.weekly_windows(requests).select(*_WINDOW_COLUMNS)


def monthly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows for `MONTH` requests, treating each as a sequential pull."""
    requests = _load_requests_by_unit(spark, data_dir, pull_windows.MONTH)
    return pull_windows.monthly_windows(requests).select(*_WINDOW_COLUMNS)


def monthly_windows_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows for `MONTH` requests, treating each as a parallel pull."""
    requests = _load_requests_by_unit(spark, data_dir, pull_windows.MONTH)
    return pull_windows.monthly_windows_inclusive(requests).select(*_WINDOW_COLUMNS)


def invalid_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid backfill requests with their rejection reasons."""
    return pull_windows.invalid_requests(load(spark, data_dir, "backfill_requests"))


def assign_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign stored readings to the windows of a six-month pull starting on 30 October 2023."""
    windows = pull_windows.period_windows(
        spark, date(2023, 10, 30), 6, pull_windows.MONTH
    )
    return pull_windows.assign_windows(
        load(spark, data_dir, "stored_readings"), windows
    )


def resample_quarter_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample radio messages to one reading per series and quarter hour."""
    return resampling.resample_quarter_hour(load(spark, data_dir, "endpoint_reads"))


def convert_to_gallons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert radio reads to gallons, quarantining those with an unknown unit."""
    messages = load(spark, data_dir, "endpoint_reads")
    resampling.unconvertible_reads(messages).write.parquet(
        ScratchFolder(spark, "quarantine") / "reads"
    )
    return resampling.convert_to_gallons(messages)


def raw_reads_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write radio messages as a CSV of quarter-hourly gallons per location and read it back."""
    path = ScratchFolder(spark, "reports") / "report.csv"
    report = resampling.resample_reads_to_report(
        *load_all(spark, data_dir, "endpoint_reads", "meters")
    )
    write_report_csv(report, path)
    return read_by_position(spark, path, report.schema)


def fill_short_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each meter's quarter-hourly flows, interpolating gaps of up to two hours."""
    return gaps.fill_short_gaps(load(spark, data_dir, "stored_readings"))


def _load_requests_by_unit(spark: SparkSession, data_dir: str, unit: str) -> DataFrame:
    return load(spark, data_dir, "backfill_requests").filter(F.col("time_unit") == unit)


def _load_target_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    source = dedup.latest_readings(typed_readings(spark, data_dir))
    return load(spark, data_dir, "stored_readings"), source
