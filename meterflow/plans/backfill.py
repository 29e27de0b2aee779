"""Backfill jobs that reload a historical period, split into windows.

The windows of a period do not overlap, so they do not need to be loaded sequentially. They all
feed a single atomic upsert.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_report, parse_valid_readings
from meterflow.operators.dealing import repartition_by_group
from meterflow.operators.frames import cached
from meterflow.operators.pull_windows import (
    DAY,
    ROLLING_REPORT,
    PullWindow,
    assign_windows,
    filter_requested,
    invalid_requests,
    period_windows,
)
from meterflow.operators.ranges import filter_date_range
from meterflow.plans.ingest import ingest_report
from meterflow.plans.site import Site
from meterflow.schema import READING_COLUMNS
from meterflow.session import run_concurrently
from meterflow.sources.folders import replace_parquet
from meterflow.sources.readings_table import upsert_table
from meterflow.sources.report_csv import write_monthly_reports, write_rolling_report

log = logging.getLogger(__name__)


def backfill(
    report: DataFrame,
    target: DataFrame,
    start: date,
    amount: int,
    unit: str,
    in_parallel: bool = False,
) -> DataFrame:
    """Return `target` with the period's readings upserted into it. Nothing is written."""
    windows = period_windows(report.sparkSession, start, amount, unit, in_parallel)
    end = windows[-1].end if windows else start
    return ingest_report(filter_date_range(report, start, end), target)


def run_backfill(
    delivered: DataFrame,
    site: Site,
    start: date,
    amount: int,
    unit: str,
    in_parallel: bool = False,
) -> None:
    """Upsert a period's delivered readings and write its cleaned reports.

    A period in days writes its last window as the rolling report; a period in months archives one
    report per window. Raises ValueError for an unknown unit, or for days with `in_parallel`. An
    interrupted run is safe to retry.
    """
    spark = delivered.sparkSession
    windows = period_windows(spark, start, amount, unit, in_parallel)
    log.info("Backfilling %s in %d windows from %s", site.table, len(windows), start)
    if not windows:
        return
    readings = parse_valid_readings(
        filter_date_range(delivered, start, windows[-1].end)
    )
    write_reports, report_windows = (
        (roll_report, windows[-1:]) if unit == DAY else (archive_reports, windows)
    )
    run_concurrently(
        spark,
        lambda: upsert_table(readings, site.table),
        lambda: write_reports(delivered, report_windows, site.reports),
    )


def process_backfill_requests(
    delivered: DataFrame, requests: DataFrame, site: Site
) -> None:
    """Process a table of per-account backfill requests in a single upsert.

    Invalid requests are quarantined under `requests` with their rejection reason.
    """
    readings = parse_valid_readings(filter_requested(delivered, requests))
    rejected_requests = invalid_requests(requests)
    run_concurrently(
        delivered.sparkSession,
        lambda: upsert_table(readings, site.table),
        lambda: replace_parquet(rejected_requests, f"{site.quarantine}/requests"),
    )


def roll_report(
    delivered: DataFrame, windows: Sequence[PullWindow], reports: str
) -> str:
    """Overwrite the rolling report with each window's rows in turn, and return its path.

    The deliveries are read and cleaned once for all windows.
    """
    with cached(_cleaned_windows(delivered, windows)) as windowed_df:
        for window in windows:
            report = windowed_df.filter(F.col("window_start") == window.start).drop(
                "window_start"
            )
            write_rolling_report(report, reports)
    return f"{reports}/{ROLLING_REPORT}"


def archive_reports(
    delivered: DataFrame, windows: Sequence[PullWindow], reports: str
) -> str:
    """Overwrite each window's archived report as gzip CSV, and return the archive path."""
    archive_path = f"{reports}/monthly"
    # Each task sorts its rows by window before writing, so each partition must fit in memory.
    group_cols = ("window_start", "account_id", "location_name")
    partitioned = repartition_by_group(_cleaned_windows(delivered, windows), group_cols)
    write_monthly_reports(
        partitioned,
        archive_path,
        [window.start for window in windows],
        compression="gzip",
    )
    return archive_path


def _cleaned_windows(delivered: DataFrame, windows: Sequence[PullWindow]) -> DataFrame:
    return assign_windows(clean_report(delivered).select(*READING_COLUMNS), windows)
