"""Refresh the readings table from the delivered reports for a date range."""

import json
import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.cleaning import cast_report_types, default_leak_rate
from meterflow.operators.ranges import HISTORY_START, default_range
from meterflow.plans.site import Site
from meterflow.schema import STAGED_SCHEMA
from meterflow.session import run_concurrently
from meterflow.sources.folders import replace_parquet
from meterflow.sources.readings_table import upsert_table
from meterflow.sources.report_csv import write_report_csv
from meterflow.sources.staging import stage_report, staged_receipts
from meterflow.streaming.loaders import ingest_new_files

log = logging.getLogger(__name__)

REPORT_NAME = "report.csv"

_COVERED_RANGES_SCHEMA = "array<struct<batch long, start date, end date>>"


def refresh(
    spark: SparkSession,
    site: Site,
    run_date: date,
    start: date | None = None,
    end: date | None = None,
    drop_line_breaks: bool = True,
) -> None:
    """Load the readings in `[start, end)`, by default the seven weeks before `run_date`.

    Inbox files are ingested incrementally, so older files are not reread. Incomplete rows are
    dropped. In-range rows with an invalid number are quarantined under `rows`, as are rows with an
    invalid timestamp delivered on or after `start`. The remaining in-range rows form the cleaned
    report, which is written as gzip CSV with any extra columns and upserted into the readings
    table. Rows that no earlier refresh staged are staged for the file loader, which appends them to
    its own table.

    Every step is idempotent, either overwriting its output or skipping completed work, so a run
    interrupted at any point is safe to retry.
    """
    start, end = default_range(run_date, start, end)
    log.info("Refreshing %s from %s to before %s", site.table, start, end)
    inbox = site.open_inbox(spark, drop_line_breaks)
    inbox.take_in()
    batches = inbox.batches(start, end)
    df = inbox.read(list(batches))
    flow_date = F.col("flow_date")
    in_range = (flow_date >= start) & (flow_date < end)
    is_recent_undated = flow_date.isNull() & (F.to_date("delivered_at") >= start)
    invalid_df = df.filter(
        (F.col("reason") == "invalid") & (in_range | is_recent_undated)
    )
    report = default_leak_rate(df.filter(F.col("reason").isNull() & in_range))
    extra_cols = map(
        _extra_column, sorted({name for names in batches.values() for name in names})
    )
    cleaned = report.select(*STAGED_SCHEMA.names, *extra_cols)
    run_concurrently(
        spark,
        lambda: upsert_table(cast_report_types(report), site.table),
        lambda: _stage_and_append(report, site, max(batches, default=-1), start, end),
        lambda: write_report_csv(
            cleaned, f"{site.reports}/{REPORT_NAME}", compression="gzip"
        ),
        lambda: replace_parquet(
            invalid_df.drop("flow_date", "batch"), f"{site.quarantine}/rows"
        ),
    )


def full_refresh(
    spark: SparkSession, site: Site, run_date: date, drop_line_breaks: bool = True
) -> None:
    """Refresh all history up to the day before `run_date`."""
    refresh(
        spark, site, run_date, start=HISTORY_START, drop_line_breaks=drop_line_breaks
    )


def _extra_column(name: str) -> Column:
    return F.get(F.filter("extras", lambda extra: extra["name"] == name), 0)[
        "value"
    ].alias(name)


def _stage_and_append(
    report: DataFrame, site: Site, max_batch_id: int, start: date, end: date
) -> None:
    """Stage the rows that are not yet staged and append them to the file loader's table.

    Each receipt records the staged date range and highest batch ID, so no row is staged twice.
    """

    def is_covered_by(staged_range: Column) -> Column:
        flow_date = F.col("flow_date")
        in_range = (flow_date >= staged_range["start"]) & (
            flow_date < staged_range["end"]
        )
        return F.coalesce(
            in_range & (F.col("batch") <= staged_range["batch"]), F.lit(False)
        )

    spark = report.sparkSession
    receipts = [
        r for r in staged_receipts(spark, site.stage, REPORT_NAME) if r and r[0] == "{"
    ]
    if receipts:
        staged_ranges = F.from_json(
            F.lit(f"[{','.join(receipts)}]"), _COVERED_RANGES_SCHEMA
        )
        report = report.filter(~F.exists(staged_ranges, is_covered_by))
    receipt = json.dumps({"batch": max_batch_id, "start": str(start), "end": str(end)})
    stage_report(report.select(STAGED_SCHEMA.names), site.stage, REPORT_NAME, receipt)
    ingest_new_files(
        spark, site.stage, site.appended, f"{site.progress}/appended", STAGED_SCHEMA
    )
