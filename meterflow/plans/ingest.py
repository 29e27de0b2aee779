"""Report ingestion: clean, cast, deduplicate by key and upsert."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.cleaning import rejected_rows, parse_valid_readings
from meterflow.operators.dedup import latest_readings
from meterflow.operators.merge import merge_upsert
from meterflow.plans.site import Site
from meterflow.schema import READING_COLUMNS
from meterflow.session import run_concurrently
from meterflow.sources.folders import ScratchFolder, replace_parquet
from meterflow.sources.readings_table import upsert_table
from meterflow.sources.report_texts import (
    VALID,
    check_reports,
    parse_reports,
    records_by_header,
)


def ingest_report(report: DataFrame, target: DataFrame) -> DataFrame:
    """Return `target` with the report's readings upserted into it. Nothing is written.

    Each side is shuffled once: the join reuses the key partitioning from deduplicating the report.
    """
    return merge_upsert(target, latest_readings(parse_valid_readings(report)))


def ingest_report_files(files: DataFrame, site: Site) -> None:
    """Upsert downloaded CSV contents into the readings table, keeping the last received per key.

    A file that fails validation is rejected entirely, and recorded with its `verdict` in the
    quarantine under `files`.
    """
    spark = files.sparkSession
    with ScratchFolder(spark, "downloads") as scratch:
        parsed_reports = scratch.save(parse_reports(files))
        rejected_files = check_reports(parsed_reports).filter(F.col("verdict") != VALID)
        records = records_by_header(parsed_reports).filter("extras_filled")
        delivered = records.select(
            F.col("received_at").alias("delivered_at"), *READING_COLUMNS
        )
        run_concurrently(
            spark,
            lambda: upsert_table(parse_valid_readings(delivered), site.table),
            lambda: replace_parquet(rejected_files, f"{site.quarantine}/files"),
        )


def write_valid_and_rejected(
    report: DataFrame, valid_path: str, quarantine_path: str, strict: bool = False
) -> None:
    """Write typed valid rows to `valid_path`, and rejected rows with a reason to `quarantine_path`.

    If `strict`, an invalid number or timestamp fails the load; all rejected rows are still written.
    """
    run_concurrently(
        report.sparkSession,
        lambda: replace_parquet(parse_valid_readings(report, strict), valid_path),
        lambda: replace_parquet(rejected_rows(report), quarantine_path),
    )
