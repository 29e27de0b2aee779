"""End-to-end pipeline from export requests to the readings table."""

from collections.abc import Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.cleaning import clean_report, parse_valid_readings
from meterflow.operators.pull_windows import PullWindow
from meterflow.operators.skew import join_dimension
from meterflow.plans.site import Site
from meterflow.schema import STAGED_SCHEMA
from meterflow.session import run_concurrently
from meterflow.sources.folders import ScratchFolder, replace_parquet
from meterflow.sources.inbox import Reports, process_new_reports, quarantined_files
from meterflow.sources.readings_table import upsert_table
from meterflow.sources.staging import stage_reports
from meterflow.streaming.loaders import ingest_new_files


class ExportSource(Protocol):
    """Interface to the export service, or to a replay of its recorded responses."""

    def download(self, windows: Sequence[PullWindow], output_dir: str) -> DataFrame:
        """Download the raw report of each export for these windows into `output_dir`.

        Returns each `export_id` with either a failure `reason`, or the name of the downloaded file
        (`download`) and the `file_name` to stage it under. Report names are stable across retries.
        """


def export_to_table(
    spark: SparkSession, source: ExportSource, windows: Sequence[PullWindow], site: Site
) -> None:
    """Download the export reports for the given windows and load the valid ones.

    Each report is cleaned and written with its original columns to `cleaned` in the reports
    directory. It is also staged under its file name, upserted into the readings table, and appended
    to the file loader's table. Exports without a valid report are quarantined under `exports` with
    their failure reason.

    Each download is loaded only once, so a run interrupted at any point is safe to retry.
    """
    log_path = f"{site.downloads}/log"
    quarantine_path = f"{site.quarantine}/downloads"

    def load_batch(reports: Reports, batch_id: int) -> None:
        session = reports.files.sparkSession
        file_names = (
            session.read.parquet(log_path).select("download", "file_name").distinct()
        )
        valid_files = reports.sound_files().selectExpr(
            "file_id AS report_id", "received_at", "file_name AS download"
        )
        named_files = valid_files.join(file_names, "download", "left")
        named_files = named_files.withColumn(
            "file_name", F.coalesce("file_name", "download")
        )
        with ScratchFolder(session, "cleaned") as scratch:
            cleaned = scratch.save(
                clean_report(reports.deliveries()).select(STAGED_SCHEMA.names)
            )
            run_concurrently(
                session,
                lambda: upsert_table(
                    parse_valid_readings(cleaned), site.table, newer_only=True
                ),
                lambda: stage_reports(
                    cleaned, named_files, site.stage, f"downloads {batch_id}"
                ),
                lambda: reports.write_cleaned(f"{site.reports}/cleaned"),
            )

    with ScratchFolder(spark, "exports") as scratch:
        exports = scratch.save(source.download(windows, f"{site.downloads}/files"))
        exports.filter("reason IS NULL").write.parquet(log_path, mode="append")
        process_new_reports(
            spark,
            f"{site.downloads}/files",
            load_batch,
            f"{site.progress}/downloads",
            quarantine_path,
        )
        download_name = F.substring_index("file", "/", -1).alias("download")
        rejected_files = quarantined_files(spark, quarantine_path).select(
            download_name, "verdict"
        )
        reason = F.coalesce("reason", "verdict").alias("reason")
        failed_exports = (
            join_dimension(exports, rejected_files, ["download"])
            .select("export_id", reason)
            .dropna()
        )
        checkpoint_path = f"{site.progress}/appended"
        run_concurrently(
            spark,
            lambda: replace_parquet(failed_exports, f"{site.quarantine}/exports"),
            lambda: ingest_new_files(
                spark, site.stage, site.appended, checkpoint_path, STAGED_SCHEMA
            ),
        )
