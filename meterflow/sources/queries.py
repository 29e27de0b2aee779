"""Source and sink queries that run against the tables in a data directory."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from meterflow.schema import READING_COLUMNS
from meterflow.sources import report_csv, report_texts, staging
from meterflow.sources.datasets import load, load_all, load_deliveries
from meterflow.sources.folders import ScratchFolder, materialize


def validate_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and record counts of each downloaded CSV report."""
    return report_texts.validate_reports(_texts(spark, data_dir))


def normalize_csv_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unquote the downloaded reports, write one file per report and return the records."""
    lines = materialize(
        report_texts.normalize_csv_quotes(_texts(spark, data_dir)), "lines"
    )
    report_texts.write_lines(lines, ScratchFolder(spark, "reports") / "unquoted")
    return lines


def stage_and_read_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every downloaded report by name, then read the staged records by column position."""
    stage_dir = ScratchFolder(spark, "stage").path
    staging.stage_texts(load(spark, data_dir, "report_files"), stage_dir)
    return report_texts.records_by_position(staging.read_staged_texts(spark, stage_dir))


def report_read_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw delivered rows to a CSV report and read them back by header name."""
    path = ScratchFolder(spark, "reports") / "report.csv"
    report_csv.write_report_csv(_load_raw_rows(spark, data_dir), path)
    return report_csv.read_report_csv(spark, path)


def report_read_from_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the raw delivered rows as one report and read them back by column position."""
    stage_dir = ScratchFolder(spark, "stage").path
    name = "all deliveries.csv"
    staging.stage_report(_load_raw_rows(spark, data_dir), stage_dir, name)
    return staging.read_staged_positional(spark, stage_dir, name)


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "report_files").select("file_id", "csv_text")


def _load_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_deliveries(spark, data_dir).select(*READING_COLUMNS)
