"""Incremental append and upsert loaders for report files."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.ranges import filter_date_range
from meterflow.schema import RAW_SCHEMA
from meterflow.sources.folders import COMPRESSION_CODEC, make_folder
from meterflow.sources.inbox import Reports, process_new_reports
from meterflow.sources.readings_table import upsert_table
from meterflow.sources.report_csv import stream_reports
from meterflow.streaming.running import run_available_now


def ingest_new_files(
    spark: SparkSession,
    stage_dir: str,
    table_path: str,
    checkpoint: str,
    schema: StructType = RAW_SCHEMA,
) -> None:
    """Append each newly staged file to a Parquet table exactly once."""
    staged = stream_reports(spark, make_folder(spark, stage_dir), schema)
    run_available_now(
        staged.writeStream.format("parquet").options(
            path=table_path, compression=COMPRESSION_CODEC
        ),
        checkpoint,
    )


def stream_upsert(
    spark: SparkSession,
    inbox_dir: str,
    table_path: str,
    checkpoint: str,
    start_date: date = date.min,
    quarantine: str | None = None,
    drop_line_breaks: bool = True,
) -> None:
    """Read each new report by header, clean it, and upsert its readings from `start_date` onward.

    Malformed files go to `quarantine`, which defaults to `<checkpoint>/quarantine`. An older
    delivery never overwrites a newer row, so corrections are preserved when reports arrive out of
    order, and replaying a batch is idempotent.
    """

    def upsert_batch(reports: Reports, _batch_id: int) -> None:
        readings = filter_date_range(
            parse_valid_readings(reports.deliveries()), start_date
        )
        upsert_table(readings, table_path, newer_only=True)

    quarantine = quarantine or f"{checkpoint}/quarantine"
    process_new_reports(
        spark, inbox_dir, upsert_batch, checkpoint, quarantine, drop_line_breaks
    )
