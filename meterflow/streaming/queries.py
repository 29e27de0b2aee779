"""Streaming queries that run against the tables in a data directory.

An input table is replayed unchanged as several file deliveries. The job restarts from its
checkpoint after each delivery, and the final state of its output table is returned.
"""

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.cleaning import clean_report
from meterflow.operators.ranges import HISTORY_START
from meterflow.schema import DELIVERY_SCHEMA
from meterflow.sources.datasets import load, load_deliveries
from meterflow.sources.file_streams import stream_messages
from meterflow.sources.folders import ScratchFolder
from meterflow.sources.readings_table import create_table, read_table
from meterflow.sources.report_csv import stream_reports
from meterflow.sources.staging import stage_report
from meterflow.streaming.live_table import LiveTable
from meterflow.streaming.loaders import ingest_new_files, stream_upsert
from meterflow.streaming.messages import DistrictDemand, SilentMeters, UsageSessions
from meterflow.streaming.reports import DailyTotals, LeakAlerts


def _prepare_upsert_folders(spark: SparkSession, data_dir: str) -> tuple[str, str, str]:
    """Copy the stored readings to a scratch table and return inbox, table and checkpoint paths."""
    scratch = ScratchFolder(spark, "site")
    create_table(load(spark, data_dir, "stored_readings"), scratch / "table")
    return scratch / "inbox", scratch / "table", scratch / "progress"
