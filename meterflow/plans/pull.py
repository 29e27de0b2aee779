"""Pull reports from the export service into the inbox for the load jobs to ingest."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from meterflow.operators.pull_windows import PullWindow
from meterflow.schema import READING_COLUMNS
from meterflow.sources.export_service import (
    Transport,
    http_transport,
    read_range_export,
)
from meterflow.sources.report_csv import write_report_csv


def pull_reports(
    spark: SparkSession,
    url: str,
    windows: Sequence[PullWindow],
    inbox_path: str,
    pulled_at: datetime,
    transport: Transport = http_transport,
    **options: str | float,
) -> str:
    """Fetch one export per window, write them as a single delivery, and return its path.

    If any window fails, nothing is delivered. `options` are passed to `RangeExportSource`.
    """
    exports = read_range_export(spark, url, windows, transport=transport, **options)
    delivered_at = F.lit(pulled_at.isoformat()).cast("timestamp_ntz")
    delivery = exports.select(
        F.xxhash64(delivered_at, "export_id").alias("report_id"),
        delivered_at.alias("delivered_at"),
        *READING_COLUMNS,
    )
    path = f"{inbox_path}/pull-{pulled_at:%Y%m%dT%H%M%S}"
    # Export concurrency is limited, so rebalance to give downstream jobs reasonably sized files.
    write_report_csv(delivery.hint("rebalance"), path, compression="gzip")
    return path
