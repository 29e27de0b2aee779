"""Download raw reports from the export service for `export_to_table`."""

import shutil
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from urllib.error import URLError

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators.pull_windows import (
    MONTHLY_REPORT,
    ROLLING_REPORT,
    PullWindow,
    window_rows,
)
from meterflow.sources.export_service import MAX_PARALLEL, ExportClient, ExportError
from meterflow.sources.folders import make_folder
from meterflow.sources.inbox import inbox_name
from meterflow.sources.named_files import exists, writing


@dataclass(frozen=True)
class LiveExports:
    """One pull from the service. A rerun with the same `pulled_at` retries only failed exports."""

    spark: SparkSession
    client: ExportClient
    pulled_at: datetime
    max_parallel: int = MAX_PARALLEL

    def download(self, windows: Sequence[PullWindow], folder: str) -> DataFrame:
        """Lazily download one export per window, streaming it into `folder` on the executors.

        Downloads run when the result is evaluated. See `ExportSource` for its columns.
        """
        client, folder = self.client, make_folder(self.spark, folder)

        def download_report(start: str, end: str, file_name: str) -> str | None:
            path = f"{folder}/{file_name}"
            try:
                if not exists(path):
                    with client.open_report(start, end) as body, writing(path) as file:
                        shutil.copyfileobj(body, file)
            except ExportError as exc:
                return str(exc).partition(":")[0]
            except (URLError, TimeoutError):
                return "unreachable"
            return None

        def download_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                request_args = (
                    batch.select(["start", "end", "download"]).to_pydict().values()
                )
                yield batch.append_column(
                    "reason", pa.array(map(download_report, *request_args), pa.string())
                )

        start, end = (
            F.col(f"window_{bound}").cast("string") for bound in ("start", "end")
        )
        pulled_at = F.lit(self.pulled_at.isoformat()).cast("timestamp_ntz")
        is_weekly = F.datediff("window_end", "window_start") <= 7
        monthly_name = F.format_string(MONTHLY_REPORT, start)
        exports_df = window_rows(self.spark, windows).select(
            F.col("window_no").cast("long").alias("export_id"),
            inbox_name(pulled_at, F.concat_ws("-to-", start, end)).alias("download"),
            F.when(is_weekly, ROLLING_REPORT)
            .otherwise(monthly_name)
            .alias("file_name"),
            start.alias("start"),
            end.alias("end"),
        )
        repartitioned_df = exports_df.repartition(self.max_parallel)
        results_df = repartitioned_df.mapInArrow(
            download_partition, f"{exports_df.schema.toDDL()}, reason string"
        )
        return results_df.drop("start", "end")
