"""The readings table, partitioned by `flow_time` day and bucketed by account and location.

These columns form the merge key, so a reading can only match rows in its own partition and bucket.
Each row also stores `delivered_at`, which identifies the delivery that last wrote it.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.operators import dealing
from meterflow.operators.dedup import latest_readings
from meterflow.operators.merge import merge_upsert
from meterflow.operators.skew import HOT_KEY_ROWS
from meterflow.schema import DELIVERY_SCHEMA, KEY, READING_COLUMNS, READING_SCHEMA
from meterflow.sources.dated_table import DatedTable
from meterflow.sources.folders import COMPRESSION_CODEC, ScratchFolder

log = logging.getLogger(__name__)

_LOCATION = ("account_id", "location_name")
_STORED_SCHEMA = StructType([*READING_SCHEMA, DELIVERY_SCHEMA["delivered_at"]])


def readings_table(spark: SparkSession, path: str) -> DatedTable:
    """Return a handle to the readings table at `path`, which need not exist yet."""
    return DatedTable(spark, path, _STORED_SCHEMA, "flow_time", bucketed_by=_LOCATION)


def create_table(readings: DataFrame, path: str) -> None:
    """Create a table from typed readings, preserving duplicates and null keys."""
    readings_table(readings.sparkSession, path).create(_with_delivered_at(readings))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the full table, returning only the reading columns."""
    return readings_table(spark, path).read().select(*READING_COLUMNS)


def upsert_table(readings: DataFrame, path: str, newer_only: bool = False) -> None:
    """Deduplicate typed readings by key and upsert them, rewriting only the affected partitions.

    With `newer_only`, an older delivery never overwrites a newer row. The upsert is idempotent and
    safe to retry after an interruption.
    """
    spark = readings.sparkSession
    version_col = "delivered_at" if newer_only else None

    def upsert(
        partition_cols: Sequence[str], existing: DataFrame, incoming: DataFrame
    ) -> DataFrame:
        latest = latest_readings(incoming, partition_cols)
        skew_threshold = None if partition_cols else HOT_KEY_ROWS
        return merge_upsert(
            existing, latest, (*partition_cols, *KEY), version_col, skew_threshold
        )

    log.info("Upserting readings into %s", path)
    with ScratchFolder(spark, "upsert") as scratch:
        updates = _with_delivered_at(readings).select(_STORED_SCHEMA.names)
        materialized = scratch.save(updates, COMPRESSION_CODEC, dealing.ROWS_PER_TASK)
        readings_table(spark, path).merge(materialized, upsert)


def _with_delivered_at(readings: DataFrame) -> DataFrame:
    if "delivered_at" in readings.columns:
        return readings
    return readings.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
