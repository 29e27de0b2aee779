"""Run streaming jobs with the `availableNow` trigger.

Each job processes its backlog and returns. The checkpoint tracks progress, so jobs can run on any
schedule. There are no watermarks, so late rows are never dropped. State is kept in date-partitioned
tables rather than in memory, and each batch reads only the partitions it affects.
"""

import json
import logging
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from meterflow.session import unless_set
from meterflow.sources.folders import list_entries, read_marker

log = logging.getLogger(__name__)

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all input that has arrived since the checkpoint, blocking until done."""
    spark = SparkSession.active()
    _log_missing_files(spark, checkpoint)
    # Cap listing parallelism: by default, Spark launches one listing task per file in a batch.
    with unless_set(
        spark, _LISTING_PARALLELISM_KEY, 4 * spark.sparkContext.defaultParallelism
    ):
        query = (
            writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


def process_available_batches(
    stream: DataFrame, process_batch: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Call `process_batch` with each new micro-batch and its batch ID.

    An interrupted batch is replayed on restart, so `process_batch` must be idempotent.
    """
    run_available_now(stream.writeStream.foreachBatch(process_batch), checkpoint)


def batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Return each input `file` of a started batch, including files that produce no rows."""
    start_offset = _log_offset(spark, checkpoint, batch_id - 1) + 1 if batch_id else 0
    end_offset = _log_offset(spark, checkpoint, batch_id)
    log_dir = f"{checkpoint}/sources/0"
    offsets = set(map(str, range(start_offset, end_offset + 1)))
    log_files = (
        name
        for name in list_entries(spark, log_dir)
        if name.removesuffix(".compact") in offsets
    )
    log_entries = spark.read.json(
        [f"{log_dir}/{name}" for name in log_files], "path string, batchId long"
    )
    # Normalize URIs: the source log uses `file:///a`, while row metadata uses `file:/a`.
    file = F.regexp_replace("path", "^([^/]+)///", "$1/").alias("file")
    return (
        log_entries.filter(F.col("batchId").between(start_offset, end_offset))
        .select(file)
        .distinct()
    )


def _log_offset(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """Return the batch's end offset in the file source log, or -1 if the source has no such log."""
    offset = json.loads(
        read_marker(spark, f"{checkpoint}/offsets/{batch_id}").splitlines()[-1]
    )
    return offset.get("logOffset", -1) if isinstance(offset, dict) else -1


def _log_missing_files(spark: SparkSession, checkpoint: str) -> None:
    """Log missing input files of uncommitted batches, since Spark would silently skip them."""
    started, committed = (
        set(list_entries(spark, f"{checkpoint}/{name}"))
        for name in ("offsets", "commits")
    )
    for batch_id in filter(str.isdigit, started - committed):
        for (file,) in batch_files(spark, checkpoint, int(batch_id)).toLocalIterator():
            if not list_entries(spark, unquote(file)):
                log.error("%s vanished before it was loaded: deliver it again", file)
