"""Structured Streaming file sources."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from meterflow.schema import MESSAGE_SCHEMA

# Cap the micro-batch size so that an interruption loses little progress on a backlog.
BATCH_BYTES = 512 * 2**30

# By default, Spark silently skips files over a week older than the newest one it has seen.
_MAX_FILE_AGE = "36500d"


def file_stream(
    spark: SparkSession, batch_bytes: int = BATCH_BYTES
) -> DataStreamReader:
    """Return a recursive stream reader that reads each file once, including late arrivals."""
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    )


def stream_messages(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream radio messages from the Parquet files that arrive under a folder."""
    return file_stream(spark, batch_bytes).schema(MESSAGE_SCHEMA).parquet(folder)
