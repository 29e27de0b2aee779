"""Batch and streaming readers for CSV files that each have their own header.

Spark's CSV reader applies one file's header to all files and cannot reject a whole file, so the
files are read as text lines instead. A first pass collects per-file metadata, and a second parses
the selected files into fields. Both split files of any size across tasks, and the file list is
never collected. Only files with quoted line breaks need their lines sorted in a single task.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from meterflow.functions import csv_text
from meterflow.functions.text import keyword
from meterflow.operators.frames import estimated_bytes, evaluate_once
from meterflow.operators.skew import join_dimension
from meterflow.sources.file_streams import file_stream
from meterflow.sources.folders import COMPRESSION_CODEC, ScratchFolder

_TEXT_BYTES_PER_TASK = 32 * 2**20
_RECORDS_PER_FILE = 200_000


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of all files under a folder. Spark skips zero-byte files."""
    return _load_lines(spark.read.option("recursiveFileLookup", True), folder)


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Streaming version of `read_lines`. A file is never split across micro-batches."""
    return _load_lines(file_stream(spark), folder)


class CsvFiles:
    """CSV parser over the lines of complete files. Intermediate results are saved to `scratch`.

    Attributes:
        described: one row per `file`, with `modified_at`, the original `header`, the normalized
            column `names`, the number of data `records`, and an `is_ragged` flag. The header is
            null for a file with no records.
    """

    def __init__(self, lines: DataFrame, scratch: ScratchFolder) -> None:
        lines = lines.withColumn(
            "line_no", F.struct("block", F.monotonically_increasing_id())
        )
        lines = _compact_small_files(lines, scratch)
        self._records = _records(lines, is_rejoined=False)
        self.described = scratch.save(_describe_files(self._records))
        if not (multiline_files := self.described.filter("has_open_quote")).isEmpty():
            lines_to_merge = join_dimension(
                lines, multiline_files.select("file"), ["file"], "semi"
            )
            rejoined = _records(
                _merge_multiline_records(lines_to_merge), is_rejoined=True
            )
            rejoined = scratch.save(rejoined, COMPRESSION_CODEC, _RECORDS_PER_FILE)
            self._records = self._records.unionByName(rejoined)
            single_line_files = self.described.filter("NOT has_open_quote")
            self.described = scratch.save(
                single_line_files.unionByName(_describe_files(rejoined))
            )

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return each `record` and `place` for a subset of `described`; empty lines give nulls."""
        return join_dimension(
            self._records.drop("modified_at"),
            files_df,
            ["file", "is_rejoined"],
            "inner",
        )

    def fields(self, files_df: DataFrame, drop_line_breaks: bool) -> DataFrame:
        """Like `records`, but skip headers and empty lines and add the parsed `fields`."""
        data_df = self.records(files_df).filter(
            "record IS NOT NULL AND place != header_place"
        )
        fields = csv_text.fields("record", keep_breaks=not drop_line_breaks)
        return evaluate_once(data_df, {"fields": fields})


def field_at(position: Column) -> Column:
    """Return the field at a 1-based position, or null if the position is 0 or the field empty."""
    return F.nullif(F.get("fields", position.cast("int") - 1), F.lit(""))


def _load_lines(reader: DataFrameReader | DataStreamReader, folder: str) -> DataFrame:
    # Keep carriage returns, since they may be part of a quoted field.
    return reader.text(folder, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("modified_at"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def _compact_small_files(lines: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Compact many small files into a few large ones, so each source file is opened only once.

    The output is uncompressed so that downstream input splits reflect the actual text size.
    """
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    target_partitions = max(parallelism, estimated_bytes(lines) // _TEXT_BYTES_PER_TASK)
    if lines.rdd.getNumPartitions() <= 2 * target_partitions:
        return lines
    return scratch.save(lines.coalesce(target_partitions), compression="none")


def _records(lines: DataFrame, is_rejoined: bool) -> DataFrame:
    """Return one row per record. Empty lines give nulls, so files with no other lines are kept."""
    line = F.col("line")
    line_records = F.when(line.contains("\r"), csv_text.records(line)).when(
        line != "", F.array(line)
    )
    return lines.select(
        "*", F.posexplode_outer(line_records).alias("offset", "record")
    ).select(
        "file",
        "modified_at",
        F.lit(is_rejoined).alias("is_rejoined"),
        F.struct("line_no", "offset").alias("place"),
        "record",
    )


def _describe_files(records: DataFrame) -> DataFrame:
    record = F.col("record")
    return (
        records.withColumn("width", csv_text.field_count(record))
        .groupBy("file", "modified_at", "is_rejoined")
        .agg(
            F.min(F.when(record.isNotNull(), F.struct("place", record))).alias("first"),
            F.greatest(F.count(record) - 1, F.lit(0)).alias("records"),
            (F.size(F.collect_set("width")) > 1).alias("is_ragged"),
            (F.count_if(csv_text.leaves_quote_open(record)) > 0).alias(
                "has_open_quote"
            ),
        )
        .withColumn("header_place", F.col("first.place"))
        .withColumn("header", csv_text.fields("first.record"))
        .withColumn("names", F.transform("header", keyword))
        .drop("first")
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each line that starts inside a quoted field into the previous line.

    A line either resets the quote state regardless of earlier lines, or preserves or toggles it.
    A quote is therefore open if the toggle count since the last reset (inclusive) is odd.
    """
    ends_open_if_closed = csv_text.leaves_quote_open("line")
    ends_open_if_open = csv_text.leaves_quote_open(F.concat(F.lit('"'), "line"))
    file_window = Window.partitionBy("file").orderBy("line_no")
    toggles_before_reset = F.when(F.col("decides"), F.col("turns") - F.col("turn"))
    discarded_toggles = F.zeroifnull(F.max(toggles_before_reset).over(file_window))
    starts_in_quotes = F.lag((F.col("turns") - F.col("undone")) % 2, 1, 0).over(
        file_window
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line")))["line"]
    return (
        lines.withColumns(
            {
                "turn": ends_open_if_closed.cast("int"),
                "decides": ends_open_if_closed == ends_open_if_open,
            }
        )
        .withColumn("turns", F.sum("turn").over(file_window))
        .withColumn("undone", discarded_toggles)
        .withColumn("begins_inside", starts_in_quotes)
        .withColumn("joined_no", F.sum(1 - F.col("begins_inside")).over(file_window))
        .groupBy("file", "modified_at", "joined_no")
        .agg(
            F.min("line_no").alias("line_no"),
            F.array_join(sorted_lines, "\n").alias("line"),
        )
    )
