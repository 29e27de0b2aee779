"""Ingestion of delivered CSV reports, each validated as a whole and parsed with its own header.

A malformed file yields no rows and does not block other files. It is left in place, and its records
are copied to the quarantine with the `verdict`. Unless `drop_line_breaks` is disabled, quoted line
breaks are removed so that a line-wrapped name does not create a second key for the same reading.

A row's delivery time comes from its `delivered_at` column, falling back to the timestamp in the
file name and then to the file's modification time.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions import csv_text
from meterflow.functions.parsing import parse_time
from meterflow.functions.text import is_blank, is_not_blank
from meterflow.operators.cleaning import DEFAULT_LEAK_RATE, with_rejection_reason
from meterflow.operators.frames import evaluate_once, empty_df
from meterflow.schema import (
    DELIVERY_COLUMNS,
    DELIVERY_SCHEMA,
    OPTIONAL,
    READING_COLUMNS,
)
from meterflow.sources import folders
from meterflow.sources.csv_files import CsvFiles, field_at, read_lines, stream_lines
from meterflow.sources.file_streams import file_stream
from meterflow.sources.folders import ScratchFolder
from meterflow.sources.named_files import write_texts
from meterflow.sources.report_texts import EMPTY, VALID, report_verdict
from meterflow.streaming.running import batch_files, process_available_batches

log = logging.getLogger(__name__)

_RECEIVED_AT_PATTERN = (
    r"/received-(\d{4}-\d\d-\d\d)T(\d\d)-(\d\d)-(\d\d(?:\.\d+)?)-[^/]*$"
)
_RECORD_COLUMNS = (
    "reason string, bad_column string, extras array<struct<name string, value string>>, "
    "flow_date date, batch long"
)
_FILE_COLUMNS = (
    "file string, verdict string, records long, header array<string>, extras array<string>, "
    "first_day date, last_day date, last_delivered date, batch long"
)


def inbox_name(received_at: Column, label: Column) -> Column:
    """Build a file name that encodes `received_at`. The label must be safe in a file name."""
    timestamp = F.translate(received_at.cast("string"), " :", "T-")
    return F.concat(F.lit("received-"), timestamp, F.lit("-"), label, F.lit(".csv"))


class Reports:
    """Validator and parser over the lines of complete report files.

    Attributes:
        files: one row per `file`, with its `file_name`, `file_id`, `received_at`, `header`,
            number of `records` and validation `verdict`.
    """

    def __init__(
        self, lines: DataFrame, scratch: ScratchFolder, drop_line_breaks: bool = True
    ) -> None:
        names = F.col("names")
        expected_names = F.lit(DELIVERY_SCHEMA.names)
        indexed_names = F.transform(
            names, lambda n, i: F.struct(n.alias("name"), i.alias("index"))
        )
        extras = F.filter(
            indexed_names,
            lambda extra: ~F.array_contains(expected_names, extra["name"]),
        )
        timestamp_parts = (
            F.regexp_extract("file", _RECEIVED_AT_PATTERN, group)
            for group in (1, 2, 3, 4)
        )
        file_name_timestamp = F.format_string("%s %s:%s:%s", *timestamp_parts).try_cast(
            "timestamp_ntz"
        )
        self._csv = CsvFiles(lines, scratch)
        self.files = self._csv.described.withColumns(
            {
                "verdict": report_verdict(names, F.col("is_ragged")),
                "positions": F.transform(
                    expected_names, lambda name: F.array_position(names, name)
                ),
                "extras": extras,
                "received_at": F.coalesce(file_name_timestamp, "modified_at"),
                "file_name": F.substring_index("file", "/", -1),
                "file_id": F.xxhash64("file"),
            }
        )
        self._fields = self._csv.fields(self.sound_files(), drop_line_breaks)

    def sound_files(self) -> DataFrame:
        """Return the `files` that passed validation."""
        return self.files.filter(F.col("verdict") == VALID)

    def deliveries(self, *additional_cols: Column | str) -> DataFrame:
        """Return the records of valid files in `DELIVERY_SCHEMA`, plus any `additional_cols`.

        A file's extra columns are treated as required: records that leave one blank are dropped.
        """
        raw_cols = {
            n: field_at(F.col("positions")[i])
            for i, n in enumerate(DELIVERY_SCHEMA.names)
        }
        report_id = F.coalesce(raw_cols["report_id"].try_cast("long"), "file_id")
        delivered_at = F.coalesce(
            raw_cols["delivered_at"].try_cast("timestamp_ntz"), "received_at"
        )
        has_all_extras = F.forall(
            "extras", lambda extra: is_not_blank(F.get("fields", extra["index"]))
        )
        # Cleaning references each field several times, so avoid re-extracting it on every use.
        columns = raw_cols | {"report_id": report_id, "delivered_at": delivered_at}
        return evaluate_once(self._fields.filter(has_all_extras), columns).select(
            *columns, *additional_cols
        )

    def write_cleaned(self, folder: str) -> None:
        """Write a cleaned copy of each valid file, preserving its name and header."""

        def fill_default(name: Column, value: Column) -> Column:
            is_unset = (name == "current_leak_rate") & is_blank(value)
            return F.when(is_unset, DEFAULT_LEAK_RATE).otherwise(value)

        def is_missing(name: Column, value: Column) -> Column:
            return ~name.isin(*OPTIONAL, *DELIVERY_COLUMNS) & is_blank(value)

        missing_flags = F.zip_with("names", "fields", is_missing)
        records = self._fields.filter(~F.array_contains(missing_flags, True)).select(
            "file_name",
            "place",
            F.zip_with("names", "fields", fill_default).alias("fields"),
        )
        headers = self.sound_files().select("file_name", "header_place", "header")
        line = F.concat(csv_text.to_quoted_line(F.col("fields")), F.lit("\n"))
        write_texts(
            records.union(headers), folder, F.col("file_name"), line, order="place"
        )

    def set_aside(
        self, quarantine: str | None, input_files: DataFrame | None = None
    ) -> None:
        """Log a warning for malformed files, and write their records to `quarantine` if set.

        Zero-byte files have no lines, so they are only detected if `input_files` lists each `file`.
        """
        invalid_files = self.files.filter(F.col("verdict") != VALID)
        records = self._csv.records(invalid_files).select(
            "file", "verdict", "place", "record"
        )
        if input_files is not None:
            empty_files = input_files.join(self.files, "file", "anti").withColumn(
                "verdict", F.lit(EMPTY)
            )
            invalid_files = invalid_files.select(empty_files.columns).union(empty_files)
            records = records.unionByName(empty_files, allowMissingColumns=True)
        invalid_count, example_file = invalid_files.agg(
            F.count("*"), F.min("file")
        ).first()
        if invalid_count:
            log.warning(
                "%d malformed files were not loaded, such as %s",
                invalid_count,
                example_file,
            )
            if quarantine:
                folders.replace_parquet(records, quarantine)


def read_deliveries(
    spark: SparkSession,
    inbox: str,
    drop_line_breaks: bool = True,
    quarantine: str | None = None,
) -> DataFrame:
    """Return `Reports.deliveries` for all files under `inbox`. Use `Inbox` for incremental loads."""
    reports = Reports(
        read_lines(spark, inbox), ScratchFolder(spark, "inbox"), drop_line_breaks
    )
    reports.set_aside(quarantine)
    return reports.deliveries()


def process_new_reports(
    spark: SparkSession,
    inbox: str,
    batch_handler: Callable[[Reports, int], None],
    checkpoint: str,
    quarantine: str,
    drop_line_breaks: bool = True,
) -> None:
    """Quarantine malformed new files, and call `batch_handler` with each batch and its ID.

    The last batch is replayed after an interruption, so `batch_handler` must be idempotent.
    """

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        with ScratchFolder(lines.sparkSession, "inbox") as scratch:
            reports = Reports(lines, scratch, drop_line_breaks)
            input_files = batch_files(lines.sparkSession, checkpoint, batch_id)
            reports.set_aside(f"{quarantine}/batch={batch_id}", input_files)
            batch_handler(reports, batch_id)

    process_available_batches(stream_lines(spark, inbox), process_batch, checkpoint)


def quarantined_files(spark: SparkSession, quarantine: str) -> DataFrame:
    """Return each quarantined `file` with its `verdict`."""
    schema = StructType.fromDDL("file string, verdict string")
    return folders.read_parquet(spark, quarantine, schema).distinct()


@dataclass(frozen=True)
class Inbox:
    """A landing folder for reports, with a `store` of each file's verdict, date range and rows.

    Each file is opened once, at ingestion. Later reads scan only the stored batches that have rows
    in the requested date range.
    """

    spark: SparkSession
    folder: str
    store: str
    quarantine: str
    drop_line_breaks: bool = True

    def take_in(self) -> None:
        """Validate and ingest the files that have arrived since the last call."""
        options = (f"{self.store}/progress", self.quarantine, self.drop_line_breaks)
        process_new_reports(self.spark, self.folder, self._keep, *options)

    def files(self) -> DataFrame:
        """Return the verdict, header, `batch` and date range of each ingested file."""
        schema = StructType.fromDDL(_FILE_COLUMNS)
        return folders.read_parquet(self.spark, f"{self.store}/files", schema)

    def batches(
        self, start: date = date.min, end: date = date.max
    ) -> dict[int, list[str]]:
        """Map the ID of each batch relevant to a date range to its files' extra columns.

        A batch is relevant if it has a file whose dates overlap the range, or a file with no valid
        timestamps that was delivered on or after `start`.
        """
        start, end = (F.lit(str(day)).cast("date") for day in (start, end))
        overlaps = (F.col("first_day") < end) & (F.col("last_day") >= start)
        undated = F.col("first_day").isNull() & (F.col("last_delivered") >= start)
        extras = F.array_distinct(F.flatten(F.collect_set("extras")))
        return dict(
            self.files()
            .filter(overlaps | undated)
            .groupBy("batch")
            .agg(extras)
            .collect()
        )

    def read(self, batch_ids: list[int]) -> DataFrame:
        """Read batches with their `with_rejection_reason` columns, `extras`, `flow_date`, `batch`."""
        schema = StructType([*DELIVERY_SCHEMA, *StructType.fromDDL(_RECORD_COLUMNS)])
        if not batch_ids:
            return empty_df(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._records)
        return reader.parquet(
            *(f"{self._records}/batch={batch_id}" for batch_id in batch_ids)
        )

    def deliveries(self, start: date = date.min, end: date = date.max) -> DataFrame:
        """Ingest new files, and return a superset of the date range's rows in `DELIVERY_SCHEMA`."""
        self.take_in()
        return self.read(list(self.batches(start, end))).select(DELIVERY_SCHEMA.names)

    def stream(self) -> DataFrame:
        """Ingest new files, and return all rows as a stream in `DELIVERY_SCHEMA`."""
        self.take_in()
        records_path = folders.make_folder(self.spark, self._records)
        return file_stream(self.spark).schema(DELIVERY_SCHEMA).parquet(records_path)

    @property
    def _records(self) -> str:
        return f"{self.store}/records"

    def _keep(self, reports: Reports, batch_id: int) -> None:
        def to_name_value(extra: Column) -> Column:
            value = F.get("fields", extra["index"])
            return F.struct(F.lower(extra["name"]).alias("name"), value.alias("value"))

        if f"batch={batch_id}" not in folders.list_entries(self.spark, self._records):
            flow_date = F.to_date(parse_time("flow_time"))
            deliveries_df = reports.deliveries(
                F.transform("extras", to_name_value).alias("extras"), "file_id"
            )
            validated_df = with_rejection_reason(deliveries_df).withColumn(
                "flow_date", flow_date
            )
            with folders.publishing(
                self.spark, f"{self._records}/batch={batch_id}"
            ) as staging_path:
                validated_df.write.parquet(
                    staging_path, compression=folders.COMPRESSION_CODEC
                )

        stored_df = reports.files.sparkSession.read.parquet(
            f"{self._records}/batch={batch_id}"
        )
        date_ranges = stored_df.groupBy("file_id").agg(
            F.min("flow_date").alias("first_day"),
            F.max("flow_date").alias("last_day"),
            F.to_date(F.max("delivered_at")).alias("last_delivered"),
        )
        extra_names = F.transform("extras", lambda extra: F.lower(extra["name"]))
        files_df = reports.files.withColumn("extras", extra_names).join(
            date_ranges, "file_id", "left"
        )
        metadata_df = files_df.to(StructType.fromDDL(_FILE_COLUMNS)).drop("batch")
        folders.replace_parquet(metadata_df, f"{self.store}/files/batch={batch_id}")
