"""The staging directory, which stores reports by name before they are loaded.

Each write atomically publishes one numbered directory. Its `_index` lists the report names it
contains, with spaces replaced by underscores. Names are stored as data rather than paths, so any
name is valid and one directory can hold any number of reports. The latest directory containing a
name supersedes only that report. Older directories are retained so the file loader sees every
delivery; expire them once it has run.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.text import named
from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.frames import empty_df, single_row_df
from meterflow.schema import RAW_SCHEMA, STAGED_SCHEMA
from meterflow.sources import folders
from meterflow.sources.report_csv import read_by_position, write_report_csv
from meterflow.sources.report_texts import records_by_position

_INDEX = "_index/names"
_INDEX_COLUMNS = (
    "staged_name string, number long, receipt string, report_id long, csv_text string"
)


def stage_report(
    report: DataFrame, stage_dir: str, name: str, idempotency_key: str | None = None
) -> bool:
    """Stage a report as compressed CSV, superseding any of the same name. Return True if written.

    The write is skipped if the current version has the same `idempotency_key`, which defaults to a
    checksum of the rows. Otherwise the loader would treat the new files as a new delivery, and a
    rerun would duplicate the rows.
    """
    spark = report.sparkSession
    idempotency_key = idempotency_key or _checksum(report)
    if staged_receipts(spark, stage_dir, name)[-1:] == [idempotency_key]:
        return False
    _publish_stage_entry(
        single_row_df(spark).select(_staged_name(F.lit(name))),
        stage_dir,
        idempotency_key,
        report,
    )
    return True


def stage_reports(
    records: DataFrame, reports: DataFrame, stage_dir: str, idempotency_key: str
) -> None:
    """Stage the records of multiple reports together, unless `idempotency_key` was already used.

    `records` follows `STAGED_SCHEMA`, and `reports` has each `report_id` with its `file_name` and
    `received_at`. For duplicate names the latest received is current, but the loader gets them all.
    """
    if (
        _read_index(records.sparkSession, stage_dir)
        .filter(F.col("receipt") == idempotency_key)
        .isEmpty()
    ):
        _publish_stage_entry(
            _latest_per_name(reports, "report_id"), stage_dir, idempotency_key, records
        )


def stage_texts(files: DataFrame, stage_dir: str) -> None:
    """Stage downloaded reports unmodified, storing each `csv_text` under its `file_name`.

    Reports are deduplicated by name, keeping the latest received. Ties go to the highest `file_id`.
    """
    texts = files.select("file_id", "csv_text")
    _publish_stage_entry(
        _latest_per_name(files, "file_id").join(texts, "file_id"), stage_dir
    )


def staged_receipts(spark: SparkSession, stage_dir: str, name: str) -> list[str]:
    """Return the idempotency key (`receipt`) of each version staged under `name`, oldest first."""
    return [
        row.receipt
        for row in _entries(spark, stage_dir, name).select("receipt").collect()
    ]


def read_staged_positional(
    spark: SparkSession,
    stage_dir: str,
    name: str,
    schema: StructType = RAW_SCHEMA,
    header: bool = True,
) -> DataFrame:
    """Read the latest report staged under `name`, mapping fields to columns by position."""
    entries = _entries(spark, stage_dir, name)
    latest = entries.select("number", "report_id", F.isnotnull("csv_text")).tail(1)
    if not latest:
        raise FileNotFoundError(f"No report is staged as {name!r} in {stage_dir}")
    entry_number, report_id, is_text = latest[0]
    if is_text:
        return records_by_position(
            entries.filter(F.col("number") == entry_number).select("csv_text")
        )
    if report_id is None:
        return read_by_position(spark, _folder(stage_dir, entry_number), schema, header)
    entry_records = read_by_position(
        spark, _folder(stage_dir, entry_number), STAGED_SCHEMA
    )
    return entry_records.filter(F.col("report_id") == report_id).select(schema.names)


def read_staged_texts(spark: SparkSession, stage_dir: str) -> DataFrame:
    """Return the latest `csv_text` for each `staged_name`, or null if it was staged as rows."""
    index = _read_index(spark, stage_dir)
    latest = index.groupBy("staged_name").agg(F.max("number").alias("number"))
    return index.join(latest, ["staged_name", "number"], "semi").select(
        "staged_name", "csv_text"
    )


def _publish_stage_entry(
    index: DataFrame,
    stage_dir: str,
    idempotency_key: str | None = None,
    records: DataFrame | None = None,
) -> None:
    spark = index.sparkSession
    entry_number = max(_list_entry_numbers(spark, stage_dir), default=0) + 1
    index = index.withColumns(
        {
            "number": F.lit(entry_number),
            "receipt": F.lit(idempotency_key).cast("string"),
        }
    )
    with folders.publishing(spark, _folder(stage_dir, entry_number)) as temp_dir:
        if records is not None:
            write_report_csv(records, temp_dir, compression="gzip")
        index.to(StructType.fromDDL(_INDEX_COLUMNS)).write.parquet(
            f"{temp_dir}/{_INDEX}"
        )


def _latest_per_name(reports: DataFrame, id_col: str) -> DataFrame:
    versions = reports.select(_staged_name(F.col("file_name")), "received_at", id_col)
    return keep_max_per_key(versions, ["staged_name"], ["received_at", id_col])


def _read_index(spark: SparkSession, stage_dir: str) -> DataFrame:
    paths = [
        f"{_folder(stage_dir, number)}/{_INDEX}"
        for number in _list_entry_numbers(spark, stage_dir)
    ]
    if not paths:
        return empty_df(spark, StructType.fromDDL(_INDEX_COLUMNS))
    return spark.read.schema(_INDEX_COLUMNS).parquet(*paths)


def _entries(spark: SparkSession, stage_dir: str, name: str) -> DataFrame:
    matches_name = F.col("staged_name") == name.replace(" ", "_")
    return _read_index(spark, stage_dir).filter(matches_name).orderBy("number")


def _list_entry_numbers(spark: SparkSession, stage_dir: str) -> list[int]:
    return [
        int(name) for name in folders.list_entries(spark, stage_dir) if name.isdigit()
    ]


def _folder(stage_dir: str, entry_number: int) -> str:
    return f"{stage_dir}/{entry_number:08d}"


def _staged_name(name: Column) -> Column:
    return F.translate(name, " ", "_").alias("staged_name")


def _checksum(df: DataFrame) -> str:
    """Return a string containing the row count and an order-independent checksum."""
    fields = [F.coalesce(named(name).cast("string"), F.lit("")) for name in df.columns]
    count, checksum = df.agg(
        F.count("*"), F.sum(F.xxhash64(*fields).cast("decimal(28)"))
    ).first()
    return f"{count} rows, checksum {checksum or 0}"
