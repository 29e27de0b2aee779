"""CSV report I/O. A report is a single file or a folder of part files, each with a header."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from meterflow.functions.text import named
from meterflow.operators.frames import empty_df
from meterflow.operators.pull_windows import ROLLING_REPORT
from meterflow.schema import RAW_SCHEMA
from meterflow.sources import folders
from meterflow.sources.csv_files import CsvFiles, field_at, read_lines
from meterflow.sources.file_streams import BATCH_BYTES, file_stream

# Spark's defaults would trim values, quote empty strings and escape quotes with a backslash.
_DIALECT = {
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Multiline CSV is not splittable, so one task reads each file. This limits files to tens of MB.
ROWS_PER_FILE = 200_000


class MalformedReportError(ValueError):
    """Raised when a record's field count does not match the report's header."""


def write_report_csv(report: DataFrame, path: str, compression: str = "none") -> None:
    """Write a report as CSV, overwriting existing output and quoting only where needed.

    Strings are written unchanged, but empty strings read back as null. An empty report still
    includes the header.
    """
    folders.check_replaceable(report.sparkSession, path)
    _csv_writer(report).option("compression", compression).csv(path)


def write_rolling_report(report: DataFrame, root: str) -> str:
    """Overwrite the rolling report under `root` and return its path."""
    path = f"{root}/{ROLLING_REPORT}"
    write_report_csv(report, path)
    return path


def write_monthly_reports(
    reports: DataFrame,
    root: str,
    window_starts: Iterable[date],
    compression: str = "none",
) -> None:
    """Overwrite the reports for the given windows in one pass, partitioned by `window_start`.

    Dynamic partition overwrite preserves other windows. A requested window with no rows gets a
    header-only report.
    """
    paths = [f"{root}/window_start={start}" for start in window_starts]
    options = {"partitionOverwriteMode": "dynamic", "compression": compression}
    writer = _csv_writer(reports).partitionBy("window_start").options(**options)
    for path in folders.write_and_list_unchanged(
        reports.sparkSession, paths, lambda: writer.csv(root)
    ):
        write_report_csv(reports.drop("window_start").limit(0), path, compression)


def read_monthly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Read all monthly reports, with `window_start` as the first column."""
    schema = StructType([StructField("window_start", DateType()), *RAW_SCHEMA])
    reports_df = spark.read.options(**_DIALECT, multiLine=True).csv(root, schema)
    return reports_df.select(schema.names)


def read_by_position(
    spark: SparkSession, path: str, schema: StructType = RAW_SCHEMA, header: bool = True
) -> DataFrame:
    """Read a report, mapping fields to `schema` by position and ignoring header names."""
    options = {**_DIALECT, "header": header, "multiLine": True}
    return _cast_to_schema(
        spark.read.options(**options).csv(path, _text_schema(schema.names)), schema
    )


def stream_reports(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream reports as they arrive in a folder, failing if a header does not match `schema`.

    Files are tracked by name and read once. Missing files are never silently skipped.
    """
    reader = file_stream(spark, batch_bytes).options(
        **_DIALECT, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
    return _cast_to_schema(reader.csv(folder, _text_schema(schema.names)), schema)


def read_report_csv(
    spark: SparkSession, path: str, drop_line_breaks: bool = False
) -> DataFrame:
    """Read the CSV files under a path by header name, as string columns with lowercase names.

    Columns and column order may differ between files. A record with too few or too many fields
    raises `MalformedReportError`. Quoted line breaks are kept unless `drop_line_breaks` is set.
    """
    csv_files = CsvFiles(
        read_lines(spark, path), folders.ScratchFolder(spark, "report")
    )
    header_fields_df = csv_files.described.select(
        "*", F.posexplode("names").alias("position", "name")
    )
    malformed_file_expr = F.min(F.when(F.col("is_ragged"), F.col("file"))).alias(
        "ragged"
    )
    columns = (
        header_fields_df.groupBy("name")
        .agg(F.min("position").alias("position"), malformed_file_expr)
        .collect()
    )
    if malformed_file := next(
        (column.ragged for column in columns if column.ragged), None
    ):
        raise MalformedReportError(
            f"{malformed_file} has records that do not fit its header"
        )
    if not columns:
        return empty_df(spark, RAW_SCHEMA)
    names = [
        name for _, name in sorted((column.position, column.name) for column in columns)
    ]
    positions = F.transform(F.lit(names), lambda name: F.array_position("names", name))
    records_df = csv_files.fields(
        csv_files.described.withColumn("positions", positions), drop_line_breaks
    )
    return records_df.select(
        [field_at(F.col("positions")[i]).alias(n) for i, n in enumerate(names)]
    )


def _csv_writer(df: DataFrame) -> DataFrameWriter:
    string_df = df.select([named(name).cast("string") for name in df.columns])
    return string_df.write.mode("overwrite").options(
        **_DIALECT, maxRecordsPerFile=ROWS_PER_FILE
    )


def _text_schema(names: Iterable[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _cast_to_schema(text: DataFrame, schema: StructType) -> DataFrame:
    return text.select([named(field.name).cast(field.dataType) for field in schema])
