"""Parse downloaded reports stored one per row as CSV strings in a `csv_text` column.

Each report is a single value, so one task splits it into records. The records are then
repartitioned in chunks to balance the expensive field parsing, even when report sizes are skewed.
All other report columns are passed through to the records. Files on disk do not need this:
`csv_files` splits them across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import csv_text
from meterflow.functions.text import is_blank, keyword
from meterflow.operators.frames import evaluate_once, task_count
from meterflow.operators.skew import hashable_columns
from meterflow.schema import OPTIONAL, READING_COLUMNS
from meterflow.sources.named_files import write_texts

VALID = "ok"
EMPTY = "empty"

_CHUNK_RECORDS = 1_000
_VALIDATION_COLUMNS = ("verdict", "records", "ragged_records", "_records", "_header")


def report_verdict(header: Column, is_ragged: Column) -> Column:
    """Return the validation status of a report with the given header names.

    The status is `empty` if there is no header, `bad_header` unless each reading column appears
    exactly once, `ragged` if a record's field count differs from the header's, and otherwise `ok`.
    """
    known_cols = F.filter(header, lambda name: name.isin(*READING_COLUMNS))
    expected_count = len(READING_COLUMNS)
    return (
        F.when(header.isNull(), EMPTY)
        .when(
            (F.size(known_cols) != expected_count)
            | (F.size(F.array_distinct(known_cols)) != expected_count),
            "bad_header",
        )
        .when(is_ragged, "ragged")
        .otherwise(VALID)
    )


def parse_reports(files: DataFrame) -> DataFrame:
    """Split each CSV string into records and validate them.

    `check_reports` and `records_by_header` also accept the parsed result, so a job that needs both
    can persist it and parse only once.
    """
    if "csv_text" not in files.columns:
        return files
    with_records = evaluate_once(
        files, {"_records": csv_text.records("csv_text")}
    ).drop("csv_text")
    header = F.transform(csv_text.fields(F.get("_records", 0)), keyword)
    ragged_records = F.filter(
        "_records", lambda record: csv_text.field_count(record) != F.size("_header")
    )
    with_counts = evaluate_once(
        evaluate_once(with_records, {"_header": header}),
        {
            "records": F.greatest(F.size("_records") - 1, F.lit(0)).cast("long"),
            "ragged_records": F.size(ragged_records).cast("long"),
        },
    )
    status = report_verdict(F.col("_header"), F.col("ragged_records") > 0)
    return with_counts.withColumn("verdict", status).select(
        *_passthrough_columns(files), *_VALIDATION_COLUMNS
    )


def check_reports(files: DataFrame) -> DataFrame:
    """Return each report's `verdict` and its counts of data `records` and `ragged_records`."""
    return parse_reports(files).drop("_records", "_header")


def validate_reports(files: DataFrame) -> DataFrame:
    """Return the `check_reports` result plus a `complete_records` count for each valid report.

    The columns other than `csv_text` must uniquely identify each report.
    """
    parsed = parse_reports(files)
    missing_required = F.zip_with(
        "_header",
        "_fields",
        lambda name, value: ~name.isin(*OPTIONAL) & is_blank(value),
    )
    complete_count = F.count_if(~F.array_contains(missing_required, True))
    return (
        _explode_records(parsed, _valid_data_records(), keep_empty=True)
        .groupBy(parsed.drop("_records", "_header").columns)
        .agg(
            F.when(F.col("verdict") == VALID, complete_count).alias("complete_records")
        )
    )


def records_by_header(files: DataFrame) -> DataFrame:
    """Map the records of valid reports to reading columns, untrimmed, with empty strings as null.

    `extras_filled` is true if none of the header's additional columns is blank in the record.
    """
    positions = F.transform(
        _reading_columns(), lambda name: F.array_position("_header", name)
    )
    parsed = parse_reports(files).withColumn("_positions", positions.cast("array<int>"))
    blank_extras = F.filter(
        "_fields",
        lambda value, i: is_blank(value) & ~F.array_contains("_positions", i + 1),
    )
    return _explode_records(parsed, _valid_data_records()).select(
        *_passthrough_columns(files),
        *(
            _field(F.col("_positions")[i]).alias(name)
            for i, name in enumerate(READING_COLUMNS)
        ),
        (F.size(blank_extras) == 0).alias("extras_filled"),
    )


def records_by_position(files: DataFrame) -> DataFrame:
    """Skip the header and map the first 16 fields of each record to the reading columns.

    No report is rejected: missing and empty fields become null, and extra fields are dropped.
    """
    with_records = files.withColumn("_records", csv_text.records("csv_text"))
    return _explode_records(with_records, _data_records()).select(
        *_passthrough_columns(files),
        *(
            _field(F.lit(i)).alias(name)
            for i, name in enumerate(READING_COLUMNS, start=1)
        ),
    )


def normalize_csv_quotes(files: DataFrame) -> DataFrame:
    """Return each record as an unquoted `line` with a 1-based `record_no`.

    Spaces after delimiters are dropped. Commas, quotes and backslashes in a field are
    backslash-escaped.
    """
    records = csv_text.records("csv_text", skip_spaces=True)
    return _explode_records(files, records, skip_spaces=True).select(
        *_passthrough_columns(files),
        F.col("_record_no").alias("record_no"),
        csv_text.to_escaped_line(F.col("_fields")).alias("line"),
    )


def write_lines(lines: DataFrame, output_dir: str, report_col: str = "file_id") -> None:
    """Write each report's lines, ordered by `record_no`, to `<report_col value>.csv`."""
    file_name = F.concat(F.col(report_col), F.lit(".csv"))
    text = F.concat("line", F.lit("\n"))
    write_texts(lines, output_dir, file_name, text, order="record_no")


def _explode_records(
    files: DataFrame,
    records: Column,
    skip_spaces: bool = False,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode each report into one row per record, adding `_record_no` and `_fields`.

    With `keep_empty`, a report with no records produces one row with null fields.
    """
    last_record_no = F.greatest(F.array_size("_dealt"), F.lit(1))
    hash_cols = hashable_columns(files.drop("csv_text", *_VALIDATION_COLUMNS))
    chunks = (
        evaluate_once(files, {"_dealt": records})
        .withColumn("_report", F.hash(*hash_cols, F.get("_dealt", last_record_no - 1)))
        .withColumn(
            "_first",
            F.explode(F.sequence(F.lit(1), last_record_no, F.lit(_CHUNK_RECORDS))),
        )
        .withColumn("_dealt", F.slice("_dealt", F.col("_first"), _CHUNK_RECORDS))
    )
    # Assign each report's chunks round-robin by explicit partition ID. Spark's own round-robin
    # repartition would first sort all the text in each input task.
    num_partitions = task_count(files)
    partition_id = F.pmod(
        F.col("_report") + F.floor(F.col("_first") / _CHUNK_RECORDS), num_partitions
    ).cast("int")
    explode = F.posexplode_outer if keep_empty else F.posexplode
    exploded = (
        chunks.repartitionById(num_partitions, partition_id)
        .select("*", explode("_dealt").alias("_offset", "_record"))
        .withColumn("_record_no", F.col("_first").cast("long") + F.col("_offset"))
    )
    return evaluate_once(exploded, {"_fields": csv_text.fields("_record", skip_spaces)})


def _data_records() -> Column:
    return F.slice("_records", 2, F.size("_records"))


def _valid_data_records() -> Column:
    return F.when(F.col("verdict") == VALID, _data_records())


def _field(position: Column) -> Column:
    return F.nullif(F.try_element_at("_fields", position), F.lit(""))


def _reading_columns() -> Column:
    return F.lit(list(READING_COLUMNS))


def _passthrough_columns(files: DataFrame) -> list[str]:
    return [
        name for name in files.columns if name not in ("csv_text", *_VALIDATION_COLUMNS)
    ]
