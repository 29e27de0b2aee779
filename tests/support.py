"""Test data builders and assertion helpers."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from meterflow.schema import DELIVERY_SCHEMA, READING_SCHEMA

ts = datetime.fromisoformat

RAW_READING = {
    "account_id": "007",
    "register_number": "1",
    "meter_id": "m1",
    "location_name": "Hall",
    "endpoint_sn": "e1",
    "flow": "1.5",
    "flow_unit": "Gallons",
    "flow_time": "2024-01-10 08:00",
    "encoder_read": "100",
    "meter_sn": "s1",
    "register_resolution": "0.1",
    "endpoint_status": "Active",
    "battery_level": "Good",
    "signal_strength": "Good",
    "current_leak_start_date": None,
    "current_leak_rate": "0.0",
}


def make_df(spark: SparkSession, schema: StructType | str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema: StructType, rows: Iterable) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def delivered(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Create one raw delivery row per mapping in `changes`, overriding the default values."""
    defaults = {"report_id": 1, "delivered_at": ts("2024-02-01 06:00"), **RAW_READING}
    return make_df(
        spark, DELIVERY_SCHEMA, ({**defaults, **change} for change in changes)
    )


def typed_reading(change: Mapping) -> dict:
    row = {**RAW_READING, **change}
    for name, parse in (
        ("flow", Decimal),
        ("current_leak_rate", Decimal),
        ("flow_time", ts),
    ):
        if row[name] is not None:
            row[name] = parse(str(row[name]))
    return row


def stored(spark: SparkSession, *changes: Mapping) -> DataFrame:
    """Create one typed reading per mapping in `changes`, overriding the default values."""
    return make_df(spark, READING_SCHEMA, map(typed_reading, changes))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only `columns`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def collect_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_rows(df, column)]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last because they may have rounding errors."""

    def sort_key(row: tuple) -> tuple:
        exact_key = [
            (value is not None, 0 if isinstance(value, float) else value)
            for value in row
        ]
        return exact_key, [value for value in row if isinstance(value, float)]

    return sorted(map(tuple, rows), key=sort_key)


def assert_rows(df: DataFrame, expected: Iterable[Iterable]) -> None:
    """Assert that `df` contains exactly the expected rows, including duplicates, in any order."""
    actual_rows = collect_rows(df)
    expected_rows = sort_rows(expected)
    for got, want in zip(actual_rows, expected_rows):
        assert got == want or (
            len(got) == len(want) and all(map(_values_match, got, want))
        ), (got, want)
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(df: DataFrame, data_dir: Path, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_rows(df, rows)


def run_sql(data_dir: Path, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over views of the `data_dir` tables; return column names and sorted rows."""
    with duckdb.connect() as connection:
        for table_path in data_dir.glob("*.parquet"):
            if table_path.stem in sql:
                connection.execute(
                    f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'"
                )
        cursor = connection.execute(sql)
        return [column[0] for column in cursor.description], sort_rows(
            cursor.fetchall()
        )


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def list_data_files(directory: Path | str) -> set[Path]:
    """List part files under a directory recursively. Rewritten files get new names."""
    return set(Path(directory).rglob("part-*"))


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def interrupt(owner: object, name: str, after: int = 0) -> Iterator[None]:
    """Patch a function to allow `after` calls and then raise; assert that the enclosed job fails."""
    original = getattr(owner, name)
    call_counter = count()

    def inject_failure(*args: object, **kwargs: object) -> object:
        if next(call_counter) >= after:
            raise RuntimeError("stopped by the test")
        return original(*args, **kwargs)

    with patch.object(owner, name, inject_failure), pytest.raises(
        Exception, match="by the test"
    ):
        yield


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12, abs_tol=1e-12)
    return got == want
