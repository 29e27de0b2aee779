from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from meterflow.operators import cleaning, ranges
from meterflow.schema import READING_SCHEMA
from tests.support import (
    assert_rows,
    ts,
    delivered,
    make_df,
    collect_rows,
    stored,
    collect_values,
)


def test_fills_blank_leak_rates_and_preserves_other_values(spark):
    rates = [None, "", "\u00a0", " 2 ", "junk"]
    report_df = delivered(
        spark, *({"current_leak_rate": rate, "flow": " abc "} for rate in rates)
    )
    cleaned_df = cleaning.clean_report(report_df)
    assert collect_values(cleaned_df, "current_leak_rate") == [
        " 2 ",
        "0.0",
        "0.0",
        "0.0",
        "junk",
    ]
    assert set(collect_values(cleaned_df, "flow")) == {" abc "}
    assert collect_rows(cleaning.clean_report(cleaned_df)) == collect_rows(cleaned_df)


def test_drops_rows_with_blank_required_fields(spark):
    columns = READING_SCHEMA.names
    report_df = delivered(
        spark, *({"report_id": i, name: "\t"} for i, name in enumerate(columns))
    )
    optional_columns = [
        columns[i]
        for i in collect_values(cleaning.drop_incomplete_rows(report_df), "report_id")
    ]
    assert optional_columns == [
        "register_number",
        "current_leak_start_date",
        "current_leak_rate",
    ]


def test_treats_extra_columns_as_required_and_preserves_column_names(spark):
    report_df = delivered(spark, {"report_id": 1}, {"report_id": 2})
    report_df = report_df.withColumn(
        "Last Comm. Time", F.when(F.col("report_id") == 1, "x")
    )
    report_df = report_df.withColumnRenamed("current_leak_rate", "Current_Leak_Rate")
    cleaned_df = cleaning.clean_report(report_df)
    assert cleaned_df.columns == report_df.columns
    assert collect_values(cleaned_df, "report_id") == [1]


def test_casts_valid_rows_to_table_schema(spark):
    report_df = delivered(
        spark,
        {"flow": "-3", "register_number": " ", "current_leak_rate": ""},
        {"flow": "abc"},
        {"flow_time": "soon"},
        {"current_leak_rate": "n/a"},
    )
    typed_df = cleaning.parse_valid_readings(report_df).select(READING_SCHEMA.names)
    assert typed_df.dtypes == stored(spark).dtypes
    assert collect_rows(
        typed_df, "flow", "flow_time", "register_number", "current_leak_rate"
    ) == [(Decimal(-3), ts("2024-01-10 08:00"), None, Decimal(0))]


def test_strict_cast_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="Invalid flow: 'abc'"):
        cleaning.cast_report_types(delivered(spark, {}, {"flow": "abc"})).collect()
    with pytest.raises(ValueError, match="on_error"):
        cleaning.cast_report_types(delivered(spark), "ignore")


def test_rejected_rows_report_first_bad_column_and_prioritize_blanks(spark):
    report_df = delivered(
        spark,
        {},
        {"flow": "abc", "meter_sn": "", "signal_strength": None},
        {"flow_time": "soon", "current_leak_rate": "x"},
    )
    rejected_df = cleaning.rejected_rows(report_df).select("reason", "bad_column")
    assert_rows(rejected_df, [("blank", "meter_sn"), ("invalid", "flow_time")])


@pytest.mark.parametrize("build", [delivered, stored])
def test_date_ranges_include_start_and_exclude_end(spark, build):
    times = [
        "2024-01-11 23:59",
        "2024-01-12 00:00",
        "2024-02-29T23:59",
        "2024-03-01 00:00",
        None,
    ]
    df = build(
        spark,
        *({"flow_time": time, "meter_id": str(i)} for i, time in enumerate(times))
    )
    assert collect_values(
        ranges.filter_default_range(df, date(2024, 3, 1)), "meter_id"
    ) == ["1", "2"]
    open_ended_df = ranges.filter_date_range(df, date(2024, 2, 1))
    assert collect_values(open_ended_df, "meter_id") == ["2", "3"]


def test_default_start_is_relative_to_run_date_not_end_date():
    end = date(2024, 2, 1)
    assert ranges.default_range(date(2024, 3, 1), end=end) == (date(2024, 1, 12), end)


def test_export_prefers_reading_columns_over_meter_columns(spark):
    readings_df = stored(spark, {"meter_id": "m1"}, {"meter_id": None})
    meters_df = make_df(
        spark, "meter_id string, account_id string, dials int", [("m1", "other", 6)]
    )
    export_df = ranges.select_export_columns(
        readings_df, " DIALS ,Account_ID", meters_df
    )
    assert export_df.columns == ["dials", "account_id"]
    assert_rows(export_df, [(6, "007"), (None, "007")])
    with pytest.raises(ValueError, match="colour"):
        ranges.select_export_columns(readings_df, "Flow,Colour", meters_df)
