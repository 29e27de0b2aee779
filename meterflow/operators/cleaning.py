"""Validation and parsing of raw report rows into typed readings.

A row is *complete* if no required field is blank. It is *valid* if it is complete and its flow,
time and leak rate can be parsed. None of these transformations triggers a shuffle.
"""

from collections.abc import Collection
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_number, parse_time
from meterflow.functions.text import blank_to_null, is_blank, is_not_blank, named
from meterflow.operators.frames import all_of, evaluate_once, all_not_null
from meterflow.schema import DELIVERY_COLUMNS, OPTIONAL, VOLUME

DEFAULT_LEAK_RATE = "0.0"
PARSED_COLUMNS = ("flow", "flow_time", "current_leak_rate")


def default_leak_rate(report: DataFrame) -> DataFrame:
    """Fill blank leak rates with `0.0`; the service leaves them blank when it detects no leak."""
    rate = F.coalesce(blank_to_null("current_leak_rate"), F.lit(DEFAULT_LEAK_RATE))
    original_names = {name.lower(): name for name in report.columns}
    return report.withColumn(original_names["current_leak_rate"], rate)


def required_columns(
    report: DataFrame, optional: Collection[str] = OPTIONAL
) -> list[str]:
    """Return all string columns, including extra ones, except optional and delivery columns."""
    excluded = {name.lower() for name in (*optional, *DELIVERY_COLUMNS)}
    return [
        name
        for name, dtype in report.dtypes
        if dtype == "string" and name.lower() not in excluded
    ]


def is_complete(report: DataFrame, optional: Collection[str] = OPTIONAL) -> Column:
    """Return a predicate that is true for rows with no blank required field."""
    return all_of(
        is_not_blank(named(name)) for name in required_columns(report, optional)
    )


def drop_incomplete_rows(
    report: DataFrame, optional: Collection[str] = OPTIONAL
) -> DataFrame:
    """Drop rows with a blank required field. Remaining values are not trimmed."""
    return report.filter(is_complete(report, optional))


def clean_report(report: DataFrame) -> DataFrame:
    """Drop incomplete rows and fill blank leak rates, leaving all other values unchanged."""
    return default_leak_rate(drop_incomplete_rows(report))


def parsed_values() -> dict[str, Column]:
    """Return a parsing expression for each of `PARSED_COLUMNS`; invalid values become null."""
    rate = F.when(is_not_blank("current_leak_rate"), parse_number("current_leak_rate"))
    return {
        "flow": parse_number("flow"),
        "flow_time": parse_time("flow_time"),
        "current_leak_rate": rate.otherwise(F.lit(DEFAULT_LEAK_RATE).cast(VOLUME)),
    }


def cast_report_types(
    report: DataFrame, on_error: Literal["raise", "reject"] = "raise"
) -> DataFrame:
    """Cast complete rows to the stored table's column types.

    A blank register or leak start becomes null. A row with an invalid number or time fails the
    job (`raise`) or is dropped (`reject`).
    """
    if on_error not in ("raise", "reject"):
        raise ValueError(f"on_error must be 'raise' or 'reject', not {on_error!r}")
    values = parsed_values()
    if on_error == "raise":
        values = {
            name: F.coalesce(value, _invalid_value_error(name))
            for name, value in values.items()
        }
    typed = evaluate_once(report, values).filter(all_not_null(*values))
    return typed.withColumns(
        {name: blank_to_null(name) for name in OPTIONAL if name not in values}
    )


def parse_valid_readings(report: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid rows as typed readings. If `strict`, an invalid value fails the job."""
    return cast_report_types(
        drop_incomplete_rows(report), "raise" if strict else "reject"
    )


def with_rejection_reason(report: DataFrame) -> DataFrame:
    """Add the rejection `reason` and the first `bad_column`; both are null for valid rows.

    The reason is `blank` if a required field is blank, and `invalid` otherwise.
    """
    checks = [
        (is_blank(named(name)), "blank", name) for name in required_columns(report)
    ]
    checks += [
        (value.isNull(), "invalid", name) for name, value in parsed_values().items()
    ]
    errors = (
        F.when(
            failed,
            F.struct(F.lit(reason).alias("reason"), F.lit(name).alias("bad_column")),
        )
        for failed, reason, name in checks
    )
    validated = evaluate_once(report, {"_defect": F.coalesce(*errors)})
    return validated.select("*", "_defect.*").drop("_defect")


def rejected_rows(report: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, with their `reason` and `bad_column`."""
    return with_rejection_reason(report).filter(all_not_null("reason"))


def _invalid_value_error(name: str) -> Column:
    return F.raise_error(F.format_string(f"Invalid {name}: '%s'", name))
