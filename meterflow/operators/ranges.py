"""Date filtering and column selection for exports. Date ranges are half-open: [start, end)."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from meterflow.functions.parsing import parse_time
from meterflow.operators.skew import join_dimension

# Start date of a full refresh.
HISTORY_START = date(2024, 1, 1)

# Lookback period for pulls with no start date.
DEFAULT_LOOKBACK = timedelta(weeks=7)


def reading_time(df: DataFrame) -> Column:
    """Return `flow_time` as a timestamp, parsing it if it is a string column."""
    return parse_time("flow_time") if _has_text_times(df) else F.col("flow_time")


def in_date_range(df: DataFrame, start: date, end: date | None = None) -> Column:
    """Return a predicate for a valid `flow_time` in [start, end), open-ended if `end` is None."""
    # Valid timestamps sort lexicographically, so out-of-range strings are never parsed.
    is_string = _has_text_times(df)
    flow_time = F.ltrim("flow_time") if is_string else F.col("flow_time")
    data_type = "string" if is_string else "timestamp_ntz"
    in_range = flow_time >= F.lit(str(start)).cast(data_type)
    if end is not None:
        in_range &= flow_time < F.lit(str(end)).cast(data_type)
    return in_range & reading_time(df).isNotNull()


def filter_date_range(df: DataFrame, start: date, end: date | None = None) -> DataFrame:
    """Filter to the rows that satisfy `in_date_range`."""
    return df.filter(in_date_range(df, start, end))


def default_range(
    as_of: date, start: date | None = None, end: date | None = None
) -> tuple[date, date]:
    """Return the range, defaulting `start` to seven weeks before `as_of` and `end` to `as_of`."""
    return start or as_of - DEFAULT_LOOKBACK, end or as_of


def filter_default_range(
    df: DataFrame, as_of: date, start: date | None = None, end: date | None = None
) -> DataFrame:
    """Filter to a date range, using `default_range` for any missing bounds."""
    return filter_date_range(df, *default_range(as_of, start, end))


def select_export_columns(
    readings: DataFrame, header_columns: str, meters: DataFrame | None = None
) -> DataFrame:
    """Select a comma-separated list of columns, ignoring case and surrounding spaces.

    Columns missing from `readings` are looked up in `meters`, which is joined only when needed.
    Raises ValueError for unknown columns.
    """
    requested_cols = [name.strip(" ").lower() for name in header_columns.split(",")]
    reading_cols = {name.lower() for name in readings.columns}
    meter_cols = set() if meters is None else {name.lower() for name in meters.columns}
    if unknown_cols := [
        name for name in requested_cols if name not in reading_cols | meter_cols
    ]:
        raise ValueError(f"Unknown export columns: {unknown_cols}")
    if lookup_cols := sorted(set(requested_cols) - reading_cols):
        projected = readings.select(
            *sorted(reading_cols & {"meter_id", *requested_cols})
        )
        readings = join_dimension(
            projected, meters.select("meter_id", *lookup_cols), ["meter_id"]
        )
    return readings.select(*requested_cols)


def _has_text_times(df: DataFrame) -> bool:
    return df.select("flow_time").schema[0].dataType == StringType()
