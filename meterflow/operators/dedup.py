"""Deduplication by key.

Rows are selected with an aggregate rather than a ranking window, so duplicates are combined
map-side before the shuffle and the result does not depend on row order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.frames import all_not_null
from meterflow.schema import KEY, READING_COLUMNS


def keep_max_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per key with the maximum `order_by` values and any extra `aggregates`.

    The `order_by` columns are compared lexicographically, with nulls lowest, so all of the
    selected values come from the same row.
    """
    grouped = df.groupBy(*key).agg(
        F.max(F.struct(*order_by)).alias("_greatest"), *aggregates
    )
    return grouped.select(*key, "_greatest.*", *grouped.columns[len(key) + 1 :])


def dedup_readings(
    readings: DataFrame,
    key: Sequence[str] = KEY,
    order_by: Sequence[str] = (),
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate readings by key, keeping the maximum row by `order_by`, then the other columns.

    Like the stored table's key, the default key excludes meter and register, so two registers at
    the same location and time collapse into one row. If given, `count_as` names an extra column
    with the number of input rows per key.
    """
    extra_cols = [name for name in (*key, *order_by) if name not in READING_COLUMNS]
    value_cols = [name for name in READING_COLUMNS if name not in (*key, *order_by)]
    count_cols = [count_as] if count_as else []
    deduplicated = keep_max_per_key(
        readings,
        key,
        [*order_by, *value_cols],
        *(F.count("*").alias(name) for name in count_cols)
    )
    return deduplicated.select(*extra_cols, *READING_COLUMNS, *count_cols)


def latest_readings(readings: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate readings for a load, keeping the latest by `delivered_at` if that column exists.

    `extra_keys` must be functionally dependent on the key; they are included in the output.
    """
    order_by = ["delivered_at"] if "delivered_at" in readings.columns else []
    return dedup_readings(readings, (*extra_keys, *KEY), order_by)


def location_flows(readings: DataFrame) -> DataFrame:
    """Return the maximum flow per account, location and time, excluding null keys and flows."""
    return _max_flow_per_key(readings.filter(all_not_null(*KEY, "flow")), KEY)


def meter_flows(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the maximum flow per meter and time, excluding null keys and flows.

    `extra_keys` must be functionally dependent on meter and time; they are included in the output.
    """
    key = ("meter_id", "flow_time")
    return _max_flow_per_key(
        readings.filter(all_not_null(*key, "flow")), (*key, *extra_keys)
    )


def distinct_reads(messages: DataFrame, *columns: Column | str) -> DataFrame:
    """Select `read_id` and the given columns, deduplicating retransmitted radio messages."""
    return messages.select("read_id", *columns).distinct()


def _max_flow_per_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*key).agg(F.max("flow").alias("flow"))
