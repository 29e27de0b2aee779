"""The pipeline that writes readings to the historian feed, and its transformation steps.

The historian identifies a meter by a *tag*, `<account_id>.<meter_id>`. A compound meter measures
low flows on register 1 and high flows on register 2; these are the two *sides* of its tag.
"""

from datetime import date
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR, floor_time
from meterflow.functions.text import format_decimal
from meterflow.historian.layouts import (
    ASSET_COLUMNS,
    HISTORIAN,
    INDEXED_ENRICHED,
    INDEXED_HISTORIAN,
    conform_to_layout,
    with_declared_names,
)
from meterflow.historian.samples import get_latest_assets
from meterflow.operators.dedup import dedup_readings, keep_max_per_key
from meterflow.operators.series import add_row_index
from meterflow.operators.skew import join_dimension
from meterflow.operators.zones import DEFAULT_ZONE, to_utc, with_zone
from meterflow.schema import READING_COLUMNS
from meterflow.sources.folders import ScratchFolder, materialize, replace_parquet

DEFAULT_QUALITY = "Good"
HIGH_REGISTER = "2"

type Aggregate = Literal["sum", "min", "max"]
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


def is_high_side() -> Column:
    """Return true for rows from the high-flow register; all other rows are on the low side."""
    return F.col("register_number").eqNullSafe(HIGH_REGISTER)


def to_historian(
    readings: DataFrame,
    meters: DataFrame,
    load_date: date,
    default_zone: str = DEFAULT_ZONE,
    quality: str = DEFAULT_QUALITY,
) -> DataFrame:
    """Map each typed reading to one row in the 17-column layout.

    UTC conversion uses the meter's time zone, or `default_zone` if that is missing or unknown.
    """
    df = _with_historian_columns(
        with_zone(readings, meters, default_zone), load_date, quality
    )
    return conform_to_layout(df.select(HISTORIAN.names), HISTORIAN)


def aggregate_sides(
    df: DataFrame, seconds: int | None = None, agg: Aggregate = "sum"
) -> DataFrame:
    """Aggregate by tag, side and timestamp (or slot of `seconds`) into the 17-column layout.

    The other columns come from the group's latest row. Decimal values are summed exactly.
    """
    if agg not in _AGGREGATES:
        raise ValueError(f"agg must be one of {sorted(_AGGREGATES)}, not {agg!r}")
    timestamp = (
        F.col("business_date")
        if seconds is None
        else floor_time("business_date", seconds)
    )
    explicit_cols = (
        "itemfqn",
        "business_date",
        "plant_id",
        "register_number",
        "tag_value",
    )
    row_struct = F.struct(
        F.col("business_date").alias("latest_time"),
        "plant_id",
        "register_number",
        *(name for name in HISTORIAN.names if name not in explicit_cols),
    )
    aggregated_df = df.groupBy(
        "itemfqn", timestamp.alias("business_date"), is_high_side()
    ).agg(
        _AGGREGATES[agg]("tag_value").alias("tag_value"),
        F.max(row_struct).alias("latest"),
    )
    return conform_to_layout(aggregated_df.select("*", "latest.*"), HISTORIAN)


def aggregate_low(
    df: DataFrame, seconds: int | None = None, agg: Aggregate = "sum"
) -> DataFrame:
    """Apply `aggregate_sides` to the low-side rows."""
    return aggregate_sides(df.filter(~is_high_side()), seconds, agg)


def aggregate_high(
    df: DataFrame, seconds: int | None = None, agg: Aggregate = "sum"
) -> DataFrame:
    """Apply `aggregate_sides` to the high-side rows."""
    return aggregate_sides(df.filter(is_high_side()), seconds, agg)


def union_branches(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames with the same layout by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def number_sides(sides_df: DataFrame) -> DataFrame:
    """Index aggregated sides per tag by time, low before high, in the 18-column layout.

    The input is read twice, so it should be materialized first.
    """
    indexed_df = add_row_index(sides_df, ["itemfqn"], ["business_date", is_high_side()])
    return conform_to_layout(indexed_df, INDEXED_HISTORIAN)


def collect_low_high(df: DataFrame, seconds: int | None = HOUR) -> DataFrame:
    """Sum the low and high sides separately, union the results and add a row index per tag."""
    sides_df = union_branches(aggregate_low(df, seconds), aggregate_high(df, seconds))
    return number_sides(materialize(sides_df, "sides"))


def enrich_with_assets(df: DataFrame, assets: DataFrame) -> DataFrame:
    """Drop `meter_sn` and join the 29 columns of each tag's latest asset (null if unmatched)."""
    enriched_df = join_dimension(
        df.drop("meter_sn"), get_latest_assets(assets, ASSET_COLUMNS), ["itemfqn"]
    )
    return enriched_df.select(*df.drop("meter_sn").columns, *ASSET_COLUMNS)


def write_feed(
    readings: DataFrame,
    meters: DataFrame,
    assets: DataFrame,
    feed_dir: str,
    load_date: date,
    default_zone: str = DEFAULT_ZONE,
    quality: str = DEFAULT_QUALITY,
) -> None:
    """Write or overwrite the 46-column feed for a load date from delivered, typed readings.

    Unlike the stored table, the feed keeps the latest delivery for every register. The rows are
    shuffled three times: to deduplicate, to sum each side, and to assign row numbers within a day.
    Time zones and assets are joined to a lookup with one row per tag and day, which is joined back
    to the rows in that last shuffle.
    """
    register_key = ("account_id", "meter_id", "register_number", "flow_time")
    latest_df = dedup_readings(readings, register_key, order_by=["delivered_at"])
    sides_df = keep_max_per_key(
        latest_df.withColumns({"itemfqn": _tag_name(), "is_high": is_high_side()}),
        ["itemfqn", "flow_time", "is_high"],
        [name for name in READING_COLUMNS if name not in ("flow_time", "flow")],
        F.sum("flow").alias("flow"),
    )
    day_window = Window.partitionBy("itemfqn", "day").orderBy("flow_time", "is_high")
    with ScratchFolder(readings.sparkSession, "sides") as scratch:
        sides_df = scratch.save(sides_df).withColumn("day", F.to_date("flow_time"))
        lookup_df = _build_tag_day_lookup(sides_df, meters, assets, default_zone)
        indexed_df = sides_df.join(lookup_df, ["itemfqn", "day"]).withColumns(
            {
                "row_index": F.col("earlier") + F.row_number().over(day_window),
                "zone": F.col("zones")[F.col("meter_id")],
            }
        )
        feed = _with_historian_columns(indexed_df, load_date, quality).select(
            INDEXED_ENRICHED.names
        )
        feed = with_declared_names(
            conform_to_layout(feed, INDEXED_ENRICHED), INDEXED_ENRICHED
        )
        replace_parquet(feed, _feed_path(feed_dir, load_date))


def read_feed(spark: SparkSession, feed_dir: str, load_date: date) -> DataFrame:
    """Read the feed for a load date, using this library's column names."""
    return conform_to_layout(
        spark.read.parquet(_feed_path(feed_dir, load_date)), INDEXED_ENRICHED
    )


def _tag_name() -> Column:
    return F.concat("account_id", F.lit("."), "meter_id")


def _build_tag_day_lookup(
    sides_df: DataFrame, meters: DataFrame, assets: DataFrame, zone: str
) -> DataFrame:
    """Build a lookup per tag and day: prior days' row count (`earlier`), meter `zones` and asset."""
    meter_counts = with_zone(
        sides_df.groupBy("itemfqn", "day", "meter_id").count(), meters, zone
    )
    daily_df = meter_counts.groupBy("itemfqn", "day").agg(
        F.sum("count").alias("rows"),
        F.map_from_entries(F.collect_list(F.struct("meter_id", "zone"))).alias("zones"),
    )
    running_count = F.sum("rows").over(Window.partitionBy("itemfqn").orderBy("day"))
    return enrich_with_assets(
        daily_df.withColumn("earlier", running_count - F.col("rows")), assets
    )


def _with_historian_columns(
    readings: DataFrame, load_date: date, quality: str
) -> DataFrame:
    """Add the historian columns to readings with a `zone`, keeping `tag_value` an exact decimal."""
    columns = {
        "business_date": F.col("flow_time"),
        "plant_id": F.col("account_id"),
        "quality": F.lit(quality),
        "short_name": F.col("location_name"),
        "utc_text": to_utc("flow_time").cast("string"),
        "tag_value": F.col("flow"),
        "data_load_date": F.lit(load_date),
        "itemfqn": _tag_name(),
        "current_leak_rate": format_decimal("current_leak_rate"),
    }
    return readings.withColumns(columns)


def _feed_path(feed_dir: str, load_date: date) -> str:
    return f"{feed_dir}/load_date={load_date}"
