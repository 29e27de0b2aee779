from datetime import date

import pytest

from meterflow.historian import feed, layouts
from meterflow.operators.cleaning import parse_valid_readings
from meterflow.sources.datasets import load
from tests.support import (
    ts,
    delivered,
    make_df,
    collect_rows,
    settings,
    stored,
    collect_values,
)

LOAD_DATE = date(2024, 3, 28)
LAYOUTS = {
    17: layouts.HISTORIAN,
    18: layouts.INDEXED_HISTORIAN,
    45: layouts.ENRICHED,
    46: layouts.INDEXED_ENRICHED,
}


@pytest.fixture
def meters(spark):
    timezones = [("m1", "America/Chicago"), ("m2", "Nowhere/Land")]
    return make_df(spark, "meter_id string, service_point_timezone string", timezones)


@pytest.mark.parametrize("width", LAYOUTS)
def test_conform_to_layout_accepts_declared_or_internal_column_names(spark, width):
    extract_df = make_df(
        spark,
        "junk int, VALUE string, BUSINESS_DATE string, itemfqn string, Property_ID string",
        [(1, "1.2E1", "01/5/2024 13:45", "t", "x")],
    )
    conformed_df = layouts.conform_to_layout(extract_df, LAYOUTS[width])
    assert (
        len(layouts.with_declared_names(conformed_df, LAYOUTS[width]).columns) == width
    )
    assert collect_rows(
        conformed_df, "tag_value", "business_date", "itemfqn", "plant_id"
    ) == [(12.0, ts("2024-01-05 00:13:45"), "t", None)]
    with pytest.raises(layouts.LayoutError, match="plant_id"):
        layouts.with_declared_names(conformed_df.drop("plant_id"), LAYOUTS[width])


def test_dst_gaps_and_overlaps_use_pre_transition_offset(spark, meters):
    readings_df = stored(
        spark,
        {"flow_time": "2023-11-05 01:30"},
        {"flow_time": "2024-03-10 02:30"},
        {"flow_time": "2024-03-11 00:00", "meter_id": "m2"},
    )
    historian_df = feed.to_historian(
        readings_df, meters, LOAD_DATE, default_zone="Europe/Oslo"
    )
    expected = ["2023-11-05 06:30:00", "2024-03-10 08:30:00", "2024-03-10 23:00:00"]
    assert collect_values(historian_df, "utc_text") == expected
    with pytest.raises(ValueError, match="time zone"):
        feed.to_historian(readings_df, meters, LOAD_DATE, default_zone="Nowhere/Land")


@pytest.mark.parametrize(("agg", "low"), [("sum", 5.0), ("min", 2.0), ("max", 3.0)])
def test_low_and_high_aggregations_preserve_schema(spark, meters, agg, low):
    flows = {None: 2, "1": 3, "2": 7}
    registers = [
        {"register_number": number, "flow": flow} for number, flow in flows.items()
    ]
    historian_df = feed.to_historian(stored(spark, *registers), meters, LOAD_DATE)
    branches = [
        feed.aggregate_low(historian_df, agg=agg),
        feed.aggregate_high(historian_df, agg=agg),
    ]
    assert [branch_df.dtypes for branch_df in branches] == [historian_df.dtypes] * 2
    assert collect_values(feed.union_branches(*branches), "tag_value") == [low, 7.0]


def test_write_feed_uses_declared_names_and_overwrites_only_load_date_partition(
    spark, meters, awkward_dir, tmp_path
):
    assets_df = load(spark, str(awkward_dir), "assets")
    output_path = str(tmp_path)
    next_day = date(2024, 3, 29)
    for load_date, flow in [(LOAD_DATE, "1"), (next_day, "2"), (LOAD_DATE, "3")]:
        readings_df = parse_valid_readings(delivered(spark, {"flow": flow}))
        feed.write_feed(
            readings_df, meters, assets_df, output_path, load_date, quality="Fair"
        )
    output_df = spark.read.parquet(output_path)
    assert output_df.columns[:3] == ["index", "BUSINESS_DATE", "PLANT_ID"]
    assert collect_rows(output_df, "DATA_LOAD_DATE", "VALUE", "QUALITY") == [
        (LOAD_DATE, 3.0, "Fair"),
        (next_day, 2.0, "Fair"),
    ]


def test_write_feed_joins_assets_with_auto_broadcast_disabled(spark, meters, tmp_path):
    columns_ddl = ", ".join(
        f"{name} string" for name in ("itemfqn", *layouts.ASSET_COLUMNS)
    )
    asset = {"asset_row": 1, "itemfqn": "007.m1", "notes": "roof"}
    assets_df = make_df(spark, f"asset_row long, {columns_ddl}", [asset])
    readings_df = parse_valid_readings(
        delivered(spark, {}, {"register_number": "2"}, {"meter_id": "m2"})
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        feed.write_feed(readings_df, meters, assets_df, str(tmp_path), LOAD_DATE)
    output_df = feed.read_feed(spark, str(tmp_path), LOAD_DATE)
    assert collect_rows(output_df, "itemfqn", "row_index", "utc_text", "notes") == [
        ("007.m1", 1, "2024-01-10 14:00:00", "roof"),
        ("007.m1", 2, "2024-01-10 14:00:00", "roof"),
        ("007.m2", 1, "2024-01-10 13:00:00", None),
    ]
