from decimal import Decimal

import pytest

from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.dedup import dedup_readings, latest_readings
from meterflow.operators.merge import (
    merge_insert_unmatched,
    merge_update_matched,
    merge_upsert,
)
from meterflow.operators.skew import HOT_KEY_ROWS
from meterflow.plans.ingest import ingest_report
from tests.support import (
    assert_rows,
    ts,
    delivered,
    make_df,
    collect_rows,
    stored,
    collect_values,
)

TARGET = [
    ("kept", 1),
    *[("repeated", i) for i in range(5)],
    *[(None, 7)] * 5,
    ("nulled", 3),
]
SOURCE = [("repeated", 9), ("nulled", None), ("new", 4), (None, 8)]


def pairs(spark, rows):
    return make_df(spark, "id string, value int", rows)


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 3, 1])
def test_upsert_is_independent_of_hot_key_threshold(spark, hot_rows):
    merged = merge_upsert(
        pairs(spark, TARGET), pairs(spark, SOURCE), ["id"], hot_rows=hot_rows
    )
    unchanged = [("kept", 1), *[(None, 7)] * 5]
    updated = [*[("repeated", 9)] * 5, ("nulled", None)]
    assert_rows(merged, [*unchanged, *updated, ("new", 4), (None, 8)])


@pytest.mark.parametrize("hot_rows", [HOT_KEY_ROWS, 3])
def test_merge_updates_matched_and_inserts_unmatched_rows(spark, hot_rows):
    target = pairs(spark, TARGET)
    source = pairs(spark, SOURCE)
    updated = merge_update_matched(target, source, ["id"], hot_rows)
    assert_rows(updated, [*[("repeated", 9)] * 5, ("nulled", None)])
    assert_rows(merge_insert_unmatched(target, source, ["id"]), [("new", 4), (None, 8)])


def test_versioned_upsert_ignores_older_versions(spark):
    schema = "id string, value int, version int"
    target = make_df(
        spark, schema, [("a", 1, 5), ("b", 1, 5), ("c", 9, None), ("d", 1, 5)]
    )
    source = make_df(
        spark, schema, [("a", 2, 4), ("b", 0, 6), ("c", 2, 1), ("d", 2, 5)]
    )
    merged = merge_upsert(target, source, ["id"], version="version")
    assert_rows(merged, [("a", 1, 5), ("b", 0, 6), ("c", 2, 1), ("d", 2, 5)])


def test_dedup_key_ignores_register_number_and_timestamp_format(spark):
    report = delivered(
        spark,
        {"register_number": "1", "flow": "9"},
        {"register_number": "2", "flow": "1", "flow_time": "2024-01-10T08:00:00"},
        {"register_number": "", "flow": "99"},
    )
    deduplicated = dedup_readings(parse_valid_readings(report), count_as="copies")
    assert collect_rows(deduplicated, "register_number", "flow", "copies") == [
        ("2", Decimal(1), 3)
    ]


def test_latest_readings_prefers_latest_delivery_then_highest_numeric_flow(spark):
    later = ts("2024-02-02 06:00")
    report = delivered(
        spark,
        {"flow": "50"},
        {"flow": "9", "delivered_at": later},
        {"flow": "10", "delivered_at": later},
    )
    assert collect_values(latest_readings(parse_valid_readings(report)), "flow") == [
        Decimal(10)
    ]


def test_ingest_report_is_idempotent(spark):
    report = delivered(spark, {"flow": "2"}, {"location_name": "Hall "}, {"flow": ""})
    target = stored(
        spark, {"current_leak_start_date": "2024-01-01 00:00"}, {"account_id": None}
    )
    first_load = ingest_report(report, target)
    assert collect_rows(
        first_load, "account_id", "location_name", "flow", "current_leak_start_date"
    ) == [
        (None, "Hall", Decimal("1.5"), None),
        ("007", "Hall", Decimal(2), None),
        ("007", "Hall ", Decimal("1.5"), None),
    ]
    assert collect_rows(ingest_report(report, first_load)) == collect_rows(first_load)
