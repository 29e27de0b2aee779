"""Query tests with hand-computed results, covering ties, nulls, duplicates and boundary values."""

from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterflow.catalog import all_queries
from meterflow.sources.folders import ScratchFolder
from tests.awkward_data import TABLES
from tests.support import RAW_READING, assert_rows, ts, collect_rows, collect_values

QUERIES = all_queries()
DAY = date(2024, 1, 10)
EARLY = "2024-02-01 06:00"
LATE = "2024-02-02 06:00"
DONE_RESPONSE = '{"state": "done", "reportUrl": "/r"}'
ROW_DEFAULTS = {
    "report_rows": {"report_id": 1, "delivered_at": EARLY, **RAW_READING},
    "stored_readings": RAW_READING,
    "endpoint_reads": {
        "meter_id": "m1",
        "flow": 1,
        "flow_unit": "Gallons",
        "received_at": EARLY,
    },
    "historian_rows": {
        "itemfqn": "t",
        "business_date": "01/10/2024 08:00",
        "tag_value": "1",
    },
    "assets": {"itemfqn": "t", "utility_type": "Water"},
    "meters": {"meter_id": "m1", "account_id": "007", "location_name": "Hall"},
    "export_requests": {
        "requested_at": EARLY,
        "http_status": 202,
        "reply": '{"statusUrl": "/s"}',
    },
    "export_polls": {
        "poll_no": 1,
        "polled_at": EARLY,
        "http_status": 200,
        "reply": DONE_RESPONSE,
    },
}


def t(time_of_day: str, day: int = 10):
    """Return a timestamp for the given time and day in January 2024."""
    return ts(f"2024-01-{day:02} {time_of_day}")


def rows(columns: str, *values) -> list[dict]:
    """Build row dicts that override the table defaults for the space-separated columns."""
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def coerce_value(value, data_type: pa.DataType):
    if value is not None and pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if value is not None and pa.types.is_string(data_type):
        return str(value)
    return (
        ts(value)
        if isinstance(value, str) and pa.types.is_timestamp(data_type)
        else value
    )


@pytest.fixture
def run(spark, data_root, tmp_path):
    """Return a function that runs a query on the given rows, with all other tables empty."""

    def run_query(name: str, **tables: list[dict]):
        for table in TABLES:
            schema = pq.read_schema(data_root / "sf0.001" / f"{table}.parquet")
            full_rows = (
                {**ROW_DEFAULTS.get(table, {}), **row} for row in tables.get(table, [])
            )
            records = [
                {f.name: coerce_value(row.get(f.name), f.type) for f in schema}
                for row in full_rows
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema), tmp_path / f"{table}.parquet"
            )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def get_latest_checkpoint_output(spark, pattern: str) -> Path:
    """Return the path of the latest matching side output in the checkpoint directory."""
    root = Path(urlsplit(ScratchFolder(spark, "probe").path).path).parent
    return max(root.glob(pattern), key=lambda path: path.stat().st_mtime)


def test_resample_quarter_hour(run):
    reads = rows(
        "read_id read_time flow flow_unit endpoint_status",
        *[(1, t("08:00"), 1, "Gallons", "A")] * 2,
        (2, t("08:14:59"), 2, "Gallons", "B"),
        (3, t("08:14:59"), None, "Gallons", None),
        (4, t("08:15"), None, "Gallons", "C"),
        (5, t("08:01"), 7, None, "D"),
        (6, None, 9, "Gallons", "E"),
    )
    assert_rows(
        run("resample_quarter_hour", endpoint_reads=reads),
        [
            ("m1", None, "Gallons", t("08:00"), 3, 3, None, None, None),
            ("m1", None, "Gallons", t("08:15"), 1, None, "C", None, None),
            ("m1", None, None, t("08:00"), 1, 7, "D", None, None),
        ],
    )


def test_convert_to_gallons(spark, run):
    valid_reads = [
        (1, 10, "Liters"),
        (1, 10, "Liters"),
        (2, -2, "Cubic_Feet"),
        (3, None, "Gallons"),
    ]
    reads = rows(
        "read_id flow flow_unit", *valid_reads, (4, 1, "gallons"), (5, 1, None)
    )
    converted_df = run("convert_to_gallons", endpoint_reads=reads).select(
        "read_id", "gallons"
    )
    assert_rows(converted_df, [(1, 2.64172), (2, -14.961038), (3, None)])
    quarantine_df = spark.read.parquet(
        str(get_latest_checkpoint_output(spark, "quarantine-*/reads"))
    )
    assert collect_values(quarantine_df, "read_id") == [4, 5]


def test_raw_reads_to_report(spark, run):
    reads = rows(
        "read_id meter_id read_time flow_unit",
        *[(1, "m1", t("08:00"), "Gallons")] * 2,
        (2, "m2", t("08:14"), "Liters"),
        (3, "m1", t("08:01"), "Pints"),
        (4, "unnamed", t("08:01"), "Gallons"),
        (5, "unlisted", t("08:01"), "Gallons"),
    )
    meters = rows(
        "meter_id location_name", ("m1", "Hall"), ("m2", "Hall"), ("unnamed", " ")
    )
    report_df = run("raw_reads_to_report", endpoint_reads=reads, meters=meters)
    assert_rows(report_df, [("007", "Hall", t("08:00"), 1.264172, 2, 2)])
    content = get_latest_checkpoint_output(
        spark, "reports-*/report.csv/part-*"
    ).read_text()
    assert content.startswith(
        "account_id,location_name,flow_time,gallons,read_count,meter_count\n"
    )


def test_report_quality_summary(run):
    report_rows = [{}, {"flow_time": "2024-01-10T08:00:00", "current_leak_rate": " "}]
    report_rows += [
        {"flow_time": "2024-01-10 09:00"},
        {"flow": "x"},
        {"flow": "x", "meter_sn": ""},
    ]
    assert_rows(
        run(
            "report_quality_summary",
            report_rows=[*report_rows, {"report_id": 2, "flow": None}],
        ),
        [
            (1, 5, 1, 1, 1, 2, 1, t("08:00"), t("09:00")),
            (2, 1, 1, 0, 0, 0, 0, None, None),
        ],
    )


def test_merge_change_feed(run):
    report_rows = rows("location_name", ["new"], ["same"], ["other"])
    readings = rows(
        "location_name flow meter_sn",
        *[("same", 1.5, "s1")] * 2,
        ("other", 4, "s1"),
        ("other", 1.5, None),
    )
    changes_df = run(
        "merge_change_feed", report_rows=report_rows, stored_readings=readings
    )
    assert_rows(
        changes_df.drop("account_id", "flow_time"),
        [
            ("new", "insert", 0, None, None, 1.5),
            ("other", "update", 2, "flow,meter_sn", 4, 1.5),
            ("same", "unchanged", 2, None, 1.5, 1.5),
        ],
    )


def test_key_collision_audit(run):
    sources = [
        ("2", 9, EARLY),
        ("2", 1, LATE),
        ("1", 4, EARLY),
        ("1", 4, EARLY),
        ("", 8, EARLY),
    ]
    report_rows = [
        *rows("register_number flow delivered_at", *sources),
        {"location_name": "Lab"},
    ]
    audit_df = run("key_collision_audit", report_rows=report_rows)
    assert_rows(audit_df, [("007", "Hall", 1, 2, 1.0, 12.0)])


REVISIONS = rows(
    "delivered_at flow",
    (t("00:00", 11), "1"),
    (t("00:00", 12), "1.0"),
    (t("23:59", 16), "0"),
    (t("23:59", 16), "2"),
    (t("00:00", 17), "1"),
)


def test_reading_revision_history(run):
    history_df = run("reading_revision_history", report_rows=REVISIONS)
    assert_rows(
        history_df.select("version_no", "flow", "valid_from", "valid_to"),
        [
            (1, 1, t("00:00", 11), t("23:59", 16)),
            (2, 2, t("23:59", 16), t("00:00", 17)),
            (3, 1, t("00:00", 17), None),
        ],
    )


def test_delivery_lag(run):
    assert_rows(run("delivery_lag", report_rows=REVISIONS), [(0, 1, 1), (1, 0, 1)])


def test_reconcile_reports_with_table(run):
    report_rows = rows("location_name flow", ("a", 1), ("b", 2), ("c", 3))
    flows = [("a", None), ("b", 2), ("b", 1), ("c", 4), ("d", 5), (None, 6)]
    readings = rows("location_name flow", *flows)
    diff_df = run(
        "reconcile_reports_with_table",
        report_rows=report_rows,
        stored_readings=readings,
    )
    assert_rows(diff_df, [("007", DAY, 1, 1, 1, 1, 6.0, 11.0)])


def test_repeated_hour_losses(run):
    flows = [
        (f"2023-11-05 {time}", flow)
        for time in ("01:45", "02:00")
        for flow in (2, 5, 5)
    ]
    losses_df = run("repeated_hour_losses", report_rows=rows("flow_time flow", *flows))
    assert_rows(losses_df, [("007", "Hall", date(2023, 11, 5), 1, 2.0)])


def test_reading_gaps(run):
    flows = [
        (t("23:00"), 1),
        (t("23:29"), 1),
        (t("23:45"), None),
        *[(t("00:15", 11), 1)] * 2,
    ]
    gaps_df = run("reading_gaps", stored_readings=rows("flow_time flow", *flows))
    assert_rows(gaps_df, [("m1", t("23:30"), t("00:15", 11), 3)])


def test_read_success_rate(run):
    readings = rows("flow_time", [t("23:30", 7)], [t("23:31", 7)], [t("00:00", 15)])
    assert_rows(
        run("read_success_rate", stored_readings=readings),
        [
            ("007", date(2024, 1, 1), 2, 1, 0.5),
            ("007", date(2024, 1, 8), 672, 0, 0.0),
            ("007", date(2024, 1, 15), 1, 1, 1.0),
        ],
    )


def test_pull_coverage_gaps(run):
    days = [date(2024, 1, day) for day in (1, 5, 9)]
    ranges = [
        (1, "a", *days[:2]),
        (2, "a", *days[1:]),
        (3, "a", None, None),
        (4, None, None, None),
    ]
    gaps_df = run(
        "pull_coverage_gaps",
        export_requests=rows("export_id account_id start_date end_date", *ranges),
        export_polls=rows(
            "export_id reply",
            (1, DONE_RESPONSE),
            (2, DONE_RESPONSE),
            (3, DONE_RESPONSE + ',{"x":1}'),
        ),
    )
    start, end = date(2023, 12, 14), date(2024, 2, 1)
    assert_rows(gaps_df, [("a", start, days[0], 18), ("a", days[2], end, 23)])


def test_assign_pull_windows(run):
    jan_3, jan_10, jan_17 = (date(2024, 1, day) for day in (3, 10, 17))
    requests = rows(
        "request_id account_id start_date amount time_unit",
        (1, "007", jan_3, 8, "DAY"),
        (2, None, jan_3, 1, "DAY"),
        (3, "007", jan_3, 2**31 - 1, "MONTH"),
    )
    readings = rows(
        "flow_time flow", (t("00:00"), 2), (t("00:00"), 1), (t("00:00", 17), 9)
    )
    assert_rows(
        run(
            "assign_pull_windows", backfill_requests=requests, stored_readings=readings
        ),
        [
            (1, jan_3, jan_10, 0, 0, 0.0),
            (1, jan_10, jan_17, 1, 1, 2.0),
            (2, jan_3, jan_10, 0, 0, 0.0),
        ],
    )


def test_collect_low_high(run):
    historian_rows = rows(
        "business_date register_number tag_value",
        ("01/10/2024 08:00", None, "1"),
        ("01/10/2024 08:00", " ", "2"),
        ("01/10/2024 08:59", "02", "0.5"),
        ("01/10/2024 08:15", "2", "7"),
        ("01/9/2024 23:00", "2", "3"),
        ("01/10/2024 09:00", "1", "many"),
    )
    result_df = run("collect_low_high", historian_rows=historian_rows)
    assert_rows(
        result_df.select("row_index", "business_date", "register_number", "tag_value"),
        [
            (1, t("23:00", 9), "2", 3.0),
            (2, t("08:00"), "02", 2.5),
            (3, t("08:00"), "2", 7.0),
        ],
    )


def test_enrich_with_assets(run):
    historian_rows = rows(
        "itemfqn tag_value", ("t", "1e-20"), ("t", "1e-20"), ("T", "x"), (None, "2")
    )
    asset_data = [
        (1, "t", "old", "kept"),
        (2, "t", "new", None),
        (3, None, "none", "none"),
    ]
    assets = rows("asset_row itemfqn vendor notes", *asset_data)
    enriched_df = run(
        "enrich_with_assets", historian_rows=historian_rows, assets=assets
    )
    assert len(enriched_df.columns) == 45
    assert collect_rows(enriched_df, "itemfqn", "tag_value", "vendor", "notes") == [
        (None, 2.0, None, None),
        ("T", None, None, None),
        *[("t", 1e-20, "new", None)] * 2,
    ]


def test_layout_length_audit(run):
    historian_rows = rows(
        "register_number", ["🚰🚰"], ["123"], ["123"], ["    "], [None]
    )
    audit_df = run("layout_length_audit", historian_rows=historian_rows)
    assert_rows(
        audit_df.filter("column_name IN ('register_number', 'meter_sn')"),
        [("meter_sn", 11, None, 0, 0, 5), ("register_number", 2, 4, 3, 2, 2)],
    )


def test_asset_coverage_audit(run):
    historian_rows = [
        {},
        {},
        *rows("itemfqn business_date", ("u", "soon"), ("v", None), (" ", None)),
    ]
    asset_data = [
        ("t", "Gas"),
        ("v", "Water"),
        ("v", "Gas"),
        ("w", "Water"),
        ("x", "water"),
    ]
    assets = rows("itemfqn utility_type", *asset_data)
    assert_rows(
        run("asset_coverage_audit", historian_rows=historian_rows, assets=assets),
        [
            ("t", 2, 1, t("08:00"), "ok"),
            ("u", 1, 0, None, "no_asset"),
            ("v", 1, 2, None, "several_assets"),
            ("w", 0, 1, None, "no_data"),
        ],
    )


def test_daily_low_high_limits(run):
    historian_rows = rows(
        "register_number tag_value", ("1", "1e-20"), ("1", "-5"), ("2", "0")
    )
    assets = rows("asset_row min_value max_value", (1, "0", "9"), (2, "none", "0"))
    limits_df = run(
        "daily_low_high_limits", historian_rows=historian_rows, assets=assets
    )
    assert [tuple(row) for row in limits_df.collect()] == [
        ("t", DAY, 2, 0.0, 1e-20, None, 1)
    ]


def test_water_balance(run):
    historian_rows = rows(
        "itemfqn tag_value", ("a", 10), ("a", 8), ("b", 7.5), ("c", 3), ("d", 1)
    )
    asset_data = [
        (1, "a", 1, "IN"),
        (2, "b", 1, "out "),
        (3, "c", 2, "Out"),
        (4, "d", None, "In"),
    ]
    assets = rows("asset_row itemfqn property_id balance_in_out", *asset_data)
    assert_rows(
        run("water_balance", historian_rows=historian_rows, assets=assets),
        [(1, None, DAY, 10.0, 7.5, 2.5, 0.25), (2, None, DAY, 0.0, 3.0, None, None)],
    )


def test_lineage_rollup(run):
    historian_rows = rows(
        "itemfqn tag_value", ("a", "1"), ("b", "2"), ("c", "4"), ("unlisted", "8")
    )
    assets = rows(
        "asset_row itemfqn lineage", (1, "a", "X// Y /"), (2, "b", "X"), (3, "c", " / ")
    )
    assert_rows(
        run("lineage_rollup", historian_rows=historian_rows, assets=assets),
        [
            ("", None, 0, 2, 2, 12.0),
            ("X", None, 1, 2, 2, 3.0),
            ("X/Y", None, 2, 1, 1, 1.0),
        ],
    )


def test_daily_consumption(run):
    flows = [
        (t("08:00", 3), 100),
        (t("08:00", 4), 10),
        (t("09:00"), 2),
        (t("08:00"), 2),
    ]
    flows += [(t("08:00"), 1), (t("10:00"), -3), (t("11:00"), None)]
    daily_df = run("daily_consumption", stored_readings=rows("flow_time flow", *flows))
    expected = [("007", "Hall", DAY, 3, 1.0, 2, t("08:00"), 11.0)]
    assert_rows(daily_df.filter(daily_df.flow_date == DAY), expected)


def test_top_consumers(run):
    readings = rows(
        "meter_id flow", *((str(n), 1) for n in range(5, 11)), ("5", 3), ("back", -1)
    )
    meters = rows("meter_id location_district", ("back", "North"))
    ranked_df = run("top_consumers", stored_readings=readings, meters=meters).drop(
        "month_start"
    )
    tied = [
        (None, rank, meter, 1.0, 0.125)
        for rank, meter in enumerate(["10", *"678"], start=2)
    ]
    assert_rows(
        ranked_df, [(None, 1, "5", 3.0, 0.375), *tied, ("North", 1, "back", -1.0, None)]
    )


def test_hourly_load_profile(run):
    readings = rows(
        "meter_id flow_time flow",
        ("a", t("08:00"), 0),
        ("a", t("08:00"), -9),
        ("a", t("08:59"), -1),
        ("b", t("08:00"), 3),
        ("b", t("08:00", 12), 10),
        ("b", t("08:00", 13), 5),
    )
    assert_rows(
        run("hourly_load_profile", stored_readings=readings),
        [(None, False, 8, 4, 2, 3.0, 1.5, 0.25), (None, True, 8, 1, 1, 5.0, 5.0, 0.0)],
    )


def test_peer_usage_comparison(run):
    readings = [
        {"meter_id": meter, "flow_time": t("00:00") + timedelta(minutes=n), "flow": 1}
        for meter, reading_count in {"a": 96, "b": 96, "few": 95, "vacant": 96}.items()
        for n in range(reading_count)
    ]
    homes = [
        (meter, "Home", n)
        for meter, n in {"a": 1, "b": 3, "few": 1, "vacant": 0}.items()
    ]
    meters = rows("meter_id location_building_type location_population", *homes)
    assert_rows(
        run("peer_usage_comparison", stored_readings=readings, meters=meters),
        [("a", "Home", 96.0, 2, 64.0, 1.5), ("b", "Home", 32.0, 2, 64.0, 0.5)],
    )


def test_reported_leak_episodes(run):
    readings = rows(
        "flow_time current_leak_start_date current_leak_rate",
        (t("08:00"), "2024-01-09 00:00", 4),
        (t("08:00"), "2024-01-09T00:00:00", 2),
        (t("12:00"), "2024-01-09 00:00", 6),
        (t("13:00"), "2024-01-09 00:00", 0),
        (t("13:00"), "2024-01-10 00:00", 1),
    )
    assert_rows(
        run("reported_leak_episodes", stored_readings=readings),
        [
            ("m1", t("00:00", 9), t("08:00"), t("12:00"), 2, 6, 2.5, False),
            ("m1", t("00:00"), t("13:00"), t("13:00"), 1, 1, 0.25, True),
        ],
    )


def test_minimum_night_flow(run):
    flows = [(t("02:00", 2), 5), (t("02:00", 3), -1), (t("03:59"), 2), (t("04:00"), 0)]
    assert_rows(
        run(
            "minimum_night_flow",
            stored_readings=rows("flow_time flow", *flows, (t("01:59"), 0)),
        ),
        [
            ("m1", date(2024, 1, 2), 1, 20.0, None, False),
            ("m1", date(2024, 1, 3), 1, 0.0, 20.0, False),
            ("m1", DAY, 1, 8.0, 0.0, True),
        ],
    )


def test_backflow_30_days(run):
    flows = [(t("08:00", 1), -2), (t("08:00", 1), -7), (t("09:00", 1), 5)]
    readings = rows("flow_time flow", *flows, (t("08:00", 30), 1), (t("08:00", 31), 1))
    assert_rows(
        run("backflow_30_days", stored_readings=readings),
        [("m1", date(2024, 1, 1), 2.0, 2.0, 1), ("m1", date(2024, 1, 30), 0.0, 2.0, 1)],
    )


def test_encoder_flow_reconciliation(run):
    readings = rows(
        "meter_id flow_time encoder_read register_resolution flow",
        ("m1", t("08:00"), "998", "0.1", 0),
        ("m1", t("08:15"), "003", "0.1", 0.4),
        ("m1", t("08:30"), "008", "0.1", 0.399999),
        ("m1", t("09:00"), "100", "0.1", 0),
        ("fine", t("08:00"), "0", "0.0000004", 0),
        ("fine", t("08:15"), "10000001", "0.0000004", 4),
        ("nines", t("08:00"), "0", "0.9999996", 0),
        ("nines", t("08:15"), "10000000", "0.9999996", 10_000_000),
    )
    assert_rows(
        run(
            "encoder_flow_reconciliation",
            stored_readings=readings,
            meters=[{"dials": 3}],
        ),
        [
            ("fine", DAY, 1, 4.0000004, 4.0, 0),
            ("m1", DAY, 2, 1.0, 0.799999, 1),
            ("nines", DAY, 1, 9_999_996.0, 10_000_000.0, 1),
        ],
    )


def test_device_change_history(run):
    serials = [
        (t("08:00", 1), "a"),
        (t("08:00", 5), "a"),
        (t("08:00"), "a"),
        (t("08:00"), "b"),
    ]
    readings = rows(
        "flow_time meter_sn", *serials, (t("09:00"), None), (t("10:00"), "a")
    )
    assert_rows(
        run("device_change_history", stored_readings=readings),
        [
            ("m1", 1, "a", "e1", t("08:00", 1), t("08:00"), 2),
            ("m1", 2, "b", "e1", t("08:00"), t("10:00"), 1),
            ("m1", 3, "a", "e1", t("10:00"), None, 1),
        ],
    )


def test_endpoint_health_snapshot(run):
    readings = rows(
        "flow_time endpoint_status battery_level signal_strength",
        (t("08:00"), " ACTIVE", "Low", "Poor"),
        *[(t("09:00"), "Tamper", "Good", "poor ")] * 2,
        (t("10:00"), "Active", "LOW", "Good"),
        (t("11:00"), None, None, "Good"),
    )
    snapshot_df = run("endpoint_health_snapshot", stored_readings=readings)
    assert_rows(
        snapshot_df,
        [("e1", t("11:00"), "m1", None, None, "good", 0.25, 0.5, t("10:00"))],
    )
