"""Boundary tests for the analytics reports, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from meterflow.analytics import consumption, devices, leaks, profiles
from meterflow.audits import coverage
from meterflow.operators.gaps import fill_short_gaps
from meterflow.operators.pull_windows import plan_windows
from meterflow.sources.datasets import load
from meterflow.statements import load_statement
from tests.support import (
    assert_matches_sql,
    assert_rows,
    ts,
    make_df,
    collect_rows,
    stored,
    collect_values,
)

START = ts("2024-01-31 23:00")


def make_readings(flows_by_minute, **overrides):
    return [
        {"flow_time": START + timedelta(minutes=minute), "flow": flow, **overrides}
        for minute, flow in flows_by_minute.items()
    ]


def test_peak_hour_window_crosses_month_boundary_and_is_end_exclusive(spark):
    readings_df = stored(
        spark,
        *make_readings({0: 1, 30: 5, 75: 4, 90: 2}),
        *make_readings({89.99: 1}, location_name="Lab"),
    )
    assert_rows(
        consumption.peak_hour_demand(readings_df),
        [
            ("007", date(2024, 1, 1), ts("2024-01-31 23:30"), 10.0, 3),
            ("007", date(2024, 2, 1), ts("2024-02-01 00:15"), 7.0, 3),
        ],
    )


def test_month_over_month_change_requires_consecutive_months(spark):
    flows_by_day = {"2023-11-30": 1, "2024-01-01": 2, "2024-02-29": 7, "2024-03-31": 3}
    readings_df = stored(
        spark, *({"flow_time": day, "flow": flow} for day, flow in flows_by_day.items())
    )
    totals_df = consumption.monthly_rollup(readings_df).filter("grain = 'all'")
    changes = [
        change for _, change in collect_rows(totals_df, "month_start", "change_gallons")
    ]
    assert changes == [None, None, 5.0, -4.0]


def test_continuous_flow_requires_full_day_without_zero_flow_or_long_gap(spark):
    hourly_flows = dict.fromkeys(range(0, 24 * 60 + 1, 60), 1)
    readings_df = stored(
        spark,
        *make_readings(hourly_flows, meter_id="just long enough"),
        *make_readings(hourly_flows | {610: 0}, meter_id="stops once"),
        *make_readings(
            {minute + (minute > 600): 1 for minute in hourly_flows}, meter_id="pauses"
        ),
        *make_readings(
            {minute or 1: 1 for minute in hourly_flows}, meter_id="a minute short"
        ),
    )
    assert collect_values(
        leaks.find_continuous_flow_episodes(readings_df), "meter_id"
    ) == ["just long enough"]


def test_stopped_meter_requires_prior_flow_and_full_day_of_zeros(spark):
    readings_df = stored(
        spark,
        *make_readings({0: 0, 15: 4, 30: -1, 45: 0, 1485: 0}, meter_id="stopped"),
        *make_readings({30: 1, 45: 0, 1484: 0}, meter_id="a minute short"),
        *make_readings({0: 0, 9000: 0}, meter_id="never ran"),
    )
    stopped_df = devices.stopped_meters(readings_df)
    assert collect_rows(stopped_df, "meter_id", "zero_readings", "missed_gallons") == [
        ("stopped", 2, 2.0)
    ]


def test_spike_must_exceed_median_by_more_than_ten_mads(spark):
    baseline_flows = [0.1, 0.1, 0.2, 0.2, 0.2, 0.3, 0.3]
    readings_df = stored(
        spark,
        *make_readings(dict(enumerate([*baseline_flows, 1.2, 1.200001]))),
        *make_readings(
            dict(enumerate([*baseline_flows[1:], 99])), meter_id="too few readings"
        ),
    )
    assert collect_values(profiles.usage_spikes(readings_df), "flow") == [
        Decimal("1.200001")
    ]


@pytest.mark.parametrize("busy_rows", [1, 250])
def test_spikes_for_skewed_meters_match_reference_sql(spark, awkward_dir, busy_rows):
    spikes_df = profiles.usage_spikes(
        load(spark, str(awkward_dir), "stored_readings"), busy_rows
    )
    assert_matches_sql(spikes_df, awkward_dir, load_statement("usage_spikes"))


def test_interpolates_gaps_of_at_most_eight_readings(spark):
    filled_df = fill_short_gaps(stored(spark, *make_readings({7: 0, 135: 9, 285: 50})))
    assert collect_values(filled_df.filter("estimated"), "flow") == [
        1,
        2,
        3,
        4,
        5,
        6,
        7,
        8,
    ]
    assert collect_values(filled_df.filter("NOT estimated"), "flow") == [0, 9, 50]


def test_leak_clusters_span_antimeridian_and_pole(spark):
    coords_by_meter = {
        "east": ("0", "179.998"),
        "west": ("0", "-179.998"),
        "just too far": ("0.004497", "-179.998"),
        "north 1": ("89.998", "0"),
        "north 2": ("89.998", "180"),
        "nowhere": ("90.001", "0"),
    }
    meters_df = make_df(
        spark,
        "meter_id string, service_point_latitude dec(9,6), service_point_longitude dec(9,6)",
        [
            (meter_id, *map(Decimal, coords))
            for meter_id, coords in coords_by_meter.items()
        ],
    )
    readings_df = stored(
        spark,
        *(
            {"meter_id": meter_id, "current_leak_rate": 1}
            for meter_id in coords_by_meter
        ),
    )
    assert_rows(
        leaks.leak_clusters(readings_df, meters_df).drop("meter_id").distinct(),
        [("east", 2), ("just too far", 1), ("north 1", 2)],
    )


def test_identity_groups_link_only_on_non_blank_serials_of_same_type(spark):
    serial_rows = [
        ("a", "1", " "),
        ("b", "1", "9"),
        ("c", "2", "9"),
        ("d", "9", " "),
        ("e", None, ""),
    ]
    columns = ("meter_id", "meter_sn", "endpoint_sn")
    groups_df = devices.find_identity_groups(
        stored(spark, *(dict(zip(columns, row)) for row in serial_rows))
    )
    assert_rows(
        groups_df,
        [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1), ("e", "e", 1)],
    )


def test_backfill_requests_cover_low_coverage_weeks(spark):
    readings_df = stored(
        spark, {"flow_time": "2024-01-07 23:45"}, {"flow_time": "2024-01-22 00:00"}
    )
    windows_df = plan_windows(coverage.plan_gap_backfills(readings_df))
    assert collect_values(windows_df, "window_start") == [
        date(2024, 1, 8),
        date(2024, 1, 15),
    ]
