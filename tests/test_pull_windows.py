from datetime import date, timedelta
from itertools import product

import pytest
from dateutil.relativedelta import relativedelta
from pyspark.sql import functions as F

from meterflow.operators import pull_windows
from meterflow.operators.pull_windows import DAY, MONTH, period_windows
from tests.support import (
    assert_rows,
    delivered,
    make_df,
    collect_rows,
    stored,
    collect_values,
)

REQUEST_SCHEMA = "account_id string, start_date date, amount int, time_unit string, in_parallel boolean"


def reference_windows(start, amount, unit, in_parallel):
    step = relativedelta(weeks=1) if unit == DAY else relativedelta(months=1)
    end = start + (
        relativedelta(days=amount) if unit == DAY else relativedelta(months=amount)
    )
    while start < end or (in_parallel and start == end):
        yield start, start + step
        start += step


def test_plan_windows_matches_iterative_reference(spark):
    starts = [date(2023, 1, 27) + timedelta(offset) for offset in range(430)]
    modes = [(DAY, False), (MONTH, False), (MONTH, True)]
    month_ends = [start for start in starts if start.day >= 28]
    periods = [
        (s, a, *mode) for s, a, mode in product(month_ends, [-1, 0, 1, 7, 8, 50], modes)
    ]
    requests = make_df(
        spark, REQUEST_SCHEMA, [(str(i), *period) for i, period in enumerate(periods)]
    )
    planned = pull_windows.plan_windows(requests)
    assert_rows(
        planned.select("account_id", "window_no", "window_start", "window_end"),
        [
            (str(i), window_no, *window)
            for i, period in enumerate(periods)
            for window_no, window in enumerate(reference_windows(*period), start=1)
        ],
    )


@pytest.mark.parametrize(
    ("period", "boundaries"),
    [
        ((date(2024, 1, 1), 10, DAY), ["01-01", "01-08", "01-15"]),
        ((date(2024, 1, 31), 3, MONTH), ["01-31", "02-29", "03-29", "04-29", "05-29"]),
        ((date(2024, 5, 1), 1, MONTH, True), ["05-01", "06-01", "07-01"]),
        ((date(2024, 5, 1), 0, MONTH, True), ["05-01", "06-01"]),
        ((date(2024, 5, 1), 0, MONTH), []),
    ],
)
def test_period_windows_returns_expected_boundaries(spark, period, boundaries):
    days = [date.fromisoformat(f"2024-{day}") for day in boundaries]
    assert period_windows(spark, *period) == list(zip(days, days[1:]))


@pytest.mark.parametrize(
    ("unit", "in_parallel"), [("WEEK", False), ("month", False), (DAY, True)]
)
def test_period_windows_rejects_unsupported_periods(spark, unit, in_parallel):
    with pytest.raises(ValueError, match="unit|parallel"):
        period_windows(spark, date(2024, 1, 1), 1, unit, in_parallel)


def test_range_windows_splits_into_weeks_clamped_to_end_date():
    first = date(2024, 1, 1)
    second = date(2024, 1, 8)
    end = date(2024, 1, 10)
    assert pull_windows.range_windows(first, end) == [(first, second), (second, end)]
    assert pull_windows.range_windows(end, end) == []


def test_rows_are_assigned_to_windows_by_flow_time(spark):
    times = ["2024-01-07 23:59", "2024-01-08T00:00", "2024-01-15 00:00", "soon"]
    report = delivered(spark, *({"flow_time": time} for time in times))
    assigned = pull_windows.assign_windows(
        report, period_windows(spark, date(2024, 1, 1), 10, DAY)
    )
    assert collect_rows(assigned, "window_start", "flow_time") == [
        (date(2024, 1, 1), times[0]),
        (date(2024, 1, 8), times[1]),
    ]
    assert pull_windows.assign_windows(report, []).isEmpty()


@pytest.mark.parametrize("unit", [DAY, MONTH])
def test_date_overflow_is_reported_without_affecting_valid_requests(spark, unit):
    start = date(2024, 1, 8)
    requests = make_df(
        spark, REQUEST_SCHEMA, [("007", start, n, unit, False) for n in (2**31 - 1, 1)]
    )
    rejected = pull_windows.invalid_requests(requests)
    assert collect_rows(rejected, "amount", "reason") == [
        (2**31 - 1, "past_the_calendar")
    ]
    assert collect_values(pull_windows.plan_windows(requests), "window_start") == [
        start
    ]
    readings = stored(spark, {"flow": 1}, {"flow": 2, "flow_time": "2030-01-01"})
    assert collect_values(
        pull_windows.filter_requested(readings, requests), "flow"
    ) == [1]
    with pytest.raises(ValueError, match="calendar"):
        period_windows(spark, start, 2**31 - 1, unit)


def test_long_request_planning_is_distributed_across_tasks(spark):
    requests = make_df(
        spark, REQUEST_SCHEMA, [("007", date(2024, 1, 1), 2_800_000, DAY, False)]
    )
    partition_counts = (
        pull_windows.plan_windows(requests).groupBy(F.spark_partition_id()).count()
    )
    sizes = collect_values(partition_counts, "count")
    assert sum(sizes) == 400_000
    assert max(sizes) < 400_000 / 4


def test_overlapping_requests_select_each_reading_once(spark):
    periods = [
        (date(2023, 12, 31), 2, MONTH, False),
        (date(2024, 2, 25), 8, DAY, False),
    ] * 2
    periods.append((date(2024, 3, 24), 1, DAY, False))
    early_start = date(2023, 1, 1)
    ignored = [
        ("007", early_start, 99, "WEEK", False),
        (None, early_start, 99, MONTH, True),
    ]
    requests = make_df(
        spark, REQUEST_SCHEMA, [*(("007", *period) for period in periods), *ignored]
    )
    days = [date(2023, 12, 20) + timedelta(offset) for offset in range(120)]
    readings = stored(
        spark,
        *(
            {"account_id": a, "flow_time": f"{day} 23:45"}
            for a in ("007", None)
            for day in days
        ),
    )
    windows = [window for period in periods for window in reference_windows(*period)]
    selected_times = collect_values(
        pull_windows.filter_requested(readings, requests), "flow_time"
    )
    assert [time.date() for time in selected_times] == [
        day for day in days if any(start <= day < end for start, end in windows)
    ]
