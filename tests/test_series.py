"""Test that operators partitioned by day match a sequential pass over each full series."""

import statistics
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR
from meterflow.operators.medians import middle_values
from meterflow.operators.series import add_row_index, merge_spans, runs, with_previous
from tests.support import assert_rows, ts, make_df

POINT_SCHEMA = "series string, time timestamp_ntz, label string, value long"


def generate_random_series() -> dict:
    """Generate series with zero, one or many rows per day and label change rates from 0 to 1."""
    rng, series = Random(1), {}
    for name, change_rate in {
        None: 0.3,
        "steady": 0,
        "calm": 0.05,
        "busy": 0.5,
        "flapping": 1,
    }.items():
        time, label, series[name] = ts("2024-03-08"), "a", []
        for _ in range(300):
            time += timedelta(hours=rng.choice([0.25, 1, 1, 2, 3, 5, 30]))
            if rng.random() < change_rate:
                label = rng.choice(
                    [other for other in ("a", "b", None) if other != label]
                )
            series[name].append((name, time, label, rng.randrange(100)))
    return series | {"single": [("single", ts("2024-01-01"), None, 1)]}


SERIES = generate_random_series()


@pytest.fixture
def points(spark):
    return make_df(
        spark, POINT_SCHEMA, [row for rows in SERIES.values() for row in reversed(rows)]
    )


def test_previous_rows_are_found_across_days(points):
    lagged = with_previous(points, ["series"], "time", ["value"])
    expected = [
        (*row, prev_row[1], prev_row[3])
        for rows in SERIES.values()
        for prev_row, row in zip([(None,) * 4, *rows], rows)
    ]
    assert_rows(lagged.select(*points.columns, "previous.*"), expected)


@pytest.mark.parametrize("max_gap", [None, 3 * HOUR])
def test_runs_are_merged_and_numbered_across_days(points, max_gap):
    expected = []
    for name, rows in SERIES.items():
        groups = []
        for prev_row, row in zip([None, *rows], rows):
            gap_exceeded = (
                prev_row
                and max_gap
                and (row[1] - prev_row[1]).total_seconds() > max_gap
            )
            if not prev_row or gap_exceeded or row[2] != prev_row[2]:
                groups.append([])
            groups[-1].append(row)
        for run_no, (run, next_run) in enumerate(
            zip(groups, [*groups[1:], None]), start=1
        ):
            span = (run[0][1], run[-1][1], next_run[0][1] if next_run else None)
            expected.append(
                (name, run_no, run[0][2], *span, len(run), sum(row[3] for row in run))
            )
    assert_rows(
        runs(points, ["series"], "time", ["label"], {"value": F.sum}, max_gap), expected
    )


def test_rows_are_numbered_across_days(points):
    expected = [
        (i, *row) for rows in SERIES.values() for i, row in enumerate(rows, start=1)
    ]
    assert_rows(add_row_index(points, ["series"], ["time"]), expected)


def test_spans_merge_when_overlapping_or_within_max_gap(spark):
    def make_spans(*specs):
        origin = ts("2024-01-01 23:00")
        return [
            ("m", *(origin + timedelta(minutes=m) for m in bounds), n)
            for *bounds, n in specs
        ]

    schema = "series string, start timestamp_ntz, end timestamp_ntz, reads long"
    rows = make_spans(
        (0, 500, 1), (100, 101, 2), (300, 300, 4), (510, 510, 8), (520.01, 521, 16)
    )
    df = make_df(spark, schema, rows)
    merged = merge_spans(df, ["series"], "start", "end", 600, {"reads": F.sum})
    assert_rows(merged, make_spans((0, 510, 15), (520.01, 521, 16)))


def test_low_and_high_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        None: [rng.gauss(0, 100) for _ in range(1001)],
        "crowded": [5 + rng.random() / 1e6 for _ in range(500)],
        "tied": [0.0] * 70 + [1.0] * 30,
        "split": [-1e12] * 50 + [1e-9] * 50,
        "one": [3.0],
    }
    rows = [(group, value) for group, values in groups.items() for value in values]
    assert_rows(
        middle_values(
            make_df(spark, "kind string, value double", rows), ["kind"], "value"
        ),
        [
            (
                group,
                len(values),
                statistics.median_low(values),
                statistics.median_high(values),
            )
            for group, values in groups.items()
        ],
    )
