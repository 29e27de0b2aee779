"""Tests for the live export source using stubbed responses. URLs and credentials are fake."""

import io
import json
from datetime import date, datetime
from urllib.parse import parse_qs

import pytest

from meterflow.operators.pull_windows import PullWindow
from meterflow.plans.pull import pull_reports
from meterflow.sources.inbox import read_deliveries
from meterflow.sources.readings_table import read_table
from meterflow.sources.staging import read_staged_positional
from tests.support import RAW_READING, list_data_files, collect_rows

URL = "https://exports.invalid/range"
ACCEPTED_RESPONSE = (202, '{"statusUrl": "/status"}')
RUNNING_RESPONSE = (200, '{"state": "running"}')
DONE_RESPONSE = (200, '{"state": "done", "reportUrl": "/report"}')
WINDOWS = [
    PullWindow(date(2024, 1, day), date(2024, 1, day + 1)) for day in range(1, 8)
]


def make_fake_transport(rate_limited_start=None):
    """Build a transport usable on executors that returns one reading at each window's start."""
    reading = dict(RAW_READING)

    def transport(request):
        if request.data:
            start = parse_qs(request.data.decode())["Start_Date"][0]
            body = json.dumps({"statusUrl": f"/status/{start}"})
            return 429 if start == rate_limited_start else 200, io.BytesIO(
                body.encode()
            )
        route, start = request.full_url.split("/")[-2:]
        row = {**reading, "flow_time": f"{start} 00:00"}
        report_csv = (
            ",".join(row) + "\n" + ",".join(value or "" for value in row.values())
        )
        status_json = json.dumps({"state": "done", "reportUrl": f"/report/{start}"})
        return 200, io.BytesIO(
            (status_json if route == "status" else report_csv).encode()
        )

    return transport


def test_pull_delivers_all_windows_or_none(spark, tmp_path):
    inbox_path = str(tmp_path)
    now = datetime(2024, 3, 10, 2, 30)
    with pytest.raises(Exception, match="refused: status 429"):
        pull_reports(
            spark, URL, WINDOWS, inbox_path, now, make_fake_transport("2024-01-07")
        )
    assert not list_data_files(inbox_path)

    pull_reports(spark, URL, WINDOWS, inbox_path, now, make_fake_transport())
    assert collect_rows(read_deliveries(spark, inbox_path), "delivered_at") == [
        (now,)
    ] * len(WINDOWS)
