"""Tests for batch job idempotency and outputs other than the readings table."""

from datetime import date

import pytest
from pyspark.errors import SparkRuntimeException

from meterflow.operators.pull_windows import DAY, MONTH, period_windows
from meterflow.plans import backfill
from meterflow.plans.backfill import run_backfill, process_backfill_requests
from meterflow.plans.ingest import write_valid_and_rejected
from meterflow.sources.readings_table import read_table
from meterflow.sources.report_csv import (
    read_by_position,
    read_monthly_reports,
    read_report_csv,
)
from meterflow.sources.staging import read_staged_positional
from tests.support import delivered, stored, collect_values

RUN_DATE = date(2024, 3, 15)


@pytest.fixture
def reports(spark):
    return delivered(
        spark,
        {"flow": "1", "flow_time": "2023-12-31 23:45"},
        {"flow": "2", "current_leak_rate": " "},
        {"flow": "3", "flow_time": "2024-03-14 23:45"},
        {"flow": "4", "flow_time": "2024-03-15 00:00"},
        {"flow": "5", "meter_sn": ""},
        {"flow": "six"},
    )


def test_each_weekly_pull_overwrites_rolling_report(
    spark, reports, tmp_path, monkeypatch
):
    snapshots = []
    original_write = backfill.write_rolling_report

    def write_and_capture(df, path):
        snapshots.append(
            collect_values(read_by_position(spark, original_write(df, path)), "flow")
        )

    monkeypatch.setattr(backfill, "write_rolling_report", write_and_capture)
    backfill.roll_report(
        reports, period_windows(spark, date(2024, 1, 1), 60, DAY), str(tmp_path)
    )
    assert snapshots == [[], ["2", "six"], *[[]] * 7]


def test_splits_valid_and_rejected_rows_or_raises_in_strict_mode(
    spark, reports, tmp_path
):
    valid_path = str(tmp_path / "accepted")
    quarantine_path = str(tmp_path / "quarantine")
    write_valid_and_rejected(reports, valid_path, quarantine_path)
    assert collect_values(spark.read.parquet(valid_path), "flow") == [1, 2, 3, 4]
    assert collect_values(spark.read.parquet(quarantine_path), "flow") == ["5", "six"]
    with pytest.raises(SparkRuntimeException, match="six"):
        write_valid_and_rejected(reports, valid_path, quarantine_path, strict=True)
