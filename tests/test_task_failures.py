"""Test that writers neither lose nor duplicate rows when tasks fail partway and are retried."""

from datetime import date

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterflow.operators.cleaning import parse_valid_readings
from meterflow.operators.pull_windows import MONTH
from meterflow.plans.backfill import run_backfill
from meterflow.plans.site import Site
from meterflow.sources.readings_table import read_table
from meterflow.sources.report_csv import read_monthly_reports
from meterflow.sources.staging import read_staged_positional, stage_report
from tests.support import RAW_READING, settings, collect_values

LOCATIONS = sorted(map(str, range(600)))


@pytest.fixture
def flaky_report(spark):
    """Yield a report whose tasks each emit some rows and then fail on their first attempt."""

    def fail_first_attempt(batches):
        for i, batch in enumerate(batches):
            if i == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the task was lost")
            yield batch

    columns = {name: F.lit(value).cast("string") for name, value in RAW_READING.items()}
    columns["location_name"] = F.col("id").cast("string")
    report = (
        spark.range(len(LOCATIONS), numPartitions=3).withColumns(columns).drop("id")
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        yield report.mapInArrow(fail_first_attempt, report.schema)


def test_backfill_writes_each_row_once_despite_task_retries(
    spark, flaky_report, tmp_path
):
    layout = Site.under(str(tmp_path))
    run_backfill(flaky_report, layout, date(2024, 1, 1), 1, MONTH)
    archive = read_monthly_reports(spark, f"{layout.reports}/monthly")
    assert collect_values(archive, "location_name") == LOCATIONS
    assert collect_values(read_table(spark, layout.table), "location_name") == LOCATIONS


def test_staging_writes_each_row_once_despite_task_retries(
    spark, flaky_report, tmp_path
):
    assert stage_report(flaky_report, str(tmp_path), "report.csv")
    staged = read_staged_positional(spark, str(tmp_path), "report.csv")
    assert collect_values(staged, "location_name") == LOCATIONS
    assert not stage_report(flaky_report, str(tmp_path), "report.csv")
