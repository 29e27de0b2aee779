"""Test that streaming results are independent of batching, arrival order, restarts and replays."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from meterflow.schema import MESSAGE_SCHEMA, READING_COLUMNS
from meterflow.sources.datasets import load
from meterflow.sources.readings_table import read_table
from meterflow.sources.staging import stage_report
from meterflow.streaming.loaders import ingest_new_files
from meterflow.streaming.messages import UsageSessions
from tests.support import (
    ts,
    list_data_files,
    delivered,
    make_df,
    collect_rows,
    collect_values,
)

ONE_GALLON = {"flow": Decimal(1), "flow_unit": "Gallons"}


def make_shuffled_batches(spark, data_dir, table, num_batches=3):
    """Batch rows round-robin, ignoring event time. Duplicates usually land in different batches."""
    df = load(spark, str(data_dir), table)
    return [
        df.filter(F.col("_metadata.row_index") % num_batches == i)
        for i in range(num_batches)
    ]


def test_late_read_extends_session_without_rewriting_intermediate_partitions(
    spark, tmp_path
):
    def process_batch(batch_id, *reads):
        rows = [
            {
                "read_id": 1000 * batch_id + i,
                "meter_id": meter,
                "read_time": time,
                **ONE_GALLON,
            }
            for i, (meter, time) in enumerate(reads)
        ]
        sessions.apply(sessions.select(make_df(spark, MESSAGE_SCHEMA, rows)), batch_id)

    sessions = UsageSessions(spark, str(tmp_path))
    start = ts("2024-01-01")
    step = timedelta(minutes=10)
    process_batch(
        0,
        ("other", ts("2024-01-03 12:00")),
        *(("leak", start + i * step) for i in range(721))
    )
    files_before = list_data_files(tmp_path / "sessions")
    process_batch(1, ("leak", start - step))
    assert collect_rows(sessions.read(), "meter_id", "read_count") == [
        ("leak", 722),
        ("other", 1),
    ]
    rewritten_files = files_before ^ list_data_files(tmp_path / "sessions")
    assert {path.parent.name for path in rewritten_files} == {"part=2024-01-06_0_b"}


def test_file_loader_appends_each_staged_file_once(spark, tmp_path):
    stage, sink, checkpoint = (
        str(tmp_path / name) for name in ("stage", "sink", "progress")
    )
    for name, expected in [
        ("1", ["1", "1"]),
        ("1", ["1", "1"]),
        ("2", ["1", "1", "2", "2"]),
    ]:
        report = delivered(spark, {"flow": name}, {"flow": name}).select(
            *READING_COLUMNS
        )
        stage_report(report, stage, name)
        ingest_new_files(spark, stage, sink, checkpoint)
        assert collect_values(spark.read.parquet(sink), "flow") == expected


def test_report_replaced_before_ingestion_is_still_loaded(spark, tmp_path):
    stage, sink, checkpoint = (
        str(tmp_path / name) for name in ("stage", "sink", "progress")
    )
    for flow in "12":
        stage_report(
            delivered(spark, {"flow": flow}).select(*READING_COLUMNS),
            stage,
            "report.csv",
        )
    ingest_new_files(spark, stage, sink, checkpoint)
    assert collect_values(spark.read.parquet(sink), "flow") == ["1", "2"]


def test_header_mismatch_fails_stream(spark, tmp_path):
    stage, sink, checkpoint = (
        str(tmp_path / name) for name in ("stage", "sink", "progress")
    )
    stage_report(
        delivered(spark, {}).select(*reversed(READING_COLUMNS)), stage, "reversed"
    )
    with pytest.raises(StreamingQueryException):
        ingest_new_files(spark, stage, sink, checkpoint)
