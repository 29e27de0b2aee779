"""Test queries over raw CSV text against a pure Python reference implementation."""

import pyarrow.parquet as pq
import pytest

from meterflow.plans.ingest import ingest_report_files
from meterflow.plans.queries import report_file_ingest
from meterflow.plans.site import Site
from meterflow.schema import EXPORT_COLUMNS
from meterflow.sources import queries, report_texts
from meterflow.sources.readings_table import read_table
from tests.plain_reports import Report, parse, table
from tests.support import (
    RAW_READING,
    assert_rows,
    ts,
    make_df,
    collect_rows,
    collect_values,
)


def test_validate_report_files_matches_reference(spark, data_dir):
    expected = []
    for file in table(data_dir, "report_files"):
        report = Report(file["csv_text"])
        num_complete = (
            len(list(report.readings(True))) if report.verdict == "ok" else None
        )
        counts = (len(report.records), report.ragged, num_complete)
        expected.append((file["file_id"], report.verdict, *counts))
    assert_rows(queries.validate_report_files(spark, str(data_dir)), expected)


def test_normalize_csv_quotes_matches_reference(spark, data_dir):
    escapes = str.maketrans({character: "\\" + character for character in ',"\\'})
    expected = [
        (
            file["file_id"],
            line_no,
            ",".join(field.translate(escapes) for field in record),
        )
        for file in table(data_dir, "report_files")
        for line_no, record in enumerate(
            parse(file["csv_text"], skip_spaces=True), start=1
        )
    ]
    assert_rows(queries.normalize_csv_quotes(spark, str(data_dir)), expected)


def test_stage_and_read_by_position_matches_reference(spark, data_dir):
    files = sorted(
        table(data_dir, "report_files"), key=lambda f: (f["received_at"], f["file_id"])
    )
    staged = {file["file_name"].replace(" ", "_"): file["csv_text"] for file in files}
    expected = [
        (name, *(field or None for field in (record + [""] * 16)[:16]))
        for name, text in staged.items()
        for record in parse(text)[1:]
    ]
    assert_rows(queries.stage_and_read_by_position(spark, str(data_dir)), expected)


def test_large_report_is_written_in_order_to_single_file(spark, tmp_path):
    text = "".join(f'"{n}", "a,b"\n' for n in range(5_500))
    files = make_df(
        spark, "file_id long, csv_text string", [(1, text), (2, "x\ny"), (3, "")]
    )
    report_texts.write_lines(report_texts.normalize_csv_quotes(files), str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.iterdir()} == {
        "1.csv": "".join(f"{n},a\\,b\n" for n in range(5_500)),
        "2.csv": "x\ny\n",
    }


def test_malformed_file_is_skipped_entirely_and_quarantined(spark, tmp_path):
    header = ",".join(EXPORT_COLUMNS)
    record = ",".join(v or "" for v in RAW_READING.values())
    # Simulate a truncated download.
    truncated = f"{header}\n{record.replace('Hall', 'Lab')}\n007,1\n"
    downloads = [("sound.csv", f"{header}\n{record}\n"), ("cut +1.csv", truncated)]
    schema = "file_name string, csv_text string, received_at timestamp_ntz"
    layout = Site.under(str(tmp_path))
    ingest_report_files(
        make_df(spark, schema, [(*d, ts("2024-02-01")) for d in downloads]), layout
    )
    assert collect_values(read_table(spark, layout.table), "location_name") == ["Hall"]
    quarantined = spark.read.parquet(f"{layout.quarantine}/files")
    assert collect_rows(quarantined, "file_name", "verdict") == [
        ("cut +1.csv", "ragged")
    ]
