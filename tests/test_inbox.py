"""Inbox tests: each file is read once using its own header; malformed files do not block others."""

import random
from datetime import date
from pathlib import Path

import pytest

from meterflow.plans.refresh import full_refresh, refresh
from meterflow.plans.site import Site
from meterflow.schema import DELIVERY_SCHEMA
from meterflow.sources.csv_files import CsvFiles, read_lines
from meterflow.sources.folders import ScratchFolder
from meterflow.sources.inbox import quarantined_files, read_deliveries
from meterflow.sources.readings_table import read_table
from meterflow.sources.report_csv import read_report_csv
from meterflow.streaming.loaders import stream_upsert
from tests.plain_reports import parse
from tests.support import RAW_READING, collect_rows, collect_values

RUN_DATE = date(2024, 3, 15)
LOCATIONS = ["Noted", "Plain", "Reordered", "Wrapped"]
EXPECTED_VERDICTS = {
    "page.csv": "bad_header",
    "ragged.csv": "ragged",
    "blank.csv": "empty",
    "nothing.csv": "empty",
}


def report(*overrides: dict, columns=tuple(RAW_READING), end="\n") -> str:
    records = (
        [{**RAW_READING, **row}[name] or "" for name in columns] for row in overrides
    )
    return "".join(",".join(record) + end for record in [columns, *records])


def write_inbox_files(site: Site, files: dict[str, str]) -> None:
    Path(site.inbox).mkdir(exist_ok=True)
    for name, text in files.items():
        Path(site.inbox, name).write_bytes(text.encode())


def read_quarantine_verdicts(spark, quarantine_path: str) -> dict[str, str]:
    rows = collect_rows(quarantined_files(spark, quarantine_path))
    return {Path(file).name: verdict for file, verdict in rows}


@pytest.fixture
def site(tmp_path) -> Site:
    site = Site.under(str(tmp_path))
    notes = [
        {"location_name": "Noted", "Note": "seen"},
        {"location_name": "Unnoted", "Note": " "},
    ]
    # The malformed files are synthetic.
    files = {
        "plain.csv": report({"location_name": "Plain"}),
        "other.csv": report(
            {"location_name": "Reordered"}, columns=[*RAW_READING][::-1], end="\r"
        ),
        "wrapped.csv": report({"location_name": '"Wrap\r\nped"'}, end="\r\n"),
        "noted.csv": report(*notes, columns=["Note", *RAW_READING]),
        "ragged.csv": report({"location_name": "Ragged"}) + "007,1\n",
        "page.csv": "<html>Service unavailable</html>",
        "blank.csv": "\n\n",
        "nothing.csv": "",
    }
    write_inbox_files(site, files)
    return site


def test_batch_and_streaming_load_same_rows_and_quarantine_malformed_files(
    spark, site, tmp_path
):
    full_refresh(spark, site, RUN_DATE)
    assert collect_values(read_table(spark, site.table), "location_name") == LOCATIONS
    assert (
        read_quarantine_verdicts(spark, f"{site.quarantine}/inbox") == EXPECTED_VERDICTS
    )
    cleaned_df = read_report_csv(spark, f"{site.reports}/report.csv")
    assert collect_rows(cleaned_df.dropna(subset="note"), "location_name", "note") == [
        ("Noted", "seen")
    ]

    table_path, checkpoint_path, quarantine_path = (
        str(tmp_path / name) for name in ("copy", "stream", "aside")
    )
    stream_upsert(
        spark, site.inbox, table_path, checkpoint_path, quarantine=quarantine_path
    )
    assert collect_rows(read_table(spark, table_path)) == collect_rows(
        read_table(spark, site.table)
    )
    assert read_quarantine_verdicts(spark, quarantine_path) == EXPECTED_VERDICTS
    assert spark.read.parquet(quarantine_path).filter("verdict = 'ragged'").count() == 3


def test_quarantines_zero_byte_files_once_and_accepts_special_characters_in_names(
    spark, tmp_path
):
    site = Site.under(str(tmp_path))
    for files in (
        {"first.csv": ""},
        {"März 100%+#1.csv": report({})},
        {"third.csv": ""},
    ):
        write_inbox_files(site, files)
        stream_upsert(
            spark, site.inbox, site.table, site.progress, quarantine=site.quarantine
        )
    quarantined = collect_rows(spark.read.parquet(site.quarantine), "batch", "file")
    assert [(n, Path(file).name) for n, file in quarantined] == [
        (0, "first.csv"),
        (2, "third.csv"),
    ]
    assert read_table(spark, site.table).count() == 1


def test_can_preserve_line_breaks_in_quoted_fields(spark, site):
    deliveries_df = read_deliveries(spark, site.inbox, drop_line_breaks=False)
    assert deliveries_df.schema.simpleString() == DELIVERY_SCHEMA.simpleString()
    timestamped_df = deliveries_df.filter("delivered_at IS NOT NULL")
    assert collect_values(timestamped_df, "location_name") == [
        *LOCATIONS[:-1],
        "Wrap\r\nped",
    ]


def test_refresh_skips_processed_files_and_appends_only_new_rows(spark, tmp_path):
    site = Site.under(str(tmp_path))
    recent_time = "2024-03-01 00:00"
    old_csv = report({"flow_time": "2020-01-01 00:00", "flow": "six"}, {"flow": "1"})
    write_inbox_files(
        site,
        {
            "old.csv": old_csv,
            "recent.csv": report({"flow_time": recent_time, "flow": "2"}),
        },
    )
    refresh(spark, site, RUN_DATE)

    # Corrupt the processed files so that rereading them would fail the assertions below.
    for name in ("old.csv", "recent.csv"):
        Path(site.inbox, name).write_text("no longer a report")
    write_inbox_files(
        site,
        {
            "new.csv": report(
                {"flow_time": recent_time, "flow": "3", "location_name": "Lab"}
            )
        },
    )
    full_refresh(spark, site, RUN_DATE)

    assert collect_values(read_table(spark, site.table), "flow") == [1, 2, 3]
    assert collect_values(spark.read.parquet(site.appended), "flow") == ["1", "2", "3"]
    assert spark.read.parquet(f"{site.quarantine}/rows").isEmpty()
    assert list(site.open_inbox(spark).batches(date(2020, 1, 1), date(2020, 2, 1))) == [
        0
    ]


def test_csv_parsing_matches_python_reference_on_random_input(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        f"{n}.csv": "".join(rng.choices('ab,,""\n\n\r ', k=40)) for n in range(150)
    }
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode())
    files = CsvFiles(read_lines(spark, str(tmp_path)), ScratchFolder(spark, "trial"))
    actual = {Path(row.file).name: [row.header] for row in files.described.collect()}
    for row in (
        files.fields(files.described, drop_line_breaks=True).orderBy("place").collect()
    ):
        actual[Path(row.file).name].append(row.fields)
    assert actual == {name: parse(text) for name, text in texts.items()}
