"""Row-by-row Python reference implementation of report parsing and export resolution."""

import csv
import json
import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow.parquet as pq

from meterflow.schema import OPTIONAL, READING_COLUMNS


def table(data_dir: Path, name: str) -> list[dict]:
    return pq.read_table(data_dir / f"{name}.parquet").to_pylist()


def parse(text: str, skip_spaces: bool = False) -> list[list[str]]:
    records = csv.reader(re.split("[\r\n]", text), skipinitialspace=skip_spaces)
    return [record for record in records if record]


class Report:
    def __init__(self, text: str, url: str | None = None) -> None:
        self.url = url
        header, *self.records = parse(text) or [[]]
        self.header = [name.strip(" ").lower() for name in header]
        self.ragged = sum(len(record) != len(header) for record in self.records)

    @property
    def verdict(self) -> str:
        if not self.header:
            return "empty"
        if any(self.header.count(name) != 1 for name in READING_COLUMNS):
            return "bad_header"
        return "ragged" if self.ragged else "ok"

    def readings(self, complete_only: bool = False) -> Iterator[list[str | None]]:
        for record in self.records if self.verdict == "ok" else []:
            present_or_optional = (
                value.strip() or name in OPTIONAL
                for name, value in zip(self.header, record)
            )
            if all(present_or_optional) or not complete_only:
                yield [
                    record[self.header.index(name)] or None for name in READING_COLUMNS
                ]


def resolve_exports(data_dir: Path) -> dict[int, Report | str]:
    """Map each export ID to its report, or to a status explaining why it has none."""
    csv_by_url = {
        file["report_url"]: file["csv_text"] for file in table(data_dir, "report_files")
    }
    polls = sorted(table(data_dir, "export_polls"), key=lambda poll: poll["poll_no"])

    def resolve_request(request: dict) -> Report | str:
        if (
            request["http_status"] not in (200, 202)
            or _get_reply_field(request, "statusUrl") is None
        ):
            return "refused"
        for poll in (
            poll for poll in polls if poll["export_id"] == request["export_id"]
        ):
            if poll["http_status"] != 200 or _get_reply_field(poll, "state") is None:
                return "failed"
            if _get_reply_field(poll, "state") == "done":
                url = _get_reply_field(poll, "reportUrl")
                return Report(csv_by_url[url], url) if url in csv_by_url else "no_file"
        return "pending"

    return {
        request["export_id"]: resolve_request(request)
        for request in table(data_dir, "export_requests")
    }


def _get_reply_field(row: dict, name: str) -> object:
    try:
        return json.loads(row["reply"]).get(name)
    except (ValueError, TypeError, AttributeError):
        return None
