"""Generate small synthetic test tables with a high density of edge cases.

Values have low cardinality to force key collisions and ties. Every nullable column contains some
nulls, and timestamps cluster around midnight, month ends and daylight saving time transitions.
"""

import csv
import io
from collections.abc import Iterator
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from meterflow.historian.layouts import ASSET_COLUMNS, HISTORIAN
from meterflow.schema import EXPORT_COLUMNS

TABLES = (
    "report_rows",
    "stored_readings",
    "export_requests",
    "export_polls",
    "report_files",
    "backfill_requests",
    "endpoint_reads",
    "historian_rows",
    "assets",
    "meters",
)

_ACCOUNTS = ["007", "007 ", "42"]
_METERS = [f"m{number}" for number in range(1, 13)]
_LOCATIONS = [
    "Hall",
    "Hall ",
    "hall",
    ' 6" main, \\east',
    "水塔 🚰",
    "two\nlines",
    "#1\r\n",
    "\ufffd",
]
_BLANKS = [None, "", " ", "\t", "\u00a0", "\u3000 ", "\x1c", "\x85"]
_NUMBERS = [
    "0",
    "1.5",
    "1.50",
    "-3",
    " 2 ",
    ".25",
    "+4",
    "1.2E1",
    "5.",
    "0.0000005",
    "-2.0000015",
]
_INVALID_NUMBERS = [
    "NaN",
    "1,5",
    "1d",
    "1e14",
    "٣",
    "1.5\t",
    "0x10",
    ".",
    "1e",
    "Infinity",
]
_INVALID_TIMES = [
    "2024-02-30 00:00",
    "2024-01-10",
    "2024-01-10 24:00",
    "2024-1-10 08:00",
    "pending",
]
_TIMESTAMPS = [
    datetime(2023, 10, 31),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 1, 1),
    datetime(2024, 1, 26),
    datetime(2024, 2, 29),
    datetime(2024, 3, 1),
    datetime(2024, 3, 4),
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 3, 15),
]
_QUARTER_HOUR = timedelta(minutes=15)


def write_edge_case_tables(output_dir: Path, like: Path, seed: int = 0) -> None:
    """Write each table to `output_dir` as Parquet, using the schemas in the `like` directory."""
    generator = _EdgeCaseGenerator(seed)
    for name in TABLES:
        schema = pq.read_schema(like / f"{name}.parquet")
        rows = list(getattr(generator, name)())
        generator.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )


class _EdgeCaseGenerator(Random):
    def report_rows(self) -> Iterator[dict]:
        for _ in range(1500):
            delivered_at = datetime(2024, 3, 20, 22) + timedelta(
                hours=self.choice([0, 1, 1.5, 2, 3, 4, 50]),
                microseconds=self.choice([0, 0, 1]),
            )
            row = {"report_id": self.randrange(6), "delivered_at": delivered_at}
            yield from self._copies({**row, **self._raw_reading()})

    def stored_readings(self) -> Iterator[dict]:
        for _ in range(300):
            yield from self._copies(self._holed(self._typed_reading()))
        for meter in _METERS[3:]:
            yield from self._series(meter)

    def export_requests(self) -> Iterator[dict]:
        responses = ['{"statusUrl": "/s"}'] * 12 + [
            "{}",
            "",
            "<html>",
            '{"statusUrl": null}',
        ]
        for export_id in range(80):
            start = date(2024, 1, 1) + timedelta(self.randrange(90))
            nullable_fields = {
                "account_id": self.choice(_ACCOUNTS),
                "start_date": start,
                "end_date": start + timedelta(self.randrange(-1, 9)),
                "http_status": self.choice([200, 202] * 5 + [401]),
                "reply": self.choice(responses),
            }
            yield {
                "export_id": export_id,
                "resolution": "quarter_hourly",
                "flow_unit": "Gallons",
                "header_columns": ",".join(EXPORT_COLUMNS),
                "requested_at": datetime(2024, 3, 10, 1, 59, 50),
                **self._holed(nullable_fields),
            }

    def export_polls(self) -> Iterator[dict]:
        for export_id in range(2, 83):
            for poll_no in sorted(self.sample(range(12), self.randrange(5))):
                done = f'{{"state": "done", "reportUrl": "/r/{self.randrange(44)}"}}'
                malformed = [
                    '{"state": "done"}',
                    '{"state": "Done"}',
                    done[:-1],
                    done + "x",
                    "[]",
                ]
                response = self.choice(
                    [done] * 8 + ['{"state": "running"}'] * 6 + malformed
                )
                row = self._holed(
                    {"http_status": self.choice([200] * 12 + [500]), "reply": response}
                )
                polled_at = datetime(2024, 3, 10, 2) + timedelta(
                    seconds=self.randrange(400) / 8
                )
                yield from self._copies(
                    {
                        "export_id": export_id,
                        "poll_no": poll_no,
                        "polled_at": polled_at,
                        **row,
                    }
                )

    def report_files(self) -> Iterator[dict]:
        names = [
            "a b.csv",
            "a_b.csv",
            "A_b.csv",
            "",
            "水/*?[1]~%.csv",
            "x" * 300,
            "_1",
            "007",
            "..",
        ]
        for file_id in range(40):
            yield {
                "file_id": file_id,
                "report_url": f"/r/{file_id}",
                "file_name": self.choice(
                    [*names, f"{file_id}.csv"] if file_id > 8 else names
                ),
                "received_at": datetime(2024, 3, self.randrange(1, 4)),
                "csv_text": self._csv_text(),
            }

    def backfill_requests(self) -> Iterator[dict]:
        start_dates = [
            date(2023, 10, 31),
            date(2024, 1, 30),
            date(2024, 2, 29),
            date(2021, 8, 31),
        ]
        for request_id in range(40):
            nullable_fields = {
                "account_id": self.choice([*_ACCOUNTS, *["other"] * 6]),
                "start_date": self.choice(start_dates),
                "amount": self.choice([-1, 0, 1, 1, 2, 7, 8, 27]),
                "time_unit": self.choice(["DAY", "DAY", "MONTH", "MONTH", "month"]),
                "in_parallel": self.choice([True, False, False, None]),
            }
            yield {"request_id": request_id, **self._holed(nullable_fields)}

    def endpoint_reads(self) -> Iterator[dict]:
        for read_id in range(900):
            base_time = datetime(2024, 3, self.randrange(8, 12), 23)
            read_time = base_time + timedelta(
                minutes=5 * self.randrange(50), microseconds=self.choice([0, 0, 0, 1])
            )
            nullable_fields = {
                "meter_id": self.choice([*_METERS[:3], "unlisted"]),
                "register_number": self.choice(["1", "2"]),
                "read_time": read_time,
                "flow": Decimal(self.choice(["0", "-1", "0.000001", "2.5", "7"])),
                "flow_unit": self.choice(
                    ["Gallons", "Gallons", "Liters", "Cubic_Feet", "gallons"]
                ),
                **self._radio_state(),
            }
            received_at = read_time + timedelta(
                hours=self.choice([0] * 12 + [1, 1.01, 12, 60])
            )
            row = {
                "read_id": read_id,
                "received_at": received_at,
                **self._holed(nullable_fields),
            }
            yield from self._copies(row)

    def historian_rows(self) -> Iterator[dict]:
        for _ in range(900):
            ts = self._moment()
            time_strings = [f"{ts:%m/%d/%Y %H:%M}", f"{ts:%m}/{ts.day}/{ts:%Y %H:%M}"]
            row = {
                name: self.choice(["a", "", "🚰" * 7, "b" * 99])
                for name in HISTORIAN.names
            }
            row |= {
                "business_date": self._mostly(
                    time_strings, ["02/30/2024 00:00", "1/1/2024 00:00", ""]
                ),
                "tag_value": self._mostly(_NUMBERS, _INVALID_NUMBERS),
                "data_load_date": self._mostly(
                    ["29-02-2024"], ["30-02-2024", "1-02-2024"]
                ),
                "itemfqn": self._mostly(
                    [f"007.{meter}" for meter in _METERS[:8]], _BLANKS
                ),
                "register_number": self.choice(["1", "2", "2 ", "", " "]),
            }
            yield from self._copies(self._holed(row))

    def assets(self) -> Iterator[dict]:
        for asset_row in range(24):
            row = {name: self.choice(["a", "b"]) for name in ASSET_COLUMNS}
            row |= {
                "itemfqn": self._mostly(
                    [f"007.{meter}" for meter in _METERS[1:]], _BLANKS
                ),
                "utility_type": self._mostly(["Water"], ["water"]),
                "balance_in_out": self.choice(["In", "IN", "out ", "Out", "both"]),
                "balance_system": self.choice([None, "Potable"]),
                "property_id": 1,
                "lineage": self.choice(["a/b/c", " a // b /", "a/B", "/ /", "a/\t/a"]),
                "min_value": self._mostly(_NUMBERS, _INVALID_NUMBERS),
                "max_value": self._mostly(_NUMBERS, _INVALID_NUMBERS),
            }
            yield {"asset_row": asset_row, **self._holed(row)}

    def meters(self) -> Iterator[dict]:
        for meter in _METERS[:-1]:
            row = {
                "account_id": self._mostly(_ACCOUNTS[:1], _BLANKS),
                "location_name": self.choice(_LOCATIONS[3:7]),
                "location_building_type": self.choice(
                    ["Office", "Office", "office", None]
                ),
                "location_district": self.choice(["North", "North", "North", None]),
                "location_population": self.choice([0, 3, 7, 50]),
                "meter_size": self.choice(["1", "2", None]),
                "dials": self.choice([3, 3, 3, 0, 40]),
                "service_point_route": "R1",
                "service_point_timezone": self.choice(
                    ["America/Denver", "Mars/Base", None]
                ),
                "service_point_latitude": Decimal(
                    self._mostly(["10", "10.004", "10.009"], ["91"])
                ),
                "service_point_longitude": Decimal(
                    self.choice(["179.999", "-179.9995"])
                ),
            }
            yield {"meter_id": meter, **self._holed(row)}

    def _series(self, meter: str) -> Iterator[dict]:
        """Yield a meter's multi-day time series with gaps and leak, idle and normal-use periods."""
        ts = self.choice(_TIMESTAMPS) - timedelta(days=2)
        row = {**self._typed_reading(), "meter_id": meter, "register_resolution": "0.5"}
        encoder_count = 0
        for _ in range(5):
            flows = self.choice([[0], [1, 2, 3], [0, 0, 1, 2, 3, 4] * 9 + [-2, 90]])
            row |= self._radio_state()
            row["meter_sn"], row["endpoint_sn"] = (
                str(self.randrange(90)) for _ in range(2)
            )
            for _ in range(self.choice([1, 3, 97, 130])):
                flow = self.choice(flows)
                encoder_count += 2 * flow + self.choice([0] * 9 + [1, 2])
                ts += _QUARTER_HOUR * self.choice(
                    [1] * 250 + [0, 0.4, 2, 4, 5, 9, 10, 800]
                )
                encoder_read = str(encoder_count % 1000)
                reading = {
                    "flow": Decimal(flow),
                    "flow_time": ts,
                    "encoder_read": encoder_read,
                }
                yield self._holed(row | reading, chance=0.005)

    def _csv_text(self) -> str:
        if self.random() < 0.2:
            return "".join(
                self.choices(['"', '""', ",", ", ", "a", " ", "\n", "\r", "\\"], k=60)
            )
        header = self._mostly([list(EXPORT_COLUMNS)], [[], list(EXPORT_COLUMNS[1:])])
        header += (
            self.choice([[], [], [], ["Note"], ["Note", "Note"], [" flow"]])
            if header
            else []
        )
        self.shuffle(header)
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=self.choice(["\n", "\r", "\r\n", "\n\n"]),
            quoting=self.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(self.choice([name, f" {name.upper()} "]) for name in header)
        for _ in range(self.choice([0, 5, 20])):
            reading = self._raw_reading() | {"note": self.choice(["x", "x", " "])}
            record = [reading.get(name.lower()) for name in header]
            writer.writerow(record[1:] if self.random() < 0.01 else record)
        return buffer.getvalue()

    def _raw_reading(self) -> dict:
        ts = self._moment()
        time_strings = [f"{ts:%Y-%m-%d %H:%M}", f" {ts} ", ts.isoformat()]
        row = self._texts() | {
            "flow": self._mostly(_NUMBERS, _INVALID_NUMBERS),
            "flow_time": self._mostly(time_strings, _INVALID_TIMES),
            "current_leak_rate": self._mostly(_NUMBERS + _BLANKS, _INVALID_NUMBERS),
        }
        return {
            name: self._mostly([value], _BLANKS, chance=0.01)
            for name, value in row.items()
        }

    def _typed_reading(self) -> dict:
        return self._texts() | {
            "flow": Decimal(self.choice(["0", "1.5", "-3", "12"])),
            "flow_time": self._moment(),
            "current_leak_rate": Decimal(self.choice(["0", "1.5", "4"])),
        }

    def _texts(self) -> dict:
        leak_starts = [
            "2024-03-10 02:30",
            "2024-03-10T02:30:00",
            "2023-11-01 00:00",
            "soon",
            " ",
        ]
        return {
            "account_id": self.choice(_ACCOUNTS),
            "register_number": self.choice(["1", "2", "", None]),
            "meter_id": self.choice(_METERS[:3]),
            "location_name": self.choice(_LOCATIONS[:1] * 8 + _LOCATIONS),
            "endpoint_sn": self.choice(["e1", "e2"]),
            "flow_unit": "Gallons",
            "encoder_read": self._mostly(["100", "0999"], ["1?0", "1" * 13]),
            "meter_sn": self.choice(["s1", "s2"]),
            "register_resolution": self._mostly(["0.1", "1"], _INVALID_NUMBERS),
            "current_leak_start_date": self.choice(leak_starts),
            **self._radio_state(),
        }

    def _radio_state(self) -> dict:
        return {
            "endpoint_status": self.choice(["Active", " ACTIVE", "Tamper"]),
            "battery_level": self.choice(["Good", "Fair", "Low", "low "]),
            "signal_strength": self.choice(["Good", "Poor"]),
        }

    def _moment(self) -> datetime:
        return self.choice(_TIMESTAMPS) + _QUARTER_HOUR * self.randrange(-1, 3)

    def _mostly(
        self, common_values: list, rare_values: list, chance: float = 0.08
    ) -> object:
        return self.choice(rare_values if self.random() < chance else common_values)

    def _holed(self, row: dict, chance: float = 0.04) -> dict:
        return {
            name: self._mostly([value], [None], chance) for name, value in row.items()
        }

    def _copies(self, row: dict) -> list[dict]:
        return [row] * self.choice([1, 1, 1, 1, 2, 3])
