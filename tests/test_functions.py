import csv
import re
import sys
from datetime import datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from meterflow.functions import clock, csv_text
from meterflow.functions.dials import encoder_delta
from meterflow.functions.parsing import (
    parse_number,
    parse_time_with_format,
    parse_time,
    parse_unrounded,
)
from meterflow.functions.text import is_blank, json_field, format_decimal
from tests.support import assert_rows, ts, make_df, collect_rows, collect_values


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, "text string", [(text,) for text in texts])
    return dict(collect_rows(df.select("text", column_fn("text").alias("result"))))


def test_is_blank_matches_python_strip(spark):
    characters = [chr(codepoint) for codepoint in range(0x3100)] + [
        chr(sys.maxunicode),
        "\ufeff",
    ]
    texts = [*characters, "", " \t\n", " x ", "\u3000é"]
    expected = {text: not text.strip() for text in texts} | {None: True}
    assert apply_to_texts(spark, is_blank, expected) == expected


def test_parse_number_is_strict_and_rounds_half_away_from_zero(spark):
    valid = {
        " 1.5 ": "1.5",
        ".25": "0.25",
        "+4": "4",
        "5.": "5",
        "1.2E1": "12",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "0e99": "0",
        "1e-99999999999": "0",
        "1e-99999999": "0",
        "0" * 50 + "7": "7",
        "99999999999999.9999994": "99999999999999.999999",
    }
    invalid = [
        "",
        ".",
        "NaN",
        "1d",
        "1,5",
        "1.5\n",
        "\t1",
        "٣",
        "1e14",
        "99999999999999.9999995",
    ]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert apply_to_texts(spark, parse_number, expected) == expected


def test_parse_unrounded_preserves_precision(spark):
    expected = {
        "3.1415925": 3.1415925,
        "-0.0000005": -5e-7,
        "1e-30": 1e-30,
        "1e14": None,
    }
    assert apply_to_texts(spark, parse_unrounded, expected) == expected


def test_parse_time_is_strict_and_preserves_wall_clock_time(spark):
    dst_gap_time = ts("2024-03-10 02:30")
    valid = ["2024-03-10 02:30", " 2024-03-10 02:30:00 ", "2024-03-10T02:30"]
    invalid = [
        "2024-03-10",
        "2023-02-29 00:00",
        "2024-03-10 24:00",
        "2024-03-10 02:30:60",
        "2024-03-10 02:30Z",
        "2024-03-10 02:30:00.5",
        "0000-01-01 00:00",
    ]
    expected = dict.fromkeys(valid, dst_gap_time) | dict.fromkeys(invalid)
    assert apply_to_texts(spark, parse_time, expected) == expected


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            "MM/d/yyyy HH:mm",
            {"03/10/2024 02:30": ts("2024-03-10 02:30"), "02/30/2024 00:00": None},
        ),
        (
            "MM/d/yyyy mm:ss",
            {"01/5/2024 13:45": ts("2024-01-05 00:13:45"), "1/5/2024 13:45": None},
        ),
        ("dd-MM-yyyy", {"29-02-2024": datetime(2024, 2, 29), "29-02-2024 ": None}),
    ],
)
def test_parse_time_with_format(spark, pattern, expected):
    assert (
        apply_to_texts(
            spark, lambda text: parse_time_with_format(text, pattern), expected
        )
        == expected
    )


@pytest.mark.parametrize("pattern", ["dd MMM yyyy", "HH:mm"])
def test_parse_time_with_format_rejects_unsupported_patterns(pattern):
    with pytest.raises(ValueError, match="pattern"):
        parse_time_with_format("text", pattern)


def test_json_field_requires_valid_json_object(spark):
    # These malformed responses are synthetic.
    malformed = [
        '{"state": "done", "pro',
        '{"state": "done"} x',
        "{'state': 'done'}",
        "",
        "[]",
        None,
    ]
    malformed += [
        '{"state":"done"},{"x":1}',
        '{"state":"done"}] <html>',
        '[{"state":"done"}]',
    ]
    expected = {'{"state": "done"}': "done", '{"state": null}': None} | dict.fromkeys(
        malformed
    )
    expected |= {
        '{"state":"done","p":1,"p":2}': "done",
        '{"state":"a","state":"b"}': "b",
    }
    assert (
        apply_to_texts(spark, lambda text: json_field(text, "state"), expected)
        == expected
    )


def test_format_decimal_uses_plain_notation(spark):
    expected = {"0": "0.0", "1.050": "1.05", "100": "100.0", "-0.000001": "-0.000001"}
    assert (
        apply_to_texts(spark, lambda text: format_decimal(parse_number(text)), expected)
        == expected
    )


def test_wall_time_arithmetic_ignores_daylight_saving(spark):
    times_df = make_df(
        spark,
        "start timestamp_ntz, end timestamp_ntz",
        [
            (ts("2024-03-10 02:44:59.999999"), ts("2024-03-10 03:45")),
            (ts("1969-12-31 23:59:59.5"), ts("1970-01-01 00:00")),
        ],
    )
    assert_rows(
        times_df.select(
            clock.floor_time("start"),
            clock.floor_time("start", clock.WEEK),
            clock.seconds_between("start", "end"),
        ),
        [
            (ts("2024-03-10 02:30"), ts("2024-03-04"), 3600.000001),
            (ts("1969-12-31 23:45"), ts("1969-12-29"), 0.5),
        ],
    )


def test_encoder_delta_uses_shortest_distance_on_rollover(spark):
    cases = [
        (990, 5, 3, 15),
        (5, 990, 3, -15),
        (0, 500, 3, 500),
        (9, 0, None, -9),
        (9, 0, 99, -9),
    ]
    reads_df = make_df(
        spark, "earlier long, later long, dials int, advance long", cases
    )
    delta = encoder_delta(F.col("earlier"), F.col("later"), F.col("dials"))
    assert_rows(reads_df.withColumn("advance", delta), cases)


@pytest.mark.parametrize("skip_spaces", [False, True])
def test_csv_parsing_matches_stdlib_for_all_short_inputs(spark, skip_spaces):
    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product('a", \n\r', repeat=length)
    ]

    def parse_csv(text):
        records = csv_text.records(text, skip_spaces)
        return F.transform(records, lambda record: csv_text.fields(record, skip_spaces))

    for text, records in apply_to_texts(spark, parse_csv, texts).items():
        expected = csv.reader(re.split("[\r\n]", text), skipinitialspace=skip_spaces)
        assert records == [record for record in expected if record], repr(text)


def test_field_count_matches_parsed_fields(spark):
    texts_df = make_df(
        spark,
        "text string",
        [("".join(chars),) for chars in product('a",\n', repeat=6)],
    )
    record = F.col("record")
    records_df = texts_df.select(F.explode(csv_text.records("text")).alias("record"))
    assert records_df.filter(
        csv_text.field_count(record) != F.size(csv_text.fields(record))
    ).isEmpty()


def test_detects_unclosed_quotes(spark):
    expected = {
        'a,"b': True,
        '"a""': True,
        '"a"': False,
        'a"b': False,
        '"a"b"': False,
        "a": False,
    }
    assert apply_to_texts(spark, csv_text.leaves_quote_open, expected) == expected


def test_parses_long_records_without_stack_overflow(spark):
    text = '"' + 'x""\n' * 500_000 + '",' + "y," * 200_000
    fields = csv_text.fields(csv_text.records("text")[0])
    parsed_df = make_df(spark, "text string", [(text,)]).select(fields.alias("fields"))
    assert collect_values(parsed_df, "fields") == [
        ['x"' * 500_000, *["y"] * 200_000, ""]
    ]
