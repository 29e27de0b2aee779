"""Parse, validate and deduplicate the raw historian archive and the asset table.

A *sample* is the value of one register of a tag at one timestamp. If the archive has duplicates
for that key, the maximum value is kept.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterflow.functions.parsing import (
    parse_number,
    parse_time_with_format,
    parse_unrounded,
)
from meterflow.functions.text import blank_to_null, is_not_blank
from meterflow.historian.layouts import ARCHIVE_PATTERNS, HISTORIAN
from meterflow.operators.dedup import keep_max_per_key
from meterflow.operators.frames import evaluate_once, all_not_null

# Fits any valid number, with the largest scale that still leaves headroom for sums.
_PRECISE_DECIMAL = DecimalType(32, 18)
_SAMPLE_KEY = ("itemfqn", "_register", "business_date")


def parse_business_time() -> Column:
    """Parse the archive's `business_date` as a timestamp, or null if invalid."""
    return parse_time_with_format("business_date", ARCHIVE_PATTERNS["business_date"])


def parse_precise_decimal(column: str) -> Column:
    """Parse a string column as a decimal with scale 18 for exact sums, or null if invalid."""
    return F.when(
        parse_number(column).isNotNull(), parse_number(column, _PRECISE_DECIMAL)
    )


def samples(archive: DataFrame, *tag_columns: str) -> DataFrame:
    """Return `itemfqn`, `business_date` and the value of each valid, deduplicated sample.

    `tag_value` is the value as a decimal; `unrounded` is a double that preserves very small values.
    `tag_columns` are passed through and must depend only on the tag.
    """
    grouped = _filter_valid_rows(archive).groupBy(*_SAMPLE_KEY, *tag_columns)
    max_values = (F.max(name).alias(name) for name in ("tag_value", "unrounded"))
    return grouped.agg(*max_values).drop("_register")


def sample_rows(archive: DataFrame) -> DataFrame:
    """Deduplicate like `samples`, keeping the other columns of each sample's source row."""
    other_columns = [
        name for name in archive.columns if name not in (*_SAMPLE_KEY, "tag_value")
    ]
    load_time = parse_time_with_format(
        "data_load_date", HISTORIAN["data_load_date"].metadata["pattern"]
    )
    valid_rows = _filter_valid_rows(archive).withColumn(
        "data_load_date", F.to_date(load_time)
    )
    deduplicated = keep_max_per_key(
        valid_rows, _SAMPLE_KEY, ["tag_value", "unrounded", *other_columns]
    )
    return deduplicated.drop("_register", "unrounded")


def get_latest_assets(assets: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `itemfqn` and the given columns from the latest asset record for each tag."""
    valid_assets = assets.filter(all_not_null("itemfqn"))
    return keep_max_per_key(valid_assets, ["itemfqn"], ["asset_row", *columns]).drop(
        "asset_row"
    )


def _filter_valid_rows(archive: DataFrame) -> DataFrame:
    parsed_columns = {
        "business_date": parse_business_time(),
        "tag_value": parse_precise_decimal("tag_value"),
    }
    parsed_columns["unrounded"] = parse_unrounded("tag_value")
    valid_rows = evaluate_once(
        archive.filter(is_not_blank("itemfqn")), parsed_columns
    ).filter(all_not_null(*parsed_columns))
    return valid_rows.withColumn("_register", blank_to_null("register_number"))
