"""Strict number and timestamp parsing. Invalid text returns null instead of raising an error.

Spark's casts accept values that are invalid in reports (`NaN`, `1d`, a bare year, time zone
suffixes), so each cast is guarded by a regex that validates the format.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterflow.functions.text import as_column
from meterflow.schema import VOLUME

_DIGITS = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_PLAIN_NUMBER = _DIGITS + r" *\z"
_SCIENTIFIC_NUMBER = _DIGITS + r"[eE][+-]?[0-9]++ *\z"
_YEAR = r"(?!0000)[0-9]{4}"
_TIMESTAMP_PATTERN = (
    r"\A *" + _YEAR + r"-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})? *\z"
)

_FORMAT_TOKEN_PATTERNS = {
    "yyyy": _YEAR,
    "MM": "[0-9]{2}",
    "M": "[0-9]{1,2}",
    "dd": "[0-9]{2}",
    "d": "[0-9]{1,2}",
    "HH": "[0-9]{2}",
    "H": "[0-9]{1,2}",
    "mm": "[0-9]{2}",
    "ss": "[0-9]{2}",
}


def parse_number(text: Column | str, decimal: DecimalType = VOLUME) -> Column:
    """Parse a number with optional sign, decimal point and exponent, rounding half away from zero.

    Leading and trailing spaces are allowed. Values that overflow `decimal` return null.
    """
    text = as_column(text)
    # Normalize zeros first: the decimal cast rejects 0e99 and takes minutes on 1e-99999999.
    scientific = F.when(text.try_cast("double") == 0, "0").otherwise(text)
    valid = F.when(text.rlike(_PLAIN_NUMBER), text).when(
        text.rlike(_SCIENTIFIC_NUMBER), scientific
    )
    return valid.try_cast(decimal)


def parse_unrounded(text: Column | str) -> Column:
    """Parse the same inputs as `parse_number`, but as doubles without rounding to a fixed scale."""
    return F.when(parse_number(text).isNotNull(), as_column(text).try_cast("double"))


def parse_time(text: Column | str) -> Column:
    """Parse `yyyy-MM-dd HH:mm` as TIMESTAMP_NTZ, allowing seconds, a `T` and surrounding spaces."""
    text = as_column(text)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_time_with_format(text: Column | str, pattern: str) -> Column:
    """Read wall time that is spelled exactly as a numeric pattern such as `MM/d/yyyy HH:mm`.

    Unlike `try_to_timestamp`, this does not pass through the session's time zone, which would move
    times that daylight saving skips there.
    """
    regex, groups = "", {}
    for token in re.findall(r"y+|M+|d+|H+|m+|s+|.", pattern):
        if token in _FORMAT_TOKEN_PATTERNS:
            regex += f"({_FORMAT_TOKEN_PATTERNS[token]})"
            groups[token[0]] = f"${len(groups) + 1}"
        elif token.isalpha():
            raise ValueError(
                f"Unsupported letters {token!r} in the time pattern {pattern!r}"
            )
        else:
            regex += re.escape(token)
    if not groups.keys() >= set("yMd"):
        raise ValueError(
            f"The time pattern {pattern!r} needs a year, a month and a day"
        )

    text, regex = as_column(text), rf"\A{regex}\z"
    iso = "{y}-{M}-{d} {H}:{m}:{s}".format_map(dict.fromkeys("Hms", "00") | groups)
    return F.when(
        text.rlike(regex), F.regexp_replace(text, regex, iso).try_cast("timestamp_ntz")
    )
