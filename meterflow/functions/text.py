"""Predicates and conversion helpers for string columns."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches any character except Unicode whitespace and the separators U+001C to U+001F.
_NON_WHITESPACE_PATTERN = r"[^\p{Z}\t-\r\x1c-\x1f\x85]"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def is_not_blank(text: Column | str) -> Column:
    """Return true if the text contains a non-whitespace character. Never returns null."""
    text = as_column(text)
    # Fast path: nearly every value starts with a visible ASCII character and can skip the regex.
    starts_with_visible_ascii = (text >= "!") & (text < "\x7f")
    return text.isNotNull() & (
        starts_with_visible_ascii | text.rlike(_NON_WHITESPACE_PATTERN)
    )


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or only whitespace. Never returns null."""
    return ~is_not_blank(text)


def blank_to_null(text: Column | str) -> Column:
    """Replace blank text with null, leaving other values untrimmed."""
    return F.when(is_not_blank(text), as_column(text))


def keyword(text: Column | str) -> Column:
    """Normalize text for keyword matching by trimming spaces and lowercasing ASCII letters."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def format_decimal(value: Column | str) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place."""
    return F.regexp_replace(as_column(value).cast("string"), r"(\.[0-9]+?)0+$", "$1")


def json_field(document: Column | str, name: str) -> Column:
    """Extract a top-level JSON field as a string, or null if it is missing or the JSON is invalid.

    For duplicate keys, the last value is used.
    """
    # The parser ignores trailing content, so wrap the document in an array followed by its hash.
    # A document cannot contain its own hash, so the hash is the second element only if the
    # document is exactly one JSON value.
    digest = F.sha2(document, 256)
    options = {"allowSingleQuotes": "false"}
    wrapped = F.from_json(
        F.format_string('[%s,"%s"]', document, digest), "array<string>", options
    )
    field = F.from_json(document, f"{name} string", options)[name]
    return F.when(F.get(wrapped, 1) == digest, field)
