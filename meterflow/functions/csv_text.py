"""Parse a column of CSV documents into records and fields without leaving the JVM.

Spark's CSV reader expects files to share one header. Each downloaded report has its own, so
reports are parsed with regular expressions instead. A quote opens quoting only at the start of a
field; inside quotes `""` is an escaped quote and line breaks are dropped; text after the closing
quote is appended to the field; an unclosed quote runs to the end of the input. All quantifiers are
possessive, so matching takes linear time and constant stack space regardless of input length.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.text import as_column

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_UNQUOTED_FIELD = r"[^,\r\n]*+"
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?+)?+{_UNQUOTED_FIELD}'
_SPECIAL_CHARS = r'[,"\r\n]'


def records(text: Column | str, skip_spaces: bool = False) -> Column:
    """Split CSV text into records, preserving quotes and skipping empty lines.

    With `skip_spaces`, leading spaces in a field are ignored, so an opening quote may follow them.
    """
    text = as_column(text)
    field = _leading_space_pattern(skip_spaces) + _FIELD
    matches = F.regexp_extract_all(text, F.lit(rf"(?=[^\r\n]){field}(?:,{field})*+"), 0)
    lines = F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")
    return F.when(text.contains('"'), matches).otherwise(lines)


def fields(
    record: Column | str, skip_spaces: bool = False, keep_breaks: bool = False
) -> Column:
    """Split a record into unquoted fields. `keep_breaks` preserves line breaks inside quotes."""
    record = as_column(record)
    spaces = _leading_space_pattern(skip_spaces)
    matches = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",{spaces}({_FIELD})"), 1
    )
    split_fields = F.split(F.ltrim(record) if skip_spaces else record, f",{spaces}")
    unquoted = F.transform(matches, lambda field: _unquote(field, keep_breaks))
    return F.when(record.contains('"'), unquoted).otherwise(split_fields)


def field_count(record: Column) -> Column:
    """Count the fields in a record without extracting them."""
    match_count = F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{_FIELD}"))
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), match_count).otherwise(comma_count + 1)


def leaves_quote_open(line: Column | str) -> Column:
    """Return true if the line ends inside quotes, so its record continues on the next line."""
    line = as_column(line)
    return line.contains('"') & line.rlike(
        rf'\A(?:{_FIELD}[,\r])*+"{_QUOTED_CONTENT}\z'
    )


def to_quoted_line(values: Column) -> Column:
    """Join fields with commas, quoting those that contain a comma, quote or line break."""

    def quote(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return F.when(value.rlike(_SPECIAL_CHARS), quoted).otherwise(value)

    needs_quotes = F.array_join(values, "").rlike(_SPECIAL_CHARS)
    return F.array_join(
        F.when(needs_quotes, F.transform(values, quote)).otherwise(values), ","
    )


def to_escaped_line(values: Column) -> Column:
    """Join fields with commas, backslash-escaping any commas, quotes and backslashes in them."""
    escaped = F.transform(
        values, lambda value: F.regexp_replace(value, r'[,"\\]', r"\\$0")
    )
    return F.array_join(escaped, ",")


def _leading_space_pattern(skip_spaces: bool) -> str:
    return " *+" if skip_spaces else ""


def _unquote(field: Column, keep_breaks: bool) -> Column:
    unescape_pattern = '"(")' if keep_breaks else r'"(")|[\r\n]'
    field_pattern = rf'\A"({_QUOTED_CONTENT})"?+({_UNQUOTED_FIELD})'
    content = F.regexp_replace(
        F.regexp_extract(field, field_pattern, 1), unescape_pattern, "$1"
    )
    unquoted = F.concat(content, F.regexp_extract(field, field_pattern, 2))
    is_simple_quoted = field.rlike(r'\A"[^"\r\n]*+"\z')
    unquoted = F.when(is_simple_quoted, F.replace(field, F.lit('"'))).otherwise(
        unquoted
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
