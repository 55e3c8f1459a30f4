r"""Split delimited lines into fields.

A field that starts with a double quote extends to its closing quote, or to the end of the line if unterminated,
and may contain delimiters; inside it ``\"`` is an escaped quote. Fields are not trimmed and empty fields are null.

Spark's CSV parser follows nearly the same rules, but it drops backslashes from some quoted fields and
keeps the quote of some truncated ones, which would be reported as spurious differences.
Files, line archives and the manifest are therefore all parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep the match iterative, regardless of field length.
_QUOTED_CONTENT_PATTERN = r'(?:[^"\\]++|\\"?+)*+'


def literal_pattern(text: str) -> str:
    """Escape ``text`` for use as a literal in a Java regular expression."""
    return "".join(
        "\\" + char if char.isascii() and not char.isalnum() else char for char in text
    )


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or only spaces and tabs. Most lines short-circuit on the first byte."""
    return (line < "!") & (F.btrim(line, F.lit(" \t")) == "")


def count_raw_fields(line: Column, delimiter: str) -> Column:
    """Count the delimited fields in the line, ignoring quoting."""
    delimiter_bytes = F.octet_length(line) - F.octet_length(
        F.replace(line, F.lit(delimiter))
    )
    return (delimiter_bytes / len(delimiter.encode())).cast("int") + 1


def count_fields(line: Column, delimiter: str) -> Column:
    """Count the fields that :func:`split_fields` would return, only splitting lines that contain a quote."""
    return F.when(
        _has_quote(line), F.size(_split_raw_fields(line, delimiter))
    ).otherwise(count_raw_fields(line, delimiter))


def split_fields(line: Column, delimiter: str) -> Column:
    """Split the line into unquoted fields; empty fields remain empty strings."""
    unquoted = F.transform(_split_raw_fields(line, delimiter), _unquote)
    return F.when(_has_quote(line), unquoted).otherwise(
        F.split(line, literal_pattern(delimiter), -1)
    )


def field_value(field: Column) -> Column:
    """Return a field from :func:`split_fields`, or null if it is empty."""
    return F.nullif(field, F.lit(""))


def field_values(fields: Column) -> Column:
    """Replace empty strings with null in an array from :func:`split_fields`."""
    return F.when(
        F.array_contains(fields, ""), F.transform(fields, field_value)
    ).otherwise(fields)


def _has_quote(line: Column) -> Column:
    return F.contains(line, F.lit('"'))


def _split_raw_fields(line: Column, delimiter: str) -> Column:
    """Split the line into raw fields, preserving quotes."""
    if not delimiter:
        raise ValueError("the delimiter must not be empty")
    delimiter_pattern = literal_pattern(delimiter)
    non_delimiter = (
        f"[^{delimiter_pattern}]"
        if len(delimiter) == 1
        else f"(?:(?!{delimiter_pattern}).)"
    )
    field_pattern = (
        f'(?s){delimiter_pattern}((?:"{_QUOTED_CONTENT_PATTERN}"?)?{non_delimiter}*+)'
    )
    return F.regexp_extract_all(
        F.concat(F.lit(delimiter), line), F.lit(field_pattern), 1
    )


def _unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape inner ones. Text after the closing quote is kept verbatim."""
    content, suffix = (
        F.regexp_extract(field, f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
        for group in (1, 2)
    )
    unquoted = F.concat(F.replace(content, F.lit('\\"'), F.lit('"')), suffix)
    return F.when(F.startswith(field, F.lit('"')), unquoted).otherwise(field)
