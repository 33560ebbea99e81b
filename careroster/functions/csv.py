"""Expressions for parsing raw CSV text, following RFC 4180 with LF or CRLF line endings.

Spark's CSV reader silently repairs malformed quotes and cannot number a file's records, so input
files are validated and split here. All regex quantifiers that repeat are possessive, so matching
takes linear time and constant stack space regardless of file length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substr,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf'(?>{_QUOTED}|[^",\r\n]*+)'
_FILE = rf"\A{_FIELD}(?:(?:,|\r?\n){_FIELD})*+\z"
_RECORD = r'(?:[^"\r\n]++|"[^"]*+")++'


def strip_bom(content: Column) -> Column:
    """Remove the leading byte-order mark from a file's text, if present."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return when(has_bom, substr(content, lit(2))).otherwise(content)


def has_no_records(text: Column) -> Column:
    """Check whether the text is null, empty or contains only line endings."""
    return text.isNull() | text.rlike(r"\A(?:\r?\n)*+\z")


def is_valid_csv(text: Column) -> Column:
    """Check that every quote opens a field, closes one or is escaped by doubling inside one."""
    return text.rlike(_FILE)


def first_record(text: Column) -> Column:
    """Return the first raw record of valid CSV text."""
    return regexp_extract(text, _RECORD, 0)


def records(text: Column) -> Column:
    """Split valid CSV text into raw records, skipping empty lines."""
    return regexp_extract_all(text, lit(_RECORD), 0)


def fields(record: Column) -> Column:
    """Parse a record's fields. An empty field is null if unquoted, or an empty string if quoted."""
    with_quotes = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    raw_fields = when(record.contains('"'), with_quotes).otherwise(split(record, ","))
    return transform(raw_fields, _parse_field)


def _parse_field(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    unescaped = replace(unquoted, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).when(field != "", field)
