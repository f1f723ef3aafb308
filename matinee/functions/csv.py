"""Expressions for parsing CSV text stored in a column.

Spark's CSV reader takes paths and applies one header to all of them. Delivered files have
different headers, so these expressions split them into records and fields instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_QUOTED_FIELD = r'"(?:[^"]++|"")*+"?'
# A quote opens a quoted section only at the start of a field. A bare CR is not a line terminator.
_FIELD = rf"(?:{_QUOTED_FIELD})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"\G(?:[ \t]*+\r?\n)*+(?![ \t\r]*+\z)({_FIELD}(?:,{_FIELD})*+)"
_UNCLOSED_QUOTE_LINE = r'\A(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+\z'


def records(text: Column) -> Column:
    """Split a file into records, header first, dropping the BOM, blank lines and line endings."""
    return regexp_extract_all(_strip_byte_order_mark(text), lit(_RECORD), 1)


def header(text: Column) -> Column:
    """Return the unquoted fields of a file's first record."""
    first_record = regexp_extract(_strip_byte_order_mark(text), _RECORD, 1)
    return transform(split_raw_fields(first_record), unquote)


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(_UNCLOSED_QUOTE_LINE)


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving their quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({_FIELD})"), 1)
    return when(record.contains('"'), raw_fields).otherwise(split(record, ","))


def unquote(cell: Column) -> Column:
    content = regexp_replace(cell, r'\A"((?:[^"]++|"")*+)"?', "$1")
    return when(cell.startswith('"'), replace(content, lit('""'), lit('"'))).otherwise(
        cell
    )


def _strip_byte_order_mark(text: Column) -> Column:
    return ltrim(text, lit(BYTE_ORDER_MARK))
