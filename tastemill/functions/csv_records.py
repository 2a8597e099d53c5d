"""Strict RFC 4180 parsing of single CSV lines. Spark's built-in reader silently repairs malformed quoting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one quoted or unquoted field. Possessive quantifiers keep matching linear on very long lines.
FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
RECORD_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
BYTE_ORDER_MARK_PATTERN = r"\A\x{FEFF}"


def strip_byte_order_mark(line: Column) -> Column:
    return F.regexp_replace(line, BYTE_ORDER_MARK_PATTERN, "")


def split_record(line: Column) -> Column:
    """Split a CSV line into untrimmed fields, or return null if a quote is misplaced or unclosed.

    Empty fields become null. A single trailing carriage return is ignored.
    """
    record = F.regexp_replace(line, r"\r\z", "")
    fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD_PATTERN}),"), 1
    )
    return F.when(record.rlike(RECORD_PATTERN), F.transform(fields, _unquote))


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), None)
        .when(field.startswith('"'), unquoted)
        .otherwise(field)
    )
