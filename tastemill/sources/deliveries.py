"""Parse raw CSV files stored as one row per line: ``file_id``, ``line_no``, ``line``.

Each file has its own header in line 1, so columns are resolved by name per file. Headers are joined
onto the lines, which avoids having to group a whole file into one partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.functions.csv_records import split_record, strip_byte_order_mark
from tastemill.plans.staging import materialize


def parse_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse every non-header line into the requested string columns and a ``status``.

    The status is ``bad_header`` if the file's header is missing, unparseable or lacks a column;
    ``malformed`` if the line has invalid quoting, has the wrong field count or repeats the header; and
    otherwise ``ok``. The parsed columns are null unless the status is ``ok``.
    """
    header = split_record(strip_byte_order_mark(F.col("line")))
    headers = materialize(
        lines.filter("line_no = 1").select("file_id", header.alias("header"))
    )
    has_all_columns = " AND ".join(
        f"array_contains(header, '{column}')" for column in columns
    )
    status_expr = f"""CASE WHEN ({has_all_columns}) IS NOT TRUE THEN 'bad_header'
                      WHEN fields IS NULL OR size(fields) != size(header) OR fields = header THEN 'malformed'
                      ELSE 'ok' END AS status"""
    value_exprs = [
        f"if(status = 'ok', element_at(fields, int(array_position(header, '{column}'))), NULL) AS {column}"
        for column in columns
    ]
    return (
        lines.filter("line_no != 1")
        .join(headers, "file_id", "left")
        .withColumn("fields", split_record(F.col("line")))
        .selectExpr("*", status_expr)
        .selectExpr("file_id", "line_no", "line", "status", *value_exprs)
    )


def parse_listen_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into typed plays, flagging well-formed but invalid ones as ``missing_id`` or ``bad_target``."""
    status_expr = """CASE WHEN status != 'ok' THEN status
                     WHEN msno IS NULL OR song_id IS NULL THEN 'missing_id'
                     WHEN target IN ('0', '1') THEN 'ok'
                     ELSE 'bad_target' END AS status"""
    target_expr = "CASE target WHEN '0' THEN 0 WHEN '1' THEN 1 END AS target"
    parsed = parse_lines(lines, ["msno", "song_id", "target"])
    return parsed.selectExpr(
        "file_id", "line_no", "line", status_expr, "msno", "song_id", target_expr
    )


def parse_catalog_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into song ids and names, flagging well-formed lines without an id as ``missing_id``."""
    status_expr = (
        "if(status = 'ok' AND song_id IS NULL, 'missing_id', status) AS status"
    )
    return parse_lines(lines, ["song_id", "name"]).selectExpr(
        "file_id", "line_no", "line", status_expr, "song_id", "name"
    )
