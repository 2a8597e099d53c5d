"""Read and write CSV directories with a header in every file, using options that round-trip any text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tastemill.functions.csv_records import split_record, strip_byte_order_mark
from tastemill.functions.numbers import parse_index
from tastemill.plans.joins import lookup_join
from tastemill.plans.staging import materialize

# RFC 4180 quoting without trimming. An explicit line separator preserves line breaks inside values.
LOSSLESS_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
STRICT_READ_OPTIONS = {
    **LOSSLESS_CSV_OPTIONS,
    "multiLine": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
}
# Column counts can differ between files, so read by position and resolve header names afterwards.
POSITIONAL_READ_OPTIONS = {
    "header": True,
    "enforceSchema": True,
    "mode": "PERMISSIVE",
    "recursiveFileLookup": True,
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a CSV directory, overwriting existing output."""
    df.write.mode("overwrite").options(**LOSSLESS_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on any header or value that does not match the schema."""
    return spark.read.schema(schema).options(**STRICT_READ_OPTIONS).csv(path)


def read_csv_columns(
    spark: SparkSession, path: str, schema: str, **options: str | bool
) -> DataFrame:
    """Read the columns in ``schema`` from external CSV files, resolving them against each file's header.

    Extra columns are ignored, quoted values may span lines, and int columns also accept whole numbers
    such as ``12.0``. Raises ``ValueError`` if a file lacks a column. ``options`` are passed to Spark's CSV reader.
    """
    fields = StructType.fromDDL(schema)
    headers = _read_headers(spark, path, str(options.get("sep", ",")))
    has_all_columns = " AND ".join(
        f"array_contains(header, '{name}')" for name in fields.names
    )
    max_columns, invalid_file = headers.selectExpr(
        "max(size(header))", f"min(if({has_all_columns}, NULL, file))"
    ).first()
    if invalid_file:
        raise ValueError(
            f"The header of {invalid_file} lacks one of the columns {fields.names}"
        )

    positional_columns = [f"field_{position}" for position in range(max_columns or 1)]
    reader = spark.read.schema(
        ", ".join(f"{column} string" for column in positional_columns)
    )
    records = reader.options(
        **{"escape": '"', "multiLine": True, **options, **POSITIONAL_READ_OPTIONS}
    ).csv(path)
    records = records.select(
        F.col("_metadata.file_path").alias("file"),
        F.array(*positional_columns).alias("values"),
    )

    def parse_field(field: StructField) -> Column:
        raw_expr = f"element_at(values, int(array_position(header, '{field.name}')))"
        value = F.expr(raw_expr).cast(field.dataType)
        return (
            F.coalesce(F.expr(parse_index(raw_expr)), value)
            if field.dataType == IntegerType()
            else value
        )

    return records.join(headers, "file").select(
        *(parse_field(field).alias(field.name) for field in fields)
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the text files under ``path`` as ``file_id, line_no, line``, where ``file_id`` is the file path.

    Large files are read in splits; line numbers are offset by the line counts of the preceding splits.
    """
    lines = materialize(_read_lines_by_split(spark, path))
    splits = lines.groupBy("file", "split").agg(
        F.min("order").alias("first"), F.count("*").alias("lines")
    )
    offset_expr = "sum(lines) OVER (PARTITION BY file ORDER BY split) - lines - first + 1 AS shift"
    lines_with_offsets = lookup_join(
        lines, splits.selectExpr("file", "split", offset_expr), ["file", "split"]
    )
    return lines_with_offsets.selectExpr(
        "file AS file_id", "order + shift AS line_no", "line"
    )


def write_lines(lines: DataFrame, path: str) -> None:
    """Write one text file per ``file_id``. A null or missing first line is written as an empty line."""
    headerless_files = (
        lines.groupBy("file_id")
        .agg(F.expr("bool_or(line_no = 1) AS headed"))
        .filter("NOT headed")
    )
    all_lines = lines.unionByName(
        headerless_files.selectExpr("file_id", "1L AS line_no"),
        allowMissingColumns=True,
    )
    sorted_lines = all_lines.repartition("file_id").sortWithinPartitions(
        "file_id", F.col("line_no") != 1, "line_no"
    )
    sorted_lines.selectExpr("file_id", "nvl(line, '')").write.mode(
        "overwrite"
    ).partitionBy("file_id").text(path)


def _read_lines_by_split(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its ``file``, its ``split`` offset, and an ``order`` that is consecutive per split."""
    return spark.read.text(path, lineSep="\n", recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS order",
        "value AS line",
    )


def _read_headers(spark: SparkSession, path: str, separator: str) -> DataFrame:
    first_lines = (
        _read_lines_by_split(spark, path)
        .groupBy("file")
        .agg(F.expr("min_by(line, (split, order)) AS line"))
    )
    column_names = split_record(
        F.replace(strip_byte_order_mark(F.col("line")), F.lit(separator), F.lit(","))
    )
    return materialize(first_lines.select("file", column_names.alias("header")))
