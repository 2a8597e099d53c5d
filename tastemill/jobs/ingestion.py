"""Ingestion jobs that parse, validate, upsert and export listen logs and song catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.operators.interactions import ROW_OUTCOME, raise_on_invalid_rows
from tastemill.operators.upserts import CatalogTable, PairTable
from tastemill.plans.parallel import map_concurrently, run_concurrently
from tastemill.plans.staging import materialize
from tastemill.sources.changing_tables import VersionedTable
from tastemill.sources.deliveries import parse_catalog_lines, parse_listen_lines
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import Workspace


def read_listen_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV listen logs by header name and return each line's status and values.

    Writes valid lines to the typed table ``plays`` and invalid lines, with their raw text, to ``quarantine``.
    """
    parsed_df = parse_listen_lines(read_table(spark, data_dir, "listen_lines"))
    return _quarantine_invalid_lines(
        parsed_df, Workspace.open(spark, output_dir), "plays"
    )


def read_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse raw CSV catalogs by header name, preserving song names verbatim.

    Writes valid lines to the typed table ``songs`` and invalid lines, with their raw text, to ``quarantine``.
    """
    parsed_df = parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))
    return _quarantine_invalid_lines(
        parsed_df, Workspace.open(spark, output_dir), "songs"
    )


def export_catalog_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export song ids and names to the CSV directory ``catalog`` and read them back; empty strings become null."""
    catalog_df = read_table(spark, data_dir, "song_catalog")
    export_df = catalog_df.selectExpr(
        "nullif(song_id, '') AS song_id", "nullif(name, '') AS name"
    )
    return Workspace.open(spark, output_dir).store_csv("catalog", export_df)


def validate_listens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Count the valid, invalid and duplicate rows in each daily batch.

    Writes valid rows to ``valid_listens`` and invalid rows, with their validation outcome, to ``quarantine``.
    If ``strict``, any invalid row fails the job before anything is written.
    """
    workspace = Workspace.open(spark, output_dir)
    validated_df = read_table(spark, data_dir, "listens").selectExpr(
        "*", f"{ROW_OUTCOME} AS outcome"
    )
    if strict:
        raise_on_invalid_rows(
            validated_df.filter("outcome != 'ok'"), "The log has unusable rows"
        )
    run_concurrently(
        spark,
        lambda: workspace.store(
            "valid_listens", validated_df.filter("outcome = 'ok'").drop("outcome")
        ),
        lambda: workspace.store("quarantine", validated_df.filter("outcome != 'ok'")),
    )
    return (
        validated_df.groupBy(*validated_df.columns)
        .agg(F.expr("count(*) AS copies"))
        .groupBy("loaded_on", "outcome")
        .agg(F.expr("sum(copies) AS n_rows"), F.expr("sum(copies - 1) AS n_repeats"))
    )


def upsert_listens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Initialize a stored pair table from ``listens``, upsert ``new_listens`` by load date, and return the table.

    Rerunning on the same directory skips dates that have already been merged.
    """
    table = PairTable(Workspace.open(spark, output_dir))
    new_listens_df = read_table(spark, data_dir, "new_listens")
    _, load_date_rows = run_concurrently(
        spark,
        lambda: table.start(read_table(spark, data_dir, "listens")),
        new_listens_df.select("loaded_on").distinct().collect,
    )
    map_concurrently(
        spark,
        [row.loaded_on for row in load_date_rows],
        lambda day: table.merge_day(new_listens_df, day),
    )
    table.compact()
    change_expr = "CASE merged_plays WHEN 0 THEN 'unchanged' WHEN plays THEN 'inserted' ELSE 'updated' END AS change"
    return table.read().selectExpr("* EXCEPT (merged_plays)", change_expr)


def upsert_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert raw CSV catalog files into the stored ``catalog`` table, keeping the latest name for each song.

    Invalid lines are written to ``quarantine``.
    """
    workspace = Workspace.open(spark, output_dir)
    table = CatalogTable(VersionedTable(workspace.child("catalog")))
    _, parsed_df = run_concurrently(
        spark,
        lambda: table.start(read_table(spark, data_dir, "song_catalog")),
        lambda: materialize(
            parse_catalog_lines(read_table(spark, data_dir, "catalog_lines"))
        ),
    )
    run_concurrently(
        spark,
        lambda: table.merge(parsed_df.filter("status = 'ok'")),
        lambda: workspace.store("quarantine", parsed_df.filter("status != 'ok'")),
    )
    return table.read()


def _quarantine_invalid_lines(
    parsed_df: DataFrame, workspace: Workspace, name: str
) -> DataFrame:
    parsed_df = materialize(parsed_df)
    run_concurrently(
        workspace.spark,
        lambda: workspace.store(
            name, parsed_df.filter("status = 'ok'").drop("line", "status")
        ),
        lambda: workspace.store("quarantine", parsed_df.filter("status != 'ok'")),
    )
    return parsed_df.drop("line")
