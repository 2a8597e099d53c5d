"""Look up song names in a catalog that may have duplicate, missing or conflicting entries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup_join

NON_EMPTY_NAME = "nullif(name, '')"


def get_song_names(catalog: DataFrame) -> DataFrame:
    """Return one row per catalog song with its minimum non-empty ``name``, or null if it has none."""
    return catalog.groupBy("song_id").agg(F.expr(f"min({NON_EMPTY_NAME}) AS name"))


def attach_names(
    df: DataFrame,
    catalog: DataFrame,
    *,
    on: str = "song_id",
    keep_missing: bool = False,
) -> DataFrame:
    """Insert ``name`` after the join key ``on``. Songs not in the catalog are dropped unless ``keep_missing``."""
    names = get_song_names(catalog).withColumnRenamed("song_id", on)
    insert_idx = df.columns.index(on) + 1
    joined_df = lookup_join(df, names, on, "left" if keep_missing else "inner")
    return joined_df.select(*df.columns[:insert_idx], "name", *df.columns[insert_idx:])


def find_catalog_problems(songs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the ``songs`` with missing, unnamed or duplicate catalog rows, adding ``problem`` and ``catalog_rows``."""
    catalog_stats = catalog.groupBy("song_id").agg(
        F.expr("count(*) AS catalog_rows"),
        F.expr(f"min({NON_EMPTY_NAME}) AS first_name"),
        F.expr(f"max({NON_EMPTY_NAME}) AS last_name"),
    )
    problem = """CASE WHEN catalog_rows IS NULL THEN 'missing'
                      WHEN first_name IS NULL THEN 'unnamed'
                      WHEN first_name != last_name THEN 'conflicting'
                      WHEN catalog_rows > 1 THEN 'repeated' END AS problem"""
    return (
        songs.join(catalog_stats, "song_id", "left")
        .selectExpr(
            *songs.columns, problem, "coalesce(catalog_rows, 0) AS catalog_rows"
        )
        .filter("problem IS NOT NULL")
    )
