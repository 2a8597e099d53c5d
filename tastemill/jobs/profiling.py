"""Jobs that profile the listen log and song catalog before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, SONG
from tastemill.functions.numbers import power_of_two_bucket
from tastemill.operators.catalog import attach_names, find_catalog_problems
from tastemill.operators.interactions import (
    FEEDBACK_WEIGHT,
    HAS_IDS,
    compute_degrees,
    get_distinct_pairs,
    filter_by_users,
)
from tastemill.operators.sketches import (
    build_listener_sketches,
    merge_listener_sketches,
)
from tastemill.sources.changing_tables import AppendLog
from tastemill.sources.tables import content_digest, read_table
from tastemill.sources.workspace import Workspace


def matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users and songs per power-of-two degree bucket, with the co-occurrences a naive self-join would produce."""
    return (
        get_distinct_pairs(read_table(spark, data_dir, "listens"))
        .selectExpr("stack(2, 'user', msno, 'song', song_id) AS (axis, id)")
        .groupBy("axis", "id")
        .agg(F.expr("count(*) AS degree"))
        .groupBy("axis", F.expr(f"{power_of_two_bucket('degree')} AS bucket"))
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("sum(degree) AS pairs"),
            F.expr("max(degree) AS max_degree"),
            F.expr("sum(degree * degree) AS cooccurrences"),
        )
    )


def catalog_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return played songs with missing, unnamed, conflicting or duplicate catalog entries, and their user counts."""
    song_degrees_df = compute_degrees(
        get_distinct_pairs(read_table(spark, data_dir, "listens")), SONG
    )
    problems_df = find_catalog_problems(
        song_degrees_df, read_table(spark, data_dir, "song_catalog")
    )
    return problems_df.selectExpr(
        "song_id", "problem", "pairs AS users", "catalog_rows"
    )


def user_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listening history (song names, play counts and feedback weights) of each user in ``rec_requests``."""
    histories_df = (
        read_table(spark, data_dir, "listens")
        .filter(HAS_IDS)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("count(*) AS plays"), F.expr(f"max({FEEDBACK_WEIGHT}) AS weight"))
    )
    requested_histories_df = filter_by_users(
        histories_df, read_table(spark, data_dir, "rec_requests")
    )
    return attach_names(
        requested_histories_df,
        read_table(spark, data_dir, "song_catalog"),
        keep_missing=True,
    )


def approx_song_listeners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each song's exact play count and approximate distinct listeners across the log and all ingested batches.

    ``listens`` is aggregated once into ``log_sketches``; later runs on the same directory do not rescan it.
    Each distinct ``new_listens`` batch is appended to ``delivery_sketches``; replaying a batch is a no-op.
    """
    workspace = Workspace.open(spark, output_dir)
    new_listens_df = read_table(spark, data_dir, "new_listens")
    base_sketches_df = workspace.store_once(
        "log_sketches",
        lambda: build_listener_sketches(read_table(spark, data_dir, "listens")),
    )
    batch_log = AppendLog(
        workspace.child("delivery_sketches"),
        "song_id string, plays bigint, sketch binary",
    )
    batch_log.add(
        content_digest(new_listens_df), build_listener_sketches(new_listens_df)
    )
    merged_sketches_df = merge_listener_sketches(
        base_sketches_df.unionByName(batch_log.read())
    )
    return merged_sketches_df.selectExpr(
        "song_id", "plays", "hll_sketch_estimate(sketch) AS listeners"
    )
