"""Test that streaming results match batch results for any arrival order and recover from mid-batch failures."""

from pathlib import Path

import pytest

from tastemill.axes import SONG, USER
from tastemill.operators.factor_model import FactorModel
from tastemill.sources import changing_tables
from tastemill.sources.tables import read_table
from tastemill.streaming import live_factors, live_factors_sql, plays, plays_sql
from tastemill.streaming.replay import replay_as_stream
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    assert_vectors_close,
    load_feedback_pairs,
    collect_sorted_rows,
    run_sql,
    stopping_at,
    collect_vectors,
)

SECOND_BATCH_ID = "0000000001"


@pytest.fixture(autouse=True)
def frequent_compaction(monkeypatch):
    monkeypatch.setattr(changing_tables, "LOOSE_ENTRIES", 2)


@pytest.fixture
def shuffled(spark, awkward_dir, workspace):
    """Return a factory that streams a table in four random micro-batches, so duplicates and late rows span batches."""

    def create_stream(table_name):
        source_df = read_table(spark, awkward_dir, table_name).selectExpr(
            "*", "timestamp_seconds(int(rand(3) * 4)) AS arrival"
        )
        stored_df = workspace.store(f"shuffled_{table_name}", source_df)
        return replay_as_stream(
            stored_df, "arrival", workspace.child(f"inbox/{table_name}"), 4
        ).drop("arrival")

    return create_stream


def drain_with_crash_and_restart(consumer_factory, stream_df, table_name):
    """Simulate a crash while writing the second batch to ``table_name``, then drain the stream with a new consumer."""
    with stopping_at(f"{table_name}/{SECOND_BATCH_ID}"):
        consumer_factory().drain(stream_df)
    consumer = consumer_factory()
    consumer.drain(stream_df)
    return consumer


def test_plays_are_ingested_exactly_once(spark, awkward_dir, workspace, shuffled):
    consumer = drain_with_crash_and_restart(
        lambda: plays.PlayIngestionConsumer(workspace),
        shuffled("listens"),
        "quarantine",
    )
    assert len(consumer.plays.names()) == 4
    assert_same_rows(consumer.result(), run_sql(plays_sql.VALID_PLAYS, awkward_dir))
    invalid_condition = "(msno != '' AND song_id != '' AND target IN (0, 1) AND played_at IS NOT NULL) IS NOT TRUE"
    rejected_df = read_table(spark, awkward_dir, "listens").filter(invalid_condition)
    assert_same_rows(consumer.quarantine.read().drop("outcome"), rejected_df)


def test_late_plays_update_daily_charts(awkward_dir, workspace, shuffled):
    consumer = drain_with_crash_and_restart(
        lambda: plays.DailyChartsConsumer(workspace), shuffled("listens"), "charts"
    )
    assert_same_rows(consumer.result(), run_sql(plays_sql.DAILY_CHARTS, awkward_dir))


def test_song_neighbors_are_updated_incrementally(awkward_dir, workspace, shuffled):
    consumer = drain_with_crash_and_restart(
        lambda: plays.SongNeighborsConsumer(workspace),
        shuffled("new_listens"),
        "neighbors",
    )
    assert consumer.index.versions() == 4
    assert_same_rows(
        consumer.result(), run_sql(plays_sql.WEEKLY_SONG_NEIGHBORS, awkward_dir)
    )


def test_each_request_is_served_or_rejected_exactly_once(
    spark, awkward_dir, workspace, shuffled
):
    model = FactorModel.load(spark, awkward_dir)
    catalog_df = read_table(spark, awkward_dir, "song_catalog")
    stream_df = shuffled("rec_requests")
    consumer = drain_with_crash_and_restart(
        lambda: live_factors.RequestServingConsumer(workspace, model, catalog_df),
        stream_df,
        "unanswered",
    )
    assert_same_rows(
        consumer.result(), run_sql(live_factors_sql.NAMED_ANSWERS, awkward_dir)
    )
    processed_ids = collect_sorted_rows(
        consumer.result().select("request_id").distinct()
    ) + collect_sorted_rows(consumer.unanswered.read(), "request_id")
    assert sorted(processed_ids) == collect_sorted_rows(
        read_table(spark, awkward_dir, "rec_requests").select("request_id").distinct()
    )


def test_requests_are_served_from_separate_model_dir(spark, awkward_dir, tmp_path):
    for filename in ("rec_requests.parquet", "song_catalog.parquet"):
        (tmp_path / filename).symlink_to(Path(awkward_dir, filename))
    responses_df = live_factors.stream_serve_als_requests(
        spark, str(tmp_path), model_dir=awkward_dir, batches=1
    )
    assert_same_rows(responses_df, run_sql(live_factors_sql.NAMED_ANSWERS, awkward_dir))


def test_plays_join_to_requests_regardless_of_arrival_order(
    spark, awkward_dir, workspace, shuffled
):
    model = FactorModel.load(spark, awkward_dir)
    stream_df = shuffled("rec_requests").unionByName(
        shuffled("new_listens"), allowMissingColumns=True
    )
    consumer = drain_with_crash_and_restart(
        lambda: live_factors.RequestPrecisionConsumer(workspace, model),
        stream_df,
        "results",
    )
    assert_same_rows(
        consumer.result(), run_sql(live_factors_sql.REQUEST_PRECISION, awkward_dir)
    )


def test_factors_are_recomputed_after_each_batch(spark, awkward_dir, workspace):
    with stopping_at(f"song_updates/{SECOND_BATCH_ID}"):
        live_factors.stream_als_update(spark, awkward_dir, workspace.folder, batches=2)
    result_df = live_factors.stream_als_update(
        spark, awkward_dir, workspace.folder, batches=2
    )

    initial_model = FactorModel.load(spark, awkward_dir)
    user_factors = collect_vectors(initial_model.vectors(USER))
    song_factors = collect_vectors(initial_model.vectors(SONG))
    history_sql = "FROM listens"
    for batch_name in workspace.child("inbox/new_listens").names():
        batch_source = f"'{workspace.path('inbox/new_listens')}/{batch_name}/*.parquet'"
        history_sql += f" UNION ALL FROM {batch_source}"
        batch_users, batch_songs, _ = map(
            set, zip(*load_feedback_pairs(awkward_dir, batch_source))
        )
        pairs = load_feedback_pairs(awkward_dir, f"({history_sql})")
        user_factors |= brute_force.solve_least_squares(
            [pair for pair in pairs if pair[0] in batch_users], song_factors
        )
        song_factors |= brute_force.solve_least_squares(
            [
                pair
                for pair in brute_force.transpose_pairs(pairs)
                if pair[0] in batch_songs
            ],
            user_factors,
        )

    updated_model = FactorModel.load(spark, workspace.path("model"))
    for axis, expected in ((USER, user_factors), (SONG, song_factors)):
        actual_df = result_df.filter(f"axis = '{axis.name}'").withColumnRenamed(
            "features", "vector"
        )
        assert_vectors_close(collect_vectors(actual_df), expected, tolerance=1e-5)
        assert_vectors_close(
            collect_vectors(updated_model.vectors(axis)), expected, tolerance=1e-5
        )
