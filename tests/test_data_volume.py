"""Test that related IDs are co-partitioned and string IDs stay out of large shuffles, without changing results."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import DataFrame, DataFrameWriter

from tastemill.axes import USER
from tastemill.jobs import evaluation, factors
from tastemill.operators import homes, interactions, least_squares, neighborhood
from tastemill.operators.crowds import HotFeatures
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.neighborhood import MODELS, NeighborModel
from tastemill.plans.staging import materialize
from tastemill.sources.tables import read_table, create_local_dataframe
from tastemill.streaming.live_factors import FactorUpdateConsumer
from tests import brute_force
from tests.helpers import (
    get_executed_plan,
    write_listen_logs,
    create_pairs_df,
    collect_sorted_rows,
)

# Synthetic data: 30 clusters of 8 users, where each user plays most of the cluster's 8 songs.
CLUSTERED_PAIRS = [
    (f"user {cluster}-{user}", f"song {cluster}-{song}", 1 + (user + song) % 2)
    for cluster in range(30)
    for user in range(8)
    for song in range(8)
    if not user * song or (cluster + user + song) % 3
]


def force_home_partitioning():
    return mock.patch.object(homes, "FEWEST_CELLS", 0)


def has_both_ids(frame: DataFrame) -> bool:
    return {("msno", "string"), ("song_id", "string")} <= set(frame.dtypes)


def count_final_stage_rows(frame: DataFrame) -> int:
    """Execute the DataFrame and return the number of rows shuffled into its final stage."""
    frame.collect()
    stage = (
        frame._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    return stage.shuffle().metrics().apply("shuffleRecordsWritten").value()


@contextmanager
def storing_both_ids(times: int) -> Iterator[None]:
    """Assert that the block writes exactly `times` Parquet tables containing both user and song string IDs."""
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=DataFrameWriter.parquet
    ) as write_spy:
        yield
    assert (
        sum(has_both_ids(call.args[0]._df) for call in write_spy.call_args_list)
        == times
    )


def test_unmatched_existing_pairs_are_filtered_before_shuffle(spark):
    new_df = create_pairs_df(spark, [CLUSTERED_PAIRS[0], ("newcomer", "song 0-0", 1)])
    with mock.patch.object(
        interactions, "subtract_pairs", side_effect=interactions.subtract_pairs
    ) as subtract_spy:
        assert collect_sorted_rows(
            interactions.find_new_pairs(new_df, create_pairs_df(spark, CLUSTERED_PAIRS))
        ) == [("newcomer", "song 0-0")]
    assert subtract_spy.call_args.args[1].count() == 1


def test_model_promotion_writes_only_ground_truth_with_string_ids(spark, awkward_dir):
    with storing_both_ids(times=1):
        assert factors.promote_als_model(spark, awkward_dir, iterations=1).count() == 2


def test_streaming_update_writes_only_micro_batch_with_string_ids(
    spark, awkward_dir, workspace
):
    history_df, batch_df = (
        read_table(spark, awkward_dir, name) for name in ("listens", "new_listens")
    )
    with storing_both_ids(times=1):
        consumer = FactorUpdateConsumer(
            workspace, FactorModel.load(spark, awkward_dir), history_df
        )
        consumer.process(batch_df, "0")
    assert collect_sorted_rows(
        consumer.result().filter("id = 'newcomer'"), "axis", "updated"
    ) == [("user", True)]


def test_retrained_recommendations_flag_hits_using_encoded_keys(spark, awkward_dir):
    with (
        mock.patch.object(
            factors, "with_hits", side_effect=factors.with_hits
        ) as with_hits_spy,
        storing_both_ids(times=0),
    ):
        assert (
            factors.als_retrain_recommend(spark, awkward_dir).filter("held").count() > 0
        )
    assert not any(map(has_both_ids, with_hits_spy.call_args.args))


def test_cluster_shares_locality_key_unless_oversized(spark, workspace):
    pairs_df = create_pairs_df(
        spark,
        CLUSTERED_PAIRS
        + [
            (f"fan {user}", f"cult {song}", 1)
            for user in range(200)
            for song in range(5)
        ],
    )
    with force_home_partitioning(), mock.patch.object(homes, "HOME_CELLS", 100):
        InteractionMatrix.of(pairs_df, workspace)
    matrix = InteractionMatrix.load(workspace)
    group_sizes_df = (
        matrix.homes.attach(matrix.seen_from(USER), USER, "node")
        .groupBy("home")
        .count()
    )
    assert collect_sorted_rows(group_sizes_df, "count(*)", "max(count) < 200") == [
        (40, True)
    ]


@pytest.mark.parametrize("name", MODELS)
def test_locality_keys_do_not_change_recommendations(spark, name):
    pairs = brute_force.make_skewed_pairs(4)
    with force_home_partitioning():
        model = NeighborModel.fit(
            InteractionMatrix.of(create_pairs_df(spark, pairs)), MODELS[name], 8
        )
    assert collect_sorted_rows(
        model.recommend(4, ballot_size=10)
    ) == brute_force.compute_neighborhood_lists(pairs, name, 8, 4)


@pytest.fixture(scope="module")
def circle_models(spark) -> tuple[NeighborModel, NeighborModel]:
    """Return the same user-based model with and without locality keys."""
    with force_home_partitioning():
        model = NeighborModel.fit(
            InteractionMatrix.of(create_pairs_df(spark, CLUSTERED_PAIRS)), USER
        )
    return model, replace(
        model, matrix=replace(model.matrix, homes=homes.LocalityKeys())
    )


def test_explanations_decode_all_three_ids_in_one_shuffle(circle_models):
    colocated_df, baseline_df = (model.explain() for model in circle_models)
    assert collect_sorted_rows(colocated_df) == collect_sorted_rows(baseline_df) != []
    assert get_executed_plan(colocated_df).split("Exchange")[0].count("Window [") == 3
    assert "SortAggregate" not in get_executed_plan(baseline_df)


def test_training_writes_no_pairs_with_string_ids(spark, awkward_dir):
    with storing_both_ids(times=0):
        assert factors.als_train(spark, awkward_dir, iterations=1).count() > 0


def test_recommendations_look_up_ids_and_names_in_one_shuffle(spark, circle_models):
    catalog_rows = [
        ("song 0-1", "Alpha"),
        ("song 0-1", "Beta"),
        ("song 0-2", None),
        (None, "Gamma"),
    ]
    catalog_df = create_local_dataframe(
        spark, catalog_rows, "song_id string, name string"
    )
    colocated_df, baseline_df = (
        model.recommend_named(catalog_df) for model in circle_models
    )
    assert collect_sorted_rows(colocated_df) == collect_sorted_rows(baseline_df)
    assert set(collect_sorted_rows(colocated_df, "song_id", "name")) == {
        ("song 0-1", "Alpha"),
        ("song 0-2", None),
    }
    assert get_executed_plan(colocated_df).split("Exchange")[0].count("Window [") == 2


def test_next_week_evaluation_uses_encoded_keys_and_includes_cold_start_users(
    spark, tmp_path
):
    history = [("A", "p", 1), ("B", "p", 1), ("B", "q", 1)]
    data_dir = write_listen_logs(
        tmp_path, history, [("A", "q", 1), ("C", "p", 1), ("D", "unknown", 1)]
    )
    precision_spy = mock.Mock(side_effect=evaluation.list_precision)
    with (
        mock.patch.object(evaluation, "list_precision", precision_spy),
        storing_both_ids(times=1),
    ):
        report_df = evaluation.evaluate_next_week(spark, data_dir)
    assert collect_sorted_rows(report_df, "model", "users", "hits") == [
        ("item_cf", 3, 1),
        ("popular", 3, 2),
    ]
    assert not any(map(has_both_ids, precision_spy.call_args.args[:3]))


def test_users_sharing_multiple_hot_songs_are_paired_once_without_aggregation(spark):
    pairs = [
        (f"user {user}", f"hit {song}", 1)
        for user in range(1, 16)
        for song in range(4)
        if user >> song & 1
    ]
    user_pairs_df = HotFeatures.of(
        InteractionMatrix.of(create_pairs_df(spark, pairs)), USER, 4, 0.1
    ).above_floor()
    overlap_counts = [
        (user1 & user2).bit_count()
        for user1 in range(1, 16)
        for user2 in range(1, user1)
        if user1 & user2
    ]
    assert collect_sorted_rows(user_pairs_df, "dot") == sorted(zip(overlap_counts))
    assert "Aggregate" not in get_executed_plan(user_pairs_df)


def test_user_history_is_shuffled_once_for_all_neighbors_in_its_cluster(circle_models):
    model = circle_models[0].keeping(6, include_self=False)
    assert model.neighbors.count() == 6 * 240
    assert count_final_stage_rows(model.coded_lists(details=["votes"])) == 2 * 240


def test_exclusions_apply_to_light_and_heavy_users_with_hub_neighbors(spark):
    pairs = brute_force.make_skewed_pairs(4)
    model = NeighborModel.fit(
        InteractionMatrix.of(create_pairs_df(spark, pairs)), USER, 8
    )
    top_five = brute_force.compute_neighborhood_lists(pairs, "user_cf", 8, 5)
    top_ranked_df = create_pairs_df(
        spark, [(user, song, 1) for user, song, _, rank in top_five if rank == 1]
    )
    expected = [
        (user, song, score, rank - 1)
        for user, song, score, rank in top_five
        if rank > 1
    ]
    assert collect_sorted_rows(model.recommend(4, exclude=top_ranked_df)) == expected
    with mock.patch.object(neighborhood, "HUB_BALLOTS", 1):
        assert (
            collect_sorted_rows(
                model.recommend(4, exclude=top_ranked_df, ballot_size=10)
            )
            == expected
        )


@pytest.mark.parametrize(("plays_per_pack", "packs"), [(1000, 2), (100, 6)])
def test_log_is_materialized_in_bounded_chunks_per_user(spark, plays_per_pack, packs):
    log_df = create_pairs_df(
        spark,
        2 * [("venue", f"song {song}", 1) for song in range(200)]
        + [("guest", "song 0", 1)],
    )
    with (
        mock.patch(
            "tastemill.operators.matrix.PLAYS_PER_PACK", plays_per_pack, create=True
        ),
        mock.patch(
            "tastemill.operators.matrix.materialize", side_effect=materialize
        ) as materialize_spy,
    ):
        matrix = InteractionMatrix.of_log(log_df)
    assert materialize_spy.call_args.args[0].count() == packs
    assert collect_sorted_rows(matrix.ids[USER], "id", "degree") == [
        ("guest", 1),
        ("venue", 200),
    ]
    assert collect_sorted_rows(
        matrix.cells, "count(*)", "count(DISTINCT user_code, song_code)"
    ) == [(201, 201)]
