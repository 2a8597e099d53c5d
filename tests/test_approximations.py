"""Test that approximate jobs stay within their error bounds, including when approximate code paths are forced."""

from collections import Counter
from functools import partial
from statistics import mean

import numpy as np
import pytest

from tastemill.axes import SONG, USER
from tastemill.jobs import (
    evaluation,
    evaluation_sql,
    factors,
    inputs_sql,
    neighbors_sql,
    profiling,
    profiling_sql,
)
from tastemill.jobs.inputs import load_pairs
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.hit_bands import refine
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.similarity import approximate_neighbors, build_neighbor_table
from tastemill.operators.sketches import estimate_similar_pairs
from tastemill.plans.staging import materialize
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    write_listen_logs,
    collect_sorted_rows,
    run_sql,
    run_sql_rows,
)


def assert_high_neighbor_recall(neighbor_rows, data_dir):
    cosine_sql = f"{inputs_sql.WITH_PAIRS} SELECT id1, id2, units / 1e9 FROM {inputs_sql.similar_users_sql('pairs', 120)}"
    exact_similarities = {
        (user1, user2): similarity
        for user1, user2, similarity in run_sql_rows(cosine_sql, data_dir)
    }
    exact_neighbors = sorted(
        run_sql_rows(neighbors_sql.USER_NEIGHBORS, data_dir), key=lambda row: row[3]
    )
    min_similarity = {user: similarity for user, _, similarity, _ in exact_neighbors}
    assert {row[0] for row in neighbor_rows} == set(min_similarity)
    true_positives = [
        row
        for row in neighbor_rows
        if row[0] != row[1]
        and row[2] >= min_similarity[row[0]]
        and exact_similarities.get(row[:2]) == row[2]
    ]
    assert len(true_positives) >= 0.9 * sum(row[0] != row[1] for row in exact_neighbors)


def test_recall_stays_high_when_most_songs_are_hot_features(spark, medium_dir):
    matrix = InteractionMatrix.of(load_pairs(spark, medium_dir))
    neighbors_df = build_neighbor_table(
        matrix, USER, approximate_neighbors(matrix, USER, 30, crowd_size=40)
    )
    assert_high_neighbor_recall(
        collect_sorted_rows(neighbors_df.drop("shared")), medium_dir
    )


@pytest.mark.parametrize(
    "run_length, recall", [(48, 0.95), (1, 1.0)], ids=["slow_bands", "stalled_bands"]
)
def test_recall_stays_high_when_each_band_covers_few_users(
    spark, tmp_path, monkeypatch, run_length, recall
):
    # A short run length on a small log simulates the full run length on a large log.
    monkeypatch.setattr(
        "tastemill.operators.similarity.refine", partial(refine, run_length=run_length)
    )
    rng = np.random.default_rng(1)
    popularity = 1 / np.arange(1, 301)
    interactions = np.zeros((2000, 300))
    for history in interactions:
        history[
            rng.choice(
                300, rng.integers(5, 36), replace=False, p=popularity / popularity.sum()
            )
        ] = 1
    data_dir = write_listen_logs(
        tmp_path,
        [(str(user), str(song), 1) for user, song in np.argwhere(interactions)],
        [],
    )
    matrix = InteractionMatrix.of(load_pairs(spark, data_dir))
    neighbors_df = build_neighbor_table(
        matrix, USER, approximate_neighbors(matrix, USER, 30, crowd_size=4)
    ).filter("user1 != user2")
    user_ids, neighbor_ids, similarities = map(
        np.array,
        zip(
            *collect_sorted_rows(neighbors_df, "int(user1)", "int(user2)", "similarity")
        ),
    )

    exact_similarities = (
        interactions
        @ interactions.T
        / np.sqrt(np.outer(interactions.sum(axis=1), interactions.sum(axis=1)))
    )
    np.testing.assert_allclose(
        similarities, exact_similarities[user_ids, neighbor_ids], atol=1e-9
    )
    assert (
        similarities >= np.partition(exact_similarities, -30)[user_ids, -30] - 1e-9
    ).sum() / (29 * len(interactions)) >= recall


def assert_estimates_within_tolerance(estimates, exact_similarities):
    estimate_by_pair = {(id1, id2): similarity for id1, id2, similarity in estimates}
    assert len(estimate_by_pair) == len(estimates)
    assert (
        mean(
            pair in estimate_by_pair
            for pair, cosine in exact_similarities.items()
            if cosine >= 0.5
        )
        >= 0.95
    )
    assert mean(exact_similarities[pair] >= 0.4 for pair in estimate_by_pair) >= 0.95
    assert (
        mean(
            abs(exact_similarities[pair] - estimate) <= 0.1
            for pair, estimate in estimate_by_pair.items()
        )
        >= 0.95
    )


def test_similarity_estimates_are_within_tolerance_for_popular_songs(spark):
    listeners_by_song = {
        f"{song:02d}": range(300 * song, 300 * song + 400 + 900 * (song % 7))
        for song in range(70)
    }
    listeners_expr = (
        "explode(sequence(300 * id, 300 * id + 399 + 900 * (id % 7))) AS msno"
    )
    matrix = InteractionMatrix.of(
        materialize(
            spark.range(70).selectExpr("lpad(id, 2, '0') AS song_id", listeners_expr)
        )
    )
    exact_similarities = {
        (song1, song2): len(set(listeners1) & set(listeners2))
        / (len(listeners1) * len(listeners2)) ** 0.5
        for song1, listeners1 in listeners_by_song.items()
        for song2, listeners2 in listeners_by_song.items()
        if song1 < song2
    }
    assert_estimates_within_tolerance(
        collect_sorted_rows(estimate_similar_pairs(matrix, SONG, 0.5)),
        exact_similarities,
    )


def test_approx_factor_top_n_matches_exact_top_n_under_both_plans(spark, large_dir):
    model = FactorModel.load(spark, large_dir)
    min_scores = dict(
        collect_sorted_rows(model.recommend().filter("rank = 20"), "msno", "score")
    )
    no_broadcast_df = model.recommend(broadcast_bytes=0, region_size=64)
    for recommendations_df in (
        factors.approx_factor_top_n(spark, large_dir),
        no_broadcast_df,
    ):
        rows = collect_sorted_rows(
            model.score(recommendations_df.withColumnRenamed("score", "reported")),
            "msno",
            "song_id",
            "reported",
            "score",
        )
        assert Counter(user for user, _ in {row[:2] for row in rows}) == dict.fromkeys(
            min_scores, 20
        )
        assert all(reported == score for _, _, reported, score in rows)
        assert all(score >= min_scores[user] for user, _, _, score in rows)


def test_listener_estimates_are_within_tolerance_and_reuse_saved_sketches(
    spark, large_dir, workspace
):
    estimates = collect_sorted_rows(
        profiling.approx_song_listeners(spark, large_dir, workspace.folder)
    )
    exact = sorted(run_sql_rows(profiling_sql.EXACT_SONG_LISTENERS, large_dir))
    assert estimates == [
        (song, plays, pytest.approx(listeners, rel=0.05, abs=1))
        for song, plays, listeners in exact
    ]
    mtimes = get_file_mtimes(workspace.path("log_sketches"))
    assert (
        collect_sorted_rows(
            profiling.approx_song_listeners(spark, large_dir, workspace.folder)
        )
        == estimates
    )
    assert get_file_mtimes(workspace.path("log_sketches")) == mtimes


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir", "empty_dir"])
def test_percentiles_are_exact_for_small_catalog(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(evaluation_sql.EXACT_PERCENTILES, data_dir)
    assert_same_rows(evaluation.als_percentile_rank(spark, data_dir), exact)


def test_percentiles_are_exact_for_large_catalog(spark, tmp_path):
    rng = np.random.default_rng(2)
    user_factors, song_factors = (
        rng.integers(-9, 10, (count, 10)).astype(float) for count in (20, 40_000)
    )
    model_tables = {
        name: [
            (index, str(index), vector) for index, vector in enumerate(vectors.tolist())
        ]
        for name, vectors in (
            ("model_users", user_factors),
            ("model_songs", song_factors),
        )
    }
    data_dir = write_listen_logs(
        tmp_path,
        [],
        [(str(user), str(user), 1) for user in range(len(user_factors))],
        **model_tables,
    )
    exact = [
        (user, (scores > scores[user]).mean())
        for user, scores in enumerate(user_factors @ song_factors.T)
    ]
    assert (
        collect_sorted_rows(
            evaluation.als_percentile_rank(spark, data_dir), "int(msno)", "percentile"
        )
        == exact
    )


def test_sampled_percentiles_are_within_tolerance(spark, large_dir):
    model = FactorModel.load(spark, large_dir)
    pairs_df = load_pairs(spark, large_dir, "new_listens")
    exact = collect_sorted_rows(model.percentiles(pairs_df, tolerance=0))
    sampled = collect_sorted_rows(model.percentiles(pairs_df, tolerance=0.04))
    errors = [
        abs(exact_row[3] - sampled_row[3])
        for exact_row, sampled_row in zip(exact, sampled, strict=True)
    ]
    assert 0 < max(errors) <= 0.05 and mean(error <= 0.02 for error in errors) >= 0.99
