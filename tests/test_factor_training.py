"""Tests for the ALS training and solver jobs, checked against NumPy reference implementations."""

import shutil
from collections import Counter, defaultdict
from itertools import islice
from pathlib import Path
from statistics import mean, median

import numpy as np
import pytest

from tastemill.axes import SONG, USER
from tastemill.jobs import (
    evaluation,
    evaluation_sql,
    factors,
    ingestion_sql,
    inputs_sql,
)
from tastemill.operators.factor_model import AlsSettings, FactorModel
from tastemill.operators.least_squares import AlsHalfStep
from tastemill.operators.segments import segment_vectors
from tastemill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    assert_vectors_close,
    load_feedback_pairs,
    get_file_mtimes,
    create_pairs_df,
    collect_sorted_rows,
    run_sql_rows,
    stopping_at,
    collect_vectors,
)


def assert_good_fit(pairs, model):
    """Assert that user factors are optimal given the song factors and the loss drops at least 90% as much as in a reference fit."""
    user_vectors = collect_vectors(model.vectors(USER))
    song_vectors = collect_vectors(model.vectors(SONG))
    assert_vectors_close(
        user_vectors,
        brute_force.solve_least_squares(pairs, song_vectors),
        tolerance=1e-3,
    )
    baseline_loss = sum(1 + weight for _, _, weight in pairs)
    reference_reduction = baseline_loss - brute_force.factor_loss(
        pairs, *brute_force.fit_factors(pairs, seed=1)
    )
    assert (
        baseline_loss - brute_force.factor_loss(pairs, user_vectors, song_vectors)
        >= 0.9 * reference_reduction
    )


def components_as_vectors(df, id_col):
    components = defaultdict(list)
    for vector_id, _, value in collect_sorted_rows(df, id_col, "dim", "value"):
        components[vector_id].append(value)
    return components


def get_top_songs(user_vectors, song_vectors):
    """Return (user, song) pairs for each user's 20 highest-scoring songs, breaking ties by ascending song ID."""
    song_ids = sorted(song_vectors)
    matrix = np.array([song_vectors[song] for song in song_ids])
    rankings = (
        (user, np.argsort(-np.cumsum(matrix * x, axis=1)[:, -1], kind="stable"))
        for user, x in user_vectors.items()
    )
    return sorted(
        (user, song_ids[index]) for user, ranking in rankings for index in ranking[:20]
    )


def mean_precision_on_unseen(user_vectors, song_vectors, training_pairs, ground_truth):
    """Return mean precision@20 over all users in ``ground_truth``, excluding each user's training songs."""
    song_ids = sorted(song_vectors)
    matrix = np.array([song_vectors[song] for song in sorted(song_vectors)])
    seen_pairs, relevant_pairs = (
        {pair[:2] for pair in pairs} for pairs in (training_pairs, ground_truth)
    )
    total = 0
    for user, vector in user_vectors.items():
        unseen_songs = (
            song_ids[index]
            for index in np.argsort(-matrix @ vector, kind="stable")
            if (user, song_ids[index]) not in seen_pairs
        )
        total += mean(
            (user, song) in relevant_pairs for song in islice(unseen_songs, 20)
        )
    return total / len({user for user, _ in relevant_pairs})


def test_training_overwrites_previous_model_with_good_fit(
    spark, small_dir, medium_dir, workspace
):
    factors.als_train(spark, small_dir, workspace.folder)
    result_df = factors.als_train(spark, medium_dir, workspace.folder)
    pairs = load_feedback_pairs(medium_dir)
    saved_model = FactorModel.load(spark, workspace.folder)
    assert_good_fit(pairs, saved_model)
    for position, axis in enumerate((USER, SONG)):
        axis_df = result_df.filter(f"axis = '{axis.name}'")
        assert dict(collect_sorted_rows(axis_df, "id", "pairs")) == Counter(
            pair[position] for pair in pairs
        )
        assert_vectors_close(
            collect_vectors(axis_df.selectExpr("id", "features AS vector")),
            collect_vectors(saved_model.vectors(axis)),
        )


def test_interrupted_save_preserves_previous_model(spark, awkward_dir, workspace):
    factors.als_train(
        spark,
        awkward_dir,
        workspace.folder,
        factors=3,
        regularization=0.5,
        iterations=1,
    )
    before = collect_sorted_rows(FactorModel.load(spark, workspace.folder).recommend())
    with stopping_at("model_songs.parquet"):
        FactorModel.load(spark, awkward_dir).save(workspace)
    loaded_model = FactorModel.load(spark, workspace.folder)
    assert (
        loaded_model.settings == AlsSettings(3, 0.5, 1)
        and before
        and collect_sorted_rows(loaded_model.recommend()) == before
    )


@pytest.mark.parametrize("job", [factors.als_fold_in, factors.als_warm_start])
def test_saving_to_source_model_directory_preserves_existing_files(
    spark, awkward_dir, tmp_path, job
):
    data_dir = shutil.copytree(awkward_dir, tmp_path / "data")
    original_contents = {path: path.read_bytes() for path in data_dir.iterdir()}
    assert job(spark, str(data_dir), str(data_dir)).count() > 0
    assert all(
        path.read_bytes() == content for path, content in original_contents.items()
    )
    assert "newcomer" in collect_vectors(
        FactorModel.load(spark, str(data_dir)).vectors(USER)
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_trains_model_from_csv_files_with_different_schemas(
    spark, request, workspace, folder
):
    data_dir = request.getfixturevalue(folder)
    result_df = factors.csv_to_factor_model(spark, data_dir, workspace.folder)
    status_query_prefix = f"FROM ({ingestion_sql.PARSED_LISTEN_LINES}) WHERE status"
    pairs = load_feedback_pairs(data_dir, f"({status_query_prefix} = 'ok')")
    assert_good_fit(pairs, FactorModel.load(spark, workspace.folder))
    weights = Counter(song for _, song, weight in pairs for _ in range(weight))
    assert (
        dict(
            collect_sorted_rows(result_df.filter("axis = 'song'"), "id", "total_weight")
        )
        == weights
    )
    assert collect_sorted_rows(workspace.read("quarantine"), "status") == sorted(
        run_sql_rows(f"SELECT status {status_query_prefix} != 'ok'", data_dir)
    )


def test_promotion_publishes_higher_precision_model_and_keeps_saved_model_on_tie(
    spark, medium_dir, workspace
):
    seen_pairs = run_sql_rows(inputs_sql.distinct_pairs_sql("listens"), medium_dir)
    ground_truth = set(
        run_sql_rows(inputs_sql.distinct_pairs_sql("new_listens"), medium_dir)
    ) - set(seen_pairs)

    def compute_precision(model_dir):
        model = FactorModel.load(spark, model_dir)
        return mean_precision_on_unseen(
            collect_vectors(model.vectors(USER)),
            collect_vectors(model.vectors(SONG)),
            seen_pairs,
            ground_truth,
        )

    saved, retrained = factors.promote_als_model(
        spark, medium_dir, workspace.folder
    ).collect()
    assert saved.mean_precision == pytest.approx(compute_precision(medium_dir))
    reference_fits = (
        brute_force.fit_factors(load_feedback_pairs(medium_dir), seed)
        for seed in range(3)
    )
    assert retrained.mean_precision == pytest.approx(
        median(
            mean_precision_on_unseen(*fit, seen_pairs, ground_truth)
            for fit in reference_fits
        ),
        0.2,
    )
    assert (
        retrained.published
        == (retrained.mean_precision > saved.mean_precision)
        != saved.published
    )
    assert compute_precision(workspace.folder) == pytest.approx(
        max(saved.mean_precision, retrained.mean_precision)
    )

    rerun_df = factors.promote_als_model(
        spark, medium_dir, model_dir=workspace.path("retrained")
    )
    assert collect_sorted_rows(rerun_df, "model", "hits", "published") == [
        ("retrained", retrained.hits, 0),
        ("saved", retrained.hits, 1),
    ]


def test_retrained_model_training_hit_rate_is_comparable_to_reference_fit(
    spark, medium_dir
):
    pairs = load_feedback_pairs(medium_dir)
    song_names = dict(run_sql_rows(inputs_sql.SONG_NAMES, medium_dir))
    seen_pairs = {pair[:2] for pair in pairs}
    reference_hit_rate = mean(
        pair in seen_pairs
        for pair in get_top_songs(*brute_force.fit_factors(pairs, 3))
        if pair[1] in song_names
    )
    assert (
        factors.als_retrain_recommend(spark, medium_dir)
        .selectExpr("avg(int(held))")
        .first()[0]
        >= 0.9 * reference_hit_rate
    )


@pytest.mark.parametrize("slice_size", [3, 1000])
def test_splitting_hot_keys_does_not_change_solved_vectors(spark, slice_size):
    pairs = brute_force.make_skewed_pairs(2, weighted=True)
    user_vectors = dict(
        list(brute_force.fit_factors(pairs, seed=2, factors=3)[0].items())[5:]
    )
    fixed_df = create_local_dataframe(
        spark, list(user_vectors.items()), "id string, vector array<double>"
    )
    solved_df = AlsHalfStep.of_pairs(
        create_pairs_df(spark, pairs), SONG, fixed_df, slice_size
    ).solve(fixed_df, 3, 0.01)
    assert_vectors_close(
        collect_vectors(solved_df),
        brute_force.solve_least_squares(
            brute_force.transpose_pairs(pairs), user_vectors
        ),
    )


def test_retrained_recommendations_match_saved_factors(spark, awkward_dir, workspace):
    recommendations = collect_sorted_rows(
        factors.als_retrain_recommend(spark, awkward_dir, workspace.folder, n=7)
    )
    saved_model = FactorModel.load(spark, workspace.folder)
    user_vectors = collect_vectors(saved_model.vectors(USER))
    song_vectors = collect_vectors(saved_model.vectors(SONG))
    song_names = dict(run_sql_rows(inputs_sql.SONG_NAMES, awkward_dir))
    seen_pairs = {pair[:2] for pair in load_feedback_pairs(awkward_dir)}
    expected_top_n = brute_force.rank_top_n(
        {
            user: {song: x @ y for song, y in song_vectors.items()}
            for user, x in user_vectors.items()
        },
        7,
    )
    assert recommendations == [
        (
            user,
            song,
            song_names[song],
            (user, song) in seen_pairs,
            pytest.approx(score),
            rank,
        )
        for user, song, score, rank in expected_top_n
        if song in song_names
    ]
    served_df = factors.als_saved_recommend(
        spark, awkward_dir, n=7, users="venue", model_dir=workspace.folder
    )
    assert collect_sorted_rows(served_df, "song_id", "rank") == [
        (row[1], row[5]) for row in recommendations if row[0] == "venue"
    ]


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_fold_in_solves_new_users_and_preserves_existing_users(
    spark, request, workspace, folder
):
    data_dir = request.getfixturevalue(folder)
    saved_model = FactorModel.load(spark, data_dir)
    user_vectors = collect_vectors(saved_model.vectors(USER))
    song_vectors = collect_vectors(saved_model.vectors(SONG))
    pairs = [
        pair
        for pair in load_feedback_pairs(data_dir, "new_listens")
        if pair[0] not in user_vectors and pair[1] in song_vectors
    ]
    expected = brute_force.solve_least_squares(pairs, song_vectors)

    result_df = factors.als_fold_in(spark, data_dir, workspace.folder)
    assert_vectors_close(components_as_vectors(result_df, "msno"), expected)
    assert dict(collect_sorted_rows(result_df, "msno", "pairs")) == Counter(
        pair[0] for pair in pairs
    )
    extended_model = FactorModel.load(spark, workspace.folder)
    assert_vectors_close(
        collect_vectors(extended_model.vectors(USER)),
        user_vectors | expected,
        tolerance=1e-6,
    )
    assert set(
        collect_sorted_rows(saved_model.tables[USER], "msno", "user_index")
    ) <= set(collect_sorted_rows(extended_model.tables[USER], "msno", "user_index"))


def test_warm_start_resumes_from_checkpoint_and_matches_reference(
    spark, awkward_dir, workspace
):
    with stopping_at("iteration_3_songs"):
        factors.als_warm_start(spark, awkward_dir, workspace.folder)
    (last_checkpoint,) = Path(workspace.folder).glob("progress/*/iteration_3_users")
    checkpoint_mtimes = get_file_mtimes(last_checkpoint)
    result_df = factors.als_warm_start(spark, awkward_dir, workspace.folder)
    assert checkpoint_mtimes and get_file_mtimes(last_checkpoint) == checkpoint_mtimes

    pairs = load_feedback_pairs(awkward_dir, inputs_sql.COMBINED_LOGS)
    initial_song_vectors = collect_vectors(
        FactorModel.load(spark, awkward_dir).vectors(SONG)
    )
    expected = brute_force.run_als_iterations(
        pairs,
        {song: initial_song_vectors.get(song, np.zeros(10)) for _, song, _ in pairs},
    )
    for axis, vectors in zip((USER, SONG), expected):
        assert_vectors_close(
            components_as_vectors(result_df.filter(f"axis = '{axis.name}'"), "id"),
            vectors,
        )
        stored_df = FactorModel.load(spark, workspace.folder).vectors(axis)
        assert_vectors_close(collect_vectors(stored_df), vectors, tolerance=1e-5)


def test_cohort_precision_matches_saved_model(spark, medium_dir, workspace):
    result = collect_sorted_rows(
        evaluation.evaluate_als(spark, medium_dir, workspace.folder)
    )
    saved_model = FactorModel.load(spark, workspace.folder)
    recommendations = get_top_songs(
        collect_vectors(saved_model.vectors(USER)),
        collect_vectors(saved_model.vectors(SONG)),
    )
    assert (
        collect_sorted_rows(factors.als_top_n(spark, medium_dir), "msno", "song_id")
        == recommendations
    )
    ground_truth = {
        pair[:2]
        for pair in run_sql_rows(inputs_sql.distinct_pairs_sql("listens"), medium_dir)
    }
    recommendation_counts = Counter(user for user, _ in recommendations)
    hits = Counter(pair[0] for pair in recommendations if pair in ground_truth)
    cohort = sorted(
        run_sql_rows(f"{inputs_sql.WITH_PAIRS} FROM {inputs_sql.COHORT}", medium_dir)
    )
    mean_precision = pytest.approx(mean(hits[user] / 20 for _, user in cohort))
    assert result == [
        (draw, user, recommendation_counts[user], hits[user] / 20, mean_precision)
        for draw, user in cohort
    ]

    training_pairs = load_feedback_pairs(
        medium_dir, f"(FROM listens WHERE {inputs_sql.IN_TRAINING})"
    )
    reference_hits = Counter(
        pair[0]
        for pair in get_top_songs(*brute_force.fit_factors(training_pairs, 5))
        if pair in ground_truth
    )
    assert result[0][-1] >= 0.6 * mean(reference_hits[user] / 20 for _, user in cohort)


def test_model_comparison_on_unseen_songs_matches_reference(spark, medium_dir):
    result = evaluation.compare_models_unseen(spark, medium_dir).first()
    for model, *_, precision in run_sql_rows(evaluation_sql.MEAN_PRECISION, medium_dir):
        assert result[model] == pytest.approx(precision)
    ground_truth = run_sql_rows(inputs_sql.distinct_pairs_sql("listens"), medium_dir)
    training_pairs = load_feedback_pairs(
        medium_dir, f"(FROM listens WHERE {inputs_sql.IN_TRAINING})"
    )
    reference_fits = (
        brute_force.fit_factors(training_pairs, seed) for seed in range(3)
    )
    assert result.als == pytest.approx(
        median(
            mean_precision_on_unseen(*fit, training_pairs, ground_truth)
            for fit in reference_fits
        ),
        rel=0.3,
    )


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_taste_segments_converge_with_no_empty_clusters(
    spark, request, workspace, folder
):
    data_dir = request.getfixturevalue(folder)
    user_ids, segments, distances = map(
        np.array,
        zip(
            *collect_sorted_rows(
                factors.user_taste_segments(spark, data_dir, workspace.folder)
            )
        ),
    )
    user_vectors = collect_vectors(FactorModel.load(spark, data_dir).vectors(USER))
    unit_vectors = {
        user: x / np.linalg.norm(x) for user, x in user_vectors.items() if x.any()
    }
    assert list(user_ids) == sorted(unit_vectors) and set(segments) == set(range(8))
    points = np.array([unit_vectors[user] for user in user_ids])
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(8)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(user_ids)), segments], atol=1e-9
    )
    np.testing.assert_allclose(
        [centroid for _, centroid in collect_sorted_rows(workspace.read("centres"))],
        centroids,
        atol=1e-9,
    )
    assert (centroid_distances.argmin(axis=1) == segments).mean() >= 0.98


@pytest.mark.parametrize("different", [1, 3, 8])
def test_each_distinct_vector_gets_own_segment_when_at_most_k(spark, different):
    points_df = spark.range(3000).selectExpr(
        "string(id) AS id", f"array(0.1D, least(id, {different - 1}) / 7D) AS vector"
    )
    assignments_df = segment_vectors(points_df, 2, 8).members
    assert assignments_df.selectExpr(
        "count(DISTINCT segment)", "max(distance) < 1e-9"
    ).first() == (different, True)
