"""Tests that cosine similarity search matches the brute-force result under every execution strategy."""

import random

import pytest

from tastemill.axes import SONG, USER
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.similarity import (
    nearest_neighbors,
    build_neighbor_table,
    find_similar_pairs,
    decode_pair_ids,
)
from tastemill.operators.staged_matrix import compute_cosine_matrix, normalize
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import create_pairs_df, collect_sorted_rows


def collect_nearest_neighbors(matrix, axis, k, **options):
    return collect_sorted_rows(
        build_neighbor_table(
            matrix, axis, nearest_neighbors(matrix, axis, k, **options)
        ).drop("shared")
    )


def brute_force_neighbors(pairs, axis, k):
    oriented_pairs = pairs if axis == USER else brute_force.transpose_pairs(pairs)
    return brute_force.units_to_scores(
        brute_force.rank_top_n(brute_force.compute_cosines(oriented_pairs), k)
    )


@pytest.mark.parametrize(
    ("axis", "weighted", "k", "crowd_size", "heavy_degree"),
    [
        (USER, False, 5, None, 2048),
        (USER, False, 5, None, 10),
        (USER, False, 5, 12, 10),
        (USER, False, 5, 125, 2048),
        (USER, False, 30, 1, 2048),
        (USER, True, 4, 6, 30),
        (SONG, False, 5, 8, 20),
        (SONG, False, 3, 1, 2048),
        (SONG, True, 20, 3, 2048),
        (SONG, True, 1, 50, 2048),
    ],
)
def test_nearest_neighbors_are_exact(
    spark, axis, weighted, k, crowd_size, heavy_degree
):
    pairs = brute_force.make_skewed_pairs(k, weighted=weighted)
    matrix = InteractionMatrix.of(create_pairs_df(spark, pairs))
    actual = collect_nearest_neighbors(
        matrix, axis, k, crowd_size=crowd_size, heavy_degree=heavy_degree
    )
    assert actual == brute_force_neighbors(pairs, axis, k)


def test_search_filters_by_node_subset_and_min_similarity(spark):
    pairs = brute_force.make_skewed_pairs(2)
    matrix = InteractionMatrix.of(create_pairs_df(spark, pairs))
    nodes_df = matrix.ids[USER].filter("id LIKE '%7'").selectExpr("code AS node")
    expected = [
        row
        for row in brute_force_neighbors(pairs, USER, 6)
        if row[0].endswith("7") and row[2] >= 0.5
    ]
    assert (
        collect_nearest_neighbors(
            matrix, USER, 6, nodes=nodes_df, at_least=0.5, crowd_size=10
        )
        == expected
    )


def test_ties_between_identical_users_can_exclude_self_from_top_k(spark):
    matrix = InteractionMatrix.of(
        create_pairs_df(spark, [(user, "song", 1) for user in "abc"])
    )
    assert [row[:2] for row in collect_nearest_neighbors(matrix, USER, 2)] == [
        (user, neighbor) for user in "abc" for neighbor in "ab"
    ]


@pytest.mark.parametrize(
    ("threshold", "crowd_size"), [(0.5, None), (0.5, 10), (0.3, 1), (1.0, 10)]
)
def test_threshold_search_finds_all_similar_pairs(spark, threshold, crowd_size):
    pairs = brute_force.make_skewed_pairs(3)
    matrix = InteractionMatrix.of(create_pairs_df(spark, pairs))
    similar_pairs_df = decode_pair_ids(
        matrix, USER, find_similar_pairs(matrix, USER, threshold, crowd_size=crowd_size)
    )
    all_neighbors = brute_force_neighbors(pairs, USER, len(pairs))
    assert collect_sorted_rows(similar_pairs_df, "user1", "user2") == [
        (a, b) for a, b, cosine, _ in all_neighbors if a < b and cosine >= threshold
    ]


def test_full_cosine_matrix_matches_brute_force_for_users(spark):
    pairs = brute_force.make_skewed_pairs(5, weighted=True)
    cosines_df = compute_cosine_matrix(
        create_pairs_df(spark, pairs).toDF("user_index", "song_index", "obs"), USER
    )
    all_neighbors = brute_force_neighbors(pairs, USER, len(pairs))
    assert collect_sorted_rows(cosines_df.drop("shared")) == [
        (a, b, pytest.approx(cosine, abs=1e-9)) for a, b, cosine, _ in all_neighbors
    ]


@pytest.mark.parametrize("weight", [5e-324, 1e-200, 1e200, 1.7e308])
def test_extreme_weights_neither_underflow_nor_overflow(spark, weight):
    records = [(0, 0, weight), (1, 0, weight), (1, 1, weight), (2, 1, weight)]
    cells_df = create_local_dataframe(
        spark, records, "user_index int, song_index int, obs double"
    )
    assert collect_sorted_rows(
        normalize(cells_df, USER), "round(by_user * by_user, 9)"
    ) == [(0.5,), (0.5,), (1,), (1,)]
    assert collect_sorted_rows(
        compute_cosine_matrix(cells_df, SONG).filter("song1 < song2"),
        "round(similarity, 9)",
    ) == [(0.5,)]


def test_hot_feature_pruning_is_exact_with_fractional_weights(spark):
    rng = random.Random(1)
    pairs = [
        (*pair[:2], rng.choice([1.0, 1.25, 1.5, 3.75]))
        for pair in brute_force.make_skewed_pairs(1)
    ]
    matrix = InteractionMatrix.of(
        create_local_dataframe(
            spark, pairs, "msno string, song_id string, weight double"
        )
    )
    assert collect_nearest_neighbors(
        matrix, USER, 5, crowd_size=8
    ) == brute_force_neighbors(pairs, USER, 5)


def test_song_played_by_all_users_does_not_cause_join_explosion(spark):
    """A self-join would produce ten billion rows here."""
    users_df = spark.range(100_000).selectExpr("lpad(id, 6, '0') AS msno", "id")
    pairs_df = users_df.selectExpr(
        "msno", "explode(array('hit', concat('shared by two ', id DIV 2))) AS song_id"
    )
    matrix = InteractionMatrix.of(materialize(pairs_df))
    neighbors_df = materialize(
        build_neighbor_table(matrix, USER, nearest_neighbors(matrix, USER, 4))
    )
    assert neighbors_df.count() == 400_000
    assert collect_sorted_rows(
        neighbors_df.filter("user1 = '077777'"), "rank", "user2", "similarity"
    ) == [
        (1, "077776", 1.0),
        (2, "077777", 1.0),
        (3, "000000", 0.5),
        (4, "000001", 0.5),
    ]
