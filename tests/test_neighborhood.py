"""Tests for user-based and item-based collaborative filtering, popularity recommendations and the neighbor graph."""

import pytest
from pyspark.sql import functions as F

from tastemill.axes import SONG, USER
from tastemill.operators.catalog import attach_names
from tastemill.operators.evaluation import list_precision
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.neighbor_graph import connected_components
from tastemill.operators.neighborhood import MODELS, NeighborModel
from tastemill.operators.popularity import recommend_popular
from tastemill.operators.voting import salted_join_by_user
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe
from tests import brute_force
from tests.helpers import (
    get_executed_plan,
    create_pairs_df,
    collect_sorted_rows,
    session_settings,
)

TRAINING_PAIRS = [
    (*pair, 1) for pair in ("Ap", "Aq", "Bp", "Bq", "Br", "Cp", "Cr", "Cs", "Dt")
]
HELD_OUT_PAIRS = [(*pair, 1) for pair in ("Ar", "Cq", "Es")]
HAND_COMPUTED_SCORES = {
    "user_cf": [1.224745, 0.408248, 0.666667, 1.074915],
    "item_cf": [1.316497, 0.577350, 1.284457, 1.316497],
}


@pytest.mark.parametrize("name", MODELS)
def test_worked_example(spark, name):
    recommendations_df = materialize(
        NeighborModel.fit(
            InteractionMatrix.of(create_pairs_df(spark, TRAINING_PAIRS)), MODELS[name]
        ).recommend()
    )
    expected = list(zip(["Ar", "As", "Bs", "Cq"], HAND_COMPUTED_SCORES[name]))
    assert (
        collect_sorted_rows(recommendations_df, "msno || song_id", "round(score, 6)")
        == expected
    )

    ground_truth_df = create_pairs_df(spark, TRAINING_PAIRS + HELD_OUT_PAIRS)
    for sampled_users, expected_precision in (("ABCDE", 0.3), ("ACCE", 0.625)):
        precision_df = list_precision(
            create_local_dataframe(spark, list(sampled_users), "msno string"),
            recommendations_df,
            ground_truth_df,
        )
        assert precision_df.selectExpr("avg(precision)").first()[0] == pytest.approx(
            expected_precision
        )

    catalog_df = create_local_dataframe(
        spark,
        [("p", "Alpha"), ("q", "Beta"), ("r", "Beta")],
        "song_id string, name string",
    )
    assert collect_sorted_rows(
        attach_names(recommendations_df, catalog_df), "msno", "name"
    ) == [("A", "Beta"), ("C", "Beta")]


def test_scores_use_only_nearest_other_user_when_k_is_one(spark):
    model = NeighborModel.fit(
        InteractionMatrix.of(create_pairs_df(spark, TRAINING_PAIRS)), USER
    ).keeping(1, include_self=False)
    assert collect_sorted_rows(
        model.recommend(users="A"), "song_id", "round(score, 6)"
    ) == [("r", 0.816497)]


@pytest.mark.parametrize(
    ("name", "k", "n", "ballot_size"),
    [
        ("user_cf", 150, 4, 40),
        ("user_cf", 150, 60, 40),
        ("user_cf", 8, 5, 2),
        ("item_cf", 5, 4, 10),
    ],
)
def test_recommendations_match_brute_force_with_heavy_users(
    spark, name, k, n, ballot_size
):
    pairs = brute_force.make_skewed_pairs(n)
    model = NeighborModel.fit(
        InteractionMatrix.of(create_pairs_df(spark, pairs)), MODELS[name], k
    )
    assert collect_sorted_rows(
        model.recommend(n, ballot_size=ballot_size)
    ) == brute_force.compute_neighborhood_lists(pairs, name, k, n)


def test_heavy_user_neighboring_all_users_does_not_cause_join_explosion(spark):
    """Joining the heavy user's full history to every user would produce 2.5 billion rows."""
    songs_df = spark.range(50_000).selectExpr("lpad(id, 5, '0') AS song_id")
    pairs_df = materialize(
        songs_df.selectExpr(
            "explode(array('venue', 'fan of ' || song_id)) AS msno", "song_id"
        )
    )
    recommendations_df = materialize(
        NeighborModel.fit(InteractionMatrix.of(pairs_df), USER).recommend(3)
    )
    assert recommendations_df.count() == 150_000
    assert collect_sorted_rows(
        recommendations_df.filter("msno = 'fan of 00001'"), "rank", "song_id"
    ) == [(1, "00000"), (2, "00002"), (3, "00003")]


def test_salted_join_spreads_heavy_user_across_partitions_without_aqe(spark):
    history_df = spark.range(200_000).selectExpr(
        "0L AS user", "200000L AS degree", "id AS song"
    )
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        joined_df = salted_join_by_user(
            materialize(history_df), materialize(history_df.drop("song").limit(1))
        )
        partition_sizes = [
            count
            for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 200_000 and max(partition_sizes) < 50_000


def test_recommendation_plan_uses_only_native_operators_and_equi_joins(spark):
    plan = get_executed_plan(
        NeighborModel.fit(
            InteractionMatrix.of(create_pairs_df(spark, TRAINING_PAIRS)), SONG
        ).recommend()
    )
    assert "WindowGroupLimit" in plan
    assert not any(
        node in plan for node in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


def test_popular_recommendations_find_unseen_songs_for_user_with_long_history(spark):
    pairs = [("completist", f"{song:04d}", 1) for song in range(3000)]
    pairs += [("other", song, 1) for song in ("0007", "y", "z")]
    users_df = create_local_dataframe(
        spark, [("completist",), ("stranger",)], "msno string"
    )
    assert collect_sorted_rows(
        recommend_popular(create_pairs_df(spark, pairs), users_df, 3)
    ) == [
        ("completist", "y", 1, 1),
        ("completist", "z", 1, 2),
        ("stranger", "0000", 1, 2),
        ("stranger", "0001", 1, 3),
        ("stranger", "0007", 2, 1),
    ]


@pytest.mark.parametrize("remainder", [0, 100_000])
def test_each_long_chain_forms_one_connected_component(spark, remainder):
    edges_df = (
        spark.range(3000)
        .filter("id % 1000 != 999")
        .selectExpr("id AS low", "id + 1 AS high")
    )
    components_df = connected_components(edges_df, remainder)
    sizes_df = (
        components_df.selectExpr("node DIV 1000 AS chain", "component")
        .groupBy("chain", "component")
        .count()
    )
    assert collect_sorted_rows(sizes_df, "chain", "count") == [
        (chain, 1000) for chain in range(3)
    ]
