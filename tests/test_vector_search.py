"""Test that broadcast and partitioned vector searches both match brute-force search."""

from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastemill.axes import SONG
from tastemill.jobs import factors_sql
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.popularity import first_unheld
from tastemill.operators.vector_search import (
    BroadcastIndex,
    PartitionedIndex,
    build_vector_index,
)
from tastemill.plans.staging import materialize
from tastemill.sources.tables import read_table, create_local_dataframe
from tests.helpers import (
    assert_same_rows,
    get_executed_plan,
    collect_sorted_rows,
    run_sql,
)

VECTOR_DIM = 4
PARTITIONED_OPTIONS = {"broadcast_bytes": 0, "region_size": 40}


def generate_edge_case_vectors(rng, count):
    """Generate vectors with widely varying norms and many ties: about a third are duplicates, and some are zero."""
    vectors = rng.integers(-20, 20, (count, VECTOR_DIM)) * rng.choice(
        [0.125, 1, 4], (count, 1)
    )
    vectors[rng.random(count) < 0.33] = [70, 60, -50, 40]
    vectors[rng.random(count) < 0.05] = 0
    return vectors


def create_vectors_df(spark, vectors, depths):
    records = [
        (f"{row_idx:05d}", vector.tolist(), int(depth))
        for row_idx, (vector, depth) in enumerate(zip(vectors, depths))
    ]
    return materialize(
        create_local_dataframe(
            spark, records, "id string, vector array<double>, depth int"
        )
    )


@pytest.mark.parametrize(
    ("options", "kind"), [({}, BroadcastIndex), (PARTITIONED_OPTIONS, PartitionedIndex)]
)
@pytest.mark.parametrize(
    "case", ["plain", "exclusions", "negative scores", "deeper than the targets"]
)
def test_search_matches_brute_force(spark, options, kind, case):
    rng = np.random.default_rng(5)
    queries = generate_edge_case_vectors(rng, 300)
    targets = generate_edge_case_vectors(rng, 5000)
    depths = rng.choice([1, 7, 60], len(queries))
    exclusion_mask = np.zeros((len(queries), len(targets)), bool)
    if case == "negative scores":
        queries = np.abs(queries)
        targets = -1 - np.abs(targets)
    elif case == "deeper than the targets":
        depths[:2] = 2**31 - 1
    elif case == "exclusions":
        exclusion_mask = rng.random(exclusion_mask.shape) < rng.choice(
            [0, 0.02, 0.999], (len(queries), 1), p=[0.3, 0.67, 0.03]
        )

    expected = []
    for query, scores in enumerate(queries @ targets.T):
        ranked_targets = np.argsort(-scores, kind="stable")
        top_k_targets = ranked_targets[~exclusion_mask[query, ranked_targets]][
            : depths[query]
        ]
        expected += [
            (f"{query:05d}", f"{target:05d}", scores[target], rank)
            for rank, target in enumerate(top_k_targets, 1)
        ]

    index = build_vector_index(
        create_vectors_df(spark, targets, np.zeros(len(targets))), VECTOR_DIM, **options
    )
    excluded_pairs = [
        (f"{query:05d}", f"{target:05d}")
        for query, target in np.argwhere(exclusion_mask)
    ]
    dirty_pairs = [*excluded_pairs[:9], (None, "00000"), ("00000", "unknown")]
    exclusions_df = (
        materialize(
            create_local_dataframe(
                spark, excluded_pairs + dirty_pairs, "query string, target string"
            )
        )
        if excluded_pairs
        else None
    )
    assert isinstance(index, kind)
    assert collect_sorted_rows(
        index.search(create_vectors_df(spark, queries, depths), exclusions_df)
    ) == sorted(expected)


def test_partitioned_search_on_saved_model_matches_reference_sql(spark, medium_dir):
    model = FactorModel.load(spark, medium_dir)
    listens_df = read_table(spark, medium_dir, "listens")
    assert_same_rows(
        model.audiences(exclude=listens_df, **PARTITIONED_OPTIONS),
        run_sql(factors_sql.SONG_AUDIENCES, medium_dir),
    )
    assert_same_rows(
        model.similar(SONG, **PARTITIONED_OPTIONS),
        run_sql(factors_sql.FACTOR_SIMILAR_SONGS, medium_dir),
    )


def test_partitioned_search_handles_empty_query_batch(spark):
    vectors_df = create_vectors_df(
        spark, generate_edge_case_vectors(np.random.default_rng(1), 200), np.ones(200)
    )
    assert (
        build_vector_index(vectors_df, VECTOR_DIM, **PARTITIONED_OPTIONS)
        .search(vectors_df.filter("id = 'nobody'"))
        .count()
        == 0
    )


@pytest.mark.parametrize("folder", ["medium_dir", "large_dir"])
def test_similar_songs_search_prunes_most_pairs_even_in_small_catalog(
    spark, request, folder
):
    model = FactorModel.load(spark, request.getfixturevalue(folder))
    with mock.patch.object(
        PartitionedIndex, "_visit", autospec=True, side_effect=PartitionedIndex._visit
    ) as visit_spy:
        model.similar(SONG)
    scored_pair_count = sum(
        call.args[1].join(call.args[2], "region").count()
        for call in visit_spy.call_args_list
    )
    assert 0 < scored_pair_count < model.directions(SONG).count() ** 2 / 2


def test_queries_resolved_by_highest_norm_targets_skip_region_scan(spark):
    rng = np.random.default_rng(2)
    vectors = generate_edge_case_vectors(rng, 3000) * 2.0 ** rng.integers(
        -3, 3, (3000, 1)
    )
    targets_df = create_vectors_df(spark, vectors, np.zeros(3000))
    queries_df = create_vectors_df(
        spark,
        generate_edge_case_vectors(rng, 200),
        rng.choice([5, 900], 200, p=[0.95, 0.05]),
    )
    exclusions_df = materialize(
        build_vector_index(targets_df, VECTOR_DIM)
        .search(queries_df)
        .filter("rank = 2")
        .select("query", "target")
    )
    with mock.patch.object(
        PartitionedIndex, "_visit", autospec=True, side_effect=PartitionedIndex._visit
    ) as visit_spy:
        result_df = build_vector_index(
            targets_df, VECTOR_DIM, broadcast_bytes=8000 * VECTOR_DIM
        ).search(queries_df, exclusions_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        build_vector_index(targets_df, VECTOR_DIM).search(queries_df, exclusions_df)
    )
    assert 0 < visit_spy.call_args_list[0].args[1].count() < 50


def test_unresolved_queries_keep_score_lower_bound_and_scan_few_regions(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(2000, VECTOR_DIM))
    vectors *= rng.uniform(1, 1.001, (2000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    targets_df = create_vectors_df(spark, vectors, np.zeros(2000))
    queries_df = create_vectors_df(spark, vectors[:50], np.full(50, 20))
    index = build_vector_index(
        targets_df, VECTOR_DIM, broadcast_bytes=8000 * VECTOR_DIM, region_size=10
    )
    with mock.patch.object(
        PartitionedIndex, "_visit", autospec=True, side_effect=PartitionedIndex._visit
    ) as visit_spy:
        assert collect_sorted_rows(index.search(queries_df)) == collect_sorted_rows(
            build_vector_index(targets_df, VECTOR_DIM).search(queries_df)
        )
    primary_probes_df, secondary_probes_df = (
        call.args[1] for call in visit_spy.call_args_list
    )
    assert (
        primary_probes_df.filter("floor > 0").count() == 50
        and secondary_probes_df.count() < 50 * 16
    )


def test_exclusions_are_shuffled_as_collision_free_hash_keys(spark):
    def hash_with_first_seed_collision(seed):
        return F.xxhash64("id") if seed else F.xxhash64("id") % 2

    vectors_df = create_vectors_df(
        spark, np.arange(1.0, 10)[:, None] * np.ones(VECTOR_DIM), np.full(9, 2)
    )
    exclusions_df = create_local_dataframe(
        spark, [("00000", "00007")], "query string, target string"
    )
    with mock.patch(
        "tastemill.operators.vector_search._target_key", hash_with_first_seed_collision
    ):
        result_df = build_vector_index(vectors_df, VECTOR_DIM).search(
            vectors_df.filter("id = '00000'"), exclusions_df
        )
    assert collect_sorted_rows(result_df, "rank", "target") == [
        (1, "00008"),
        (2, "00006"),
    ]
    assert "collect_set(key" in get_executed_plan(result_df)


def test_region_exclusions_use_collision_free_hash_keys(spark):
    def hash_with_first_seed_collision(column, seed):
        return (
            F.xxhash64(column)
            if seed
            else F.xxhash64(F.regexp_replace(column, "unknown", "00008"))
        )

    vectors_df = create_vectors_df(
        spark, np.arange(1.0, 10)[:, None] * np.ones(VECTOR_DIM), np.full(9, 2)
    )
    exclusions_df = create_local_dataframe(
        spark, [("00000", "00007"), ("00000", "unknown")], "query string, target string"
    )
    with (
        mock.patch(
            "tastemill.operators.vector_search._short_key",
            hash_with_first_seed_collision,
        ),
        mock.patch.object(
            PartitionedIndex,
            "_visit",
            autospec=True,
            side_effect=PartitionedIndex._visit,
        ) as visit_spy,
    ):
        result_df = build_vector_index(
            vectors_df, VECTOR_DIM, **PARTITIONED_OPTIONS
        ).search(vectors_df.filter("id = '00000'"), exclusions_df)
    assert collect_sorted_rows(result_df, "rank", "target") == [
        (1, "00008"),
        (2, "00006"),
    ]
    assert visit_spy.call_args.args[3].pairs.dtypes == [
        ("query_key", "bigint"),
        ("key", "bigint"),
    ]


def test_zero_vector_queries_shuffle_only_their_own_exclusions(spark):
    vectors_df = create_vectors_df(
        spark, np.arange(3.0)[:, None] * np.ones(VECTOR_DIM), np.ones(3)
    )
    exclusions_df = create_local_dataframe(
        spark, [("00000", "00000"), ("00001", "00002")], "query string, target string"
    )
    with mock.patch(
        "tastemill.operators.vector_search.first_unheld", side_effect=first_unheld
    ) as first_unheld_spy:
        result_df = build_vector_index(
            vectors_df, VECTOR_DIM, **PARTITIONED_OPTIONS
        ).search(vectors_df, exclusions_df)
    assert collect_sorted_rows(result_df, "query", "target") == [
        ("00000", "00001"),
        ("00001", "00001"),
        ("00002", "00002"),
    ]
    assert collect_sorted_rows(first_unheld_spy.call_args.args[3]) == [
        ("00000", "00000")
    ]
