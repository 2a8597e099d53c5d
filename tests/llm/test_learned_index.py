"""Test the learned index against brute-force nearest neighbor search."""

import numpy as np
import pytest

from tastemill.llm import queries
from tastemill.llm.learned_index import LearnedIndex, nearest_neighbors
from tastemill.llm.partition_router import Router, partition_graph, build_knn_graph
from tastemill.sources.tables import read_table, create_local_dataframe
from tests.helpers import collect_sorted_rows


def create_embeddings_df(spark, records):
    df = create_local_dataframe(spark, records, "vec_id bigint, embedding array<float>")
    return df.selectExpr("*", "0 AS id", "0 AS vector", "0 AS partition", "0 AS score")


def generate_clustered_vectors(count):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(40, 16))[rng.integers(40, size=count)] + rng.normal(
        0, 0.25, (count, 16)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def brute_force_neighbors(ids, vectors, query_ids, k):
    for query in np.flatnonzero(np.isin(ids, query_ids)):
        scores = np.cumsum(vectors * vectors[query], axis=1)[:, -1]
        top_k = [row for row in np.lexsort((ids, -scores))[: k + 1] if row != query][:k]
        yield from (
            (ids[query], rank, ids[row], scores[row])
            for rank, row in enumerate(top_k, 1)
        )


def test_recall_is_at_least_90_percent_with_exact_scores(spark, large_dir):
    ids, vectors = map(
        np.array,
        zip(
            *collect_sorted_rows(
                read_table(spark, large_dir, "embeddings"), "vec_id", "embedding"
            )
        ),
    )
    expected = list(brute_force_neighbors(ids, vectors, ids[ids % 20 == 0], 20))
    actual = collect_sorted_rows(
        queries.nearest_embeddings(spark, large_dir),
        "query_id",
        "rank",
        "vec_id",
        "score",
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) >= 0.9 * len(expected)


def test_probing_all_partitions_is_exact_with_ties_invalid_rows_and_skew(spark):
    vectors = (
        generate_clustered_vectors(14_000)
        * np.random.default_rng(0).choice([0.5, 1, 3], (14_000, 1))
    ).astype(np.float32)
    vectors[::3] = vectors[0]
    ones = [1.0] * 15
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
        ones,
    ]
    records = [
        *enumerate(vectors.tolist()),
        *enumerate(invalid_vectors, 14_000),
        (None, [9.0] * 16),
        (1, vectors[1].tolist()),
    ]
    embeddings_df = create_embeddings_df(spark, records)
    index = LearnedIndex.build(embeddings_df, partitions=5, sample_size=500)
    neighbors_df = index.search(
        embeddings_df.filter("vec_id < 12 OR vec_id >= 14000"), k=7, probes=5
    )
    assert collect_sorted_rows(neighbors_df) == list(
        brute_force_neighbors(np.arange(14_000), vectors.astype(float), range(12), 7)
    )


@pytest.mark.parametrize("count", [0, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    embeddings_df = create_embeddings_df(
        spark, list(enumerate(generate_clustered_vectors(count).tolist()))
    )
    actual = collect_sorted_rows(
        nearest_neighbors(embeddings_df, embeddings_df, 20), "query_id", "vec_id"
    )
    assert actual == [
        (query, neighbor)
        for query in range(count)
        for neighbor in range(count)
        if query != neighbor
    ]


def test_save_and_load_preserves_search_results(spark, tmp_path):
    embeddings_df = create_embeddings_df(
        spark, list(enumerate(generate_clustered_vectors(300).tolist()))
    )
    index = LearnedIndex.build(embeddings_df)
    index.save(str(tmp_path / "index"))
    actual = collect_sorted_rows(
        LearnedIndex.load(spark, str(tmp_path / "index")).search(
            embeddings_df, k=10, probes=2
        )
    )
    assert actual and actual == collect_sorted_rows(
        index.search(embeddings_df, k=10, probes=2)
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    graph = build_knn_graph(generate_clustered_vectors(2003), 10)
    partition_ids = partition_graph(graph, 12, np.random.default_rng(0))
    assert np.ptp(np.bincount(partition_ids, minlength=12)) <= 1
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.8


def test_few_probes_give_high_recall_for_unseen_clustered_vectors():
    vectors = generate_clustered_vectors(4000)
    routes = Router.fit(vectors[:2000], 32, seed=1).route(vectors, 3)
    neighbor_partitions = routes[build_knn_graph(vectors, 10), 0]
    assert (neighbor_partitions[2000:, :, None] == routes[2000:, None, :]).any(
        axis=2
    ).mean() > 0.95
