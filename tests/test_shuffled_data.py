"""Tests for the data that full-log jobs shuffle and materialize to disk."""

from __future__ import annotations

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from tastemill.axes import SONG, USER
from tastemill.jobs import evaluation
from tastemill.operators import block_products
from tastemill.operators.factor_model import AlsSettings, FactorModel
from tastemill.operators.least_squares import AlsHalfStep
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.neighborhood import NeighborModel
from tastemill.plans.joins import JoinTiles
from tests import brute_force
from tests.helpers import get_executed_plan, create_pairs_df, collect_sorted_rows
from tests.test_similarity import collect_nearest_neighbors, brute_force_neighbors


def extract_window_lines(plan: str) -> str:
    return "".join(line for line in plan.splitlines() if "Window" in line)


def extract_aggregate_lines(plan: str) -> str:
    return "".join(line for line in plan.splitlines() if "Aggregate" in line)


def assert_two_encoded_fits_clean_up_tables(job, *args, **kwargs) -> None:
    with mock.patch.object(
        NeighborModel, "fit", side_effect=NeighborModel.fit
    ) as fit_spy:
        assert job(*args, **kwargs).count() == fit_spy.call_count == 2
    for matrix in (call.args[0] for call in fit_spy.call_args_list):
        assert dict(matrix.ids[SONG].dtypes)["id"] == "bigint"
        assert not any(
            Path(urlparse(path).path).exists() for path in matrix.cells.inputFiles()
        )


@pytest.mark.parametrize("crowd_size", [None, 8])
def test_neighbors_match_brute_force_with_many_shards_and_blocks(spark, crowd_size):
    pairs = brute_force.make_skewed_pairs(2)
    matrix = InteractionMatrix.of(create_pairs_df(spark, pairs))
    with mock.patch.multiple(
        block_products,
        CELLS_PER_SHARD=len(pairs) // 5,
        PRODUCTS_PER_BLOCK=3 * len(pairs),
    ):
        assert collect_nearest_neighbors(
            matrix, SONG, 5, crowd_size=crowd_size
        ) == brute_force_neighbors(pairs, SONG, 5)


def test_diversity_is_aggregated_before_decoding_user_ids(spark, small_dir):
    aggregate_lines = extract_aggregate_lines(
        get_executed_plan(evaluation.list_diversity(spark, small_dir))
    )
    assert "user#" in aggregate_lines and "msno" not in aggregate_lines


def test_coverage_does_not_decode_recommendations(spark, small_dir):
    with mock.patch.object(InteractionMatrix, "decode", side_effect=AssertionError):
        assert collect_sorted_rows(
            evaluation.recommendation_coverage(spark, small_dir), "model"
        ) == [("item_cf",), ("user_cf",)]


def test_matrix_from_log_matches_distinct_pairs_despite_hash_collisions(spark):
    def hash_with_first_seed_collisions(column: str, seed: int) -> str:
        return f"xxhash64({column})" if seed else f"xxhash64({column}) % 3"

    pairs = brute_force.make_skewed_pairs(4)
    log_df = create_pairs_df(
        spark, [*pairs, *pairs[:50], (None, "s1", 1), ("u1", "", 1)]
    )
    with mock.patch(
        "tastemill.operators.matrix._short_key", hash_with_first_seed_collisions
    ):
        assert collect_nearest_neighbors(
            InteractionMatrix.of_log(log_df), SONG, 4
        ) == brute_force_neighbors(pairs, SONG, 4)


def test_als_increases_block_size_before_block_count_and_solves_in_passes(spark):
    cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(20_000 * cores)
    cells_df = nodes_df.selectExpr(
        "id AS node", "1L AS degree", "0L AS feature", "1 + id % 2 AS weight"
    )
    step = AlsHalfStep.of_cells(cells_df, cores * 1_500_000, 1)
    assert step.ordinary.count == cores
    solved_df = step.solve(spark.sql("SELECT 0L AS id, array(2D) AS vector"), 1, 1.0)
    counts_df = (
        solved_df.selectExpr("id % 2 AS odd", "vector[0] AS value")
        .groupBy("odd", "value")
        .count()
    )
    assert collect_sorted_rows(counts_df) == [
        (0, pytest.approx(4 / 9), 10_000 * cores),
        (1, pytest.approx(6 / 13), 10_000 * cores),
    ]


def test_percentiles_join_each_pair_to_large_catalog_once_without_user_id(spark):
    songs_df = spark.range(70_000).selectExpr(
        "string(id) AS song_id", "array(float(id)) AS features"
    )
    users_df = spark.sql("SELECT 'u' AS msno, array(1F) AS features")
    model = FactorModel({USER: users_df, SONG: songs_df}, AlsSettings(factors=1))
    with mock.patch.object(
        JoinTiles, "apply", autospec=True, side_effect=JoinTiles.apply
    ) as apply_spy:
        assert collect_sorted_rows(
            model.percentiles(create_pairs_df(spark, [("u", "34999", 1)]))
        ) == [("u", "34999", 34999.0, 0.5)]
    left_df = apply_spy.call_args.args[0].left
    assert left_df.count() == 1 and "msno" not in left_df.columns
