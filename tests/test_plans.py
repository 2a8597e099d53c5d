"""Tests that the join, ranking and staging helpers return correct results and spread hot keys across partitions."""

from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tastemill.axes import SONG
from tastemill.functions.numbers import parse_index, to_fixed_point
from tastemill.jobs.inputs import load_pairs
from tastemill.operators.catalog import attach_names
from tastemill.operators.dictionaries import build_dictionary
from tastemill.operators.interactions import filter_by_users
from tastemill.plans.joins import (
    join_top_ranked,
    apply_bloom_filter,
    salted_lookup_join,
    sized_lookup,
    tiled_join,
)
from tastemill.plans.parallel import run_concurrently
from tastemill.plans.ranking import hash_sample, with_group_row_number, top_k
from tastemill.plans.staging import (
    SHARED_DIR_CONFIG_KEY,
    map_sequentially,
    materialize,
    materialize_all,
    scratch_scope,
    get_shared_dir,
)
from tastemill.sources.tables import read_table, create_local_dataframe
from tests.helpers import get_executed_plan, collect_sorted_rows, session_settings

MANY_PARTITIONS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "23",
}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def test_dictionary_matches_string_indexer_across_many_partitions(spark, small_dir):
    pairs_df = load_pairs(spark, small_dir)
    with session_settings(spark, MANY_PARTITIONS_CONF):
        dictionary = collect_sorted_rows(
            build_dictionary(pairs_df, SONG), "song_index", "song_id"
        )
    assert dictionary == list(
        enumerate(
            StringIndexer(inputCol="song_id", outputCol="index").fit(pairs_df).labels
        )
    )


def test_group_row_numbers_and_top_k_match_window_function_across_partitions(spark):
    df = spark.range(3000).selectExpr("least(id % 10, 2) AS key", "id")
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_rows = collect_sorted_rows(
            with_group_row_number(df, ["key"], [F.desc("id")], "place", start=1)
        )
        top_k_rows = collect_sorted_rows(top_k(df, ["key"], [F.desc("id")], 2000))
    assert numbered_rows == collect_sorted_rows(
        df, "*", "row_number() OVER (PARTITION BY key ORDER BY id DESC)"
    )
    assert top_k_rows == [row for row in numbered_rows if row[2] <= 2000]


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left_df = spark.range(4000).selectExpr("if(id < 3000, 0, id) AS key", "id AS a")
    joined_df = tiled_join(left_df, left_df.withColumnRenamed("a", "b"), ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 3000 * 3000 + 1000
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salted_lookup_join_spreads_hot_key_without_aqe(spark):
    fact_df = spark.range(60_000).selectExpr("if(id < 50000, 0, id) AS key", "id")
    dimension_df = spark.range(0, 60_000, 2).selectExpr("id AS key", "true AS found")
    with session_settings(
        spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        by_partition = salted_lookup_join(
            fact_df, dimension_df, "key", "id", "left"
        ).groupBy(F.spark_partition_id())
        _, partition_sizes, match_counts = zip(
            *by_partition.agg(F.count("*"), F.count("found")).collect()
        )
    assert (sum(partition_sizes), sum(match_counts)) == (60_000, 55_000) and max(
        partition_sizes
    ) < 12_000


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    fact_df = spark.range(100_000)
    keys_df = spark.range(0, 100_000, 100)
    retained_ids = [
        row_id
        for (row_id,) in collect_sorted_rows(
            apply_bloom_filter(fact_df, keys_df, "id", words=256)
        )
    ]
    assert set(range(0, 100_000, 100)) <= set(retained_ids) and len(retained_ids) < 2500


@pytest.mark.parametrize("how", ["inner", "left"])
def test_sized_lookup_matches_plain_join_at_any_size(spark, how):
    fact_df = spark.range(3000).selectExpr(
        "nullif(if(id < 1000, 0, id), 2000) AS key", "id"
    )
    dimension_df = spark.range(900).selectExpr("id div 2 * 5 AS key", "id AS value")
    for size_bytes in (0, 2**40):
        joined_df = sized_lookup(
            fact_df, dimension_df, "key", "id", how, measured_bytes=size_bytes
        )
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            fact_df.join(dimension_df, "key", how)
        )


def test_join_top_ranked_returns_ranks_up_to_each_depth(spark):
    depths = [-1, 0, 1, 32, 33, 64, 65, 2**31 - 1]
    depths_df = create_local_dataframe(
        spark, list(zip(depths, depths)), "taker int, depth int"
    )
    joined_df = join_top_ranked(depths_df, spark.range(1, 101).toDF("rank"))
    assert collect_sorted_rows(joined_df) == [
        (depth, rank) for depth in depths for rank in range(1, min(depth, 100) + 1)
    ]


def test_attach_names_uses_aqe_skew_join_for_hot_song(spark):
    recommendations_df = spark.range(200_000).selectExpr(
        "id", "string(if(id % 20 = 0, id % 999, 0)) AS song_id"
    )
    catalog_df = spark.range(999).selectExpr("string(id) AS song_id", "'name' AS name")
    with session_settings(
        spark, SKEW_JOIN_CONF | {"spark.sql.adaptive.forceOptimizeSkewedJoin": "false"}
    ):
        assert "skew=true" in get_executed_plan(
            attach_names(recommendations_df, catalog_df)
        )


def test_single_user_filter_is_pushed_down_to_scan(spark, small_dir):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            filter_by_users(read_table(spark, small_dir, "listens"), "someone").select(
                "song_id"
            )
        )
    assert "EqualTo(msno,someone)" in plan
    assert "ReadSchema: struct<msno:string,song_id:string>" in plan


def test_hash_samples_do_not_depend_on_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        collect_sorted_rows(
            hash_sample(spark.range(0, 5000, 1, num_partitions), "id", 100)
        )
        for num_partitions in (1, 7)
    )
    assert (
        len(single_partition_sample) == 100
        and single_partition_sample == multi_partition_sample
    )


def test_materialize_writes_to_shared_dir(spark):
    assert all(
        get_shared_dir(spark) in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_files = [
            path
            for df in materialize_all(outer_df, outer_df)
            for path in df.inputFiles()
        ]
    assert scoped_files and not any(
        Path(urlparse(path).path).exists() for path in scoped_files
    )
    assert outer_df.count() == 3


def test_shared_dir_must_be_configured_on_cluster():
    session = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_DIR_CONFIG_KEY):
        get_shared_dir(session)


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)


def test_fixed_point_and_index_parsing_are_exact_for_edge_cases(spark):
    index_exprs = (
        parse_index(f"'{text}'")
        for text in ("12.00000000000000000001", "1e-400", "120e-1")
    )
    edge_case_exprs = [to_fixed_point("1", "5120"), *index_exprs]
    assert spark.range(1).selectExpr(*edge_case_exprs).first() == (
        195313,
        None,
        None,
        12,
    )


def test_map_sequentially_deletes_intermediate_tables_between_actions(spark):
    files = []

    def count_leftover_files(num_rows: int) -> int:
        leftover_count = sum(Path(urlparse(path).path).exists() for path in files)
        files.extend(materialize(spark.range(num_rows)).inputFiles())
        return leftover_count

    assert (
        map_sequentially(spark, [1, 2, 3], count_leftover_files) == {1: 0, 2: 0, 3: 0}
        and files
    )
