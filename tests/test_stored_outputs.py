"""Tests for persisted job outputs and the idempotency of reruns against the same output directory."""

import datetime
from pathlib import Path

import pytest

from tastemill.jobs import (
    ingestion,
    ingestion_sql,
    staged,
)
from tastemill.operators.interactions import InvalidRowsError
from tastemill.operators.upserts import PairTable
from tastemill.sources.csv_folders import read_csv_columns, read_lines
from tastemill.sources.tables import read_table
from tests.awkward_tables import write_tables
from tests.helpers import (
    assert_same_rows,
    get_file_mtimes,
    collect_sorted_rows,
    run_sql,
    session_settings,
    run_sql_rows,
    stopping_at,
)


def test_recommend_by_index_reads_external_neighbor_files(spark, tmp_path):
    tables = {
        "staged_cells": [("0", "0", "1"), ("1.0", "1", "2"), ("2", "0", "1")],
        "model_songs": [(index, f"s{index}") for index in range(3)],
        "song_catalog": [("s1", "One"), ("s2", "Never played")],
    }
    (tmp_path / "users.csv").write_text(
        "user1,user2,similarity,row\n0.0,1.0,5.0E-4,1\n2,1,0.5,1\n0,9,0.1,2\n"
    )
    (tmp_path / "songs.csv").write_text(
        "row,similarity,song2,song1\r\n1,0.75,2,0\r\n1,0.75,2,0\r\n2,0,1,0\r\n"
    )
    input_paths = (
        write_tables(tmp_path / "data", tables),
        str(tmp_path / "users.csv"),
        str(tmp_path / "songs.csv"),
    )
    assert collect_sorted_rows(
        staged.recommend_by_index(spark, *input_paths, users=0)
    ) == [
        ("item_cf", 0, 2, "s2", "Never played", 0.75, 1),
        ("user_cf", 0, 1, "s1", "One", 0.0005, 1),
    ]


@pytest.mark.parametrize(
    ("job", "kept", "source"),
    [
        (ingestion.read_listen_log, "plays", "listen_lines WHERE line_no <> 1"),
        (ingestion.read_catalog, "songs", "catalog_lines WHERE line_no <> 1"),
        (ingestion.validate_listens, "valid_listens", "listens"),
        (staged.read_stage_table, "cells", "staged_cells"),
    ],
)
def test_valid_and_quarantined_row_counts_sum_to_source_count(
    spark, awkward_dir, workspace, job, kept, source
):
    for _ in range(2):
        job(spark, awkward_dir, workspace.folder)
    counts = [workspace.read(name).count() for name in (kept, "quarantine")]
    assert all(counts) and [(sum(counts),)] == run_sql_rows(
        f"SELECT count(*) FROM {source}", awkward_dir
    )


@pytest.mark.parametrize("job", [ingestion.validate_listens])
def test_strict_mode_raises_only_on_invalid_rows(spark, awkward_dir, empty_dir, job):
    assert job(spark, empty_dir, strict=True).count() == 0
    with pytest.raises(InvalidRowsError):
        job(spark, awkward_dir, strict=True)


def test_catalog_export_is_idempotent(spark, awkward_dir, workspace):
    ingestion.export_catalog_csv(spark, awkward_dir, workspace.folder)
    exported_df = ingestion.export_catalog_csv(spark, awkward_dir, workspace.folder)
    assert_same_rows(exported_df, run_sql(ingestion_sql.EXPORTED_CATALOG, awkward_dir))
    assert all(
        path.read_bytes().startswith(b"song_id,name\n")
        for path in get_file_mtimes(workspace.folder)
    )


def test_daily_merges_are_idempotent_order_independent_and_atomic(
    spark, awkward_dir, workspace
):
    table = PairTable(workspace)
    batch_df = read_table(spark, awkward_dir, "new_listens")
    table.start(read_table(spark, awkward_dir, "listens"))
    table.merge_day(batch_df, datetime.date(2030, 1, 9))
    table.compact()
    table.merge_day(batch_df, datetime.date(2030, 1, 6))
    before = collect_sorted_rows(table.read())

    table.merge_day(batch_df, datetime.date(2030, 1, 9))
    with stopping_at("2030-01-07"):
        table.merge_day(batch_df, datetime.date(2030, 1, 7))
    with stopping_at("bases/0000000002"):
        table.compact()
    assert collect_sorted_rows(table.read()) == before

    for _ in range(2):
        merged_df = ingestion.upsert_listens(spark, awkward_dir, workspace.folder)
        assert_same_rows(merged_df, run_sql(ingestion_sql.MERGED_PAIRS, awkward_dir))


def test_catalog_upsert_is_idempotent(spark, awkward_dir, workspace):
    first_run_rows = collect_sorted_rows(
        ingestion.upsert_catalog(spark, awkward_dir, workspace.folder)
    )
    assert (
        collect_sorted_rows(
            ingestion.upsert_catalog(spark, awkward_dir, workspace.folder)
        )
        == first_run_rows
    )


def test_external_csv_columns_are_resolved_by_header_name(spark, tmp_path: Path):
    (tmp_path / "stage.csv").write_text(
        'note,similarity,row\n"say ""hi"", twice",5.0E-4,12.0\n,0.9,7\n'
    )
    (tmp_path / "other.csv").write_bytes(
        b'\xef\xbb\xbfrow,extra,"similarity",note\r\n1,x,0.5,"two\nlines"\r\n'
    )
    stage_df = read_csv_columns(
        spark, str(tmp_path), "row int, similarity double, note string"
    )
    assert collect_sorted_rows(stage_df) == [
        (1, 0.5, "two\nlines"),
        (7, 0.9, None),
        (12, 0.0005, 'say "hi", twice'),
    ]
    with pytest.raises(ValueError, match="stage.csv"):
        read_csv_columns(spark, str(tmp_path), "extra string")


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    for filename in ("first.csv", "second.csv"):
        (tmp_path / filename).write_text(
            "".join(f"{line_no}\n" for line_no in range(1, 3001))
        )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "3000"}):
        lines_df = read_lines(spark, str(tmp_path))
    assert collect_sorted_rows(
        lines_df, "count_if(line = string(line_no))", "count(DISTINCT file_id)"
    ) == [(6000, 2)]
