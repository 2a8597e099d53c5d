"""Test helpers for comparing results, overriding session settings and simulating job failures."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from tastemill.jobs.inputs_sql import weighted_pairs_sql
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe
from tastemill.sources.workspace import Workspace
from tests.awkward_tables import write_tables


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point summation error."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [
        (field.name, "ascending")
        for field in fields
        if not pa.types.is_list(field.type)
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-11,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            mismatches = (
                pair
                for pair in zip(actual.to_pylist(), expected.to_pylist())
                if pair[0] != pair[1]
            )
            raise AssertionError(f"{field.name} differs, first at {next(mismatches)}")


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def create_pairs_df(
    spark: SparkSession, pairs: list[tuple[str, str, int]]
) -> DataFrame:
    return materialize(
        create_local_dataframe(spark, pairs, "msno string, song_id string, weight int")
    )


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each data file under ``folder``."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopping_at(ending: str) -> Iterator[None]:
    """Simulate a crash midway through writing the table whose path ends with ``ending``; expect the block to raise."""
    original_store = Workspace.store

    def store_or_crash(workspace: Workspace, name: str, df: DataFrame) -> DataFrame:
        path = Path(workspace.path(name))
        if not str(path).endswith(ending):
            return original_store(workspace, name, df)
        path.mkdir(parents=True, exist_ok=True)
        (path / "_SUCCESS").unlink(missing_ok=True)
        # Simulate a truncated Parquet file.
        (path / "part-00000.parquet").write_text("PAR1")
        raise SimulatedCrash(ending)

    expect_crash = pytest.raises(
        (SimulatedCrash, StreamingQueryException), match=ending
    )
    with mock.patch.object(Workspace, "store", store_or_crash), expect_crash:
        yield


def load_feedback_pairs(
    data_dir: str, table_name: str = "listens"
) -> list[tuple[str, str, int]]:
    return sorted(run_sql_rows(weighted_pairs_sql(table_name), data_dir))


def collect_vectors(df: DataFrame) -> dict[str, np.ndarray]:
    return {row.id: np.array(row.vector) for row in df.collect()}


def assert_vectors_close(
    actual: Mapping, expected: Mapping, tolerance: float = 1e-9
) -> None:
    assert actual.keys() == expected.keys()
    np.testing.assert_allclose(
        [actual[key] for key in expected],
        list(expected.values()),
        rtol=0,
        atol=tolerance,
    )


def write_listen_logs(
    folder: Path, listens: list[tuple], new_listens: list[tuple], **tables: list[tuple]
) -> str:
    """A data folder whose logs have one play for each ``msno, song_id, weight``."""
    logs = {"listens": listens, "new_listens": new_listens}
    plays = {
        name: [(user, song, None, weight - 1) for user, song, weight in pairs]
        for name, pairs in logs.items()
    }
    return write_tables(folder, plays | tables)
