"""Jobs on ``staged_cells``, a staging table of weighted matrix entries with numeric values stored as strings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastemill.axes import AXES, SONG, USER, Axis
from tastemill.defaults import TOP_N
from tastemill.operators.catalog import attach_names
from tastemill.operators.dictionaries import decode
from tastemill.operators.factor_model import FactorModel
from tastemill.operators.neighborhood import MODELS, NEIGHBOR_COUNTS, NeighborModel
from tastemill.operators.staged_matrix import (
    cells_to_pairs,
    cast_cells,
    compute_cosine_matrix,
    deduplicate_cells,
    normalize,
    compute_staged_neighbors,
)
from tastemill.plans.parallel import map_concurrently, run_concurrently, union_all
from tastemill.plans.staging import materialize
from tastemill.sources.csv_folders import read_csv_columns
from tastemill.sources.tables import read_table, create_local_dataframe
from tastemill.sources.workspace import Workspace

# User filter: a single user index, a DataFrame with a user_index column, or None for all users.
Indices = int | DataFrame | None


def read_stage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cast the staged matrix to numeric types; invalid values become null instead of raising an error.

    Indices may be written as decimals. Writes valid rows to ``cells`` and the raw values of invalid rows
    to ``quarantine``.
    """
    workspace = Workspace.open(spark, output_dir)
    typed_df = materialize(cast_cells(read_table(spark, data_dir, "staged_cells")))
    run_concurrently(
        spark,
        lambda: workspace.store(
            "cells", typed_df.filter("valid").drop("original", "valid")
        ),
        lambda: workspace.store(
            "quarantine", typed_df.filter("NOT valid").select("original.*")
        ),
    )
    return typed_df.drop("original")


def write_stage_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid, deduplicated staged cells to the CSV directory ``clean_cells`` and read them back."""
    return Workspace.open(spark, output_dir).store_csv(
        "clean_cells", _load_staged_cells(spark, data_dir)
    )


def decode_stage_table(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Decode staged cell indices to the saved model's ids and add song names; unmatched lookups yield null."""
    decoded_df = decode(
        _load_staged_cells(spark, data_dir),
        FactorModel.load(spark, model_dir or data_dir).tables,
    )
    return attach_names(
        decoded_df, read_table(spark, data_dir, "song_catalog"), keep_missing=True
    )


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2-normalize the staged weights per user and per song."""
    cells_df = materialize(_load_staged_cells(spark, data_dir))
    return normalize(cells_df, SONG, normalize(cells_df, USER))


def song_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full sparse song-by-song matrix of shared user counts and weighted cosine similarities."""
    return compute_cosine_matrix(materialize(_load_staged_cells(spark, data_dir)), SONG)


def serve_stored_neighbors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n: int = TOP_N,
    users: Indices = None,
) -> DataFrame:
    """Export the staged matrix's neighbors as CSV and serve both models' recommendations from those files.

    Neighbors are written to the ``user_similarity`` and ``song_similarity`` directories. Results include song names.
    """
    workspace = Workspace.open(spark, output_dir)
    cells_df = materialize(_load_staged_cells(spark, data_dir).filter("obs > 0"))

    def export_neighbors(axis: Axis) -> str:
        workspace.store_csv(
            f"{axis.name}_similarity",
            compute_staged_neighbors(cells_df, axis, NEIGHBOR_COUNTS[axis]),
        )
        return workspace.path(f"{axis.name}_similarity")

    return recommend_by_index(
        spark,
        data_dir,
        *map_concurrently(spark, AXES, export_neighbors).values(),
        n=n,
        users=users,
    )


def recommend_by_index(
    spark: SparkSession,
    data_dir: str,
    user_neighbors_dir: str,
    song_neighbors_dir: str,
    *,
    n: int = TOP_N,
    users: Indices = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Return user- and item-based recommendations with song names for the staged matrix, from precomputed neighbors.

    The neighbor CSV directories can come from any source; no similarities are computed here. ``users`` is a single
    index, a DataFrame with a ``user_index`` column, or None for all users. Songs missing from the saved dictionary
    or the catalog are dropped after ranking.
    """
    pairs_df = materialize(
        cells_to_pairs(_load_staged_cells(spark, data_dir).filter("obs > 0"))
    )
    neighbor_dirs = {USER: user_neighbors_dir, SONG: song_neighbors_dir}
    if users is not None:
        users = (
            users
            if isinstance(users, DataFrame)
            else create_local_dataframe(spark, [(int(users),)], "user_index bigint")
        )
        users = users.selectExpr("user_index AS msno")

    def recommend_with_model(model_name: str) -> DataFrame:
        axis = MODELS[model_name]
        neighbors_df = read_csv_columns(
            spark,
            neighbor_dirs[axis],
            f"{axis.name}1 int, {axis.name}2 int, similarity double",
        )
        model_recs_df = NeighborModel.from_table(
            pairs_df, axis, neighbors_df
        ).recommend(n, users)
        return model_recs_df.selectExpr(
            f"'{model_name}' AS model",
            "msno AS user_index",
            "song_id AS song_index",
            "score",
            "rank",
        )

    song_tables = FactorModel.load(spark, model_dir or data_dir, axes=[SONG]).tables
    decoded_df = decode(
        union_all(map_concurrently(spark, MODELS, recommend_with_model).values()),
        song_tables,
    )
    recs_df = decoded_df.select(
        "model", "user_index", "song_index", "song_id", "score", "rank"
    )
    return attach_names(recs_df, read_table(spark, data_dir, "song_catalog"))


def _load_staged_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_cells(read_table(spark, data_dir, "staged_cells"))
