"""Shared helpers for loading job inputs and models."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tastemill.axes import Axis
from tastemill.operators.als import TrainingSet
from tastemill.operators.factor_model import AlsSettings, FactorModel
from tastemill.operators.interactions import (
    get_distinct_pairs,
    sample_training_pairs,
    get_weighted_pairs,
)
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.neighborhood import NeighborModel
from tastemill.plans.parallel import run_concurrently, union_all
from tastemill.plans.staging import materialize, scratch_scope
from tastemill.sources.changing_tables import VersionedTableSet
from tastemill.sources.csv_folders import LOSSLESS_CSV_OPTIONS, read_csv_columns
from tastemill.sources.tables import read_table
from tastemill.sources.workspace import Workspace


def load_pairs(
    spark: SparkSession, data_dir: str, table_name: str = "listens"
) -> DataFrame:
    """Load the distinct user-song pairs of a listen log, materialized for reuse."""
    return materialize(get_distinct_pairs(read_table(spark, data_dir, table_name)))


def load_interaction_matrix(
    spark: SparkSession, data_dir: str, workspace: Workspace | None = None
) -> InteractionMatrix:
    """Build the interaction matrix from all distinct pairs in ``listens``."""
    return InteractionMatrix.of_log(read_table(spark, data_dir, "listens"), workspace)


def load_training_matrix(spark: SparkSession, data_dir: str) -> InteractionMatrix:
    """Build the interaction matrix of the training sample. Sampling is applied at the scan, before any shuffle."""
    return InteractionMatrix.of(
        materialize(
            get_distinct_pairs(
                sample_training_pairs(read_table(spark, data_dir, "listens"))
            )
        )
    )


def load_truth_and_training(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, InteractionMatrix]:
    """Return the ground truth (all distinct pairs in ``listens``) and the training sample's interaction matrix."""
    pairs_df, matrix = run_concurrently(
        spark,
        lambda: load_pairs(spark, data_dir),
        lambda: load_training_matrix(spark, data_dir),
    )
    return pairs_df, matrix


def get_published_model(
    workspace: Workspace, data_dir: str, axis: Axis, *, refit: bool
) -> NeighborModel:
    """Return the latest published neighborhood model for ``axis``, first refitting on ``listens`` if ``refit``."""
    model_versions = VersionedTableSet(workspace.child(f"{axis.name}_model"))
    if not refit:
        return NeighborModel.load(model_versions.newest(), axis)
    with scratch_scope(workspace.spark), model_versions.publishing() as version:
        return NeighborModel.fit(
            load_interaction_matrix(workspace.spark, data_dir, version),
            axis,
            workspace=version,
        )


def load_exported_model(
    pairs_df: DataFrame, axis: Axis, neighbors_dir: str
) -> NeighborModel:
    """Load a model for ``pairs_df`` from the ``similar_users`` or ``similar_songs`` CSV export in ``neighbors_dir``."""
    schema = f"{axis.name}1 string, {axis.name}2 string, similarity double"
    neighbors_df = read_csv_columns(
        pairs_df.sparkSession,
        f"{neighbors_dir}/similar_{axis.name}s",
        schema,
        **LOSSLESS_CSV_OPTIONS,
    )
    return NeighborModel.from_table(pairs_df, axis, neighbors_df)


def get_serving_model(
    workspace: Workspace,
    data_dir: str,
    axis: Axis,
    *,
    refit: bool,
    neighbors_dir: str | None,
) -> NeighborModel:
    """Return the model exported to ``neighbors_dir`` if given, otherwise the published model."""
    if neighbors_dir:
        return load_exported_model(
            load_pairs(workspace.spark, data_dir), axis, neighbors_dir
        )
    return get_published_model(workspace, data_dir, axis, refit=refit)


def fit_factor_model_on_sample(
    listens_df: DataFrame, workspace: Workspace
) -> FactorModel:
    """Fit a factor model on the weighted training sample, save it to ``workspace``, and return the reloaded model."""
    with scratch_scope(workspace.spark):
        return (
            TrainingSet.of(get_weighted_pairs(sample_training_pairs(listens_df)))
            .fit()
            .save(workspace)
        )


def fit_and_save_factor_model(
    training_set: TrainingSet, settings: AlsSettings, workspace: Workspace
) -> FactorModel:
    """Fit and save a factor model, then release the intermediate tables from its iterations."""
    with scratch_scope(workspace.spark):
        return training_set.fit(settings).save(workspace)


def union_axes(dfs_by_axis: Mapping[Axis, DataFrame], *columns: str) -> DataFrame:
    """Union user and song DataFrames as ``axis``, ``id`` and ``columns``, renaming the index column to ``id_index``."""
    return union_all(
        df.withColumnsRenamed(
            {axis.id_column: "id", axis.index_column: "id_index"}
        ).selectExpr(f"'{axis.name}' AS axis", "id", *columns)
        for axis, df in dfs_by_axis.items()
    )
