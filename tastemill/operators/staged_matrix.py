"""Operators for a weighted matrix staged as text by an upstream job: ``user_index, song_index, obs``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import AXES, Axis
from tastemill.functions.numbers import parse_index, parse_weight
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.similarity import nearest_neighbors, build_neighbor_table
from tastemill.plans.joins import lookup_join, salted_lookup_join, tiled_join
from tastemill.plans.staging import materialize

CELL_KEYS = [axis.index_column for axis in AXES]
# Clamping a weight up to this fraction of its vector's maximum has a negligible effect on any cosine.
NEGLIGIBLE_SHARE = 1e-30


def cast_cells(staged: DataFrame) -> DataFrame:
    """Cast each row, keeping its raw text in ``original``. Invalid values become null and set ``valid`` to false."""
    index_exprs = (f"{parse_index(column)} AS {column}" for column in CELL_KEYS)
    parsed = staged.selectExpr(
        *index_exprs, f"{parse_weight('obs')} AS obs", "struct(*) AS original"
    )
    return parsed.withColumn(
        "valid",
        F.expr(" AND ".join(f"{column} IS NOT NULL" for column in (*CELL_KEYS, "obs"))),
    )


def deduplicate_cells(staged: DataFrame) -> DataFrame:
    """Drop invalid cells and deduplicate the rest, keeping the maximum ``obs``."""
    # Filter inside the aggregate so that Spark does not parse the text again for a pushed-down filter.
    max_obs = F.expr("max(obs) FILTER (WHERE valid) AS obs")
    return cast_cells(staged).groupBy(*CELL_KEYS).agg(max_obs).filter("obs IS NOT NULL")


def normalize(
    cells: DataFrame, axis: Axis, target_df: DataFrame | None = None
) -> DataFrame:
    """Add ``by_user`` or ``by_song``: ``obs`` L2-normalized along ``axis``, or null for a zero vector.

    Norms are computed from ``cells`` and applied to ``target_df``, which defaults to ``cells``. They are
    pre-aggregated and joined back, because a window would send all of a hot song's cells to one task.
    Weights are divided by their maximum before squaring, so finite values cannot underflow or overflow.
    """
    target_df = cells if target_df is None else target_df
    index_column = axis.index_column
    max_weights = cells.groupBy(index_column).agg(F.max("obs").alias("largest"))
    norm_expr = F.expr("sqrt(sum(pow(try_divide(obs, largest), 2))) AS length")
    cells_with_max = salted_lookup_join(
        cells, max_weights, index_column, axis.opposite.index_column
    )
    norms = cells_with_max.groupBy(index_column, "largest").agg(norm_expr)
    normalized_expr = f"try_divide(obs, largest) / length AS by_{axis.name}"
    return lookup_join(target_df, norms, index_column).selectExpr(
        *target_df.columns, normalized_expr
    )


def cells_to_pairs(cells: DataFrame, *columns: str) -> DataFrame:
    """Convert cells to user-song pairs, using the matrix indices as ids."""
    return cells.selectExpr(
        *(f"{axis.index_column} AS {axis.id_column}" for axis in AXES), *columns
    )


def compute_staged_neighbors(cells: DataFrame, axis: Axis, k: int) -> DataFrame:
    """Return each index's top ``k`` neighbors by weighted cosine: both indices, ``similarity`` and the rank as ``row``.

    Cell values must be positive. Each vector is rescaled to a minimum weight of 1, which the search assumes.
    """
    min_weight = F.expr(f"greatest(min(obs), max(obs) * {NEGLIGIBLE_SHARE}) AS unit")
    cells_with_min = lookup_join(
        cells, cells.groupBy(axis.index_column).agg(min_weight), axis.index_column
    )
    matrix = InteractionMatrix.of(
        materialize(
            cells_to_pairs(cells_with_min, "greatest(obs / unit, 1D) AS weight")
        )
    )
    neighbors = build_neighbor_table(
        matrix, axis, nearest_neighbors(matrix, axis, k).filter("units > 0")
    )
    return neighbors.drop("shared").withColumnRenamed("rank", "row")


def find_cooccurring_pairs(
    cells: DataFrame, axis: Axis, value_column: str = "obs"
) -> DataFrame:
    """Self-join cells on the opposite axis, returning both values per pair ``first <= second`` and shared index.

    The output is inherently quadratic in the degrees. The tiled join bounds the output of each task.
    """
    join_key = axis.opposite.index_column
    left = cells.selectExpr(
        join_key, f"{axis.index_column} AS first", f"{value_column} AS first_value"
    )
    right = cells.selectExpr(
        join_key, f"{axis.index_column} AS second", f"{value_column} AS second_value"
    )
    return tiled_join(left, right, [join_key]).filter("first <= second")


def compute_cosine_matrix(cells: DataFrame, axis: Axis) -> DataFrame:
    """Compute the full sparse cosine matrix for one axis: both indices, ``shared`` and ``similarity``.

    Only the upper triangle is aggregated, then mirrored. If pairs above a threshold or nearest neighbors
    are enough, the ``similarity`` module finds them at a fraction of the cost.
    """
    normalized = materialize(normalize(cells.filter("obs > 0"), axis))
    upper_triangle = (
        find_cooccurring_pairs(normalized, axis, f"by_{axis.name}")
        .groupBy("first", "second")
        .agg(
            F.expr("count(*) AS shared"),
            F.expr("sum(first_value * second_value) AS cosine"),
        )
    )
    mirror_expr = (
        "explode(if(first = second, array(first), array(first, second))) AS origin"
    )
    return upper_triangle.selectExpr("*", mirror_expr).selectExpr(
        f"origin AS {axis.name}1",
        f"if(origin = first, second, first) AS {axis.name}2",
        "shared",
        "if(first = second, 1D, least(cosine, 1D)) AS similarity",
    )
