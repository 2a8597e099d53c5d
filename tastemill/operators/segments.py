"""K-means segmentation in which each centroid is the exact mean of its segment's members."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.defaults import SEED
from tastemill.plans.staging import materialize
from tastemill.sources.tables import create_local_dataframe

# Refinement converges once at most this fraction of the points is closer to another segment's centroid.
MISASSIGNED_TOLERANCE = 0.01
MAX_REFINEMENTS = 200

Centroids = dict[int, list[float]]


@dataclass(frozen=True)
class Segmentation:
    """Clustering result: ``members`` has ``id, segment, distance`` and ``centres`` has ``segment, centre``."""

    members: DataFrame
    centres: DataFrame

    @classmethod
    def of(cls, members: DataFrame, centroids: Centroids) -> Segmentation:
        schema = "segment int, centre array<double>"
        return cls(
            members,
            create_local_dataframe(
                members.sparkSession, sorted(centroids.items()), schema
            ),
        )


def segment_vectors(
    points: DataFrame, num_dims: int, num_segments: int, seed: int = SEED
) -> Segmentation:
    """Cluster ``id, vector`` rows into ``num_segments`` segments, none empty if there are enough distinct vectors.

    MLlib computes the initial centroids. It may stop early or leave a segment empty, so its result is
    refined until the assignment converges and every segment is used.
    """
    points = materialize(points)
    if points.isEmpty():
        return Segmentation.of(
            points.selectExpr("id", "0 AS segment", "0D AS distance"), {}
        )
    model = KMeans(k=num_segments, seed=seed).fit(
        points.select(array_to_vector("vector").alias("features"))
    )
    centroids = {
        segment: centroid.tolist()
        for segment, centroid in enumerate(model.clusterCenters())
    }
    mean_vector = F.expr(
        f"array({', '.join(f'avg(vector[{dim}])' for dim in range(num_dims))})"
    )

    for _ in range(MAX_REFINEMENTS):
        assignments = _with_nearest_centroid(points, centroids, "own").selectExpr(
            "id", "vector", "own.segment", "own.gap"
        )
        updated_centroids = dict(
            assignments.groupBy("segment").agg(mean_vector).collect()
        )
        misassigned_fraction, farthest_point = (
            _with_nearest_centroid(assignments, updated_centroids, "best")
            .selectExpr("avg(int(best.segment != segment))", "max(struct(gap, vector))")
            .first()
        )
        empty_segments = set(range(num_segments)) - set(updated_centroids)
        if empty_segments and farthest_point.gap > 0:
            centroids = {
                **{segment: centroids[segment] for segment in updated_centroids},
                min(empty_segments): farthest_point.vector,
            }
        elif misassigned_fraction > MISASSIGNED_TOLERANCE and farthest_point.gap > 0:
            centroids = updated_centroids
        else:
            centroid_expr = (
                f"map_from_entries({_centroids_literal(updated_centroids)})[segment]"
            )
            members = assignments.selectExpr(
                "id",
                "segment",
                f"sqrt({_squared_distance_expr(centroid_expr)}) AS distance",
            )
            return Segmentation.of(members, updated_centroids)
    raise RuntimeError(f"Segments did not settle in {MAX_REFINEMENTS} refinements")


def _with_nearest_centroid(
    points: DataFrame, centroids: Centroids, output_column: str
) -> DataFrame:
    """Add a struct column with the nearest centroid's ``segment`` and the squared distance to it as ``gap``."""
    distances_expr = f"transform({_centroids_literal(centroids)}, c -> struct({_squared_distance_expr('c.centre')} AS gap, c.segment AS segment))"
    return points.selectExpr("*", f"array_min({distances_expr}) AS {output_column}")


def _squared_distance_expr(centroid_expr: str) -> str:
    return f"aggregate(zip_with(vector, {centroid_expr}, (a, b) -> (a - b) * (a - b)), 0D, (sum, term) -> sum + term)"


def _centroids_literal(centroids: Centroids) -> str:
    entries = (
        f"struct({segment} AS segment, array({', '.join(f'{value!r}D' for value in centroid)}) AS centre)"
        for segment, centroid in centroids.items()
    )
    return f"array({', '.join(entries)})"
