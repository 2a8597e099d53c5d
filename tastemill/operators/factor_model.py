"""A latent-factor model with its id dictionaries: persistence, scoring, recommendation and similarity search."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import astuple, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastemill.axes import AXES, PAIR_COLUMNS, SONG, USER, Axis
from tastemill.defaults import NUM_FACTORS, NUM_ITERATIONS, TOP_N, REGULARIZATION, SEED
from tastemill.functions.numbers import FIXED_POINT_SCALE
from tastemill.functions.vectors import dot, is_valid_vector, is_zero_vector, to_matrix
from tastemill.operators.dictionaries import extend_dictionary
from tastemill.operators.interactions import UserFilter, filter_by_users
from tastemill.operators.least_squares import compute_gram_matrix
from tastemill.operators.vector_blocks import (
    QUERIES_PER_PRODUCT,
    RELATIVE_ERROR,
    TARGETS_PER_PRODUCT,
)
from tastemill.operators.vector_search import (
    PRODUCT_COST,
    QUERIES_PER_TILE,
    REGION_SIZE,
    build_vector_index,
)
from tastemill.plans.joins import apply_bloom_filter, build_tiles
from tastemill.plans.parallel import map_concurrently
from tastemill.plans.staging import materialize
from tastemill.sources.changing_tables import VersionedTableSet
from tastemill.sources.tables import (
    SCHEMAS,
    table_file_name,
    read_table,
    create_local_dataframe,
)
from tastemill.sources.workspace import Workspace

FACTOR_MODEL = "als"
SETTINGS_TABLE = "model_settings"
PERCENTILE_FAILURE_PROBABILITY = 1e-4
# Pairs are replicated once per song tile and songs once per pair tile, so both tiles are as large as memory allows.
PAIRS_PER_TILE = 2**18
PANEL_SONGS_PER_TILE = 2**19
DIRECTION_REGIONS = 256


@dataclass(frozen=True)
class AlsSettings:
    factors: int = NUM_FACTORS
    regularization: float = REGULARIZATION
    iterations: int = NUM_ITERATIONS
    seed: int = SEED

    def __post_init__(self) -> None:
        if min(self.factors, self.regularization, self.iterations) <= 0:
            raise ValueError(
                f"Factors, regularization and iterations must be positive, got {self}"
            )


@dataclass(frozen=True)
class FactorModel:
    """A matrix factorization model, with one table of index, id and ``features`` per axis.

    An id has a valid vector if ``features`` holds exactly ``factors`` finite numbers. A user's score
    for a song is the dot product of their vectors in double precision.
    """

    tables: Mapping[Axis, DataFrame]
    settings: AlsSettings = AlsSettings()

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, axes: Sequence[Axis] = AXES
    ) -> FactorModel:
        """Load the latest model version in a folder, falling back to its ``model_users`` and ``model_songs`` tables.

        Default settings are used if ``model_settings`` is missing.
        """
        workspace = Workspace.open(spark, folder)
        if cls.is_saved(workspace):
            workspace = _get_model_versions(workspace).newest()
        read = partial(read_table, spark, workspace.folder)
        settings = (
            read(SETTINGS_TABLE).first()
            if workspace.has(table_file_name(SETTINGS_TABLE))
            else ()
        )
        return cls(
            {axis: read(_table_name(axis)) for axis in axes}, AlsSettings(*settings)
        )

    @staticmethod
    def is_saved(workspace: Workspace) -> bool:
        """Return whether a ``save`` to this workspace has completed."""
        return _get_model_versions(workspace).exists()

    def save(self, workspace: Workspace) -> FactorModel:
        """Publish the model as a new version and return the stored copy. Existing files are not modified."""
        tables = {_table_name(axis): self.tables[axis] for axis in AXES}
        tables[SETTINGS_TABLE] = create_local_dataframe(
            workspace.spark, [astuple(self.settings)], SCHEMAS[SETTINGS_TABLE]
        )

        def store_table(version: Workspace, name: str) -> DataFrame:
            return version.store(
                table_file_name(name),
                tables[name].to(StructType.fromDDL(SCHEMAS[name])),
            )

        with _get_model_versions(workspace).publishing() as version:
            stored_tables = map_concurrently(
                workspace.spark, tables, partial(store_table, version)
            )
        return replace(
            self, tables={axis: stored_tables[_table_name(axis)] for axis in AXES}
        )

    @property
    def factors(self) -> int:
        return self.settings.factors

    def vectors(self, axis: Axis) -> DataFrame:
        """Return ``id, vector`` for the ids with a valid vector."""
        valid_rows = self.tables[axis].filter(is_valid_vector("features", self.factors))
        return valid_rows.selectExpr(
            f"{axis.id_column} AS id", "CAST(features AS array<double>) AS vector"
        )

    def with_vectors(self, vectors: Mapping[Axis, DataFrame]) -> FactorModel:
        """Return a model with ``id, vector`` rows upserted for the given axes. Existing ids keep their index."""

        def upsert_vectors(axis: Axis) -> DataFrame:
            updates = vectors[axis].selectExpr(
                f"id AS {axis.id_column}", "CAST(vector AS array<float>) AS vector"
            )
            return (
                extend_dictionary(self.tables[axis], updates, axis)
                .join(
                    self.tables[axis].select(axis.id_column, "features"),
                    axis.id_column,
                    "left",
                )
                .join(updates, axis.id_column, "left")
                .selectExpr(
                    axis.index_column,
                    axis.id_column,
                    "coalesce(vector, features) AS features",
                )
            )

        return replace(
            self,
            tables={
                **self.tables,
                **map_concurrently(
                    self.tables[USER].sparkSession, vectors, upsert_vectors
                ),
            },
        )

    def directions(self, axis: Axis) -> DataFrame:
        """Return the non-zero vectors, normalized to unit length."""
        non_zero = self.vectors(axis).filter(f"NOT {is_zero_vector('vector')}")
        with_norm = non_zero.selectExpr(
            "*", f"sqrt({dot('vector', 'vector', self.factors)}) AS length"
        )
        normalized_elements = ", ".join(
            f"try_divide(get(vector, {dim}), length)" for dim in range(self.factors)
        )
        return with_norm.selectExpr("id", f"array({normalized_elements}) AS vector")

    def score(self, pairs: DataFrame, how: str = "left") -> DataFrame:
        """Add ``user_vector``, ``song_vector`` and ``score``; an inner join keeps only scorable pairs."""
        columns = pairs.columns
        # Join users last so the output is partitioned by user, and cast features to double only after the shuffles.
        for axis in (SONG, USER):
            valid_rows = self.tables[axis].filter(
                is_valid_vector("features", self.factors)
            )
            vectors = valid_rows.selectExpr(
                axis.id_column, f"features AS {axis.name}_vector"
            )
            pairs = pairs.join(vectors, axis.id_column, how)
        pairs = pairs.withColumns(
            {
                name: F.col(name).cast("array<double>")
                for name in ("user_vector", "song_vector")
            }
        )
        score_expr = dot("user_vector", "song_vector", self.factors)
        return pairs.selectExpr(
            *columns, "user_vector", "song_vector", f"{score_expr} AS score"
        )

    def recommend(
        self,
        n: int = TOP_N,
        users: UserFilter = None,
        *,
        exclude: DataFrame | None = None,
        **index_options: float,
    ) -> DataFrame:
        """Each user's ``n`` highest-scoring songs outside the pairs ``exclude``: ``msno, song_id, score, rank``."""
        filtered_model = replace(
            self,
            tables={**self.tables, USER: filter_by_users(self.tables[USER], users)},
        )
        if exclude is not None:
            exclude = (
                apply_bloom_filter(exclude, users, "msno")
                if isinstance(users, DataFrame)
                else filter_by_users(exclude, users)
            )
        return filtered_model._best_matches(USER, n, exclude, index_options)

    def audiences(
        self,
        n: int = TOP_N,
        *,
        exclude: DataFrame | None = None,
        **index_options: float,
    ) -> DataFrame:
        """Return each song's top ``n`` users as ``song_id, msno, score, rank``, omitting the pairs in ``exclude``."""
        return self._best_matches(SONG, n, exclude, index_options)

    def similar(self, axis: Axis, n: int = TOP_N, **index_options: float) -> DataFrame:
        """Return each id's ``n`` nearest neighbors, excluding itself, by cosine similarity rounded to nine decimals.

        Unit vectors cannot be pruned by norm, so they are partitioned by direction even when there are few of them.
        """
        unit_vectors = materialize(self.directions(axis))
        region_size = min(
            REGION_SIZE, max(4 * n, unit_vectors.count() // DIRECTION_REGIONS, 1)
        )
        options = {"broadcast_bytes": 0, "region_size": region_size, **index_options}
        index = build_vector_index(
            unit_vectors, self.factors, resolution=FIXED_POINT_SCALE, **options
        )
        self_pairs = unit_vectors.selectExpr("id AS query", "id AS target")
        matches = index.search(
            unit_vectors.withColumn("depth", F.lit(n)), exclude=self_pairs
        )
        return matches.toDF(f"{axis.name}1", f"{axis.name}2", "similarity", "rank")

    def loss(self, weighted_pairs: DataFrame) -> DataFrame:
        """Return one row with the implicit-feedback training loss over the whole matrix, and its components.

        A user's squared scores over all songs sum to ``x' G x``, where ``G`` is the Gram matrix of the
        song vectors, so the unobserved cells are never enumerated.
        """
        gram = compute_gram_matrix(self.vectors(SONG), self.factors)
        num_factors = self.factors

        def sum_squared_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                user_matrix = to_matrix(batch["vector"], num_factors)
                yield pa.record_batch(
                    {"unobserved": [float(((user_matrix @ gram) * user_matrix).sum())]}
                )

        squared_norms = " + ".join(
            dot(column, column, num_factors)
            for column in ("user_vector", "song_vector")
        )
        observed_terms = self.score(weighted_pairs, "inner").selectExpr(
            "(1 + weight) * (1 - score) * (1 - score) AS observed",
            "-score * score AS unobserved",
            f"{self.settings.regularization}D * ({squared_norms}) AS penalty",
        )
        all_pair_terms = (
            self.vectors(USER)
            .select("vector")
            .mapInArrow(sum_squared_scores, "unobserved double")
        )
        totals = observed_terms.unionByName(
            all_pair_terms, allowMissingColumns=True
        ).selectExpr(
            "count(observed) AS pairs",
            "coalesce(sum(observed), 0D) AS observed_loss",
            "greatest(sum(unobserved), 0D) AS unobserved_loss",
            "coalesce(sum(penalty), 0D) AS penalty",
        )
        return totals.selectExpr(
            "*", "observed_loss + unobserved_loss + penalty AS loss"
        )

    def percentiles(self, pairs: DataFrame, tolerance: float = 0.0) -> DataFrame:
        """Return each distinct, scorable pair's ``score`` and the fraction of songs that score higher for its user.

        By default every pair is compared with every song, in bounded tiles, so results are exact for any catalog size.
        With a ``tolerance``, songs are hashed into buckets (``panel``) and each pair is compared with only one bucket.
        Its error exceeds the tolerance with probability at most ``PERCENTILE_FAILURE_PROBABILITY`` (Hoeffding's inequality).
        """
        num_factors = self.factors
        songs = self.vectors(SONG)
        num_buckets = max(
            1,
            int(
                songs.count()
                * 2
                * tolerance**2
                / math.log(2 / PERCENTILE_FAILURE_PROBABILITY)
            ),
        )

        def count_higher_scores(pair_tile: pa.Table, song_tile: pa.Table) -> pa.Table:
            song_matrix = to_matrix(song_tile["vector"], num_factors)
            higher_counts = [np.empty(0, np.int64)]
            song_blocks = np.split(
                song_matrix,
                range(TARGETS_PER_PRODUCT, len(song_matrix), TARGETS_PER_PRODUCT),
            )
            for batch in pair_tile.to_batches(QUERIES_PER_PRODUCT):
                user_matrix, thresholds = (
                    to_matrix(batch["user_vector"], num_factors),
                    batch["beaten"].to_numpy()[:, None],
                )
                higher_counts.append(
                    sum(
                        np.count_nonzero(user_matrix @ block.T > thresholds, axis=1)
                        for block in song_blocks
                    )
                )
            counts = {
                "higher": np.concatenate(higher_counts),
                "rivals": np.full(len(pair_tile), len(song_tile)),
            }
            return pa.table({"pair": pair_tile["pair"]} | counts)

        abs_product_sum = " + ".join(
            f"abs(user_vector[{dim}] * song_vector[{dim}])"
            for dim in range(num_factors)
        )
        pair_exprs = (
            "monotonically_increasing_id() AS pair",
            f"score + {RELATIVE_ERROR}D * ({abs_product_sum}) AS beaten",
        )
        scored = materialize(
            self.score(pairs.select(*PAIR_COLUMNS), "inner").selectExpr(
                "* EXCEPT (song_vector)", *pair_exprs
            )
        )
        pairs_per_core = (
            scored.count() // pairs.sparkSession.sparkContext.defaultParallelism + 1
        )
        tiles = build_tiles(
            scored.selectExpr(
                "pair",
                "user_vector",
                "beaten",
                f"pmod(xxhash64(msno, song_id), {num_buckets}) AS panel",
            ),
            songs.selectExpr(
                "hash(id) AS song",
                "vector",
                f"pmod(xxhash64(id), {num_buckets}) AS panel",
            ),
            ["panel"],
            left_rows=min(max(pairs_per_core, QUERIES_PER_TILE), PAIRS_PER_TILE),
            right_rows=PANEL_SONGS_PER_TILE,
            match_cost=PRODUCT_COST,
        )
        partial_counts = tiles.apply(
            count_higher_scores, "pair bigint, higher bigint, rivals bigint"
        )
        totals = partial_counts.groupBy("pair").agg(
            *(F.sum(name).alias(name) for name in ("higher", "rivals"))
        )
        counts = scored.join(totals, "pair")
        return counts.groupBy(*PAIR_COLUMNS, "score").agg(
            F.expr("sum(higher) / sum(rivals) AS percentile")
        )

    def _best_matches(
        self,
        axis: Axis,
        n: int,
        exclude: DataFrame | None,
        options: Mapping[str, float],
    ) -> DataFrame:
        query_column = axis.id_column
        target_column = axis.opposite.id_column
        index = build_vector_index(self.vectors(axis.opposite), self.factors, **options)
        if exclude is not None:
            exclude = exclude.selectExpr(
                f"{query_column} AS query", f"{target_column} AS target"
            )
        queries = self.vectors(axis).withColumn("depth", F.lit(n))
        return index.search(queries, exclude).toDF(
            query_column, target_column, "score", "rank"
        )


def _get_model_versions(workspace: Workspace) -> VersionedTableSet:
    return VersionedTableSet(workspace.child("model_versions"))


def _table_name(axis: Axis) -> str:
    return f"model_{axis.name}s"
