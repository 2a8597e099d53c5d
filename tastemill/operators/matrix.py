"""The sparse user-song interaction matrix, compactly encoded for shuffle-heavy stages."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import count

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegralType

from tastemill.axes import AXES, SONG, USER, Axis
from tastemill.operators.homes import LocalityKeys
from tastemill.operators.interactions import HAS_IDS
from tastemill.plans.parallel import map_concurrently, run_concurrently
from tastemill.plans.ranking import with_sort_key
from tastemill.plans.staging import materialize
from tastemill.sources.workspace import Workspace

# Approximate upper bound on the number of a user's plays packed into one row.
PLAYS_PER_PACK = 2**16


@dataclass(frozen=True)
class DegreeProfile:
    """Degree histogram for one axis, with degrees rounded up to a power of two (at most 64 buckets).

    Used to choose and size execution plans.
    """

    buckets: Sequence[Row]

    @classmethod
    def of(cls, ids: DataFrame) -> DegreeProfile:
        buckets = ids.groupBy(
            F.expr("if(degree = 1, 1, shiftleft(1L, length(bin(degree - 1))))")
        ).agg(
            F.expr("count(*) AS ids"),
            F.expr("sum(degree) AS cells"),
            F.expr("max(degree) AS largest"),
            F.expr("sum(double(degree) * degree) AS products"),
            F.expr("bool_or(energy > degree) AS weighted"),
        )
        return cls(buckets.collect())

    def above(self, threshold: int) -> DegreeProfile:
        """Return a profile of the buckets whose maximum degree exceeds ``threshold``."""
        return DegreeProfile(
            [bucket for bucket in self.buckets if bucket.largest > threshold]
        )

    def heavier_than(self, threshold: int) -> str | None:
        """Return a SQL predicate for IDs whose degree exceeds ``threshold``, or None if there are none."""
        return f"degree > {threshold}" if self.largest > threshold else None

    @property
    def ids(self) -> int:
        return sum(bucket.ids for bucket in self.buckets)

    @property
    def cells(self) -> int:
        return sum(bucket.cells for bucket in self.buckets)

    @property
    def largest(self) -> int:
        return max((bucket.largest for bucket in self.buckets), default=0)

    @property
    def products(self) -> float:
        """The sum of squared degrees, which is the size of a self-join of the cells on this axis."""
        return sum(bucket.products for bucket in self.buckets)

    @property
    def weighted(self) -> bool:
        return any(bucket.weighted for bucket in self.buckets)


def encode_ids(pairs: DataFrame) -> DataFrame:
    """Replace ``msno`` and ``song_id`` in a materialized table with order-preserving bigint codes.

    The result is also materialized, so jobs that fit many models and output no IDs shuffle the long IDs only once.
    """

    def build_code_table(axis: Axis) -> DataFrame:
        return materialize(
            with_sort_key(
                pairs.select(axis.id_column).distinct(), [axis.id_column], "code"
            )
        )

    encoded = pairs
    for axis, code_table in map_concurrently(
        pairs.sparkSession, AXES, build_code_table
    ).items():
        encoded = (
            encoded.join(code_table, axis.id_column)
            .drop(axis.id_column)
            .withColumnRenamed("code", axis.id_column)
        )
    return materialize(encoded)


@dataclass(frozen=True)
class SurrogateKeys:
    """Collision-free 64-bit hash keys to shuffle in place of long IDs. Attaching them requires no join.

    ``names`` holds a ``key, name`` lookup table for each axis, where ``name`` is the original ID.
    """

    seeds: Mapping[Axis, int]
    names: Mapping[Axis, DataFrame]

    @classmethod
    def of(cls, df: DataFrame) -> SurrogateKeys:
        """Generate keys for the ``msno`` and ``song_id`` values of a materialized DataFrame.

        Each task shuffles its own copy of an ID, so the input is coalesced to limit the number of tasks.
        """
        num_cores = df.sparkSession.sparkContext.defaultParallelism

        def build_key_table(axis: Axis) -> tuple[int, DataFrame]:
            ids = materialize(
                df.selectExpr(f"{axis.id_column} AS name")
                .coalesce(num_cores)
                .distinct()
            )
            for seed in count():
                key_table = ids.selectExpr(f"{_short_key('name', seed)} AS key", "name")
                if key_table.groupBy("key").count().filter("count > 1").isEmpty():
                    return seed, key_table

        seeds, key_tables = zip(
            *map_concurrently(df.sparkSession, AXES, build_key_table).values()
        )
        return cls(dict(zip(AXES, seeds)), dict(zip(AXES, key_tables)))

    def replace_ids(self, df: DataFrame) -> DataFrame:
        """Replace IDs with surrogate keys. ``df`` must contain only IDs that the keys were generated for."""
        return df.withColumns(
            {
                axis.id_column: F.expr(_short_key(axis.id_column, self.seeds[axis]))
                for axis in AXES
            }
        )


@dataclass(frozen=True)
class InteractionMatrix:
    """User-song pairs with their IDs encoded as bigint codes.

    Codes preserve the sort order of the IDs, so breaking ties by code is equivalent to breaking them
    by ID. Codes are valid only within their own matrix. An ID's ``degree`` is its number of cells
    and its ``energy`` is the sum of their squared weights (the squared L2 norm).

    ``ids`` has ``code, id, degree, energy`` for each axis. ``cells`` has ``user_code,
    song_code, weight`` plus the degree and energy of both the user and the song.
    """

    ids: Mapping[Axis, DataFrame]
    cells: DataFrame
    profiles: Mapping[Axis, DegreeProfile]
    homes: LocalityKeys = field(default_factory=LocalityKeys)

    @classmethod
    def of(
        cls,
        pairs: DataFrame,
        workspace: Workspace | None = None,
        unheard_songs: DataFrame | None = None,
    ) -> InteractionMatrix:
        """Encode distinct pairs, ideally already materialized, and store the result in ``workspace``.

        Values in the optional ``weight`` column must be at least 1; the default weight is 1. IDs
        in ``unheard_songs`` are assigned codes even if they appear in no pair.
        """
        return cls._build(pairs, workspace, unheard_songs)

    @classmethod
    def of_log(
        cls, listens: DataFrame, workspace: Workspace | None = None
    ) -> InteractionMatrix:
        """Build the matrix from the distinct pairs of a materialized play log, dropping rows with a missing ID.

        Plays are packed by user and shuffled with collision-free 64-bit surrogate keys instead of their long IDs.
        """
        plays = listens.filter(HAS_IDS).select("msno", "song_id")
        keys = SurrogateKeys.of(plays)
        return cls._build(
            materialize(_pack_pairs(keys.replace_ids(plays))),
            workspace,
            names=keys.names,
        )

    @classmethod
    def _build(
        cls,
        pairs: DataFrame,
        workspace: Workspace | None,
        unheard_songs: DataFrame | None = None,
        names: Mapping[Axis, DataFrame] | None = None,
    ) -> InteractionMatrix:
        """Build the matrix from packed or unpacked pairs.

        If ``names`` is given, the pairs hold surrogate keys, and its tables map each ``key`` to its ID (``name``).
        """
        spark = pairs.sparkSession
        workspace = workspace or Workspace.scratch(spark)
        if "weight" not in pairs.columns:
            pairs = pairs.selectExpr("*", "1 AS weight")

        def build_code_table(axis: Axis) -> DataFrame:
            weights = _unpack_pairs(pairs).select(
                F.col(axis.id_column).alias("id"), "weight"
            )
            if axis == SONG and unheard_songs is not None:
                weights = weights.unionByName(
                    unheard_songs.toDF("id"), allowMissingColumns=True
                )
            stats = weights.groupBy("id").agg(
                F.expr("count(weight) AS degree"),
                F.expr("sum(1L * weight * weight) AS energy"),
            )
            if names:
                stats = (
                    stats.withColumnRenamed("id", "key")
                    .join(names[axis], "key")
                    .withColumnRenamed("name", "id")
                )
            return workspace.store(
                f"{axis.name}_codes", with_sort_key(stats, ["id"], "code")
            )

        code_tables = map_concurrently(spark, AXES, build_code_table)
        encoded = pairs.select("msno", "song_id", "weight")
        for axis in AXES:
            stat_exprs = (
                f"{stat} AS {axis.name}_{stat}" for stat in ("degree", "energy")
            )
            join_key_expr = f"{'key' if names else 'id'} AS {axis.id_column}"
            lookup = code_tables[axis].selectExpr(
                join_key_expr, f"code AS {axis.name}_code", *stat_exprs
            )
            encoded = (
                (_unpack_pairs(encoded) if axis == SONG else encoded)
                .join(lookup, axis.id_column)
                .drop(axis.id_column)
            )
        cells, user_profile, song_profile = run_concurrently(
            spark,
            lambda: workspace.store("cells", encoded),
            lambda: DegreeProfile.of(code_tables[USER]),
            lambda: DegreeProfile.of(code_tables[SONG]),
        )
        matrix = cls(code_tables, cells, {USER: user_profile, SONG: song_profile})
        cells_by_axis = {axis: matrix.seen_from(axis) for axis in AXES}
        return replace(
            matrix,
            homes=LocalityKeys.find(cells_by_axis, user_profile.cells, workspace),
        )

    @classmethod
    def load(cls, workspace: Workspace) -> InteractionMatrix:
        code_tables = {axis: workspace.read(f"{axis.name}_codes") for axis in AXES}
        profiles = {axis: DegreeProfile.of(code_tables[axis]) for axis in AXES}
        return cls(
            code_tables, workspace.read("cells"), profiles, LocalityKeys.load(workspace)
        )

    @property
    def has_whole_weights(self) -> bool:
        return isinstance(self.cells.schema["weight"].dataType, IntegralType)

    def seen_from(self, axis: Axis) -> DataFrame:
        """Return the cells as sparse vector entries for the nodes on ``axis``.

        Columns: ``node``, its ``degree`` and ``energy``, a ``feature`` from the opposite axis, the
        cell's ``weight``, and ``crowd``, the feature's degree (the number of nodes that have it).
        """
        node_prefix = axis.name
        feature_prefix = axis.opposite.name
        return self.cells.selectExpr(
            f"{node_prefix}_code AS node",
            f"{node_prefix}_degree AS degree",
            f"{node_prefix}_energy AS energy",
            f"{feature_prefix}_code AS feature",
            "weight",
            f"{feature_prefix}_degree AS crowd",
        )

    def encode(self, df: DataFrame, axis: Axis, column: str, alias: str) -> DataFrame:
        """Replace the IDs in ``column`` with codes named ``alias``, dropping rows with unknown IDs."""
        return df.join(
            self.ids[axis].selectExpr(f"id AS {column}", f"code AS {alias}"), column
        ).drop(column)

    def decode(self, df: DataFrame, axis: Axis, column: str, alias: str) -> DataFrame:
        """Replace the codes in ``column`` with IDs named ``alias``."""
        return df.join(
            self.ids[axis].selectExpr(f"code AS {column}", f"id AS {alias}"), column
        ).drop(column)

    def decode_pairs(self, df: DataFrame) -> DataFrame:
        """Replace the codes ``user, song`` by the leading columns ``msno, song_id``. A user's rows stay together."""
        decoded = self.decode(
            self.decode(df, SONG, "song", "song_id"), USER, "user", "msno"
        )
        return decoded.select("msno", "song_id", *df.drop("user", "song").columns)


def _pack_pairs(plays: DataFrame) -> DataFrame:
    """Collect each user's distinct songs into ``song_id`` arrays, using as many buckets as the longest history needs."""
    max_plays = (
        plays.groupBy("msno").count().selectExpr("coalesce(max(count), 0)").first()[0]
    )
    bucket = F.expr(f"pmod(hash(song_id), {1 + max_plays // PLAYS_PER_PACK})")
    return (
        plays.groupBy("msno", bucket)
        .agg(F.expr("collect_set(song_id) AS song_id"))
        .select("msno", "song_id")
    )


def _unpack_pairs(pairs: DataFrame) -> DataFrame:
    is_packed = isinstance(pairs.schema["song_id"].dataType, ArrayType)
    return pairs.withColumn("song_id", F.explode("song_id")) if is_packed else pairs


def _short_key(column: str, seed: int) -> str:
    return f"xxhash64({seed}, {column})"
