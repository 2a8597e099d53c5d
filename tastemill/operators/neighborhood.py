"""User-based and item-based collaborative filtering."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, SONG, USER, Axis
from tastemill.defaults import TOP_N, NUM_SONG_NEIGHBORS, NUM_USER_NEIGHBORS
from tastemill.functions.numbers import from_fixed_point, to_fixed_point
from tastemill.operators import voting
from tastemill.operators.catalog import attach_names
from tastemill.operators.interactions import UserFilter, filter_by_users
from tastemill.operators.matrix import InteractionMatrix
from tastemill.operators.similarity import (
    nearest_neighbors,
    exclude_self_neighbors,
    build_neighbor_table,
)
from tastemill.plans.joins import grouped_lookup_join, lookup_join
from tastemill.plans.parallel import PackedRowAggregator, map_concurrently, union_all
from tastemill.plans.ranking import get_window_group_limit
from tastemill.plans.staging import map_sequentially, materialize
from tastemill.sources.workspace import Workspace

# Maps each model name to the axis on which it searches for neighbours.
MODELS = {"user_cf": USER, "item_cf": SONG}
NEIGHBOR_COUNTS = {USER: NUM_USER_NEIGHBORS, SONG: NUM_SONG_NEIGHBORS}
# Salting threshold, in vote batches. Above this degree, a user can be the neighbour of too many others for one task.
HUB_BALLOTS = 8


@dataclass(frozen=True)
class NeighborModel:
    """An interaction matrix with the stored nearest neighbours of its users or songs.

    On the user axis, a song's score is the summed similarity of the user's neighbours who played it. On
    the song axis, it is the song's summed similarity as a neighbour of the songs in the user's history.
    """

    matrix: InteractionMatrix
    axis: Axis
    neighbors: DataFrame
    k: int

    @classmethod
    def fit(
        cls,
        matrix: InteractionMatrix,
        axis: Axis,
        k: int | None = None,
        *,
        workspace: Workspace | None = None,
        users: UserFilter = None,
    ) -> NeighborModel:
        """Compute and store ``k`` neighbours per ID. If ``users`` is given, the model is valid only for those users."""
        k = NEIGHBOR_COUNTS[axis] if k is None else k
        workspace = workspace or Workspace.scratch(matrix.cells.sparkSession)
        nodes = None
        if users is not None:
            nodes = materialize(
                _get_history_cells(matrix, users)
                .selectExpr(f"{axis.name} AS node")
                .distinct()
            )
        neighbors = workspace.store(
            f"{axis.name}_neighbors",
            lambda: nearest_neighbors(matrix, axis, k, nodes=nodes),
        )
        return cls(matrix, axis, neighbors, k)

    @classmethod
    def load(cls, workspace: Workspace, axis: Axis) -> NeighborModel:
        """Load a model whose matrix and neighbours were both stored in ``workspace``."""
        return cls._of_stored(
            InteractionMatrix.load(workspace),
            axis,
            workspace.read(f"{axis.name}_neighbors"),
        )

    @classmethod
    def from_table(
        cls, pairs: DataFrame, axis: Axis, similarities: DataFrame
    ) -> NeighborModel:
        """Build a model from the user histories in ``pairs`` and a precomputed neighbour table.

        ``similarities`` has ``user1, user2`` or ``song1, song2``, and ``similarity``. Rows without both IDs and a
        positive similarity are ignored, and duplicates keep the maximum similarity.
        """
        src_col = f"{axis.name}1"
        dst_col = f"{axis.name}2"
        max_units = F.expr(f"max({to_fixed_point('similarity', '1')}) AS units")
        edges = materialize(
            similarities.dropna(subset=[src_col, dst_col])
            .groupBy(src_col, dst_col)
            .agg(max_units)
            .filter("units > 0")
        )
        matrix = InteractionMatrix.of(
            pairs, unheard_songs=edges.select(dst_col) if axis == SONG else None
        )
        rank_expr = f"row_number() OVER (PARTITION BY {src_col} ORDER BY units DESC, {dst_col}) AS rank"
        encoded = matrix.encode(
            matrix.encode(edges.selectExpr("*", rank_expr), axis, src_col, "node"),
            axis,
            dst_col,
            "other",
        )
        return cls._of_stored(
            matrix, axis, materialize(encoded.selectExpr("*", "bigint(NULL) AS dot"))
        )

    @classmethod
    def _of_stored(
        cls, matrix: InteractionMatrix, axis: Axis, neighbors: DataFrame
    ) -> NeighborModel:
        return cls(
            matrix,
            axis,
            neighbors,
            neighbors.selectExpr("coalesce(max(rank), 0)").first()[0],
        )

    def keeping(self, k: int, *, include_self: bool = True) -> NeighborModel:
        """Return a copy limited to the top ``k`` stored neighbours, optionally excluding self-matches first."""
        top_neighbors = (
            self.neighbors.filter(f"rank <= {k}")
            if include_self
            else exclude_self_neighbors(self.neighbors, k)
        )
        return replace(self, neighbors=top_neighbors, k=k)

    def neighbor_table(self) -> DataFrame:
        return build_neighbor_table(self.matrix, self.axis, self.neighbors)

    def recommend(
        self,
        n: int = TOP_N,
        users: UserFilter = None,
        *,
        exclude: DataFrame | None = None,
        details: Sequence[str] = (),
        ballot_size: int = voting.VOTE_BATCH_SIZE,
    ) -> DataFrame:
        """Each user's ``n`` best unheard songs as ``msno, song_id, score, rank``.

        ``exclude`` holds further pairs never to list. ``details`` adds columns from
        ``voting.DETAILS``. ``ballot_size`` changes the plan but not the result.
        """
        recs = self._tally(n, users, exclude, details, ballot_size)
        recs = self._decoded(recs, song=self._ids(SONG, "song", "song_id"))
        return recs.selectExpr(
            *PAIR_COLUMNS, f"{from_fixed_point('units')} AS score", "rank", *details
        )

    def coded_lists(
        self,
        n: int = TOP_N,
        users: UserFilter = None,
        *,
        exclude: DataFrame | None = None,
        details: Sequence[str] = (),
        ballot_size: int = voting.VOTE_BATCH_SIZE,
    ) -> DataFrame:
        """Like ``recommend``, but return ``user, song, units, rank``; codes are much cheaper to shuffle than IDs."""
        return self._tally(n, users, exclude, details, ballot_size).drop("home")

    def _tally(
        self,
        n: int,
        users: UserFilter,
        exclude: DataFrame | None = None,
        details: Sequence[str] = (),
        ballot_size: int = voting.VOTE_BATCH_SIZE,
    ) -> DataFrame:
        """Aggregate votes into encoded recommendations that include each user's locality key (``home``)."""
        matrix = self.matrix
        profile = matrix.profiles[USER]
        aggregator = PackedRowAggregator(
            "home", profile.cells * self.k, profile.heavier_than(ballot_size)
        )
        vote_dfs, exclusion_dfs = [], []
        if self.axis == SONG or aggregator.heavy:
            history = (
                _get_history_cells(matrix)
                if users is None
                else materialize(_get_history_cells(matrix, users))
            )
            exclusion_dfs.append(
                history if self.axis == SONG else history.filter(aggregator.heavy)
            )
        if exclude is not None:
            encoded_exclusions = matrix.encode(
                exclude.select(*PAIR_COLUMNS), SONG, "song_id", "song"
            )
            exclusion_dfs.append(
                encoded_exclusions.join(_encode_users(matrix, users), "msno").drop(
                    "msno"
                )
            )
        if exclusion_dfs:
            vote_dfs.append(
                matrix.homes.attach(
                    voting.build_exclusion_votes(union_all(exclusion_dfs), ballot_size),
                    USER,
                    "user",
                )
            )

        if self.axis == SONG:
            item_votes = voting.build_item_votes(
                matrix.homes.attach(history, USER, "user"), self.neighbors
            )
            return voting.aggregate_votes(
                union_all([item_votes, *vote_dfs]), n, aggregator, details
            )
        user_neighbors, cells = self._voters(users), _get_history_cells(matrix)
        if aggregator.heavy:
            vote_dfs.append(self._heavy_ballots(user_neighbors, n, ballot_size))
            user_neighbors, cells = (
                df.filter(f"NOT {aggregator.heavy}") for df in (user_neighbors, cells)
            )
        return voting.aggregate_neighbor_votes(
            user_neighbors, cells, vote_dfs, n, aggregator, details
        )

    def recommend_named(
        self, catalog: DataFrame, n: int = TOP_N, users: UserFilter = None
    ) -> DataFrame:
        """Return the recommendations found in ``catalog`` with their ``name``, looked up once per song, not per row."""
        recs = self._decoded(
            self._tally(n, users),
            song=attach_names(self._ids(SONG, "song", "song_id"), catalog),
        )
        return recs.selectExpr(
            *PAIR_COLUMNS, "name", f"{from_fixed_point('units')} AS score", "rank"
        )

    def recommend_each(self, user_limits: DataFrame) -> DataFrame:
        """Recommend songs to the distinct users in ``user_limits``, each limited by its own ``n``.

        Very large limits cannot be applied before the shuffle, so those users are ranked separately.
        """
        is_small = f"n <= {get_window_group_limit(user_limits.sparkSession)}"
        max_small_n, max_large_n = user_limits.selectExpr(
            f"max(if({is_small}, n, 1))", f"max(if({is_small}, NULL, n))"
        ).first()
        recs = self.recommend(max_small_n or 1, user_limits.filter(is_small))
        if max_large_n:
            recs = recs.unionByName(
                self.recommend(max_large_n, user_limits.filter(f"NOT {is_small}"))
            )
        return lookup_join(recs, user_limits, "msno").filter("rank <= n").drop("n")

    def explain(self, n: int = TOP_N, users: UserFilter = None) -> DataFrame:
        """Return recommendations with each song's number of ``sources``, its top source and that ``contribution``."""
        source_col = f"because_{self.axis.name}"
        recs = self._tally(n, users, details=("votes", "top_source", "top_units"))
        song_ids = self._ids(SONG, "song", "song_id")
        source_ids = self._ids(self.axis, "top_source", source_col)
        explanation_exprs = (
            "votes AS sources",
            source_col,
            f"{from_fixed_point('top_units')} AS contribution",
        )
        recs = self._decoded(recs, song=song_ids, top_source=source_ids)
        return recs.selectExpr(
            *PAIR_COLUMNS,
            f"{from_fixed_point('units')} AS score",
            "rank",
            *explanation_exprs,
        )

    def _ids(self, axis: Axis, code_col: str, id_col: str) -> DataFrame:
        return self.matrix.ids[axis].selectExpr(
            f"code AS {code_col}", f"id AS {id_col}"
        )

    def _decoded(self, recs: DataFrame, **tables: DataFrame) -> DataFrame:
        """Add ``msno`` and the columns of each lookup table to ``recs``. Each keyword is that table's join key."""
        tables["user"] = self._ids(USER, "user", "msno")
        if self.matrix.homes.tables:
            return grouped_lookup_join(materialize(recs), "home", tables)
        for join_key, table in tables.items():
            recs = recs.join(table, join_key)
        return recs

    def _voters(self, users: UserFilter) -> DataFrame:
        user_neighbors = self.neighbors.filter("node != other").selectExpr(
            "node AS user", "other AS source", "units"
        )
        user_neighbors = user_neighbors.join(
            _encode_users(self.matrix, users).drop("msno"), "user"
        )
        return self.matrix.homes.attach(user_neighbors, USER, "user")

    def _heavy_ballots(
        self, user_neighbors: DataFrame, n: int, ballot_size: int
    ) -> DataFrame:
        """Build the votes whose target or source is a heavy user (degree above ``ballot_size``)."""
        cells = _get_history_cells(self.matrix)
        is_heavy = f"degree > {ballot_size}"
        has_hubs = (
            max(profile.largest for profile in self.matrix.profiles.values())
            > HUB_BALLOTS * ballot_size
        )

        def build_light_votes(neighbors: DataFrame) -> DataFrame:
            return voting.build_user_votes(
                neighbors, cells.filter(f"NOT {is_heavy}"), ballot_size, salted=has_hubs
            )

        votes_to_heavy = build_light_votes(user_neighbors.filter(is_heavy))
        heavy_users = (
            _encode_users(self.matrix).filter(is_heavy).selectExpr("user AS source")
        )
        heavy_neighbors = materialize(user_neighbors.join(heavy_users, "source"))
        if heavy_neighbors.isEmpty():
            return votes_to_heavy
        light_votes = build_light_votes(
            user_neighbors.join(heavy_neighbors.select("user"), "user", "left_semi")
        )
        return votes_to_heavy.unionByName(
            voting.build_heavy_user_votes(
                heavy_neighbors, cells.filter(is_heavy), light_votes, n
            )
        )


def recommend_with_both_models(
    matrix: InteractionMatrix,
    n: int = TOP_N,
    users: UserFilter = None,
    workspace: Workspace | None = None,
) -> DataFrame:
    """Fit both models concurrently and return their recommendations, tagged with a ``model`` column."""

    def fit_and_recommend(name: str) -> DataFrame:
        model = NeighborModel.fit(
            matrix, MODELS[name], workspace=workspace, users=users
        )
        return model.recommend(n, users).selectExpr(f"'{name}' AS model", "*")

    return union_all(
        map_concurrently(matrix.cells.sparkSession, MODELS, fit_and_recommend).values()
    )


def recommend_encoded_with_both_models(
    matrix: InteractionMatrix, n: int = TOP_N, users: UserFilter = None
) -> DataFrame:
    """Return both models' ``coded_lists``, tagged with ``model``. They run sequentially to reduce disk usage."""
    workspace = Workspace.scratch(matrix.cells.sparkSession)

    def fit_and_recommend(name: str) -> DataFrame:
        model = NeighborModel.fit(matrix, MODELS[name], users=users)
        return workspace.store(name, model.coded_lists(n, users)).selectExpr(
            f"'{name}' AS model", "*"
        )

    return union_all(
        map_sequentially(workspace.spark, MODELS, fit_and_recommend).values()
    )


def _encode_users(matrix: InteractionMatrix, users: UserFilter = None) -> DataFrame:
    return filter_by_users(
        matrix.ids[USER].selectExpr("id AS msno", "code AS user", "degree"), users
    )


def _get_history_cells(
    matrix: InteractionMatrix, users: UserFilter = None
) -> DataFrame:
    cells = matrix.seen_from(USER).selectExpr(
        "node AS user", "degree", "feature AS song"
    )
    return (
        cells
        if users is None
        else voting.salted_join_by_user(
            cells, _encode_users(matrix, users), "left_semi"
        )
    )
