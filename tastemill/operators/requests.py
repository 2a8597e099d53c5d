"""Validation and serving of recommendation requests: ``request_id, msno, model, n, k, requested_at``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import SONG, USER
from tastemill.defaults import TOP_N, NUM_NEAREST_USERS
from tastemill.operators.factor_model import FACTOR_MODEL, FactorModel
from tastemill.operators.vector_search import build_vector_index
from tastemill.plans.joins import join_top_ranked, lookup_join
from tastemill.plans.staging import materialize


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests and fill a null ``n`` or ``k`` with its default."""
    return requests.distinct().fillna({"n": TOP_N, "k": NUM_NEAREST_USERS})


def with_rejection_reason(
    requests: DataFrame, models: Iterable[str], known_users: DataFrame
) -> DataFrame:
    """Add a rejection ``reason`` column, null for valid requests. ``known_users`` must be distinct."""
    reason = (
        F.when(~F.coalesce(F.col("model").isin(*models), F.lit(False)), "other_model")
        .when(F.col("n") < 1, "bad_length")
        .when(F.expr("coalesce(msno, '') = '' AND known IS NULL"), "missing_user")
        .when(F.col("known").isNull(), "unknown_user")
    )
    user_flags = known_users.selectExpr("msno", "true AS known")
    return requests.join(user_flags, "msno", "left").select(
        *requests.columns, reason.alias("reason")
    )


def unanswered(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the requests from ``with_rejection_reason`` with no response; any not rejected had no songs left."""
    served_ids = responses.select("request_id").distinct()
    return lookup_join(requests, served_ids, "request_id", "left_anti").fillna(
        {"reason": "nothing_to_recommend"}
    )


def serve_from_lists(
    requests: DataFrame,
    ranked_lists: DataFrame,
    on: Sequence[str],
    limit_column: str = "n",
) -> DataFrame:
    """Join each request to the top rows of its precomputed list, up to the count in ``limit_column``.

    Each list is computed once, however many requests its user makes, and those requests are distributed across tasks.
    """
    return join_top_ranked(
        requests.selectExpr("request_id", *on, f"{limit_column} AS depth"),
        ranked_lists,
        on,
    )


class FactorModelServer:
    """Serves batches of requests from a factor model, building the song index only once."""

    def __init__(self, model: FactorModel) -> None:
        self._users = model.vectors(USER)
        self._index = build_vector_index(model.vectors(SONG), model.factors)

    def check(self, requests: DataFrame) -> DataFrame:
        return with_rejection_reason(
            requests, [FACTOR_MODEL], self._users.selectExpr("id AS msno")
        )

    def answer(self, valid_requests: DataFrame) -> DataFrame:
        """``request_id, msno, song_id, score, rank`` for a stored table of requests that passed ``check``."""
        user_depths = valid_requests.groupBy(F.col("msno").alias("id")).agg(
            F.expr("max(n) AS depth")
        )
        recommendations = materialize(
            self._index.search(self._users.join(user_depths, "id")).toDF(
                "msno", "song_id", "score", "rank"
            )
        )
        return serve_from_lists(valid_requests, recommendations, ["msno"]).select(
            "request_id", *recommendations.columns
        )
