"""Recommendations from one global ranking, excluding the items each recipient already has."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, SONG
from tastemill.defaults import TOP_N
from tastemill.operators.interactions import compute_degrees
from tastemill.plans.joins import join_top_ranked, lookup_join
from tastemill.plans.parallel import run_concurrently
from tastemill.plans.ranking import SortOrder, with_row_number, top_k
from tastemill.plans.staging import materialize


def first_unheld(
    owners: DataFrame, items: DataFrame, order: SortOrder, held: DataFrame, longest: int
) -> DataFrame:
    """Return each owner's top ``n`` ``items`` by ``order``, excluding those in ``held``, ranked from 1.

    ``held`` has two columns, named after the keys of ``owners`` and ``items``. No ``n`` may exceed
    ``longest``. An owner with ``h`` items needs only the top ``n + h`` ranks, so the cost is linear in
    the size of ``held`` and the output.
    """
    owner_key, item_key = held.columns
    held_counts = held.groupBy(owner_key).agg(F.expr("count(*) AS holdings"))
    owner_counts = lookup_join(
        owners.select(owner_key, "n"), held_counts, owner_key, "left"
    )
    owner_depths, ranking = run_concurrently(
        owners.sparkSession,
        lambda: materialize(
            owner_counts.selectExpr(
                owner_key, "n", "n + coalesce(holdings, 0) AS depth"
            )
        ),
        lambda: with_row_number(items, order, "rank", start=1),
    )
    candidates = (
        join_top_ranked(owner_depths, ranking)
        .withColumnRenamed("rank", "place")
        .join(held, [owner_key, item_key], "left_anti")
    )
    return (
        top_k(candidates, [owner_key], ["place"], longest)
        .filter("rank <= n")
        .drop("place")
    )


def recommend_popular(pairs: DataFrame, users: DataFrame, n: int = TOP_N) -> DataFrame:
    """For distinct ``users``, the ``n`` unheard songs with the most listeners: ``msno, song_id, users, rank``.

    Users that have no pairs simply get the head of the chart.
    """
    recommendations = _top_unheard_songs(
        pairs, users.withColumn("n", F.lit(n)), pairs, n
    )
    return recommendations.selectExpr(*PAIR_COLUMNS, "pairs AS users", "rank")


def backfill_with_popular(
    recommendations: DataFrame, pairs: DataFrame, users: DataFrame, n: int = TOP_N
) -> DataFrame:
    """The rows ``msno, song_id, rank`` that bring each user's stored list up to ``n`` songs."""
    list_lengths = recommendations.groupBy("msno").agg(F.expr("max(rank) AS listed"))
    users_to_backfill = (
        lookup_join(users, list_lengths, "msno", "left")
        .selectExpr("msno", f"{n} - coalesce(listed, 0) AS n")
        .filter("n > 0")
    )
    excluded = pairs.select(*PAIR_COLUMNS).unionByName(
        recommendations.select(*PAIR_COLUMNS)
    )
    return _top_unheard_songs(pairs, users_to_backfill, excluded, n).selectExpr(
        *PAIR_COLUMNS, f"{n} - n + rank AS rank"
    )


def _top_unheard_songs(
    pairs: DataFrame, users: DataFrame, held: DataFrame, longest: int
) -> DataFrame:
    return first_unheld(
        users,
        compute_degrees(pairs, SONG),
        [F.desc("pairs"), "song_id"],
        held.select(*PAIR_COLUMNS),
        longest,
    )
