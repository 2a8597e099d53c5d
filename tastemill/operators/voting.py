"""Aggregate neighbour votes into ranked recommendations of unheard songs.

Both neighbourhood models score songs by weighted voting. A *vote row* belongs to one ``user`` and comes
from one ``source``, a similar user or a heard song. It holds an array of ``songs`` and their similarity
weights in ``units``: one per song, or a single one for all. A user's own songs are added as zero-weight
*exclusion votes*, which filter them out in the same aggregation and avoid an anti-join. Vote rows are not
exploded until they have been shuffled by their user's partition key, ``home``. A song's vote rows for one
``home`` are adjacent in the shuffle, so they compress to little more than one row. Most user-based votes get
their songs only after that shuffle, from one copy of each history per task. All ids are encoded matrix ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import (
    join_top_ranked,
    lookup_join,
    salted_lookup_join,
    tiled_join,
)
from tastemill.plans.parallel import (
    PackedRowAggregator,
    estimate_partition_count,
    union_all,
)
from tastemill.plans.ranking import with_group_row_number, top_k
from tastemill.plans.staging import materialize

# Approximate maximum number of songs per vote row; users with longer histories count as heavy.
VOTE_BATCH_SIZE = 2048

VOTE_COLUMNS = ("user", "degree", "home", "source", "songs", "units")
# Optional aggregates to report for each recommended song in addition to its score.
DETAIL_AGGREGATES = {
    "votes": "count(*)",
    # Use a single numeric ordering key, because a struct would force a sort aggregate instead of a hash aggregate.
    "top_source": f"min_by(source, source - units * {2**63}BD)",
    "top_units": "max(units)",
}


def build_exclusion_votes(interactions: DataFrame, batch_size: int) -> DataFrame:
    """Build zero-weight votes that exclude ``interactions`` (``user, degree, song``) from the recommendations."""
    return _chunk_histories(interactions, batch_size).selectExpr(
        "user", "degree", "user AS source", "songs", "array(0L) AS units"
    )


def build_item_votes(interactions: DataFrame, neighbors: DataFrame) -> DataFrame:
    """Build item-based votes: each song in a user's history votes for its neighbours."""
    neighbor_lists = (
        neighbors.filter("node != other")
        .groupBy(F.col("node").alias("source"))
        .agg(F.expr("collect_list(struct(other, units)) AS list"))
        .selectExpr("source", "list.other AS songs", "list.units AS units")
    )
    return lookup_join(
        interactions.withColumnRenamed("song", "source"), neighbor_lists, "source"
    ).select(*VOTE_COLUMNS)


def build_user_votes(
    neighbors: DataFrame, interactions: DataFrame, batch_size: int, *, salted: bool
) -> DataFrame:
    """Build user-based votes: each of ``neighbors`` (``user, degree, home, source, units``) votes for all its songs.

    Set ``salted`` if one user can be the neighbour of very many others, which would skew the join.
    """
    histories = _chunk_histories(interactions, batch_size).selectExpr(
        "user AS source", "songs"
    )
    joined = (
        salted_lookup_join(neighbors, histories, "source", "home")
        if salted
        else lookup_join(neighbors, histories, "source")
    )
    return joined.withColumn("units", F.array("units")).select(*VOTE_COLUMNS)


def build_heavy_user_votes(
    neighbors: DataFrame, interactions: DataFrame, other_votes: DataFrame, n: int
) -> DataFrame:
    """Build the votes of heavy users, such as venues, for only the songs that can still reach the top ``n``.

    Joining their full histories to every user they neighbour would be quadratic. The ``panel`` column
    holds a user's set of heavy neighbours. Songs with no other votes tie if they occur in the histories of
    the same subset of it, so only the first by id can qualify: ``n``, plus as many as the user may have heard.
    This is computed once per distinct neighbour set. These songs and those in ``other_votes`` are
    then looked up in ``interactions``, the heavy users' histories.
    """
    neighbor_sets = materialize(
        neighbors.groupBy("user", "degree").agg(
            F.expr("sort_array(collect_list(source)) AS panel")
        )
    )
    set_members = (
        neighbor_sets.select("panel")
        .distinct()
        .selectExpr("panel", "explode(panel) AS user")
    )
    song_listeners = (
        tiled_join(set_members, interactions, ["user"])
        .groupBy("panel", "song")
        .agg(F.expr("sort_array(collect_list(user)) AS backers"))
    )
    ranked_songs = with_group_row_number(
        song_listeners, ["panel", "backers"], ["song"], "rank", start=1
    ).drop("backers")
    top_songs = join_top_ranked(
        neighbor_sets.selectExpr("*", f"degree + {n} AS depth"), ranked_songs, ["panel"]
    )
    other_songs = other_votes.join(neighbor_sets, "user", "left_semi").selectExpr(
        "user", "degree", "explode(songs) AS song"
    )
    candidates = (
        top_songs.select(*other_songs.columns).unionByName(other_songs).distinct()
    )
    return (
        salted_join_by_user(candidates, neighbors)
        .join(
            interactions.selectExpr("user AS source", "song"),
            ["source", "song"],
            "left_semi",
        )
        .selectExpr(
            "user",
            "degree",
            "home",
            "source",
            "array(song) AS songs",
            "array(units) AS units",
        )
    )


def aggregate_votes(
    votes: DataFrame,
    n: int,
    aggregator: PackedRowAggregator,
    details: Sequence[str] = (),
) -> DataFrame:
    """Return each user's top ``n`` non-excluded songs ranked by total ``units``, with ties broken by the smaller id."""
    return aggregator.apply(votes, lambda df, is_colocated: _count(df, n, details))


def aggregate_neighbor_votes(
    neighbors: DataFrame,
    interactions: DataFrame,
    other_votes: Sequence[DataFrame],
    n: int,
    aggregator: PackedRowAggregator,
    details: Sequence[str] = (),
) -> DataFrame:
    """Aggregate the user-based votes of ``neighbors``, their users' exclusion votes and any ``other_votes``.

    Equivalent to ``aggregate_votes`` over ``build_user_votes``, ``build_exclusion_votes`` and ``other_votes``.
    A user's neighbours are shuffled as one row, without songs. Each history is sent once to each task that needs
    it, regardless of how many users it votes for there, so even a neighbour of every user is not a hot key.
    The ``user`` column of ``neighbors`` and of ``interactions`` must not contain heavy users.
    """
    num_partitions = estimate_partition_count(
        neighbors.sparkSession, aggregator.expanded_rows
    )
    partition_expr = f"pmod(hash(home), {num_partitions}) AS task"
    with_exclusion_exprs = (
        "array_append(roll.source, user) AS sources",
        "array_append(roll.units, 0L) AS units",
    )
    neighbor_lists = neighbors.groupBy("user", "home").agg(
        F.expr("collect_list(struct(source, units)) AS roll")
    )
    neighbor_lists = neighbor_lists.selectExpr(
        partition_expr,
        "home",
        "user",
        *with_exclusion_exprs,
        "CAST(NULL AS array<bigint>) AS songs",
    )
    histories = interactions.groupBy(F.col("user").alias("source")).agg(
        F.expr("sort_array(collect_list(song)) AS history")
    )
    replicated_histories = (
        neighbor_lists.selectExpr("task", "explode(sources) AS source")
        .distinct()
        .join(histories, "source")
    )
    combined = neighbor_lists.unionByName(
        replicated_histories.selectExpr("task", "array(source) AS sources", "history"),
        allowMissingColumns=True,
    )
    for votes in other_votes:
        regular_votes = (
            votes.filter(f"NOT ({aggregator.heavy})") if aggregator.heavy else votes
        )
        regular_votes = regular_votes.selectExpr(
            partition_expr, "home", "user", "array(source) AS sources", "units", "songs"
        )
        combined = combined.unionByName(regular_votes, allowMissingColumns=True)
    votes_with_songs = (
        combined.repartitionById(num_partitions, "task")
        .selectExpr("* EXCEPT (sources)", "posexplode(sources) AS (slot, source)")
        .withColumn("units", F.expr("units[slot]"))
        .withColumn(
            "history", F.expr("first(history, true) OVER (PARTITION BY task, source)")
        )
        .filter("user IS NOT NULL")
        .selectExpr(
            "task",
            "home",
            "user",
            "source",
            "coalesce(songs, history) AS songs",
            "array(units) AS units",
        )
    )
    recommendations = _count(
        votes_with_songs, n, details, ("task", "home", "user")
    ).drop("task")
    if aggregator.heavy is None:
        return recommendations
    return recommendations.unionByName(
        _count(union_all(other_votes).filter(aggregator.heavy), n, details)
    )


def salted_join_by_user(
    songs: DataFrame, users: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``user, degree, song`` rows to a few ``user, degree`` rows per user, salting in proportion to degree."""
    replicated_users = users.selectExpr(
        "*", f"explode(sequence(0, ceil(degree / {VOTE_BATCH_SIZE}) - 1)) AS piece"
    )
    return (
        songs.selectExpr("*", _chunk_id_expr(VOTE_BATCH_SIZE))
        .join(replicated_users.drop("degree"), ["user", "piece"], how)
        .drop("piece")
    )


def _count(
    votes: DataFrame,
    n: int,
    details: Sequence[str],
    group_keys: Sequence[str] = ("home", "user"),
) -> DataFrame:
    scores = (
        votes.selectExpr(
            *group_keys, "source", "units", "posexplode(songs) AS (slot, song)"
        )
        .selectExpr(
            *group_keys,
            "source",
            "song",
            "units[least(slot, size(units) - 1)] AS units",
        )
        .groupBy(*group_keys, "song")
        .agg(
            F.expr("sum(units) AS total"),
            F.expr("min(units) > 0 AS unheard"),
            *(F.expr(f"{DETAIL_AGGREGATES[detail]} AS {detail}") for detail in details),
        )
        .filter("unheard")
        .selectExpr(*group_keys, "song", "total AS units", *details)
    )
    return top_k(scores, group_keys, [F.desc("units"), "song"], n)


def _chunk_histories(interactions: DataFrame, batch_size: int) -> DataFrame:
    """Split each user's history into ``songs`` arrays of bounded length."""
    return interactions.groupBy(
        "user", "degree", F.expr(_chunk_id_expr(batch_size))
    ).agg(F.expr("collect_list(song) AS songs"))


def _chunk_id_expr(batch_size: int) -> str:
    return f"pmod(hash(song), ceil(degree / {batch_size})) AS piece"
