"""Scoring lists ``msno, song_id, rank`` against distinct true pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, USER
from tastemill.defaults import COHORT_SAMPLE_SIZE, SEED
from tastemill.functions.hashing import seeded_hash
from tastemill.operators.dictionaries import build_dictionary
from tastemill.plans.joins import lookup_join
from tastemill.plans.staging import materialize

# A decimal sum does not depend on row order, so equally good models tie exactly.
EXACT_MEAN_PRECISION = "try_divide(double(sum(CAST(precision AS decimal(22, 20)))), count(*)) AS mean_precision"


def draw_cohort(
    pairs: DataFrame, sample_size: int = COHORT_SAMPLE_SIZE, seed: int = SEED
) -> DataFrame:
    """Sample users uniformly with replacement, using a seeded hash of the draw number. Returns ``draw, msno``."""
    dictionary = build_dictionary(pairs, USER)
    index_expr = (
        f"try_mod({seeded_hash('id', seed=seed)}, {dictionary.count()}) AS user_index"
    )
    sampled_indices = pairs.sparkSession.range(sample_size).selectExpr(
        "int(id) AS draw", index_expr
    )
    return materialize(
        sampled_indices.join(dictionary, "user_index").select("draw", "msno")
    )


def cross_join_values(
    cohort: DataFrame, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Cross join the cohort with a small list of values, such as model names or settings."""
    return cohort.select(F.explode(F.lit(list(values))).alias(column), "*")


def with_hits(lists: DataFrame, truth: DataFrame) -> DataFrame:
    """Add ``hit``: 1 if the recommended pair is in the ground truth, else 0."""
    joined = lists.join(
        truth.selectExpr(*PAIR_COLUMNS, "1 AS hit"), PAIR_COLUMNS, "left"
    )
    return joined.selectExpr(*lists.columns, "coalesce(hit, 0) AS hit")


def list_precision(
    cohort: DataFrame, lists: DataFrame, truth: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``listed``, ``hits``, ascending ``hit_ranks`` and ``precision`` to every row of the cohort.

    ``by`` names additional join keys, present in both tables, that distinguish multiple lists for one
    user. A user without a list has precision 0.
    """
    keys = [*by, "msno"]
    hit_stats = (
        with_hits(lists, truth)
        .groupBy(*keys)
        .agg(
            F.expr("int(count(*)) AS listed"),
            F.expr("int(sum(hit)) AS hits"),
            F.expr(
                "sort_array(collect_list(rank) FILTER (WHERE hit = 1)) AS hit_ranks"
            ),
        )
    )
    return lookup_join(cohort, hit_stats, keys, "left").selectExpr(
        *cohort.columns,
        "coalesce(listed, 0) AS listed",
        "coalesce(hits, 0) AS hits",
        "coalesce(hit_ranks, array()) AS hit_ranks",
        "coalesce(hits / listed, 0D) AS precision",
    )


def with_mean_precision(user_metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add each group's ``mean_precision`` to its rows, without shuffling a whole group into one partition."""
    user_metrics = materialize(user_metrics)
    if not by:
        return user_metrics.withColumn(
            "mean_precision",
            F.lit(user_metrics.selectExpr("avg(precision)").first()[0]).cast("double"),
        )
    return lookup_join(
        user_metrics,
        user_metrics.groupBy(*by).agg(F.expr("avg(precision) AS mean_precision")),
        list(by),
    )


def summarize_precision(user_metrics: DataFrame, *by: str) -> DataFrame:
    """Aggregate ``list_precision`` output into ``users``, ``served``, ``listed``, ``hits`` and ``mean_precision``."""
    return user_metrics.groupBy(*by).agg(
        F.expr("count(*) AS users"),
        F.expr("count_if(listed > 0) AS served"),
        F.expr("sum(listed) AS listed"),
        F.expr("sum(hits) AS hits"),
        F.expr("avg(precision) AS mean_precision"),
    )


def summarize_precision_recall(user_metrics: DataFrame, by: str) -> DataFrame:
    """Aggregate precision and recall from ``list_precision`` output with each user's ground-truth count in ``pairs``."""
    return user_metrics.groupBy(by).agg(
        F.expr("count(*) AS users"),
        F.expr("sum(hits) AS hits"),
        F.expr("avg(precision) AS mean_precision"),
        F.expr("avg(hits / pairs) AS mean_recall"),
    )


def with_ranking_metrics(user_metrics: DataFrame, n: int) -> DataFrame:
    """Add ``recall``, ``average_precision``, ``ndcg`` and ``reciprocal_rank`` at ``n``.

    Expects ``list_precision`` output with each user's ground-truth count in ``pairs``.
    """

    def array_sum(terms: str) -> str:
        return f"aggregate({terms}, 0D, (sum, term) -> sum + term)"

    def dcg(ranks: str) -> str:
        return array_sum(f"transform({ranks}, rank -> 1 / log2(rank + 1))")

    max_hits = f"least(pairs, {n})"
    return user_metrics.selectExpr(
        "*",
        "hits / pairs AS recall",
        f"{array_sum('transform(hit_ranks, (rank, earlier) -> (earlier + 1) / rank)')} / {max_hits} AS average_precision",
        f"{dcg('hit_ranks')} / {dcg(f'sequence(1, {max_hits})')} AS ndcg",
        "coalesce(1 / array_min(hit_ranks), 0D) AS reciprocal_rank",
    )


def compute_diversity(
    lists: DataFrame, keys: Sequence[str], unit_vectors: DataFrame, num_factors: int
) -> DataFrame:
    """For each list, count the ``songs`` found in ``unit_vectors`` and compute their mean pairwise cosine distance.

    The squared norm of a sum of ``n`` unit vectors is ``n`` plus their pairwise cosines, so no self-join is needed.
    """
    squared_sum = " + ".join(
        f"pow(sum(vector[{dim}]), 2)" for dim in range(num_factors)
    )
    return (
        lists.join(unit_vectors.withColumnRenamed("id", "song_id"), "song_id")
        .groupBy(*keys)
        .agg(F.expr("count(*) AS songs"), F.expr(f"{squared_sum} AS squared_sum"))
        .filter("songs > 1")
        .selectExpr(
            *keys,
            "songs",
            "1 - try_divide(squared_sum - songs, songs * (songs - 1)) AS diversity",
        )
    )


def summarize_exposure(
    lists: DataFrame, songs: DataFrame, song_count: int
) -> DataFrame:
    """Compute ``listed``, ``coverage``, ``gini`` and ``mean_popularity`` per ``model`` over songs ``song_id, pairs``.

    The Gini coefficient requires sorting songs by exposure. Songs with equal exposure are grouped
    first, which leaves fewer than ``sqrt(2 * listed)`` rows to sort.
    """
    exposure_histogram = (
        lookup_join(
            lists.groupBy("model", "song_id").agg(F.expr("count(*) AS exposure")),
            songs,
            "song_id",
        )
        .groupBy("model", "exposure")
        .agg(F.expr("count(*) AS songs"), F.expr("sum(double(pairs)) AS popularity"))
        .selectExpr(
            "*",
            "sum(songs) OVER (PARTITION BY model ORDER BY exposure DESC) - songs AS above",
        )
    )
    gini_weight = f"double({song_count} - songs - 2 * above)"
    return exposure_histogram.groupBy("model").agg(
        F.expr("sum(songs * exposure) AS listed"),
        F.expr(f"sum(songs) / {song_count} AS coverage"),
        F.expr(
            f"sum({gini_weight} * songs * exposure) / sum(songs * exposure) / {song_count} AS gini"
        ),
        F.expr("sum(popularity * exposure) / sum(songs * exposure) AS mean_popularity"),
    )
