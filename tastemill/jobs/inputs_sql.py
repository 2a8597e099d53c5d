"""Subqueries shared by the jobs' DuckDB reference queries.

They favor clarity over performance, using plain self-joins, and are meant for verifying the jobs on small datasets.
"""

from __future__ import annotations

PAIR_HASH = "md5('42|' || msno || '|' || song_id)"
IN_TRAINING = f"{PAIR_HASH} < '19999999'"
SONG_NAMES = (
    "(SELECT song_id, min(nullif(name, '')) AS name FROM song_catalog GROUP BY song_id)"
)
REQUESTS = """(SELECT DISTINCT request_id, msno, model, coalesce(n, 20) AS n, coalesce(k, 20) AS k, requested_at
               FROM rec_requests)"""
COMBINED_LOGS = "(FROM listens UNION ALL FROM new_listens)"


def distinct_pairs_sql(listens: str) -> str:
    return f"(SELECT DISTINCT msno, song_id, 1 AS weight FROM {listens} WHERE msno <> '' AND song_id <> '')"


def weighted_pairs_sql(listens: str) -> str:
    return f"""(SELECT msno, song_id, 1 + max(target) AS weight FROM {listens}
                WHERE msno <> '' AND song_id <> '' AND target IN (0, 1) GROUP BY ALL)"""


# Query prefix that defines the ``pairs`` and ``training`` CTEs.
WITH_PAIRS = f"WITH pairs AS {distinct_pairs_sql('listens')}, training AS (FROM pairs WHERE {IN_TRAINING})"


def top_n_per_group_sql(
    relation: str, partition_by: str, order_by: str, limit: int | str
) -> str:
    return f"""(FROM (SELECT *, row_number() OVER (PARTITION BY {partition_by} ORDER BY {order_by})::INT AS rank FROM {relation})
                WHERE rank <= {limit})"""


def dictionary(pairs: str, id_column: str, index_column: str) -> str:
    return f"""(SELECT {id_column}, count(*) AS pairs, row_number() OVER (ORDER BY count(*) DESC, {id_column}) - 1 AS {index_column}
                FROM {pairs} GROUP BY {id_column})"""


COHORT = f"""(SELECT draw::INT AS draw, msno FROM range(100) draws(draw) JOIN {dictionary('pairs', 'msno', 'place')}
              ON place = ('0x' || md5('42|' || draw)[:8])::BIGINT
                         % nullif((SELECT count(DISTINCT msno) FROM pairs), 0))"""


def cosine_similarity_sql(pairs: str, id_column: str) -> str:
    """Build a subquery of cosine similarities between ids that share a feature.

    Its columns are ``id1``, ``id2``, the dot product ``shared``, the squared norms ``energy1`` and ``energy2``,
    and ``units``, the cosine scaled by 1e9 and rounded to an integer.
    """
    feature_column = "song_id" if id_column == "msno" else "msno"
    cells = f"""(SELECT {id_column} AS id, {feature_column} AS feature, weight,
                        sum(weight * weight) OVER (PARTITION BY {id_column})::BIGINT AS energy FROM {pairs})"""
    return f"""(SELECT *, floor(shared * 1e9 / sqrt(energy1 * energy2) + 0.5)::BIGINT AS units FROM (
                SELECT a.id AS id1, b.id AS id2, sum(a.weight * b.weight)::BIGINT AS shared,
                       a.energy AS energy1, b.energy AS energy2
                FROM {cells} a JOIN {cells} b USING (feature) GROUP BY ALL))"""


def similar_users_sql(pairs: str, k: int = 30) -> str:
    return top_n_per_group_sql(
        cosine_similarity_sql(pairs, "msno"), "id1", "units DESC, id2", k
    )


def similar_songs_sql(pairs: str, k: int = 20) -> str:
    return top_n_per_group_sql(
        cosine_similarity_sql(pairs, "song_id"), "id1", "units DESC, id2", k
    )


def _top_unseen_sql(contributions: str, held: str, n: int | str) -> str:
    scores = f"""(SELECT msno, song_id, sum(units) / 1e9 AS score, count(*) AS votes, max(units) / 1e9 AS top_vote,
                         first(voter ORDER BY units DESC, voter) AS top_voter
                  FROM {contributions} ANTI JOIN {held} USING (msno, song_id) GROUP BY msno, song_id)"""
    return top_n_per_group_sql(scores, "msno", "score DESC, song_id", n)


def user_based_recs_sql(
    pairs: str, n: int | str = 20, neighbors: str | None = None
) -> str:
    contributions = f"""(SELECT id1 AS msno, song_id, id2 AS voter, units
                 FROM {neighbors or similar_users_sql(pairs)} JOIN {pairs} held ON held.msno = id2)"""
    return _top_unseen_sql(contributions, pairs, n)


def item_based_recs_sql(
    pairs: str, n: int | str = 20, held: str | None = None, neighbors: str | None = None
) -> str:
    contributions = f"""(SELECT msno, id2 AS song_id, id1 AS voter, units
                 FROM {neighbors or similar_songs_sql(pairs)} JOIN {pairs} held ON held.song_id = id1)"""
    return _top_unseen_sql(contributions, held or pairs, n)


def cf_recs_sql(pairs: str, n: int | str = 20) -> str:
    return f"""(SELECT 'user_cf' AS model, * FROM {user_based_recs_sql(pairs, n)}
                UNION ALL SELECT 'item_cf', * FROM {item_based_recs_sql(pairs, n)})"""


def popularity_recs_sql(users: str, held: str = "pairs") -> str:
    candidates = f"(SELECT msno, song_id, users FROM {users}, (SELECT song_id, count(*) AS users FROM pairs GROUP BY ALL))"
    return top_n_per_group_sql(
        f"(FROM {candidates} ANTI JOIN {held} USING (msno, song_id))",
        "msno",
        "users DESC, song_id",
        20,
    )


def precision_sql(
    cohort: str, recs: str, ground_truth: str = "pairs", keys: str = "msno"
) -> str:
    """Build a subquery that adds ``listed``, ``hits`` and ``precision`` to each cohort row."""
    return f"""(SELECT cohort.*, coalesce(n_listed, 0)::INT AS listed, coalesce(n_hits, 0)::INT AS hits,
                       coalesce(n_hits / n_listed, 0) AS precision
                FROM {cohort} cohort LEFT JOIN (
                    SELECT {keys}, count(*) AS n_listed, count(truth.msno) AS n_hits
                    FROM {recs} lists LEFT JOIN {ground_truth} truth USING (msno, song_id) GROUP BY ALL) USING ({keys}))"""


def _valid_vectors_sql(table: str, id_column: str, alias: str) -> str:
    return f"""(SELECT {id_column}, features::DOUBLE[] AS {alias} FROM {table}
                WHERE len(features) = 10 AND len([x FOR x IN features IF isfinite(x)]) = 10)"""


def dot_product_sql(left: str, right: str) -> str:
    return (
        "("
        + " + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(1, 11))
        + ")"
    )


USER_VECTORS = _valid_vectors_sql("model_users", "msno", "x")
SONG_VECTORS = _valid_vectors_sql("model_songs", "song_id", "y")
FACTOR_SCORES = f"(SELECT msno, song_id, {dot_product_sql('x', 'y')} AS score FROM {USER_VECTORS}, {SONG_VECTORS})"


def factor_recs_sql(n: int | str = 20) -> str:
    return top_n_per_group_sql(FACTOR_SCORES, "msno", "score DESC, song_id", n)
