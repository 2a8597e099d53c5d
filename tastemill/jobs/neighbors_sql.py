"""DuckDB reference queries for the nearest-neighbor jobs."""

from tastemill.jobs.inputs_sql import (
    COMBINED_LOGS,
    SONG_NAMES,
    PAIR_HASH,
    REQUESTS,
    WITH_PAIRS,
    cosine_similarity_sql,
    distinct_pairs_sql,
    top_n_per_group_sql,
    similar_songs_sql,
    similar_users_sql,
    weighted_pairs_sql,
)

_USER_COLUMNS = "id1 AS user1, id2 AS user2, units / 1e9 AS similarity, rank"
_SONG_COLUMNS = "id1 AS song1, id2 AS song2, units / 1e9 AS similarity, rank"

USER_NEIGHBORS = (
    f"{WITH_PAIRS} SELECT {_USER_COLUMNS} FROM {similar_users_sql('pairs')}"
)

SONG_NEIGHBORS = (
    f"{WITH_PAIRS} SELECT {_SONG_COLUMNS} FROM {similar_songs_sql('pairs')}"
)

WEIGHTED_SONG_NEIGHBORS = f"""
WITH weighted AS {weighted_pairs_sql('listens')}, others AS (FROM {cosine_similarity_sql('weighted', 'song_id')} WHERE id1 <> id2)
SELECT id1 AS song1, id2 AS song2, name, units / 1e9 AS similarity, rank
FROM {top_n_per_group_sql('others', 'id1', 'units DESC, id2', 20)} JOIN {SONG_NAMES} ON song_id = id2"""

CAPPED_USER_NEIGHBORS = f"""{WITH_PAIRS}, kept AS {top_n_per_group_sql('pairs', 'song_id', PAIR_HASH, 100)}
SELECT {_USER_COLUMNS} FROM {similar_users_sql('kept')}"""

REQUESTED_NEAREST_USERS = f"""{WITH_PAIRS},
others AS (SELECT request_id, msno, k, id2, units
           FROM {REQUESTS} JOIN {similar_users_sql('pairs')} ON id1 = msno AND id2 <> msno)
SELECT request_id, msno, id2 AS neighbor, units / 1e9 AS similarity, rank
FROM {top_n_per_group_sql('others', 'request_id', 'units DESC, id2', 'k')}"""

SIMILAR_USER_PAIRS = f"""{WITH_PAIRS}
SELECT id1 AS user1, id2 AS user2, energy1 AS songs1, energy2 AS songs2, shared,
       shared / sqrt(energy1 * energy2) AS similarity
FROM {cosine_similarity_sql('pairs', 'msno')} WHERE id1 < id2 AND 4 * shared * shared >= energy1 * energy2"""

EXACT_SONG_SIMILARITIES = f"""{WITH_PAIRS}
SELECT id1 AS song1, id2 AS song2, units / 1e9 AS similarity FROM {cosine_similarity_sql('pairs', 'song_id')} WHERE id1 < id2"""

SONG_CLUSTERS = f"""
WITH RECURSIVE pairs AS {distinct_pairs_sql('listens')},
strong AS (SELECT id1, id2 FROM {similar_songs_sql('pairs')} WHERE units >= 500000000),
links AS MATERIALIZED (SELECT a.* FROM strong a JOIN strong b ON a.id1 = b.id2 AND a.id2 = b.id1),
reached(song_id, other) AS (
    SELECT song_id, song_id FROM pairs UNION SELECT song_id, id2 FROM reached JOIN links ON id1 = other)
SELECT song_id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY song_id"""

NEIGHBOR_LINK_COUNTS = f"""{WITH_PAIRS}, links AS (FROM {similar_songs_sql('pairs')} WHERE id1 <> id2)
SELECT song_id, count(*) AS users,
       (SELECT count(*) FROM links WHERE id1 = song_id) AS out_links,
       (SELECT count(*) FROM links WHERE id2 = song_id) AS in_links,
       (SELECT count(*) FROM links a JOIN links b ON a.id1 = b.id2 AND a.id2 = b.id1
        WHERE a.id1 = song_id) AS mutual_links
FROM pairs GROUP BY song_id"""

REFRESHED_SONG_NEIGHBORS = f"""{WITH_PAIRS}, all_pairs AS {distinct_pairs_sql(COMBINED_LOGS)}
SELECT {_SONG_COLUMNS}, old_rank FROM {similar_songs_sql('all_pairs')}
LEFT JOIN (SELECT id1, id2, rank AS old_rank FROM {similar_songs_sql('pairs')}) USING (id1, id2)"""

REQUESTED_USERS_NEIGHBORS = f"""
SELECT user1 AS msno, user2 AS neighbor, similarity, rank
FROM ({USER_NEIGHBORS}) WHERE user1 IN (SELECT msno FROM rec_requests)"""


def _user_and_song_neighbors_sql(pairs: str) -> str:
    return f"""(SELECT 'user' AS axis, * FROM {similar_users_sql(pairs)}
                UNION ALL SELECT 'song', * FROM {similar_songs_sql(pairs)})"""


NEIGHBORS_AFTER_USER_DELETION = f"""{WITH_PAIRS}, remaining AS (FROM pairs ANTI JOIN eval_panel USING (msno))
SELECT axis, id1 AS id, id2 AS neighbor, units / 1e9 AS similarity, rank, old_rank FROM {_user_and_song_neighbors_sql('remaining')}
LEFT JOIN (SELECT axis, id1, id2, rank AS old_rank FROM {_user_and_song_neighbors_sql('pairs')}) USING (axis, id1, id2)"""
