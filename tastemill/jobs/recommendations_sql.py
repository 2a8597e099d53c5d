"""DuckDB reference queries for the recommendation jobs."""

from tastemill.jobs.inputs_sql import (
    COMBINED_LOGS,
    IN_TRAINING,
    SONG_NAMES,
    REQUESTS,
    SONG_VECTORS,
    USER_VECTORS,
    WITH_PAIRS,
    cf_recs_sql,
    cosine_similarity_sql,
    dictionary,
    dot_product_sql,
    item_based_recs_sql,
    distinct_pairs_sql,
    popularity_recs_sql,
    top_n_per_group_sql,
    user_based_recs_sql,
)

NAMED_USER_BASED_RECS = f"""{WITH_PAIRS}
SELECT msno, song_id, name, score, rank FROM {user_based_recs_sql('pairs')} JOIN {SONG_NAMES} USING (song_id)"""

NAMED_ITEM_BASED_RECS = f"""{WITH_PAIRS}
SELECT msno, song_id, name, score, rank FROM {item_based_recs_sql('pairs')} JOIN {SONG_NAMES} USING (song_id)"""

NEAREST_USER_RECS = f"""{WITH_PAIRS}, others AS (FROM {cosine_similarity_sql('pairs', 'msno')} WHERE id1 <> id2),
voters AS {top_n_per_group_sql('others', 'id1', 'units DESC, id2', 20)}
SELECT msno, song_id, score, votes::INT AS votes, rank FROM {user_based_recs_sql('pairs', neighbors='voters')}"""

EXPLAINED_ITEM_BASED_RECS = f"""{WITH_PAIRS}
SELECT msno, song_id, score, rank, votes AS sources, top_voter AS because_song, top_vote AS contribution
FROM {item_based_recs_sql('pairs')}"""

BLENDED_RECS = f"""{WITH_PAIRS},
blended AS (
    SELECT msno, song_id, u.rank AS user_cf_rank, i.rank AS item_cf_rank,
           coalesce(21 - u.rank, 0) + coalesce(21 - i.rank, 0) AS points
    FROM {user_based_recs_sql('pairs')} u FULL JOIN {item_based_recs_sql('pairs')} i USING (msno, song_id))
FROM {top_n_per_group_sql('blended', 'msno', 'points DESC, song_id', 20)}"""

RERANKED_RECS = f"""{WITH_PAIRS},
scored AS (
    SELECT msno, song_id, score AS cf_score, {dot_product_sql('x', 'y')} AS factor_score FROM {item_based_recs_sql('pairs', 100)}
    LEFT JOIN {USER_VECTORS} USING (msno) LEFT JOIN {SONG_VECTORS} USING (song_id))
FROM {top_n_per_group_sql('scored', 'msno', 'factor_score DESC NULLS LAST, cf_score DESC, song_id', 20)}"""

POPULAR_UNSEEN_RECS = (
    f"{WITH_PAIRS} FROM {popularity_recs_sql('(SELECT DISTINCT msno FROM pairs)')}"
)

RECS_WITH_FALLBACK = f"""{WITH_PAIRS}, askers AS (SELECT DISTINCT msno FROM rec_requests WHERE msno <> ''),
lists AS (FROM {item_based_recs_sql('pairs')} SEMI JOIN askers USING (msno)),
taken AS (SELECT msno, song_id FROM pairs UNION ALL SELECT msno, song_id FROM lists),
offers AS (SELECT msno, song_id, 'item_cf' AS source, score, rank AS place FROM lists
           UNION ALL SELECT msno, song_id, 'popular', NULL, rank FROM {popularity_recs_sql('askers', 'taken')})
SELECT * EXCLUDE (place) FROM {top_n_per_group_sql('offers', 'msno', 'source, place', 20)}"""

RECS_BY_REQUEST = f"""{WITH_PAIRS}
SELECT request_id, msno, model, song_id, score, rank
FROM {REQUESTS} JOIN {cf_recs_sql('pairs', 2**31 - 1)} USING (msno, model) WHERE rank <= n"""

USER_BASED_REC_CHANGES = f"""{WITH_PAIRS}, all_pairs AS {distinct_pairs_sql(COMBINED_LOGS)}
SELECT msno, song_id, a.rank AS old_rank, b.rank AS new_rank,
       CASE WHEN a.rank IS NULL THEN 'entered' WHEN b.rank IS NULL THEN 'left' ELSE 'moved' END AS change
FROM {user_based_recs_sql('pairs')} a FULL JOIN {user_based_recs_sql('all_pairs')} b USING (msno, song_id)
WHERE a.rank IS DISTINCT FROM b.rank"""

PART_RECS = f"""
WITH purchases AS (SELECT o_custkey::VARCHAR AS msno, l_partkey::VARCHAR AS song_id
                   FROM orders JOIN lineitem ON o_orderkey = l_orderkey),
pairs AS {distinct_pairs_sql('purchases')}, items AS {dictionary('pairs', 'song_id', 'place')},
training AS (SELECT msno, place AS song_id, weight FROM (FROM pairs WHERE {IN_TRAINING}) JOIN items USING (song_id))
SELECT msno AS user_id, items.song_id AS item_id, p_name AS name, score, rank
FROM {item_based_recs_sql('training')} lists JOIN items ON place = lists.song_id
JOIN part ON p_partkey::VARCHAR = items.song_id"""

SAMPLE_USER_BASED_RECS = f"{WITH_PAIRS} SELECT msno, song_id, score, rank FROM {user_based_recs_sql('training')}"

SAMPLE_ITEM_BASED_RECS = f"{WITH_PAIRS} SELECT msno, song_id, score, rank FROM {item_based_recs_sql('training')}"

EXPLAINED_USER_BASED_RECS = f"""{WITH_PAIRS}
SELECT msno, song_id, score, rank, votes AS sources, top_voter AS because_user, top_vote AS contribution
FROM {user_based_recs_sql('pairs')}"""
