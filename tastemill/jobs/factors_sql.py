"""DuckDB reference queries for the jobs that serve from the saved factor model."""

from tastemill.jobs.inputs_sql import (
    FACTOR_SCORES,
    SONG_NAMES,
    SONG_VECTORS,
    USER_VECTORS,
    dot_product_sql,
    factor_recs_sql,
    distinct_pairs_sql,
    top_n_per_group_sql,
)

_UNSEEN_SCORES = f"(FROM {FACTOR_SCORES} ANTI JOIN listens USING (msno, song_id))"

NAMED_FACTOR_RECS = f"SELECT msno, song_id, name, score, rank FROM {factor_recs_sql()} JOIN {SONG_NAMES} USING (song_id)"

UNSEEN_FACTOR_RECS = (
    f"FROM {top_n_per_group_sql(_UNSEEN_SCORES, 'msno', 'score DESC, song_id', 20)}"
)

SONG_AUDIENCES = f"SELECT song_id, msno, score, rank FROM {top_n_per_group_sql(_UNSEEN_SCORES, 'song_id', 'score DESC, msno', 20)}"

FACTOR_SIMILAR_SONGS = f"""
WITH songs AS (SELECT *, {dot_product_sql('y', 'y')} AS energy FROM {SONG_VECTORS} WHERE energy > 0),
cosines AS (
    SELECT a.song_id AS song1, b.song_id AS song2,
           round({dot_product_sql('a.y', 'b.y')} / sqrt(a.energy * b.energy), 9) AS similarity
    FROM songs a, songs b WHERE a.song_id <> b.song_id)
FROM {top_n_per_group_sql('cosines', 'song1', 'similarity DESC, song2', 20)}"""

SCORED_NEW_PAIRS = f"""
SELECT msno, song_id, {dot_product_sql('x', 'y')} AS score,
       CASE WHEN x IS NULL AND y IS NULL THEN 'cold_both' WHEN x IS NULL THEN 'cold_user'
            WHEN y IS NULL THEN 'cold_song' ELSE 'scored' END AS status
FROM {distinct_pairs_sql('new_listens')} LEFT JOIN {USER_VECTORS} USING (msno) LEFT JOIN {SONG_VECTORS} USING (song_id)"""
