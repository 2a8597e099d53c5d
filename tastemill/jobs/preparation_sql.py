"""DuckDB reference queries for the data preparation jobs."""

from tastemill.jobs.inputs_sql import (
    IN_TRAINING,
    WITH_PAIRS,
    dictionary,
    distinct_pairs_sql,
    weighted_pairs_sql,
)

_INDEXED_PAIRS = f"""(SELECT msno, song_id, user_index, song_index FROM pairs
                JOIN {dictionary('pairs', 'msno', 'user_index')} USING (msno)
                JOIN {dictionary('pairs', 'song_id', 'song_index')} USING (song_id))"""

INDEXED_LOG = f"{WITH_PAIRS} SELECT *, 1 AS obs, {IN_TRAINING} AS in_training FROM {_INDEXED_PAIRS}"

WEIGHTED_SAMPLE = f"""{WITH_PAIRS}
SELECT msno, song_id, user_index, song_index, weight::DOUBLE AS obs
FROM {_INDEXED_PAIRS} JOIN {weighted_pairs_sql('listens')} USING (msno, song_id) WHERE {IN_TRAINING}"""

ID_DICTIONARIES = f"""{WITH_PAIRS}
SELECT 'user' AS axis, msno AS id, id_index, pairs FROM {dictionary('pairs', 'msno', 'id_index')}
UNION ALL SELECT 'song', song_id, id_index, pairs FROM {dictionary('pairs', 'song_id', 'id_index')}"""

EXTENDED_DICTIONARIES = f"""
WITH pairs AS {distinct_pairs_sql('new_listens')},
saved AS (SELECT 'user' AS axis, msno AS id, user_index AS id_index FROM model_users
          UNION ALL SELECT 'song', song_id, song_index FROM model_songs),
seen AS (SELECT 'user' AS axis, msno AS id FROM pairs UNION ALL SELECT 'song', song_id FROM pairs)
SELECT *, false AS added FROM saved
UNION ALL
SELECT axis, id, coalesce(largest, -1) + row_number() OVER (PARTITION BY axis ORDER BY count(*) DESC, id), true
FROM seen ANTI JOIN saved USING (axis, id)
LEFT JOIN (SELECT axis, max(id_index) AS largest FROM saved GROUP BY axis) USING (axis)
GROUP BY axis, id, largest"""

ENCODED_NEW_LISTENS = """
SELECT l.msno, l.song_id, user_index, song_index,
       CASE WHEN coalesce(l.msno, '') = '' OR coalesce(l.song_id, '') = '' THEN 'missing_id'
            WHEN user_index IS NULL AND song_index IS NULL THEN 'unknown_both'
            WHEN user_index IS NULL THEN 'unknown_user'
            WHEN song_index IS NULL THEN 'unknown_song' ELSE 'ok' END AS status
FROM new_listens l
LEFT JOIN model_users u ON u.msno = nullif(l.msno, '')
LEFT JOIN model_songs s ON s.song_id = nullif(l.song_id, '')"""

INDEXED_PLAYS = f"{WITH_PAIRS} FROM listens JOIN {_INDEXED_PAIRS} USING (msno, song_id)"

FEEDBACK_WEIGHTS = f"FROM {weighted_pairs_sql('listens')}"

SAMPLED_PAIRS = f"{WITH_PAIRS} SELECT msno, song_id FROM training"
