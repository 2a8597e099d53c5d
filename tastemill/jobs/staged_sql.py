"""DuckDB reference queries for the staged matrix jobs."""

from tastemill.jobs.inputs_sql import (
    SONG_NAMES,
    item_based_recs_sql,
    top_n_per_group_sql,
    user_based_recs_sql,
)


def _parse_number_sql(column: str) -> str:
    decimal_pattern = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
    return f"if(regexp_full_match({column}, '{decimal_pattern}'), try_cast(trim({column}) AS DOUBLE), NULL)"


def _index(value: str) -> str:
    return f"if({value} = floor({value}) AND {value} BETWEEN 0 AND 2147483647, {value}, NULL)::INT"


TYPED_CELLS = f"""
SELECT {_index('u')} AS user_index, {_index('s')} AS song_index, if(isfinite(w) AND w >= 0, w, NULL) AS obs,
       user_index IS NOT NULL AND song_index IS NOT NULL AND obs IS NOT NULL AS valid
FROM (SELECT {_parse_number_sql('user_index')} AS u, {_parse_number_sql('song_index')} AS s, {_parse_number_sql('obs')} AS w FROM staged_cells)"""

_CELLS = f"(SELECT user_index, song_index, max(obs) AS obs FROM ({TYPED_CELLS}) WHERE valid GROUP BY ALL)"

CLEAN_CELLS = f"FROM {_CELLS}"

DECODED_CELLS = f"""
SELECT c.*, msno, song_id, name FROM {_CELLS} c
LEFT JOIN model_users USING (user_index) LEFT JOIN model_songs USING (song_index) LEFT JOIN {SONG_NAMES} USING (song_id)"""

NORMALIZED_CELLS = f"""
SELECT *, obs / nullif(sqrt(sum(obs * obs) OVER (PARTITION BY user_index)), 0) AS by_user,
          obs / nullif(sqrt(sum(obs * obs) OVER (PARTITION BY song_index)), 0) AS by_song
FROM {_CELLS}"""

SONG_COSINES = f"""
WITH cells AS (SELECT *, sum(obs * obs) OVER (PARTITION BY song_index) AS energy FROM {_CELLS} WHERE obs > 0)
SELECT a.song_index AS song1, b.song_index AS song2, count(*) AS shared,
       sum(a.obs * b.obs) / sqrt(max(a.energy) * max(b.energy)) AS similarity
FROM cells a JOIN cells b USING (user_index) GROUP BY ALL"""


def _top_k_neighbors_sql(id_column: str, feature_column: str, k: int) -> str:
    cells = f"(SELECT {id_column} AS id, *, sum(obs * obs) OVER (PARTITION BY {id_column}) AS energy FROM pairs)"
    similarities = f"""(SELECT a.id AS id1, b.id AS id2,
                          floor(sum(a.obs * b.obs) * 1e9 / sqrt(max(a.energy) * max(b.energy)) + 0.5)::BIGINT AS units
                   FROM {cells} a JOIN {cells} b USING ({feature_column}) GROUP BY ALL HAVING units > 0)"""
    return top_n_per_group_sql(similarities, "id1", "units DESC, id2", k)


NAMED_RECS_BY_INDEX = f"""
WITH pairs AS (SELECT user_index AS msno, song_index AS song_id, obs FROM {_CELLS} WHERE obs > 0),
lists AS (SELECT 'user_cf' AS model, * FROM {user_based_recs_sql('pairs', neighbors=_top_k_neighbors_sql('msno', 'song_id', 30))}
          UNION ALL SELECT 'item_cf', * FROM {item_based_recs_sql('pairs', neighbors=_top_k_neighbors_sql('song_id', 'msno', 20))})
SELECT model, msno AS user_index, lists.song_id AS song_index, songs.song_id, name, score, rank
FROM lists JOIN model_songs songs ON song_index = lists.song_id JOIN {SONG_NAMES} names ON names.song_id = songs.song_id"""
