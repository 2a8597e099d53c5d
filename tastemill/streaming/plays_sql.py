"""DuckDB reference queries for the final results of the play streaming jobs."""

from tastemill.jobs.inputs_sql import (
    IN_TRAINING,
    distinct_pairs_sql,
    top_n_per_group_sql,
    similar_songs_sql,
)

_DATED_PLAYS = "listens WHERE msno <> '' AND song_id <> '' AND played_at IS NOT NULL"

VALID_PLAYS = f"""
SELECT DISTINCT msno, song_id, played_at, target + 1 AS obs, {IN_TRAINING} AS in_training
FROM {_DATED_PLAYS} AND target IN (0, 1)"""

DAILY_CHARTS = f"""
WITH counts AS (SELECT played_at::DATE AS played_on, song_id, count(DISTINCT msno) AS users, count(*) AS plays
                FROM {_DATED_PLAYS} GROUP BY ALL)
FROM {top_n_per_group_sql('counts', 'played_on', 'users DESC, song_id', 20)}"""

WEEKLY_SONG_NEIGHBORS = f"""WITH pairs AS {distinct_pairs_sql('new_listens')}
SELECT id1 AS song1, id2 AS song2, shared, units / 1e9 AS similarity, rank FROM {similar_songs_sql('pairs')}"""
