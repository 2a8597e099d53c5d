"""DuckDB reference query for the end-to-end rebuild from CSV files."""

from tastemill.jobs.inputs_sql import SONG_NAMES, WITH_PAIRS, cf_recs_sql

NAMED_RECS_FROM_SAMPLE = f"""{WITH_PAIRS}
SELECT model, msno, song_id, name, score, rank FROM {cf_recs_sql('training')} JOIN {SONG_NAMES} USING (song_id)"""
