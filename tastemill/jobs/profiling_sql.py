"""DuckDB reference queries for the profiling jobs."""

from tastemill.jobs.inputs_sql import COMBINED_LOGS, SONG_NAMES, WITH_PAIRS
from tastemill.jobs.preparation_sql import ID_DICTIONARIES

DEGREE_BUCKETS = f"""
SELECT axis, (2 ** floor(log2(pairs)))::BIGINT AS bucket, count(*) AS ids, sum(pairs)::BIGINT AS pairs,
       max(pairs) AS max_degree, sum(pairs * pairs)::BIGINT AS cooccurrences
FROM ({ID_DICTIONARIES}) GROUP BY 1, 2"""

CATALOG_GAPS = f"""{WITH_PAIRS}
SELECT song_id,
       CASE WHEN count(c.song_id) = 0 THEN 'missing' WHEN count(nullif(name, '')) = 0 THEN 'unnamed'
            WHEN count(DISTINCT nullif(name, '')) > 1 THEN 'conflicting'
            WHEN count(c.song_id) > 1 THEN 'repeated' END AS problem,
       users, count(c.song_id) AS catalog_rows
FROM (SELECT song_id, count(*) AS users FROM pairs GROUP BY ALL) LEFT JOIN song_catalog c USING (song_id)
GROUP BY song_id, users HAVING problem IS NOT NULL"""

REQUESTED_HISTORIES = f"""
SELECT msno, song_id, name, count(*) AS plays, 1 + max(target) FILTER (target IN (0, 1)) AS weight
FROM listens LEFT JOIN {SONG_NAMES} USING (song_id)
WHERE msno <> '' AND song_id <> '' AND msno IN (SELECT msno FROM rec_requests) GROUP BY ALL"""

EXACT_SONG_LISTENERS = f"""
SELECT song_id, count(*) AS plays, count(DISTINCT msno) AS listeners
FROM {COMBINED_LOGS} WHERE msno <> '' AND song_id <> '' GROUP BY ALL"""
