"""DuckDB reference queries for the final results of the request streaming jobs."""

from tastemill.jobs.inputs_sql import (
    SONG_NAMES,
    REQUESTS,
    USER_VECTORS,
    factor_recs_sql,
)

_ANSWERS_CTE = f"""
WITH accepted AS (FROM {REQUESTS} SEMI JOIN {USER_VECTORS} USING (msno) WHERE model = 'als' AND n > 0),
answers AS (FROM accepted JOIN {factor_recs_sql('(SELECT max(n) FROM accepted)')} USING (msno) WHERE rank <= n)"""

NAMED_ANSWERS = f"""{_ANSWERS_CTE}
SELECT request_id, msno, song_id, name, score, rank FROM answers JOIN {SONG_NAMES} USING (song_id)"""

REQUEST_PRECISION = f"""{_ANSWERS_CTE},
played AS (
    SELECT DISTINCT request_id, song_id FROM answers JOIN new_listens USING (msno, song_id)
    WHERE played_at > requested_at AND played_at <= requested_at + INTERVAL 24 HOURS)
SELECT *, hits / greatest(listed, 1) AS precision FROM (
    SELECT request_id, msno, (SELECT count(*) FROM answers a WHERE a.request_id = r.request_id)::INT AS listed,
           (SELECT count(*) FROM played p WHERE p.request_id = r.request_id)::INT AS hits
    FROM accepted r WHERE requested_at IS NOT NULL)"""
