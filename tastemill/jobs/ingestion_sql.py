"""DuckDB reference queries for the ingestion jobs."""

from tastemill.jobs.inputs_sql import SONG_NAMES

_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'


def _parse_csv_sql(table: str, *columns: str) -> str:
    """Build a subquery that parses non-header CSV lines into string ``columns``, with any parse error in ``fault``."""
    select_list = ", ".join(
        f"if(fault IS NULL, l.fields[list_position(h.fields, '{c}')], NULL) AS {c}"
        for c in columns
    )
    return rf"""(
    WITH texts AS (
        SELECT file_id, line_no,
               if(line_no = 1 AND starts_with(line, chr(65279)), line[2:], line) AS unmarked,
               regexp_replace(unmarked, '\r$', '') || ',' AS text
        FROM {table}),
    split AS (
        SELECT file_id, line_no, CASE WHEN regexp_full_match(text, '({_FIELD_PATTERN},)*') THEN
            [nullif(if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f), '')
             FOR f IN regexp_extract_all(text, '{_FIELD_PATTERN},', 1)] END AS fields
        FROM texts)
    SELECT l.file_id, l.line_no,
           CASE WHEN NOT coalesce(list_has_all(h.fields, {list(columns)}), false) THEN 'bad_header'
                WHEN l.fields IS NULL OR len(l.fields) <> len(h.fields) OR l.fields IS NOT DISTINCT FROM h.fields
                THEN 'malformed' END AS fault, {select_list}
    FROM split l LEFT JOIN (FROM split WHERE line_no = 1) h USING (file_id) WHERE l.line_no <> 1)"""


PARSED_LISTEN_LINES = f"""
SELECT file_id, line_no,
       coalesce(fault, CASE WHEN msno IS NULL OR song_id IS NULL THEN 'missing_id'
                            WHEN r.target IN ('0', '1') THEN 'ok' ELSE 'bad_target' END) AS status,
       msno, song_id, CASE r.target WHEN '0' THEN 0 WHEN '1' THEN 1 END AS target
FROM {_parse_csv_sql('listen_lines', 'msno', 'song_id', 'target')} r"""

PARSED_CATALOG_LINES = f"""
SELECT file_id, line_no, coalesce(fault, if(song_id IS NULL, 'missing_id', 'ok')) AS status, song_id, name
FROM {_parse_csv_sql('catalog_lines', 'song_id', 'name')}"""

EXPORTED_CATALOG = (
    "SELECT nullif(song_id, '') AS song_id, nullif(name, '') AS name FROM song_catalog"
)

INGESTION_STATUS_COUNTS = """
SELECT loaded_on,
       CASE WHEN coalesce(msno, '') = '' THEN 'missing_user' WHEN coalesce(song_id, '') = '' THEN 'missing_song'
            WHEN target IS NULL THEN 'missing_target' WHEN target NOT IN (0, 1) THEN 'bad_target'
            ELSE 'ok' END AS outcome,
       count(*) AS n_rows, count(*) - count(DISTINCT listens) AS n_repeats
FROM listens GROUP BY ALL"""

MERGED_PAIRS = """
SELECT msno, song_id, count(*) AS plays, 1 + max(target) FILTER (target IN (0, 1)) AS weight,
       min(loaded_on) AS first_loaded, max(loaded_on) AS last_loaded,
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS change
FROM (SELECT *, false AS is_new FROM listens UNION ALL SELECT *, true FROM new_listens)
WHERE msno <> '' AND song_id <> '' GROUP BY msno, song_id"""

MERGED_CATALOG = f"""
WITH delivered AS (
    FROM ({PARSED_CATALOG_LINES}) WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_id DESC, line_no DESC) = 1)
SELECT song_id, if(d.song_id IS NULL, s.name, d.name) AS name,
       CASE WHEN s.song_id IS NULL THEN 'inserted'
            WHEN d.song_id IS NOT NULL AND d.name IS DISTINCT FROM s.name THEN 'updated' ELSE 'unchanged' END AS change
FROM (FROM {SONG_NAMES} WHERE song_id <> '') s FULL JOIN delivered d USING (song_id)"""
