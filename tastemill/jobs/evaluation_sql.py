"""DuckDB reference queries for the evaluation jobs."""

from tastemill.jobs.inputs_sql import (
    COHORT,
    FACTOR_SCORES,
    SONG_VECTORS,
    USER_VECTORS,
    WITH_PAIRS,
    cf_recs_sql,
    dot_product_sql,
    factor_recs_sql,
    item_based_recs_sql,
    precision_sql,
    distinct_pairs_sql,
    popularity_recs_sql,
    user_based_recs_sql,
    weighted_pairs_sql,
)

_MODELS = "(VALUES ('user_cf'), ('item_cf')) models(model)"
_USERS = "(SELECT DISTINCT msno FROM pairs)"


def _cf_precision_sql(cohort: str) -> str:
    return precision_sql(
        f"(FROM {_MODELS}, {cohort})", cf_recs_sql("training"), keys="model, msno"
    )


SAMPLED_USERS = f"{WITH_PAIRS} SELECT draw::BIGINT AS draw, msno FROM {COHORT}"

COHORT_HISTORIES = f"""{WITH_PAIRS}
SELECT msno, song_id, count(*)::INT AS draws, min(draw) AS first_draw
FROM {COHORT} JOIN pairs USING (msno) GROUP BY ALL"""

USER_BASED_RECS_WITH_HITS = f"""{WITH_PAIRS}
SELECT msno, song_id, score, rank, coalesce(weight, 0) AS hit
FROM {user_based_recs_sql('training')} LEFT JOIN pairs USING (msno, song_id)"""

COHORT_PRECISION = f"""{WITH_PAIRS}
SELECT model, draw, msno, precision, avg(precision) OVER (PARTITION BY model) AS mean_precision
FROM {_cf_precision_sql(COHORT)}"""

SAVED_MODEL_PANEL_PRECISION = f"""
SELECT *, avg(precision) OVER () AS mean_precision
FROM {precision_sql('eval_panel', factor_recs_sql(), '(SELECT DISTINCT msno, song_id FROM listens)')}"""

PANEL_PRECISION = f"""{WITH_PAIRS}
SELECT model, count(draw) AS draws, count(*) FILTER (listed = 0) AS empty_lists, avg(precision) AS mean_precision
FROM {_MODELS} LEFT JOIN {_cf_precision_sql('eval_panel')} USING (model) GROUP BY model"""

PAIRED_COMPARISON = f"""{WITH_PAIRS}, scored AS {_cf_precision_sql(_USERS)}
SELECT count(*) AS users, count(*) FILTER (u.precision > i.precision) AS user_cf_wins,
       count(*) FILTER (u.precision < i.precision) AS item_cf_wins, avg(u.precision - i.precision) AS mean_difference,
       stddev_samp(u.precision - i.precision) / sqrt(count(*)) AS standard_error
FROM scored u JOIN scored i USING (msno) WHERE u.model = 'user_cf' AND i.model = 'item_cf'"""

PRECISION_PER_USER = f"{WITH_PAIRS} FROM {_cf_precision_sql(_USERS)}"

MEAN_PRECISION = f"""{WITH_PAIRS}
SELECT model, count(*) AS users, count(*) FILTER (listed > 0) AS served, sum(listed)::BIGINT AS listed,
       sum(hits)::BIGINT AS hits, avg(precision) AS mean_precision
FROM {_cf_precision_sql(_USERS)} GROUP BY model"""

RANKING_METRICS = f"""{WITH_PAIRS}, held_out AS (FROM pairs EXCEPT FROM training),
found AS (SELECT msno, rank, row_number() OVER (PARTITION BY msno ORDER BY rank) AS so_far
          FROM {item_based_recs_sql('training')} SEMI JOIN held_out USING (msno, song_id)),
ideal AS (SELECT m, sum(1 / log2(m + 1)) OVER (ORDER BY m) AS gain FROM range(1, 21) lengths(m))
SELECT msno, held_out, count(rank)::INT AS hits, count(rank) / held_out AS recall,
       coalesce(sum(so_far / rank), 0) / m AS average_precision, coalesce(sum(1 / log2(rank + 1)), 0) / gain AS ndcg,
       coalesce(1 / min(rank), 0) AS reciprocal_rank
FROM (SELECT msno, count(*) AS held_out FROM held_out GROUP BY msno)
JOIN ideal ON m = least(held_out, 20) LEFT JOIN found USING (msno) GROUP BY msno, held_out, m, gain"""

PRECISION_BY_LIST_LENGTH = f"""{WITH_PAIRS}, lengths AS (SELECT range::INT AS n FROM range(1, 21)),
cut AS (FROM {cf_recs_sql('training')} JOIN lengths ON rank <= n), everyone AS (FROM {_MODELS}, lengths, {_USERS})
SELECT model, n, avg(precision) AS mean_precision, avg((hits > 0)::INT) AS hit_rate
FROM {precision_sql('everyone', 'cut', keys='model, n, msno')} GROUP BY ALL"""

PRECISION_BY_HISTORY_SIZE = f"""{WITH_PAIRS}
SELECT model, coalesce(size, 0) AS bucket, count(*) AS users, count(*) FILTER (listed > 0) AS served,
       avg(precision) AS mean_precision
FROM {_cf_precision_sql(_USERS)}
LEFT JOIN (SELECT msno, (2 ** floor(log2(count(*))))::BIGINT AS size FROM training GROUP BY msno) USING (msno)
GROUP BY ALL"""

NEXT_WEEK_PRECISION = f"""{WITH_PAIRS}, fresh AS (FROM {distinct_pairs_sql('new_listens')} EXCEPT FROM pairs),
active AS (SELECT msno, count(*) AS played FROM fresh GROUP BY msno)
SELECT model, count(*) AS users, sum(hits)::BIGINT AS hits, avg(precision) AS mean_precision,
       avg(hits / played) AS mean_recall
FROM (SELECT 'item_cf' AS model, * FROM {precision_sql('active', item_based_recs_sql('pairs'), 'fresh')}
      UNION ALL SELECT 'popular', * FROM {precision_sql('active', popularity_recs_sql('active'), 'fresh')})
GROUP BY model"""

RECOMMENDATION_COVERAGE = f"""{WITH_PAIRS},
exposures AS (
    SELECT model, popularity, coalesce(times, 0) AS exposure, count(*) OVER (PARTITION BY model) AS m,
           row_number() OVER (PARTITION BY model ORDER BY coalesce(times, 0)) AS i
    FROM (FROM {_MODELS}, (SELECT song_id, count(*) AS popularity FROM pairs GROUP BY ALL))
    LEFT JOIN (SELECT model, song_id, count(*) AS times FROM {cf_recs_sql('pairs')} GROUP BY ALL) USING (model, song_id))
SELECT model, sum(exposure)::BIGINT AS listed, avg((exposure > 0)::INT) AS coverage,
       sum((2 * i - m - 1) * exposure) / (m * sum(exposure)) AS gini,
       sum(popularity * exposure) / sum(exposure) AS mean_popularity
FROM exposures GROUP BY model, m HAVING sum(exposure) > 0"""

LIST_DIVERSITY = f"""{WITH_PAIRS},
entries AS (SELECT model, msno, song_id, y, {dot_product_sql('y', 'y')} AS energy
            FROM {cf_recs_sql('pairs')} JOIN {SONG_VECTORS} USING (song_id) WHERE energy > 0)
SELECT model, msno, count(DISTINCT a.song_id) AS songs,
       avg(1 - {dot_product_sql('a.y', 'b.y')} / sqrt(a.energy * b.energy)) AS diversity
FROM entries a JOIN entries b USING (model, msno) WHERE a.song_id <> b.song_id GROUP BY model, msno"""

SAVED_MODEL_LOSS = f"""
WITH cells AS (SELECT msno, song_id, {dot_product_sql('x', 'y')} AS s, {dot_product_sql('x', 'x')} + {dot_product_sql('y', 'y')} AS lengths
               FROM {USER_VECTORS}, {SONG_VECTORS})
SELECT count(weight) AS pairs, coalesce(sum((1 + weight) * (1 - s) ** 2), 0) AS observed_loss,
       coalesce(sum(s * s) FILTER (weight IS NULL), 0) AS unobserved_loss,
       coalesce(sum(0.01 * lengths) FILTER (weight IS NOT NULL), 0) AS penalty,
       observed_loss + unobserved_loss + penalty AS loss
FROM cells LEFT JOIN {weighted_pairs_sql('listens')} USING (msno, song_id)"""

EXACT_PERCENTILES = f"""
WITH placed AS (
    SELECT *, (rank() OVER (PARTITION BY msno ORDER BY score DESC) - 1)
              / count(*) OVER (PARTITION BY msno) AS percentile
    FROM {FACTOR_SCORES})
FROM placed SEMI JOIN new_listens USING (msno, song_id) ANTI JOIN listens USING (msno, song_id)"""
