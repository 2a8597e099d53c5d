"""DuckDB reference queries for the neighborhood model tuning jobs."""

from tastemill.jobs.inputs_sql import (
    PAIR_HASH,
    WITH_PAIRS,
    item_based_recs_sql,
    precision_sql,
    similar_users_sql,
    user_based_recs_sql,
)

# Maps each training percentage to the exclusive upper bound on the pair hash for that sample.
_SAMPLE_HASH_THRESHOLDS = {
    10: "19999999",
    20: "33333333",
    50: "80000000",
    80: "cccccccc",
}


def _neighbor_count_metrics_sql(k: int) -> str:
    recs = user_based_recs_sql("training", neighbors=similar_users_sql("training", k))
    return f"""
    SELECT {k} AS k, sum(listed)::BIGINT AS listed, sum(hits)::BIGINT AS hits, avg(precision) AS mean_precision
    FROM {precision_sql('(SELECT DISTINCT msno FROM pairs)', recs)} HAVING count(*) > 0"""


def _sample_size_metrics_sql(percent: int) -> str:
    sample = f"(FROM pairs WHERE {PAIR_HASH} < '{_SAMPLE_HASH_THRESHOLDS[percent]}')"
    return f"""
    SELECT {percent} AS percent, (SELECT count(*) FROM {sample}) AS training_pairs, sum(hits)::BIGINT AS hits,
           avg(precision) AS mean_precision
    FROM {precision_sql('(SELECT DISTINCT msno FROM test)', item_based_recs_sql(sample, held='known'), 'test')}
    HAVING count(*) > 0"""


def _fold_metrics_sql(fold: int) -> str:
    test, train = (
        f"(FROM folded WHERE part {comparison} {fold})" for comparison in ("=", "<>")
    )
    cohort = f"(SELECT msno, count(*) AS tested FROM {test} GROUP BY msno)"
    return f"""
    SELECT {fold} AS fold, count(*) AS users, sum(hits)::BIGINT AS hits, avg(precision) AS mean_precision,
           avg(hits / tested) AS mean_recall
    FROM {precision_sql(cohort, item_based_recs_sql(train), test)} HAVING count(*) > 0"""


PRECISION_BY_NEIGHBOR_COUNT = WITH_PAIRS + " UNION ALL ".join(
    map(_neighbor_count_metrics_sql, (5, 10, 20, 30, 60))
)

PRECISION_BY_TRAINING_FRACTION = f"""{WITH_PAIRS},
known AS (FROM pairs WHERE {PAIR_HASH} < 'cccccccc'), test AS (FROM pairs EXCEPT FROM known)
{' UNION ALL '.join(map(_sample_size_metrics_sql, _SAMPLE_HASH_THRESHOLDS))}"""

PRECISION_BY_FOLD = f"""{WITH_PAIRS}, folded AS (SELECT *, ('0x' || {PAIR_HASH}[:8])::BIGINT % 5 AS part FROM pairs)
{' UNION ALL '.join(map(_fold_metrics_sql, range(5)))}"""
