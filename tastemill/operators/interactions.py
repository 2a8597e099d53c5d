"""Transform play logs into the user-song pairs used for model training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS, Axis
from tastemill.defaults import SEED, TRAINING_FRACTION
from tastemill.functions.hashing import in_sample, seeded_digest
from tastemill.plans.joins import lookup_join, apply_bloom_filter
from tastemill.plans.ranking import top_k

HAS_IDS = "msno != '' AND song_id != ''"
HAS_FEEDBACK = "target IN (0, 1)"
# Positive feedback has weight 2 and any other play has weight 1; invalid targets map to NULL.
FEEDBACK_WEIGHT = f"if({HAS_FEEDBACK}, target + 1, NULL)"
ROW_OUTCOME = f"""CASE WHEN coalesce(msno, '') = '' THEN 'missing_user'
                   WHEN coalesce(song_id, '') = '' THEN 'missing_song'
                   WHEN target IS NULL THEN 'missing_target'
                   WHEN NOT {HAS_FEEDBACK} THEN 'bad_target'
                   ELSE 'ok' END"""

# Users to select: a single user ID, a DataFrame with an msno column, or None for all users.
UserFilter = str | DataFrame | None


class InvalidRowsError(ValueError):
    """Raised in strict mode when the input contains invalid rows."""


def raise_on_invalid_rows(invalid_df: DataFrame, message: str) -> None:
    """Raise ``InvalidRowsError`` with an example row if ``invalid_df`` is not empty."""
    example = invalid_df.first()
    if example is not None:
        raise InvalidRowsError(f"{message}, for example {example.asDict()}")


def get_distinct_pairs(listens: DataFrame) -> DataFrame:
    """Every ``(msno, song_id)`` once, whatever the feedback; rows lacking an id are dropped."""
    return listens.filter(HAS_IDS).select(*PAIR_COLUMNS).distinct()


def get_weighted_plays(listens: DataFrame) -> DataFrame:
    """Return plays that have both IDs and valid feedback, with the feedback ``weight``."""
    return listens.filter(f"{HAS_IDS} AND {HAS_FEEDBACK}").selectExpr(
        *PAIR_COLUMNS, "target + 1 AS weight"
    )


def get_weighted_pairs(listens: DataFrame) -> DataFrame:
    """Return each pair that has valid feedback, with its maximum feedback ``weight``."""
    return (
        get_weighted_plays(listens)
        .groupBy(*PAIR_COLUMNS)
        .agg(F.expr("max(weight) AS weight"))
    )


def find_new_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Return the distinct pairs in ``new`` that are not in ``old``, dropping rows with a missing ID."""
    return subtract_pairs(
        new, apply_bloom_filter(old, new, ", ".join(PAIR_COLUMNS))
    ).filter(HAS_IDS)


def subtract_pairs(new: DataFrame, old: DataFrame) -> DataFrame:
    """Like ``find_new_pairs``, but keep missing IDs. Unlike an anti-join, this deduplicates before the shuffle."""
    tagged = new.selectExpr(*PAIR_COLUMNS, "true AS is_new").unionByName(
        old.selectExpr(*PAIR_COLUMNS, "false AS is_new")
    )
    return (
        tagged.groupBy(*PAIR_COLUMNS)
        .agg(F.expr("every(is_new) AS is_new"))
        .filter("is_new")
        .select(*PAIR_COLUMNS)
    )


def sample_training_pairs(
    pairs: DataFrame, fraction: float = TRAINING_FRACTION, seed: int = SEED
) -> DataFrame:
    """Return a deterministic sample in which all rows of a pair are kept or dropped together."""
    return pairs.filter(in_sample(fraction, seed))


def compute_degrees(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Count the ``pairs`` of each user or song."""
    return pairs.groupBy(axis.id_column).agg(F.expr("count(*) AS pairs"))


def downsample_song_listeners(
    pairs: DataFrame, max_listeners: int, seed: int = SEED
) -> DataFrame:
    """Keep at most ``max_listeners`` pairs per song, choosing those with the smallest seeded hash."""
    hashed = pairs.selectExpr(
        "*", f"{seeded_digest(*PAIR_COLUMNS, seed=seed)} AS digest"
    )
    return top_k(hashed, ["song_id"], ["digest", "msno"], max_listeners).select(
        *pairs.columns
    )


def filter_by_users(df: DataFrame, users: UserFilter) -> DataFrame:
    """Return the rows for the given users. A filter on a single ID is pushed down to the scan."""
    if users is None:
        return df
    if isinstance(users, str):
        return df.filter(F.col("msno") == users)
    return lookup_join(df, users.select("msno").distinct(), "msno", "left_semi")
