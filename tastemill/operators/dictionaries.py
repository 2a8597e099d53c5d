"""Dictionary encoding of user and song ids as dense integer indices, using tables so it scales to any size."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import AXES, PAIR_COLUMNS, Axis
from tastemill.operators.interactions import compute_degrees
from tastemill.operators.matrix import SurrogateKeys
from tastemill.plans.parallel import map_concurrently
from tastemill.plans.ranking import with_row_number
from tastemill.plans.staging import materialize
from tastemill.sources.workspace import Workspace

# Maps each axis to a table with its id column and its index column.
Dictionaries = Mapping[Axis, DataFrame]


@dataclass(frozen=True)
class IndexedPairs:
    """Distinct user-song pairs with their maximum ``weight``, deduplicated without shuffling each play's original ids.

    ``keyed`` holds the pairs by their surrogate ``keys``; ``cells`` holds them with the user and song index and degree.
    """

    keys: SurrogateKeys
    keyed: DataFrame
    dictionaries: Dictionaries
    cells: DataFrame

    @classmethod
    def of(cls, plays: DataFrame) -> IndexedPairs:
        """Index stored rows ``msno, song_id, weight`` as ``build_dictionaries`` would their pairs."""
        keys = SurrogateKeys.of(plays)
        keyed = cells = materialize(
            keys.replace_ids(plays)
            .groupBy(*PAIR_COLUMNS)
            .agg(F.expr("max(weight) AS weight"))
        )

        def build_key_index(axis: Axis) -> DataFrame:
            degrees = compute_degrees(keyed, axis).toDF("key", "pairs")
            return _index_by_frequency(
                keys.names[axis].toDF("key", axis.id_column).join(degrees, "key"),
                axis,
                start=0,
            )

        key_indexes = map_concurrently(plays.sparkSession, AXES, build_key_index)
        for axis, entries in key_indexes.items():
            entries = entries.selectExpr(
                f"key AS {axis.id_column}",
                axis.index_column,
                f"pairs AS {axis.name}_degree",
            )
            cells = cells.join(entries, axis.id_column).drop(axis.id_column)
        return cls(
            keys,
            keyed,
            {axis: entries.drop("key") for axis, entries in key_indexes.items()},
            materialize(cells),
        )


def build_dictionary(pairs: DataFrame, axis: Axis) -> DataFrame:
    """Index the ids of one axis from 0, ordered by descending pair count and then by id."""
    return _index_by_frequency(compute_degrees(pairs, axis), axis, start=0)


def build_dictionaries(pairs: DataFrame) -> Dictionaries:
    return map_concurrently(
        pairs.sparkSession, AXES, lambda axis: build_dictionary(pairs, axis)
    )


def store_dictionaries(pairs: DataFrame, workspace: Workspace) -> Dictionaries:
    """Build both dictionaries, write them as ``user_dictionary`` and ``song_dictionary``, and reload them."""

    def store_dictionary(axis: Axis) -> DataFrame:
        return workspace.store(
            f"{axis.name}_dictionary", lambda: build_dictionary(pairs, axis)
        )

    return map_concurrently(pairs.sparkSession, AXES, store_dictionary)


def extend_dictionary(dictionary: DataFrame, pairs: DataFrame, axis: Axis) -> DataFrame:
    """Append the new ids in ``pairs`` after the largest existing index, most frequent first, flagged as ``added``.

    Ids added by an earlier extension keep their flag.
    """
    columns = (axis.id_column, axis.index_column)
    existing = dictionary.selectExpr(
        *columns, "added" if "added" in dictionary.columns else "false AS added"
    )
    start = existing.selectExpr(f"coalesce(max({axis.index_column}) + 1, 0)").first()[0]
    added = _index_by_frequency(
        compute_degrees(pairs, axis).join(existing, axis.id_column, "left_anti"),
        axis,
        start,
    )
    return existing.unionByName(added.selectExpr(*columns, "true AS added"))


def encode(df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the index column for each id column, with null for unknown ids."""
    for axis, dictionary in dictionaries.items():
        entries = dictionary.select(axis.id_column, axis.index_column)
        df = df.join(entries, axis.id_column, "left").select(
            *df.columns, axis.index_column
        )
    return df


def decode(df: DataFrame, dictionaries: Dictionaries) -> DataFrame:
    """Add the id column for each index column, with null for unknown indices."""
    for axis, dictionary in dictionaries.items():
        entries = dictionary.select(axis.id_column, axis.index_column)
        df = df.join(entries, axis.index_column, "left").select(
            *df.columns, axis.id_column
        )
    return df


def _index_by_frequency(degrees: DataFrame, axis: Axis, start: int) -> DataFrame:
    return with_row_number(
        degrees, [F.desc("pairs"), axis.id_column], axis.index_column, start
    )
