"""Persistent pair and catalog tables with idempotent, order-independent upserts."""

from __future__ import annotations

import datetime
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import PAIR_COLUMNS
from tastemill.operators.catalog import get_song_names
from tastemill.operators.interactions import FEEDBACK_WEIGHT, HAS_IDS
from tastemill.sources.changing_tables import (
    AppendLog,
    VersionedTable,
    format_version_name,
)
from tastemill.sources.workspace import Workspace

PAIR_TOTALS_SCHEMA = """msno string, song_id string, plays bigint, weight int, first_loaded date, last_loaded date,
                 merged_plays bigint"""


@dataclass(frozen=True)
class PairTable:
    """Merge-on-read table of each pair's ``plays``, maximum ``weight``, load dates and incrementally merged plays.

    Each day's totals are stored as a delta keyed by date, so a merge processes only that day's rows and
    cannot double-count. Reads combine the deltas with the base table; ``compact`` persists the result.
    """

    workspace: Workspace

    def start(self, listens: DataFrame) -> None:
        """Initialize the base table from ``listens`` if it does not exist."""
        if not self._bases.names():
            self._write_base(_compute_pair_totals(listens, merged=False), [])

    def merge_day(self, listens: DataFrame, day: datetime.date) -> None:
        """Merge the rows of ``listens`` loaded on ``day``, unless that day has already been merged."""
        self._days.add(
            day.isoformat(),
            _compute_pair_totals(
                listens.filter(F.col("loaded_on") == day), merged=True
            ),
        )

    def read(self) -> DataFrame:
        return self._current(self._days.names())

    def compact(self) -> None:
        """Compact the daily deltas into a new base table, so that reads need no aggregation."""
        days = self._days.names()
        if days != self._folded_days(self._bases.names()[-1]):
            self._write_base(self._current(days), days)

    @property
    def _days(self) -> AppendLog:
        return AppendLog(self.workspace.child("days"), PAIR_TOTALS_SCHEMA)

    @property
    def _bases(self) -> Workspace:
        return self.workspace.child("bases")

    def _folded_days(self, version: str) -> list[str]:
        return (
            self.workspace.read(f"folded_days/{version}", "days array<string>")
            .first()
            .days
        )

    def _write_base(self, totals: DataFrame, days: list[str]) -> None:
        """Write the manifest of compacted days first, because the base is visible as soon as its write completes."""
        version = format_version_name(len(days))
        manifest = self.workspace.spark.range(1, numPartitions=1).select(
            F.lit(days).cast("array<string>").alias("days")
        )
        self.workspace.store(f"folded_days/{version}", manifest)
        self._bases.store(version, totals)

    def _current(self, days: list[str]) -> DataFrame:
        version = self._bases.names()[-1]
        base = self._bases.read(version, PAIR_TOTALS_SCHEMA)
        pending_days = sorted(set(days) - set(self._folded_days(version)))
        return (
            _add_up(base.unionByName(self._days.read_entries(pending_days)))
            if pending_days
            else base
        )


@dataclass(frozen=True)
class CatalogTable:
    """Table of each song's current ``name``, the source line that set it and its initial name.

    The latest source line takes precedence regardless of merge order, so replays and out-of-order batches are safe.
    """

    table: VersionedTable

    def start(self, catalog: DataFrame) -> None:
        """Publish the initial catalog if the table does not exist."""
        song_names = get_song_names(catalog.filter("song_id != ''"))
        null_source_columns = ("bigint(NULL) AS file_id", "bigint(NULL) AS line_no")
        self.table.start(
            lambda: song_names.selectExpr(
                "song_id", "name", *null_source_columns, "struct(name) AS start"
            )
        )

    def merge(self, lines: DataFrame) -> None:
        """Merge parsed lines ``file_id, line_no, song_id, name``."""
        updates = lines.select("song_id", "name", "file_id", "line_no")
        merged = (
            self.table.read()
            .unionByName(updates, allowMissingColumns=True)
            .groupBy("song_id")
            .agg(
                F.expr("max(struct(file_id, line_no, name)) AS latest"),
                F.expr("max(start) AS start"),
            )
        )
        self.table.publish(
            merged.select(
                "song_id", "latest.name", "latest.file_id", "latest.line_no", "start"
            )
        )

    def read(self) -> DataFrame:
        """``song_id, name`` and the ``change`` since the start: ``inserted``, ``updated`` or ``unchanged``."""
        change_expr = "CASE WHEN start IS NULL THEN 'inserted' WHEN name <=> start.name THEN 'unchanged' ELSE 'updated' END"
        return self.table.read().selectExpr(
            "song_id", "name", f"{change_expr} AS change"
        )


def _compute_pair_totals(listens: DataFrame, *, merged: bool) -> DataFrame:
    plays = listens.filter(HAS_IDS).selectExpr(
        *PAIR_COLUMNS,
        "1L AS plays",
        f"{FEEDBACK_WEIGHT} AS weight",
        "loaded_on AS first_loaded",
        "loaded_on AS last_loaded",
        f"{merged:d}L AS merged_plays",
    )
    return _add_up(plays)


def _add_up(totals: DataFrame) -> DataFrame:
    aggregations = {
        "plays": "sum",
        "weight": "max",
        "first_loaded": "min",
        "last_loaded": "max",
        "merged_plays": "sum",
    }
    return totals.groupBy(*PAIR_COLUMNS).agg(
        *(
            F.expr(f"{agg_func}({column}) AS {column}")
            for column, agg_func in aggregations.items()
        )
    )
