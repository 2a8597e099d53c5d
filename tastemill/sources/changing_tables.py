"""Storage layouts for tables that are updated while being read.

Committed files are immutable: every update goes to a new Parquet directory, which becomes visible
only after its write completes. An interrupted job therefore never exposes a partial update.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup_join
from tastemill.sources.files import write_success_marker
from tastemill.sources.tables import create_local_dataframe
from tastemill.sources.workspace import Workspace

LOOSE_ENTRIES = 16


def format_version_name(version: int) -> str:
    """Zero-pad a version number so that directory names sort in numeric order."""
    return f"{version:010d}"


@dataclass(frozen=True)
class VersionedTable:
    """A table that is fully replaced on each update. Readers see the latest committed version."""

    versions: Workspace

    def read(self) -> DataFrame:
        return self.versions.read(_get_latest_version(self.versions))

    def start(self, first: Callable[[], DataFrame]) -> DataFrame:
        """Return the first version, publishing it if it does not exist yet."""
        return self.versions.store_once(format_version_name(1), first)

    def publish(self, df: DataFrame) -> DataFrame:
        return self.versions.store(_get_next_version(self.versions), df)


@dataclass(frozen=True)
class VersionedTableSet:
    """Tables versioned together, such as those of a model. A version is committed once all are written."""

    versions: Workspace

    def exists(self) -> bool:
        return self.versions.last_name() is not None

    def newest(self) -> Workspace:
        return self.versions.child(_get_latest_version(self.versions))

    @contextmanager
    def publishing(self) -> Iterator[Workspace]:
        """Yield the workspace for the next version and commit it when the block exits successfully."""
        version = replace(self.versions, resume=False).child(
            _get_next_version(self.versions)
        )
        yield version
        write_success_marker(version.spark, version.folder)


@dataclass(frozen=True)
class AppendLog:
    """An append-only table of named entries, such as days or micro-batches. Appends are idempotent by name.

    If names are added in ascending order, ``compact`` keeps the number of directories to read bounded.
    """

    entries: Workspace
    schema: str

    def add(self, name: str, data: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write an entry unless it already exists, and return its rows."""
        return (
            self.entries.read(name, self.schema)
            if self.entries.has(name)
            else self.entries.store(name, data)
        )

    def names(self) -> list[str]:
        return self.entries.names()

    def read(self, before: str | None = None) -> DataFrame:
        """Read the table from all entries, or only from those whose names sort before ``before``."""
        return self._combine(self._paths(before))

    def read_entries(self, names: list[str]) -> DataFrame:
        return self._scan([self.entries.path(name) for name in names])

    def compact(self) -> None:
        """Write a new snapshot if at least ``LOOSE_ENTRIES`` entries have been added since the last one."""
        uncompacted = self.entries.names(after=self._snapshots.last_name() or "")
        if len(uncompacted) >= LOOSE_ENTRIES:
            self._snapshots.store(uncompacted[-1], self.read())

    @property
    def _snapshots(self) -> Workspace:
        return self.entries.child("snapshots")

    def _paths(self, before: str | None) -> list[str]:
        snapshot = self._snapshots.last_name(before)
        uncompacted = [
            name
            for name in self.entries.names(after=snapshot or "")
            if before is None or name < before
        ]
        return ([self._snapshots.path(snapshot)] if snapshot else []) + [
            self.entries.path(name) for name in uncompacted
        ]

    def _combine(self, paths: list[str]) -> DataFrame:
        return self._scan(paths)

    def _scan(self, paths: list[str]) -> DataFrame:
        spark = self.entries.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], self.schema)
        )


@dataclass(frozen=True)
class UpsertLog(AppendLog):
    """A merge-on-read log in which an entry's rows replace all earlier rows with the same ``key``.

    Rows must carry their entry name in the ``batch`` column. An upsert writes only the affected keys,
    and the oldest directory, which holds most of the rows, is only filtered on read.
    """

    key: str

    def _combine(self, paths: list[str]) -> DataFrame:
        base = self._scan(paths[:1])
        deltas = self._scan(paths[1:])
        if len(paths) <= 1:
            return base
        latest_batches = deltas.groupBy(self.key).agg(F.max("batch").alias("batch"))
        upserts = (
            deltas
            if len(paths) == 2
            else lookup_join(deltas, latest_batches, [self.key, "batch"], "left_semi")
        )
        return (
            lookup_join(base, latest_batches.select(self.key), self.key, "left_anti")
            .unionByName(upserts)
            .select(*base.columns)
        )


def _get_latest_version(versions: Workspace) -> str:
    name = versions.last_name()
    if name is None:
        raise FileNotFoundError(f"Nothing is published at {versions.folder}")
    return name


def _get_next_version(versions: Workspace) -> str:
    return format_version_name(int(versions.last_name() or 0) + 1)
