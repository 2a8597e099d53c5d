"""The directory in which a job stores its named output tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tastemill.plans.staging import new_scratch_path, get_shared_dir
from tastemill.sources.csv_folders import read_csv, write_csv
from tastemill.sources.files import list_child_names, has_success_marker
from tastemill.sources.tables import content_digest, create_local_dataframe


@dataclass(frozen=True)
class Workspace:
    """A collection of named tables under one directory.

    Storing a table overwrites any existing table of that name. With ``resume`` set, committed tables
    are reused instead, so a restarted job reruns only its incomplete stages.
    """

    spark: SparkSession
    folder: str
    resume: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str | None, *, resume: bool = False
    ) -> Workspace:
        """Open a workspace at ``folder``, defaulting to a new directory on the cluster's shared storage."""
        folder = (
            folder or f"{get_shared_dir(spark)}/tastemill-output-{uuid.uuid4().hex}"
        )
        return cls(spark, str(folder).rstrip("/"), resume)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Workspace:
        """Create a temporary workspace that lasts until the application ends."""
        return cls(spark, new_scratch_path(spark))

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def child(self, name: str) -> Workspace:
        return replace(self, folder=self.path(name))

    def has(self, name: str) -> bool:
        return has_success_marker(self.spark, self.path(name))

    def names(self, after: str = "") -> list[str]:
        """Return the sorted names of committed tables, optionally only those that sort after ``after``."""
        return [
            name
            for name in list_child_names(self.spark, self.folder)
            if name > after and self.has(name)
        ]

    def last_name(self, before: str | None = None) -> str | None:
        """Return the last committed table name in sort order, optionally only among those before ``before``."""
        names = reversed(list_child_names(self.spark, self.folder))
        return next(
            (
                name
                for name in names
                if (before is None or name < before) and self.has(name)
            ),
            None,
        )

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        if not self.has(name):
            raise FileNotFoundError(f"No finished table at {self.path(name)}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(self.path(name))

    def store(self, name: str, data: DataFrame | Callable[[], DataFrame]) -> DataFrame:
        """Write a Parquet table and return the stored copy.

        Pass a callable if building the DataFrame triggers work that a resumed job should skip.
        """
        if self.resume and self.has(name):
            return self.read(name)
        df = data if isinstance(data, DataFrame) else data()
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def store_once(
        self, name: str, data: DataFrame | Callable[[], DataFrame]
    ) -> DataFrame:
        """Like ``store``, but never overwrite a committed table."""
        return replace(self, resume=True).store(name, data)

    def store_csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write a CSV directory with headers and return the stored copy."""
        if not (self.resume and self.has(name)):
            write_csv(df, self.path(name))
        return read_csv(self.spark, self.path(name), df.schema)

    def bind_to(self, *inputs: DataFrame) -> None:
        """Record the input checksums, raising ``ValueError`` if the workspace was built from different inputs."""
        digests = [(" ".join(map(content_digest, inputs)),)]
        if (
            self.store_once(
                "input_digests",
                create_local_dataframe(self.spark, digests, "digests string"),
            ).collect()
            != digests
        ):
            raise ValueError(
                f"The tables in {self.folder} come from other input; use a new folder"
            )
