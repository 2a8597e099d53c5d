"""Locality keys that cluster users, or songs, into bounded groups that mostly read the same data.

Work is partitioned by locality key (``home``), so a group's data is shuffled once regardless of the number of tasks.
Locality keys affect only partitioning, never results.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.axes import AXES, Axis
from tastemill.plans.joins import lookup_join
from tastemill.plans.parallel import map_concurrently
from tastemill.plans.staging import materialize, scratch_scope
from tastemill.sources.workspace import Workspace

# A smaller matrix uses too few tasks to benefit from locality keys.
FEWEST_CELLS = 2**19
HOME_CELLS = 2**15
# A feature with a higher degree, such as a hit song, is a poor indicator of what else its nodes share.
MAX_ANCHOR_DEGREE = 256


@dataclass(frozen=True)
class LocalityKeys:
    """A ``node, home`` lookup table for each axis. Without tables, each node is keyed by its own hash."""

    tables: Mapping[Axis, DataFrame] = field(default_factory=dict)

    @classmethod
    def find(
        cls, cells: Mapping[Axis, DataFrame], count: int, workspace: Workspace
    ) -> LocalityKeys:
        """Compute and store locality keys from each axis's view ``node, feature, crowd`` of a matrix with ``count`` cells.

        A node's *anchor* is its highest-degree feature up to ``MAX_ANCHOR_DEGREE``. Nodes are grouped if following
        anchors for four hops leads to the same node. Groups of more than ``HOME_CELLS`` cells are split by hash.
        """
        if count < FEWEST_CELLS:
            return cls()

        def find_anchors(axis: Axis) -> DataFrame:
            anchor_priority = f"if(crowd <= {MAX_ANCHOR_DEGREE}, shiftleft(crowd, 32) + hash(feature), NULL)"
            node_aggs = (
                F.expr("count(*) AS degree"),
                F.expr(f"max_by(feature, {anchor_priority}) AS anchor"),
            )
            return materialize(cells[axis].groupBy("node").agg(*node_aggs))

        def store_locality_keys(axis: Axis) -> DataFrame:
            hop_exprs = ("node", "degree", "coalesce(anchor, -1 - node) AS place")
            endpoints = anchors[axis].selectExpr(*hop_exprs)
            for hop_axis in (axis.opposite, axis, axis.opposite):
                next_hop = anchors[hop_axis].selectExpr("node AS place", "anchor")
                endpoints = endpoints.join(next_hop, "place", "left").selectExpr(
                    *hop_exprs
                )
            endpoints = materialize(endpoints)
            bucket_counts = endpoints.groupBy("place").agg(
                F.expr(f"ceil(sum(degree) / {HOME_CELLS}) AS pieces")
            )
            keys = lookup_join(endpoints, bucket_counts, "place").selectExpr(
                "node", "hash(place, pmod(hash(node), pieces)) AS home"
            )
            return workspace.store(_table_name(axis), keys)

        with scratch_scope(workspace.spark):
            anchors = map_concurrently(workspace.spark, AXES, find_anchors)
            return cls(map_concurrently(workspace.spark, AXES, store_locality_keys))

    @classmethod
    def load(cls, workspace: Workspace) -> LocalityKeys:
        return cls(
            {
                axis: workspace.read(_table_name(axis))
                for axis in AXES
                if workspace.has(_table_name(axis))
            }
        )

    def attach(
        self, df: DataFrame, axis: Axis, column: str, alias: str = "home"
    ) -> DataFrame:
        """Add the locality key of the node in ``column`` as ``alias``."""
        if not self.tables:
            return df.withColumn(alias, F.hash(column))
        return df.join(self.tables[axis].toDF(column, alias), column)


def _table_name(axis: Axis) -> str:
    return f"{axis.name}_homes"
