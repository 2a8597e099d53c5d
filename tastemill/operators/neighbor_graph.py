"""Graph operations that treat neighbour lists ``node, other, units`` as directed edges."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastemill.plans.joins import lookup_join
from tastemill.plans.staging import materialize

MAX_LOCAL_EDGES = 100_000


def build_undirected_edges(neighbors: DataFrame) -> DataFrame:
    """Return distinct edges ``low < high`` with their maximum ``units`` and direction flags, excluding self-loops."""
    return (
        neighbors.filter("node != other")
        .groupBy(
            F.expr("least(node, other) AS low"), F.expr("greatest(node, other) AS high")
        )
        .agg(
            F.expr("max(units) AS units"),
            F.expr("bool_or(node < other) AS upward"),
            F.expr("bool_or(node > other) AS downward"),
        )
    )


def count_node_links(neighbors: DataFrame) -> DataFrame:
    """Count ``out_links``, ``in_links`` and ``mutual_links`` for each ``node`` with at least one link."""
    endpoints_expr = "stack(2, low, upward, downward, high, downward, upward) AS (node, leaves, enters)"
    return (
        build_undirected_edges(neighbors)
        .selectExpr(endpoints_expr)
        .groupBy("node")
        .agg(
            F.expr("count_if(leaves) AS out_links"),
            F.expr("count_if(enters) AS in_links"),
            F.expr("count_if(leaves AND enters) AS mutual_links"),
        )
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return ``node, component`` for the endpoints of edges ``low, high``; a component's label is one of its nodes.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): each node is merged into the lowest-hashing
    node among itself and its neighbours, and the graph of those representatives is contracted again. The graph
    shrinks geometrically, so even a long chain takes a logarithmic number of iterations. Once at most
    ``max_local_edges`` edges remain, overhead would dominate further iterations, so a single task labels the rest.
    """
    edges = materialize(edges.select("low", "high"))
    contractions = []
    while not contractions or edges.count() > max_local_edges:
        representative_expr = (
            f"min_by(near, xxhash64({len(contractions)}, near)) AS leader"
        )
        adjacency = edges.selectExpr(
            "stack(4, low, low, low, high, high, low, high, high) AS (node, near)"
        )
        representatives = materialize(
            adjacency.groupBy("node").agg(F.expr(representative_expr))
        )
        contractions.append(representatives)
        edges = materialize(
            edges.join(representatives.toDF("low", "first"), "low")
            .join(representatives.toDF("high", "second"), "high")
            .filter("first != second")
            .selectExpr(
                "least(first, second) AS low", "greatest(first, second) AS high"
            )
            .distinct()
        )

    labels = edges.groupBy().applyInArrow(
        _label_components, "node bigint, component bigint"
    )
    for representatives in reversed(contractions):
        labelled = lookup_join(
            representatives, labels.toDF("leader", "component"), "leader", "left"
        )
        labels = labelled.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def local_connected_components(
    low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of an in-memory graph and the smallest node in each one's component.

    Hooks each root to its smallest neighbouring root and compresses paths, until no edge connects two trees.
    """
    nodes, endpoints = np.unique([low, high], return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return nodes, nodes[roots]


def _label_components(edges: pa.Table) -> pa.Table:
    return pa.table(
        list(
            local_connected_components(
                edges["low"].to_numpy(), edges["high"].to_numpy()
            )
        ),
        ["node", "component"],
    )
