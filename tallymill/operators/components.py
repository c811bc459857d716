"""Connected components by randomised contraction.

Each iteration assigns every node a leader from its own component and replaces nodes with their leaders, until no
edges remain. Leaders are chosen by a new random priority each time, which shrinks the graph by a constant factor per
iteration regardless of diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
Each task first finds the components of its own chunk of edges, so the algorithm finishes once one chunk remains.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.joins import lookup
from tallymill.operators.mapping import rebatch
from tallymill.sources.scratch import materialize


def connected_components(edges: DataFrame, chunk_edges: int = 1_000_000) -> DataFrame:
    """Return ``node`` and ``component`` for every node connected to another node by the edges ``a``, ``b``.

    A component is identified by an arbitrary member node. Each task holds ``chunk_edges`` edges at a time.
    """
    leader_mappings = []
    edges = materialize(_normalize_edges(edges), "edges")
    while (n_chunks := math.ceil(edges.count() / chunk_edges)) > 1:
        stars = materialize(
            _contract_to_local_stars(
                edges.coalesce(n_chunks), len(leader_mappings), chunk_edges
            ),
            "stars",
        )
        leaders = materialize(
            stars.groupBy("node").agg(F.min_by("hub", "priority").alias("component")),
            "leaders",
        )
        leader_mappings.append(leaders)
        spokes = stars.where("node <> hub")
        # Only the hub join needs salting: a hub can have any number of spokes, but a node has at most one per chunk.
        spokes = lookup(
            spokes, leaders.toDF("hub", "b"), ["hub"], "inner", salt_by="node"
        )
        spokes = lookup(spokes, leaders.toDF("node", "a"), ["node"], "inner")
        edges = materialize(_normalize_edges(spokes), "edges")

    stars = _contract_to_local_stars(
        edges.coalesce(1), len(leader_mappings), chunk_edges
    )
    components = materialize(stars.selectExpr("node", "hub AS component"), "components")
    for leaders in reversed(leader_mappings):
        merged = lookup(
            leaders,
            components.toDF("component", "merged"),
            ["component"],
            salt_by="node",
        )
        components = materialize(
            merged.selectExpr("node", "coalesce(merged, component) AS component"),
            "components",
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _contract_to_local_stars(
    edges: DataFrame, seed: int, chunk_edges: int
) -> DataFrame:
    """Replace each connected component within a chunk with a star graph whose hub is its lowest-priority node."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in rebatch(batches, chunk_edges):
            endpoints = pa.chunked_array(chunk["a"].chunks + chunk["b"].chunks)
            priorities = np.concatenate(
                [chunk["a_priority"].to_numpy(), chunk["b_priority"].to_numpy()]
            )
            nodes = pc.unique(endpoints.take(np.argsort(priorities)))
            node_indices = pc.index_in(endpoints, nodes).to_numpy()
            node_priorities = np.empty(len(nodes), np.int64)
            node_priorities[node_indices] = priorities
            hubs = label_components(len(nodes), *np.split(node_indices, 2))
            yield pa.record_batch(
                {
                    "node": nodes,
                    "hub": nodes.take(hubs),
                    "priority": node_priorities[hubs],
                }
            )

    node_type = edges.schema["a"].dataType.simpleString()
    prioritized_edges = edges.selectExpr(
        "a",
        "b",
        f"xxhash64({seed}, a) AS a_priority",
        f"xxhash64({seed}, b) AS b_priority",
    )
    return prioritized_edges.mapInArrow(
        contract, f"node {node_type}, hub {node_type}, priority bigint"
    )


def label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``n_nodes - 1`` with the smallest node in its connected component."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent
