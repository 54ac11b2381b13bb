"""Cluster confirmed duplicate pairs using connected components."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faretrail.llm.frames import Batches, map_batches
from faretrail.operators.components import component_roots

EDGE_SCHEMA = "node long, neighbour long"
EDGES_PER_TASK = 500_000


def spanning_stars(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest with one edge from each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    node_indices = np.arange(len(nodes))
    parent = node_indices.copy()
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes[parent != node_indices], nodes[parent[parent != node_indices]]


def build_edge_batch(edges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Reduce pairs of endpoint arrays to an ``EDGE_SCHEMA`` batch of star edges with the same connectivity."""
    endpoints = np.concatenate(
        [np.empty((2, 0), np.int64), *map(np.stack, edges)], axis=1
    )
    return pa.record_batch(
        list(spanning_stars(*endpoints)), names=["node", "neighbour"]
    )


def _contract_edges(batches: Batches) -> Batches:
    yield build_edge_batch(
        [(batch["node"].to_numpy(), batch["neighbour"].to_numpy()) for batch in batches]
    )


def find_component_roots(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each node ``id`` to ``root``, the smallest id in its connected component. Roots are omitted.

    ``edges_df`` must be materialized. Each task first contracts a bounded partition of the edges into stars,
    which saves most of the iterations that the general algorithm would need.
    """
    num_tasks = max(1, math.ceil(edges_df.count() / links_per_task))
    stars_df = map_batches(
        edges_df.repartitionByRange(num_tasks, "neighbour", "node"),
        _contract_edges,
        EDGE_SCHEMA,
    )
    return component_roots(stars_df).withColumnRenamed("node", "id")
