"""Connected component helpers. Tasks contract their edges locally to avoid shuffling every pair in a component."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weirlake.llm.batches import Batches
from weirlake.llm.corpus import join_group_results
from weirlake.operators.components import connected_components
from weirlake.storage.scratch import materialize_as_parquet

_EDGE_BATCH_SIZE = 1 << 20


def smallest_reachable(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return (node, smallest) for each node with an edge (a, b), where `smallest` is its component's minimum `first`."""
    contracted_edges = (
        edges.select("a", "b")
        .hint("rebalance", "a")
        .mapInArrow(_contract_edges, "a long, b long")
    )
    members = materialize_as_parquet(
        connected_components(contracted_edges).join(
            nodes.select("node", "first"), "node"
        )
    )
    component_min_ids = members.groupBy("component").agg(
        F.min("first").alias("smallest")
    )
    return join_group_results(members, component_min_ids, "component", "inner").select(
        "node", "smallest"
    )


def to_star_edges(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, endpoint_indices = np.unique(np.concatenate([a, b]), return_inverse=True)
    roots = nodes[
        find_component_roots(
            len(nodes), endpoint_indices[: len(a)], endpoint_indices[len(a) :]
        )
    ]
    return pa.record_batch({"a": nodes, "b": roots}).filter(nodes != roots)


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given the edges (left[i], right[i])."""
    parent = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    return parent


def _contract_edges(batches: Batches) -> Iterator[pa.RecordBatch]:
    edge_buffer = np.zeros((2, 0), np.int64)
    for batch in batches:
        edge_buffer = np.hstack(
            [edge_buffer, [batch["a"].to_numpy(), batch["b"].to_numpy()]]
        )
        if edge_buffer.shape[1] >= _EDGE_BATCH_SIZE:
            yield to_star_edges(*edge_buffer)
            edge_buffer = edge_buffer[:, :0]
    yield to_star_edges(*edge_buffer)
