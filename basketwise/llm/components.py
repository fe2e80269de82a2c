"""Connected components of an undirected graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from basketwise.operators.graph import min_reachable_ids

_EDGES_PER_TASK = 1_000_000


def min_connected_ids(ids: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum id in each id's component. Edge endpoints are indices into ``ids``."""
    nodes, node_idx = np.unique(ids, return_inverse=True)
    src = node_idx[src]
    dst = node_idx[dst]
    roots = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        src, dst = roots[src], roots[dst]
    return nodes[roots[node_idx]]


def _to_star_edges(edge_batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [column.to_numpy() for column in pa.Table.from_batches(edge_batches).columns]
    )
    min_ids = min_connected_ids(endpoints, *np.arange(len(endpoints)).reshape(2, -1))
    nodes, first_idx = np.unique(endpoints, return_index=True)
    is_leaf = nodes != min_ids[first_idx]
    return pa.record_batch(
        {"node": nodes[is_leaf], "neighbour": min_ids[first_idx][is_leaf]}
    )


def connected_components(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``id`` in a materialized edge list to its ``component`` (the minimum id).

    Each task first contracts chunks of about ``links_per_task`` edges locally, so merging the
    components across tasks takes only a few join iterations.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_per_task:
                yield _to_star_edges(buffer)
                buffer = []
        if buffer:
            yield _to_star_edges(buffer)

    num_partitions = edges.count() // links_per_task + 1
    star_edges = edges.coalesce(num_partitions).mapInArrow(
        contract_partition, "node long, neighbour long"
    )
    return min_reachable_ids(star_edges.distinct()).toDF("id", "component")
