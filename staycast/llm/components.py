"""Distributed connected components using iterative graph contraction.

In each iteration, every task runs union-find on its partition's edges and picks a random root per local component.
Nodes that appear in several partitions connect their local roots, and those edges form the next iteration's graph.
A task emits each node at most once, so even a node with a third of all edges does not become a hot key. Random roots
shrink even long paths by a constant factor per iteration.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.llm.arrays import splitmix64
from staycast.operators.frames import aggregate, project
from staycast.runtime import materialize, ship_package

EDGES_PER_TASK = 1 << 20


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each ``(left, right)`` pair in place. ``roots`` maps each element to its set's minimum."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_local_roots(step: int, edges: pa.Table) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        [edges["node"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    order = np.argsort(splitmix64(splitmix64(nodes) + step))
    roots = np.arange(len(nodes))
    union_sets(roots, *np.argsort(order)[endpoints.reshape(2, -1)])
    return pa.record_batch({"node": nodes[order], "root": nodes[order][roots]})


def _contract_edges(
    step: int, links_per_task: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges, processing oversized partitions in chunks to bound memory usage."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) > 2 * links_per_task:
            yield _find_local_roots(step, pa.Table.from_batches(buffer))
            buffer = []
    if buffer:
        yield _find_local_roots(step, pa.Table.from_batches(buffer))


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its component's ``root``, an arbitrary node in that component.

    ``edges`` must have non-null bigint columns ``node`` and ``other``. Duplicate edges and self-loops are allowed.
    """
    ship_package(edges.sparkSession)
    edges = materialize(edges.select("node", "other"))
    root_mappings = []
    while num_edges := edges.count():
        partitioned = (
            edges.distinct()
            .repartition("node")
            .coalesce(-(-num_edges // links_per_task))
        )
        local_roots = partitioned.mapInArrow(
            partial(_contract_edges, len(root_mappings), links_per_task),
            "node bigint, root bigint",
        )
        merged = materialize(
            aggregate(
                local_roots, ["node"], root="min(root)", roots="collect_set(root)"
            )
        )
        root_mappings.append(merged.select("node", "root"))
        edges = merged.selectExpr(
            "explode(array_remove(roots, root)) AS node", "root AS other"
        )
    components = (
        root_mappings.pop() if root_mappings else project(edges, "node", root="other")
    )
    for mapping in reversed(root_mappings):
        joined = mapping.join(
            project(components, root="node", last_root="root"), "root", "left"
        )
        components = project(joined, "node", root="coalesce(last_root, root)")
    return components
