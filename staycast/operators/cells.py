"""Partition feature rows into bounded-size k-d tree cells, used as shuffle keys in the nearest-neighbour search.

A point contains a row's numeric features, the indices of its active one-hot features and a hash of its id, in order.
Each category mismatch adds 2 to the squared distance. The hash adds no distance; it only splits groups of duplicates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, expr

from staycast.operators.frames import aggregate
from staycast.operators.sampling import random_uniform
from staycast.operators.vectors import to_matrix
from staycast.runtime import SEED
from staycast.schema import NUMERIC_INPUTS
from staycast.sources.tables import local_table

N_NUMERIC = len(NUMERIC_INPUTS)
NUMBERS = slice(0, N_NUMERIC)
CATEGORIES = slice(N_NUMERIC, -1)

# The target cell size increases if the cell count would exceed this limit. A split leaves at least a quarter of the
# target size on each side, so the broadcast tree has at most 8 * MAX_CELLS nodes.
MAX_CELLS = 1 << 19

# Splits are chosen from a sample of SAMPLE_PER_CELL rows per target cell, for at most CELLS_PER_TASK cells per task.
SAMPLE_PER_CELL = 48
CELLS_PER_TASK = 1024
_FRONTIER_ROWS = 1 << 16


@dataclass(frozen=True, eq=False)
class CellTree:
    """Array-backed k-d tree. Group roots come first, leaves (cells) have column -1, and a right child is left + 1."""

    column: np.ndarray
    value: np.ndarray
    left: np.ndarray

    def goes_right(
        self, coordinate: np.ndarray, node: np.ndarray, n_dims: int
    ) -> np.ndarray:
        is_categorical = _is_categorical(self.column[node], n_dims)
        return np.where(
            is_categorical,
            coordinate == self.value[node],
            coordinate > self.value[node],
        )

    def locate(self, points: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """Return the cell that contains each point."""
        node = roots.astype(np.int64)
        while len(active := np.flatnonzero(self.column[node] >= 0)):
            curr = node[active]
            node[active] = self.left[curr] + self.goes_right(
                points[active, self.column[curr]], curr, points.shape[1]
            )
        return node

    def regions(self, cells_per_region: int) -> np.ndarray:
        """Return the region id of each cell, indexed by node. A region is a range of adjacent leaves in the tree."""
        nodes = np.arange(len(self.column) - 2 * np.count_nonzero(self.column >= 0))
        while len(internal := np.flatnonzero(self.column[nodes] >= 0)):
            nodes[internal] = self.left[nodes[internal]]
            nodes = np.insert(nodes, internal + 1, nodes[internal] + 1)
        region_ids = np.zeros(len(self.column), dtype=np.int32)
        region_ids[nodes] = np.arange(len(nodes)) // cells_per_region
        return region_ids

    def cells_within(
        self, points: np.ndarray, roots: np.ndarray, reach: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (row indices, cells) batches for all cells that may have a point within the row's radius, ``reach``."""
        stack = [
            (np.arange(len(points)), roots.astype(np.int64), np.zeros(points.shape))
        ]
        while stack:
            row, node, bounds = stack.pop()
            in_range, is_leaf = (
                np.sqrt(bounds.sum(axis=1)) < reach[row],
                self.column[node] < 0,
            )
            yield row[in_range & is_leaf], node[in_range & is_leaf]
            children = self._children(
                points, *(arr[in_range & ~is_leaf] for arr in (row, node, bounds))
            )
            for start in range(0, len(children[0]), _FRONTIER_ROWS):
                stack.append(
                    tuple(arr[start : start + _FRONTIER_ROWS] for arr in children)
                )

    def nearest_cells(
        self, points: np.ndarray, roots: np.ndarray, reach: np.ndarray, count: int
    ) -> Iterator[tuple]:
        """Like ``cells_within``, but use a beam search that keeps only the ``count`` nearest nodes per row."""
        batch_size = max(_FRONTIER_ROWS // count, 1)
        for start in range(0, len(points), batch_size):
            row = np.arange(start, min(start + batch_size, len(points)))
            beam = (
                row,
                roots[row].astype(np.int64),
                np.zeros((len(row), points.shape[1])),
            )
            while (is_internal := self.column[beam[1]] >= 0).any():
                children = self._children(points, *(arr[is_internal] for arr in beam))
                row, node, bounds = (
                    np.concatenate([arr[~is_internal], child])
                    for arr, child in zip(beam, children)
                )
                distance = np.sqrt(bounds.sum(axis=1))
                in_range = np.flatnonzero(distance < reach[row])
                in_range = in_range[np.lexsort((distance[in_range], row[in_range]))]
                top_k = in_range[
                    np.arange(len(in_range))
                    - np.searchsorted(row[in_range], row[in_range])
                    < count
                ]
                beam = row[top_k], node[top_k], bounds[top_k]
            yield beam[:2]

    def _children(
        self, points: np.ndarray, row: np.ndarray, node: np.ndarray, bounds: np.ndarray
    ) -> tuple:
        """Pair each row with both children of its node. ``bounds`` holds per-column minimum squared node distances."""
        n_dims = points.shape[1]
        column = self.column[node]
        indices = np.arange(len(row))
        coordinate = points[row, column]
        sq_dist = np.where(
            column < N_NUMERIC,
            (coordinate - self.value[node]) ** 2,
            2 * _is_categorical(column, n_dims),
        )
        far_bounds = bounds.copy()
        far_bounds[indices, column] = np.maximum(bounds[indices, column], sq_dist)
        is_right = self.goes_right(coordinate, node, n_dims)
        children = np.concatenate(
            [self.left[node] + is_right, self.left[node] + ~is_right]
        )
        return np.tile(row, 2), children, np.concatenate([bounds, far_bounds])

    def graft(self, subtrees: dict[int, "CellTree"]) -> "CellTree":
        """Return a new tree with the given cells replaced by their subtrees."""
        column = [self.column.copy()]
        value = [self.value.copy()]
        left = [self.left.copy()]
        n_nodes = len(self.column)
        for cell, subtree in sorted(subtrees.items()):
            for chunks, nodes in (
                (column, subtree.column),
                (value, subtree.value),
                (left, subtree.left + n_nodes - 1),
            ):
                chunks[0][cell] = nodes[0]
                chunks.append(nodes[1:])
            n_nodes += len(subtree.column) - 1
        return CellTree(*map(np.concatenate, (column, value, left)))


def assign_cells(df: DataFrame, tree: CellTree) -> DataFrame:
    """Add a ``cell`` column based on each row's ``search_group`` and ``point``."""
    tree_bc = df.sparkSession.sparkContext.broadcast(tree)

    @arrow_udf("bigint")
    def find_cell(point: pa.Array, group: pa.Array) -> pa.Array:
        return pa.array(tree_bc.value.locate(to_matrix(point), group.to_numpy()))

    return df.withColumn("cell", find_cell("point", "search_group"))


def fit_cell_tree(
    df: DataFrame, group_sizes: dict[int, int], cell_rows: int
) -> CellTree:
    """Partition groups into cells of about ``cell_rows`` points. Each pass splits a cell up to about 1,000 ways."""
    cell_rows = max(cell_rows, sum(group_sizes.values()) // MAX_CELLS)
    n_roots = max(group_sizes, default=0) + 1
    tree = CellTree(
        np.full(n_roots, -1), np.zeros(n_roots), np.zeros(n_roots, dtype=np.int64)
    )
    assigned_df, sizes = (
        df.withColumn("cell", expr("CAST(search_group AS BIGINT)")),
        group_sizes,
    )
    while oversized := {
        cell: size for cell, size in sizes.items() if size > 2 * cell_rows
    }:
        rates = [
            (cell, SAMPLE_PER_CELL / max(cell_rows, size / CELLS_PER_TASK))
            for cell, size in oversized.items()
        ]
        sample_df = assigned_df.join(
            broadcast(local_table(df.sparkSession, rates, "cell bigint, rate double")),
            "cell",
        )
        sample_df = sample_df.filter(
            f"{random_uniform('cells', SEED + len(tree.column), 'id')} < rate"
        )
        subtrees_df = (
            sample_df.select("cell", "point", "rate")
            .groupBy("cell")
            .applyInArrow(_grow_branch, _BRANCH_SCHEMA)
        )
        tree = tree.graft(
            {
                cell: CellTree(*map(np.array, nodes))
                for cell, *nodes in subtrees_df.collect()
            }
        )
        if max(oversized.values()) <= cell_rows * CELLS_PER_TASK:
            break
        assigned_df = assign_cells(df, tree)
        sizes = dict(aggregate(assigned_df, ["cell"], size="count(*)").collect())
    return tree


_BRANCH_SCHEMA = (
    "cell bigint, column array<bigint>, value array<double>, left array<bigint>"
)


def _grow_branch(sample: pa.Table) -> pa.Table:
    points = to_matrix(sample["point"])
    leaf_size = SAMPLE_PER_CELL / max(sample["rate"][0].as_py(), 1)
    nodes = [(-1, 0.0, 0)]
    stack = [(0, points[np.argsort(points[:, -1])])]
    while stack:
        node, rows = stack.pop()
        if len(rows) > leaf_size and (split := _find_best_split(rows, leaf_size / 4)):
            column, value, is_right = split
            nodes[node] = (column, value, len(nodes))
            stack += [(len(nodes), rows[~is_right]), (len(nodes) + 1, rows[is_right])]
            nodes += [(-1, 0.0, 0)] * 2
    column, value, left = zip(*nodes)
    return pa.table(
        {
            "cell": sample["cell"][:1],
            "column": [column],
            "value": [value],
            "left": [left],
        }
    )


def _find_best_split(
    rows: np.ndarray, min_leaf_size: float
) -> tuple[int, float, np.ndarray] | None:
    """Find the split that maximises squared separation times the number of pairs separated.

    Categorical splits are weighted 4x because no point lies near their boundary.
    """
    best_split, best_score = None, -1.0
    for column, coordinate in enumerate(rows.T):
        if _is_categorical(column, rows.shape[1]):
            value = np.abs(
                np.bincount(coordinate.astype(np.intp)) - len(rows) / 2
            ).argmin()
            is_right = coordinate == value
        else:
            distinct_values, counts = np.unique(coordinate, return_counts=True)
            median_index = np.abs(np.cumsum(counts) - len(rows) / 2).argmin()
            value = distinct_values[median_index : median_index + 2].mean()
            is_right = coordinate > value
        n_right = np.count_nonzero(is_right)
        if min(n_right, len(rows) - n_right) < min_leaf_size:
            continue
        if column < N_NUMERIC:
            separation = (
                coordinate[is_right].mean() - coordinate[~is_right].mean()
            ) ** 2
        else:
            separation = 8.0 * _is_categorical(column, rows.shape[1])
        if (score := separation * n_right * (len(rows) - n_right)) > best_score:
            best_split = (column, float(value), is_right)
            best_score = score
    return best_split


def _is_categorical(column, n_dims: int):
    return (column >= N_NUMERIC) & (column < n_dims - 1)
