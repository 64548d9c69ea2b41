"""Angular Voronoi partitioning, with inner product bounds derived from cell summaries.

Each vector is assigned to the nearest pivot by angle. Angles obey the triangle inequality, so a vector of norm ``n`` at
angle ``a`` from a pivot scores at most ``n * cos(a - r)`` against any unit query within ``r`` of that pivot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Widen bounds well beyond floating-point rounding error so that ties are never pruned.
_BOUND_TOLERANCE = 1e-6
_KMEANS_ITERATIONS = 5


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert a column of integer arrays to a matrix, zero-padding each row to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _norms_and_directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the L2 norms and unit vectors. A zero vector stays zero, so it is orthogonal to every vector."""
    norms = np.linalg.norm(vectors.astype(float), axis=1)
    return norms, vectors / np.where(norms > 0, norms, 1)[:, None]


def _pairwise_angles(
    directions: np.ndarray, other_directions: np.ndarray
) -> np.ndarray:
    return np.arccos(np.clip(directions @ other_directions.T, -1, 1))


def _score_upper_bound(norms: np.ndarray, min_angles: np.ndarray) -> np.ndarray:
    return norms[:, None] * (np.cos(np.maximum(min_angles, 0)) + _BOUND_TOLERANCE)


def choose_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Run spherical k-means on a shuffled sample and return the unit centroids in greedy nearest-neighbor order."""
    directions = _norms_and_directions(sample[sample.any(axis=1)])[1]
    if not len(directions):
        return np.eye(1, sample.shape[1])
    pivots = np.unique(directions[:count], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(pivots)
        np.add.at(sums, (directions @ pivots.T).argmax(axis=1), directions)
        norms, centroids = _norms_and_directions(sums)
        pivots = np.where(norms[:, None] > _BOUND_TOLERANCE, centroids, pivots)
    similarity, order = pivots @ pivots.T, [0]
    for _ in pivots[1:]:
        similarity[:, order[-1]] = -np.inf
        order.append(int(similarity[order[-1]].argmax()))
    return pivots[order]


def locate(vectors: np.ndarray, pivots: np.ndarray) -> dict[str, np.ndarray]:
    """Return each vector's assigned ``cell``, its ``angle`` to that cell's pivot, and its ``norm``."""
    norms, directions = _norms_and_directions(vectors)
    cosines = directions @ pivots.T
    return {
        "cell": cosines.argmax(axis=1),
        "angle": np.arccos(np.clip(cosines.max(axis=1), -1, 1)),
        "norm": norms,
    }


@dataclass(frozen=True)
class CellRepresentatives:
    """A few high-scoring vectors from each data cell. As real candidates, they give lower bounds on top-k scores."""

    ids: np.ndarray
    vectors: np.ndarray

    def floors(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return a lower bound on each query's k-th highest score, divided by the query's norm."""
        norms, directions = _norms_and_directions(queries)
        if len(self.ids) < k:
            return np.full(len(queries), -np.inf)
        scores = (
            directions @ self.vectors.T.astype(float)
            - _BOUND_TOLERANCE * _norms_and_directions(self.vectors)[0]
        )
        scores[query_ids[:, None] == self.ids] = -np.inf
        return np.where(norms > 0, np.partition(scores, -k, axis=1)[:, -k], -np.inf)


@dataclass(frozen=True)
class CellSummary:
    """Statistics per non-empty cell: pivot, row count, max angle, and either max norm or min score lower bound."""

    cells: np.ndarray
    pivots: np.ndarray
    rows: np.ndarray
    radius: np.ndarray
    bound: np.ndarray


@dataclass(frozen=True)
class Routing:
    """A plan for co-partitioning queries and data.

    Query cells are sorted in pivot order and split into groups of ``group_rows`` queries, so small cells share a group
    and a hot cell spans several. Each group's candidate data is divided into ``slices`` of bounded size.
    """

    queries: CellSummary
    group_rows: int
    first_cell: np.ndarray
    last_cell: np.ndarray
    slices: np.ndarray

    @classmethod
    def plan(
        cls, data: CellSummary, queries: CellSummary, group_rows: int, slice_rows: int
    ) -> "Routing":
        cell_ends = np.cumsum(queries.rows)
        group_starts = np.arange(0, cell_ends[-1], group_rows)
        first, last = np.searchsorted(
            cell_ends,
            [group_starts, np.minimum(group_starts + group_rows, cell_ends[-1]) - 1],
            side="right",
        )
        min_angles = (
            _pairwise_angles(data.pivots, queries.pivots)
            - data.radius[:, None]
            - queries.radius
        )
        is_candidate = (
            np.maximum(_score_upper_bound(data.bound, min_angles), 0) >= queries.bound
        )
        candidate_counts = data.rows @ _any_in_range(is_candidate, first, last)
        return cls(
            queries,
            group_rows,
            first,
            last,
            np.maximum(1, -(-candidate_counts // slice_rows)),
        )

    def group_of_queries(self, cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        cell_idx = np.searchsorted(self.queries.cells, cells)
        return (
            np.cumsum(self.queries.rows)[cell_idx]
            - 1
            - hashes % self.queries.rows[cell_idx]
        ) // self.group_rows

    def groups_in_need(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (data row, group) index pairs where the row could be in the top k of a query in the group."""
        norms, directions = _norms_and_directions(vectors)
        upper_bounds = _score_upper_bound(
            norms,
            _pairwise_angles(directions, self.queries.pivots) - self.queries.radius,
        )
        return np.nonzero(
            _any_in_range(
                upper_bounds >= self.queries.bound, self.first_cell, self.last_cell
            )
        )


def _any_in_range(mask: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return whether ``mask`` has any true value, for each row and each inclusive column range."""
    prefix_sums = np.cumsum(np.pad(mask, ((0, 0), (1, 0))), axis=1, dtype=np.int32)
    return prefix_sums[:, last + 1] > prefix_sums[:, first]
