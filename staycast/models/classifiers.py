"""Fitted classifier parameters and inference on feature matrices.

Summation order is fixed for every row, so identical features get exactly the same probability in any batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Evaluate trees in chunks of this many (tree, row) pairs so that each chunk fits in the CPU cache.
_CHUNK_CELLS = 1 << 15

# Minimum batch size for traversing a tree with all rows at once, using one bitmask per node.
MIN_ROWS_FOR_MASKS = 2048


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(log_odds, -700)))


@dataclass(frozen=True, eq=False)
class LinearModel:
    intercept: float
    weights: np.ndarray
    family = "linear"

    def raw_output(self, matrix: np.ndarray) -> np.ndarray:
        return self.intercept + (matrix * self.weights).sum(axis=1)

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return sigmoid(self.raw_output(matrix))


@dataclass(frozen=True, eq=False)
class TreeEnsemble:
    """A tree ensemble that averages leaf probabilities ('forest') or adds leaf log-odds to an intercept ('boosted').

    The node arrays concatenate all trees, and ``roots`` holds each tree's start index. A row goes ``left`` if its
    feature value is at most the threshold. A leaf's left and right children point to the leaf itself.
    """

    family: str
    intercept: float
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    cover: np.ndarray
    value: np.ndarray

    @classmethod
    def from_nodes(
        cls, family: str, intercept: float, nodes: pa.Table
    ) -> "TreeEnsemble":
        """Build from one row per node: ``tree_id``, ``position`` in the tree, ``feature_no`` and saved node fields."""
        nodes = nodes.sort_by([("tree_id", "ascending"), ("position", "ascending")])

        def get_column(name: str) -> np.ndarray:
            return nodes[name].fill_null(0).to_numpy()

        node_idx = np.arange(nodes.num_rows)
        root_idx = node_idx - get_column("position")
        is_leaf = nodes["left_child"].is_null().to_numpy()
        return cls(
            family=family,
            intercept=intercept,
            roots=np.unique(root_idx),
            feature=np.where(is_leaf, 0, get_column("feature_no")).astype(np.intp),
            threshold=get_column("threshold"),
            left=np.where(is_leaf, node_idx, root_idx + get_column("left_child")),
            right=np.where(is_leaf, node_idx, root_idx + get_column("right_child")),
            cover=get_column("cover"),
            value=get_column("leaf_value"),
        )

    @property
    def is_well_formed(self) -> bool:
        """Whether the ensemble is non-empty and each node has one reference, a known feature and positive cover."""
        referenced = np.concatenate(
            [self.roots, self.left[~self.is_leaf], self.right[~self.is_leaf]]
        )
        referenced_once = np.array_equal(np.sort(referenced), np.arange(len(self.left)))
        return (
            len(self.roots) > 0
            and referenced_once
            and (self.feature >= 0).all()
            and (self.cover > 0).all()
        )

    @cached_property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    @cached_property
    def root_of(self) -> np.ndarray:
        return np.repeat(self.roots, np.diff(self.roots, append=len(self.left)))

    @cached_property
    def depth(self) -> int:
        return sum(1 for _ in self.inner_levels(self.roots))

    def inner_levels(self, roots: np.ndarray) -> Iterator[np.ndarray]:
        """Yield internal nodes level by level starting from ``roots``, with left children before right children."""
        internal_nodes = roots[~self.is_leaf[roots]]
        while len(internal_nodes):
            yield internal_nodes
            children = np.concatenate(
                [self.left[internal_nodes], self.right[internal_nodes]]
            )
            internal_nodes = children[~self.is_leaf[children]]

    def raw_output(self, matrix: np.ndarray) -> np.ndarray:
        use_masks = len(matrix) >= max(MIN_ROWS_FOR_MASKS, 2 ** (self.depth + 2))
        total = self._sum_by_masks(matrix) if use_masks else self._sum_by_rows(matrix)
        return (
            total / len(self.roots)
            if self.family == "forest"
            else self.intercept + total
        )

    def _sum_by_masks(self, matrix: np.ndarray) -> np.ndarray:
        """Sum leaf values using bitmasks. A row's branch bits form its leaf index in the tree padded to full depth."""
        n_rows, total = len(matrix), np.zeros(len(matrix))
        columns = np.pad(np.ascontiguousarray(matrix.T), ((0, 0), (0, -n_rows % 64)))
        for levels, features, thresholds, values in self._full_trees:
            goes_right = [
                np.packbits(columns[feature] > threshold)
                for feature, threshold in zip(features, thresholds)
            ]
            goes_right = np.array(goes_right).view(np.uint64)
            for tree_idx, leaf_values in enumerate(values):
                node_masks = np.full((1, columns.shape[1] // 64), ~np.uint64(0))
                leaf_idx = np.zeros(n_rows, dtype=np.min_scalar_type(len(leaf_values)))
                for splits in levels:
                    child_masks = np.empty((2, *node_masks.shape), dtype=np.uint64)
                    right_masks = np.bitwise_and(
                        node_masks,
                        goes_right.take(splits[tree_idx], axis=0),
                        out=child_masks[1],
                    )
                    np.bitwise_xor(node_masks, right_masks, out=child_masks[0])
                    branch_bits = np.unpackbits(
                        np.bitwise_or.reduce(right_masks, axis=0).view(np.uint8),
                        count=n_rows,
                    )
                    leaf_idx += branch_bits * leaf_idx.dtype.type(len(node_masks))
                    node_masks = child_masks.reshape(2 * len(node_masks), -1)
                total += leaf_values.take(leaf_idx, mode="wrap")
        return total

    @cached_property
    def _full_trees(self) -> list[tuple]:
        """Batches of trees, padded to full depth by repeating leaves.

        Each batch holds the split indices per level, the split features and thresholds, and the leaf values.
        """
        batches = []
        batch_size = max(_CHUNK_CELLS >> self.depth, 1)
        for start in range(0, len(self.roots), batch_size):
            levels = [self.roots[start : start + batch_size, None]]
            for _ in range(self.depth):
                levels.append(
                    np.hstack([self.left[levels[-1]], self.right[levels[-1]]])
                )
            nodes = np.hstack(levels)
            thresholds, threshold_idx = np.unique(
                self.threshold[nodes], return_inverse=True
            )
            splits, split_idx = np.unique(
                self.feature[nodes] * len(thresholds) + threshold_idx,
                return_inverse=True,
            )
            level_splits = [
                split_idx[:, 2**level - 1 : 2 ** (level + 1) - 1]
                for level in range(self.depth)
            ]
            batches.append(
                (
                    level_splits,
                    splits // len(thresholds),
                    thresholds[splits % len(thresholds)],
                    self.value[levels[-1]],
                )
            )
        return batches

    def _sum_by_rows(self, matrix: np.ndarray) -> np.ndarray:
        children = np.stack([self.left, self.right], axis=1).ravel()
        total = np.empty(len(matrix))
        batch_size = max(_CHUNK_CELLS // len(self.roots), 1)
        for start in range(0, len(matrix), batch_size):
            rows = matrix[start : start + batch_size]
            flat_values = rows.ravel()
            row_offsets = np.arange(len(rows)) * rows.shape[1]
            node = self.roots[:, None]
            for _ in range(self.depth):
                node = children[
                    2 * node
                    + (
                        flat_values[row_offsets + self.feature[node]]
                        > self.threshold[node]
                    )
                ]
            total[start : start + batch_size] = self.value[node].cumsum(axis=0)[-1]
        return total

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        raw = self.raw_output(matrix)
        return raw if self.family == "forest" else sigmoid(raw)


Classifier = LinearModel | TreeEnsemble
