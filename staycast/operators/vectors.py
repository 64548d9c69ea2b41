"""Convert feature arrays to NumPy matrices within tasks, and compute their means and covariance over a table."""

import pickle
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from staycast.runtime import ship_package

_MERGE_FAN_IN = 8


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a matrix with one row per array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // max(len(column), 1))


def to_arrays(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever one of the numeric key columns changes."""
    for batch in filter(len, batches):
        key_values = np.array(
            [batch[key].to_numpy(zero_copy_only=False) for key in keys]
        )
        boundaries = (
            np.flatnonzero((key_values[:, 1:] != key_values[:, :-1]).any(axis=0)) + 1
        )
        for start, end in pairwise([0, *boundaries, len(batch)]):
            yield batch.slice(start, end - start)


def chunk_by_size[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Group consecutive items into chunks, ending each as soon as its total size reaches ``target_size``."""
    chunk, size = [], 0
    for item in items:
        chunk.append(item)
        if (size := size + size_fn(item)) >= target_size:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


@dataclass(frozen=True)
class Moments:
    """Row count, means and scatter matrix (centred cross products) of a set of feature vectors."""

    count: int = 0
    mean: np.ndarray | None = None
    scatter: np.ndarray | None = None

    @classmethod
    def of(cls, matrix: np.ndarray) -> "Moments":
        # Shift by the first row so that a constant feature has exactly zero variance.
        shifted = matrix - matrix[0]
        offset = shifted.mean(axis=0)
        centred = shifted - offset
        return cls(len(matrix), matrix[0] + offset, centred.T @ centred)

    def merge(self, other: "Moments") -> "Moments":
        if not (self.count and other.count):
            return self if self.count else other
        count = self.count + other.count
        delta = other.mean - self.mean
        between_scatter = np.outer(delta, delta) * (self.count * other.count / count)
        return Moments(
            count,
            self.mean + delta * (other.count / count),
            self.scatter + other.scatter + between_scatter,
        )

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.count


def tree_aggregate[T](
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], T],
    merge_fn: Callable[[T, T], T],
    default: T,
) -> T:
    """Aggregate all rows in one scan. Partial results are tree-reduced on executors, and only the final one is collected."""

    def reduce_partials(partials: Iterator[T]) -> Iterator[pa.RecordBatch]:
        for first in partials:
            yield pa.record_batch(
                {"part": [pickle.dumps(reduce(merge_fn, partials, first))]}
            )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return reduce_partials(batch_fn(batch) for batch in batches if batch.num_rows)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return reduce_partials(
            pickle.loads(payload.as_py())
            for batch in batches
            for payload in batch["part"]
        )

    ship_package(df.sparkSession)
    partials_df = df.mapInArrow(aggregate_partition, "part binary")
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, len(df.inputFiles()), 2
    )
    while n_partitions > 1:
        n_partitions = -(-n_partitions // _MERGE_FAN_IN)
        partials_df = partials_df.repartition(n_partitions).mapInArrow(
            merge_partition, "part binary"
        )
    return next((pickle.loads(row.part) for row in partials_df.collect()), default)


def feature_moments(df: DataFrame) -> Moments:
    """Compute the means and population covariance of the ``features`` column."""
    return tree_aggregate(
        df.select("features"),
        lambda batch: Moments.of(to_matrix(batch[0])),
        Moments.merge,
        Moments(),
    )
