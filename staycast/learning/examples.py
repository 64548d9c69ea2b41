"""The training dataset shared by all model fits in a job."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from staycast.learning.settings import Learner
from staycast.operators.frames import aggregate
from staycast.runtime import checkpoint_frame

# The partition count depends only on the row count. Even fairly small tables get several partitions for parallelism.
ROWS_PER_PARTITION = 100_000
_LEAST_PARTITIONS = 8
_LEAST_ROWS_PER_PARTITION = 8_000

# Weights are rounded to multiples of this so that their sums are exact regardless of task completion order.
WEIGHT_QUANTUM = 2.0**-20


@dataclass(frozen=True)
class FitSpec:
    """A learner and the ``part`` values that select its training rows."""

    learner: Learner
    parts: frozenset[int]

    @property
    def condition(self) -> str:
        return f"part IN ({', '.join(map(str, sorted(self.parts)))})"


@dataclass(frozen=True)
class Examples:
    """Training rows with features (``cells``), ``label``, a random integer ``draw`` and a ``part`` ID, e.g. a fold."""

    rows: DataFrame
    counts: dict[tuple[int, int], int]
    width: int

    @classmethod
    def arrange(
        cls, df: DataFrame, num_features: int, num_rows: int | None = None
    ) -> "Examples":
        """Repartition, sort and checkpoint the rows so that their layout depends only on the data.

        Logistic regression rounds its sums per batch, so it needs a deterministic layout to be reproducible across
        file layouts and clusters. Pass ``num_rows`` to avoid evaluating ``df`` twice.
        """
        num_rows = df.count() if num_rows is None else num_rows
        min_partitions = min(_LEAST_PARTITIONS, num_rows // _LEAST_ROWS_PER_PARTITION)
        num_partitions = max(math.ceil(num_rows / ROWS_PER_PARTITION), min_partitions)
        df = checkpoint_frame(
            df.repartition(num_partitions, "draw").sortWithinPartitions("part", "draw")
        )
        counts = {
            (row.part, row.label): row.n
            for row in aggregate(df, ["part", "label"], n="count(*)").collect()
        }
        return cls(df, counts, num_features)

    def label_counts(self, spec: FitSpec) -> np.ndarray:
        return np.array(
            [
                sum(self.counts.get((part, label), 0) for part in spec.parts)
                for label in (0, 1)
            ]
        )

    def class_weights(self, spec: FitSpec) -> np.ndarray:
        """Compute the class weights for labels 0 and 1 from the rows selected by ``spec``."""
        return class_weights(spec.learner, self.label_counts(spec))


def class_weights(learner: Learner, label_counts: np.ndarray) -> np.ndarray:
    weights = (
        label_counts.sum() / (2 * label_counts) if learner.balanced else np.ones(2)
    )
    return quantize_weights(weights * [1, learner.churn_weight])


def quantize_weights(weights: np.ndarray) -> np.ndarray:
    return np.rint(weights / WEIGHT_QUANTUM) * WEIGHT_QUANTUM
