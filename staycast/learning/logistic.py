"""Fit many L2-regularized logistic regression models at once using Spark aggregations over sparse rows.

One-hot features are collinear because they sum to one per input, and MLlib needs about 200 scans per model on them.
Here each scan is shared across all folds and markets, and Newton's method converges in fewer than ten. Models with
more than ``MAX_NEWTON_FEATURES`` features use a diagonal Hessian for the rarest ones, corrected by L-BFGS updates.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from staycast.learning.examples import Examples, FitSpec
from staycast.learning.settings import Logistic
from staycast.models.classifiers import LinearModel, sigmoid
from staycast.operators.frames import derive, project
from staycast.operators.vectors import split_batches_by_key, to_arrays
from staycast.runtime import ship_package

MAX_NEWTON_FEATURES = 256

# Convergence tolerance on the predicted relative decrease in the objective.
TOLERANCE = 1e-9

_LBFGS_HISTORY_SIZE = 10
_TASKS_PER_MERGE = 16
# Partial sums are rounded to multiples of this so that totals do not depend on task completion order.
_SUM_QUANTUM = 2.0**-30
_SUMS_SCHEMA = "group_no bigint, sums array<double>"


class _Iterate(NamedTuple):
    point: np.ndarray
    objective: float
    gradient: np.ndarray


@dataclass(frozen=True)
class Problem:
    """Optimizer state for one model. ``point`` holds the intercept, then one weight per entry in ``feature_nos``."""

    fit: FitSpec
    class_weights: np.ndarray
    feature_nos: np.ndarray
    point: np.ndarray
    newton_block: np.ndarray
    iterates: tuple[_Iterate, ...] = ()
    scans: int = 0
    solved: bool = False

    @classmethod
    def start(
        cls, spec: FitSpec, class_weights: np.ndarray, feature_nos: np.ndarray
    ) -> Self:
        dim = len(feature_nos) + 1
        return cls(
            spec,
            class_weights,
            feature_nos,
            np.zeros(dim),
            np.arange(min(dim, MAX_NEWTON_FEATURES)),
        )

    @property
    def model(self) -> LinearModel:
        return LinearModel(float(self.point[0]), self.point[1:])

    def sums(self, batch: pa.RecordBatch) -> np.ndarray:
        """Return the loss, gradient, Hessian diagonal and Newton block Hessian over this fit's rows as a flat array."""
        batch = batch.filter(np.isin(batch["part"].to_numpy(), list(self.fit.parts)))
        label = batch["label"].to_numpy()
        row_ids = np.arange(len(batch))
        dim = len(self.point)
        row = np.append(row_ids, batch["numbers"].value_parent_indices())
        column = np.append(
            0 * row_ids,
            np.searchsorted(self.feature_nos, batch["numbers"].flatten()) + 1,
        )
        value = np.append(np.ones(len(batch)), batch["values"].flatten())
        margin = np.bincount(row, value * self.point[column])
        weight = self.class_weights[label]
        grad = weight * (sigmoid(margin) - label)
        hess = weight * sigmoid(margin) * sigmoid(-margin)
        block_index = np.full(dim, len(self.newton_block))
        block_index[self.newton_block] = np.arange(len(self.newton_block))
        block = np.zeros((len(batch), len(self.newton_block) + 1))
        block[row, block_index[column]] = value * np.sqrt(hess)[row]
        loss = [weight @ (np.logaddexp(0, margin) - label * margin)]
        column_sums = [
            np.bincount(column, terms, dim)
            for terms in (value * grad[row], value**2 * hess[row])
        ]
        return (
            np.rint(
                np.concatenate(
                    [loss, *column_sums, (block.T @ block)[:-1, :-1].ravel()]
                )
                / _SUM_QUANTUM
            )
            * _SUM_QUANTUM
        )

    def solved_on(self, batches: Sequence[pa.RecordBatch]) -> LinearModel:
        """Run the optimizer to completion in a single task. The training rows must fit in memory."""
        problem = self
        while not problem.solved:
            problem = problem.advanced(sum(map(problem.sums, batches)))
        return problem.model

    def advanced(self, sums: np.ndarray) -> Self:
        """Return the state after one step, given ``sums`` over all rows. Halve the last step if the objective rose."""
        config: Logistic = self.fit.learner
        dim, block = len(self.point), self.newton_block
        [loss], gradient, diagonal, hessian = np.split(
            config.loss_weight * sums, [1, 1 + dim, 1 + 2 * dim]
        )
        penalty = np.append(_SUM_QUANTUM, np.ones(dim - 1))
        current = _Iterate(
            self.point,
            loss + penalty @ self.point**2 / 2,
            gradient + penalty * self.point,
        )
        next_state = replace(
            self, scans=self.scans + 1, solved=self.scans + 1 >= config.max_iterations
        )
        if self.iterates and current.objective > self.iterates[-1].objective * (
            1 + TOLERANCE
        ):
            return replace(next_state, point=(self.point + self.iterates[-1].point) / 2)
        iterates = (
            (*self.iterates[-_LBFGS_HISTORY_SIZE:], current)
            if len(block) < dim
            else (current,)
        )
        hessian = hessian.reshape(len(block), -1) + np.diag(penalty[block])

        def apply_inverse_hessian(vector: np.ndarray, depth: int) -> np.ndarray:
            if not depth:
                direction = vector / (diagonal + penalty)
                direction[block] = np.linalg.solve(hessian, vector[block])
                return direction
            new, old = iterates[depth], iterates[depth - 1]
            point_delta = new.point - old.point
            grad_delta = new.gradient - old.gradient
            alpha = point_delta @ vector / (point_delta @ grad_delta)
            direction = apply_inverse_hessian(vector - alpha * grad_delta, depth - 1)
            return direction + point_delta * (
                alpha - grad_delta @ direction / (point_delta @ grad_delta)
            )

        step = apply_inverse_hessian(current.gradient, len(iterates) - 1)
        solved = (
            next_state.solved
            or current.gradient @ step <= TOLERANCE * current.objective
        )
        block = np.sort(np.argsort(-diagonal, kind="stable")[: len(block)])
        return replace(
            next_state,
            point=self.point - step,
            newton_block=block,
            iterates=iterates,
            solved=solved,
        )


def _sum_by_group(
    partial_sums: Iterator[tuple[int, np.ndarray]],
) -> Iterator[pa.RecordBatch]:
    for group_no, group in groupby(partial_sums, key=itemgetter(0)):
        yield pa.record_batch(
            {
                "group_no": [group_no],
                "sums": to_arrays(sum(sums for _, sums in group)[None]),
            }
        )


def _scan(
    problems: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keyed_batches = (
        (batch["group_no"][0].as_py(), batch)
        for batch in split_batches_by_key(batches, "group_no")
    )
    return _sum_by_group(
        (
            group_no,
            np.concatenate(
                [problem.sums(batch) for problem in problems.value[group_no].values()]
            ),
        )
        for group_no, batch in keyed_batches
        if group_no in problems.value
    )


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _sum_by_group(
        (key.as_py(), sums.values.to_numpy())
        for batch in batches
        for key, sums in zip(*batch.columns)
    )


def _run_optimizer_step(
    problems: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for total in _merge_partial_sums(batches):
        group = problems.value[total["group_no"][0].as_py()]
        problem_sums = np.split(total["sums"].flatten().to_numpy(), len(group))
        updated = {
            index: problem.advanced(sums)
            for (index, problem), sums in zip(group.items(), problem_sums)
        }
        yield pa.record_batch(
            {"group_no": total["group_no"], "problems": [pickle.dumps(updated)]}
        )


def solve(
    df: DataFrame, problems: Mapping[int, Sequence[Problem]]
) -> dict[int, list[LinearModel]]:
    """Fit each group's models on a materialized DataFrame with ``group_no``, ``part``, ``label`` and ``cells``.

    A group may span any number of partitions, and its rows should be contiguous within each. Aggregation and
    optimizer steps run on the executors, so only model state is collected to the driver.
    """
    sc, problems = df.sparkSession.sparkContext, {
        key: dict(enumerate(group)) for key, group in problems.items()
    }
    ship_package(df.sparkSession)
    df = project(
        df,
        "group_no",
        "part",
        "label",
        numbers="map_keys(cells)",
        values="map_values(cells)",
    )
    while True:
        unsolved = {
            key: {i: p for i, p in group.items() if not p.solved}
            for key, group in problems.items()
        }
        if not any(unsolved.values()):
            return {
                key: [problem.model for problem in group.values()]
                for key, group in problems.items()
            }
        problems_bc = sc.broadcast(
            {key: group for key, group in unsolved.items() if group}
        )
        sums = df.mapInArrow(partial(_scan, problems_bc), _SUMS_SCHEMA)
        if (num_branches := sc.defaultParallelism // _TASKS_PER_MERGE) > 1:
            sums = sums.withColumn(
                "branch", spark_partition_id() % num_branches
            ).repartition("group_no", "branch")
            sums = (
                sums.drop("branch")
                .sortWithinPartitions("group_no")
                .mapInArrow(_merge_partial_sums, _SUMS_SCHEMA)
            )
        totals = sums.repartition("group_no").sortWithinPartitions("group_no")
        for key, pickled in totals.mapInArrow(
            partial(_run_optimizer_step, problems_bc),
            "group_no bigint, problems binary",
        ).collect():
            problems[key] |= pickle.loads(pickled)
        problems_bc.unpersist()


def fit_logistic_models(
    examples: Examples, specs: Sequence[FitSpec]
) -> list[LinearModel]:
    problems = [
        Problem.start(spec, examples.class_weights(spec), np.arange(examples.width))
        for spec in specs
    ]
    return solve(derive(examples.rows, group_no="0"), {0: problems})[0]
