"""Oversample the minority class by interpolating between nearest neighbours (Chawla et al., "SMOTE", 2002)."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, map_keys, map_values

from staycast.operators.frames import aggregate, derive, project
from staycast.operators.neighbours import (
    APPROXIMATE_SEARCH,
    DEFAULT_NEIGHBOURS,
    nearest_neighbours,
    repartition_by_row_key,
)
from staycast.operators.ordered import add_row_numbers
from staycast.operators.sampling import NUM_FOLDS, random_bits, random_uniform
from staycast.operators.vectors import to_matrix
from staycast.runtime import SEED, shuffle_partitions
from staycast.sources.tables import local_table

# Each minority row needs a full set of neighbours.
MIN_SMOTE_SAMPLES = DEFAULT_NEIGHBOURS + 1

# Minimum rows per class that leave enough to oversample when any one fold is held out.
MIN_SMOTE_CV_SAMPLES = math.ceil(MIN_SMOTE_SAMPLES * NUM_FOLDS / (NUM_FOLDS - 1))

_RANGE_ROWS = 100_000


@dataclass(frozen=True)
class LabelCounts:
    stayed: int
    churned: int

    @property
    def minority_label(self) -> int:
        return int(self.churned <= self.stayed)

    @property
    def minority(self) -> int:
        return min(self.stayed, self.churned)

    @property
    def shortfall(self) -> int:
        """Number of synthetic rows needed to balance the classes, or 0 without two minority rows to interpolate."""
        return abs(self.stayed - self.churned) if self.minority >= 2 else 0

    def require(self, min_count: int, purpose: str) -> None:
        if self.minority < min_count:
            raise ValueError(
                f"{purpose} needs at least {min_count} accounts of each label, "
                f"but {self.stayed} stayed and {self.churned} churned."
            )


def count_labels(
    rows: DataFrame, conditions: Sequence[str] = ("TRUE",)
) -> list[LabelCounts]:
    """Count the labels of the rows matching each condition, in one scan."""
    count_exprs = [
        f"array(count_if(({condition}) AND label = 0), count_if(({condition}) AND label = 1))"
        for condition in conditions
    ]
    return [LabelCounts(*pair) for pair in rows.selectExpr(*count_exprs).collect()[0]]


def generate_synthetic_rows(
    rows: DataFrame,
    training_filters: Sequence[str] = ("TRUE",),
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic rows to balance each training set, defined by a filter on ``rows``, from that set alone.

    ``rows`` must have ``customer_id``, ``label`` and ``cells``. The output is that of ``interpolate_minority_rows``,
    where ``training_set`` is the index of the filter.
    """
    counts = count_labels(rows, training_filters)
    set_id_exprs = ", ".join(
        f"IF(({condition}) AND label = {count.minority_label} AND {count.shortfall > 0}, {set_id}, NULL)"
        for set_id, (condition, count) in enumerate(zip(training_filters, counts))
    )
    candidates_df = rows.filter(
        f"label IN ({', '.join(str(count.minority_label) for count in counts)})"
    )
    minority_df = derive(
        candidates_df, training_set=f"explode(array({set_id_exprs}))"
    ).filter("training_set IS NOT NULL")
    return interpolate_minority_rows(minority_df, dict(enumerate(counts)), k, seed)


def interpolate_minority_rows(
    minority_df: DataFrame,
    counts: Mapping[int, LabelCounts],
    k: int = DEFAULT_NEIGHBOURS,
    seed: int = SEED,
) -> DataFrame:
    """Generate synthetic rows for each ``training_set`` ID from its label counts and minority rows.

    The result has ``training_set``, ``base_id``, ``copy_no``, ``label``, ``neighbour_id``, ``gap`` and ``cells``.
    The neighbour search is approximate, so a few percent of the neighbours are not among the true ``k`` nearest.
    """
    minority_df = project(
        minority_df, "cells", search_group="training_set", id="customer_id"
    )
    counts = {set_id: count for set_id, count in counts.items() if count.shortfall}
    group_sizes = {set_id: count.minority for set_id, count in counts.items()}
    neighbours_df = nearest_neighbours(minority_df, k, APPROXIMATE_SEARCH, group_sizes)
    # Use the rank as a filter rather than a join key to avoid reshuffling the ranked neighbours.
    neighbours_df = project(
        neighbours_df, "search_group", "id", "neighbour_id", place="neighbour_rank"
    ).hint("merge")
    pairs_df = (
        _draw(minority_df, counts, k, seed)
        .join(neighbours_df, ["id", "search_group"])
        .filter("place - neighbour_rank = 0")
    )
    # The base and target joins reuse the same shuffle of the minority rows.
    minority_df = repartition_by_row_key(minority_df, sum(group_sizes.values()))
    pairs_df = pairs_df.join(minority_df.hint("merge"), ["id", "search_group"])
    targets_df = project(minority_df, "search_group", neighbour_id="id", target="cells")
    pairs_df = pairs_df.join(targets_df.hint("merge"), ["neighbour_id", "search_group"])
    pairs_df = derive(
        pairs_df, gap=random_uniform("gap", seed, "search_group", "id", "copy_no")
    )
    return project(
        pairs_df.withColumn("cells", _interpolate_cells("cells", "target", "gap")),
        "search_group AS training_set",
        "id AS base_id",
        "copy_no",
        "label",
        "neighbour_id",
        "gap",
        "cells",
    )


def _interpolate_cells(base: str, target: str, gap: str) -> Column:
    """Linearly interpolate between two sparse feature maps by the fraction ``gap``. Missing entries count as zero."""

    @arrow_udf("map<int, double>")
    def interpolate_maps(
        base_keys: pa.Array,
        base_values: pa.Array,
        target_keys: pa.Array,
        target_values: pa.Array,
        gaps: pa.Array,
    ) -> pa.Array:
        keys = np.hstack([to_matrix(base_keys), to_matrix(target_keys)])
        base_values, target_values, order = (
            to_matrix(base_values),
            to_matrix(target_values),
            np.argsort(keys, axis=1),
        )
        keys, values = (
            np.take_along_axis(matrix, order, axis=1)
            for matrix in (keys, np.hstack([base_values, target_values]))
        )
        is_first = np.diff(keys, axis=1, prepend=-1) > 0
        sizes = is_first.sum(axis=1)
        endpoints = np.zeros((2, np.count_nonzero(is_first)))
        endpoints[
            (order >= base_values.shape[1]).ravel().astype(np.intp),
            is_first.cumsum() - 1,
        ] = values.ravel()
        interpolated = endpoints[0] + np.repeat(gaps.to_numpy(), sizes) * (
            endpoints[1] - endpoints[0]
        )
        return pa.MapArray.from_arrays(
            np.append(0, sizes.cumsum()).astype(np.int32), keys[is_first], interpolated
        )

    return interpolate_maps(
        map_keys(base), map_values(base), map_keys(target), map_values(target), gap
    )


def _draw(
    minority_df: DataFrame, counts: Mapping[int, LabelCounts], k: int, seed: int
) -> DataFrame:
    """Sample a base row (with replacement) and a neighbour rank for each synthetic row, and attach its label."""
    training_sets = [
        (set_id, count.minority_label, count.minority, count.shortfall)
        for set_id, count in counts.items()
    ]
    training_sets = local_table(
        minority_df.sparkSession,
        training_sets,
        "search_group int, label int, minority bigint, shortfall bigint",
    )
    member_no_expr = (
        f"pmod({random_bits('base', seed, 'search_group', 'ticket')}, minority) + 1"
    )
    samples_df = derive(
        _explode_range(training_sets, "shortfall", "ticket"), member_no=member_no_expr
    )
    sample_counts_df = aggregate(
        samples_df,
        ["search_group", "label", "minority", "member_no"],
        copies="CAST(count(*) AS INT)",
    )
    numbered_df = add_row_numbers(
        minority_df.select("search_group", "id"), ["search_group"], ["id"], "member_no"
    )
    key_cols = ("search_group", "id", "copy_no")
    # Force a sort-merge join: Spark estimates the samples' size from the tiny source table and would broadcast them.
    return project(
        _explode_range(
            numbered_df.join(
                sample_counts_df.hint("merge"), ["search_group", "member_no"]
            ),
            "copies",
            "copy_no",
        ),
        *key_cols,
        "label",
        neighbour_rank=f"CAST(pmod({random_bits('neighbour', seed, *key_cols)}, least({k}, minority - 1)) + 1 AS INT)",
    )


def _explode_range(df: DataFrame, total: str, name: str) -> DataFrame:
    """Explode each row into rows numbered 1 to ``total``. Subranges are repartitioned first to avoid skew."""
    ranges_df = derive(df, first=f"explode(sequence(1, {total}, {_RANGE_ROWS}))")
    ranges_df = ranges_df.repartition(
        shuffle_partitions(df.sparkSession), F.hash(*ranges_df.columns)
    )
    return derive(
        ranges_df,
        **{
            name: f"explode(sequence(first, first + least({total} - first, {_RANGE_ROWS - 1})))"
        },
    )
