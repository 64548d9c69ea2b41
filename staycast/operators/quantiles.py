"""Exact quantiles without sorting the data or collecting a group's values.

Spark's ``percentile`` keeps every distinct value of a group in one task. Here the first scan builds a histogram with
logarithmic bins, and each further scan splits the bin containing the target rank into thousands of finer bins, until
that rank resolves to a known value. Monetary amounts take two scans at any row count, and no series more than five.
"""

import math
from collections.abc import Hashable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from staycast.functions.scalars import double
from staycast.operators.frames import aggregate, project, stack
from staycast.operators.ordered import add_running_totals
from staycast.runtime import materialize

# The logarithms of all doubles lie between -745 and 710, which bounds the number of bins in the initial histogram.
BINS_PER_LOG_UNIT = 64
REFINEMENT_BINS = 8192


class Quantiles(NamedTuple):
    """Non-null count and quantiles of a series. Each quantile is None if the count is zero."""

    count: int
    values: tuple[float | None, ...]


class _ValueRange(NamedTuple):
    """An inclusive range of a column's values, from ``low`` to ``high``."""

    column: str
    low: float = -math.inf
    high: float = math.inf

    @property
    def cell(self) -> str:
        """SQL expression for a value's histogram bin: monotonic within the range and null outside it."""
        column = self.column
        low = double(self.low)
        high = double(self.high)
        if math.isinf(self.low):
            return f"signum({column}) * floor({BINS_PER_LOG_UNIT} * (coalesce(ln(abs({column})), 0) + 746))"
        bin_expr = f"floor(({column} - {low}) / ({high} - {low}) * {REFINEMENT_BINS})"
        return (
            f"IF({column} BETWEEN {low} AND {high}, CAST({bin_expr} AS DOUBLE), NULL)"
        )


class _Histogram(NamedTuple):
    """Count, minimum and maximum of each non-empty bin of a value range, in ascending order."""

    column: str
    sizes: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def locate(self, rank: int) -> tuple[_ValueRange, int]:
        """Return the narrowest range known to contain the value at a 0-based rank, and its rank within that range."""
        cumulative_counts = np.cumsum(self.sizes)
        bin_idx = np.searchsorted(cumulative_counts, rank, side="right")
        rank_in_bin = rank - cumulative_counts[bin_idx] + self.sizes[bin_idx]
        low = float(self.lows[bin_idx])
        high = float(self.highs[bin_idx])
        if rank_in_bin == 0:
            high = low
        elif rank_in_bin == self.sizes[bin_idx] - 1:
            low = high
        return _ValueRange(self.column, low, high), rank_in_bin


def exact_quantiles(
    df: DataFrame, exprs: Mapping[Hashable, str], probabilities: Sequence[float]
) -> dict[Hashable, Quantiles]:
    """Compute linearly interpolated quantiles of each named expression. Values must be finite or null."""
    columns = {key: f"series_{i}" for i, key in enumerate(exprs)}
    values_df = project(
        df,
        **{column: f"CAST({exprs[key]} AS DOUBLE)" for key, column in columns.items()},
    )
    coarse_histograms = dict(
        zip(
            exprs,
            _compute_histograms(
                values_df, [_ValueRange(column) for column in columns.values()]
            ),
        )
    )
    counts = {
        key: int(histogram.sizes.sum()) for key, histogram in coarse_histograms.items()
    }
    positions = {
        key: [p * (count - 1) for p in probabilities]
        for key, count in counts.items()
        if count
    }
    ranks = [
        (key, round_fn(position))
        for key in positions
        for position in positions[key]
        for round_fn in (math.floor, math.ceil)
    ]
    rank_locations = {
        (key, rank): coarse_histograms[key].locate(rank) for key, rank in ranks
    }
    while ranges := sorted(
        {bounds for bounds, _ in rank_locations.values() if bounds.low < bounds.high}
    ):
        refined_histograms = dict(zip(ranges, _compute_histograms(values_df, ranges)))
        rank_locations |= {
            target: refined_histograms[bounds].locate(rank)
            for target, (bounds, rank) in rank_locations.items()
            if bounds in refined_histograms
        }

    def interpolate_quantile(key: Hashable, position: float) -> float:
        lower, upper = (
            rank_locations[key, round_fn(position)][0].low
            for round_fn in (math.floor, math.ceil)
        )
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    quantiles = {
        key: tuple(interpolate_quantile(key, position) for position in positions[key])
        for key in positions
    }
    return {
        key: Quantiles(count, quantiles.get(key, (None,) * len(probabilities)))
        for key, count in counts.items()
    }


def exact_medians(df: DataFrame, *exprs: str) -> list[float | None]:
    """Compute the median of each expression, averaging the two middle values when the count is even."""
    return [
        quantiles.values[0]
        for quantiles in exact_quantiles(df, dict(enumerate(exprs)), [0.5]).values()
    ]


def grouped_medians(df: DataFrame, key: str, column: str) -> DataFrame:
    """Compute a column's exact ``median`` for each key with non-null values. Scales to many keys and skewed groups."""
    value_counts_df = aggregate(
        df.filter(f"{column} IS NOT NULL"), [key, column], size="count(*)"
    )
    cumulative_df = add_running_totals(
        value_counts_df, [key], [column], {"through": "size"}
    )
    cumulative_df = cumulative_df.join(
        materialize(aggregate(df, [key], total=f"count({column})")), key
    )
    middle_df = cumulative_df.filter(
        "2 * (through - size) <= total AND total <= 2 * through"
    )
    return aggregate(middle_df, [key], median=f"min({column}) / 2 + max({column}) / 2")


def _compute_histograms(
    values_df: DataFrame, ranges: Sequence[_ValueRange]
) -> list[_Histogram]:
    """Compute the histogram of each value range in one scan."""
    bin_exprs = [
        {"span": str(i), "value": bounds.column, "cell": bounds.cell}
        for i, bounds in enumerate(ranges)
    ]
    binned_df = stack(values_df, [], bin_exprs).filter("cell IS NOT NULL")
    bin_stats = aggregate(
        binned_df,
        ["span", "cell"],
        size="count(*)",
        low="min(value)",
        high="max(value)",
    ).toArrow()
    range_ids, *stats = (
        bin_stats.sort_by("cell")[name].to_numpy()
        for name in ("span", "size", "low", "high")
    )
    return [
        _Histogram(bounds.column, *[stat[range_ids == i] for stat in stats])
        for i, bounds in enumerate(ranges)
    ]
