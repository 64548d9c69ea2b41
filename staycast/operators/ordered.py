"""Skew-resistant window operations: ranks, running totals and lags within groups of any size.

A plain window sorts each group in one task. Here rows are range-partitioned by group and sort keys into
evenly sized slices, windows run within each slice, and one small row per slice boundary carries over
the group's state. Input that is known to be small uses a plain window.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, desc

from staycast.operators.frames import aggregate, derive, over
from staycast.runtime import is_small_input, materialize, shuffle_partitions

# Up to this limit Spark applies the per-group limit before the shuffle, so skewed groups cost no more than others.
_MAX_GROUP_LIMIT_PUSHDOWN = 1000

_CUMULATIVE_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based rank in ``rank_col``."""
    if limit <= _MAX_GROUP_LIMIT_PUSHDOWN:
        return derive(df, **{rank_col: f"row_number() {over(keys, order_by)}"}).filter(
            f"{rank_col} <= {limit}"
        )
    ranked_df = add_row_numbers(df, keys, order_by, rank_col).filter(
        f"{rank_col} <= {limit}"
    )
    return derive(ranked_df, **{rank_col: f"CAST({rank_col} AS INT)"})


def first_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each name and expression in ``totals``."""
    if is_small_input(df):
        window = over(keys, order_by, _CUMULATIVE_FRAME)
        return derive(
            df, **{name: f"sum({expr}) {window}" for name, expr in totals.items()}
        )
    sliced_df = _slice(df, keys, order_by)
    slice_summary_df = aggregate(
        sliced_df,
        ["_slice", *keys],
        **{name: f"sum({expr})" for name, expr in totals.items()},
    )
    carryover_exprs = {
        f"_earlier_{name}": f"sum({name}) {over(keys, ['_slice'], _PRECEDING_FRAME)}"
        for name in totals
    }
    window = over(["_slice", *keys], order_by, _CUMULATIVE_FRAME)
    windowed_df = derive(
        _repartition_by_slice(sliced_df),
        **{name: f"sum({expr}) {window}" for name, expr in totals.items()},
    )
    joined_df = _join_slice_carryover(
        windowed_df, slice_summary_df, keys, carryover_exprs
    )
    return joined_df.selectExpr(
        *df.columns,
        *[f"{name} + coalesce(_earlier_{name}, 0) AS {name}" for name in totals],
    )


def add_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number within each group."""
    return add_running_totals(df, keys, order_by, {output_col: "1"})


def add_lag_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lag_cols: Mapping[str, str],
) -> DataFrame:
    """Add a per-group lag for each output name and source column in ``lag_cols``. The order must be ascending."""
    struct_expr = f"struct({', '.join(f'{column} AS {name}' for name, column in lag_cols.items())})"
    if is_small_input(df):
        lagged_df = derive(df, _previous=f"lag({struct_expr}) {over(keys, order_by)}")
    else:
        sliced_df = _slice(df, keys, order_by)
        slice_summary_df = aggregate(
            sliced_df,
            ["_slice", *keys],
            _last=f"max_by({struct_expr}, struct({', '.join(order_by)}))",
        )
        windowed_df = derive(
            _repartition_by_slice(sliced_df),
            _inside=f"lag({struct_expr}) {over(['_slice', *keys], order_by)}",
        )
        joined_df = _join_slice_carryover(
            windowed_df,
            slice_summary_df,
            keys,
            {"_earlier": f"lag(_last) {over(keys, ['_slice'])}"},
        )
        lagged_df = derive(joined_df, _previous="coalesce(_inside, _earlier)")
    return lagged_df.selectExpr(*df.columns, "_previous.*")


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows into numbered slices. Spark samples the boundaries, so materialize to keep them stable."""
    sort_cols = [
        desc(term.removesuffix(" DESC")) if term.endswith(" DESC") else asc(term)
        for term in (*keys, *order_by)
    ]
    return materialize(
        derive(df.repartitionByRange(*sort_cols), _slice="spark_partition_id()")
    )


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    """Put each slice in its own partition. Hash partitioning would give some tasks several slices and others none."""
    return sliced_df.repartitionById(
        shuffle_partitions(sliced_df.sparkSession), "_slice"
    )


def _join_slice_carryover(
    df: DataFrame,
    slice_summary_df: DataFrame,
    keys: Sequence[str],
    carryover_exprs: Mapping[str, str],
) -> DataFrame:
    """Left-join each row with its group's state from earlier slices.

    Only the first group of a slice can start in an earlier one, so the broadcast has at most one row per slice.
    """
    continued_df = derive(
        slice_summary_df,
        _part=f"row_number() {over(keys, ['_slice'])}",
        **carryover_exprs,
    ).filter("_part > 1")
    join_keys = ["_slice", *keys]
    carryover_df = continued_df.selectExpr(
        *[f"{name} AS _carry{name}" for name in join_keys], *carryover_exprs
    )
    join_condition = " AND ".join(f"{name} <=> _carry{name}" for name in join_keys)
    return df.join(broadcast(carryover_df), F.expr(join_condition), "left")
