"""Helpers for DataFrame transformations that take SQL expression strings."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **agg_exprs: str
) -> DataFrame:
    """Group by the keys and compute the named aggregate expressions."""
    return df.groupBy(*keys).agg(
        *[F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]
    )


def derive(df: DataFrame, /, **columns: str) -> DataFrame:
    """Add the named expressions as columns. Existing columns are replaced and keep their position."""
    projection = {name: name for name in df.columns}
    projection |= {name: f"{expr} AS {name}" for name, expr in columns.items()}
    return df.selectExpr(*projection.values())


def derive_once(df: DataFrame, name: str, expr: str) -> DataFrame:
    """Add an expensive expression through a generator so Catalyst does not inline it into downstream filters."""
    return derive(df, **{name: f"explode(array({expr}))"})


def project(df: DataFrame, /, *kept: str, **columns: str) -> DataFrame:
    """Select the ``kept`` columns followed by the named expressions."""
    return df.selectExpr(
        *kept, *[f"{expr} AS {name}" for name, expr in columns.items()]
    )


def stack(
    df: DataFrame, kept: Sequence[str], row_exprs: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Unpivot each row into one row per ``row_exprs`` entry: the ``kept`` columns, then that entry's expressions."""
    stack_args = ", ".join(row[name] for row in row_exprs for name in row_exprs[0])
    return df.selectExpr(
        *kept, f"stack({len(row_exprs)}, {stack_args}) AS ({', '.join(row_exprs[0])})"
    )


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Deduplicate on all non-double columns, which must include the row key.

    The hash aggregate combines duplicates before the shuffle, and computed doubles are never compared.
    """
    return df.dropDuplicates([name for name, dtype in df.dtypes if dtype != "double"])


def over(
    keys: Sequence[str], order_by: Sequence[str] = (), window_frame: str = ""
) -> str:
    """Build the ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    order_clause = f"ORDER BY {', '.join(order_by)}" if order_by else ""
    return f"OVER ({partition_clause} {order_clause} {window_frame})"
