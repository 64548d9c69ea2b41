"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    expr,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from staycast.llm.text import slices
from staycast.operators.frames import aggregate, derive
from staycast.runtime import materialize, ship_package
from staycast.sources.tables import local_table


def digest(text_expr: str) -> str:
    """Return SQL for a 128-bit text hash, treating null as empty. A 64-bit hash would collide in a large corpus."""
    return f"unhex(md5(coalesce({text_expr}, '')))"


def make_text_udf(
    spark: SparkSession, batch_fn: Callable, return_type: str
) -> Callable[[Column | str], Column]:
    """Create a UDF that passes texts to ``batch_fn`` in bounded Arrow arrays, replacing nulls with empty strings.

    ``batch_fn`` must return one value per text. It is broadcast along with its model, so its size must be bounded.
    """
    ship_package(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [pa.array(broadcast_fn.value(batch), arrow_type) for batch in slices(texts)]
        )

    # Mark the UDF as nondeterministic so Catalyst does not duplicate the call in every filter on its result.
    udf = arrow_udf(apply, spark_type).asNondeterministic()
    return lambda text_col: udf(make_valid_utf8(coalesce(text_col, lit(""))))


def apply_to_groups(
    grouped: GroupedData, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with any callable, casting its result to the given DDL schema."""
    ship_package(grouped.session)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    return grouped.applyInArrow(lambda table: func(table).cast(arrow_schema), schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def sample_prefilter_expr(count: int, total_rows: int | str) -> str:
    """Return a SQL predicate that keeps roughly the ``2 * count`` rows with the lowest 64-bit hash in ``draw``."""
    return f"(draw / pow(2, 64) + 0.5) * {total_rows} <= {2 * count + 64}"


def sample_by_hash(df: DataFrame, count: int) -> DataFrame:
    """Sample by the ``draw`` hash, prefiltering because a plain top-k would fetch ``count`` rows per partition."""
    return (
        df.where(sample_prefilter_expr(count, df.count())).orderBy("draw").limit(count)
    )


def add_row_numbers(
    df: DataFrame, order_by: list[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Add global zero-based row numbers and also return the row count. Collects only one row per range partition."""
    sorted_df = derive(
        df.orderBy(*order_by),
        _range="spark_partition_id()",
        _serial="monotonically_increasing_id()",
    )
    sorted_df = materialize(sorted_df)
    offsets, total_rows = [], 0
    for partition in sorted(
        aggregate(
            sorted_df, ["_range"], first="min(_serial)", rows="count(*)"
        ).collect()
    ):
        offsets.append((partition["_range"], total_rows - partition.first))
        total_rows += partition.rows
    joined = sorted_df.join(
        broadcast(local_table(df.sparkSession, offsets, "_range int, _shift bigint")),
        "_range",
    )
    return (
        joined.selectExpr(*df.columns, f"_serial + _shift AS {output_col}"),
        total_rows,
    )


def with_group_aggregates(
    df: DataFrame, key: str, salt_by: str, having: str = "TRUE", **agg_exprs: str
) -> DataFrame:
    """Join each row to its group's aggregates, keeping only the groups that satisfy ``having``.

    Uses a salted join to handle skew. Rows are hashed on ``salt_by`` into 64 salts, and a group's aggregates are
    replicated once per salt it uses. This spreads a hot key over many tasks, which AQE can split further.
    """
    salted = derive(df, salt=f"pmod(hash({salt_by}), 64)")
    aggregated = aggregate(
        salted, [key], **agg_exprs, salts="bit_or(shiftleft(1L, salt))"
    ).where(having)
    replicated = derive(
        aggregated,
        salt="explode(filter(sequence(0, 63), salt -> getbit(salts, salt) = 1))",
    )
    return salted.join(replicated, [key, "salt"]).drop("salt", "salts")


def join_document_results(
    documents: DataFrame, results: DataFrame, how: str
) -> DataFrame:
    """Join documents (alias ``document``) to narrow results (alias ``verdict``) on ``doc_id`` and ``text_digest``.

    Uses a shuffle hash join with the results as the build side, so the texts are never sorted.
    """
    condition = f"document.doc_id <=> verdict.doc_id AND {digest('document.text')} = verdict.text_digest"
    return documents.alias("document").join(
        results.alias("verdict").hint("shuffle_hash"), expr(condition), how
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name
