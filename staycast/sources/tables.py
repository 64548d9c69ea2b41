"""Readers and writers for CSV exports and for tables with declared schemas at ``<folder>/<name>.parquet``."""

from collections.abc import Iterable, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from staycast.runtime import run_concurrently, unsorted_writes
from staycast.schema import TABLE_SCHEMAS
from staycast.sources import files
from staycast.sources.batch_tables import BatchTable
from staycast.sources.versions import resolve_read_path

# Standard CSV: a header row, embedded quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Each open file buffers one row group, so partitioned tables use small row groups. Their long-format rows repeat keys.
# Compression is per page, so pages are large enough to cover values that recur only after thousands of customers.
_PARTITIONED_WRITE_OPTIONS = {
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(4 << 20),
    "parquet.page.row.count.limit": str(1 << 20),
    "compression": "zstd",
    # The default level misses many repeats of a single numeric value, such as a tree's attribution.
    "parquet.compression.codec.zstd.level": "7",
}


class TooManyRows(ValueError):
    """Raised when a DataFrame exceeds its row limit."""


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, all_columns: bool = False
) -> DataFrame:
    """Read a table from a plain folder, the latest version of a job's output, or a running stream's output.

    Uses the declared schema if there is one. Set ``all_columns`` to read every column in the files instead.
    """
    folder = resolve_read_path(spark, folder)
    schema_ddl = None if all_columns else TABLE_SCHEMAS.get(name)
    if (batch_table := BatchTable(spark, f"{folder}/{name}")).exists():
        return batch_table.read().select(
            StructType.fromDDL(schema_ddl).names if schema_ddl else "*"
        )
    return spark.read.load(
        table_path(folder, name), "parquet", schema_ddl, mergeSchema=all_columns
    )


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    folder = resolve_read_path(spark, folder)
    return (
        files.exists(spark, table_path(folder, name))
        or BatchTable(spark, f"{folder}/{name}").exists()
    )


def read_table_or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table created on first write, such as the model registry. Return an empty DataFrame if it is missing."""
    return (
        read_table(spark, folder, name)
        if has_table(spark, folder, name)
        else local_table(spark, [], TABLE_SCHEMAS[name])
    )


def write_table(
    frame: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new table and read it back, so that downstream steps do not recompute it."""
    path = table_path(folder, name)
    if partition_by:
        with unsorted_writes(frame.sparkSession):
            frame.write.options(**_PARTITIONED_WRITE_OPTIONS).parquet(
                path, partitionBy=list(partition_by)
            )
    else:
        frame.write.parquet(path)
    written_df = frame.sparkSession.read.schema(frame.schema).parquet(path)
    return written_df.selectExpr(*frame.columns) if partition_by else written_df


def write_tables(folder: str, /, **tables: DataFrame) -> dict[str, DataFrame]:
    """Write several new tables concurrently and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_tasks = [
        partial(write_table, frame, folder, name) for name, frame in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, *write_tasks)))


def write_csv(frame: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    frame.write.options(**CSV_DIALECT).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files written by ``write_csv``."""
    return spark.read.options(**CSV_DIALECT, multiLine="true").schema(schema).csv(path)


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted parameters, via Arrow so that Spark reads it without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(frame: DataFrame, limit: int, description: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Above ``limit`` rows, raise ``TooManyRows`` instead of truncating."""
    table = frame.limit(limit + 1).toArrow()
    if table.num_rows > limit:
        raise TooManyRows(
            f"There are more than {limit} {description}, which is more than this job supports."
        )
    return table
