"""Shard a corpus with extendible hashing (Fagin et al., 1979).

A shard holds the documents whose 64-bit hash starts with the shard's prefix. Starting from the empty prefix, a bucket
is split on its next bit only if it exceeds the byte limit, so corpus growth does not reshard the other buckets.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from staycast.llm.frames import union_all, unique_column_name
from staycast.operators.frames import aggregate, derive, over, project
from staycast.runtime import materialize

SHARD_BYTES = 16 << 20
MAX_BROADCAST_SHARDS = 1 << 20

_ROOT_NAME = "b"
_FIRST_LOOKAHEAD_BITS = 3
_BUCKET_AGGREGATES = {
    "n_documents": "sum(n_documents)",
    "n_bytes": "sum(n_bytes)",
    "low": "min(low)",
    "high": "max(high)",
}


def _shard_hash_expr(row: str = "") -> str:
    return (
        f"if({row}doc_id IS NULL, xxhash64({row}text), xxhash64(bigint({row}doc_id)))"
    )


def _hash_prefix_expr(value: str, depth: int | str) -> str:
    return f"if({depth} = 0, 0L, shiftrightunsigned({value}, 64 - {depth}))"


def _aggregate_buckets(
    rows: DataFrame, min_depth: int, max_depth: int, max_bytes: int
) -> DataFrame:
    """Aggregate the non-empty buckets in a depth range, flagging whether each bucket and its parent must split."""
    cells = aggregate(
        derive(rows, cell=_hash_prefix_expr("low", max_depth)),
        ["cell"],
        **_BUCKET_AGGREGATES,
    )
    cells = derive(cells, depth=f"explode(sequence({min_depth}, {max_depth}))")
    parent_window = over(["depth", "shiftrightunsigned(prefix, 1)"])
    return derive(
        aggregate(
            derive(cells, prefix=_hash_prefix_expr("low", "depth")),
            ["depth", "prefix"],
            **_BUCKET_AGGREGATES,
        ),
        splits=f"n_bytes > {max_bytes} AND low < high",
        parent_splits=f"depth = 0 OR sum(n_bytes) {parent_window} > {max_bytes} AND min(low) {parent_window} < max(high) {parent_window}",
    )


def build_shard_directory(
    documents: DataFrame, max_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return one row per shard: ``shard`` (name), ``depth``, ``prefix``, ``n_documents``, ``n_bytes``, ``oversized``.

    Sizes are UTF-8 bytes of text, 0 for null. The hash is the XXH64 of ``doc_id``, or of the text if the id is null.
    Rows with the same hash, such as one very long document or duplicate rows, cannot be split: if they alone exceed the
    limit, they get their own shard, flagged ``oversized``. Empty buckets, and therefore empty inputs, produce no shards.
    Each aggregation resolves several depths, and only rows in buckets that still need splitting enter the next one.
    """
    size_expr = "bigint(coalesce(octet_length(text), 0))"
    rows = derive(
        materialize(project(documents, low=_shard_hash_expr(), n_bytes=size_expr)),
        high="low",
        n_documents="1L",
    )
    largest_bytes = rows.agg(F.sum("n_bytes")).first()[0] or 0
    leaf_buckets = []
    min_depth, lookahead = 0, _FIRST_LOOKAHEAD_BITS
    while largest_bytes is not None:
        max_depth = min(
            64, min_depth + (largest_bytes // max_bytes).bit_length() + lookahead
        )
        buckets = materialize(
            _aggregate_buckets(rows, min_depth, max_depth, max_bytes).filter(
                "parent_splits"
            )
        )
        leaf_buckets.append(buckets.filter("NOT splits"))
        overflowing = buckets.filter(f"splits AND depth = {max_depth}")
        rows = derive(rows, prefix=_hash_prefix_expr("low", max_depth)).join(
            overflowing.select("prefix"), "prefix", "semi"
        )
        largest_bytes = overflowing.agg(F.max("n_bytes")).first()[0]
        min_depth = max_depth + 1
        lookahead = 2 * lookahead
    name_expr = f"concat('{_ROOT_NAME}', lpad(bin(prefix), depth, '0')) AS shard"
    columns = ["depth", "prefix", "n_documents", "n_bytes"]
    return project(
        union_all(leaf_buckets), name_expr, *columns, oversized=f"n_bytes > {max_bytes}"
    )


def assign_shards(documents: DataFrame, directory: DataFrame) -> DataFrame:
    """Append a shard name column to the documents that ``directory`` was built from.

    The column is named ``shard``, with underscores added on a name collision. The join key is the hash prefix at the
    directory's minimum depth. Directories of up to ``MAX_BROADCAST_SHARDS`` rows are broadcast; larger ones use a
    shuffle hash join.
    """
    shard_column = unique_column_name(documents, "shard")
    hash_expr = _shard_hash_expr("document.")
    n_shards, min_depth = directory.agg(count("*"), F.min("depth")).first()
    if not min_depth:
        return documents.withColumn(shard_column, lit(_ROOT_NAME))
    entries = derive(
        directory, slot=f"shiftrightunsigned(prefix, depth - {min_depth})"
    ).alias("entry")
    entries = entries.hint(
        "broadcast" if n_shards <= MAX_BROADCAST_SHARDS else "shuffle_hash"
    )
    join_condition = expr(
        f"{_hash_prefix_expr(hash_expr, min_depth)} = entry.slot AND {_hash_prefix_expr(hash_expr, 'entry.depth')} = entry.prefix"
    )
    return (
        documents.alias("document")
        .join(entries, join_condition)
        .select("document.*", col("entry.shard").alias(shard_column))
    )


def write_shards(
    documents: DataFrame, path: str, max_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Write one Parquet file per shard under ``<path>/shards``, then the shard directory to ``<path>/directory``.

    Returns both datasets, read back from storage. Neither location may already exist. See ``build_shard_directory``
    for edge cases.
    """
    spark = documents.sparkSession
    directory = build_shard_directory(documents, max_bytes)
    assigned = assign_shards(documents, directory)
    shard_column = assigned.columns[-1]
    assigned.repartition(shard_column).write.partitionBy(shard_column).parquet(
        f"{path}/shards"
    )
    directory.write.parquet(f"{path}/directory")
    return spark.read.schema(assigned.schema).parquet(
        f"{path}/shards"
    ), spark.read.parquet(f"{path}/directory")
