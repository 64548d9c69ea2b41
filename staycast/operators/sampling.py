"""Seeded sampling and fold assignment. Hashing the row key keeps results stable across row orders and task retries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from staycast.operators.frames import aggregate, derive, over
from staycast.runtime import SEED, shuffle_partitions

NUM_FOLDS = 5

# The bucket count scales with the number of shuffle partitions, up to 2 ** MAX_BUCKET_BITS per label.
MAX_BUCKET_BITS = 19


def random_bits(salt: str, seed: int, *columns: str) -> str:
    """Build a SQL expression that hashes the columns to a uniform 64-bit integer, independent across salts."""
    return f"xxhash64('{salt}', {int(seed)}L, {', '.join(columns)})"


def random_uniform(salt: str, seed: int, *columns: str) -> str:
    """Build a SQL expression that hashes the columns to a uniform double in [0, 1)."""
    return f"(shiftrightunsigned({random_bits(salt, seed, *columns)}, 11) / {2**53}D)"


def sample_rows(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Draw a simple random sample without replacement, using a top-k to avoid a full sort."""
    return df.orderBy(expr(random_bits("sample", seed, key)), key).limit(size)


def assign_folds(
    df: DataFrame, key: str = "customer_id", n_folds: int = NUM_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a stratified ``fold`` column, assigned round-robin to rows ordered by label and a seeded hash of the key.

    Fold sizes differ by at most one, per label and overall. A row's global position is its position in its hash
    bucket plus the sizes of all earlier buckets, so it does not depend on the number of buckets.
    """
    bucket_bits = min(
        shuffle_partitions(df.sparkSession).bit_length() + 4, MAX_BUCKET_BITS
    )
    hashed_df = derive(df, _draw=random_bits("fold", seed, key))
    bucketed_df = derive(
        hashed_df,
        _bucket=f"label * {1 << bucket_bits} + shiftright(_draw, {64 - bucket_bits})",
    )
    bucket_sizes_df = aggregate(bucketed_df, ["_bucket"], n="count(*)")
    offsets_df = bucket_sizes_df.selectExpr(
        "_bucket", f"sum(n) {over([], ['_bucket'])} - n AS _start"
    )
    ranked_df = derive(
        bucketed_df, _place=f"row_number() {over(['_bucket'], ['_draw', key])} - 1"
    )
    return ranked_df.join(broadcast(offsets_df), "_bucket").selectExpr(
        *df.columns, f"CAST((_start + _place) % {n_folds} AS INT) AS fold"
    )
