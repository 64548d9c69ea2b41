"""Joins that handle skewed keys."""

from pyspark.sql import DataFrame

from staycast.operators.frames import derive
from staycast.runtime import shuffle_partitions


def salted_left_join(
    left_df: DataFrame, right_df: DataFrame, join_key: str, salt_by: str
) -> DataFrame:
    """Left join on ``join_key``, using a salt to distribute skewed keys (including null) across tasks.

    The salt is a hash of ``salt_by``. Right rows are replicated only for the salts that occur with their key, so
    a rare key needs just one copy. ``left_df`` is scanned twice, once for only ``join_key`` and ``salt_by``.
    """
    salted_df = derive(
        left_df,
        _salt=f"pmod(xxhash64({salt_by}), {shuffle_partitions(left_df.sparkSession)})",
    )
    replicated_df = right_df.join(
        salted_df.select(join_key, "_salt").distinct(), join_key
    )
    return salted_df.join(replicated_df, [join_key, "_salt"], "left").drop("_salt")
