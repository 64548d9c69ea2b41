"""Test that a salted join matches a plain left join and spreads hot keys across partitions."""

import pytest

from staycast.operators.frames import aggregate, derive, project
from staycast.operators.joins import salted_left_join
from staycast.runtime import session_settings
from tests.support import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame whose join key is 0 for a third of the rows and null for another third."""
    return project(
        spark.range(3000), "id", key="CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END"
    )


@pytest.fixture
def table(spark):
    return project(spark.range(0, 4000, 2), key="id", value="-id")


def test_salted_join_matches_left_join(rows, table, either_size):
    assert_same_rows(
        salted_left_join(rows, table, "key", "id"), rows.join(table, "key", "left")
    )
    assert (
        salted_left_join(rows, table.limit(0), "key", "id")
        .filter("value IS NULL")
        .count()
        == 3000
    )
    assert salted_left_join(rows.limit(0), table, "key", "id").isEmpty()


def test_salted_join_spreads_hot_keys_across_partitions(
    spark, rows, table, as_if_large
):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "32"}):
        joined = derive(
            salted_left_join(rows, table, "key", "id"), task="spark_partition_id()"
        )
        partition_counts = aggregate(
            joined, ["key", "task"], n="count(*)", matched="count(value)"
        ).collect()
    assert sum(row.matched for row in partition_counts if row.key == 0) == 1000
    assert max(row.n for row in partition_counts) < 250
