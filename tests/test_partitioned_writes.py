"""Test that partitioned writes skip sorting, even in an externally created Spark session."""

from contextlib import ExitStack
from pathlib import Path

from staycast.runtime import MAX_FILE_WRITERS_SETTING, session_settings, unsorted_writes
from staycast.sources.tables import write_table


def test_partitioned_write_does_not_sort(spark, out_dir):
    df = spark.range(100).selectExpr("id", "CAST(id % 4 AS STRING) AS model_name")
    with session_settings(spark, {MAX_FILE_WRITERS_SETTING: "0"}):
        stored_df = write_table(df, out_dir, "rows", ["model_name"])
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in plan and "Sort" not in plan
    assert sorted(stored_df.collect()) == sorted(df.collect())


def test_writer_setting_is_restored_only_after_last_overlapping_write(spark):
    with session_settings(
        spark, {MAX_FILE_WRITERS_SETTING: "0"}
    ), ExitStack() as first_write:
        first_write.enter_context(unsorted_writes(spark))
        with unsorted_writes(spark):
            first_write.close()
            assert spark.conf.get(MAX_FILE_WRITERS_SETTING) != "0"
        assert spark.conf.get(MAX_FILE_WRITERS_SETTING) == "0"


def bytes_per_value(spark, out_dir: str, key_expr: str, n_rows: int = 500_000) -> float:
    """Write doubles hashed from ``key_expr``, assert a lossless round trip, and return the Parquet bytes per value."""
    df = spark.range(n_rows, numPartitions=1).selectExpr(
        f"xxhash64({key_expr}) / 1E19D AS phi", "'a' AS model_name"
    )
    assert write_table(df, out_dir, "rows", ["model_name"]).exceptAll(df).isEmpty()
    return (
        sum(path.stat().st_size for path in Path(out_dir).rglob("part-*.parquet"))
        / n_rows
    )


def test_compresses_long_range_repeated_sequences(spark, out_dir):
    assert bytes_per_value(spark, out_dir, "id % 50000") < 2


def test_compresses_scattered_duplicate_values(spark, out_dir):
    assert bytes_per_value(spark, out_dir, "pmod(hash(id), 60000)") < 3.9
