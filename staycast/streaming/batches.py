"""Helpers for reading a table as a stream, deduplicating it and processing it in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from staycast.operators.frames import aggregate, derive
from staycast.runtime import is_local_mode, session_settings
from staycast.schema import TABLE_SCHEMAS
from staycast.sources.tables import table_path

_ROCKSDB_STATE_STORE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


@dataclass(frozen=True)
class Pace:
    """Stream trigger settings. The query runs indefinitely if ``poll_seconds`` is set, otherwise until caught up."""

    files_per_batch: int = 1000
    poll_seconds: int | None = None


AVAILABLE_NOW = Pace()


def read_stream(spark: SparkSession, folder: str, name: str, pace: Pace) -> DataFrame:
    """Read a table as a file stream. The path is a glob, so it can match either a folder or a single file."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", pace.files_per_batch
    )
    return reader.parquet(table_path(folder, f"{{{name}}}"))


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each row only in the first micro-batch that contains it. The non-double columns must include the row's key.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. A row is new if it has been seen at only one batch timestamp, which Spark preserves when replaying a batch.
    """
    double_aggs = {
        name: f"first({name})" for name, dtype in stream.dtypes if dtype == "double"
    }
    keys = [name for name in stream.columns if name not in double_aggs]
    timestamped_df = derive(stream, batch_time="current_timestamp()")
    aggregated_df = aggregate(
        timestamped_df, keys, **double_aggs, is_new="min(batch_time) = max(batch_time)"
    )
    return aggregated_df.filter("is_new").selectExpr(*stream.columns)


def run_stream(
    stream: DataFrame,
    root: str,
    pace: Pace,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Run the query, calling ``write_batch`` on each micro-batch. A batch ID may be replayed after a failure."""
    trigger = (
        {"processingTime": f"{pace.poll_seconds} seconds"}
        if pace.poll_seconds
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode("update").option(
        "checkpointLocation", f"{root}/checkpoint"
    )
    with session_settings(
        stream.sparkSession, _state_store_defaults(stream.sparkSession)
    ):
        query = writer.trigger(**trigger).foreachBatch(write_batch).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return defaults for unset configs: off-heap state in RocksDB and, in local mode, one state partition per core."""
    defaults = {
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    if is_local_mode(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
