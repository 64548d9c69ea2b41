"""Spark session utilities: shared scratch storage, lineage truncation, input size checks and concurrent actions."""

import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from importlib import resources
from pathlib import Path

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from staycast.sources import files

SEED = 42

# Inputs up to this size need no skew handling. The threshold can be overridden per session.
SMALL_INPUT_SETTING = "spark.staycast.smallInputBytes"
SMALL_INPUT_BYTES = 8 << 20

MAX_CONCURRENT_ACTIONS = 16

# Maximum open partition writers per task. Past this limit, Spark sorts only the rows it has yet to write.
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_FILE_WRITERS = 6

# These settings do not affect results, so the jobs can also run in any other session.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split generated methods that would be too long for the JVM to compile.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Write tables partitioned by model or fold without sorting them first.
    MAX_FILE_WRITERS_SETTING: str(MAX_FILE_WRITERS),
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

_table_folder: ContextVar[str | None] = ContextVar("table_folder", default=None)

_unsorted_writes: dict[SparkSession, tuple[int, ExitStack]] = {}
_unsorted_writes_lock = threading.Lock()


def start_session(
    name: str = "staycast", settings: dict[str, str] | None = None
) -> SparkSession:
    """A session for the jobs. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(name)
        .config(map=SESSION_DEFAULTS | (settings or {}))
        .getOrCreate()
    )


def _cache_per_application(function):
    results = weakref.WeakKeyDictionary()
    lock = threading.Lock()

    @wraps(function)
    def wrapper(spark: SparkSession):
        with lock:
            if spark.sparkContext not in results:
                results[spark.sparkContext] = function(spark)
            return results[spark.sparkContext]

    return wrapper


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="staycast-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _local_temp_folder().name


@_cache_per_application
def _scratch_folder(spark: SparkSession) -> str:
    return files.make_temporary_folder(spark, shared_folder(spark))


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder for files needed only while the application runs."""
    return f"{_scratch_folder(spark)}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed once and survives executor loss."""
    spark = read_with or frame.sparkSession
    path = f"{_table_folder.get() or _scratch_folder(spark)}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this context on exit, so long-running jobs do not accumulate scratch files."""
    with files.temporary_folder(spark, _scratch_folder(spark)) as folder:
        token = _table_folder.set(folder)
        try:
            yield
        finally:
            _table_folder.reset(token)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame and unpersist it on exit. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialize``, this preserves partitioning and row order within partitions."""
    spark = frame.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(_scratch_folder(spark))
    return frame.checkpoint()


def _iter_module_sources(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for item in folder.iterdir():
        if item.is_dir():
            yield from _iter_module_sources(item, f"{prefix}/{item.name}")
        elif item.name.endswith(".py"):
            yield f"{prefix}/{item.name}", item.read_bytes()


@_cache_per_application
def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, whether or not the executors have it installed."""
    path = Path(SparkFiles.getRootDirectory(), f"{__package__}-{uuid.uuid4().hex}.zip")
    with zipfile.ZipFile(path, "w") as archive:
        for name, source in _iter_module_sources(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, source)
    spark.sparkContext.addPyFile(str(path))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _estimate_input_bytes(frame: DataFrame) -> int:
    """Estimate total input size from plan statistics. Sources of unknown size are treated as very large."""
    leaves = frame._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small_input(frame: DataFrame) -> bool:
    """Return whether a DataFrame's input is small enough for a single task."""
    return _estimate_input_bytes(frame) <= int(
        frame.sparkSession.conf.get(SMALL_INPUT_SETTING, str(SMALL_INPUT_BYTES))
    )


def spread(frame: DataFrame) -> DataFrame:
    """Repartition across all cores for heavy per-row work, only if the input is a few files too small to split."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    needs_repartition = (
        _estimate_input_bytes(frame) <= cores * SMALL_INPUT_BYTES
        and len(frame.inputFiles()) < cores
    )
    return frame.repartition(cores) if needs_repartition else frame


def run_concurrently(
    spark: SparkSession,
    *actions: Callable[[], object],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(
        max_workers=min(max_workers, MAX_CONCURRENT_ACTIONS)
    ) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply Spark SQL settings and restore the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent file writers in any session, so writes with few partitions skip the sort. Thread-safe."""
    with _unsorted_writes_lock:
        ref_count, exit_stack = _unsorted_writes.get(spark, (0, ExitStack()))
        if int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) <= 0:
            exit_stack.enter_context(
                session_settings(
                    spark, {MAX_FILE_WRITERS_SETTING: str(MAX_FILE_WRITERS)}
                )
            )
        _unsorted_writes[spark] = ref_count + 1, exit_stack
    try:
        yield
    finally:
        with _unsorted_writes_lock:
            if ref_count := _unsorted_writes.pop(spark)[0] - 1:
                _unsorted_writes[spark] = ref_count, exit_stack
            else:
                exit_stack.close()
