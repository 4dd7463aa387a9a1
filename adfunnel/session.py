"""Helpers for Spark session configuration, shared scratch storage and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SMALL_SPLIT_SIZE = "32m"


def session_builder(app_name: str = "adfunnel") -> SparkSession.Builder:
    """Return a builder with the recommended settings. The caller sets the master, memory and partition counts."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return tempfile.mkdtemp(prefix="adfunnel-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages that AQE would over-coalesce based on data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory, so the result is cheap to reuse and survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialize_with_metric(
    rows: DataFrame, metric: Column
) -> tuple[DataFrame, object]:
    """Return the materialized `rows` and the value of an aggregate `metric` observed in the same job."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, metric.alias("measure"))),
        observation.get["measure"],
    )


@contextmanager
def narrow_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batches in this thread's jobs by row count only, unless the session sets its own byte limit.

    With a byte limit, Spark checks the batch size after every row, which costs more than writing the row if it is narrow.
    """
    sc = spark.sparkContext
    previous_limit = sc.getLocalProperty(ARROW_BATCH_BYTES_KEY)
    sc.setLocalProperty(ARROW_BATCH_BYTES_KEY, str(2**31 - 1))
    try:
        yield
    finally:
        sc.setLocalProperty(ARROW_BATCH_BYTES_KEY, previous_limit)


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily read files in small splits, unless the session sets its own split size.

    A task writing to more than 200 shuffle partitions buffers all its input until it ends, at many times the on-disk size.
    """
    if spark.conf.get(MAX_PARTITION_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(MAX_PARTITION_BYTES_KEY, SMALL_SPLIT_SIZE)
    try:
        yield
    finally:
        spark.conf.unset(MAX_PARTITION_BYTES_KEY)


@contextmanager
def alongside(
    spark: SparkSession,
) -> Iterator[Callable[[Callable[[], Result]], Future]]:
    """Yield a function that submits a Spark action to a background thread pool.

    Exiting the block waits for all submitted actions, so no writes are still in progress when an error propagates.
    """
    futures = []
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable[[], Result]) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action)))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with alongside(spark) as submit:
        futures = [submit(action) for action in actions]
    return [future.result() for future in futures]
