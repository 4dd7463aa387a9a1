"""Starts streaming jobs and replays static tables through them."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    percentile,
    timestamp_seconds,
    unix_seconds,
)
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from adfunnel.functions.frames import ROWS_PER_TASK, union_all
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Target rows per state partition in one input batch. State is on disk, but each batch's keys pass through memory.
FEWEST_PARTITION_ROWS = 30_000
MOST_PARTITION_ROWS = ROWS_PER_TASK
# Maximum rows per partition for jobs that store rows in packs and therefore have no per-row state key.
PACKED_PARTITION_ROWS = 4_000_000

_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class StreamOptions:
    """Streaming job options. Without an `interval`, the job processes available data and stops, to be resumed later.

    State has an entry per client or event, so it is always kept on disk. The state partition count defaults to the
    session's shuffle partition count and is fixed by a job's first run. A file scan task aggregates all its rows in
    memory before the shuffle, so its input is capped at `split_bytes`.
    """

    interval: str | None = None
    state_partitions: int | None = None
    split_bytes: int = 16 << 20

    @classmethod
    def sized_for(
        cls,
        row_count: int,
        deliveries: int,
        cores: int,
        max_rows: int = MOST_PARTITION_ROWS,
    ) -> StreamOptions:
        """Scale the state partition count to the input size, since every partition costs a commit per batch."""
        min_partitions, max_partitions = (
            math.ceil(row_count / deliveries / size)
            for size in (max_rows, FEWEST_PARTITION_ROWS)
        )
        return cls(state_partitions=max(1, min_partitions, min(cores, max_partitions)))


AVAILABLE_NOW = StreamOptions()
StreamingJob = Callable[..., StreamingQuery]


def _state_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Build the Spark settings for `options`. State store settings already on the session take precedence."""
    rocksdb_defaults = {
        f"{STATE_STORE_CONF_PREFIX}.providerClass": ROCKSDB_PROVIDER,
        f"{STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
        # Changelogs make frequent commits cheap, but every restart has to replay them.
        f"{STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": (
            "true" if options.interval else "false"
        ),
    }
    settings = {
        key: spark.conf.get(key, value) for key, value in rocksdb_defaults.items()
    }
    settings["spark.sql.files.maxPartitionBytes"] = str(options.split_bytes)
    if options.state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(options.state_partitions)
    return settings


@contextmanager
def _override_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def start(
    writer: DataStreamWriter, store: Store, job_name: str, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint in the store.

    A query copies the session's settings at startup, so they are overridden only while it starts.
    """
    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    with _override_conf(store.spark, _state_settings(store.spark, options)):
        return (
            writer.trigger(**trigger)
            .option("checkpointLocation", store.path("progress", job_name))
            .start()
        )


def _split_by_arrival(
    events: Mapping[str, DataFrame], num_splits: int
) -> tuple[list[Column], int]:
    """Return predicates that split the events by arrival time into roughly equal parts, and the total event count."""
    arrivals = union_all(
        df.select(unix_seconds("loaded_at").alias("second")) for df in events.values()
    )
    hourly_counts = arrivals.groupBy(expr("second div 3600 AS hour")).count()
    quantiles = percentile(
        "hour", [split / num_splits for split in range(1, num_splits + 1)], col("count")
    )
    end_hours, row_count = hourly_counts.agg(quantiles, F.sum("count")).first()
    boundaries = [
        timestamp_seconds(lit(int(hour + 1) * 3600)) for hour in (end_hours or [])[:-1]
    ]
    lower_bounds = [
        lit(True),
        *(col("loaded_at") >= boundary for boundary in boundaries),
    ]
    upper_bounds = [
        *(col("loaded_at") < boundary for boundary in boundaries),
        lit(True),
    ]
    return [
        lower & upper for lower, upper in zip(lower_bounds, upper_bounds)
    ], row_count or 0


def _inbox_writer(df: DataFrame) -> DataFrameWriter:
    """Return an append writer capped at `ROWS_PER_TASK` rows per file, since a row group can't be split across tasks."""
    return df.write.mode("append").option("maxRecordsPerFile", ROWS_PER_TASK)


def replay(
    job: StreamingJob,
    events: Mapping[str, DataFrame],
    sources: Sources,
    store: Store,
    deliveries: int = 3,
    partition_rows: int = MOST_PARTITION_ROWS,
) -> None:
    """Replay the static `events` tables through `job`, with rows unchanged and in arrival order.

    The rows are written to a staging directory in `deliveries` batches of roughly equal size. After each batch the job
    resumes from its checkpoint, catches up and stops, like a scheduled incremental run. Other tables come from `sources`.
    """
    spark = store.spark
    conditions, row_count = _split_by_arrival(events, deliveries)
    options = StreamOptions.sized_for(
        row_count, deliveries, spark.sparkContext.defaultParallelism, partition_rows
    )
    with store.files.temporary_folder("inbox") as staging_dir:
        for condition in conditions:
            writers = {
                name: _inbox_writer(df.filter(condition)) for name, df in events.items()
            }
            run_concurrently(
                spark,
                [
                    partial(writer.parquet, f"{staging_dir}/{name}")
                    for name, writer in writers.items()
                ],
            )
            streams = {
                name: spark.readStream.schema(events[name].schema).parquet(
                    f"{staging_dir}/{name}"
                )
                for name in events
            }
            job(
                sources.overriding(**streams), store, options=options
            ).awaitTermination()
