"""Detect which days of an event table have changed, without reading the files of unchanged days.

The store keeps an index of the table's files, with the dates in each file and their latest arrival times. Updating the
index lists all files but reads only the new ones. It also detects rewritten or deleted files, which arrival times alone
would miss.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    timestamp_micros,
    unix_micros,
    when,
    xxhash64,
)

from adfunnel.functions.dates import DateRange
from adfunnel.sources.slotted import SlottedTables
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

ARRIVALS = SlottedTables(
    "arrivals",
    "source",
    {
        "arrivals": "source string, file string, bytes bigint, modified timestamp, date date, newest timestamp"
    },
)
_FILE_METADATA_FIELDS = {
    "file": "file_path",
    "bytes": "file_size",
    "modified": "file_modification_time",
}


def _file_metadata_columns() -> list[Column]:
    return [
        col(f"_metadata.{field}").alias(name)
        for name, field in _FILE_METADATA_FIELDS.items()
    ]


def index_arrivals(sources: Sources, store: Store, table: str) -> DataFrame:
    """Update a table's file index and return the latest arrival time per file and date. Requires `is_plain_files`."""

    def read_index() -> DataFrame:
        return ARRIVALS.read(store)[0].filter(col("source") == table)

    file_keys = list(_FILE_METADATA_FIELDS)
    stored_index = read_index()
    files = (
        store.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(sources.path(table))
    )
    current_files = files.select(*_file_metadata_columns(), lit(table).alias("source"))
    joined = current_files.join(
        stored_index.select(*file_keys, lit(True).alias("known")), file_keys, "full"
    )
    is_new = isnull("known")
    is_removed = isnull("source")
    min_new_mtime, removed_count = joined.agg(
        F.min(when(is_new, unix_micros("modified"))), count_if(is_removed)
    ).first()
    if min_new_mtime is None and not removed_count:
        return stored_index

    entries = stored_index.drop("source")
    if min_new_mtime is not None:
        # The modification time filter is pushed down to the file listing, so older files aren't opened.
        needs_scan = col("modified") >= timestamp_micros(lit(min_new_mtime))
        rows = sources.scan_files(table).select(
            *_file_metadata_columns(), *sources.declared(table, "date", "loaded_at")
        )
        new_entries = (
            rows.filter(needs_scan)
            .groupBy(*file_keys, "date")
            .agg(F.max("loaded_at").alias("newest"))
        )
        entries = entries.filter(~needs_scan).unionByName(new_entries)
    # Index empty files too, or they would be detected as new on every run.
    ARRIVALS.replace(store, [current_files.join(entries, file_keys, "left")], [table])
    return read_index()


def get_day_versions(
    sources: Sources, store: Store, table: str, dates: DateRange
) -> dict[date, int]:
    """Return a change-detection hash for each day in `dates` that has rows.

    Sources that aren't plain files have no index, so they are scanned and the hash reflects row count and arrival times.
    """
    if sources.is_plain_files(table):
        rows = index_arrivals(sources, store, table)
        row_hash = xxhash64(*_FILE_METADATA_FIELDS)
    else:
        rows = sources.read(table)
        row_hash = xxhash64("loaded_at")
    version = xxhash64(F.sum(row_hash.cast("decimal(20, 0)")))
    return dict(rows.filter(dates.covers()).groupBy("date").agg(version).collect())


def refresh_days(
    sources: Sources,
    store: Store,
    table: str,
    dates: DateRange,
    job: str,
    rebuild: Callable[[Sequence[date]], Collection[date]],
    dependency_version: str = "",
) -> list[date]:
    """Incrementally refresh the daily output of `job` from `table` within `dates`, and return the days with output rows.

    `rebuild` receives the new or changed days and returns those it wrote rows for. `dependency_version` identifies all
    other inputs to the result. Versions are recorded only after the rebuild, so an interrupted run is safe to retry.
    """
    versions = {
        day: f"{dependency_version}:{version}"
        for day, version in get_day_versions(sources, store, table, dates).items()
    }
    day_states = store.progress(job).get("days", {})
    stale_days = sorted(
        day
        for day, version in versions.items()
        if day_states.get(str(day), {}).get("version") != version
    )
    if stale_days:
        store.record(job, days=day_states | {str(day): {} for day in stale_days})
        days_with_rows = rebuild(stale_days)
        day_states |= {
            str(day): {"version": versions[day], "has_rows": day in days_with_rows}
            for day in stale_days
        }
        store.record(job, days=day_states, last_rebuilt=stale_days)
    return sorted(day for day in versions if day_states[str(day)]["has_rows"])
