"""A table that is loaded daily and whose completed months are compacted into a few files.

A month partition holds either one partition per day, so a load touches no other day's files, or one compacted partition.

Overwriting a month partition isn't atomic, so its rows are first written to a staging copy, and the table's progress
record redirects readers there until the overwrite completes. A failure at any point therefore never loses or duplicates
rows, and the next compaction finishes the work. At rest the table is plain Parquet that any tool can read.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit

from adfunnel.functions.dates import month_label, month_of
from adfunnel.functions.frames import (
    join_null_safe,
    create_literal_table,
    range_partition_for_write,
    union_all,
)
from adfunnel.session import materialize_with_metric, run_concurrently
from adfunnel.sources.store import Store, Table

TARGET_FILE_BYTES = 128 << 20
COMPACTED_PARTITION = "all"
STAGING_FOLDER = "standby"


@dataclass(frozen=True)
class DayPartitionedTable:
    """A table with one row per `key`. The first key column is `date`."""

    name: str
    schema: str
    key: Sequence[str]

    @property
    def stored(self) -> Table:
        """The physical table. Its `day` partition value is an ISO date or `COMPACTED_PARTITION`."""
        return Table(
            self.name,
            f"{self.schema}, month string, day string",
            "day",
            filed_under=("month",),
        )

    @property
    def columns(self) -> list[str]:
        return self.stored.columns[:-2]

    def read(self, store: Store, days: Collection[date] | None = None) -> DataFrame:
        """Read all days, or only the given `days` without listing the files of other months."""
        if days is None:
            return self.read_with_files(store).select(*self.columns)
        df = self.read_with_files(store, set(map(month_of, days)))
        return df.filter(
            col("day").isin(COMPACTED_PARTITION, *map(str, days))
            & col("date").isin(*days)
        ).select(*self.columns)

    def read_with_files(
        self, store: Store, months: Collection[str] | None = None
    ) -> DataFrame:
        """Read all months or the given `months`, including the `month`, `day` and `file` columns."""
        locations = {
            month: location
            for month, location in self._homes(store).items()
            if months is None or month in months
        }

        def scan(location: str) -> DataFrame:
            paths = [
                store.path(location, f"month={month}")
                for month in locations
                if locations[month] == location
            ]
            df = (
                store.spark.read.schema(self.stored.schema)
                .option("basePath", store.path(location))
                .parquet(*paths)
            )
            return df.select(
                *self.stored.columns, col("_metadata.file_path").alias("file")
            )

        if not locations:
            return create_literal_table(
                store.spark, [], f"{self.stored.schema}, file string"
            )
        return union_all(map(scan, set(locations.values())))

    def latest_day(self, store: Store, through: date) -> date | None:
        """Return the latest day with data up to `through`, using partition names unless the month is compacted."""
        locations = self._homes(store)
        for month in sorted(
            (month for month in locations if month <= month_of(through)), reverse=True
        ):
            day_partitions = _list_partition_values(
                store, f"{locations[month]}/month={month}", "day"
            )
            if COMPACTED_PARTITION in day_partitions:
                df = self.read_with_files(store, [month]).filter(col("date") <= through)
                latest = df.agg(F.max("date")).first()[0]
            else:
                latest = max(
                    (
                        day
                        for day in map(date.fromisoformat, day_partitions)
                        if day <= through
                    ),
                    default=None,
                )
            if latest:
                return latest
        return None

    def replace_days(self, store: Store, df: DataFrame) -> None:
        """Add or overwrite every day present in `df`. A compacted month is rewritten and stays compacted."""
        compacted_months = self._merged_months(store)
        days = []
        if compacted_months:
            df, days = materialize_with_metric(
                df.select(*self.columns), collect_set("date")
            )
        months_to_rewrite = compacted_months.intersection(map(month_of, days))
        in_compacted_month = month_label().isin(*months_to_rewrite)
        daily_df = range_partition_for_write(df.filter(~in_compacted_month), self.key)
        store.overwrite_partitions(
            self.stored, _with_partition_columns(daily_df, col("date").cast("string"))
        )
        if months_to_rewrite:
            unchanged_df = self.read_with_files(store, months_to_rewrite).filter(
                ~col("date").isin(days)
            )
            self._rewrite(
                store,
                unchanged_df.select(*self.columns).unionByName(
                    df.filter(in_compacted_month)
                ),
                months_to_rewrite,
            )

    def upsert(self, store: Store, df: DataFrame) -> None:
        """Upsert rows using null-safe key matching. `df` is evaluated twice, so it should be cheap to compute."""
        if store.holds(self.stored):
            existing_df = self.read(store, df.agg(collect_set("date")).first()[0])
            df = join_null_safe(
                existing_df, df.select(*self.key), self.key, "left_anti"
            ).unionByName(df)
        self.replace_days(store, df)

    def compact(
        self, store: Store, before_month: str, target_bytes: int = TARGET_FILE_BYTES
    ) -> list[str]:
        """Compact each month before `before_month` into files of up to about `target_bytes`, and return those months.

        Already compacted months are skipped, unless an interrupted run left them in staging.
        """
        if target_bytes < 1:
            raise ValueError("The target size of a file must be positive.")
        locations = self._homes(store)
        staged_months = {
            month for month, location in locations.items() if location != self.name
        }
        months = {
            month for month in locations if month < before_month
        } - self._merged_months(store) | staged_months
        if months:
            store.record(self.name, target_bytes=target_bytes)
            self._rewrite(
                store, self.read_with_files(store, months).select(*self.columns), months
            )
        return sorted(months)

    def _homes(self, store: Store) -> dict[str, str]:
        """Map each month to the location it is read from: this table or a staging copy."""
        default_locations = dict.fromkeys(
            _list_partition_values(store, self.name, "month"), self.name
        )
        return default_locations | store.progress(self.name).get("standby", {})

    def _merged_months(self, store: Store) -> set[str]:
        locations = self._homes(store)
        return {
            month
            for month in locations
            if store.files.exists(
                store.path(locations[month], _compacted_partition_path(month))
            )
        }

    def _rewrite(self, store: Store, df: DataFrame, months: Collection[str]) -> None:
        """Overwrite `months` with `df` in compacted form. Each month's staged size determines its file count."""
        progress = store.progress(self.name)
        other_staged = {
            month: location
            for month, location in progress.get("standby", {}).items()
            if month not in months
        }

        def compact_month(location: str, month: str) -> None:
            size_bytes = store.files.size(
                store.path(location, _compacted_partition_path(month))
            )
            num_files = max(
                1,
                math.ceil(size_bytes / progress.get("target_bytes", TARGET_FILE_BYTES)),
            )
            month_df = self.read_with_files(store, [month]).repartitionByRange(
                num_files, *self.key
            )
            month_table = Table(
                f"{self.name}/month={month}", f"{self.schema}, day string", "day"
            )
            store.replace(month_table, month_df.sortWithinPartitions("day", *self.key))

        with store.files.standby_folder(store.path(STAGING_FOLDER)) as name:
            location = f"{STAGING_FOLDER}/{name}"
            staging_table = Table(
                location, self.stored.schema, "day", filed_under=("month",)
            )
            store.replace(
                staging_table,
                _with_partition_columns(df, lit(COMPACTED_PARTITION)).hint(
                    "rebalance", "month"
                ),
            )
            store.record(
                self.name,
                standby=other_staged
                | dict.fromkeys(
                    _list_partition_values(store, location, "month"), location
                ),
            )
            run_concurrently(
                store.spark,
                [
                    partial(compact_month, location, month)
                    for month in _list_partition_values(store, location, "month")
                ],
            )
            store.record(self.name, standby=other_staged)


def _with_partition_columns(df: DataFrame, day: Column) -> DataFrame:
    return df.withColumns({"month": month_label(), "day": day})


def _compacted_partition_path(month: str) -> str:
    return f"month={month}/day={COMPACTED_PARTITION}"


def _list_partition_values(store: Store, folder: str, column: str) -> list[str]:
    """List the values of a partition column from the subfolder names in `folder`."""
    names = store.files.names_in(store.path(folder))
    return [
        name.removeprefix(f"{column}=")
        for name in names
        if name.startswith(f"{column}=")
    ]
