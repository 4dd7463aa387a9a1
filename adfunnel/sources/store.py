"""The result store: plain Parquet tables and a small progress record per job, under one folder.

Parquet has no multi-table transactions. Each job therefore makes idempotent writes and saves its
progress record last, so a rerun recovers from an interrupted run. A store supports a single writer.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from adfunnel.functions.frames import join_null_safe, create_literal_table
from adfunnel.session import new_scratch_path
from adfunnel.sources.files import HadoopFileSystem


@dataclass(frozen=True)
class Table:
    """A stored table. Its `partition` column, if any, sets the granularity of overwrites.

    `filed_under` names coarser parent partition columns, which keep listings fast when there are many partitions.
    """

    name: str
    schema: str
    partition: str | None = None
    filed_under: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, rows: DataFrame, partition: str | None = None) -> Table:
        return cls(name, rows.schema.toNullable().toDDL(), partition)

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def folder_columns(self) -> list[str]:
        return [*self.filed_under, self.partition] if self.partition else []


def _collect_partition_values(table: Table, rows: DataFrame) -> list:
    return rows.agg(collect_set(table.partition)).first()[0]


class Store:
    """Reads and writes the tables and progress records under `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store in the cluster's shared scratch folder."""
        return cls(spark, new_scratch_path(spark, "store"))

    def path(self, *segments: str) -> str:
        return "/".join((self.root, *segments))

    def holds(self, table: Table) -> bool:
        return self.files.exists(self.path(table.name))

    def partition_folders(self, table: Table) -> dict[str, str]:
        """Map partition values to folders. Paths come from a listing, so no value can point outside the table."""
        folders = {"": self.path(table.name)}
        for column in table.folder_columns:
            folders = {
                unquote(name.removeprefix(f"{column}=")): f"{parent}/{name}"
                for parent in folders.values()
                for name in self.files.names_in(parent)
                if name.startswith(f"{column}=")
            }
        return folders

    def read(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it was never written."""
        if not self.holds(table):
            return create_literal_table(self.spark, [], table.schema)
        return (
            self.spark.read.schema(table.schema)
            .parquet(self.path(table.name))
            .select(*table.columns)
        )

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._overwrite(table, rows, "static")

    def replace_partitions(
        self, table: Table, rows: DataFrame, partitions: Collection
    ) -> None:
        """Overwrite the listed partitions with `rows`, leaving all others unchanged."""
        partition_col = col(table.partition)
        observation = Observation()
        filtered_df = rows.filter(partition_col.isin(*partitions)).observe(
            observation, collect_set(partition_col).alias("partitions")
        )
        folders = self.partition_folders(table)
        self.overwrite_partitions(table, filtered_df)
        # Dynamic partition overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        for value in folders.keys() & set(map(str, partitions)) - set(
            map(str, observation.get["partitions"])
        ):
            empty_df = create_literal_table(self.spark, [], table.schema).drop(
                table.partition
            )
            empty_df.write.mode("overwrite").parquet(folders[value])

    def overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        """Overwrite only the partitions present in `rows`."""
        self._overwrite(table, rows, "dynamic")

    def upserted(self, table: Table, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the affected partitions with `rows` upserted, using null-safe key matching.

        No other partition is read. `rows` is evaluated twice, so it should be cheap to compute.
        """
        if not self.holds(table):
            return rows
        existing_df = self.read(table).filter(
            col(table.partition).isin(_collect_partition_values(table, rows))
        )
        return (
            join_null_safe(existing_df, rows.select(*keys), keys, "left_anti")
            .select(*rows.columns)
            .unionByName(rows)
        )

    def progress(self, job: str) -> dict:
        """Return the progress record of the last completed run of `job`, or an empty dict if there is none."""
        path = self.path("progress", f"{job}.json")
        return json.loads(self.files.read_text(path)) if self.files.exists(path) else {}

    def record(self, job: str, **values: object) -> None:
        """Atomically update the progress record of `job`. Dates are serialized as ISO strings."""
        text = json.dumps({**self.progress(job), **values}, default=str)
        self.files.write_text(self.path("progress", f"{job}.json"), text)

    def _overwrite(self, table: Table, rows: DataFrame, mode: str) -> None:
        writer = rows.select(*table.columns).write.option(
            "partitionOverwriteMode", mode
        )
        writer.parquet(
            self.path(table.name), mode="overwrite", partitionBy=table.folder_columns
        )
