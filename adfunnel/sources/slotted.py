"""Atomic partition overwrites across multiple tables.

Each partition has two slots in every table, and one shared pointer in the job's progress record. A write goes to the
inactive slots, which readers ignore, and then commits the pointers and the job's own progress atomically.
Partial output from an interrupted write is overwritten by the next one, so no recovery or cleanup is needed.
"""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, collect_set, when

from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store, Table


@dataclass(frozen=True)
class SlottedTables:
    """The tables of one `job`, given as schemas by name. Each is partitioned by the string column named by `unit`."""

    job: str
    unit: str
    schemas: dict[str, str]

    @property
    def tables(self) -> list[Table]:
        """The physical tables, including both slots of every partition."""
        return [
            Table(name, f"{schema}, slot string", "slot", (self.unit,))
            for name, schema in self.schemas.items()
        ]

    def read(self, store: Store) -> list[DataFrame]:
        """Read a consistent snapshot of all tables. It stays readable through one subsequent write."""
        pointers = store.progress(self.job).get("pointers", {})

        def read_active_slots(table: Table) -> DataFrame:
            active_slots = {
                partition: pointer["slot"]
                for partition, pointer in pointers.items()
                if table.name in pointer["tables"]
            }
            return (
                store.read(table)
                .filter(col("slot") == self._slot(active_slots))
                .drop("slot")
            )

        return [read_active_slots(table) for table in self.tables]

    def replace(
        self,
        store: Store,
        dfs: Iterable[DataFrame],
        partitions: Collection[str],
        **progress: object,
    ) -> None:
        """Overwrite `partitions` in each table with its DataFrame from `dfs`, saving `progress` in the same commit.

        A listed partition becomes empty in any table that gets no rows for it. Other partitions' files are untouched.
        """
        pointers = store.progress(self.job).get("pointers", {})
        inactive_slots = {
            partition: "b" if pointers.get(partition, {}).get("slot") == "a" else "a"
            for partition in partitions
        }

        def write_inactive_slots(table: Table, df: DataFrame) -> list[str]:
            partition_col = col(self.unit)
            observation = Observation()
            filtered_df = df.filter(partition_col.isin(*inactive_slots)).observe(
                observation, collect_set(partition_col).alias("units")
            )
            store.overwrite_partitions(
                table, filtered_df.withColumn("slot", self._slot(inactive_slots))
            )
            return observation.get["units"]

        writes = [
            partial(write_inactive_slots, *pair)
            for pair in zip(self.tables, dfs, strict=True)
        ]
        written_partitions = dict(
            zip(self.schemas, run_concurrently(store.spark, writes))
        )
        # A slot that received no rows still holds stale data, so the pointer lists the tables it is valid for.
        new_pointers = {
            partition: {
                "slot": slot,
                "tables": [
                    name
                    for name in written_partitions
                    if partition in written_partitions[name]
                ],
            }
            for partition, slot in inactive_slots.items()
        }
        store.record(self.job, pointers=pointers | new_pointers, **progress)

    def _slot(self, slots: dict[str, str]) -> Column:
        in_slot_a, in_slot_b = (
            col(self.unit).isin(
                [partition for partition in slots if slots[partition] == slot]
            )
            for slot in "ab"
        )
        return when(in_slot_a, "a").when(in_slot_b, "b")
