"""A partitioned table that applies each streaming micro-batch exactly once.

Each partition has two slots. A batch writes the partitions it changes to their inactive slots, then one progress record
update activates them all and saves the batch ID. Batches therefore commit atomically, even if a run is interrupted,
and replayed batches are detected. Nothing is deleted, and at most two versions of a partition are kept.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, when

from adfunnel.functions.frames import create_literal_table, range_partition_for_write
from adfunnel.session import materialize_with_metric
from adfunnel.sources.store import Store, Table


@dataclass(frozen=True)
class VersionedTable:
    """A table with one row per `key`, partitioned and overwritten by the first key column."""

    name: str
    schema: str
    key: Sequence[str]

    @property
    def slots(self) -> Table:
        """The physical table, including both slots of every partition."""
        return Table(
            self.name, f"{self.schema}, slot string", "slot", filed_under=(self.key[0],)
        )

    def read(
        self, store: Store, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the current version of all partitions or the given `partitions`, without listing other folders."""
        root = store.path(self.name)
        active_slots = store.progress(self.name).get("slots", {})
        selected_partitions = (
            active_slots.keys()
            if partitions is None
            else active_slots.keys() & partitions
        )
        paths = [
            f"{root}/{self.key[0]}={value}/slot={active_slots[value]}"
            for value in sorted(selected_partitions)
        ]
        if not paths:
            return create_literal_table(store.spark, [], self.schema)
        df = (
            store.spark.read.schema(self.slots.schema)
            .option("basePath", root)
            .parquet(*paths)
        )
        return df.select(*self.slots.columns).drop("slot")

    def apply(
        self,
        store: Store,
        batch_id: int,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the affected partitions with `merge_fn(existing rows, changes_df)`, skipping committed batches."""
        partition_col = col(self.key[0]).cast("string")
        # Even a replayed batch must be materialized, because that is what commits the stream's state.
        changes_df, affected_partitions = materialize_with_metric(
            changes_df, collect_set(partition_col)
        )
        progress = store.progress(self.name)
        if not affected_partitions or batch_id <= progress.get("batch_id", -1):
            return

        active_slots = progress.get("slots", {})
        merged_df, output_partitions = materialize_with_metric(
            merge_fn(self.read(store, affected_partitions), changes_df),
            collect_set(partition_col),
        )
        inactive_slots = {
            value: "b" if active_slots.get(value) == "a" else "a"
            for value in output_partitions
        }
        slot_col = when(
            partition_col.isin(
                [value for value in inactive_slots if inactive_slots[value] == "b"]
            ),
            "b",
        ).otherwise("a")
        store.overwrite_partitions(
            self.slots,
            range_partition_for_write(merged_df, self.key).withColumn("slot", slot_col),
        )
        unchanged_slots = {
            value: active_slots[value]
            for value in active_slots.keys() - affected_partitions
        }
        store.record(
            self.name, slots=unchanged_slots | inactive_slots, batch_id=batch_id
        )
