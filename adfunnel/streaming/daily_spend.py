"""Keeps daily campaign spend current as cost rows and late refunds arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import join_null_safe
from adfunnel.operators.spend import compute_net_spend
from adfunnel.sources.store import Store
from adfunnel.sources.versioned import VersionedTable
from adfunnel.sources.warehouse import Sources
from adfunnel.streaming.runner import AVAILABLE_NOW, StreamOptions, start

KEY = ("date", "campaign")
RUNNING_SPEND = VersionedTable(
    "running_daily_spend",
    "date date, campaign string, spend_leads bigint, spend bigint",
    KEY,
)


def _upsert_totals(existing_df: DataFrame, totals_df: DataFrame) -> DataFrame:
    unchanged_df = join_null_safe(existing_df, totals_df.select(*KEY), KEY, "left_anti")
    return unchanged_df.unionByName(totals_df.filter("has_cost").drop("has_cost"))


def stream_daily_spend(
    sources: Sources,
    store: Store,
    dates: DateRange,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Apply each micro-batch's inserts, updates and deletes to the affected date partitions of `RUNNING_SPEND`.

    The state holds exact sums, including zero and negative ones, so a refund can delete a row and later
    spend can restore it.
    """

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        RUNNING_SPEND.apply(store, batch_id, batch_df, _upsert_totals)

    totals_df = compute_net_spend(
        sources.read("spend").filter(dates.covers()), ["date"]
    )
    writer = totals_df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return start(writer, store, RUNNING_SPEND.name, options)


def read_daily_spend(store: Store) -> DataFrame:
    """Read the streaming job's current spend per date and campaign."""
    return RUNNING_SPEND.read(store)
