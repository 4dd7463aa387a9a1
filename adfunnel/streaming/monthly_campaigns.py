"""Incrementally updates the monthly campaign funnel as visits arrive, with no limit on lateness."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when
from pyspark.sql.streaming import StreamingQuery

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange, month_label, month_start
from adfunnel.functions.frames import union_all
from adfunnel.functions.scalars import total, sum_columns
from adfunnel.operators.funnel import (
    CELL_KEYS,
    MEASURES,
    build_step_flags,
    filter_by_min_users,
)
from adfunnel.plans.datasets import read_reported_touches
from adfunnel.sources.store import Store
from adfunnel.sources.versioned import VersionedTable
from adfunnel.sources.warehouse import Sources
from adfunnel.streaming.runner import AVAILABLE_NOW, StreamOptions, start

KEY = ("month", *CELL_KEYS, "campaign")
# Campaigns below the minimum user count are stored too, since they may reach it later.
CAMPAIGN_TOTALS = VersionedTable(
    "running_campaign_totals",
    "month string, vertical string, channel string, campaign string, "
    "users bigint, adview_users bigint, lead_users bigint, total_leads bigint",
    KEY,
)


def aggregate_client_updates(touches: DataFrame) -> DataFrame:
    """Union a micro-batch's touches with its clients' running counts per funnel step, for update output mode.

    The running counts are flagged by `so_far`. State is a plain aggregation: unlike deduplication, it combines rows
    before the shuffle, so a hot client key doesn't overload one task.
    """
    steps = build_step_flags()
    counts = (
        reached.eqNullSafe(True).cast("bigint").alias(step)
        for step, reached in steps.items()
    )
    batch_touches = touches.withColumn("month", month_start()).select(
        *KEY, "client_id", "lead_count", *counts
    )
    running_counts = batch_touches.groupBy(*KEY, "client_id").agg(*sum_columns(*steps))
    return union_all(
        [
            batch_touches.withColumn("so_far", lit(False)),
            running_counts.withColumn("so_far", lit(True)),
        ]
    )


def compute_campaign_deltas(updates: DataFrame) -> DataFrame:
    """Compute each campaign's metric deltas for one micro-batch.

    A client is new to a funnel step if all of their touches at that step are in this batch.
    """

    def is_new_client(step: str) -> Column:
        batch_count, running_count = (
            total(when(col("so_far") == is_cumulative, col(step)))
            for is_cumulative in (False, True)
        )
        return ((batch_count > 0) & (batch_count == running_count)).alias(step)

    steps = list(build_step_flags())
    clients = updates.groupBy(*KEY, "client_id").agg(
        *map(is_new_client, steps), total("lead_count").alias("total_leads")
    )
    deltas = clients.groupBy(*KEY).agg(
        *(count_if(step).alias(step) for step in steps), *sum_columns("total_leads")
    )
    return deltas.withColumn("month", month_label("month"))


def _apply_deltas(current_totals: DataFrame, deltas: DataFrame) -> DataFrame:
    return current_totals.unionByName(deltas).groupBy(*KEY).agg(*sum_columns(*MEASURES))


def stream_monthly_campaigns(
    streams: Sources,
    store: Store,
    dates: DateRange,
    rules: FunnelRules = FUNNEL_RULES,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Upsert the campaigns that each batch changes into `CAMPAIGN_TOTALS`, reading only the batch's months."""

    def apply_updates(updates: DataFrame, batch_id: int) -> None:
        CAMPAIGN_TOTALS.apply(
            store, batch_id, compute_campaign_deltas(updates), _apply_deltas
        )

    updates = aggregate_client_updates(
        read_reported_touches(streams, rules).filter(dates.covers())
    )
    writer = updates.writeStream.outputMode("update").foreachBatch(apply_updates)
    return start(writer, store, CAMPAIGN_TOTALS.name, options)


def read_monthly_campaigns(
    store: Store, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Return the streamed totals of campaigns that meet the minimum user count."""
    return filter_by_min_users(CAMPAIGN_TOTALS.read(store), rules.min_campaign_users)
