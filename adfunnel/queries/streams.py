"""Replay the source tables through the streaming jobs in arrival order, restarting each job between batches."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.dates import DateRange
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources
from adfunnel.streaming import (
    daily_funnel,
    daily_spend,
    lead_attribution,
    monthly_campaigns,
)
from adfunnel.streaming.runner import PACKED_PARTITION_ROWS, replay


def stream_daily_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return exact funnel metrics for each day finalized after two days of allowed lateness."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    job = partial(
        daily_funnel.stream_daily_funnel,
        dates=DateRange(FUNNEL_RULES.history_start, as_of),
    )
    events = {"visits": sources.visits().drop("visit_id", "campaign")}
    replay(job, events, sources, store, partition_rows=PACKED_PARTITION_ROWS)
    return store.read(daily_funnel.CLOSED_DAYS)


def stream_late_visits(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize the stored late-arriving visits missing from each finalized day of `stream_daily_funnel`."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    job = partial(
        daily_funnel.stream_late_visits,
        dates=DateRange(FUNNEL_RULES.history_start, as_of),
    )
    replay(job, {"visits": sources.visits()}, sources, store)
    return daily_funnel.summarize_late_touches(store, sources.read("categories"))


def stream_monthly_campaigns(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the monthly funnel for each campaign that meets the size threshold, updated per micro-batch."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    job = partial(
        monthly_campaigns.stream_monthly_campaigns,
        dates=DateRange(FUNNEL_RULES.history_start, as_of),
    )
    replay(job, {"visits": sources.visits().drop("visit_id")}, sources, store)
    return monthly_campaigns.read_monthly_campaigns(store)


def stream_daily_spend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return net spend per day and campaign, updated incrementally as costs and refunds arrive."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    job = partial(
        daily_spend.stream_daily_spend,
        dates=DateRange(FUNNEL_RULES.history_start, as_of),
    )
    replay(job, {"spend": sources.read("spend")}, sources, store)
    return daily_spend.read_daily_spend(store)


def stream_lead_attribution(spark: SparkSession, location: str) -> DataFrame:
    """Count paid property leads per day and listing by joining the lead and visit streams."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    events = {
        "leads": sources.read("leads"),
        "visits": sources.visits().drop("campaign", "touches"),
    }
    replay(
        lead_attribution.stream_lead_attribution,
        events,
        sources,
        store,
        partition_rows=PACKED_PARTITION_ROWS,
    )
    return lead_attribution.read_daily_ad_leads(store)
