"""Queries for market segments and the paid leads attributed to them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import repeat_rows
from adfunnel.operators import attribution, demand, listings
from adfunnel.plans.market_health import refresh_health
from adfunnel.plans.segments import (
    aggregate_leads_by_segment,
    read_effectiveness_week,
    count_weekly_ad_leads,
)
from adfunnel.plans.visit_buckets import attribute_history
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def _read_tiered_ads(sources: Sources) -> DataFrame:
    return listings.build_tiered_ads(
        sources.read("ads"), sources.read("price_tiers"), sources.read("legacy_tiers")
    )


def _load_sources_and_latest_week(
    spark: SparkSession, location: str
) -> tuple[Sources, date | None]:
    sources = Sources(spark, location)
    return sources, demand.get_latest_week(sources.read("effectiveness"))


def ad_price_tiers(spark: SparkSession, location: str) -> DataFrame:
    """Return each property listing's price tier, using its city's thresholds scaled to its approval year."""
    return _read_tiered_ads(Sources(spark, location)).select(
        "ad_id", "approval_year", "factor", "tier"
    )


def ad_segments(spark: SparkSession, location: str) -> DataFrame:
    """Return each property listing's market segment, with one row per `primary_ads` match or one row if unmatched."""
    sources = Sources(spark, location)
    segmented_ads = listings.assign_segments(
        _read_tiered_ads(sources),
        listings.count_primary_listings(sources.read("primary_ads")),
    )
    ads_with_counts = segmented_ads.select(
        "ad_id", *listings.SEGMENT_PARTS, "segment", "times_listed"
    )
    return repeat_rows(ads_with_counts, coalesce("times_listed", lit(1))).drop(
        "times_listed"
    )


def paid_leads_per_ad(spark: SparkSession, location: str) -> DataFrame:
    """Count property leads from paid visits per listing for the latest week."""
    return count_weekly_ad_leads(*_load_sources_and_latest_week(spark, location))


def segment_paid_leads(spark: SparkSession, location: str) -> DataFrame:
    """Count paid leads per property segment for the latest week."""
    sources, week_ending = _load_sources_and_latest_week(spark, location)
    return aggregate_leads_by_segment(
        sources, count_weekly_ad_leads(sources, week_ending)
    )


def segment_total(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate supply, demand and paid share of leads across all segments for the latest week."""
    sources, week_ending = _load_sources_and_latest_week(spark, location)
    paid_leads = aggregate_leads_by_segment(
        sources, count_weekly_ad_leads(sources, week_ending)
    )
    metrics = [
        "distinct_ads",
        "lead_users",
        "total_leads",
        "lead_need",
        "lead_deficit",
        "paid_leads",
        "paid_share",
    ]
    return demand.compute_segment_total(
        read_effectiveness_week(sources, week_ending), paid_leads
    ).select("week_ending", *metrics)


def campaign_segment_leads(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest week's paid leads per campaign and segment, flagging segments with a lead deficit."""
    sources, week_ending = _load_sources_and_latest_week(spark, location)
    ad_leads = count_weekly_ad_leads(sources, week_ending, by=["campaign"])
    paid_leads = aggregate_leads_by_segment(sources, ad_leads, by=["campaign"]).drop(
        "ads"
    )
    return demand.compute_campaign_contributions(
        paid_leads, read_effectiveness_week(sources, week_ending)
    )


def paid_share_history(spark: SparkSession, location: str) -> DataFrame:
    """Compute each segment's paid share of leads for every upstream week in a single pass over the events."""
    sources = Sources(spark, location)
    effectiveness = sources.read("effectiveness")
    first_week, last_week = effectiveness.agg(
        F.min("week_ending"), F.max("week_ending")
    ).first()
    if last_week is not None:
        sources = sources.dated_within(
            [DateRange(DateRange.week(first_week).first, last_week)]
        )
    ad_leads = attribution.count_leads_per_ad(
        attribution.attribute_leads(sources.read("leads"), sources.visits()), ["date"]
    )
    daily_leads = aggregate_leads_by_segment(sources, ad_leads, by=["date"])
    return demand.add_paid_share_band(
        demand.compute_weekly_paid_share(effectiveness, daily_leads)
    )


def lead_attribution_losses(spark: SparkSession, location: str) -> DataFrame:
    """Count monthly leads by outcome to show where they drop out of paid segment attribution."""
    sources = Sources(spark, location)
    return attribution.count_lead_outcomes(
        sources.read("leads"), sources.visits(), sources.read("ads")
    )


def bucketed_lead_attribution(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write visits and leads bucketed by visit, then attribute daily paid leads to campaigns and listings."""
    return attribute_history(
        Sources(spark, location),
        Store.scratch(spark),
        DateRange(FUNNEL_RULES.history_start, as_of),
    )


def visit_filter_pass_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compare the monthly count of paid visits shuffled for lead attribution with the count that have a lead."""
    sources = Sources(spark, location)
    return attribution.compute_filter_pass_rates(
        sources.read("leads"), sources.visits()
    )


def supply_demand_metrics(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    window_days: int = FUNNEL_RULES.window_days,
) -> DataFrame:
    """Compute live listings, buyers and six marketplace health metrics per vertical over the rolling window."""
    return refresh_health(
        Sources(spark, location), Store.scratch(spark), as_of, window_days
    )
