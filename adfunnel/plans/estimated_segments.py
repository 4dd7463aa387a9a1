"""Weekly segment demand for verticals that have neither upstream metrics nor manually maintained price tiers.

Both are estimated from the vertical's own listings and leads, then passed to the regular segment refresh.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, try_divide, when

from adfunnel.config import FUNNEL_RULES, FunnelRules, SegmentRules
from adfunnel.functions.dates import DateRange
from adfunnel.functions.scalars import sum_columns
from adfunnel.models.prices import PRICE_CELL_KEYS, compute_price_terciles
from adfunnel.operators import listings
from adfunnel.operators.demand import get_latest_week
from adfunnel.operators.periods import week_window
from adfunnel.operators.quality import SKIPPED
from adfunnel.plans.other_segments import (
    NO_CATEGORIES,
    get_category_codes,
    build_basic_segment_rules,
    filter_sources_to_vertical,
)
from adfunnel.plans.outcome import Outcome
from adfunnel.plans.segments import (
    skip_if_already_stored,
    refresh_segments,
    read_effectiveness_week,
)
from adfunnel.session import materialize, run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

# A segment with fewer than THIN_MARKET_ADS listings is a thin market. Any other segment is balanced
# if its leads are within BALANCE_TOLERANCE (a fraction) of its required leads.
THIN_MARKET_ADS = 5
BALANCE_TOLERANCE = 0.2


def estimate_effectiveness(
    segmented_ads: DataFrame,
    leads: DataFrame,
    week_ending: date,
    need_ratio: float = 1.0,
) -> DataFrame:
    """Estimate one week of supply and demand metrics for live listings, matching the upstream schema.

    Each listing is assumed to need `need_ratio` times the vertical's average leads per listing.
    """
    segment_keys = ["segment", *listings.SEGMENT_PARTS]
    live_ads = segmented_ads.filter(isnotnull("segment")).select("ad_id", *segment_keys)
    lead_counts = (
        week_window(leads, week_ending).groupBy("ad_id", "date", "client_id").count()
    )
    demand = (
        lead_counts.join(live_ads, "ad_id")
        .groupBy("segment", "date", "client_id")
        .agg(F.sum("count").alias("total_leads"))
        .groupBy("segment")
        .agg(
            (count("client_id") / DateRange.week(week_ending).days).alias("lead_users"),
            *sum_columns("total_leads")
        )
    )
    supply = live_ads.groupBy(*segment_keys).agg(count("*").alias("distinct_ads"))
    metrics = materialize(
        supply.join(demand, "segment", "left").fillna(0, ["lead_users", "total_leads"])
    )

    ad_count = col("distinct_ads")
    actual_leads = col("total_leads")
    required_leads = col("lead_need")
    averages = metrics.agg(
        try_divide(F.sum(actual_leads), F.sum(ad_count)),
        try_divide(F.sum("lead_users"), F.sum(actual_leads)),
    )
    leads_per_ad, users_per_lead = averages.first()
    quadrant = (
        when(ad_count < THIN_MARKET_ADS, "thin_market")
        .when(
            actual_leads < required_leads * (1 - BALANCE_TOLERANCE), "short_of_buyers"
        )
        .when(
            actual_leads > required_leads * (1 + BALANCE_TOLERANCE), "short_of_listings"
        )
        .otherwise("balanced")
    )
    return (
        metrics.withColumn("lead_need", ad_count * need_ratio * leads_per_ad)
        .withColumn("lead_deficit", greatest(required_leads - actual_leads, lit(0.0)))
        .withColumn("extra_users_needed", col("lead_deficit") * users_per_lead)
        .withColumns(
            {
                "quadrant": quadrant,
                "is_focus": lit(False),
                "week_ending": lit(week_ending),
            }
        )
    )


def estimated_sources(
    sources: Sources, rules: SegmentRules, week_ending: date, need_ratio: float
) -> Sources:
    """Return one vertical's sources, with price terciles as tier thresholds and estimated weekly effectiveness."""
    vertical_sources = filter_sources_to_vertical(sources, list(rules.category_names))
    ads = vertical_sources.read("ads")
    leads = vertical_sources.read("leads")
    terciles = compute_price_terciles(
        listings.filter_eligible_ads(ads, rules), PRICE_CELL_KEYS
    )
    tiers = materialize(
        terciles.selectExpr(
            *PRICE_CELL_KEYS,
            "lower_tercile AS mid_price",
            "upper_tercile AS high_price"
        )
    )
    live_ads = listings.select_live_ads(
        ads,
        vertical_sources.read("listing_periods"),
        leads,
        DateRange.week(week_ending),
    )
    tiered_ads = listings.build_tiered_ads(
        live_ads, tiers, vertical_sources.read("legacy_tiers"), rules
    )
    segmented_ads = listings.assign_segments(
        tiered_ads, vertical_sources.read("primary_ads"), rules
    )
    effectiveness = estimate_effectiveness(
        segmented_ads, leads, week_ending, need_ratio
    )
    return vertical_sources.overriding(price_tiers=tiers, effectiveness=effectiveness)


def refresh_estimated_segments(
    sources: Sources,
    store: Store,
    verticals: Sequence[str],
    rules: FunnelRules = FUNNEL_RULES,
) -> dict[str, Outcome]:
    """Refresh the given verticals for the latest upstream week, so that all verticals show the same week.

    The ratio of required to actual leads is taken from the upstream data. Verticals whose week is already
    stored are skipped without reading their listings or leads.
    """
    week_ending = get_latest_week(sources.read("effectiveness"))
    if week_ending is None:
        return dict.fromkeys(verticals, Outcome(SKIPPED, "upstream has no week"))
    outcomes = {
        vertical: skip_if_already_stored(store, vertical, week_ending) or NO_CATEGORIES
        for vertical in verticals
    }
    pending_categories = get_category_codes(
        sources,
        [
            vertical
            for vertical, outcome in outcomes.items()
            if outcome is NO_CATEGORIES
        ],
    )
    need_ratio = (
        read_effectiveness_week(sources, week_ending)
        .selectExpr("try_divide(sum(lead_need), sum(total_leads))")
        .first()[0]
    )
    all_rules = [
        build_basic_segment_rules(vertical, codes, {code: str(code) for code in codes})
        for vertical, codes in pending_categories.items()
    ]
    jobs = [
        partial(
            estimated_sources, sources, vertical_rules, week_ending, need_ratio or 1.0
        )
        for vertical_rules in all_rules
    ]
    for segment_rules, vertical_sources in zip(
        all_rules, run_concurrently(store.spark, jobs)
    ):
        outcomes[segment_rules.vertical] = refresh_segments(
            vertical_sources, store, segment_rules, rules
        )
    return outcomes
