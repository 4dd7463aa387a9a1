"""Marketplace health metrics: whether a vertical has the supply and demand to support its incoming traffic."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    floor,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    try_divide,
    when,
)

from adfunnel.config import FUNNEL_RULES, HEALTH_THRESHOLDS, FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import broadcast_if_small, create_literal_table
from adfunnel.functions.scalars import nan_to_null, total, sum_columns
from adfunnel.operators.goals import sum_metric
from adfunnel.operators.reach import BLOCK_BITS
from adfunnel.operators.traffic import (
    attribute_verticals,
    explode_touches,
    filter_verticals,
)
from adfunnel.session import materialize

# Diagnostic only: these rates help explain a "weak" badge but do not affect it.
ISSUE_RATES = ("conversion_issue_rate", "demand_issue_rate")
READINGS = (*HEALTH_THRESHOLDS, *ISSUE_RATES)


def pivot_health_readings(health_sheet: DataFrame) -> DataFrame:
    """Pivot the manually maintained health readings to one column per metric."""
    return health_sheet.groupBy("vertical", "period").agg(
        *(sum_metric(name).alias(name) for name in READINGS)
    )


def assess_supply_demand_health(
    readings: DataFrame, thresholds: Mapping[str, float] = HEALTH_THRESHOLDS
) -> DataFrame:
    """Add a `<metric>_ok` flag per threshold (null if the reading is missing) and a `badge`, "healthy" if all pass."""
    flags = {
        f"{metric}_ok": nan_to_null(metric) >= minimum
        for metric, minimum in thresholds.items()
    }
    badge = when(expr(" AND ".join(flags)), "healthy").otherwise("weak")
    return readings.withColumns(flags).withColumn("badge", badge)


def _build_live_day_bitmaps(listing_periods: DataFrame, dates: DateRange) -> DataFrame:
    """Build a `live_days` bitmap (an array of words, one bit per day) for each listing live within `dates`.

    Repeated or overlapping periods collapse to one row per listing, so the join with leads does not fan out.
    """

    def build_bitmap_word(offset: int) -> Column:
        start_date = lit(dates.first + timedelta(days=offset))
        num_bits = min(BLOCK_BITS, dates.days - offset)
        first_bit = greatest(datediff("live_from", start_date), lit(0))
        last_bit = least(datediff("live_until", start_date), lit(num_bits - 1))
        start_mask, end_mask = (
            call_function("shiftleft", expr("-1L"), shift)
            for shift in (first_bit, last_bit + 1)
        )
        return bit_or(
            when(first_bit <= last_bit, start_mask.bitwiseXOR(end_mask)).otherwise(0)
        )

    overlaps_range = greatest("live_from", lit(dates.first)) <= least(
        "live_until", lit(dates.last)
    )
    bitmap = array(*map(build_bitmap_word, range(0, dates.days, BLOCK_BITS)))
    return (
        listing_periods.filter(isnotnull("live_from") & overlaps_range)
        .groupBy("ad_id")
        .agg(bitmap.alias("live_days"))
    )


def _enrich_leads(leads: DataFrame, listings: DataFrame, dates: DateRange) -> DataFrame:
    """Join leads within `dates` to their listing's vertical and category, flagged `served` if it was live that day."""
    day_index = datediff("date", lit(dates.first))
    was_live = bit_get(
        get("live_days", floor(day_index / BLOCK_BITS).cast("int")),
        day_index % BLOCK_BITS,
    ).eqNullSafe(1)
    leads_in_range = leads.filter(dates.covers()).select("date", "client_id", "ad_id")
    return leads_in_range.join(listings, "ad_id").select(
        "vertical", "category", "ad_id", "client_id", was_live.alias("served")
    )


def _aggregate_supply(
    listings: DataFrame, enriched_leads: DataFrame, touches: DataFrame
) -> DataFrame:
    """Count live listings, served leads, and covered, unseen and unconverted listings per vertical."""
    group_keys = ["vertical", "category"]
    live_counts = (
        listings.dropna(subset="live_days")
        .groupBy(*group_keys)
        .agg(count("*").alias("live_ads"))
    )
    served_counts = enriched_leads.filter("served").groupBy(*group_keys)
    served_counts = served_counts.agg(
        count("*").alias("served_leads"), count_distinct("ad_id").alias("covered_ads")
    )
    view_counts = touches.groupBy(*group_keys).agg(total("adview_count").alias("views"))
    category_counts = (
        live_counts.join(served_counts, group_keys, "left")
        .join(view_counts, group_keys, "full")
        .fillna(0)
    )

    vertical_window = Window.partitionBy("vertical")
    avg_views_per_ad = try_divide(
        F.sum("views").over(vertical_window), F.sum("live_ads").over(vertical_window)
    )
    uncovered_ads = col("live_ads") - col("covered_ads")
    has_low_views = col("little_seen")
    return (
        category_counts.withColumn(
            "little_seen", try_divide("views", "live_ads") < avg_views_per_ad
        )
        .groupBy("vertical")
        .agg(
            *sum_columns("live_ads", "served_leads", "covered_ads"),
            total(when(has_low_views, uncovered_ads)).alias("unseen_ads"),
            total(when(~has_low_views, uncovered_ads)).alias("unconverted_ads"),
        )
    )


def compute_health_readings(
    ads: DataFrame,
    visits: DataFrame,
    leads: DataFrame,
    categories: DataFrame,
    listing_periods: DataFrame,
    dates: DateRange,
    rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Compute each vertical's `live_ads`, `buyers` and six health metrics over `dates`.

    A listing is live if any of its listing periods overlaps `dates`. A lead is attributed to its listing's vertical and
    is served if the listing was live on the lead's date. Buyers are clients with a non-null id who sent a lead.

    - `ad_coverage`, `buyer_coverage`: the shares of live listings and of buyers that had a served lead.
    - `demand_balance`: served leads per live listing.
    - `supply_balance`: live listings per buyer.
    - `demand_issue_rate`: the share of live listings that have no served lead and whose category gets fewer views per
      live listing than its vertical, based on non-bot traffic from all channels. These listings need more traffic.
    - `conversion_issue_rate`: the same share for all other categories. These need better listing quality instead.

    `ad_coverage` and the two issue rates sum to 1. A metric is null if its denominator is zero.
    """
    categories = filter_verticals(categories, rules.verticals)
    categorized_ads = ads.select("ad_id", "category").join(
        broadcast_if_small(categories), "category"
    )
    listings = materialize(
        categorized_ads.join(
            _build_live_day_bitmaps(listing_periods, dates), "ad_id", "left"
        )
    )
    enriched_leads = materialize(_enrich_leads(leads, listings, dates))
    non_bot_visits = visits.filter(dates.covers() & ~col("is_bot").eqNullSafe(True))
    supply = _aggregate_supply(
        listings,
        enriched_leads,
        attribute_verticals(explode_touches(non_bot_visits), categories),
    )
    demand = (
        enriched_leads.dropna(subset="client_id")
        .groupBy("vertical", "client_id")
        .agg(bool_or("served").alias("served"))
        .groupBy("vertical")
        .agg(count("*").alias("buyers"), count_if("served").alias("served_buyers"))
    )
    ratios = {
        "ad_coverage": ("covered_ads", "live_ads"),
        "buyer_coverage": ("served_buyers", "buyers"),
        "demand_balance": ("served_leads", "live_ads"),
        "supply_balance": ("live_ads", "buyers"),
        "conversion_issue_rate": ("unconverted_ads", "live_ads"),
        "demand_issue_rate": ("unseen_ads", "live_ads"),
    }
    verticals = create_literal_table(
        ads.sparkSession, zip(rules.verticals), "vertical string"
    )
    counts = (
        verticals.join(supply, "vertical", "left")
        .join(demand, "vertical", "left")
        .fillna(0)
    )
    readings = (try_divide(*operands).alias(name) for name, operands in ratios.items())
    return counts.select("vertical", "live_ads", "buyers", *readings)
