"""Assign listings to market segments by domain, category, region and price tier.

The manually maintained lookup tables are not deduplicated, so a duplicate join key produces duplicate listings.
Use `audit_join_keys` in the quality checks to detect such keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    when,
)

from adfunnel.config import PROPERTY_SEGMENT_RULES, SegmentRules, Uplift
from adfunnel.functions.dates import DateRange, utc_date
from adfunnel.functions.frames import broadcast_if_small, union_all
from adfunnel.functions.scalars import (
    first_match,
    map_literal_values,
    nan_to_null,
    sum_columns,
)
from adfunnel.sources.schemas import JOIN_KEYS

SEGMENT_PARTS = ("domain", "category_name", "region", "tier")


def in_categories(rules: SegmentRules = PROPERTY_SEGMENT_RULES) -> Column:
    """Return whether a listing's or lead's category belongs to the vertical."""
    return col("category").between(*rules.category_range)


def is_eligible(rules: SegmentRules = PROPERTY_SEGMENT_RULES) -> Column:
    """Return whether a listing belongs to the vertical and has been approved."""
    return in_categories(rules) & col("approved_at").isNotNull()


def has_segment(rules: SegmentRules = PROPERTY_SEGMENT_RULES) -> Column:
    """Return whether an eligible listing's category and type map to a segment key."""
    return col("category").isin(*rules.category_names) & col("ad_type").isin(
        *rules.domains
    )


def filter_eligible_ads(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Filter to the vertical's approved listings and add their `approval_year` in UTC."""
    return ads.filter(is_eligible(rules)).withColumn(
        "approval_year", F.year(utc_date("approved_at"))
    )


def select_live_ads(
    ads: DataFrame, listing_periods: DataFrame, leads: DataFrame, dates: DateRange
) -> DataFrame:
    """Return listings that were live or received a lead within `dates`, with their lead count as `leads`.

    Listing periods may repeat or overlap. A null end date means still live; periods that end before they start are ignored.
    """
    overlap_start = greatest("live_from", lit(dates.first))
    overlap_end = least("live_until", lit(dates.last))
    live_ad_ids = listing_periods.filter(overlap_start <= overlap_end).select("ad_id")
    leads_in_range = leads.filter(dates.covers()).select("ad_id", lit(1).alias("leads"))
    return ads.join(
        union_all([live_ad_ids, leads_in_range])
        .groupBy("ad_id")
        .agg(*sum_columns("leads")),
        "ad_id",
    )


def attach_price_thresholds(
    ads: DataFrame, price_tiers: DataFrame, legacy_tiers: DataFrame
) -> DataFrame:
    """Join the current price thresholds on city id (and year, if present) and the legacy threshold on city name."""
    year_key = ["approval_year"] if "approval_year" in price_tiers.columns else []
    ads_with_thresholds = ads.join(
        broadcast_if_small(price_tiers), [*JOIN_KEYS["price_tiers"], *year_key], "left"
    )
    return ads_with_thresholds.join(
        broadcast_if_small(legacy_tiers), list(JOIN_KEYS["legacy_tiers"]), "left"
    )


def _uplift_factor(uplift: Uplift) -> Column:
    if not uplift.city_factors:
        return lit(uplift.factor)
    city = col("city_name")
    return when(
        city.isNotNull(), map_literal_values(city, uplift.city_factors, uplift.factor)
    )


def add_price_tier(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Add the approval year's price `factor` and the listing's `tier`.

    The tier is null if no comparison matches because the price, a threshold or the year's factor is missing.
    """
    year = col("approval_year")
    price = nan_to_null("price")
    factor_cases = [
        (year == uplift.year, _uplift_factor(uplift)) for uplift in rules.uplifts
    ]
    factor = first_match(factor_cases, rules.default_factor)
    mid_price, high_price = (
        nan_to_null(name) * col("factor") for name in ("mid_price", "high_price")
    )
    split_price = nan_to_null("split_price")
    current_tier = (
        when(price < mid_price, "low")
        .when(price < high_price, "mid")
        .when(price >= high_price, "high")
    )
    legacy_tier = when(price < split_price, "low").when(
        price >= split_price, "high_mid"
    )
    tier = when(year < rules.base_year, legacy_tier).otherwise(current_tier)
    return ads.withColumn("factor", factor.cast("double")).withColumn("tier", tier)


def flag_primary(ads: DataFrame, primary_ads: DataFrame) -> DataFrame:
    """Add `is_primary`, which is true for listings on the new-build list."""
    primary_flags = primary_ads.withColumn("is_primary", lit(True))
    return ads.join(primary_flags, "ad_id", "left").fillna({"is_primary": False})


def label_domain(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Add the `domain`, such as primary sale or rental. It is null for "wanted" ads."""
    primary_domain = when(
        col("is_primary"), map_literal_values(col("ad_type"), rules.primary_domains)
    )
    return ads.withColumn(
        "domain",
        coalesce(primary_domain, map_literal_values(col("ad_type"), rules.domains)),
    )


def label_category(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Add the `category_name`, which is null for unmapped categories."""
    return ads.withColumn(
        "category_name", map_literal_values(col("category"), rules.category_names)
    )


def label_region(
    ads: DataFrame, rules: SegmentRules = PROPERTY_SEGMENT_RULES
) -> DataFrame:
    """Add the `region` by exact match on city name, defaulting to "other"."""
    return ads.withColumn(
        "region", map_literal_values(col("city_name"), rules.regions, "other")
    )


def segment_key(ads: DataFrame) -> DataFrame:
    """Add the `segment` key. A null tier becomes "unknown"; a null domain or category name makes the key null."""
    has_required_parts = col("domain").isNotNull() & col("category_name").isNotNull()
    key = when(has_required_parts, concat_ws("-", *SEGMENT_PARTS))
    return ads.fillna({"tier": "unknown"}).withColumn("segment", key)


def build_tiered_ads(
    ads: DataFrame,
    price_tiers: DataFrame,
    legacy_tiers: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
) -> DataFrame:
    """Return the eligible listings with their price tier."""
    return add_price_tier(
        attach_price_thresholds(
            filter_eligible_ads(ads, rules), price_tiers, legacy_tiers
        ),
        rules,
    )


def assign_segments(
    tiered_ads: DataFrame,
    primary_ads: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
) -> DataFrame:
    """Add the segment key and its component columns to tiered listings."""
    return (
        flag_primary(tiered_ads, primary_ads)
        .transform(label_domain, rules)
        .transform(label_category, rules)
        .transform(label_region, rules)
        .transform(segment_key)
    )


def count_primary_listings(primary_ads: DataFrame) -> DataFrame:
    """Deduplicate the new-build list by `ad_id`, counting occurrences as `times_listed`."""
    return primary_ads.groupBy("ad_id").agg(count("*").alias("times_listed"))
