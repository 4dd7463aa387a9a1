"""Compute weekly segment demand for vehicles, goods and jobs from each team's metrics and price thresholds."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import MINYEAR

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array

from adfunnel.config import (
    FUNNEL_RULES,
    PROPERTY_SEGMENT_RULES,
    FunnelRules,
    SegmentRules,
)
from adfunnel.functions.frames import create_literal_table
from adfunnel.operators.quality import SKIPPED
from adfunnel.operators.traffic import filter_verticals
from adfunnel.plans.outcome import Outcome
from adfunnel.plans.segments import refresh_segments
from adfunnel.sources.schemas import SCHEMAS
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

NO_CATEGORIES = Outcome(SKIPPED, "the vertical has no categories")


def get_category_codes(
    sources: Sources, verticals: Sequence[str]
) -> dict[str, list[int]]:
    """Return the category codes of each vertical that has any. The taxonomy is small and fixed, so safe to collect."""
    categories_by_vertical = filter_verticals(
        sources.read("categories"), verticals
    ).groupBy("vertical")
    return dict(
        categories_by_vertical.agg(sort_array(collect_set("category"))).collect()
    )


def build_basic_segment_rules(
    vertical: str, category_codes: Sequence[int], category_names: Mapping[int, str]
) -> SegmentRules:
    """Derive segment rules from the property rules, without a primary market, yearly uplifts or legacy thresholds."""
    return replace(
        PROPERTY_SEGMENT_RULES,
        vertical=vertical,
        category_range=(min(category_codes), max(category_codes)),
        category_names={
            code: category_names[code]
            for code in category_codes
            if code in category_names
        },
        domains={"sell": "sale", "let": "rental"},
        primary_domains={},
        base_year=MINYEAR,
        uplifts=(),
        default_factor=1.0,
    )


def filter_sources_to_vertical(
    sources: Sources, category_codes: Sequence[int], **overrides: DataFrame
) -> Sources:
    """Filter listings and leads to one vertical and replace the property-specific tables with empty ones."""
    filtered_tables = {
        name: sources.read(name).filter(col("category").isin(*category_codes))
        for name in ("ads", "leads")
    }
    empty_tables = {
        name: create_literal_table(sources.spark, [], SCHEMAS[name])
        for name in ("legacy_tiers", "primary_ads")
    }
    return sources.overriding(**filtered_tables, **empty_tables, **overrides)


def refresh_other_segments(
    sources: Sources,
    store: Store,
    verticals: Sequence[str],
    rules: FunnelRules = FUNNEL_RULES,
) -> dict[str, Outcome]:
    """Refresh and validate each vertical's latest week independently, skipping weeks that are already stored.

    A listing's tier comes from the thresholds of its approval year. A category with several names uses the first in
    sort order.
    """
    tiers_df = sources.read("other_price_tiers")
    effectiveness_df = sources.read("other_effectiveness")
    named_tiers_df = tiers_df.dropna(subset="category_name").join(
        sources.read("categories"), "category", "left_semi"
    )
    category_names = dict(
        named_tiers_df.groupBy("category").agg(F.min("category_name")).collect()
    )
    outcomes = dict.fromkeys(verticals, NO_CATEGORIES)
    for vertical, category_codes in get_category_codes(sources, verticals).items():
        vertical_effectiveness_df = effectiveness_df.filter(
            col("vertical") == vertical
        ).drop("vertical")
        vertical_sources = filter_sources_to_vertical(
            sources,
            category_codes,
            price_tiers=tiers_df.drop("category_name"),
            effectiveness=vertical_effectiveness_df,
        )
        outcomes[vertical] = refresh_segments(
            vertical_sources,
            store,
            build_basic_segment_rules(vertical, category_codes, category_names),
            rules,
        )
    return outcomes
