"""Transforms raw visits into paid touches: one row per category touched by a paid, non-bot visit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, inline

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.frames import broadcast_if_small, join_null_safe
from adfunnel.functions.scalars import decimal_integer, total
from adfunnel.sources.schemas import VISIT_KEY


def is_paid(channels: Sequence[str] = FUNNEL_RULES.channels) -> Column:
    """Return a predicate matching non-bot visits from a paid channel. A null `is_bot` is treated as false."""
    return col("channel").isin(*channels) & ~col("is_bot").eqNullSafe(True)


def filter_paid_traffic(
    visits: DataFrame, channels: Sequence[str] = FUNNEL_RULES.channels
) -> DataFrame:
    """Filter to paid, non-bot visits."""
    return visits.filter(is_paid(channels))


def filter_identified_clients(
    df: DataFrame, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Filter to rows whose client ID identifies one person, excluding nulls and shared placeholder IDs."""
    client_id = col("client_id")
    return df.filter(
        client_id.isNotNull() & ~client_id.isin(*rules.placeholder_clients)
    )


def explode_touches(visits: DataFrame) -> DataFrame:
    """Explode visits into one row per touch, parsing `category_id` into an integer `category` column."""
    touches = visits.select("*", inline("touches")).drop("touches")
    return touches.withColumn("category", decimal_integer(col("category_id")))


def attribute_verticals(touches: DataFrame, categories: DataFrame) -> DataFrame:
    """Join each touch to its category's vertical, dropping unmatched touches.

    Attribution is per touch, so one visit can be attributed to several verticals.
    """
    # A regular equi-join would add a not-null filter on `category`, which parses every ID a second time.
    return join_null_safe(
        touches, broadcast_if_small(categories.dropna()), ["category"], "inner"
    )


def filter_verticals(
    df: DataFrame, verticals: Sequence[str] = FUNNEL_RULES.verticals
) -> DataFrame:
    """Filter to rows in the reported verticals."""
    return df.filter(col("vertical").isin(*verticals))


def build_attributed_touches(
    visits: DataFrame, categories: DataFrame, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Return the touches of paid, non-bot visits in all verticals, including unreported ones."""
    return attribute_verticals(
        explode_touches(filter_paid_traffic(visits, rules.channels)), categories
    )


def build_reported_touches(
    visits: DataFrame, categories: DataFrame, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Return the touches of paid, non-bot visits in the reported verticals."""
    return build_attributed_touches(
        visits, filter_verticals(categories, rules.verticals), rules
    )


def aggregate_visit_verticals(touches: DataFrame) -> DataFrame:
    """Aggregate touches, ad views and leads per visit and vertical."""
    return touches.groupBy(*VISIT_KEY, "channel", "campaign", "vertical").agg(
        count("*").alias("touches"),
        total("adview_count").alias("adviews"),
        total("lead_count").alias("total_leads"),
    )
