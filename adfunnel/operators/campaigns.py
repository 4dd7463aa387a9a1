"""Selects campaigns for review and computes their cost per lead.

Campaign rows are keyed by `period`, vertical, channel and raw campaign name, where null is a valid name. Window
partitions here cover one campaign in one period, so they hold at most one row per vertical and channel.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    desc_nulls_last,
    sort_array,
    try_divide,
    when,
)

from adfunnel.config import REVIEW_RULES, ReviewRules
from adfunnel.functions.frames import join_null_safe, add_row_number
from adfunnel.functions.scalars import contains_ignoring_case, sum_columns
from adfunnel.operators.funnel import MEASURES, filter_by_min_users

TABLE_COLUMNS = (
    "campaign",
    "channel",
    "users",
    "lead_users",
    "total_leads",
    "cr",
    "cpl",
)


def add_vertical_share(
    campaigns: DataFrame, warn_below: float = REVIEW_RULES.inflated_below_share
) -> DataFrame:
    """Add each vertical's share of the campaign's users, across both channels.

    Cost isn't split by vertical, so a small share overstates the cost per lead; `inflated_cpl` flags those rows.
    """
    campaign_window = Window.partitionBy("period", "campaign")
    vertical_window = Window.partitionBy("period", "campaign", "vertical")
    return (
        campaigns.withColumn("campaign_users", F.sum("users").over(campaign_window))
        .withColumn(
            "vertical_share",
            try_divide(F.sum("users").over(vertical_window), "campaign_users"),
        )
        .withColumn("inflated_cpl", col("vertical_share") < warn_below)
        .drop("campaign_users")
    )


def merge_channels(campaigns: DataFrame) -> DataFrame:
    """Sum the funnel measures across channels, returning one row per period, vertical and campaign."""
    return campaigns.groupBy("period", "vertical", "campaign").agg(
        *sum_columns(*MEASURES)
    )


def exclude_campaigns(
    df: DataFrame, names: Sequence[str], substring: str = REVIEW_RULES.excluded_text
) -> DataFrame:
    """Drop campaigns that are listed in `names` or whose name contains `substring`. Null names are kept."""
    campaign = col("campaign")
    is_excluded = campaign.isNotNull() & campaign.isin(*names)
    if substring:
        is_excluded |= contains_ignoring_case(campaign, substring)
    return df.filter(~is_excluded)


def filter_active_campaigns(
    campaigns: DataFrame, rules: ReviewRules = REVIEW_RULES
) -> DataFrame:
    """Keep the rows of lead generation campaigns in the vertical that has most of their users."""
    included = exclude_campaigns(
        campaigns, rules.excluded_campaigns, rules.excluded_text
    )
    with_shares = add_vertical_share(included).drop("inflated_cpl")
    return with_shares.filter(col("vertical_share") >= rules.min_vertical_share)


def add_campaign_efficiency(campaigns: DataFrame, spend: DataFrame) -> DataFrame:
    """Add the campaign's total `spend`, conversion rate (`cr`) and cost per lead (`cpl`).

    `cpl` divides spend by the vertical's leads across both channels, and `reported_cpl` by the leads that the
    ad network reports. Both are null for a campaign without spend data.
    """
    vertical_window = Window.partitionBy("period", "campaign", "vertical")
    with_vertical_leads = campaigns.withColumn(
        "vertical_leads", F.sum("total_leads").over(vertical_window)
    )
    ratios = {
        "cr": try_divide("lead_users", "users"),
        "cpl": try_divide("spend", "vertical_leads"),
        "reported_cpl": try_divide("spend", "spend_leads"),
    }
    with_spend = join_null_safe(with_vertical_leads, spend, ["period", "campaign"])
    return with_spend.withColumns(ratios).drop("vertical_leads", "spend_leads")


def roll_up_campaigns(efficiency: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate campaign rows by the `by` columns, computing rates as ratios of sums.

    A campaign's spend counts once per group, even if it is repeated across channel rows. Only leads from
    campaigns with spend data count toward `cpl`.
    """
    counts = sum_columns("users", "lead_users", "total_leads")
    campaigns = efficiency.groupBy(*by, "campaign").agg(
        *counts, F.max("spend").alias("spend")
    )
    leads_with_spend = F.sum(when(col("spend").isNotNull(), col("total_leads")))
    return campaigns.groupBy(*by).agg(
        count("*").alias("campaigns"),
        *counts,
        F.sum("spend").alias("spend"),
        try_divide(F.sum("lead_users"), F.sum("users")).alias("cr"),
        try_divide(F.sum("spend"), leads_with_spend).alias("cpl"),
    )


def average_cpl(
    efficiency: DataFrame, min_users: int = REVIEW_RULES.min_average_users
) -> DataFrame:
    """Compute total `spend` and average `cpl` per period and vertical, over rows with at least `min_users` users."""
    eligible = filter_by_min_users(efficiency, min_users)
    return roll_up_campaigns(eligible, ["period", "vertical"]).select(
        "period", "vertical", "spend", "cpl"
    )


def build_campaign_table(
    efficiency: DataFrame,
    search: str | None = None,
    channel: str | None = None,
    sort: str = "users",
    ascending: bool = False,
) -> DataFrame:
    """Filter rows by search text and channel, and add their sort `position` within each period and vertical."""
    if sort not in TABLE_COLUMNS:
        raise ValueError(
            f"Cannot sort by {sort!r}; choose one of {', '.join(TABLE_COLUMNS)}."
        )
    df = efficiency.select("period", "vertical", *TABLE_COLUMNS)
    if search:
        df = df.filter(contains_ignoring_case(col("campaign"), search))
    if channel:
        df = df.filter(col("channel") == channel)
    primary_sort = asc_nulls_last(sort) if ascending else desc_nulls_last(sort)
    order = [primary_sort, asc_nulls_last("campaign"), asc("channel")]
    return add_row_number(df, "position", ["period", "vertical"], order)


def build_campaign_detail(
    campaigns: DataFrame,
    spend: DataFrame,
    diagnoses: DataFrame,
    landing_pages: DataFrame,
    rules: ReviewRules = REVIEW_RULES,
) -> DataFrame:
    """Build one record per vertical and campaign for a single period, including excluded campaigns."""
    keys = ["vertical", "campaign"]
    with_shares = add_vertical_share(
        merge_channels(campaigns), rules.inflated_below_share
    )
    causes = diagnoses.groupBy(*keys).agg(collect_set("cause").alias("causes"))
    urls = landing_pages.groupBy(*keys).agg(collect_set("url").alias("landing_urls"))
    detail = join_null_safe(
        join_null_safe(add_campaign_efficiency(with_shares, spend), causes, keys),
        urls,
        keys,
    )
    array_columns = [
        coalesce(sort_array(name), array()).alias(name)
        for name in ("causes", "landing_urls")
    ]
    return detail.select(
        *keys,
        *MEASURES,
        "cr",
        "spend",
        "cpl",
        "vertical_share",
        "inflated_cpl",
        *array_columns,
    )
