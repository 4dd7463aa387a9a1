"""Aggregates campaign spend from the ad network feed, which has no channel or vertical columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    posexplode,
    try_divide,
    when,
)

from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import join_null_safe
from adfunnel.functions.scalars import total
from adfunnel.operators.funnel import count_monthly_funnel
from adfunnel.operators.periods import Timeframe
from adfunnel.session import materialize

UNALLOCATED = "unallocated"


def compute_net_spend(spend: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Sum reported leads and spend per campaign, net of refunds, and flag positive totals with `has_cost`.

    `has_cost` is evaluated on the exact decimal sum before half-even rounding, so a total of 0.40
    has `has_cost` set and a `spend` of 0.
    """
    unrounded_spend = F.sum("spend")
    return spend.groupBy(*by, "campaign").agg(
        total("leads").alias("spend_leads"),
        bround(unrounded_spend).cast("bigint").alias("spend"),
        (unrounded_spend > 0).eqNullSafe(True).alias("has_cost"),
    )


def compute_campaign_spend(
    spend: DataFrame, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return net spend for campaigns with a positive total. Pass `by=["date"]` for daily spend."""
    return compute_net_spend(spend, by).filter("has_cost").drop("has_cost")


def compute_spend_per_period(spend: DataFrame, timeframe: Timeframe) -> DataFrame:
    """Compute campaign spend for each period of the timeframe."""
    period_start = timeframe.period_start().alias("period_start")
    return timeframe.label_periods(
        compute_campaign_spend(spend.filter(timeframe.dates.covers()), [period_start])
    )


def spend_per_timeframe(
    spend: DataFrame, timeframes: Sequence[Timeframe]
) -> dict[Timeframe, DataFrame]:
    """Compute and materialize campaign spend per period for one or more timeframes in a single scan."""
    period_starts = array(
        *(
            when(timeframe.dates.covers(), timeframe.period_start())
            for timeframe in timeframes
        )
    )
    in_range = spend.filter(
        DateRange.spanning(timeframe.dates for timeframe in timeframes).covers()
    )
    exploded = in_range.select(
        "*", posexplode(period_starts).alias("timeframe", "period_start")
    ).dropna(subset="period_start")
    aggregated = materialize(
        compute_campaign_spend(exploded, ["timeframe", "period_start"])
    )
    return {
        timeframe: timeframe.label_periods(
            aggregated.filter(col("timeframe") == index).drop("timeframe")
        )
        for index, timeframe in enumerate(timeframes)
    }


def allocate_by_users(monthly_spend: DataFrame, touches: DataFrame) -> DataFrame:
    """Allocate each campaign's monthly spend across verticals in proportion to its users in each.

    Without allocation, cost per lead is inflated in every vertical except the campaign's main one. Spend for
    campaigns with no users is assigned to the "unallocated" vertical, so the total is preserved.
    """
    join_keys = ["month", "campaign"]
    reach = count_monthly_funnel(touches, ["campaign", "vertical"]).filter(
        col("users") > 0
    )
    reach = reach.withColumn(
        "campaign_users", F.sum("users").over(Window.partitionBy(*join_keys))
    )
    cost = col("spend").cast("double")
    allocated_spend = coalesce(cost * col("users") / col("campaign_users"), cost)
    return (
        join_null_safe(monthly_spend, reach, join_keys)
        .select(
            *join_keys,
            "vertical",
            "users",
            "total_leads",
            allocated_spend.alias("allocated_spend")
        )
        .fillna({"vertical": UNALLOCATED, "users": 0, "total_leads": 0})
        .withColumn("cpl", try_divide("allocated_spend", "total_leads"))
    )
