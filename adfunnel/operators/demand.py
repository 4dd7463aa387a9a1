"""Compares paid leads with each segment's weekly supply and demand metrics.

Segments come from a fixed set of a few hundred keys, which bounds the size of every window partition in this module.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bround,
    coalesce,
    col,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    when,
)

from adfunnel.config import PAID_SHARE_BANDS
from adfunnel.functions.frames import join_null_safe
from adfunnel.functions.scalars import first_match, sum_columns
from adfunnel.session import materialize

COUNT_COLUMNS = ("distinct_ads", "total_leads", "paid_leads")
FRACTIONAL_COLUMNS = ("lead_users", "lead_need", "lead_deficit", "extra_users_needed")


def get_latest_week(effectiveness: DataFrame) -> date | None:
    """Return the latest upstream `week_ending`. Collecting it to the driver lets event scans be pruned to seven dates."""
    return effectiveness.agg(F.max("week_ending")).first()[0]


def _paid_share() -> Column:
    total_leads = col("total_leads")
    return when(total_leads > 0, bround(col("paid_leads") / total_leads, 4))


def _with_paid_leads(
    effectiveness: DataFrame, segment_leads: DataFrame, keys: list[str]
) -> DataFrame:
    """Join `paid_leads` and fill null metrics with 0, except `extra_users_needed`, where null means unknown."""
    joined = join_null_safe(
        effectiveness, segment_leads.select(*keys, "paid_leads"), keys
    )
    fill_columns = [
        name
        for name in (*COUNT_COLUMNS, *FRACTIONAL_COLUMNS)
        if name != "extra_users_needed"
    ]
    return joined.withColumns({name: coalesce(name, lit(0)) for name in fill_columns})


def _format_for_display(metrics: DataFrame) -> DataFrame:
    return metrics.withColumns(
        {
            **{name: bround(name, 1) for name in FRACTIONAL_COLUMNS},
            "paid_share": _paid_share(),
        }
    )


def rank_segments(effectiveness: DataFrame) -> DataFrame:
    """Add each segment's `rank` within its week, ordered by lead deficit descending."""
    order = [desc_nulls_last("lead_deficit"), asc_nulls_last("segment")]
    return effectiveness.withColumn(
        "rank", row_number().over(Window.partitionBy("week_ending").orderBy(*order))
    )


def compute_segment_demand(
    week_effectiveness: DataFrame, segment_leads: DataFrame
) -> DataFrame:
    """Rank and round one week's effectiveness rows, and add their `paid_leads` and `paid_share`.

    Paid and total leads are counted by different teams, so the share can exceed 1.
    """
    return _format_for_display(
        _with_paid_leads(rank_segments(week_effectiveness), segment_leads, ["segment"])
    )


def compute_segment_total(
    week_effectiveness: DataFrame, segment_leads: DataFrame
) -> DataFrame:
    """Compute the week's grand total, summing before rounding. Paid leads of segments absent that week are excluded."""
    metrics = _with_paid_leads(week_effectiveness, segment_leads, ["segment"])
    return _format_for_display(
        metrics.groupBy("week_ending").agg(
            *sum_columns(*COUNT_COLUMNS, *FRACTIONAL_COLUMNS)
        )
    )


def add_paid_share_band(segments: DataFrame) -> DataFrame:
    """Add the colour `band` for each `paid_share`."""
    share = col("paid_share")
    bands = [
        (share >= lower_bound, colour)
        for colour, lower_bound in PAID_SHARE_BANDS.items()
    ]
    return segments.withColumn(
        "band", first_match([*bands, (share.isNotNull(), "red")])
    )


def compute_weekly_paid_share(
    effectiveness: DataFrame, daily_segment_leads: DataFrame
) -> DataFrame:
    """Compute the paid share for every effectiveness row. A day counts toward every week that contains it."""
    keys = ["week_ending", "segment"]
    candidate_week_endings = expr(
        "explode(transform(sequence(0, 6), days -> date_add(date, days)))"
    )
    weekly = daily_segment_leads.withColumn(
        "week_ending", candidate_week_endings
    ).groupBy(*keys)
    metrics = _with_paid_leads(
        effectiveness, weekly.agg(*sum_columns("paid_leads")), keys
    )
    return metrics.select(
        *keys, "total_leads", "paid_leads", _paid_share().alias("paid_share")
    )


def compute_campaign_contributions(
    campaign_segment_leads: DataFrame, week_effectiveness: DataFrame
) -> DataFrame:
    """Compute each campaign's share of a segment's paid leads and vice versa, flagging segments with a lead deficit."""
    leads = materialize(campaign_segment_leads)
    # The number of campaigns per segment is unbounded, so use groupBy instead of a window for segment totals.
    segment_totals = leads.groupBy("segment").agg(
        F.sum("paid_leads").alias("segment_leads")
    )
    deficit_flags = week_effectiveness.select(
        "segment", (col("lead_deficit") > 0).alias("short_of_leads")
    )
    segments = join_null_safe(segment_totals, deficit_flags, ["segment"])
    paid_leads = col("paid_leads")
    return join_null_safe(leads, segments, ["segment"]).select(
        "campaign",
        "segment",
        "paid_leads",
        (paid_leads / col("segment_leads")).alias("segment_share"),
        (paid_leads / F.sum(paid_leads).over(Window.partitionBy("campaign"))).alias(
            "campaign_share"
        ),
        "short_of_leads",
    )
