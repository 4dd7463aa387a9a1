"""Time series metrics per vertical. The two channels are summed, so a client in both is counted twice."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, last_day, try_divide

from adfunnel.functions.dates import month_label, month_of
from adfunnel.functions.frames import join_null_safe
from adfunnel.functions.scalars import sum_columns
from adfunnel.operators.goals import attach_goals, compare_with_goals, sum_metric
from adfunnel.operators.periods import ROLLING, YEAR_TO_DATE


def filter_monthly_periods(df: DataFrame) -> DataFrame:
    """Filter to rows whose `period` is a calendar month."""
    return df.filter(~col("period").isin(ROLLING, YEAR_TO_DATE))


def compute_overview_kpis(summary: DataFrame, average_cpl: DataFrame) -> DataFrame:
    """Compute funnel totals, `cr`, `spend` and average `cpl` per period and vertical."""
    keys = ["period", "vertical"]
    measures = [
        column for column in summary.columns if column not in (*keys, "channel")
    ]
    funnel = summary.groupBy(*keys).agg(*sum_columns(*measures))
    return funnel.withColumn("cr", try_divide("lead_users", "users")).join(
        average_cpl, keys, "left"
    )


def monthly_trend(kpis: DataFrame, resolved_goals: DataFrame, as_of: date) -> DataFrame:
    """Return monthly `cr` and `cpl` with their goals, flagging the current month as `month_to_date`."""
    month = col("period")
    is_month_to_date = (month == month_of(as_of)).alias("month_to_date")
    return attach_goals(filter_monthly_periods(kpis), resolved_goals).select(
        month.alias("month"),
        "vertical",
        "cr",
        "cpl",
        "cr_goal",
        "cpl_goal",
        is_month_to_date,
    )


def daily_trend(
    summary: DataFrame,
    spend: DataFrame,
    active_campaigns: DataFrame,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute daily `cr` and `cpl` per vertical from the `active_campaigns` of one period, or of each `by` group.

    Daily traffic isn't stored per campaign, so `cpl` divides by network-reported leads. A campaign's spend
    is attributed to the vertical it is active in, or to the alphabetically first if there are several.
    """
    keys = [*by, "date", "vertical"]
    campaign_verticals = active_campaigns.groupBy(*by, "campaign").agg(
        F.min("vertical").alias("vertical")
    )
    vertical_spend = (
        join_null_safe(spend, campaign_verticals, [*by, "campaign"], "inner")
        .groupBy(*keys)
        .agg(*sum_columns("spend", "spend_leads"))
    )
    conversion_rates = summary.groupBy(*keys).agg(
        try_divide(F.sum("lead_users"), F.sum("users")).alias("cr")
    )
    return conversion_rates.join(vertical_spend, keys, "left").withColumn(
        "cpl", try_divide("spend", "spend_leads")
    )


def cost_per_user(
    kpis: DataFrame, daily_summary: DataFrame, resolved_goals: DataFrame
) -> DataFrame:
    """Compare monthly cost per daily user, daily lead user, monthly user and monthly lead user with the goals."""
    keys = ["period", "vertical"]
    user_days = daily_summary.groupBy(month_label().alias("period"), "vertical").agg(
        F.sum("users").alias("cp_dau"), F.sum("lead_users").alias("cp_dwl")
    )
    actuals = (
        filter_monthly_periods(kpis)
        .withColumnsRenamed({"users": "cp_mau", "lead_users": "cp_mwl"})
        .join(user_days, keys, "left")
        .unpivot(
            [*keys, "spend"],
            ["cp_dau", "cp_dwl", "cp_mau", "cp_mwl"],
            "metric",
            "user_count",
        )
        .withColumn("actual", try_divide("spend", "user_count"))
    )
    return compare_with_goals(actuals, resolved_goals).select(
        col("period").alias("month"),
        "vertical",
        "metric",
        "spend",
        "user_count",
        "actual",
        "target",
        "met",
    )


def compute_plan_pacing(month_to_date: DataFrame, plan: DataFrame) -> DataFrame:
    """Compare month-to-date users and leads with the monthly plan prorated to each `date`."""
    monthly_targets = plan.groupBy("vertical", "period").agg(
        sum_metric("monthly_users").alias("planned_users"),
        sum_metric("leads").alias("planned_leads"),
    )
    day = dayofmonth("date")
    days_in_month = dayofmonth(last_day("date"))
    prorated_targets = [
        (col(name) * day / days_in_month).alias(name)
        for name in ("planned_users", "planned_leads")
    ]
    return (
        month_to_date.withColumn("period", month_label())
        .join(monthly_targets, ["vertical", "period"], "left")
        .select("date", "vertical", "users", "total_leads", *prorated_targets)
        .withColumn("user_pace", try_divide("users", "planned_users"))
        .withColumn("lead_pace", try_divide("total_leads", "planned_leads"))
    )
