"""Forecasts daily paid leads per vertical and channel using a damped local trend and multiplicative weekly seasonality.

Leads are aggregated by day first, so window sizes depend on the date range rather than on traffic.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    datediff,
    dayofweek,
    expr,
    greatest,
    lit,
    when,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import create_cross_product_table, union_all
from adfunnel.functions.scalars import total
from adfunnel.operators.funnel import CELL_KEYS

# Half-life of the exponential decay weights used to estimate weekly seasonality.
PATTERN_HALF_LIFE_WEEKS = 8
# Prior strength: a weekday factor's own data outweighs its prior above roughly this many leads.
PATTERN_PRIOR_LEADS = 1_000
# Prior strength: the last week's level outweighs the trend line above roughly this many leads in that week.
LEVEL_PRIOR_LEADS = 500


def build_daily_lead_series(
    touches: DataFrame, dates: DateRange, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Build zero-filled daily series of `actual_leads`. Leads are additive, so no client-level shuffle is needed."""
    schema = "date date, vertical string, channel string"
    grid = create_cross_product_table(
        touches.sparkSession, schema, dates, rules.verticals, rules.channels
    )
    leads = touches.filter(dates.covers()).select("date", *CELL_KEYS, "lead_count")
    return (
        union_all([leads, grid])
        .groupBy("date", *CELL_KEYS)
        .agg(total("lead_count").alias("actual_leads"))
    )


def _with_weekday_factor(series: DataFrame) -> DataFrame:
    """Add `factor`: a weekday's leads relative to the weekly mean, shrunk towards the factor pooled over all series."""
    leads = when(F.col("day") <= 0, greatest("known", lit(0)))
    age_weeks = -ceil(F.col("day") / 7)
    week_window = Window.partitionBy(*CELL_KEYS, age_weeks)
    weight = F.pow(0.5, age_weeks / PATTERN_HALF_LIFE_WEEKS)

    def estimate_factor(window: WindowSpec, prior: Column) -> Column:
        observed, expected = (
            coalesce(F.sum(weight * col).over(window), lit(0))
            for col in (leads, F.col("week_mean"))
        )
        return (observed + PATTERN_PRIOR_LEADS * prior) / (
            expected + PATTERN_PRIOR_LEADS
        )

    return (
        series.withColumn("week_mean", avg(leads).over(week_window))
        .withColumn(
            "shared_factor", estimate_factor(Window.partitionBy("weekday"), lit(1))
        )
        .withColumn(
            "factor",
            estimate_factor(
                Window.partitionBy("weekday", *CELL_KEYS), F.col("shared_factor")
            ),
        )
    )


def _with_trend(series: DataFrame, half_life_days: float) -> DataFrame:
    """Add each series' seasonally adjusted `level` on the last training day, and its daily `slope`.

    Both come from an exponentially weighted least-squares fit with a half-life of `half_life_days`.
    A linear fit lags behind a sudden level shift, so the level is then blended with the last week's mean,
    whose weight increases with that week's lead volume.
    """
    day = F.col("day")
    cell_window = Window.partitionBy(*CELL_KEYS)
    adjusted = F.col("known") / F.col("factor")
    weight = when(day <= 0, F.pow(2.0, day / half_life_days))

    def mean(value: Column) -> Column:
        return F.sum(weight * value).over(cell_window) / F.sum(weight).over(cell_window)

    moments = {
        "x": mean(day),
        "y": mean(adjusted),
        "xx": mean(day * day),
        "xy": mean(day * adjusted),
    }
    last_week_mean = greatest(avg(when(day > -7, adjusted)).over(cell_window), lit(0))
    return (
        series.withColumns({**moments, "last_week": last_week_mean})
        .withColumn("slope", expr("coalesce(try_divide(xy - x * y, xx - x * x), 0)"))
        .withColumn("midweek", expr("y + slope * (-3 - x)"))
        .withColumn(
            "trust", expr(f"7 * last_week / (7 * last_week + {LEVEL_PRIOR_LEADS})")
        )
        .withColumn(
            "level", expr("midweek + trust * (last_week - midweek) + 3 * slope")
        )
    )


def forecast_leads(
    touches: DataFrame,
    training_dates: DateRange,
    horizon_days: int = 14,
    rules: FunnelRules = FUNNEL_RULES,
    half_life_days: float = 14.0,
    damping: float = 0.85,
) -> DataFrame:
    """Return `forecast_leads` for the days after `training_dates`, with actual leads and a seasonal naive baseline.

    The trend's daily increment decays by a factor of `damping` per day. The baseline repeats the last training week.
    """
    dates = DateRange(
        training_dates.first, training_dates.last + timedelta(days=horizon_days)
    )
    day = F.col("day")
    seasonal_naive = F.max(when(day > -7, F.col("known"))).over(
        Window.partitionBy("weekday", *CELL_KEYS)
    )
    damped_steps = (
        day if damping == 1 else damping * (1 - F.pow(damping, day)) / (1 - damping)
    )
    prediction = (F.col("level") + F.col("slope") * damped_steps) * F.col("factor")
    return (
        build_daily_lead_series(touches, dates, rules)
        .withColumns(
            {
                "day": datediff("date", lit(training_dates.last)),
                "weekday": dayofweek("date"),
            }
        )
        .withColumn("known", when(day <= 0, F.col("actual_leads")))
        .transform(_with_weekday_factor)
        .withColumn("baseline_leads", seasonal_naive)
        .transform(_with_trend, half_life_days)
        .filter(day > 0)
        .withColumn("forecast_leads", greatest(prediction, lit(0.0)))
        .select("date", *CELL_KEYS, "actual_leads", "baseline_leads", "forecast_leads")
    )
