"""Funnel and spend reports by rolling window, month and day."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.dates import DateRange
from adfunnel.operators import funnel, reach, spend, traffic, trends
from adfunnel.operators.goals import select_sheet
from adfunnel.operators.periods import Timeframe, filter_date_range, rolling_window
from adfunnel.plans import datasets
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.warehouse import Sources


def _read_touches(spark: SparkSession, location: str) -> DataFrame:
    return datasets.read_reported_touches(Sources(spark, location))


def _read_touch_history(spark: SparkSession, location: str, as_of: date) -> DataFrame:
    return filter_date_range(
        _read_touches(spark, location), FUNNEL_RULES.history_start, as_of
    )


def _get_client_spread(
    spark: SparkSession, location: str, dates: DateRange
) -> reach.ClientSpread:
    return datasets.plan_client_spread(Sources(spark, location), dates)


def _read_period_spend(
    spark: SparkSession, location: str, timeframe: Timeframe
) -> DataFrame:
    return spend.compute_spend_per_period(
        Sources(spark, location).read("spend"), timeframe
    )


def paid_touches(spark: SparkSession, location: str) -> DataFrame:
    """Build the base fact table for all funnels, with one row per paid, non-bot visit and vertical touched."""
    return traffic.aggregate_visit_verticals(
        datasets.read_attributed_touches(Sources(spark, location))
    )


def rolling_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count users at each stage (visit, ad view, lead) per vertical and paid channel in the rolling window."""
    return funnel.fill_grid(
        funnel.build_funnel_summary(
            rolling_window(_read_touches(spark, location), as_of)
        )
    )


def rolling_campaign_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the rolling funnel for campaigns that meet the user threshold, ranked within each vertical."""
    return funnel.rank_campaigns(
        funnel.build_campaign_funnel(
            rolling_window(_read_touches(spark, location), as_of)
        )
    )


def monthly_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the funnel for each month with paid traffic, including the current month to date."""
    counts = funnel.count_monthly_funnel(
        _read_touch_history(spark, location, as_of), funnel.CELL_KEYS
    )
    return funnel.fill_grid(counts, by=["month"])


def monthly_campaign_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the monthly funnel for campaigns that meet the user threshold, ranked within each month and vertical."""
    campaigns = funnel.count_monthly_funnel(
        _read_touch_history(spark, location, as_of), [*funnel.CELL_KEYS, "campaign"]
    )
    return funnel.rank_campaigns(funnel.filter_by_min_users(campaigns), ["month"])


def daily_funnel(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compute the funnel for each day with paid traffic."""
    return funnel.fill_grid(
        funnel.build_funnel_summary(
            _read_touch_history(spark, location, as_of), ["date"]
        ),
        by=["date"],
    )


def recount_save_users(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recount users who saved an ad in the rolling window.

    Counts are returned per vertical and channel, and per campaign that meets the user threshold.
    """
    window = datasets.rolling_timeframe(as_of)
    counts = datasets.count_datasets(
        Sources(spark, location), [window], [window], measures=["users", "save_users"]
    )
    return datasets.build_reported_dataset(counts[window], window).stacked()


def rolling_spend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return net cost and network-reported leads per campaign in the rolling window."""
    return _read_period_spend(spark, location, datasets.rolling_timeframe(as_of))


def monthly_spend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return net cost and network-reported leads per month and campaign."""
    return _read_period_spend(spark, location, datasets.monthly_timeframe(as_of))


def daily_spend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return net cost and network-reported leads per day and campaign."""
    return _read_period_spend(spark, location, datasets.daily_timeframe(as_of))


def allocate_spend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Allocate each campaign's monthly spend to verticals by user share and compute the resulting cost per lead."""
    return spend.allocate_by_users(
        monthly_spend(spark, location, as_of),
        _read_touch_history(spark, location, as_of),
    )


def funnel_rollup(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Roll up the funnel by quarter and year, with exact distinct counts across verticals and channels."""
    spread = _get_client_spread(spark, location, DateRange.year_to_date(as_of))
    return reach.build_funnel_rollup(
        _read_touches(spark, location), as_of, spread=spread
    )


def rolling_funnel_history(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recompute the rolling funnel for each day up to `as_of`, since the daily overwrite retains no history."""
    first_window = DateRange.rolling(
        FUNNEL_RULES.history_start, FUNNEL_RULES.window_days
    )
    spread = _get_client_spread(spark, location, DateRange(first_window.first, as_of))
    return reach.compute_rolling_history(
        _read_touches(spark, location),
        DateRange(FUNNEL_RULES.history_start, as_of),
        spread=spread,
    )


def plan_pacing(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare month-to-date users and leads with the monthly plan for each vertical and day."""
    dates = DateRange(FUNNEL_RULES.history_start, as_of)
    progress = reach.compute_month_to_date_progress(
        _read_touches(spark, location),
        dates,
        spread=_get_client_spread(spark, location, dates),
    )
    return trends.compute_plan_pacing(
        progress,
        select_sheet(Sources(spark, location).read("vertical_figures"), "plan"),
    )


def vertical_overlap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the users attributed to two verticals in the same month."""
    return reach.compute_vertical_overlap(_read_touch_history(spark, location, as_of))
