"""Queries for the campaign review panels. Each report computes only the funnels it needs."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import FUNNEL_RULES
from adfunnel.dataset import Dataset
from adfunnel.documents.layout import LIVE
from adfunnel.functions.dates import DateRange
from adfunnel.operators import campaigns, diagnosis, goals
from adfunnel.operators.funnel import MEASURES
from adfunnel.operators.periods import ROLLING, YEAR_TO_DATE, Timeframe
from adfunnel.plans import dashboard
from adfunnel.plans.archive import latest_dataset
from adfunnel.plans.datasets import (
    daily_timeframe,
    monthly_timeframe,
    rolling_timeframe,
)
from adfunnel.plans.review import Review, filter_period
from adfunnel.plans.segments import refresh_segments
from adfunnel.plans.tables import SEGMENTS
from adfunnel.queries import REPORT_DATE
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

ROW_KEY = ("period", *diagnosis.ROW_KEY)


def _rolling_and_monthly_timeframes(as_of: date) -> tuple[Timeframe, Timeframe]:
    return rolling_timeframe(as_of), monthly_timeframe(as_of)


def _build_traffic_review(spark: SparkSession, location: str, as_of: date) -> Review:
    return Review.from_sources(
        Sources(spark, location),
        as_of,
        campaigns=_rolling_and_monthly_timeframes(as_of),
    )


def _build_cost_review(
    spark: SparkSession, location: str, as_of: date, *timeframes: Timeframe
) -> Review:
    timeframes = timeframes or _rolling_and_monthly_timeframes(as_of)
    return Review.from_sources(
        Sources(spark, location), as_of, campaigns=timeframes, spend=timeframes
    )


def _build_full_review(
    spark: SparkSession, location: str, as_of: date, timeframe: Timeframe
) -> Review:
    return Review.from_sources(
        Sources(spark, location), as_of, [timeframe], [timeframe], [timeframe]
    )


def _build_recent_review(spark: SparkSession, location: str, as_of: date) -> Review:
    """Build a review from only the dates diagnoses need: the rolling window and the current and previous months."""
    start_date = max(
        (as_of - timedelta(days=as_of.day)).replace(day=1), FUNNEL_RULES.history_start
    )
    return _build_cost_review(
        spark,
        location,
        as_of,
        rolling_timeframe(as_of),
        Timeframe(DateRange(start_date, as_of), "month"),
    )


def _read_sheet(spark: SparkSession, location: str, name: str) -> DataFrame:
    return goals.select_sheet(Sources(spark, location).read("vertical_figures"), name)


def year_to_date(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Sum the monthly summary, campaign and spend rows into year-to-date totals."""
    review = _build_full_review(spark, location, as_of, monthly_timeframe(as_of))
    return Dataset(
        *(
            filter_period(review.by_period(part), YEAR_TO_DATE)
            for part in Dataset._fields
        )
    ).stacked()


def campaign_vertical_share(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the share of each campaign's users in each vertical, flagging where it inflates cost per lead."""
    shares = campaigns.add_vertical_share(
        campaigns.merge_channels(
            _build_traffic_review(spark, location, as_of).campaign_rows
        )
    )
    return shares.select(
        "period", "vertical", "campaign", "users", "vertical_share", "inflated_cpl"
    )


def active_campaigns(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the active campaign rows that qualify for review in each period."""
    return _build_traffic_review(spark, location, as_of).active.select(
        *ROW_KEY, *MEASURES, "vertical_share"
    )


def campaign_efficiency(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return spend, conversion rate and cost per lead for the active campaigns."""
    metric_columns = [
        "users",
        "lead_users",
        "total_leads",
        "spend",
        "cr",
        "cpl",
        "reported_cpl",
    ]
    return _build_cost_review(spark, location, as_of).efficiency.select(
        *ROW_KEY, *metric_columns
    )


def campaign_table(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    search: str | None = "PMax",
    channel: str | None = "Paid Search",
    sort: str = "cpl",
    ascending: bool = True,
) -> DataFrame:
    """Filter and sort the active campaigns; defaults to Paid Search PMax campaigns by ascending cost per lead."""
    efficiency = _build_cost_review(spark, location, as_of).efficiency
    return campaigns.build_campaign_table(efficiency, search, channel, sort, ascending)


def network_split(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Aggregate the active campaigns by ad network."""
    return _build_cost_review(spark, location, as_of).network_split()


def overview_kpis(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the six overview KPIs per period and vertical."""
    sources = Sources(spark, location)
    timeframes = _rolling_and_monthly_timeframes(as_of)
    load_previous = partial(latest_dataset, sources.read("stored_snapshots"), LIVE)
    return Review.from_sources(
        sources, as_of, timeframes, timeframes, timeframes, load_previous
    ).cards()


def monthly_trend(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return conversion rate and cost per lead by month and vertical, alongside their goals."""
    return _build_full_review(
        spark, location, as_of, monthly_timeframe(as_of)
    ).monthly_trend()


def daily_trend(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    period: str = YEAR_TO_DATE,
) -> DataFrame:
    """Return conversion rate and cost per lead by day and vertical for `period` ("ytd", "rolling" or a month)."""
    daily = daily_timeframe(as_of)
    campaign_timeframe = (
        rolling_timeframe(as_of) if period == ROLLING else monthly_timeframe(as_of)
    )
    review = Review.from_sources(
        Sources(spark, location),
        as_of,
        summaries=[daily],
        campaigns=[campaign_timeframe],
        spend=[daily],
    )
    return review.daily_trend(period)


def cost_per_user(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare the four cost-per-user metrics with their goals, by month and vertical."""
    daily = daily_timeframe(as_of)
    monthly = monthly_timeframe(as_of)
    review = Review.from_sources(
        Sources(spark, location),
        as_of,
        [daily, monthly],
        campaigns=[monthly],
        spend=[monthly],
    )
    return review.cost_per_user()


def goals_from_plan(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Derive the monthly, second-half and annual targets from this year's plan."""
    return goals.derive_goals_from_plan(
        _read_sheet(spark, location, "plan"), as_of.year
    )


def resolve_goals(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the stored target that applies to each vertical, period and metric."""
    return goals.resolve_goals(_read_sheet(spark, location, "goal"), as_of)


def reconcile_goals(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the manually entered targets that differ from the plan."""
    return goals.reconcile_goals(
        _read_sheet(spark, location, "goal"),
        _read_sheet(spark, location, "plan"),
        as_of.year,
    )


def rate_campaigns(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Assign colour ratings to each active campaign's conversion rate and cost per lead using its vertical's goals."""
    return _build_cost_review(spark, location, as_of).rated


def goal_gap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the gap to goal for each vertical's rolling conversion rate and cost per lead."""
    return _build_full_review(
        spark, location, as_of, rolling_timeframe(as_of)
    ).goal_gap()


def month_over_month(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each active campaign's month-over-month change, classified as good, ok or bad."""
    return _build_cost_review(spark, location, as_of, monthly_timeframe(as_of)).swings


def diagnose_campaigns(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a likely cause and recommended action for each underperforming campaign in the rolling window."""
    return _build_recent_review(spark, location, as_of).diagnoses


def diagnosis_coverage(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Show that every red-rated campaign has a diagnosis, and that the check fails without the fallback diagnoses."""
    return dashboard.audit_diagnosis_coverage(
        _build_recent_review(spark, location, as_of), Store.scratch(spark)
    )


def undiagnosed_campaigns(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """List the undiagnosed red-rated campaigns counted by `diagnosis_coverage`, with vertical and conversion rate."""
    store = Store.scratch(spark)
    dashboard.audit_diagnosis_coverage(
        _build_recent_review(spark, location, as_of), store
    )
    return store.read(dashboard.UNDIAGNOSED)


def campaign_detail(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return each campaign's full rolling-window review as a single record."""
    return _build_recent_review(spark, location, as_of).details()


def supply_demand_health(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Check each vertical's manually maintained marketplace metrics against the thresholds."""
    return Review(Sources(spark, location), as_of).market_health()


def publish_dashboard(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recompute all datasets, write every panel and return the manifest."""
    sources = Sources(spark, location).pinned()
    store = Store.scratch(spark)
    campaign_timeframes = _rolling_and_monthly_timeframes(as_of)
    timeframes = (*campaign_timeframes, daily_timeframe(as_of))
    load_previous = partial(latest_dataset, sources.read("stored_snapshots"), LIVE)
    build_review = partial(
        Review.from_sources,
        sources,
        as_of,
        timeframes,
        campaign_timeframes,
        timeframes,
        load_previous,
    )
    review, _ = run_concurrently(
        spark, [build_review, partial(refresh_segments, sources, store)]
    )
    return dashboard.publish_dashboard(review, store.read(SEGMENTS), store)
