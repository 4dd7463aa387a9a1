"""Build the campaign review: all dashboard metrics derived from the funnel datasets."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adfunnel.config import (
    FUNNEL_RULES,
    HEALTH_THRESHOLDS,
    REVIEW_RULES,
    FunnelRules,
    ReviewRules,
)
from adfunnel.dataset import Dataset
from adfunnel.documents.layout import LIVE
from adfunnel.functions.dates import DateRange, month_of
from adfunnel.functions.frames import union_all
from adfunnel.operators import campaigns, diagnosis, goals, health, networks, trends
from adfunnel.operators.funnel import CELL_KEYS, fill_grid
from adfunnel.operators.periods import ROLLING, YEAR_TO_DATE, Timeframe, year_to_date
from adfunnel.plans import datasets
from adfunnel.plans.daily import read_daily
from adfunnel.plans.live import carry_forward_saves, read_live
from adfunnel.plans.monthly import read_monthly
from adfunnel.session import alongside, materialize
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

_PART_KEYS = {
    "summary": CELL_KEYS,
    "campaigns": (*CELL_KEYS, "campaign"),
    "spend": ("campaign",),
}


class NeverRefreshedError(RuntimeError):
    """Raised when a store has no refreshed datasets to review."""


def filter_period(df: DataFrame, period: str) -> DataFrame:
    return df.filter(col("period") == period)


@dataclass(frozen=True)
class Review:
    """Lazily derived views of the datasets, covering all verticals and periods.

    The available periods depend on the datasets provided: "rolling", each month and "ytd".
    """

    sources: Sources
    as_of: date
    live: Dataset = Dataset()
    monthly: Dataset = Dataset()
    daily: Dataset = Dataset()
    rules: ReviewRules = REVIEW_RULES
    funnel_rules: FunnelRules = FUNNEL_RULES

    @classmethod
    def from_store(
        cls,
        sources: Sources,
        store: Store,
        rules: ReviewRules = REVIEW_RULES,
        funnel_rules: FunnelRules = FUNNEL_RULES,
    ) -> Review:
        """Build a review from the stored datasets as of the last refresh, without reading visits."""
        as_of = store.progress(LIVE).get("as_of")
        if as_of is None:
            raise NeverRefreshedError(
                f"The store at {store.root} has never been refreshed."
            )
        stored_datasets = read_live(store), read_monthly(store), read_daily(store)
        return cls(
            sources, date.fromisoformat(as_of), *stored_datasets, rules, funnel_rules
        )

    @classmethod
    def from_sources(
        cls,
        sources: Sources,
        as_of: date,
        summaries: Sequence[Timeframe] = (),
        campaigns: Sequence[Timeframe] = (),
        spend: Sequence[Timeframe] = (),
        previous_live: Callable[[], Dataset] | None = None,
        rules: ReviewRules = REVIEW_RULES,
        funnel_rules: FunnelRules = FUNNEL_RULES,
    ) -> Review:
        """Build a review by computing only the requested tables and timeframes in a single scan of the visits.

        Save counts are carried forward from the dataset loaded by `previous_live`, which runs concurrently with the scan.
        """
        with alongside(sources.spark) as submit:
            previous_future = previous_live and submit(previous_live)
            datasets_by_timeframe = datasets.count_datasets(
                sources, summaries, campaigns, spend, funnel_rules
            )
        datasets_by_unit = {}
        for timeframe, dataset in datasets_by_timeframe.items():
            if timeframe.unit is None and previous_future:
                dataset = carry_forward_saves(
                    dataset, previous_future.result(), funnel_rules
                )
            datasets_by_unit[timeframe.unit] = datasets.build_reported_dataset(
                dataset, timeframe, funnel_rules
            )
        reported_datasets = (
            datasets_by_unit.get(unit, Dataset()) for unit in (None, "month", "date")
        )
        return cls(sources, as_of, *reported_datasets, rules, funnel_rules)

    def by_period(self, part: str) -> DataFrame:
        """Union the "summary", "campaigns" or "spend" rows of all periods, adding a `period` column."""
        live_df = getattr(self.live, part)
        monthly_df = getattr(self.monthly, part)
        period_dfs = (
            [] if live_df is None else [live_df.withColumn("period", lit(ROLLING))]
        )
        if monthly_df is not None:
            ytd_df = year_to_date(monthly_df, self.as_of, _PART_KEYS[part])
            if part == "summary":
                ytd_df = fill_grid(ytd_df, self.funnel_rules)
            period_dfs.append(monthly_df.withColumnRenamed("month", "period"))
            period_dfs.append(ytd_df.withColumn("period", lit(YEAR_TO_DATE)))
        return union_all(period_dfs)

    @cached_property
    def campaign_rows(self) -> DataFrame:
        """Funnel metrics per period for each campaign that meets the reporting threshold."""
        return self.by_period("campaigns").drop("rank", "save_users")

    @cached_property
    def spend(self) -> DataFrame:
        """Spend per campaign and period."""
        return self.by_period("spend")

    @cached_property
    def active(self) -> DataFrame:
        """Campaign rows that qualify as active under the review rules."""
        return campaigns.filter_active_campaigns(self.campaign_rows, self.rules)

    @cached_property
    def efficiency(self) -> DataFrame:
        """Active campaigns with their cost metrics, materialized because most views depend on them."""
        return materialize(campaigns.add_campaign_efficiency(self.active, self.spend))

    @cached_property
    def targets(self) -> DataFrame:
        """The goal that applies to each vertical, period and metric."""
        goals_df = goals.select_sheet(self.sources.read("vertical_figures"), "goal")
        return goals.resolve_goals(goals_df, self.as_of, self.funnel_rules.verticals)

    @cached_property
    def kpis(self) -> DataFrame:
        """Funnel totals, spend and rates per period and vertical."""
        average_cpl_df = campaigns.average_cpl(
            self.efficiency, self.rules.min_average_users
        )
        return trends.compute_overview_kpis(self.by_period("summary"), average_cpl_df)

    @cached_property
    def rated(self) -> DataFrame:
        """Conversion rate and cost per lead of each active campaign, with colour ratings against its goals."""
        rated_df = goals.rate_against_goals(
            self.efficiency, self.targets, self.rules.goal_margin
        )
        rating_columns = ["cr", "cpl", "cr_goal", "cpl_goal", "cr_rating", "cpl_rating"]
        return rated_df.select("period", *diagnosis.ROW_KEY, *rating_columns)

    @cached_property
    def swings(self) -> DataFrame:
        """Month-over-month changes for active campaigns."""
        return diagnosis.compute_month_over_month(self.efficiency, self.rules.swing)

    @cached_property
    def diagnoses(self) -> DataFrame:
        """Diagnoses for campaigns in the rolling window, based on the current month-over-month change."""
        current_changes_df = self.swings.filter(col("month") == month_of(self.as_of))
        return diagnosis.diagnose_campaigns(
            filter_period(self.rated, ROLLING), current_changes_df
        )

    def undiagnosed(self) -> DataFrame:
        """Return the red-rated campaigns that have no recommendation in `diagnoses`."""
        return diagnosis.find_undiagnosed_campaigns(
            filter_period(self.rated, ROLLING), self.diagnoses
        )

    def cards(self) -> DataFrame:
        """Return the six headline KPIs per period and vertical."""
        metric_columns = [
            "users",
            "save_users",
            "adview_users",
            "lead_users",
            "total_leads",
        ]
        return self.kpis.select(
            "period", "vertical", *metric_columns, col("cpl").alias("average_cpl")
        )

    def goal_gap(self) -> DataFrame:
        """Return the gap between each vertical's KPIs and its goals in the rolling window."""
        return goals.goal_gap(self.kpis, self.targets)

    def network_split(self) -> DataFrame:
        """Aggregate the active campaigns by ad network."""
        return networks.network_split(self.efficiency, self.rules.networks)

    def monthly_trend(self) -> DataFrame:
        """Return each month's rates and their goals."""
        return trends.monthly_trend(self.kpis, self.targets, self.as_of)

    def daily_trend(self, period: str = YEAR_TO_DATE) -> DataFrame:
        """Return daily metrics for one period: "ytd", "rolling" or a month."""
        period_ranges = {
            YEAR_TO_DATE: DateRange.year_to_date(self.as_of),
            ROLLING: DateRange.rolling(self.as_of, self.funnel_rules.window_days),
        }
        dates = period_ranges.get(period) or DateRange.month(period)
        daily_dataset = self.daily.map(lambda df: df.filter(dates.covers()))
        return trends.daily_trend(
            daily_dataset.summary,
            daily_dataset.spend,
            filter_period(self.active, period),
        )

    def cost_per_user(self) -> DataFrame:
        """Compare each month's cost per user with its goal, using four user count definitions."""
        return trends.cost_per_user(self.kpis, self.daily.summary, self.targets)

    def market_health(self) -> DataFrame:
        """Check the manually maintained supply and demand readings against their thresholds."""
        readings_df = health.pivot_health_readings(
            goals.select_sheet(self.sources.read("vertical_figures"), "health")
        )
        flag_columns = [f"{metric}_ok" for metric in HEALTH_THRESHOLDS]
        return health.assess_supply_demand_health(readings_df).select(
            "vertical", "period", *flag_columns, "badge", *health.ISSUE_RATES
        )

    def details(self) -> DataFrame:
        """Return one denormalized detail record per campaign in the rolling window."""
        rolling_dfs = filter_period(self.campaign_rows, ROLLING), filter_period(
            self.spend, ROLLING
        )
        return campaigns.build_campaign_detail(
            *rolling_dfs, self.diagnoses, self.sources.read("landing_pages"), self.rules
        )
