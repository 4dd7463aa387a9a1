"""Computes the rolling, monthly and daily datasets from the sources."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.dataset import Dataset
from adfunnel.functions.dates import DateRange
from adfunnel.operators.funnel import (
    MEASURES,
    fill_grid,
    rank_campaigns,
    filter_by_min_users,
    get_required_touch_fields,
)
from adfunnel.operators.periods import Timeframe
from adfunnel.operators.reach import ClientSpread, Grain, count_grains
from adfunnel.operators.spend import spend_per_timeframe
from adfunnel.operators.traffic import (
    build_attributed_touches,
    filter_verticals,
    filter_paid_traffic,
    build_reported_touches,
)
from adfunnel.plans.incremental import count_incrementally
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def rolling_timeframe(as_of: date, rules: FunnelRules = FUNNEL_RULES) -> Timeframe:
    return Timeframe(DateRange.rolling(as_of, rules.window_days))


def monthly_timeframe(as_of: date, rules: FunnelRules = FUNNEL_RULES) -> Timeframe:
    return Timeframe(DateRange(rules.history_start, as_of), "month")


def daily_timeframe(as_of: date, rules: FunnelRules = FUNNEL_RULES) -> Timeframe:
    return Timeframe(DateRange(rules.history_start, as_of), "date")


def read_attributed_touches(
    sources: Sources, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Read paid touches for all dates and all verticals."""
    return build_attributed_touches(sources.visits(), sources.read("categories"), rules)


def read_reported_touches(
    sources: Sources, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Read paid touches for all dates in the reported verticals."""
    return build_reported_touches(sources.visits(), sources.read("categories"), rules)


def plan_client_spread(
    sources: Sources, dates: DateRange, rules: FunnelRules = FUNNEL_RULES
) -> ClientSpread:
    """Plan the client partitioning for counting the paid visits within `dates`, without reading any touches."""
    return ClientSpread.sized_for(
        filter_paid_traffic(sources.visits(), rules.channels).filter(dates.covers())
    )


def count_datasets(
    sources: Sources,
    summaries: Sequence[Timeframe] = (),
    campaigns: Sequence[Timeframe] = (),
    spend: Sequence[Timeframe] = (),
    rules: FunnelRules = FUNNEL_RULES,
    measures: Sequence[str] = MEASURES,
    bitmaps: Store | None = None,
) -> dict[Timeframe, Dataset]:
    """Compute and materialize each section for its timeframes, scanning touches and spend once each.

    The counts cover all verticals and are not zero-filled, which is the form the quality checks expect. Passing a
    store for daily client `bitmaps` gives the same result, but only reads visits for days missing from that store.
    """
    grains = [Grain(timeframe) for timeframe in summaries] + [
        Grain(timeframe, True) for timeframe in campaigns
    ]
    if bitmaps is None:
        touches = build_attributed_touches(
            sources.visits(get_required_touch_fields(measures)),
            sources.read("categories"),
            rules,
        )
        partitioning = plan_client_spread(
            sources,
            DateRange.spanning(grain.timeframe.dates for grain in grains),
            rules,
        )
        funnel_job = partial(count_grains, touches, grains, measures, partitioning)
    else:
        funnel_job = partial(
            count_incrementally, sources, bitmaps, grains, measures, rules
        )
    spend_job = (
        partial(spend_per_timeframe, sources.read("spend"), spend) if spend else dict
    )
    funnels, spend_by_timeframe = run_concurrently(
        sources.spark, [funnel_job, spend_job]
    )

    def build_dataset(timeframe: Timeframe) -> Dataset:
        campaign_funnel = funnels.get(Grain(timeframe, True))
        return Dataset(
            summary=funnels.get(Grain(timeframe)),
            campaigns=(
                None
                if campaign_funnel is None
                else filter_by_min_users(campaign_funnel, rules.min_campaign_users)
            ),
            spend=spend_by_timeframe.get(timeframe),
        )

    return {
        timeframe: build_dataset(timeframe)
        for timeframe in {*summaries, *campaigns, *spend}
    }


def count_dataset(
    sources: Sources,
    timeframe: Timeframe,
    rules: FunnelRules = FUNNEL_RULES,
    measures: Sequence[str] = MEASURES,
    bitmaps: Store | None = None,
) -> Dataset:
    """Compute the summary, campaigns and spend sections for a single timeframe."""
    return count_datasets(
        sources, [timeframe], [timeframe], [timeframe], rules, measures, bitmaps
    )[timeframe]


def build_reported_dataset(
    dataset: Dataset, timeframe: Timeframe, rules: FunnelRules = FUNNEL_RULES
) -> Dataset:
    """Filter to the reported verticals and zero-fill the summary grid for each period with traffic in them."""
    summary, campaigns, _ = dataset._replace(spend=None).map(
        lambda df: filter_verticals(df, rules.verticals)
    )
    grid = None if summary is None else fill_grid(summary, rules, timeframe.keys)
    return Dataset(grid, campaigns, dataset.spend)


def add_campaign_ranks(
    dataset: Dataset, timeframe: Timeframe, limit: int | None = None
) -> Dataset:
    """Add a `rank` column to the campaigns, so that their order is preserved in storage."""
    return dataset._replace(
        campaigns=rank_campaigns(dataset.campaigns, timeframe.keys, limit)
    )
