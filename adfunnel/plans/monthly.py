"""Refresh the monthly history and backfill past months on demand.

A month's summary, campaigns, spend and through-date are committed atomically, so a run can be interrupted safely.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql.functions import col, lit

from adfunnel.config import FUNNEL_RULES, MINIMUM_ROWS, FunnelRules
from adfunnel.dataset import Dataset
from adfunnel.documents.layout import MONTHLY
from adfunnel.functions.dates import DateRange, month_of
from adfunnel.functions.frames import union_with_label
from adfunnel.operators.funnel import fill_grid, rank_campaigns
from adfunnel.operators.periods import Timeframe
from adfunnel.operators.quality import FAILED, SKIPPED, WRITTEN
from adfunnel.operators.traffic import filter_verticals
from adfunnel.plans.datasets import count_dataset
from adfunnel.plans.outcome import Outcome, check_min_counts
from adfunnel.plans.tables import MONTHLY_HISTORY
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

log = logging.getLogger(__name__)


def read_monthly(store: Store) -> Dataset:
    """Read the stored monthly history, or an empty dataset if none exists yet."""
    return Dataset(*(df.drop("adopted") for df in MONTHLY_HISTORY.read(store)))


def write_months(
    store: Store,
    dataset: Dataset,
    months: Collection[str],
    through: date | None = None,
    adopted: bool = False,
) -> None:
    """Atomically replace `months` in all three tables, even where a table has no new rows for a month.

    If `through` is given, the same commit records its month as the current month.
    """
    progress_fields = (
        {"current_month": month_of(through), "current_month_through": through}
        if through
        else {}
    )
    dfs = (df.withColumn("adopted", lit(adopted)) for df in dataset)
    MONTHLY_HISTORY.replace(store, dfs, months, exported=False, **progress_fields)


def _replace_valid_months(
    store: Store,
    dataset: Dataset,
    months: Mapping[str, date | None],
    rules: FunnelRules,
    minimums: Mapping[str, int],
) -> dict[str, Outcome]:
    """Replace the months that meet the minimum row counts and return every month's outcome.

    `months` maps each month to the through-date to record if it is the last valid one, or None to keep the stored date.
    """
    counts_df = (
        union_with_label("check", funnel=dataset.summary, campaigns=dataset.campaigns)
        .groupBy("month", "check")
        .count()
    )
    counts_by_month = defaultdict(dict)
    for month, table_name, row_count in counts_df.collect():
        counts_by_month[month][table_name] = row_count
    outcomes = {
        month: check_min_counts(counts_by_month[month], minimums) for month in months
    }

    valid_months = [
        month for month, outcome in outcomes.items() if outcome.status == WRITTEN
    ]
    if valid_months:
        campaign_row_count = sum(
            row_counts.get("campaigns", 0) for row_counts in counts_by_month.values()
        )
        output_dataset = dataset._replace(
            summary=fill_grid(dataset.summary, rules, ["month"]),
            campaigns=rank_campaigns(
                filter_verticals(dataset.campaigns, rules.verticals),
                ["month"],
                campaign_row_count,
            ),
        )
        write_months(store, output_dataset, valid_months, months[valid_months[-1]])
    return outcomes


def get_open_months(as_of: date, rules: FunnelRules = FUNNEL_RULES) -> Timeframe:
    """Return the month-to-date timeframe, including the previous month during the first `rules.closing_days` days.

    With no closing days, a past month is never recomputed, so it keeps its last run's figures and misses its final day.
    """
    oldest_month_date = (
        as_of - timedelta(days=as_of.day) if as_of.day <= rules.closing_days else as_of
    )
    return Timeframe(DateRange(oldest_month_date.replace(day=1), as_of), "month")


def commit_open_months(
    store: Store,
    dataset: Dataset,
    as_of: date,
    rules: FunnelRules,
    minimums: Mapping[str, int],
) -> dict[str, Outcome]:
    """Write each open month that meets the minimum row counts. A month still empty on its first day is skipped."""
    through_dates = {
        month_of(dates.last): dates.last
        for dates in get_open_months(as_of, rules).periods()
    }
    outcomes = _replace_valid_months(store, dataset, through_dates, rules, minimums)
    if (
        as_of.day == 1
        and dataset.summary.filter(col("month") == month_of(as_of)).isEmpty()
    ):
        outcomes[month_of(as_of)] = Outcome(SKIPPED, "no traffic yet on its first day")
    return outcomes


def commit_month(
    store: Store,
    dataset: Dataset,
    as_of: date,
    rules: FunnelRules,
    minimums: Mapping[str, int],
) -> Outcome:
    """Run `commit_open_months` as a single stage that fails unless the oldest open month is written.

    While the previous month is being closed, too few rows in the new month mark the stage as skipped, not failed.
    """
    outcomes = commit_open_months(store, dataset, as_of, rules, minimums)
    reason = "; ".join(
        f"{month} has {outcome.reason}" for month, outcome in outcomes.items()
    )
    if outcomes[min(outcomes)].status != WRITTEN:
        return Outcome(FAILED, reason)
    return Outcome(
        WRITTEN if outcomes[month_of(as_of)].status == WRITTEN else SKIPPED, reason
    )


def close_months(
    sources: Sources,
    store: Store,
    as_of: date,
    closing_days: int,
    rules: FunnelRules = FUNNEL_RULES,
    minimums: Mapping[str, int] = MINIMUM_ROWS[MONTHLY],
) -> dict[str, Outcome]:
    """Refresh the month to date and, during its first `closing_days` days, the entire previous month.

    Row counts are validated separately for each month.
    """
    rules = replace(rules, closing_days=closing_days)
    dataset = count_dataset(sources, get_open_months(as_of, rules), rules)
    outcomes = commit_open_months(store, dataset, as_of, rules, minimums)
    for month, outcome in outcomes.items():
        log.info("%s %s: %s", month, *outcome)
    return outcomes


def refresh_month(
    sources: Sources,
    store: Store,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    minimums: Mapping[str, int] = MINIMUM_ROWS[MONTHLY],
) -> Outcome:
    """Replace the month of `as_of` with its month-to-date figures if they meet the minimum row counts."""
    return commit_month(
        store,
        count_dataset(sources, get_open_months(as_of, rules), rules),
        as_of,
        rules,
        minimums,
    )


def backfill_months(
    sources: Sources,
    store: Store,
    months: Sequence[str],
    rules: FunnelRules = FUNNEL_RULES,
    minimums: Mapping[str, int] = MINIMUM_ROWS[MONTHLY],
) -> dict[str, Outcome]:
    """Recompute full months (YYYY-MM) in one scan. Unlisted months and those with too few rows are left unchanged."""
    if not months:
        return {}
    date_ranges = [DateRange.month(month) for month in months]
    dataset = count_dataset(
        sources.dated_within(date_ranges),
        Timeframe(DateRange.spanning(date_ranges), "month"),
        rules,
    )
    return _replace_valid_months(store, dataset, dict.fromkeys(months), rules, minimums)
