"""Loads the daily history incrementally, restates days with late-arriving visits, and compacts closed months."""

import logging
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.dataset import Dataset
from adfunnel.documents.layout import DAILY
from adfunnel.functions.dates import DateRange, month_of
from adfunnel.functions.frames import union_with_label
from adfunnel.operators.funnel import (
    CELL_KEYS,
    MEASURES,
    fill_grid,
    build_funnel_summary,
)
from adfunnel.operators.periods import Timeframe, filter_date_range
from adfunnel.operators.quality import SKIPPED, WRITTEN, daily_load_status
from adfunnel.operators.traffic import filter_paid_traffic
from adfunnel.plans.datasets import (
    count_datasets,
    read_reported_touches,
    build_reported_dataset,
)
from adfunnel.plans.outcome import Outcome
from adfunnel.plans.tables import DAILY_SPEND, DAILY_SUMMARY
from adfunnel.session import run_concurrently
from adfunnel.sources.arrivals import index_arrivals
from adfunnel.sources.day_table import TARGET_FILE_BYTES
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

log = logging.getLogger(__name__)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def read_daily(store: Store) -> Dataset:
    """Read the stored daily history, which is empty before the first load. It has no campaign funnels."""
    return Dataset(
        summary=DAILY_SUMMARY.read(store).drop("adopted"),
        spend=DAILY_SPEND.read(store).drop("adopted"),
    )


def write_summary_days(store: Store, summary: DataFrame, adopted: bool = False) -> None:
    """Insert or overwrite whole days of the funnel summary."""
    DAILY_SUMMARY.replace_days(store, summary.withColumn("adopted", lit(adopted)))


def write_spend_days(store: Store, spend: DataFrame, adopted: bool = False) -> None:
    """Upsert spend by date and campaign."""
    DAILY_SPEND.upsert(store, spend.withColumn("adopted", lit(adopted)))


def get_day_cursor(store: Store) -> date | None:
    """Return the latest stored day committed by a completed run.

    The cursor is never derived from the run date: the sources lag, so advancing it to an empty day would skip
    that day permanently.
    """
    last_day = store.progress(DAILY).get("last_day")
    return (
        DAILY_SUMMARY.latest_day(store, date.fromisoformat(last_day))
        if last_day
        else None
    )


def get_pending_days(
    store: Store, as_of: date, rules: FunnelRules = FUNNEL_RULES
) -> Timeframe:
    """Return the days after the cursor through `as_of`, or the full history range if the store is empty."""
    cursor = get_day_cursor(store)
    return Timeframe(
        DateRange(cursor + timedelta(days=1) if cursor else rules.history_start, as_of),
        "date",
    )


def commit_days(
    store: Store, counts: Dataset, pending: Timeframe, rules: FunnelRules = FUNNEL_RULES
) -> Outcome:
    """Write the counts for the pending days, if they had any paid traffic.

    The cursor advances only after both tables are written, and both writes are idempotent, so the next run
    recovers from an interrupted one.
    """
    dates = pending.dates
    if dates.days == 0:
        return Outcome(SKIPPED, f"up to date; the next day to load is {dates.first}")
    reported_day = when(col("vertical").isin(*rules.verticals), col("date"))
    load_status = counts.summary.agg(
        daily_load_status(count("*"), lit(dates.days)), F.max(reported_day)
    )
    status, last_day = load_status.first()
    if status != WRITTEN:
        reason = f"no paid traffic from {dates.first} to {dates.last}; the next run tries again"
        log.log(
            logging.INFO if status == SKIPPED else logging.WARNING,
            "Daily load %s: %s",
            status,
            reason,
        )
        return Outcome(status, reason)

    write_spend_days(store, counts.spend)
    write_summary_days(store, build_reported_dataset(counts, pending, rules).summary)
    cursor_update = {"last_day": last_day} if last_day else {}
    store.record(
        DAILY, history_start=rules.history_start, exported=False, **cursor_update
    )
    return Outcome(
        WRITTEN, f"loaded what has arrived for {dates.first} to {dates.last}"
    )


def append_days(
    sources: Sources, store: Store, as_of: date, rules: FunnelRules = FUNNEL_RULES
) -> Outcome:
    """Load only the days that the history lacks. Those behind the cursor are left to `merge_late_days`."""
    pending = get_pending_days(store, as_of, rules)
    counts = Dataset()
    if pending.dates.days:
        counts = count_datasets(
            sources, summaries=[pending], spend=[pending], rules=rules
        )[pending]
    return commit_days(store, counts, pending, rules)


def merge_late_days(
    sources: Sources, store: Store, as_of: date, rules: FunnelRules = FUNNEL_RULES
) -> Outcome:
    """Restate the days that received paid visits since the last merge. The first merge restates all days.

    Distinct user counts aren't additive, so each affected day is fully recomputed. The store's index of visit files
    prunes the scan to days with new arrivals, and only their new rows are checked to find the affected days.
    """
    progress = store.progress(DAILY)

    def is_new(timestamp_col: str) -> Column:
        if "merged_loads_through" not in progress:
            return lit(True)
        # Rows dated after the last merge's cutoff date were not part of it, regardless of when they arrived.
        is_after_cutoff = col("date") > date.fromisoformat(
            progress["merged_dates_through"]
        )
        return is_after_cutoff | (
            col(timestamp_col)
            > datetime.fromisoformat(progress["merged_loads_through"])
        )

    paid_visits = filter_date_range(
        filter_paid_traffic(sources.visits(), rules.channels),
        rules.history_start,
        as_of,
    )
    new_visits = paid_visits.filter(is_new("loaded_at"))
    if sources.is_plain_files("visits"):
        changed_dates = (
            index_arrivals(sources, store, "visits")
            .filter(is_new("newest"))
            .agg(collect_set("date"))
        )
        new_visits = new_visits.filter(col("date").isin(changed_dates.first()[0]))
    late_days, max_loaded_micros = new_visits.agg(
        collect_set("date"), F.max(unix_micros("loaded_at"))
    ).first()
    if not late_days:
        return Outcome(SKIPPED, "no visits have arrived since the last merge")

    touches = read_reported_touches(sources, rules).filter(col("date").isin(late_days))
    write_summary_days(
        store, fill_grid(build_funnel_summary(touches, ["date"]), rules, ["date"])
    )
    watermark = EPOCH + timedelta(microseconds=max_loaded_micros)
    if "merged_loads_through" in progress:
        watermark = max(
            watermark, datetime.fromisoformat(progress["merged_loads_through"])
        )
    store.record(
        DAILY,
        merged_loads_through=watermark,
        merged_dates_through=as_of,
        exported=False,
    )
    return Outcome(
        WRITTEN,
        f"restated {len(late_days)} days between {min(late_days)} and {max(late_days)}",
    )


def compact_history(
    store: Store, as_of: date, target_bytes: int = TARGET_FILE_BYTES
) -> Outcome:
    """Compact each table's daily files into files of up to `target_bytes`, for every month before that of `as_of`.

    The rows and the cursor are unchanged, so loads and merges keep working, including within compacted months.
    """
    jobs = [
        partial(table.compact, store, month_of(as_of), target_bytes)
        for table in (DAILY_SUMMARY, DAILY_SPEND)
    ]
    months = sorted(set().union(*run_concurrently(store.spark, jobs)))
    return (
        Outcome(WRITTEN, f"compacted {', '.join(months)}")
        if months
        else Outcome(SKIPPED, "nothing to compact")
    )


def describe_storage(store: Store, as_of: date) -> DataFrame:
    """Summarize the daily history per table and month: closed status, day and row counts, totals and file count."""
    history = union_with_label(
        "section",
        summary=DAILY_SUMMARY.read_with_files(store),
        spend=DAILY_SPEND.read_with_files(store),
    )
    return history.groupBy("section", "month").agg(
        (col("month") < month_of(as_of)).alias("closed"),
        count_distinct("date").alias("days"),
        count("*").alias("row_count"),
        F.sum(coalesce("total_leads", "spend_leads")).alias("leads"),
        F.sum("spend").alias("spend"),
        count_distinct("file").alias("files"),
    )


def compute_restatements(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the daily cells `after` a merge, with their previous users and leads and the `change` type."""
    join_keys = ["date", *CELL_KEYS]
    previous = before.select(*join_keys, struct(*MEASURES).alias("previous"))
    change_type = (
        when(isnull("previous"), "inserted")
        .when(col("previous") == struct(*MEASURES), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, join_keys, "left").select(
        *join_keys,
        *MEASURES,
        col("previous.users").alias("previous_users"),
        col("previous.total_leads").alias("previous_leads"),
        change_type.alias("change"),
    )
