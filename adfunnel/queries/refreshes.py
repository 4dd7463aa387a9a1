"""Refresh job simulations: each replays scheduled runs against a scratch store and returns the resulting state."""

from collections.abc import Mapping, Sequence
from contextlib import suppress
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit, xxhash64

from adfunnel.config import FUNNEL_RULES, PROPERTY_SEGMENT_RULES, get_run_timestamp
from adfunnel.documents import importing
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, SEGMENT
from adfunnel.functions.dates import utc_date
from adfunnel.functions.frames import create_literal_table, union_with_label, union_all
from adfunnel.functions.scalars import map_literal_values
from adfunnel.operators.quality import SKIPPED
from adfunnel.plans import (
    archive,
    daily,
    datasets,
    landing,
    live,
    monthly,
    other_segments,
    refresh,
    segments,
)
from adfunnel.plans.estimated_segments import refresh_estimated_segments
from adfunnel.plans.incremental import update_bitmaps
from adfunnel.plans.tables import MONTHLY_HISTORY, SEGMENTS
from adfunnel.queries import REPORT_DATE
from adfunnel.session import materialize, materialize_with_metric, run_concurrently
from adfunnel.sources.arrivals import index_arrivals
from adfunnel.sources.day_table import TARGET_FILE_BYTES
from adfunnel.sources.schemas import FACT_TABLES
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

MONTHLY_RUNS = (date(2026, 7, 31), date(2026, 8, 15), REPORT_DATE)
DAILY_RUNS = (
    date(2026, 8, 10),
    date(2026, 8, 11),
    date(2026, 8, 12),
    date(2026, 8, 13),
    REPORT_DATE,
)
CLOSING_RUNS = (date(2026, 7, 31), date(2026, 8, 1), date(2026, 8, 2), date(2026, 8, 3))
MIGRATION_TIME = datetime(2026, 8, 22, 7, 41, 9, tzinfo=UTC)
OTHER_VERTICALS = tuple(
    vertical
    for vertical in FUNNEL_RULES.verticals
    if vertical != PROPERTY_SEGMENT_RULES.vertical
)
PAST_MONTHS = tuple(
    f"{REPORT_DATE.year}-{month:02d}" for month in range(1, REPORT_DATE.month)
)


class SimulatedFailure(Exception):
    """A failure injected into a run to exercise recovery."""


class FailAfterWriteStore(Store):
    """A store that completes the first table write and fails on the next."""

    _has_written = False

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        if self._has_written:
            raise SimulatedFailure(f"stopped before writing {table.name}")
        super().overwrite_partitions(table, df)
        self._has_written = True


class PartialWriteStore(Store):
    """A store that fails after writing about half of the rows of `failing_table`."""

    def __init__(self, spark: SparkSession, root: str, failing_table: Table):
        super().__init__(spark, root)
        self._torn = failing_table

    def overwrite_partitions(self, table: Table, df: DataFrame) -> None:
        if table != self._torn:
            super().overwrite_partitions(table, df)
            return
        super().overwrite_partitions(table, df.filter(xxhash64(*df.columns) > 0))
        raise SimulatedFailure(f"stopped while writing {table.name}")


def create_store_from_documents(bodies: Mapping[str, DataFrame]) -> Store:
    """Create a store with no tables, writing each kind's document from its DataFrame's single `body` row, if any."""
    spark = next(iter(bodies.values())).sparkSession
    store = Store.scratch(spark)

    def write_document(kind: str) -> None:
        body, row_count = materialize_with_metric(bodies[kind], count("*"))
        if row_count:
            store.files.write_lines(archive.get_document_path(store, kind), body)

    run_concurrently(spark, [partial(write_document, kind) for kind in bodies])
    return store


def _restore_store(sources: Sources, kind: str) -> Store:
    store = Store.scratch(sources.spark)
    archive.restore_from_archive(store, sources.read("stored_snapshots"), kind)
    return store


def load_sources(
    spark: SparkSession,
    location: str,
    columns: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Validate and land the nine warehouse tables, renaming `columns` per table, and profile the landed copies."""
    sources = Sources(spark, location, columns=columns or {})
    return landing.describe_sources(landing.load_sources(sources, Store.scratch(spark)))


def refresh_all(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the whole daily refresh twice and report each stage. The rerun leaves all metrics unchanged."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    run_once = partial(
        refresh.refresh_all,
        sources,
        store,
        as_of,
        generated_at=get_run_timestamp(as_of),
    )
    reports = [(run, *stage) for run in (1, 2) for stage in run_once()]
    return create_literal_table(
        spark, reports, f"run int, {refresh.STAGE_REPORT_SCHEMA}"
    ).drop("reason")


def refresh_from_documents(
    spark: SparkSession, location: str, run_time: datetime = MIGRATION_TIME
) -> DataFrame:
    """Run the daily refresh on a store seeded with only the latest archived documents, then summarize them."""
    sources = Sources(spark, location)
    kinds = (LIVE, MONTHLY, DAILY, SEGMENT)
    snapshots = sources.read("stored_snapshots")
    store = create_store_from_documents(
        {kind: importing.get_latest_body(snapshots, kind) for kind in kinds}
    )

    def summarize(kind: str) -> DataFrame:
        path = archive.get_document_path(store, kind)
        if not store.files.exists(path):
            return importing.summarize_periods(
                importing.parse_documents(snapshots.filter(lit(False)), kind), kind
            )
        return importing.summarize_periods(
            importing.read_document(spark, path, kind).parts, kind
        )

    reports = refresh.refresh_all(
        sources, store, run_time.date(), generated_at=run_time
    )
    summaries = union_with_label(
        "kind",
        **dict(
            zip(
                kinds,
                run_concurrently(spark, [partial(summarize, kind) for kind in kinds]),
            )
        ),
    )
    status = map_literal_values(
        col("kind"), {report.stage: report.status for report in reports}
    ).alias("status")
    metric_columns = ["entries", "total_leads", "save_users", "campaign_rows", "spend"]
    return summaries.select("kind", "period", status, "generated_at", *metric_columns)


def refresh_live(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Restore the latest archived rolling dataset and refresh it, keeping the archived data if quality checks fail."""
    sources = Sources(spark, location)
    store = _restore_store(sources, LIVE)
    outcome = live.refresh_live(sources, store, as_of)
    return live.read_live(store).stacked().withColumn("status", lit(outcome.status))


def incremental_rolling_funnel(
    spark: SparkSession,
    location: str,
    first_run: date = date(2026, 8, 15),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Compute rolling summary and campaign rows, with save users, from incrementally updated daily client bitmaps."""
    store = Store.scratch(spark)
    measures = live.get_live_measures(recount_saves=True)
    initial_window = datasets.rolling_timeframe(first_run)
    window = datasets.rolling_timeframe(as_of)
    # The first run must see only a subset of the rows in the files, so both runs use row-based change detection.
    sources = Sources(spark, location).dated_within(
        [initial_window.dates, window.dates]
    )
    update_bitmaps(
        sources.as_loaded_by(get_run_timestamp(first_run)), store, initial_window.dates
    )
    counts = datasets.count_datasets(
        sources, [window], [window], measures=measures, bitmaps=store
    )[window]
    return datasets.build_reported_dataset(counts, window).stacked()


def refresh_month(
    spark: SparkSession, location: str, run_dates: Sequence[date] = MONTHLY_RUNS
) -> DataFrame:
    """Extend the latest archived monthly history, with each run reading only the data loaded by its run time."""
    sources = Sources(spark, location)
    store = _restore_store(sources, MONTHLY)
    for as_of in run_dates:
        monthly.refresh_month(
            sources.as_loaded_by(get_run_timestamp(as_of)), store, as_of
        )
    return monthly.read_monthly(store).stacked()


def close_month(
    spark: SparkSession,
    location: str,
    run_dates: Sequence[date] = CLOSING_RUNS,
    closing_days: int = 2,
) -> DataFrame:
    """Return the monthly history after each run across a month boundary, with each month's refresh status."""
    sources = Sources(spark, location)
    store = _restore_store(sources, MONTHLY)
    states = []
    for as_of in run_dates:
        outcomes = monthly.close_months(
            sources.as_loaded_by(get_run_timestamp(as_of)), store, as_of, closing_days
        )
        statuses = {
            month: outcome.status
            for month, outcome in outcomes.items()
            if outcome.status != SKIPPED
        }
        history = (
            monthly.read_monthly(store)
            .stacked()
            .withColumn("status", map_literal_values(col("month"), statuses, "kept"))
        )
        states.append(materialize(history.select(lit(as_of).alias("as_of"), "*")))
    return union_all(states)


def recover_month_refresh(
    spark: SparkSession,
    location: str,
    first_run: date = date(2026, 7, 31),
    as_of: date = date(2026, 8, 2),
    closing_days: int = 2,
) -> DataFrame:
    """Return the monthly history after each of five runs; the middle three fail partway through a table write."""
    sources = Sources(spark, location)
    store = _restore_store(sources, MONTHLY)
    states = []
    failing_runs = [
        (as_of, PartialWriteStore(spark, store.root, table))
        for table in MONTHLY_HISTORY.tables
    ]
    for run, (run_date, run_store) in enumerate(
        [(first_run, store), *failing_runs, (as_of, store)], start=1
    ):
        with suppress(SimulatedFailure):
            monthly.close_months(
                sources.as_loaded_by(get_run_timestamp(run_date)),
                run_store,
                run_date,
                closing_days,
            )
        states.append(
            materialize(
                monthly.read_monthly(store).stacked().select(lit(run).alias("run"), "*")
            )
        )
    return union_all(states)


def backfill_months(
    spark: SparkSession, location: str, months: Sequence[str] = PAST_MONTHS
) -> DataFrame:
    """Backfill `months` in the latest archived history and return totals for every requested or stored month."""
    sources = Sources(spark, location)
    store = _restore_store(sources, MONTHLY)
    statuses = [
        (month, outcome.status)
        for month, outcome in monthly.backfill_months(sources, store, months).items()
    ]
    stored_totals = monthly.read_monthly(store).checksums("month").drop("cells")
    requested_months = create_literal_table(
        spark, statuses, "month string, status string"
    )
    return (
        requested_months.join(stored_totals, "month", "full")
        .fillna({"status": "kept"})
        .fillna(0)
    )


def append_days(
    spark: SparkSession, location: str, run_dates: Sequence[date] = DAILY_RUNS
) -> DataFrame:
    """Build the daily history incrementally, with each run reading only the data loaded by its run time."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    for as_of in run_dates:
        daily.append_days(sources.as_loaded_by(get_run_timestamp(as_of)), store, as_of)
    return daily.read_daily(store).stacked()


def resume_daily_history(
    spark: SparkSession,
    location: str,
    first_run: date = date(2026, 7, 31),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Fail a daily load between its two writes, rerun it twice, and return totals for each stored day."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    daily.append_days(sources, store, first_run)
    with suppress(SimulatedFailure):
        daily.append_days(sources, FailAfterWriteStore(spark, store.root), as_of)
    for _ in range(2):
        daily.append_days(sources, Store(spark, store.root), as_of)
    return daily.read_daily(store).checksums("date").drop("campaign_rows")


def compact_daily_history(
    spark: SparkSession,
    location: str,
    run_dates: Sequence[date] = (date(2026, 8, 10), REPORT_DATE),
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the daily history, compacting after each run, and return totals and file counts per table and month."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    for as_of in run_dates:
        daily.append_days(sources, store, as_of)
        daily.compact_history(store, as_of, target_bytes)
    return daily.describe_storage(store, run_dates[-1])


def merge_late_days(
    spark: SparkSession,
    location: str,
    first_run: date = date(2026, 8, 15),
    as_of: date = REPORT_DATE,
) -> DataFrame:
    """Store the daily funnel from data loaded by `first_run`, merge late-arriving data, and report restatements."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    daily.merge_late_days(
        sources.as_loaded_by(get_run_timestamp(first_run)), store, as_of
    )
    previous_summary = materialize(daily.read_daily(store).summary)
    daily.merge_late_days(sources, store, as_of)
    return daily.compute_restatements(previous_summary, daily.read_daily(store).summary)


def arrival_index(spark: SparkSession, location: str) -> DataFrame:
    """Index the fact table files and return the last UTC arrival date and its lag in days, per table and date."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    entries = union_all(
        index_arrivals(sources, store, name) for name in FACT_TABLES
    ).dropna(subset="date")
    last_arrivals = entries.groupBy("source", "date").agg(
        utc_date(F.max("newest")).alias("last_arrival")
    )
    return last_arrivals.withColumn("days_to_settle", datediff("last_arrival", "date"))


def refresh_segments(spark: SparkSession, location: str) -> DataFrame:
    """Run the weekly property refresh twice; the second run is skipped because its week is already stored."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    for _ in range(2):
        segments.refresh_segments(sources, store)
    return store.read(SEGMENTS)


def refresh_other_segments(spark: SparkSession, location: str) -> DataFrame:
    """Run the weekly vehicles, goods and jobs refresh twice, using the latest week reported by each vertical's team."""
    sources = Sources(spark, location)
    store = Store.scratch(spark)
    for _ in range(2):
        other_segments.refresh_other_segments(sources, store, OTHER_VERTICALS)
    return store.read(SEGMENTS)


def estimate_other_segments(spark: SparkSession, location: str) -> DataFrame:
    """Estimate supply, demand and price tiers for vehicles, goods and jobs from events, without team-reported data."""
    store = Store.scratch(spark)
    refresh_estimated_segments(Sources(spark, location), store, OTHER_VERTICALS)
    return store.read(SEGMENTS)
