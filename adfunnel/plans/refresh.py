"""Daily entry point that refreshes the four datasets in order."""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from adfunnel.config import (
    FUNNEL_RULES,
    MINIMUM_ROWS,
    PROPERTY_SEGMENT_RULES,
    FunnelRules,
    SegmentRules,
)
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, SEGMENT
from adfunnel.documents.splitting import UnreadableDocument
from adfunnel.functions.frames import union_with_label
from adfunnel.functions.scalars import total
from adfunnel.operators.quality import FAILED
from adfunnel.plans.archive import bootstrap_from_document, export_if_changed
from adfunnel.plans.daily import commit_days, get_pending_days, read_daily
from adfunnel.plans.datasets import count_datasets, rolling_timeframe
from adfunnel.plans.live import commit_live, get_live_measures, read_live
from adfunnel.plans.monthly import commit_month, get_open_months, read_monthly
from adfunnel.plans.outcome import Outcome
from adfunnel.plans.segments import refresh_segments
from adfunnel.plans.tables import SEGMENTS
from adfunnel.session import alongside, run_concurrently
from adfunnel.sources.schemas import WAREHOUSE_SCHEMAS
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources

log = logging.getLogger(__name__)

NOT_RUN = "not_run"
STAGE_REPORT_SCHEMA = "stage string, status string, reason string, stored_rows bigint, total_leads bigint, last_period string"


class StageReport(NamedTuple):
    """A stage's outcome and the statistics of its stored dataset after the run."""

    stage: str
    status: str
    reason: str
    stored_rows: int = 0
    total_leads: int = 0
    last_period: str | None = None


def _summarize_stored_datasets(store: Store) -> dict[str, list]:
    """Return the summary row count, total leads and latest period of each non-empty dataset."""
    stage_inputs = {
        LIVE: (read_live(store).summary, lit(store.progress(LIVE).get("as_of"))),
        MONTHLY: (read_monthly(store).summary, col("month")),
        DAILY: (read_daily(store).summary, col("date")),
        SEGMENT: (store.read(SEGMENTS), col("week_ending")),
    }
    stage_dfs = {
        stage: df.select("total_leads", period.cast("string").alias("period"))
        for stage, (df, period) in stage_inputs.items()
    }
    stats_df = (
        union_with_label("stage", **stage_dfs)
        .groupBy("stage")
        .agg(count("*"), total("total_leads"), F.max("period"))
    )
    return {stage: stats for stage, *stats in stats_df.collect()}


def _try_bootstrap(store: Store, kind: str) -> Outcome | None:
    """Bootstrap a dataset from an existing document. Return a failed outcome if it is unreadable, otherwise None."""
    try:
        bootstrap_from_document(store, kind)
    except UnreadableDocument as error:
        return Outcome(FAILED, str(error))
    return None


def refresh_all(
    sources: Sources,
    store: Store,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    minimums: Mapping[str, Mapping[str, int]] = MINIMUM_ROWS,
    recount_saves: bool = False,
    generated_at: datetime | None = None,
    incremental: bool = False,
) -> list[StageReport]:
    """Refresh the live, monthly, daily and segment datasets, and publish their JSON documents.

    The three funnel datasets overlap in time, so they are computed together and then committed in order.
    A stage that fails validation stops the later stages; a skipped stage does not. Output from earlier stages
    is retained and published even if a later stage fails or raises.

    A store with documents but no tables is bootstrapped from them, including save counts and history. Published
    documents are timestamped with `generated_at`, which defaults to the run's start time.

    An `incremental` run keeps daily client bitmaps in the store, and reads only new and restated days of visits.
    """
    generated_at = generated_at or datetime.now(UTC)
    kinds = (LIVE, MONTHLY, DAILY, SEGMENT)
    sources.verify(WAREHOUSE_SCHEMAS)
    bootstrap_failures = dict(
        zip(
            kinds,
            run_concurrently(
                store.spark, [partial(_try_bootstrap, store, kind) for kind in kinds]
            ),
        )
    )
    window = rolling_timeframe(as_of, rules)
    months = get_open_months(as_of, rules)
    days = get_pending_days(store, as_of, rules)
    timeframes = [window, months, days]
    measures = get_live_measures(recount_saves)
    bitmap_store = store if incremental else None
    datasets = count_datasets(
        sources, timeframes, [window, months], timeframes, rules, measures, bitmap_store
    )
    stages = {
        LIVE: partial(
            commit_live, store, datasets[window], as_of, rules, minimums[LIVE]
        ),
        MONTHLY: partial(
            commit_month, store, datasets[months], as_of, rules, minimums[MONTHLY]
        ),
        DAILY: partial(commit_days, store, datasets[days], days, rules),
        SEGMENT: partial(
            refresh_segments, sources, store, segment_rules, rules, minimums[SEGMENT]
        ),
    }
    outcomes = {}
    with alongside(store.spark) as submit:
        for stage, run_stage in stages.items():
            outcomes[stage] = bootstrap_failures[stage] or run_stage()
            log.info("%s %s: %s", stage, *outcomes[stage])
            submit(partial(export_if_changed, store, stage, as_of, rules, generated_at))
            if outcomes[stage].status == FAILED:
                break
        dataset_stats = _summarize_stored_datasets(store)

    not_run = Outcome(NOT_RUN, "an earlier stage failed")
    return [
        StageReport(stage, *outcomes.get(stage, not_run), *dataset_stats.get(stage, ()))
        for stage in stages
    ]
