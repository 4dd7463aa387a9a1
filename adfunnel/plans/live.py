"""Refresh the live (rolling window) dataset."""

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql.functions import col, lit

from adfunnel.config import FUNNEL_RULES, MINIMUM_ROWS, FunnelRules
from adfunnel.dataset import Dataset
from adfunnel.documents.layout import LIVE
from adfunnel.operators.funnel import MEASURES
from adfunnel.operators.quality import WRITTEN
from adfunnel.operators.saves import (
    carry_forward_campaign_saves,
    carry_forward_summary_saves,
)
from adfunnel.plans.datasets import (
    count_dataset,
    add_campaign_ranks,
    build_reported_dataset,
    rolling_timeframe,
)
from adfunnel.plans.outcome import (
    Outcome,
    check_min_counts,
    get_tables_to_validate,
    count_table_rows,
)
from adfunnel.plans.tables import LIVE_TABLES
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def read_live(store: Store) -> Dataset:
    """Read the stored rolling dataset, or an empty one if none exists yet."""
    is_active_slot = col("slot") == store.progress(LIVE).get("slot")
    return Dataset(
        *(
            store.read(table).filter(is_active_slot).drop("slot")
            for table in LIVE_TABLES
        )
    )


def write_live(store: Store, dataset: Dataset, as_of: date | None) -> None:
    """Atomically replace all three tables by writing to the inactive slot and then switching to it.

    The save counts are not stored anywhere else, so they must survive an interrupted run.
    """
    inactive_slot = "b" if store.progress(LIVE).get("slot") == "a" else "a"
    writes = [
        partial(
            store.replace_partitions,
            table,
            df.withColumn("slot", lit(inactive_slot)),
            [inactive_slot],
        )
        for table, df in zip(LIVE_TABLES, dataset)
    ]
    run_concurrently(store.spark, writes)
    store.record(LIVE, slot=inactive_slot, as_of=as_of, exported=False)


def carry_forward_saves(
    current: Dataset, previous: Dataset, rules: FunnelRules = FUNNEL_RULES
) -> Dataset:
    """Copy the previous dataset's save counts onto the current summary and campaign rows."""
    return current._replace(
        summary=carry_forward_summary_saves(current.summary, previous.summary),
        campaigns=carry_forward_campaign_saves(
            current.campaigns, previous.campaigns, verticals=rules.verticals
        ),
    )


def get_live_measures(recount_saves: bool) -> tuple[str, ...]:
    """Return the measures to compute. Recounting saves uses the same scan but reads one extra touch field."""
    return (*MEASURES, "save_users") if recount_saves else MEASURES


def commit_live(
    store: Store,
    dataset: Dataset,
    as_of: date,
    rules: FunnelRules,
    minimums: Mapping[str, int],
) -> Outcome:
    """Write the dataset if it meets the minimum row counts, carrying forward the stored saves if it has none."""
    row_counts = count_table_rows(get_tables_to_validate(dataset))
    outcome = check_min_counts(row_counts, minimums)
    if outcome.status == WRITTEN:
        if "save_users" not in dataset.summary.columns:
            dataset = carry_forward_saves(dataset, read_live(store), rules)
        timeframe = rolling_timeframe(as_of, rules)
        write_live(
            store,
            add_campaign_ranks(
                build_reported_dataset(dataset, timeframe, rules),
                timeframe,
                row_counts["campaigns"],
            ),
            as_of,
        )
    return outcome


def refresh_live(
    sources: Sources,
    store: Store,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    minimums: Mapping[str, int] = MINIMUM_ROWS[LIVE],
    recount_saves: bool = False,
    incremental: bool = False,
) -> Outcome:
    """Recompute the rolling window and replace the stored dataset if the result meets the minimum row counts.

    An `incremental` run keeps daily client bitmaps in the store, and reads only new and restated days of visits.
    """
    timeframe = rolling_timeframe(as_of, rules)
    bitmap_store = store if incremental else None
    dataset = count_dataset(
        sources, timeframe, rules, get_live_measures(recount_saves), bitmap_store
    )
    return commit_live(store, dataset, as_of, rules, minimums)
