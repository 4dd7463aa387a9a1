"""Refresh the weekly segment demand tables."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from adfunnel.config import (
    FUNNEL_RULES,
    MINIMUM_ROWS,
    PROPERTY_SEGMENT_RULES,
    FunnelRules,
    SegmentRules,
)
from adfunnel.documents.layout import SEGMENT
from adfunnel.operators import attribution, demand, listings
from adfunnel.operators.periods import week_window
from adfunnel.operators.quality import SKIPPED, WRITTEN
from adfunnel.plans.outcome import Outcome, check_table_sizes
from adfunnel.plans.tables import SEGMENT_TOTALS, SEGMENTS
from adfunnel.session import materialize, run_concurrently
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def read_effectiveness_week(sources: Sources, week_ending: date | None) -> DataFrame:
    """Read one week of upstream supply and demand metrics."""
    return sources.read("effectiveness").filter(col("week_ending") == week_ending)


def count_weekly_ad_leads(
    sources: Sources,
    week_ending: date | None,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    rules: FunnelRules = FUNNEL_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the week's paid leads by listing and the visit columns in `by`. Empty if `week_ending` is None."""
    leads, visits = (
        week_window(df, week_ending) if week_ending else df.filter(lit(False))
        for df in (sources.read("leads"), sources.visits())
    )
    attributed = attribution.attribute_leads(
        leads, visits, segment_rules, rules.channels, by
    )
    return attribution.count_leads_per_ad(attributed, by)


def aggregate_leads_by_segment(
    sources: Sources,
    ad_leads: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign listings with leads to segments and sum the leads per segment."""
    ads = attribution.join_ads_with_leads(sources.read("ads"), ad_leads)
    tiered = listings.build_tiered_ads(
        ads, sources.read("price_tiers"), sources.read("legacy_tiers"), rules
    )
    segmented = listings.assign_segments(
        tiered, listings.count_primary_listings(sources.read("primary_ads")), rules
    )
    return attribution.count_segment_leads(segmented, by)


def write_segments(
    store: Store,
    segments: DataFrame,
    grand_totals: DataFrame,
    weeks: Mapping[str, date],
) -> None:
    """Overwrite the segment and grand total partitions for only the verticals in `weeks`.

    Their week checkpoints are cleared during the write, so partially written tables are never treated as up to date.
    """
    progress = store.progress(SEGMENT)
    stored_weeks = progress.get("weeks", {})
    published = [name for name in progress.get("published", []) if name not in weeks]
    store.record(
        SEGMENT, weeks=stored_weeks | dict.fromkeys(weeks), published=published
    )
    tables = {SEGMENTS: segments, SEGMENT_TOTALS: grand_totals}
    run_concurrently(
        store.spark,
        [partial(store.replace_partitions, *pair, weeks) for pair in tables.items()],
    )
    store.record(SEGMENT, weeks=stored_weeks | weeks, exported=False)


def skip_if_already_stored(
    store: Store, vertical: str, week_ending: date
) -> Outcome | None:
    """Return a skipped outcome if the vertical's stored week is `week_ending`, otherwise None."""
    if (
        store.progress(SEGMENT).get("weeks", {}).get(vertical)
        != week_ending.isoformat()
    ):
        return None
    return Outcome(SKIPPED, f"the week ending {week_ending} is already stored")


def refresh_segments(
    sources: Sources,
    store: Store,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    rules: FunnelRules = FUNNEL_RULES,
    minimums: Mapping[str, int] = MINIMUM_ROWS[SEGMENT],
) -> Outcome:
    """Rebuild one vertical's segments if the latest upstream week differs from the stored week.

    On most days the weeks match, so neither visits nor leads are read. An older week also triggers a rebuild,
    because upstream may roll back a bad week.
    """
    vertical = segment_rules.vertical
    week_ending = demand.get_latest_week(sources.read("effectiveness"))
    if week_ending is None:
        return Outcome(SKIPPED, "upstream has no week")
    if skip_outcome := skip_if_already_stored(store, vertical, week_ending):
        return skip_outcome

    effectiveness = read_effectiveness_week(sources, week_ending)
    outcome = check_table_sizes({"effectiveness": effectiveness}, minimums)
    if outcome.status == WRITTEN:
        ad_leads = count_weekly_ad_leads(sources, week_ending, segment_rules, rules)
        paid_leads = materialize(
            aggregate_leads_by_segment(sources, ad_leads, segment_rules).drop("ads")
        )
        segments = demand.compute_segment_demand(effectiveness, paid_leads).withColumn(
            "vertical", lit(vertical)
        )
        grand_total = demand.compute_segment_total(
            effectiveness, paid_leads
        ).withColumn("vertical", lit(vertical))
        write_segments(store, segments, grand_total, {vertical: week_ending})
    return outcome
