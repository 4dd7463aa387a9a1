"""Tests for incremental jobs that read only changed dates: the arrival index, client bitmaps and bucketed visits."""

import os
import re
from datetime import date, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from adfunnel.functions.dates import DateRange
from adfunnel.operators import attribution
from adfunnel.plans import daily, live
from adfunnel.plans.datasets import (
    count_datasets,
    daily_timeframe,
    monthly_timeframe,
    rolling_timeframe,
)
from adfunnel.plans.incremental import CLIENT_BITMAPS, CLIENT_NUMBERS, update_bitmaps
from adfunnel.plans.refresh import refresh_all
from adfunnel.plans.visit_buckets import count_bucketed_ad_leads
from adfunnel.queries import segments, segments_sql
from adfunnel.sources.arrivals import get_day_versions
from adfunnel.sources.warehouse import Sources
from tests.support import (
    AS_OF,
    CATEGORIES,
    DAY,
    assert_matches_sql,
    utc_timestamp,
    spend_row,
    get_file_mtimes,
    lead_row,
    collect_as_dict,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
)
from tests.test_physical_plans import get_physical_plan
from tests.test_refresh import (
    JULY_END,
    MIN_ROW_COUNTS,
    RULES,
    SimulatedCrash,
    CrashingStore,
    make_two_campaign_visits,
)

NEXT_DAY = DAY + timedelta(days=1)
HISTORY_RANGE = DateRange(RULES.history_start, AS_OF)


class FakeWarehouse:
    """Date-partitioned source tables whose partitions can be appended to, overwritten or corrupted."""

    def __init__(self, spark, root_dir: Path):
        self.sources = Sources(spark, str(root_dir)).overriding(
            categories=table(spark, "categories", CATEGORIES)
        )

    def deliver(self, table_name: str, rows: list, mode: str = "append") -> None:
        writer = (
            table(self.sources.spark, table_name, rows)
            .coalesce(1)
            .write.option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.sources.path(table_name), mode, partitionBy="date")

    def wreck(self, table_name: str, day: date) -> None:
        """Zero out a partition's files, preserving their sizes and timestamps, so that reading one fails the test."""
        for file in Path(self.sources.path(table_name), f"date={day}").glob(
            "*.parquet"
        ):
            original_stat = file.stat()
            file.write_bytes(bytes(original_stat.st_size))
            os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def warehouse(spark, tmp_path) -> FakeWarehouse:
    return FakeWarehouse(spark, tmp_path / "ware house")


def crowd(day: date, first_client_id: int, num_clients: int = 150) -> list:
    """Build visits with mixed views, saves and leads for clients spanning several bitmap words, plus a null client."""
    categories = ["1010", "2010", "7010"]
    campaigns = ["spring", None]
    identified_visits = [
        visit(
            f"c{n}",
            touch(categories[n % 3], n % 2, n % 5 // 3, n % 7 // 6),
            day=day,
            campaign=campaigns[n // 9 % 2],
        )
        for n in range(first_client_id, first_client_id + num_clients)
    ]
    return [
        *identified_visits,
        identified_visits[0],
        visit(None, touch(leads=3), day=day, campaign="anonymous"),
    ]


def test_arrival_index_reads_only_new_and_rewritten_files(warehouse, store):
    warehouse.deliver("visits", [visit(day=JULY_END), visit(), visit(day=NEXT_DAY)])
    versions_before = get_day_versions(
        warehouse.sources, store, "visits", HISTORY_RANGE
    )
    index_mtimes = get_file_mtimes(store.root)
    warehouse.wreck("visits", JULY_END)
    assert (
        get_day_versions(warehouse.sources, store, "visits", HISTORY_RANGE)
        == versions_before
        and get_file_mtimes(store.root) == index_mtimes
    )

    warehouse.deliver(
        "visits", [visit("corrected, but with its old arrival time")], "overwrite"
    )
    warehouse.deliver("visits", [visit(day=AS_OF)])
    versions_after = get_day_versions(warehouse.sources, store, "visits", HISTORY_RANGE)
    assert {
        day for day in versions_after if versions_after[day] != versions_before.get(day)
    } == {DAY, AS_OF}


def test_late_data_merge_reads_only_partitions_with_new_data(warehouse, store):
    warehouse.deliver("visits", [visit(day=JULY_END), visit()])
    daily.merge_late_days(warehouse.sources, store, AS_OF, RULES)
    warehouse.wreck("visits", JULY_END)
    warehouse.deliver("visits", [visit("late", loaded=utc_timestamp(AS_OF))])
    assert (
        daily.merge_late_days(warehouse.sources, store, AS_OF, RULES).status
        == "written"
    )
    assert collect_as_dict(
        daily.read_daily(store).checksums("date"), "date", "user_cell_sum"
    ) == {JULY_END: 1, DAY: 2}


def test_bitmaps_rebuild_only_changed_days_and_match_full_recompute_at_every_grain(
    spark, warehouse, store
):
    def collect_counts(sources: Sources, **options) -> list:
        timeframes = [
            rolling_timeframe(AS_OF, RULES),
            monthly_timeframe(AS_OF, RULES),
            daily_timeframe(AS_OF, RULES),
        ]
        datasets = count_datasets(
            sources,
            timeframes,
            timeframes[:2],
            (),
            RULES,
            live.get_live_measures(True),
            **options,
        )
        return [
            collect_sorted_rows(datasets[timeframe].stacked())
            for timeframe in timeframes
        ]

    restated_visits = crowd(DAY, 120, 60)
    bot_visit = visit(day=NEXT_DAY, bot=True)
    warehouse.deliver(
        "visits", crowd(JULY_END, 0) + crowd(DAY, 100) + crowd(NEXT_DAY, 50)
    )
    assert (
        update_bitmaps(warehouse.sources, store, HISTORY_RANGE, RULES).count() < 450 / 8
    )
    warehouse.wreck("visits", JULY_END)
    warehouse.deliver(
        "visits", [*restated_visits, bot_visit, *crowd(AS_OF, 200)], "overwrite"
    )

    full_sources = create_sources(
        spark,
        visits=[*crowd(JULY_END, 0), *restated_visits, bot_visit, *crowd(AS_OF, 200)],
    )
    assert collect_counts(warehouse.sources, bitmaps=store) == collect_counts(
        full_sources
    )
    assert store.progress(CLIENT_BITMAPS.name)["last_rebuilt"] == [
        "2026-08-12",
        "2026-08-13",
        "2026-08-22",
    ]
    assert sorted(
        collect_as_dict(store.read(CLIENT_NUMBERS), "client_id", "number").values()
    ) == list(range(350))


def test_incremental_refresh_recovers_from_crash_and_applies_taxonomy_change(
    spark, store
):
    def get_leads_by_vertical() -> dict:
        return collect_as_dict(
            live.read_live(store).summary.filter("users > 0"), "vertical", "total_leads"
        )

    sources = create_sources(
        spark, visits=make_two_campaign_visits(), spend=[spend_row(5)]
    )
    with pytest.raises(SimulatedCrash):
        update_bitmaps(
            sources, CrashingStore(store, CLIENT_BITMAPS.stored), HISTORY_RANGE, RULES
        )
    reports = refresh_all(
        sources, store, AS_OF, RULES, minimums=MIN_ROW_COUNTS, incremental=True
    )
    assert [report.total_leads for report in reports] == [
        2,
        2,
        2,
        0,
    ] and get_leads_by_vertical() == {"pty": 2}

    remapped_sources = sources.overriding(
        categories=table(spark, "categories", [(1010, "veh"), (7010, "gds")])
    )
    live.refresh_live(
        remapped_sources, store, AS_OF, RULES, MIN_ROW_COUNTS["live"], incremental=True
    )
    assert get_leads_by_vertical() == {"veh": 2, "gds": 0}


def test_bucketed_attribution_matches_unbucketed_without_shuffling_join_inputs(
    spark, warehouse, store, many_partitions
):
    visits = [
        visit(day=JULY_END),
        *[visit()] * 3,
        visit(campaign=None),
        visit(None),
        visit("bot", bot=True),
    ]
    leads = [
        lead_row(day=JULY_END),
        lead_row(),
        lead_row(),
        lead_row(ad=None),
        lead_row(None),
        lead_row("bot"),
        lead_row(category=2010),
    ]
    next_batch = {
        "visits": [visit("new", day=NEXT_DAY)],
        "leads": [lead_row("new", 2, NEXT_DAY), lead_row("c", 3, NEXT_DAY)],
    }
    warehouse.deliver("visits", visits)
    warehouse.deliver("leads", leads)
    count_bucketed_ad_leads(warehouse.sources, store, HISTORY_RANGE, buckets=4)
    for table_name, rows in next_batch.items():
        warehouse.wreck(table_name, JULY_END)
        warehouse.deliver(table_name, rows)

    attributed_df = count_bucketed_ad_leads(
        warehouse.sources, store, HISTORY_RANGE, ["campaign"]
    )
    tables = table(spark, "leads", leads + next_batch["leads"]), table(
        spark, "visits", visits + next_batch["visits"]
    )
    expected_df = attribution.count_leads_per_ad(
        attribution.attribute_leads(*tables, visit_columns=["campaign"]), ["campaign"]
    )
    assert collect_sorted_rows(attributed_df) == collect_sorted_rows(expected_df) and (
        "spring",
        1,
        7,
    ) in collect_sorted_rows(expected_df)
    plan = get_physical_plan(attributed_df.select("*"))
    assert (
        plan.count("Bucketed: true") == 4
        and "Bucketed: false" not in plan
        and "SortMergeJoin" in plan
    )
    assert re.findall(r"hashpartitioning\((\w+)", plan) == ["campaign"]
    with pytest.raises(ValueError, match="has 4 buckets"):
        count_bucketed_ad_leads(warehouse.sources, store, HISTORY_RANGE, buckets=8)


def test_high_volume_month_is_joined_in_date_batches(
    spark, store, many_partitions, monkeypatch
):
    monkeypatch.setattr("adfunnel.plans.visit_buckets.JOIN_ROWS", 4)
    days = [DAY + timedelta(n) for n in range(5)]
    sources = create_sources(
        spark,
        visits=[visit(day=day) for day in days] * 2,
        leads=[lead_row(day=day) for day in days],
    )
    attributed_df = count_bucketed_ad_leads(
        sources, store, DateRange.month_to_date(AS_OF), ["date"]
    )
    assert collect_sorted_rows(attributed_df) == [(day, 1, 2) for day in days]
    assert (
        len(
            re.findall(
                r"\(\d+\) SortMergeJoin", get_physical_plan(attributed_df.select("*"))
            )
        )
        == 3
    )


def test_visit_filter_has_low_false_positive_rate(spark, data_dir):
    rates_df = segments.visit_filter_pass_rates(spark, str(data_dir / "sf0.01"))
    assert_matches_sql(
        rates_df.select(rates_df.columns[:3]),
        data_dir / "sf0.01",
        segments_sql.PAID_VISITS_WITH_LEADS,
    )
    paid_count, with_lead_count, shuffled_count = rates_df.agg(
        *map(F.sum, rates_df.columns[1:4])
    ).first()
    assert (
        with_lead_count
        <= shuffled_count
        < with_lead_count + 0.01 * (paid_count - with_lead_count)
    )
