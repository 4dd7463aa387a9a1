import json
from dataclasses import replace
from datetime import date, timedelta
from pathlib import Path

import pytest

from adfunnel.config import FunnelRules, get_run_timestamp
from adfunnel.functions.dates import DateRange
from adfunnel.operators import diagnosis
from adfunnel.operators.quality import audit_daily_loads
from adfunnel.plans import archive, daily, live, monthly, segments
from adfunnel.plans.dashboard import UndiagnosedCampaignsError, publish_dashboard
from adfunnel.plans.datasets import read_attributed_touches
from adfunnel.plans.refresh import refresh_all
from adfunnel.plans.review import Review
from adfunnel.plans.tables import (
    DAILY_SPEND,
    DAILY_SUMMARY,
    LIVE_TABLES,
    SEGMENT_TOTALS,
    SEGMENTS,
)
from adfunnel.sources.store import Store
from tests.support import (
    AS_OF,
    DAY,
    utc_timestamp,
    spend_row,
    get_file_mtimes,
    collect_as_dict,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
    week_row,
)

RULES = FunnelRules(min_campaign_users=1, history_start=date(2026, 7, 1))
MIN_ROW_COUNTS = {
    "live": {"funnel": 1, "campaigns": 2, "spend": 1},
    "monthly": {"funnel": 1, "campaigns": 2},
    "segment": {"effectiveness": 1},
}
JULY_END = date(2026, 7, 31)


class SimulatedCrash(Exception):
    pass


class CrashingStore(Store):
    """Store that raises when writing the given table, or when recording progress if no table is given."""

    def __init__(self, store: Store, failing_table=None):
        super().__init__(store.spark, store.root)
        self.doomed = failing_table

    def _overwrite(self, table, *args):
        if table == self.doomed:
            raise SimulatedCrash
        super()._overwrite(table, *args)

    def record(self, job, **values):
        if self.doomed is None:
            raise SimulatedCrash
        super().record(job, **values)


def make_two_campaign_visits(day=DAY) -> list:
    """Return just enough visits to pass the row count checks, which also count unreported verticals."""
    return [
        visit("a", touch(leads=2, saves=1), day=day),
        visit("b", touch("7010"), day=day),
    ]


def restore_document(store, kind, document) -> None:
    archive.restore_from_archive(
        store,
        table(store.spark, "stored_snapshots", [(1, kind, json.dumps(document))]),
        kind,
    )


def restore_save_counts(store) -> None:
    summary = {"pty": {"Display": {"save": 40}}, "veh": {"Display": {"save": 50}}}
    restore_document(
        store,
        "live",
        {"summary": summary, "campaigns": {"gds": [["spring", "Display", 1, 30]]}},
    )


def read_save_counts(store) -> list:
    return collect_sorted_rows(
        live.read_live(store).stacked().filter("save_users > 0"),
        "section",
        "vertical",
        "save_users",
    )


def test_live_refresh_with_too_few_rows_writes_nothing_and_reports_counts(spark, store):
    restore_save_counts(store)
    mtimes_before = get_file_mtimes(store.root)
    sources = create_sources(spark, visits=[visit()], spend=[spend_row(5)])
    outcome = live.refresh_live(sources, store, AS_OF, RULES, MIN_ROW_COUNTS["live"])
    assert outcome == (
        "failed",
        "too few rows: funnel 1 (needs 1), campaigns 1 (needs 2), spend 1 (needs 1)",
    )
    assert get_file_mtimes(store.root) == mtimes_before


def test_save_counts_persist_across_crash_and_reruns_and_can_be_recomputed(
    spark, store
):
    sources = create_sources(
        spark, visits=make_two_campaign_visits(), spend=[spend_row(5)]
    )
    restore_save_counts(store)
    counts_before = read_save_counts(store)
    with pytest.raises(SimulatedCrash):
        live.refresh_live(
            sources,
            CrashingStore(store, LIVE_TABLES[1]),
            AS_OF,
            RULES,
            MIN_ROW_COUNTS["live"],
        )
    assert read_save_counts(store) == counts_before
    for _ in range(2):
        live.refresh_live(sources, store, AS_OF, RULES, MIN_ROW_COUNTS["live"])
        assert read_save_counts(store) == [
            ("campaign", "pty", 30),
            ("summary", "pty", 40),
        ]
    live.refresh_live(
        sources, store, AS_OF, RULES, MIN_ROW_COUNTS["live"], recount_saves=True
    )
    assert read_save_counts(store) == [("campaign", "pty", 1), ("summary", "pty", 1)]


def test_monthly_refresh_overwrites_only_target_partition(spark, store):
    restore_document(
        store,
        "monthly",
        {
            "spend_by_month": {
                month: {"old": {"spend": 1}} for month in ("2026-07", "2026-08")
            }
        },
    )
    july_mtimes = get_file_mtimes(store.path("monthly_spend", "month=2026-07"))
    sources = create_sources(
        spark, visits=make_two_campaign_visits() + make_two_campaign_visits(JULY_END)
    )
    assert (
        monthly.refresh_month(
            sources, store, AS_OF, RULES, MIN_ROW_COUNTS["monthly"]
        ).status
        == "written"
    )
    checksums_df = monthly.read_monthly(store).checksums("month")
    row_counts = collect_sorted_rows(
        checksums_df, "month", "cells", "campaign_rows", "spend_rows"
    )
    assert row_counts == [("2026-07", 0, 0, 1), ("2026-08", 8, 1, 0)]
    assert get_file_mtimes(store.path("monthly_spend", "month=2026-07")) == july_mtimes
    assert store.progress("monthly")["current_month_through"] == "2026-08-22"


def test_refresh_on_first_of_month_fails_unless_previous_month_can_be_closed(
    spark, store
):
    sources = create_sources(spark, visits=make_two_campaign_visits(JULY_END))
    month_start = date(2026, 8, 1)
    assert (
        monthly.refresh_month(
            sources, store, month_start, RULES, MIN_ROW_COUNTS["monthly"]
        ).status
        == "failed"
    )
    closing_rules = replace(RULES, closing_days=2)
    assert (
        monthly.refresh_month(
            sources, store, month_start, closing_rules, MIN_ROW_COUNTS["monthly"]
        ).status
        == "skipped"
    )
    assert collect_sorted_rows(
        monthly.read_monthly(store).campaigns, "month", "total_leads"
    ) == [("2026-07", 2)]


def test_backfill_validates_each_requested_month_independently(spark, store):
    visits = (
        make_two_campaign_visits(date(2026, 5, 31))
        + make_two_campaign_visits(date(2026, 6, 1))
        + [visit(day=JULY_END)]
    )
    months = ["2026-05", "2026-07"]
    outcomes = monthly.backfill_months(
        create_sources(spark, visits=visits),
        store,
        months,
        RULES,
        MIN_ROW_COUNTS["monthly"],
    )
    assert [outcomes[month].status for month in months] == ["written", "failed"]
    assert collect_sorted_rows(
        monthly.read_monthly(store).checksums("month"), "month"
    ) == [("2026-05",)]


def test_daily_loads_distinguish_source_lag_from_gaps_and_match_audit(spark, store):
    run_range = DateRange(date(2026, 7, 1), date(2026, 7, 6))
    days = [run_range.first + timedelta(days=n) for n in range(run_range.days)]
    visits = [
        visit("early", day=days[1], loaded=utc_timestamp(days[1], 3)),
        visit("behind the cursor", day=days[1]),
        visit("after an outage", day=days[2], loaded=utc_timestamp(days[4], 1)),
        visit("unreported", touch("7010"), day=days[4]),
    ]
    sources = create_sources(spark, visits=visits)
    run_results = []
    for as_of in days:
        outcome = daily.append_days(
            sources.as_loaded_by(get_run_timestamp(as_of)), store, as_of, RULES
        )
        run_results.append((as_of, outcome.status, daily.get_day_cursor(store)))
    assert [run[1] for run in run_results] == [
        "skipped",
        "written",
        "skipped",
        "failed",
        "written",
        "written",
    ]
    assert [run[2] for run in run_results] == [
        None,
        days[1],
        days[1],
        days[1],
        days[2],
        days[2],
    ]
    audit_df = audit_daily_loads(read_attributed_touches(sources), run_range)
    assert (
        collect_sorted_rows(audit_df, "run_date", "status", "last_day") == run_results
    )
    assert collect_as_dict(
        daily.read_daily(store).checksums("date"), "date", "user_cell_sum"
    ) == {days[1]: 1, days[2]: 1}
    assert daily.append_days(sources, store, days[2], RULES).reason.startswith(
        "up to date"
    )


def test_spend_ahead_of_the_cursor_is_upserted_and_never_deleted(spark, store):
    next_day = DAY + timedelta(days=1)
    early_spend = [
        spend_row(5, campaign, next_day, loaded=utc_timestamp(next_day, 1))
        for campaign in (None, "refunded")
    ]
    spend = [
        *early_spend,
        spend_row(2, None, next_day),
        spend_row(-5, "refunded", next_day),
    ]
    sources = create_sources(spark, visits=[visit(), visit(day=next_day)], spend=spend)
    for as_of in (next_day, AS_OF):
        daily.append_days(
            sources.as_loaded_by(get_run_timestamp(as_of)), store, as_of, RULES
        )
    assert collect_as_dict(daily.read_daily(store).spend, "campaign", "spend") == {
        None: 7,
        "refunded": 5,
    }


@pytest.mark.parametrize(
    "doomed",
    [DAILY_SPEND.stored, DAILY_SUMMARY.stored, None],
    ids=["spend", "summary", "progress"],
)
def test_interrupted_daily_load_recovers_on_next_run(spark, store, doomed):
    days = [JULY_END - timedelta(days=1), JULY_END, DAY]
    sources = create_sources(
        spark,
        visits=[visit(day=day) for day in days],
        spend=[spend_row(5, day=day) for day in days],
    )
    daily.append_days(sources, store, days[0], RULES)
    with pytest.raises(SimulatedCrash):
        daily.append_days(sources, CrashingStore(store, doomed), AS_OF, RULES)
    assert daily.get_day_cursor(store) == days[0]
    daily.append_days(sources, store, AS_OF, RULES)
    assert collect_sorted_rows(
        daily.read_daily(store).checksums("date"), "date", "cells", "spend"
    ) == [(day, 8, 5) for day in days]


def test_restored_cursor_is_capped_at_last_day_with_data(store):
    restore_document(
        store,
        "daily",
        {
            "daily_summary": {"2026-07-31": {"pty": {"Display": {}}}},
            "last_day": "2026-08-01",
        },
    )
    assert daily.get_day_cursor(store) == JULY_END


def test_merge_recomputes_only_days_with_late_visits_and_is_idempotent(spark, store):
    on_time_visits = [visit(day=JULY_END), visit(day=DAY), visit(day=date(2026, 8, 1))]
    daily.merge_late_days(
        create_sources(spark, visits=on_time_visits), store, AS_OF, RULES
    )
    unaffected_partition = store.path(
        "daily_summary", "month=2026-08", "day=2026-08-01"
    )
    mtimes_before = get_file_mtimes(unaffected_partition)
    # Omit the other days' visits from the source so that recomputing those days would be detected.
    sources = create_sources(
        spark,
        visits=[
            on_time_visits[1],
            *(visit(client, loaded=utc_timestamp(AS_OF)) for client in "cd"),
        ],
    )
    assert daily.merge_late_days(sources, store, AS_OF, RULES).status == "written"
    users_by_day = collect_as_dict(
        daily.read_daily(store).checksums("date"), "date", "user_cell_sum"
    )
    assert users_by_day == {JULY_END: 1, date(2026, 8, 1): 1, DAY: 2}
    assert mtimes_before and get_file_mtimes(unaffected_partition) == mtimes_before
    mtimes_after_merge = get_file_mtimes(store.root)
    assert daily.merge_late_days(sources, store, AS_OF, RULES).status == "skipped"
    assert get_file_mtimes(store.root) == mtimes_after_merge


def test_merge_includes_future_dated_visit_once_its_date_is_reached(spark, store):
    sources = create_sources(
        spark,
        visits=[visit(day=JULY_END), visit(day=DAY, loaded=utc_timestamp(JULY_END))],
    )
    for as_of in (JULY_END, AS_OF):
        daily.merge_late_days(sources, store, as_of, RULES)
    assert collect_sorted_rows(daily.read_daily(store).checksums("date"), "date") == [
        (JULY_END,),
        (DAY,),
    ]


def test_segment_refresh_runs_when_week_changes_and_preserves_other_verticals(
    spark, store
):
    def run_refresh(week, num_rows=10, **overrides):
        sources = create_sources(
            spark, effectiveness=[week_row(f"s{n}", week) for n in range(num_rows)]
        )
        return segments.refresh_segments(sources.overriding(**overrides), store).status

    restore_document(
        store,
        "segment",
        {"veh": {"week_ending": "2026-01-04", "segments": [{}], "grand_total": {}}},
    )
    assert [
        run_refresh(DAY, num_rows=0),
        run_refresh(DAY, num_rows=9),
        run_refresh(DAY),
    ] == ["skipped", "failed", "written"]
    mtimes_after_write = get_file_mtimes(store.root)
    assert (
        run_refresh(DAY, visits=None, leads=None) == "skipped"
        and get_file_mtimes(store.root) == mtimes_after_write
    )
    assert run_refresh(JULY_END) == "written"
    assert collect_as_dict(store.read(SEGMENT_TOTALS), "vertical", "week_ending") == {
        "pty": JULY_END,
        "veh": date(2026, 1, 4),
    }
    assert store.read(SEGMENTS).count() == 11


def test_failed_stage_blocks_downstream_stages_and_preserves_upstream_output(
    spark, store
):
    sources = create_sources(
        spark,
        visits=make_two_campaign_visits(JULY_END),
        spend=[spend_row(5)],
        effectiveness=[week_row("s")],
    )
    reports = refresh_all(sources, store, AS_OF, RULES, minimums=MIN_ROW_COUNTS)
    assert [(report.status, report.stored_rows) for report in reports] == [
        ("written", 8),
        ("failed", 0),
        ("not_run", 0),
        ("not_run", 0),
    ]
    assert [path.name for path in get_file_mtimes(store.path("documents"))] == [
        "live.json"
    ]


def test_year_rollover_closes_december_and_resets_year_to_date(spark, store):
    year_end = date(2026, 12, 31)
    year_start = date(2027, 1, 1)
    sources = create_sources(
        spark,
        visits=make_two_campaign_visits(year_end)
        + make_two_campaign_visits(year_start),
        spend=[spend_row(5, day=year_end)],
    )
    refresh_all(
        sources,
        store,
        date(2027, 1, 2),
        replace(RULES, closing_days=2),
        minimums=MIN_ROW_COUNTS,
    )
    review = Review.from_store(sources, store)
    leads_by_period = collect_as_dict(
        review.cards().filter("vertical = 'pty'"), "period", "total_leads"
    )
    assert leads_by_period == {"rolling": 4, "2026-12": 2, "2027-01": 2, "ytd": 2}
    assert collect_as_dict(review.swings, "month", "cr_class") == {
        "2026-12": "unknown",
        "2027-01": "ok",
    }


def test_dashboard_is_published_from_refreshed_store_unless_diagnosis_is_missing(
    spark, store, monkeypatch
):
    sources = create_sources(
        spark,
        visits=[visit(), visit("other", touch("2010"), campaign="autumn")],
        spend=[spend_row(5)],
        effectiveness=[week_row("s")],
        vertical_figures=[("goal", "pty", "2026-H2", "cr", 0.1)],
    )
    assert {
        report.status
        for report in refresh_all(sources, store, AS_OF, RULES, minimums=MIN_ROW_COUNTS)
    } == {"written"}
    documents = {
        path.stem: json.loads(path.read_bytes())
        for path in get_file_mtimes(store.path("documents"))
    }
    assert documents["daily"]["last_day"] == DAY.isoformat() and len(documents) == 4

    def publish():
        review = Review.from_store(sources.overriding(visits=None, spend=None), store)
        return collect_sorted_rows(
            publish_dashboard(review, store.read(SEGMENTS), store)
        )

    with monkeypatch.context() as patch, pytest.raises(
        UndiagnosedCampaignsError, match="spring"
    ):
        patch.delitem(diagnosis.ACTIONS, "no_history")
        publish()
    assert not Path(store.path("dashboard")).exists()
    manifest = publish()
    assert (
        len(manifest) == 36
        and ("campaigns", "pty", 3, None) in manifest
        and ("segments", "pty", 1, 10) in manifest
    )
    assert Path(store.path("dashboard", "details", "vertical=veh")).is_dir()
    assert publish() == manifest
