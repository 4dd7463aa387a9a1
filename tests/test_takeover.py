"""Tests for bootstrapping from the JSON documents of earlier runs. All documents are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pytest

from adfunnel.plans import archive
from adfunnel.plans.daily import compact_history
from adfunnel.plans.monthly import read_monthly
from adfunnel.plans.past_reviews import replay_reviews
from adfunnel.plans.refresh import refresh_all
from adfunnel.plans.tables import MONTHLY_HISTORY
from adfunnel.queries import refreshes
from tests.support import (
    AS_OF,
    DAY,
    utc_timestamp,
    spend_row,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
    week_row,
    write_sources,
)
from tests.test_refresh import (
    MIN_ROW_COUNTS,
    RULES,
    SimulatedCrash,
    CrashingStore,
    restore_document,
    make_two_campaign_visits,
)

OLD = "2025-12-02T03:00:00+00:00"
NEW = "2026-08-22T07:41:09+00:00"
FUNNEL_SUMMARY = {"pty": {"Display": {"dau": 9, "save": 4, "totalLead": 5}}}
DOCUMENTS = {
    "live": {"generated_at": OLD, "summary": FUNNEL_SUMMARY},
    "monthly": {
        "monthly_summary": {"2025-11": FUNNEL_SUMMARY},
        "spend_by_month": {"2025-10": {"old": {"spend": 7}}},
    },
    "daily": {
        "last_day": "2026-08-20",
        "daily_summary": {"2025-12-01": FUNNEL_SUMMARY},
    },
    "segment": {
        "veh": {
            "week_ending": "2025-11-30",
            "generated_at": OLD,
            "segments": [{"total_leads": 3}],
        }
    },
}


def make_daily_visits(day, num_campaigns=50, loaded_at=None) -> list:
    """Build visits across four verticals, with 100 clients and one lead per campaign, to pass the default quality checks."""
    categories = ["1010", "2010", "3010", "6010"]
    return [
        visit(
            f"c{n}",
            touch(categories[k % 4], leads=int(n == 0)),
            day=day,
            campaign=f"k{k}",
            loaded=loaded_at,
        )
        for k in range(num_campaigns)
        for n in range(100)
    ]


def write_document(store, kind, body: str) -> Path:
    path = Path(archive.get_document_path(store, kind))
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(body)
    return path


def test_refresh_bootstraps_history_from_documents_only(spark, tmp_path):
    location = write_sources(
        spark,
        tmp_path,
        visits=[
            *make_daily_visits(DAY),
            visit(day=date(2025, 12, 1)),
            visit("c", touch(leads=2), day=date(2025, 12, 2)),
        ],
        spend=[spend_row(10, f"k{k}") for k in range(20)],
        effectiveness=[week_row(f"s{n}") for n in range(10)],
        stored_snapshots=[
            (n, kind, json.dumps(body))
            for n, (kind, body) in enumerate(DOCUMENTS.items())
        ],
    )
    assert collect_sorted_rows(refreshes.refresh_from_documents(spark, location)) == [
        ("daily", "2025-12-01", "written", NEW, 1, 5, 0, 0, 0),
        ("daily", "2025-12-02", "written", NEW, 8, 2, 0, 0, 0),
        ("daily", "2026-08-12", "written", NEW, 8, 50, 0, 0, 200),
        ("live", "rolling", "written", NEW, 8, 50, 4, 50, 200),
        ("monthly", "2025-10", "written", NEW, 0, 0, 0, 0, 7),
        ("monthly", "2025-11", "written", NEW, 1, 5, 0, 0, 0),
        ("monthly", "2026-08", "written", NEW, 8, 50, 0, 50, 200),
        ("segment", "pty", "written", NEW, 10, 100, 0, 0, 0),
        ("segment", "veh", "written", OLD, 1, 3, 0, 0, 0),
    ]


def test_refresh_and_compaction_preserve_imported_periods_and_unknown_keys(
    spark, store
):
    extra_fields = {"remark": ["kept", 1.5, 2**70, True, None, {"a,": []}]}
    summary = {"pty": {"Display": {"dau": 9, "save": 4} | extra_fields}, "pets": {}}
    documents = {
        "monthly": extra_fields
        | {
            "monthly_summary": {"2025-11": summary, "2026-08": summary},
            "monthly_campaigns": None,
        },
        "daily": extra_fields
        | {
            "daily_summary": {
                "2026-07-01": summary,
                "no date": summary,
                "2026-07-02": None,
            }
        },
    }
    documents["monthly"]["spend_by_month"] = {
        "2025-10": {},
        "2026-08": {"gone": extra_fields},
    }
    documents["daily"]["spend_by_day"] = {
        day: {"old": extra_fields, "spring": extra_fields}
        for day in ("2026-07-01", "2026-08-12")
    }
    paths = {
        kind: write_document(store, kind, json.dumps(document, indent=1))
        for kind, document in documents.items()
    }
    next_day = DAY + timedelta(days=1)
    sources = create_sources(
        spark,
        visits=make_two_campaign_visits() + make_two_campaign_visits(next_day),
        spend=[spend_row(5)],
    )
    for as_of in (DAY, next_day):
        refresh_all(
            sources,
            store,
            as_of,
            RULES,
            minimums=MIN_ROW_COUNTS,
            generated_at=datetime.fromisoformat(NEW),
        )
        compact_history(store, as_of)

    monthly_doc, daily_doc = (json.loads(path.read_bytes()) for path in paths.values())
    expected_metrics = {"dau": 1, "adview": 0, "lead": 1, "totalLead": 2}
    assert monthly_doc["monthly_summary"].pop("2026-08")["pty"][
        "Display"
    ] == expected_metrics | {"save": 0, "totalLead": 4}
    assert all(
        daily_doc["daily_summary"].pop(str(day))["pty"]["Display"] == expected_metrics
        for day in (DAY, next_day)
    )
    expected_spend = {"spring": {"lead": 1, "spend": 5}}
    expected_campaign = ["spring", "Display", 1, 0, 1, 4]
    assert monthly_doc == extra_fields | {
        "generated_at": NEW,
        "current_month": "2026-08",
        "current_month_through": "2026-08-13",
        "monthly_summary": {"2025-11": summary},
        "monthly_campaigns": {
            "2026-08": dict.fromkeys(RULES.verticals, []) | {"pty": [expected_campaign]}
        },
        "spend_by_month": {"2025-10": {}, "2026-08": expected_spend},
    }
    documents["daily"]["spend_by_day"]["2026-08-12"] |= expected_spend
    assert daily_doc == documents["daily"] | {
        "generated_at": NEW,
        "history_start": "2026-07-01",
        "last_day": "2026-08-13",
    }


def test_malformed_document_fails_its_stage_and_skips_later_stages_without_overwriting(
    spark, store
):
    original_bodies = {
        "monthly": '{"monthly_summary": {',
        "daily": json.dumps(DOCUMENTS["daily"]),
    }
    paths = {
        kind: write_document(store, kind, body)
        for kind, body in original_bodies.items()
    }
    sources = create_sources(
        spark, visits=make_two_campaign_visits(), spend=[spend_row(5)]
    )
    started_at = datetime.now(UTC)
    reports = refresh_all(sources, store, AS_OF, RULES, minimums=MIN_ROW_COUNTS)
    assert [report.status for report in reports] == [
        "written",
        "failed",
        "not_run",
        "not_run",
    ]
    assert {kind: path.read_text() for kind, path in paths.items()} == original_bodies
    generated_at = json.loads(
        Path(archive.get_document_path(store, "live")).read_bytes()
    )["generated_at"]
    assert abs(datetime.fromisoformat(generated_at) - started_at) < timedelta(minutes=1)


def test_restored_documents_are_merged_after_empty_bootstrap(spark, store):
    path = write_document(store, "monthly", "{}")
    archive.bootstrap_from_document(store, "monthly")
    first = {
        "monthly_summary": {"2025-10": FUNNEL_SUMMARY, "2025-11": FUNNEL_SUMMARY},
        "remark": [1, 2],
        "current_month": "2025-11",
    }
    second = {
        "monthly_summary": {"2025-11": {"veh": {"Display": {}}}},
        "remark": {"a": 3},
    }
    for document in (first, second):
        restore_document(store, "monthly", document)
    archive.export_if_changed(
        store, "monthly", AS_OF, generated_at=datetime.fromisoformat(NEW)
    )
    added_fields = {"generated_at": NEW, "monthly_campaigns": {}, "spend_by_month": {}}
    merged_summary = first["monthly_summary"] | second["monthly_summary"]
    assert json.loads(path.read_bytes()) == second | added_fields | {
        "monthly_summary": merged_summary
    }
    assert collect_sorted_rows(read_monthly(store).summary, "month", "vertical") == [
        ("2025-10", "pty"),
        ("2025-11", "veh"),
    ]


def test_interrupted_bootstrap_exports_nothing_and_can_be_retried(store):
    path = write_document(store, "monthly", json.dumps(DOCUMENTS["monthly"]))
    with pytest.raises(SimulatedCrash):
        archive.bootstrap_from_document(
            CrashingStore(store, MONTHLY_HISTORY.tables[2]), "monthly"
        )
    archive.export_if_changed(store, "monthly", AS_OF)
    archive.bootstrap_from_document(store, "monthly")
    assert json.loads(path.read_text()) == DOCUMENTS["monthly"]
    assert collect_sorted_rows(read_monthly(store).spend) == [
        ("2025-10", "old", None, 7)
    ]


def test_month_close_runs_only_on_first_two_days_of_next_month(spark, tmp_path):
    july_30 = date(2026, 7, 30)
    july_31 = date(2026, 7, 31)
    august_1 = date(2026, 8, 1)
    visits = (
        make_daily_visits(july_30, 10)
        + make_daily_visits(july_31, 10)
        + make_daily_visits(august_1, 1)
    )
    visits += make_daily_visits(
        july_31, 10, utc_timestamp(august_1, 40)
    ) + make_daily_visits(august_1, 10, utc_timestamp(august_1, 40))
    summary_df = refreshes.close_month(
        spark, write_sources(spark, tmp_path, visits=visits)
    ).filter("section = 'summary'")
    assert collect_sorted_rows(
        summary_df.groupBy("as_of", "month", "status").sum("users", "total_leads")
    ) == [
        (july_31, "2026-07", "written", 400, 10),
        (august_1, "2026-07", "written", 400, 20),
        (date(2026, 8, 2), "2026-07", "written", 400, 20),
        (date(2026, 8, 3), "2026-07", "kept", 400, 20),
        (date(2026, 8, 3), "2026-08", "written", 400, 11),
    ]


def test_replay_reviews_pairs_each_daily_document_with_preceding_snapshots(spark):
    day_summary = {
        "pty": {"Display": {"dau": 30, "lead": 3}, "Paid Search": {"dau": 10}},
        "pets": {"Display": {"dau": 1}},
    }
    spend = {"big": {"lead": 4, "spend": 80}, "null": {"spend": 20}}
    campaign_rows = [["big", "Display", 60, 0, 0, 0, 5]] * 2 + [
        [None, "Display", 99, 0, 0, 0, 50],
        ["ghost", "Display", 0],
    ]
    live = {
        "campaigns": {"pty": campaign_rows, "pets": [["big", "Display", 900]]},
        "spend_last30": spend,
    }
    campaigns_by_month = {
        month: {"pty": [["big", "Display", 50, 0, 0, 1]]}
        for month in ("2025-12", "2026-01", "2026-02")
    }
    monthly = {
        "monthly_campaigns": campaigns_by_month,
        "spend_by_month": dict.fromkeys(campaigns_by_month, spend),
    }
    daily = {
        "daily_summary": {"2025-12-31": day_summary, "2026-02-01": day_summary},
        "spend_by_day": {"2026-02-01": spend},
    }
    snapshots = [
        ("daily", daily),
        ("live", live),
        ("monthly", monthly),
        ("live", None),
        ("daily", daily),
        ("live", {}),
    ]
    snapshots_df = table(
        spark,
        "stored_snapshots",
        [(n, kind, json.dumps(body)) for n, (kind, body) in enumerate(snapshots)],
    )
    december_31 = date(2025, 12, 31)
    february_1 = date(2026, 2, 1)
    rows = collect_sorted_rows(
        replay_reviews(snapshots_df, ["2025-12", "2026-02", "rolling", "ytd"])
    )
    assert {(row[1], row[4], row[5]) for row in rows} == {
        (date(2026, 2, 2), "pty", 0.075)
    }
    assert {row[6:] for row in rows if row[0] == 0} == {(None,) * 4}
    assert [(*row[2:4], *row[6:]) for row in rows if row[0] == 4] == [
        ("2025-12", december_31, None, None, None, None),
        ("2026-02", february_1, 80, 4, 20, None),
        ("rolling", february_1, 100, 4, 25, 8),
        ("ytd", february_1, 80, 4, 20, 80),
    ]
