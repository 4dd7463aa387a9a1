"""Test that a month's three tables and its through-date are committed atomically, wherever a run fails."""

from contextlib import suppress
from datetime import date
from functools import partial
from pathlib import Path
from shutil import copytree

import pytest

from adfunnel.plans import monthly
from adfunnel.plans.tables import MONTHLY_HISTORY
from adfunnel.queries.refreshes import SimulatedFailure, PartialWriteStore
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from tests.support import (
    spend_row,
    get_file_mtimes,
    collect_sorted_rows,
    create_sources,
)
from tests.test_refresh import (
    JULY_END,
    MIN_ROW_COUNTS,
    RULES,
    SimulatedCrash,
    CrashingStore,
    make_two_campaign_visits,
)

JUNE = date(2026, 6, 5)
FIRST_RUN = date(2026, 7, 30)
AUGUST = date(2026, 8, 2)
JOB_KWARGS = {"rules": RULES, "minimums": MIN_ROW_COUNTS["monthly"]}
JOBS = {
    "refresh": partial(monthly.refresh_month, as_of=JULY_END, **JOB_KWARGS),
    "close": partial(monthly.close_months, as_of=AUGUST, closing_days=2, **JOB_KWARGS),
    "backfill": partial(monthly.backfill_months, months=["2026-07"], **JOB_KWARGS),
}
INITIAL_STATE = ([("2026-06", 2, 1, 1), ("2026-07", 2, 1, 5)], "2026-07-30")
EXPECTED_STATES = {
    "refresh": ([("2026-06", 2, 1, 1), ("2026-07", 4, 1, 12)], "2026-07-31"),
    "close": (
        [("2026-06", 2, 1, 1), ("2026-07", 4, 1, 12), ("2026-08", 2, 1, 0)],
        "2026-08-02",
    ),
    "backfill": ([("2026-06", 2, 1, 1), ("2026-07", 4, 1, 12)], "2026-07-30"),
}


def read_monthly_state(store: Store) -> tuple:
    checksums_df = monthly.read_monthly(store).checksums("month")
    through_date = store.progress("monthly")["current_month_through"]
    return (
        collect_sorted_rows(
            checksums_df, "month", "total_leads", "campaign_rows", "spend"
        ),
        through_date,
    )


@pytest.fixture(scope="module")
def sources(spark):
    visits = [
        row
        for day in (JUNE, FIRST_RUN, JULY_END, AUGUST)
        for row in make_two_campaign_visits(day)
    ]
    return create_sources(
        spark,
        visits=visits,
        spend=[
            spend_row(1, day=JUNE),
            spend_row(5, day=FIRST_RUN),
            spend_row(7, day=JULY_END),
        ],
    )


@pytest.fixture(scope="module")
def history(spark, sources, tmp_path_factory) -> str:
    store = Store(spark, str(tmp_path_factory.mktemp("history")))
    monthly.backfill_months(sources, store, ["2026-06"], **JOB_KWARGS)
    monthly.refresh_month(sources, store, FIRST_RUN, **JOB_KWARGS)
    return store.root


@pytest.mark.parametrize("job", JOBS)
def test_failed_write_preserves_previous_state_and_rerun_commits(
    spark, sources, history, tmp_path, job
):
    def fail_and_rerun(table) -> tuple:
        store = Store(
            spark,
            str(copytree(history, tmp_path / (table.name if table else "record"))),
        )
        with pytest.raises((SimulatedFailure, SimulatedCrash)):
            JOBS[job](
                sources,
                (
                    PartialWriteStore(spark, store.root, table)
                    if table
                    else CrashingStore(store)
                ),
            )
        state_after_failure = read_monthly_state(store)
        JOBS[job](sources, store)
        return state_after_failure, read_monthly_state(store)

    failure_points = (
        [*MONTHLY_HISTORY.tables, None]
        if job == "close"
        else MONTHLY_HISTORY.tables[2:]
    )
    for states in run_concurrently(
        spark, [partial(fail_and_rerun, table) for table in failure_points]
    ):
        assert states == (INITIAL_STATE, EXPECTED_STATES[job])


def test_uncommitted_files_are_ignored_and_other_partitions_are_untouched(
    spark, sources, history, store
):
    copytree(history, store.root)
    june_mtimes = {
        name: get_file_mtimes(store.path(name, "month=2026-06"))
        for name in MONTHLY_HISTORY.schemas
    }
    spend_snapshot_df = monthly.read_monthly(store).spend
    with suppress(SimulatedCrash):
        JOBS["refresh"](sources, CrashingStore(store))
    # Simulate a Parquet file truncated mid-write.
    Path(
        store.path("monthly_spend", "month=2026-07", "slot=b", "part-9.parquet")
    ).write_bytes(b"PAR1")
    assert read_monthly_state(store) == INITIAL_STATE

    JOBS["refresh"](sources.overriding(spend=sources.read("spend").limit(0)), store)
    assert read_monthly_state(store) == (
        [("2026-06", 2, 1, 1), ("2026-07", 4, 1, 0)],
        "2026-07-31",
    )
    assert collect_sorted_rows(spend_snapshot_df, "spend") == [(1,), (5,)]
    assert all(
        mtimes and get_file_mtimes(store.path(name, "month=2026-06")) == mtimes
        for name, mtimes in june_mtimes.items()
    )
