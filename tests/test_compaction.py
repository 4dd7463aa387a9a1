"""Test that compacting the daily history changes the file layout without changing the data."""

from datetime import date, timedelta
from functools import partial
from pathlib import Path
from shutil import copytree

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull

from adfunnel.plans import daily
from adfunnel.plans.tables import DAILY_SPEND
from adfunnel.queries import refreshes, refreshes_sql
from adfunnel.session import run_concurrently
from adfunnel.sources.store import Store
from tests.support import (
    AS_OF,
    DAY,
    assert_matches_sql,
    utc_timestamp,
    spend_row,
    get_file_mtimes,
    collect_sorted_rows,
    create_sources,
    visit,
)
from tests.test_refresh import JULY_END, RULES, SimulatedCrash

DAYS = [date(2026, 7, 1), date(2026, 7, 2), JULY_END, date(2026, 8, 1), DAY]
VISITS = [visit(day=day) for day in DAYS]
SPEND = [
    spend_row(5, campaign, day)
    for day in DAYS
    for campaign in (None, "", "null", " é ")
]


class FailAtStepStore(Store):
    """Store that crashes on the nth `replace` or `record` call. A failed `replace` leaves a partially written table."""

    def __init__(self, store: Store, step: int):
        super().__init__(store.spark, store.root)
        self.steps_left = step

    def replace(self, table, rows):
        self.steps_left -= 1
        super().replace(table, rows if self.steps_left else rows.limit(1))
        if not self.steps_left:
            raise SimulatedCrash

    def record(self, job, **values):
        self.steps_left -= 1
        if not self.steps_left:
            raise SimulatedCrash
        super().record(job, **values)


def content(store: Store) -> list:
    return collect_sorted_rows(daily.read_daily(store).stacked())


def list_data_files(store: Store, *path_parts: str) -> list[Path]:
    return list(Path(store.path(*path_parts)).rglob("*.parquet"))


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory) -> Store:
    store = Store(spark, str(tmp_path_factory.mktemp("history")))
    daily.merge_late_days(create_sources(spark, visits=VISITS), store, AS_OF, RULES)
    daily.append_days(
        create_sources(spark, visits=VISITS, spend=SPEND), store, AS_OF, RULES
    )
    return store


def test_compaction_merges_only_closed_months_and_is_idempotent(history, store):
    copytree(history.root, store.root)
    august_mtimes = get_file_mtimes(store.path("daily_spend", "month=2026-08"))
    assert daily.compact_history(store, AS_OF) == ("written", "compacted 2026-07")
    assert content(store) == content(history) and daily.get_day_cursor(store) == DAY
    assert (
        august_mtimes
        and get_file_mtimes(store.path("daily_spend", "month=2026-08")) == august_mtimes
    )
    for table in ("daily_summary", "daily_spend"):
        assert (
            len(list_data_files(history, table, "month=2026-07"))
            > len(list_data_files(store, table, "month=2026-07"))
            == 1
        )
    assert list_data_files(store, "standby") == []
    compacted_mtimes = get_file_mtimes(store.root)
    assert (
        daily.compact_history(store, AS_OF).status == "skipped"
        and get_file_mtimes(store.root) == compacted_mtimes
    )


def test_crash_at_any_step_does_not_lose_or_duplicate_rows(spark, history, tmp_path):
    expected = collect_sorted_rows(DAILY_SPEND.read(history))

    def crash_and_recover(step: int) -> None:
        store = Store(spark, str(copytree(history.root, tmp_path / str(step))))
        with pytest.raises(SimulatedCrash):
            DAILY_SPEND.compact(FailAtStepStore(store, step), "2026-08")
        assert (
            collect_sorted_rows(DAILY_SPEND.read(store)) == expected
            and DAILY_SPEND.latest_day(store, JULY_END) == JULY_END
        )
        assert DAILY_SPEND.compact(store, "2026-08") == ["2026-07"]
        assert (
            collect_sorted_rows(
                spark.read.parquet(store.path("daily_spend")), *DAILY_SPEND.columns
            )
            == expected
        )
        assert len(list_data_files(store, "daily_spend", "month=2026-07")) == 1

    run_concurrently(spark, [partial(crash_and_recover, step) for step in range(1, 6)])


@pytest.mark.parametrize(
    "as_of", [AS_OF, date(2026, 9, 1)], ids=["beside an open month", "all closed"]
)
def test_compacted_month_supports_restating_and_appending_days(
    spark, history, store, as_of
):
    copytree(history.root, store.root)
    daily.compact_history(store, as_of)
    assert daily.get_day_cursor(store) == DAY
    next_day = DAY + timedelta(days=1)
    visits = [
        *VISITS,
        visit("late", day=JULY_END, loaded=utc_timestamp(AS_OF)),
        visit(day=next_day),
    ]
    sources = create_sources(spark, visits=visits, spend=[spend_row(9, None, next_day)])
    daily.append_days(sources, store, AS_OF, RULES)
    daily.merge_late_days(sources, store, AS_OF, RULES)
    checksums = collect_sorted_rows(
        daily.read_daily(store).checksums("date"),
        "date",
        "cells",
        "user_cell_sum",
        "spend",
    )
    assert checksums == [
        *((day, 8, 1 + (day == JULY_END), 20) for day in DAYS),
        (next_day, 8, 1, 9),
    ]
    assert daily.get_day_cursor(store) == next_day
    assert all(
        row.closed == (row.files == 1)
        for row in daily.describe_storage(store, as_of).collect()
    )


def test_load_after_interrupted_compaction_recovers_from_standby_copy(history, store):
    copytree(history.root, store.root)
    with pytest.raises(SimulatedCrash):
        DAILY_SPEND.compact(FailAtStepStore(store, 4), "2026-08")
    refund_df = daily.read_daily(history).spend.filter(
        (col("date") == JULY_END) & isnull("campaign")
    )
    daily.write_spend_days(store, refund_df.withColumn("spend", col("spend") - 4))
    assert daily.read_daily(store).spend.agg(count("*"), F.sum("spend")).first() == (
        20,
        96,
    )
    assert len(list_data_files(store, "daily_spend", "month=2026-07")) == 1


def test_large_month_is_compacted_to_target_file_size(spark, store):
    spend_df = spark.range(30_000).selectExpr(
        "DATE '2026-07-01' + int(id % 30) AS date",
        "sha(string(id)) AS campaign",
        "id AS spend_leads",
        "id AS spend",
    )
    daily.write_spend_days(store, spend_df)
    daily.compact_history(store, AS_OF, target_bytes=400_000)
    file_sizes = [file.stat().st_size for file in list_data_files(store)]
    assert 1 < len(file_sizes) < 6 and max(file_sizes) < 1.25 * 400_000
    assert collect_sorted_rows(daily.read_daily(store).spend) == collect_sorted_rows(
        spend_df
    )


def test_compacted_sample_history_matches_reference_sql(spark, data_dir):
    summary_df = refreshes.compact_daily_history(spark, str(data_dir / "sf0.01"))
    assert_matches_sql(
        summary_df.drop("files"), data_dir / "sf0.01", refreshes_sql.COMPACTED_DAYS
    )
    assert set(collect_sorted_rows(summary_df.filter("closed"), "files")) == {(1,)}
