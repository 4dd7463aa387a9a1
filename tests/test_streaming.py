import re
from datetime import date, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyarrow import parquet
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import input_file_name, lit

from adfunnel.config import FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.sources.schemas import FACT_TABLES
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources
from adfunnel.streaming.daily_funnel import (
    ARRIVAL_METRICS,
    CLOSED_DAYS,
    LATE_VISITS,
    stream_daily_funnel,
    stream_late_visits,
)
from adfunnel.streaming.daily_spend import (
    RUNNING_SPEND,
    read_daily_spend,
    stream_daily_spend,
)
from adfunnel.streaming.lead_attribution import (
    MATCHED_LEADS,
    read_daily_ad_leads,
    stream_lead_attribution,
)
from adfunnel.streaming.monthly_campaigns import (
    read_monthly_campaigns,
    stream_monthly_campaigns,
)
from adfunnel.streaming.runner import StreamOptions, replay, start
from tests.support import (
    AS_OF,
    CATEGORIES,
    DAY,
    utc_timestamp,
    spend_row,
    get_file_mtimes,
    lead_row,
    collect_as_dict,
    collect_sorted_rows,
    table,
    touch,
    visit,
)

DATE_RANGE = DateRange(date(2026, 1, 1), AS_OF)


class PartialWriteStore(Store):
    """Store that simulates a failed overwrite by corrupting the target partitions and then raising."""

    def overwrite_partitions(self, table, df):
        corrupted_columns = {
            name: lit(-1).cast("bigint")
            for name, dtype in df.dtypes
            if dtype == "bigint"
        }
        super().overwrite_partitions(table, df.withColumns(corrupted_columns))
        raise OSError("stopped within the swap")


class StreamHarness:
    """Test harness that appends rows to source directories and restarts a streaming job to process each append."""

    def __init__(self, store, source_dir: Path, job):
        self.store, self.job = store, job
        sources = Sources(store.spark, str(source_dir)).overriding(
            categories=table(store.spark, "categories", CATEGORIES)
        )
        self.streams = sources.as_streams()
        for name in FACT_TABLES:
            Path(sources.path(name)).mkdir(parents=True)

    def deliver(self, **tables):
        for name, rows in tables.items():
            table(self.store.spark, name, rows).write.parquet(
                self.streams.path(name), mode="append"
            )
        query = self.job(
            self.streams, self.store, options=StreamOptions(state_partitions=2)
        )
        query.awaitTermination()
        return query

    def stop_within_swap(self, **tables):
        """Run a batch that fails during the partition overwrite, then backdate its timestamp in the offset log."""
        original_store, self.store = self.store, PartialWriteStore(
            self.store.spark, self.store.root
        )
        with pytest.raises(StreamingQueryException, match="within the swap"):
            self.deliver(**tables)
        self.store = original_store
        offset_file = max(Path(original_store.path("progress")).glob("*/offsets/[0-9]"))
        offset_file.write_text(
            re.sub(
                r'"batchTimestampMs":\d+',
                '"batchTimestampMs":1000',
                offset_file.read_text(),
            )
        )
        offset_file.with_name(f".{offset_file.name}.crc").unlink(missing_ok=True)

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between writing its output and committing it."""
        (commits_dir,) = Path(self.store.path("progress")).glob("*/commits")
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
        assert self.deliver().lastProgress["batchId"] == last_batch_id


@pytest.fixture
def feed(store, tmp_path):
    return partial(StreamHarness, store, tmp_path / "inbox")


def test_day_is_emitted_once_when_any_visit_advances_watermark_past_it(
    spark, store, feed
):
    original_conf = spark.conf.getAll
    harness = feed(partial(stream_daily_funnel, dates=DATE_RANGE))
    harness.deliver(
        visits=[
            visit("a", touch(leads=1)),
            visit("postdated", day=AS_OF, loaded=utc_timestamp(DAY, 26)),
        ]
    )
    harness.deliver(
        visits=[
            visit(client, touch(adviews=1), loaded=utc_timestamp(DAY, 71.999))
            for client in "ab"
        ]
    )
    assert store.read(CLOSED_DAYS).isEmpty()

    query = harness.deliver(
        visits=[visit("unpaid", channel="Direct", loaded=utc_timestamp(DAY, 72))]
    )
    expected = [(DAY, "pty", "Display", 2, 2, 1, 1)]
    assert collect_sorted_rows(store.read(CLOSED_DAYS)) == expected
    assert sorted(
        operator["numRowsRemoved"] for operator in query.lastProgress["stateOperators"]
    ) == [1, 2]

    harness.repeat_last_batch()
    harness.deliver(
        visits=[
            visit("too late", loaded=utc_timestamp(DAY, 72)),
            visit("bot", bot=True, loaded=utc_timestamp(AS_OF, 72)),
        ]
    )
    assert collect_sorted_rows(store.read(CLOSED_DAYS)) == [
        *expected,
        (AS_OF, "pty", "Display", 1, 0, 0, 0),
    ]
    assert spark.conf.getAll == original_conf


def test_clients_share_state_rows_and_are_deduplicated_across_batches(store, feed):
    harness = feed(partial(stream_daily_funnel, dates=DATE_RANGE))
    query = harness.deliver(
        visits=[visit(f"c{n}", touch(adviews=n % 2, leads=None)) for n in range(3_000)]
    )
    assert (
        sum(
            operator["numRowsUpdated"]
            for operator in query.recentProgress[0]["stateOperators"]
        )
        < 300
    )

    overlapping_visits = [
        visit(f"c{n}", touch(adviews=None, leads=2), loaded=utc_timestamp(DAY, 30))
        for n in range(2_900, 3_100)
    ]
    null_client_visit = visit(
        None,
        touch(adviews=1, leads=-1),
        touch("2010", 1, None),
        loaded=utc_timestamp(DAY, 30),
    )
    harness.deliver(
        visits=[
            *overlapping_visits,
            null_client_visit,
            visit(channel="Direct", loaded=utc_timestamp(DAY, 72)),
        ]
    )
    expected = [
        (DAY, "pty", "Display", 3_100, 1_500, 200, 399),
        (DAY, "veh", "Display", 0, 0, 0, 0),
    ]
    assert collect_sorted_rows(store.read(CLOSED_DAYS)) == expected


def test_on_time_and_late_visits_sum_to_paid_input_across_restarts(store, feed):
    def make_paid_visit(client, hours, day=DAY):
        return visit(client, touch(leads=1), day=day, loaded=utc_timestamp(DAY, hours))

    batches = [
        [
            make_paid_visit("a", 25),
            make_paid_visit(None, 71.999),
            make_paid_visit("on the dot", 72),
            visit("bot", bot=True, loaded=utc_timestamp(DAY, 72)),
        ],
        [
            make_paid_visit("late", 90),
            make_paid_visit("late", 90),
            make_paid_visit("b", 90, DAY + timedelta(1)),
            visit(channel=None, loaded=utc_timestamp(AS_OF)),
        ],
    ]
    late_visits_harness = feed(partial(stream_late_visits, dates=DATE_RANGE))
    observed_metrics = []
    for visits in batches:
        late_visits_harness.deliver(visits=visits)
        funnel_query = stream_daily_funnel(
            late_visits_harness.streams,
            store,
            DATE_RANGE,
            options=StreamOptions(state_partitions=2),
        )
        funnel_query.awaitTermination()
        observed_metrics.append(
            tuple(funnel_query.recentProgress[0].observedMetrics[ARRIVAL_METRICS])
        )
    assert observed_metrics == [(2, 1), (1, 2)]
    assert collect_sorted_rows(store.read(LATE_VISITS), "client_id") == [
        ("late",),
        ("late",),
        ("on the dot",),
    ]
    assert collect_as_dict(store.read(CLOSED_DAYS), "date", "total_leads") == {
        DAY: 2,
        DAY + timedelta(1): 1,
    }


def test_clients_are_deduplicated_per_month_across_batches_failures_and_clock_skew(
    store, feed
):
    def collect_results():
        campaigns_df = read_monthly_campaigns(store, FunnelRules(min_campaign_users=2))
        return collect_sorted_rows(
            campaigns_df,
            "campaign",
            "users",
            "adview_users",
            "lead_users",
            "total_leads",
        )

    harness = feed(partial(stream_monthly_campaigns, dates=DATE_RANGE))
    harness.deliver(
        visits=[
            visit("a", touch(adviews=1), campaign=None),
            visit(None, touch(leads=5), campaign=None),
        ]
    )
    assert collect_results() == []
    harness.deliver(
        visits=[
            visit(client, touch(leads=1), campaign=None, day=date(2026, 8, 1))
            for client in "aab"
        ]
    )
    assert collect_results() == [(None, 2, 1, 2, 8)]
    harness.repeat_last_batch()
    harness.stop_within_swap(
        visits=[visit("b", touch(adviews=1), campaign=None), visit("a"), visit("b")]
    )
    assert collect_results() == [(None, 2, 1, 2, 8)]
    harness.deliver()
    assert collect_results() == [("spring", 2, 0, 0, 0), (None, 2, 2, 2, 8)]


def test_refund_removes_spend_row_and_later_spend_restores_it(store, feed):
    harness = feed(partial(stream_daily_spend, dates=DATE_RANGE))
    snapshots = []
    for amount in (0.4, 0.4, -3, 4.7):
        harness.deliver(spend=[spend_row(amount, None)])
        snapshots.append(
            collect_sorted_rows(read_daily_spend(store), "spend_leads", "spend")
        )
    assert snapshots == [[(1, 0)], [(2, 1)], [], [(4, 2)]]
    harness.repeat_last_batch()
    assert collect_sorted_rows(read_daily_spend(store)) == [(DAY, None, 4, 2)]


def test_spend_batch_recovers_from_failure_and_rewrites_only_affected_partitions(
    store, feed
):
    harness = feed(partial(stream_daily_spend, dates=DATE_RANGE))
    harness.deliver(spend=[spend_row(5, "kept"), spend_row(5), spend_row(7, day=AS_OF)])
    other_day_mtimes = get_file_mtimes(store.path(RUNNING_SPEND.name, f"date={AS_OF}"))
    original_rows = collect_sorted_rows(read_daily_spend(store))
    harness.stop_within_swap(spend=[spend_row(-2)])
    assert collect_sorted_rows(read_daily_spend(store)) == original_rows
    harness.deliver()
    assert collect_sorted_rows(read_daily_spend(store)) == [
        (DAY, "kept", 1, 5),
        (DAY, "spring", 2, 3),
        (AS_OF, "spring", 1, 7),
    ]
    assert (
        other_day_mtimes
        and get_file_mtimes(store.path(RUNNING_SPEND.name, f"date={AS_OF}"))
        == other_day_mtimes
    )


def test_leads_match_visits_within_48_hours_in_either_order_exactly_once(store, feed):
    harness = feed(stream_lead_attribution)
    window_end = utc_timestamp(DAY, 48)
    after_window = utc_timestamp(DAY, 48) + timedelta(microseconds=1)
    harness.deliver(
        visits=[visit("a", loaded=utc_timestamp(DAY))] * 2
        + [visit(None, loaded=utc_timestamp(DAY))]
    )
    harness.deliver(
        leads=[
            lead_row("b", 2, loaded=utc_timestamp(DAY)),
            lead_row(None, 9, loaded=utc_timestamp(DAY)),
            lead_row("a", None, loaded=window_end),
        ]
    )
    harness.deliver(
        leads=[
            lead_row("a", None, loaded=window_end),
            lead_row("a", 3, loaded=after_window),
        ],
        visits=[visit("b", loaded=window_end)],
    )
    harness.repeat_last_batch()
    harness.deliver(visits=[visit("b", loaded=after_window)])
    assert collect_as_dict(read_daily_ad_leads(store), "ad_id", "paid_leads") == {
        None: 4,
        2: 1,
    }


def test_salting_spreads_skewed_visit_key_across_partitions(store, feed):
    harness = feed(partial(stream_lead_attribution, salts=8))
    harness.deliver(
        visits=[visit(loaded=utc_timestamp(DAY, 25 + n / 100)) for n in range(100)],
        leads=[lead_row()],
    )
    assert collect_as_dict(read_daily_ad_leads(store), "ad_id", "paid_leads") == {
        1: 100
    }
    assert (
        len(
            set(
                collect_sorted_rows(store.read(MATCHED_LEADS).select(input_file_name()))
            )
        )
        == 2
    )


def test_join_state_stores_duplicates_as_counts_and_unrelated_rows_trigger_eviction(
    store, feed
):
    harness = feed(stream_lead_attribution)
    harness.deliver(visits=[visit()] * 3_000, leads=[lead_row()] * 1_000)
    assert collect_as_dict(read_daily_ad_leads(store), "ad_id", "paid_leads") == {
        1: 3_000_000
    }
    num_files = len(list(Path(harness.streams.location).rglob("part-*")))

    unpaid_visit = visit(None, channel="Direct", loaded=utc_timestamp(AS_OF))
    other_category_lead = lead_row(None, category=2010, loaded=utc_timestamp(AS_OF))
    (join_metrics,) = harness.deliver(
        visits=[unpaid_visit], leads=[other_category_lead]
    ).lastProgress["stateOperators"]
    assert 2 <= join_metrics["numRowsRemoved"] <= num_files


def test_visits_share_state_rows_and_match_on_individual_arrival_times(store, feed):
    harness = feed(stream_lead_attribution)
    visits = [
        visit(f"c{n}", loaded=utc_timestamp(DAY, 24 + n % 12)) for n in range(3_000)
    ]
    (join_metrics,) = harness.deliver(
        visits=visits, leads=[lead_row("c1", 99, number=2)]
    ).recentProgress[0]["stateOperators"]
    assert join_metrics["numRowsUpdated"] < 300

    watermark_visit = visit(channel="Direct", loaded=utc_timestamp(DAY, 78))
    harness.deliver(
        visits=[watermark_visit],
        leads=[lead_row(category=2010, loaded=utc_timestamp(DAY, 78))],
    )
    harness.deliver(
        leads=[
            lead_row(f"c{n}", n % 12, loaded=utc_timestamp(DAY, hours))
            for n in range(3_000)
            for hours in (78, 83.5)
        ]
    )
    assert collect_as_dict(
        read_daily_ad_leads(store), "ad_id", "paid_leads"
    ) == dict.fromkeys(range(6, 12), 250)


def test_query_with_trigger_interval_stays_active(spark, store, feed):
    streams = feed(None).streams
    query = stream_daily_spend(
        streams,
        store,
        DATE_RANGE,
        StreamOptions("100 milliseconds", state_partitions=1),
    )
    try:
        for total in (5, 10):
            table(spark, "spend", [spend_row(5)]).write.parquet(
                streams.path("spend"), mode="append"
            )
            query.processAllAvailable()
            assert (
                collect_sorted_rows(read_daily_spend(store), "spend") == [(total,)]
                and query.isActive
            )
    finally:
        query.stop()


def test_state_partitions_scale_with_input_size():
    assert StreamOptions.sized_for(0, 3, 8) == StreamOptions(state_partitions=1)
    assert StreamOptions.sized_for(10**7, 3, 8) == StreamOptions(state_partitions=8)
    assert StreamOptions.sized_for(3 * 10**11, 3, 4_000).state_partitions == 200_000


def test_replay_limits_file_and_split_sizes_for_large_batch(spark, store):
    observed = {}

    def record_batch_sizes(batch_df, _):
        files = [
            name.removeprefix("file://")
            for (name,) in batch_df.select("file").distinct().collect()
        ]
        observed["rows"] = sorted(
            parquet.read_metadata(name).num_rows for name in files
        )
        observed["split"] = batch_df.sparkSession.conf.get(
            "spark.sql.files.maxPartitionBytes"
        )

    def job(streams, store, options):
        files_df = streams.read("leads").select(input_file_name().alias("file"))
        return start(
            files_df.writeStream.foreachBatch(record_batch_sizes),
            store,
            "sizes",
            options,
        )

    leads_df = spark.range(0, 600_000, 1, 1).withColumn(
        "loaded_at", lit(utc_timestamp(DAY))
    )
    replay(job, {"leads": leads_df}, Sources(spark, "unused"), store, deliveries=1)
    assert observed == {"rows": [100_000, 500_000], "split": str(16 << 20)}
