"""Bucket visits and leads on the same visit key, so the lead attribution join shuffles neither table.

Each date partition is shuffled once on load, and again only if it changes. Any date range can then be attributed,
for any vertical or set of channels, with a bucketed join. Duplicate rows are pre-aggregated into one row with a
count, so a heavily duplicated visit doesn't skew its bucket.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod

from adfunnel.config import (
    FUNNEL_RULES,
    PROPERTY_SEGMENT_RULES,
    FunnelRules,
    SegmentRules,
)
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import estimate_num_partitions, union_all
from adfunnel.operators.attribution import attribute_counted_leads, count_leads_per_ad
from adfunnel.operators.periods import Timeframe
from adfunnel.sources.arrivals import refresh_days
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

# Date is the partition column rather than part of the bucket key, so each day's rows spread across all buckets.
BUCKET_KEY = ("client_id", "visit_id")
# Initial target for visits per bucket on the peak day. Leaves headroom for the files to grow.
BUCKET_ROWS = 250_000
# Target maximum of rows that one task sorts and joins: one bucket across all days of a date range.
JOIN_ROWS = 2_000_000
CAMPAIGN_AD_LEADS = Table(
    "campaign_ad_leads", "date date, campaign string, ad_id bigint, paid_leads bigint"
)


@dataclass(frozen=True)
class BucketedCounts:
    """A bucketed table of `source` row counts, grouped by visit and `further_columns`."""

    source: str
    further_columns: str

    @property
    def table(self) -> Table:
        schema = f"client_id string, visit_id bigint, {self.further_columns}, rows bigint, date date"
        return Table(f"bucketed_{self.source}", schema, "date")

    def update(
        self, sources: Sources, store: Store, dates: DateRange, buckets: int
    ) -> DataFrame:
        """Incrementally load new or changed days and return the counts within `dates`."""
        table_name = self._register(store, buckets)
        load_days = partial(self._land, sources, table_name, buckets)
        days = refresh_days(
            sources, store, self.source, dates, self.table.name, load_days
        )
        return store.spark.table(table_name).filter(col("date").isin(days))

    def _register(self, store: Store, buckets: int) -> str:
        """Register the directory as an external table, since Spark reads bucketing metadata only from a catalog."""
        location = store.files.qualified(store.path(self.table.name))
        table_name = f"adfunnel_{self.table.name}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        bucket_columns = ", ".join(BUCKET_KEY)
        escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
        store.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({self.table.schema}) USING parquet "
            f"OPTIONS (partitionOverwriteMode 'dynamic') PARTITIONED BY (date) "
            f"CLUSTERED BY ({bucket_columns}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        if store.holds(self.table):
            store.spark.catalog.recoverPartitions(table_name)
        return table_name

    def _land(
        self, sources: Sources, table_name: str, buckets: int, days: Sequence[date]
    ) -> list[date]:
        """Load the row counts for `days` and return the dates written.

        Rows with a null join key can never match, so they are dropped. Duplicates are rare, so aggregation runs
        after the shuffle, with the number of partitions based on the input row count.
        """
        events = (
            sources.read(self.source)
            .filter(col("date").isin(*days))
            .dropna(subset=BUCKET_KEY)
        )
        columns = self.table.columns
        observation = Observation()
        # Match Spark's bucketing hash, so each (date, bucket) pair is written by one task to one file.
        bucketed = events.withColumn("bucket", pmod(F.hash(*BUCKET_KEY), lit(buckets)))
        repartitioned = bucketed.repartition(
            estimate_num_partitions(sources.spark, events.count()), "date", "bucket"
        )
        grouped = repartitioned.groupBy(
            "bucket", *(column for column in columns if column != "rows")
        )
        counts = grouped.agg(count("*").alias("rows")).select(*columns)
        counts.observe(observation, collect_set("date").alias("days")).write.insertInto(
            table_name, overwrite=True
        )
        return observation.get["days"]


VISIT_COUNTS = BucketedCounts(
    "visits", "channel string, campaign string, is_bot boolean"
)
LEAD_COUNTS = BucketedCounts("leads", "ad_id bigint, category bigint")


def _resolve_bucket_count(
    sources: Sources, store: Store, dates: DateRange, requested: int | None
) -> int:
    """Return the store's bucket count, which is fixed on the first load.

    Each day has one file per bucket, so the default is based on peak daily visit volume.
    """
    num_buckets = store.progress("buckets").get("count")
    if num_buckets is None:
        max_daily_visits = (
            sources.read("visits")
            .filter(dates.covers())
            .groupBy("date")
            .count()
            .agg(F.max("count"))
        )
        num_buckets = requested or math.ceil(
            (max_daily_visits.first()[0] or 1) / BUCKET_ROWS
        )
        store.record("buckets", count=num_buckets)
    if requested not in (None, num_buckets):
        raise ValueError(
            f"The store at {store.root} has {num_buckets} buckets, not {requested}. Land into a new store."
        )
    return num_buckets


def _split_join_date_ranges(
    dates: DateRange, rows_per_day: Mapping[date, int], max_rows: int
) -> Iterator[DateRange]:
    """Split `dates` by month, then into batches of at most `max_rows`. A single day may exceed the limit."""
    for month in Timeframe(dates, "month").periods():
        batch_start, batch_rows = month.first, 0
        for day in month:
            day_rows = rows_per_day.get(day, 0)
            if batch_rows and day_rows and batch_rows + day_rows > max_rows:
                yield DateRange(batch_start, day - timedelta(days=1))
                batch_start, batch_rows = day, 0
            batch_rows += day_rows
        yield DateRange(batch_start, month.last)


def count_bucketed_ad_leads(
    sources: Sources,
    store: Store,
    dates: DateRange,
    by: Sequence[str] = (),
    buckets: int | None = None,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Count paid leads within `dates` by listing and the visit columns in `by`, using the bucketed tables.

    Days are joined in batches, so a longer range or higher volume adds tasks instead of increasing task size.
    """
    num_buckets = _resolve_bucket_count(sources, store, dates, buckets)
    tables = [
        table.update(sources, store, dates, num_buckets)
        for table in (LEAD_COUNTS, VISIT_COUNTS)
    ]
    rows_per_day = dict(
        union_all(df.select("date") for df in tables).groupBy("date").count().collect()
    )
    attributed = (
        attribute_counted_leads(
            *(df.filter(date_range.covers()) for df in tables),
            segment_rules,
            rules.channels,
        )
        for date_range in list(
            _split_join_date_ranges(dates, rows_per_day, num_buckets * JOIN_ROWS)
        )
        or [dates]
    )
    return count_leads_per_ad(union_all(attributed), by)


def attribute_history(
    sources: Sources,
    store: Store,
    dates: DateRange,
    buckets: int | None = None,
    rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Overwrite `CAMPAIGN_AD_LEADS` with daily paid property leads per campaign and listing, and return it."""
    ad_leads = count_bucketed_ad_leads(
        sources, store, dates, ["date", "campaign"], buckets, rules=rules
    )
    store.replace(CAMPAIGN_AD_LEADS, ad_leads)
    return store.read(CAMPAIGN_AD_LEADS)
