"""Matches leads to paid visits as both arrive, in either order, with a watermarked stream-to-stream join.

Duplicate rows are pre-aggregated into counts on the map side. Duplicates of a lead or a visit are therefore shuffled,
stored in state and joined as one row, and their counts are multiplied after the join.

Most visits never match a lead, so they get no state entry of their own. Each date's events are hash-bucketed by join
key (the `lot` column), and the join operates on packs: a micro-batch's serialized rows for one bucket within
`PACK_TIME_SPAN`. Each joined pair of packs is then unpacked and its rows are matched exactly.
"""

from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from adfunnel.config import (
    FUNNEL_RULES,
    PROPERTY_SEGMENT_RULES,
    FunnelRules,
    SegmentRules,
)
from adfunnel.functions.frames import explode_values
from adfunnel.operators.listings import in_categories
from adfunnel.operators.traffic import is_paid
from adfunnel.sources.schemas import VISIT_KEY
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources
from adfunnel.streaming.packs import chunks, hash_bucket, pack, pack_schema, unpack
from adfunnel.streaming.runner import AVAILABLE_NOW, StreamOptions, start

MATCHED_LEADS = Table(
    "matched_leads",
    "date date, client_id string, visit_id bigint, ad_id bigint, lead_loaded_at timestamp, visit_loaded_at timestamp, "
    "pairs bigint",
)

# A lead and a visit match if they arrive within this time of each other.
MATCH_WINDOW = timedelta(hours=48)
# Allowed lateness. Rows with the same timestamp can be split across micro-batches, so this can't be zero.
WATERMARK_DELAY = "1 minute"
# Arrival times in a pack differ by less than this. The join range is widened by it, which delays state eviction equally.
PACK_TIME_SPAN = timedelta(hours=12)
# Hash buckets per date. A lead is compared with its whole bucket, so use more for jobs with many small micro-batches.
NUM_BUCKETS = 128

_MICROSECOND = timedelta(microseconds=1)
_LOT = ["day", "lot"]
_KEY_IN_DAY = ["client_id", "visit_id"]
_MATCH_COLUMN_TYPES = {"day": "int", "client_id": "string"} | dict.fromkeys(
    ["visit_id", "ad_id", "arrival_lead", "arrival_visit", "rows_lead", "rows_visit"],
    "bigint",
)


def _pack_events(
    events: DataFrame,
    condition: Column,
    side: str,
    num_buckets: int,
    salt: Column,
    *extra_columns: str,
) -> tuple[DataFrame, pa.Schema]:
    """Pack the events that satisfy `condition` by `day` and `lot`, and return the packs and their Arrow schema.

    A pack's event time is its latest arrival time. Every event advances the watermark, even if it is filtered out.

    A streaming aggregation would delay rows until the watermark has passed them, so each task packs its own rows. The
    packs of each bucket are then merged; otherwise the number of joined pairs would be quadratic in the input tasks.
    """
    watermarked = events.withWatermark("loaded_at", WATERMARK_DELAY)
    has_key = expr(" AND ".join(f"{name} IS NOT NULL" for name in VISIT_KEY))
    # Reference the event time in the predicate so that Spark can't push the filter below the watermark.
    filtered = watermarked.filter(
        when(condition & has_key, col("loaded_at")) == col("loaded_at")
    )
    filtered = filtered.withColumn("salt", salt).select(
        unix_date("date").alias("day"),
        (hash_bucket(VISIT_KEY, num_buckets) + col("salt") * num_buckets).alias("lot"),
        *_KEY_IN_DAY,
        unix_micros("loaded_at").alias("arrival"),
        *extra_columns,
    )
    schema = pack_schema(filtered.drop(*_LOT)).append(pa.field("rows", pa.int64()))

    def count_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in chunks(batches):
            counts = rows.group_by(rows.column_names, use_threads=False).aggregate(
                [([], "count_all")]
            )
            yield pack(
                counts.rename_columns([*rows.column_names, "rows"]), _LOT, schema
            )

    def merge_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packs in chunks(batches):
            rows = unpack(packs["pack"], schema)
            for name in _LOT:
                rows = rows.append_column(name, packs[name].take(rows["origin"]))
            rows = rows.append_column(
                "span", [rows["arrival"].to_numpy() // (PACK_TIME_SPAN // _MICROSECOND)]
            )
            yield pack(rows, [*_LOT, "span"], schema, greatest=["arrival"])

    partial_packs = filtered.mapInArrow(
        count_and_pack, "day int, lot int, pack binary"
    ).repartition(*_LOT)
    merged = partial_packs.mapInArrow(
        merge_packs, "day int, lot int, span bigint, arrival bigint, pack binary"
    )
    event_time = timestamp_micros("arrival").alias(
        f"last_{side}", metadata=watermarked.schema["loaded_at"].metadata
    )
    return merged.select(*_LOT, event_time, col("pack").alias(f"{side}s")), schema


def join_leads_to_visits(
    leads: DataFrame,
    visits: DataFrame,
    match_window: timedelta = MATCH_WINDOW,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    rules: FunnelRules = FUNNEL_RULES,
    salts: int = 1,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Join the lead stream to paid visits, with the number of matching row pairs in `pairs`.

    State is evicted once the watermarks of both streams have passed it.

    If one visit recurs with very many different timestamps, increase `salts` to reduce the skew. Each lead is then
    replicated for every salt. Like the state partition count, `salts` and `num_buckets` must not change after a job's
    first run.
    """
    salt = pmod(xxhash64("loaded_at"), lit(salts)).cast("int")
    lead_packs, lead_schema = _pack_events(
        leads,
        in_categories(segment_rules),
        "lead",
        num_buckets,
        explode_values(range(salts)),
        "ad_id",
    )
    visit_packs, visit_schema = _pack_events(
        visits, is_paid(rules.channels), "visit", num_buckets, salt
    )

    def match_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            visit_rows = unpack(chunk["visits"], visit_schema)
            lead_rows = unpack(chunk["leads"], lead_schema)
            rows = visit_rows.join(
                lead_rows,
                ["origin", *_KEY_IN_DAY],
                None,
                "inner",
                "_visit",
                "_lead",
                use_threads=False,
            )
            arrival_gap = pc.abs(
                pc.subtract(rows["arrival_lead"], rows["arrival_visit"])
            )
            rows = rows.filter(pc.less_equal(arrival_gap, match_window // _MICROSECOND))
            rows = rows.append_column("day", chunk["day"].take(rows["origin"]))
            yield from rows.select(
                list(_MATCH_COLUMN_TYPES)
            ).combine_chunks().to_batches()

    last_visit = col("last_visit")
    max_gap = lit(match_window + PACK_TIME_SPAN)
    joined = lead_packs.join(visit_packs, _LOT).filter(
        col("last_lead").between(last_visit - max_gap, last_visit + max_gap)
    )
    matched = joined.select("day", "leads", "visits").mapInArrow(
        match_rows, ", ".join(map(" ".join, _MATCH_COLUMN_TYPES.items()))
    )
    return matched.withColumns(
        {
            "date": date_from_unix_date("day"),
            "lead_loaded_at": timestamp_micros("arrival_lead"),
            "visit_loaded_at": timestamp_micros("arrival_visit"),
            "pairs": col("rows_lead") * col("rows_visit"),
        }
    ).select(*MATCHED_LEADS.columns)


def stream_lead_attribution(
    streams: Sources,
    store: Store,
    match_window: timedelta = MATCH_WINDOW,
    segment_rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    rules: FunnelRules = FUNNEL_RULES,
    options: StreamOptions = AVAILABLE_NOW,
    salts: int = 1,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Append each matched pair to `MATCHED_LEADS` exactly once. Each input stream must be ordered by arrival time."""
    pairs = join_leads_to_visits(
        streams.read("leads"),
        streams.visits(),
        match_window,
        segment_rules,
        rules,
        salts,
        num_buckets,
    )
    writer = pairs.writeStream.format("parquet").option(
        "path", store.path(MATCHED_LEADS.name)
    )
    return start(writer, store, MATCHED_LEADS.name, options)


def read_daily_ad_leads(store: Store) -> DataFrame:
    """Return the paid lead count per date and listing from the streaming output."""
    return (
        store.read(MATCHED_LEADS)
        .groupBy("date", "ad_id")
        .agg(F.sum("pairs").alias("paid_leads"))
    )
