"""Emits each day's exact funnel once, after the allowed lateness for visits has passed.

Every paid visit is accounted for: each micro-batch reports on-time and late counts, and a second job
writes the late visits to a separate table.
"""

from collections.abc import Iterator
from itertools import product

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    expr,
    floor,
    timestamp_seconds,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import SECONDS_PER_DAY, DateRange
from adfunnel.functions.scalars import (
    first_match,
    map_literal_values,
    total,
    sum_columns,
)
from adfunnel.operators.funnel import CELL_KEYS, MEASURES, STEPS
from adfunnel.operators.traffic import (
    attribute_verticals,
    explode_touches,
    is_paid,
    filter_verticals,
)
from adfunnel.sources.schemas import visits_schema
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import FUNNEL_TOUCH_FIELDS, Sources
from adfunnel.streaming.packs import chunks, hash_bucket, pack, pack_schema, unpack
from adfunnel.streaming.runner import AVAILABLE_NOW, StreamOptions, start

CLOSED_DAYS = Table(
    "closed_days",
    "date date, vertical string, channel string, "
    "users bigint, adview_users bigint, lead_users bigint, total_leads bigint",
)
LATE_VISITS = Table(
    "late_visits", f"{visits_schema(FUNNEL_TOUCH_FIELDS)}, closed_at timestamp"
)
# Name of the observed metrics that report `timely` and `late` paid visit counts in each micro-batch's progress.
ARRIVAL_METRICS = "paid_visits"
# Client hash buckets per day. Each is aggregated in memory, so this default suits up to 50 million touches a day.
NUM_BUCKETS = 128


def _closing_time(late_days: int) -> Column:
    return timestamp_seconds(
        (unix_date("date").cast("bigint") + 1 + late_days) * SECONDS_PER_DAY
    )


def _aggregate_funnels_at_close(
    touches_df: DataFrame, closes_at: Column, rules: FunnelRules, num_buckets: int
) -> DataFrame:
    """Compute a daily `build_funnel_summary` on a stream, with state per day and client bucket instead of per client.

    A bucket buffers its touches in serialized packs and is aggregated once, when its day closes. Each client is in one
    bucket, so bucket counts sum exactly. Touches are pre-aggregated map-side to avoid skew from high-volume clients.
    """
    steps = [step for step in MEASURES if step in STEPS]
    cells = list(product(rules.verticals, rules.channels))
    cell_conditions = (
        (col("vertical") == vertical) & (col("channel") == channel)
        for vertical, channel in cells
    )
    bucketed_df = touches_df.select(
        (
            unix_date("date").cast("bigint") * num_buckets
            + hash_bucket(["client_id"], num_buckets)
        ).alias("day_lot"),
        first_match(zip(cell_conditions, range(len(cells)))).cast("int").alias("cell"),
        "client_id",
        *(STEPS[step] for step in steps),
    )
    group_keys = ["day_lot", "cell"]
    aggregations = {STEPS[step]: "max" for step in steps} | {"total_leads": "sum"}
    schema = pack_schema(bucketed_df.drop("day_lot")).append(
        pa.field("total_leads", pa.int64())
    )

    def aggregate_by_client(table: pa.Table) -> pa.Table:
        clients = table.group_by(
            [*group_keys, "client_id"], use_threads=False
        ).aggregate(list(aggregations.items()))
        return clients.rename_columns([*group_keys, "client_id", *aggregations])

    def serialize_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            yield pack(
                aggregate_by_client(
                    chunk.append_column("total_leads", chunk["lead_count"])
                ),
                ["day_lot"],
                schema,
            )

    def aggregate_buckets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches):
            rows = unpack(pc.list_flatten(chunk["packs"]), schema)
            bucket_keys = (
                chunk["day_lot"]
                .take(pc.list_parent_indices(chunk["packs"]))
                .take(rows["origin"])
            )
            clients = aggregate_by_client(rows.append_column("day_lot", bucket_keys))
            for step in steps:
                reached_step = pc.and_(
                    clients["client_id"].is_valid(), pc.greater(clients[STEPS[step]], 0)
                )
                clients = clients.append_column(step, reached_step.cast(pa.int64()))
            funnel_aggregations = [
                ("client_id", "count"),
                *((measure, "sum") for measure in (*steps, "total_leads")),
            ]
            funnels = clients.group_by(group_keys, use_threads=False).aggregate(
                funnel_aggregations
            )
            yield from funnels.rename_columns([*group_keys, *MEASURES]).to_batches()

    def with_date_and_close_time(df: DataFrame) -> DataFrame:
        epoch_day = floor(col("day_lot") / num_buckets).cast("int")
        return df.withColumn("date", date_from_unix_date(epoch_day)).select(
            "*", closes_at
        )

    serialized_df = with_date_and_close_time(
        bucketed_df.mapInArrow(serialize_buckets, "day_lot bigint, pack binary")
    )
    buffered_df = serialized_df.groupBy("closes_at", "day_lot").agg(
        collect_list("pack").alias("packs")
    )
    measures_ddl = ", ".join(f"{measure} bigint" for measure in MEASURES)
    counts_df = with_date_and_close_time(
        buffered_df.drop("closes_at").mapInArrow(
            aggregate_buckets, f"day_lot bigint, cell int, {measures_ddl}"
        )
    )
    for key_index, column in enumerate(CELL_KEYS):
        value_by_cell_id = {
            cell_id: cell[key_index] for cell_id, cell in enumerate(cells)
        }
        counts_df = counts_df.withColumn(
            column, map_literal_values(col("cell"), value_by_cell_id).cast("string")
        )
    return counts_df.groupBy("closes_at", "date", *CELL_KEYS).agg(
        *sum_columns(*MEASURES)
    )


def stream_closed_days(
    visits_df: DataFrame,
    categories_df: DataFrame,
    dates: DateRange,
    late_days: int,
    rules: FunnelRules = FUNNEL_RULES,
    num_buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Return a stream of each closed day's funnel rows. A day closes `late_days` after it ends, in UTC.

    The watermark follows ingestion time, so a wrongly dated row can't close a day early. Rows that arrive after
    their day closes are dropped by an explicit comparison, which makes the result independent of batching.
    Like the number of state partitions, `num_buckets` must not change after a job's first run.
    """
    close_time = _closing_time(late_days)
    in_scope = is_paid(rules.channels) & dates.covers()
    is_on_time = in_scope & (col("loaded_at") < close_time)
    is_late = in_scope & (col("loaded_at") >= close_time)
    observed_df = visits_df.observe(
        ARRIVAL_METRICS,
        count_if(is_on_time).alias("timely"),
        count_if(is_late).alias("late"),
    )
    watermarked_df = observed_df.withWatermark("loaded_at", "0 seconds")
    # A filter would be pushed below the watermark. Null out the touches instead, so every visit can advance it.
    masked_df = watermarked_df.select(
        "date",
        "channel",
        "client_id",
        when(is_on_time, col("touches")).alias("touches"),
    )
    touches_df = attribute_verticals(
        explode_touches(masked_df), filter_verticals(categories_df, rules.verticals)
    )
    # As the event-time column, `closes_at` determines when a day is emitted and its state evicted.
    closes_at = close_time.alias(
        "closes_at", metadata=watermarked_df.schema["loaded_at"].metadata
    )
    return _aggregate_funnels_at_close(
        touches_df, closes_at, rules, num_buckets
    ).select(*CLOSED_DAYS.columns)


def stream_daily_funnel(
    sources: Sources,
    store: Store,
    dates: DateRange,
    late_days: int = 2,
    rules: FunnelRules = FUNNEL_RULES,
    options: StreamOptions = AVAILABLE_NOW,
    num_buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Append closed days to `CLOSED_DAYS`. The file sink's commit log guarantees exactly-once output."""
    funnel_df = stream_closed_days(
        sources.visits(),
        sources.read("categories"),
        dates,
        late_days,
        rules,
        num_buckets,
    )
    writer = funnel_df.writeStream.format("parquet").option(
        "path", store.path(CLOSED_DAYS.name)
    )
    return start(writer, store, CLOSED_DAYS.name, options)


def filter_late_visits(
    visits_df: DataFrame,
    dates: DateRange,
    late_days: int,
    rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Return the late paid visits that `stream_closed_days` drops, with their day's close time. This is stateless."""
    paid_df = visits_df.filter(is_paid(rules.channels) & dates.covers()).withColumn(
        "closed_at", _closing_time(late_days)
    )
    return paid_df.filter(col("loaded_at") >= col("closed_at")).select(
        *LATE_VISITS.columns
    )


def stream_late_visits(
    sources: Sources,
    store: Store,
    dates: DateRange,
    late_days: int = 2,
    rules: FunnelRules = FUNNEL_RULES,
    options: StreamOptions = AVAILABLE_NOW,
) -> StreamingQuery:
    """Append to `LATE_VISITS`, exactly once, the late visits `stream_daily_funnel` drops given the same arguments."""
    writer = filter_late_visits(
        sources.visits(), dates, late_days, rules
    ).writeStream.format("parquet")
    return start(
        writer.option("path", store.path(LATE_VISITS.name)),
        store,
        LATE_VISITS.name,
        options,
    )


def summarize_late_touches(
    store: Store, categories_df: DataFrame, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Count late touches, clients and leads per day, vertical and channel, with the maximum lateness in whole hours."""
    touches_df = explode_touches(store.read(LATE_VISITS))
    hours_late = expr(
        "(unix_micros(loaded_at) - unix_micros(closed_at)) div 3600000000"
    )
    return (
        attribute_verticals(
            touches_df, filter_verticals(categories_df, rules.verticals)
        )
        .groupBy("date", *CELL_KEYS)
        .agg(
            count("*").alias("late_touches"),
            count_distinct("client_id").alias("late_clients"),
            total("lead_count").alias("late_leads"),
            F.max(hours_late).alias("most_hours_late"),
        )
    )
