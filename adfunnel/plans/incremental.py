"""Compute funnels incrementally from stored daily client bitmaps, reading only new and restated days of visits."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    lit,
    struct,
    xxhash64,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import JoinKeyBloomFilter
from adfunnel.operators import client_bitmaps
from adfunnel.operators.client_bitmaps import DAILY_CELL_KEYS, USER_MEASURES
from adfunnel.operators.funnel import MEASURES, get_required_touch_fields
from adfunnel.operators.reach import Grain
from adfunnel.operators.traffic import build_attributed_touches
from adfunnel.session import materialize, materialize_with_metric
from adfunnel.sources.arrivals import refresh_days
from adfunnel.sources.day_table import DayPartitionedTable
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

# Append-only mapping of client IDs to numbers. A batch is committed only once the progress record includes it.
CLIENT_NUMBERS = Table(
    "client_numbers", "client_id string, number bigint, batch int", "batch"
)
CLIENT_BITMAPS = DayPartitionedTable(
    "client_bitmaps",
    "date date, vertical string, channel string, campaign string, word bigint, "
    f"{', '.join(f'{name} bigint' for name in USER_MEASURES)}, total_leads bigint",
    (*DAILY_CELL_KEYS, "word"),
)


def _lookup_client_numbers(
    store: Store, clients_df: DataFrame, row_count: int
) -> DataFrame:
    """Look up each client's number, assigning and storing numbers for new clients.

    A Bloom filter sized for `row_count` keys drops most unrelated stored clients before the shuffle.
    """
    progress = store.progress(CLIENT_NUMBERS.name)
    batch_count = progress.get("batches", 0)
    next_number = progress.get("clients", 0)
    committed_df = (
        store.read(CLIENT_NUMBERS).filter(col("batch") < batch_count).drop("batch")
    )
    existing_df = materialize(
        JoinKeyBloomFilter(
            clients_df, ["client_id"], key_count=row_count
        ).possible_partners(committed_df)
    )
    new_df, new_count = materialize_with_metric(
        client_bitmaps.assign_client_numbers(clients_df, existing_df, next_number),
        count("*"),
    )
    if new_count:
        store.overwrite_partitions(
            CLIENT_NUMBERS, new_df.withColumn("batch", lit(batch_count))
        )
        store.record(
            CLIENT_NUMBERS.name,
            batches=batch_count + 1,
            clients=next_number + new_count,
        )
    return existing_df.unionByName(new_df)


def _rebuild_bitmaps(
    sources: Sources, store: Store, rules: FunnelRules, days: Sequence[date]
) -> list[date]:
    visits_df = sources.visits(get_required_touch_fields(USER_MEASURES)).filter(
        col("date").isin(*days)
    )
    clients_df, (row_count, days_with_data) = materialize_with_metric(
        client_bitmaps.aggregate_daily_clients(
            build_attributed_touches(visits_df, sources.read("categories"), rules)
        ),
        struct(count("*"), collect_set("date")),
    )
    if row_count:
        CLIENT_BITMAPS.replace_days(
            store,
            client_bitmaps.pack_bitmaps(
                clients_df, _lookup_client_numbers(store, clients_df, row_count)
            ),
        )
    return days_with_data


def update_bitmaps(
    sources: Sources, store: Store, dates: DateRange, rules: FunnelRules = FUNNEL_RULES
) -> DataFrame:
    """Rebuild the bitmaps for new or changed days and return all bitmaps within `dates`.

    A change to the categories or the paid channels invalidates every day.
    """
    taxonomy_hash = bit_xor(
        xxhash64("category", "vertical", lit(sorted(rules.channels)))
    )
    config_fingerprint = str(
        sources.read("categories").agg(xxhash64(taxonomy_hash, count("*"))).first()[0]
    )
    rebuild = partial(_rebuild_bitmaps, sources, store, rules)
    days = refresh_days(
        sources,
        store,
        "visits",
        dates,
        CLIENT_BITMAPS.name,
        rebuild,
        config_fingerprint,
    )
    return CLIENT_BITMAPS.read(store, days)


def count_incrementally(
    sources: Sources,
    store: Store,
    grains: Sequence[Grain],
    measures: Sequence[str] = MEASURES,
    rules: FunnelRules = FUNNEL_RULES,
) -> dict[Grain, DataFrame]:
    """Update the stored bitmaps and compute the funnel at each grain from them. Results match a full recompute."""
    dates = DateRange.spanning(grain.timeframe.dates for grain in grains)
    return client_bitmaps.count_bitmaps(
        update_bitmaps(sources, store, dates, rules), grains, measures
    )
