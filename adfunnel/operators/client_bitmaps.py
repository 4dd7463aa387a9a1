"""Computes exact funnels for any period from daily client bitmaps.

Distinct user counts aren't additive across days, but the underlying sets can be unioned. Each client gets a stable
number, and each daily campaign cell stores one bit per client and funnel step, in 64-bit words. Only non-empty words are
stored, so a small campaign needs at most one row per client, and a large one is distributed across all tasks by word.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from adfunnel.functions.frames import add_row_number_by_range
from adfunnel.functions.scalars import total
from adfunnel.operators.funnel import CELL_KEYS, MEASURES, STEPS, build_step_flags
from adfunnel.operators.reach import Grain, split_by_grain
from adfunnel.session import materialize

DAILY_CELL_KEYS = ("date", *CELL_KEYS, "campaign")
USER_MEASURES = ("users", *STEPS)


def aggregate_daily_clients(touches: DataFrame) -> DataFrame:
    """Return one row per day, campaign cell and client, with a flag for each of `USER_MEASURES` and `total_leads`."""
    step_flags = [
        bool_or(condition).alias(name)
        for name, condition in build_step_flags(USER_MEASURES).items()
    ]
    return touches.groupBy(*DAILY_CELL_KEYS, "client_id").agg(
        *step_flags, total("lead_count").alias("total_leads")
    )


def assign_client_numbers(
    daily_clients: DataFrame, client_numbers: DataFrame, next_number: int
) -> DataFrame:
    """Assign a sequential `number`, starting at `next_number`, to each `client_id` missing from `client_numbers`.

    Clients first seen on the same day and in the same campaign get adjacent numbers, which keeps the bitmaps dense.
    """
    first_seen = (
        daily_clients.dropna(subset="client_id")
        .groupBy("client_id")
        .agg(F.min(struct(*DAILY_CELL_KEYS)).alias("seen"))
    )
    new_clients = add_row_number_by_range(
        first_seen.join(client_numbers, "client_id", "left_anti"),
        "turn",
        [],
        ["seen", "client_id"],
    )
    return new_clients.select(
        "client_id", (col("turn") + (next_number - 1)).alias("number")
    )


def pack_bitmaps(daily_clients: DataFrame, client_numbers: DataFrame) -> DataFrame:
    """Pack `daily_clients` into one row per daily cell and 64-bit `word`. Unknown clients' leads go under a null word."""
    client_bit = expr("shiftleft(1L, int(number % 64))")
    words = [
        bit_or(when(col(name), client_bit).otherwise(0)).alias(name)
        for name in USER_MEASURES
    ]
    numbered = daily_clients.join(client_numbers, "client_id", "left").withColumn(
        "word", expr("number div 64")
    )
    return numbered.groupBy(*DAILY_CELL_KEYS, "word").agg(
        *words, total("total_leads").alias("total_leads")
    )


def count_bitmaps(
    bitmaps: DataFrame, grains: Sequence[Grain], measures: Sequence[str] = MEASURES
) -> dict[Grain, DataFrame]:
    """Compute the funnel for each grain from bitmaps. The result matches `count_grains` on the source touches."""
    steps = [name for name in measures if name in USER_MEASURES]
    periods = array(
        *(
            struct(
                when(
                    grain.timeframe.dates.covers(), grain.timeframe.period_start()
                ).alias("period_start"),
                when(lit(grain.by_campaign), col("campaign")).alias("campaign"),
                lit(grain_index).alias("grain"),
            )
            for grain_index, grain in enumerate(grains)
        )
    )
    group_keys = ["grain", "period_start", *CELL_KEYS, "campaign"]
    counts = (
        bitmaps.select(*CELL_KEYS, "word", *steps, "total_leads", inline(periods))
        .dropna(subset="period_start")
        .groupBy(*group_keys, "word")
        .agg(
            *(bit_or(name).alias(name) for name in steps),
            total("total_leads").alias("total_leads")
        )
        .groupBy(*group_keys)
        .agg(
            *(
                total(bit_count(name) if name in steps else name).alias(name)
                for name in measures
            )
        )
    )
    return split_by_grain(materialize(counts), grains)
