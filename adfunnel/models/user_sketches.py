"""Mergeable daily HyperLogLog sketches for estimating distinct users in any period without rescanning visits."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    when,
    xxhash64,
)

from adfunnel.functions.dates import DateRange, month_label
from adfunnel.functions.scalars import total, sum_columns
from adfunnel.operators.funnel import CELL_KEYS, build_step_flags
from adfunnel.session import materialize
from adfunnel.sources.store import Store, Table

# A HyperLogLog sketch of 2^13 registers takes at most 8 KiB and has a standard error of about 1.2%.
LOG_REGISTERS = 13

DAILY_SKETCHES = Table(
    "daily_user_sketches",
    "date date, vertical string, channel string, "
    "users binary, adview_users binary, lead_users binary, total_leads bigint, month string",
    "month",
)


def build_daily_sketches(
    touches: DataFrame, log_registers: int = LOG_REGISTERS
) -> DataFrame:
    """Build a client sketch for each funnel step and an exact lead count, per date, vertical and channel."""
    # Hash the ID first: sketches ignore empty strings, but an empty string is a valid client ID.
    client_hash = xxhash64("client_id")
    sketches = [
        hll_sketch_agg(when(reached_step, client_hash), log_registers).alias(step)
        for step, reached_step in build_step_flags().items()
    ]
    return touches.groupBy("date", *CELL_KEYS).agg(
        *sketches, total("lead_count").alias("total_leads")
    )


def store_sketches(store: Store, sketches: DataFrame) -> None:
    """Upsert sketches into `DAILY_SKETCHES`, replacing whole days."""
    updates = materialize(sketches.withColumn("month", month_label()))
    store.overwrite_partitions(
        DAILY_SKETCHES, store.upserted(DAILY_SKETCHES, updates, ["date"])
    )


def estimate_period_funnels(
    sketches: DataFrame, periods: Mapping[str, DateRange]
) -> DataFrame:
    """Estimate the funnel for each named period by merging its daily sketches. Periods may overlap."""
    matching_periods = array_compact(
        array(*(when(dates.covers(), name) for name, dates in periods.items()))
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(step)).alias(step)
        for step in build_step_flags()
    ]
    per_period = sketches.withColumn("period", explode(matching_periods)).groupBy(
        "period", *CELL_KEYS
    )
    return per_period.agg(*estimates, *sum_columns("total_leads"))
