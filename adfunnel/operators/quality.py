"""Data quality checks on inputs and new results: low row counts, late-arriving data, bad join keys and unmapped traffic."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    last_day,
    lit,
    sequence,
    try_divide,
    when,
)

from adfunnel.config import FUNNEL_RULES, RUN_TIME
from adfunnel.functions.dates import DateRange, month_label, month_start, utc_date
from adfunnel.functions.frames import (
    broadcast_if_small,
    create_cross_product_table,
    join_null_safe,
    union_with_label,
)
from adfunnel.functions.scalars import (
    first_match,
    map_literal_values,
    total,
    sum_columns,
)
from adfunnel.operators.funnel import CELL_KEYS, count_funnel
from adfunnel.operators.reach import GroupSpec, count_groups

# Possible statuses of a refresh.
WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"


def check_row_counts(
    tables: Mapping[str, DataFrame], min_row_counts: Mapping[str, int]
) -> DataFrame:
    """Return the `row_count` of each table in `min_row_counts` and whether it `passed` its minimum."""
    counts = {
        name: tables[name].agg(count("*").alias("row_count")) for name in min_row_counts
    }
    return (
        union_with_label("check_name", **counts)
        .withColumn(
            "minimum",
            map_literal_values(col("check_name"), min_row_counts).cast("bigint"),
        )
        .withColumn("passed", col("row_count") >= col("minimum"))
    )


def daily_load_status(funnel_rows: Column, num_days: Column) -> Column:
    """Return the load status. One empty day is normal source lag and is retried the next day; more is a failure."""
    return when(funnel_rows > 0, WRITTEN).when(num_days <= 1, SKIPPED).otherwise(FAILED)


def _next_run_date(loaded_at: Column) -> Column:
    """Return the date of the first scheduled run that starts at or after `loaded_at`."""
    cutoff_offset = timedelta(
        hours=RUN_TIME.hour, minutes=RUN_TIME.minute, microseconds=1
    )
    return utc_date(loaded_at + lit(timedelta(days=1) - cutoff_offset))


def audit_daily_loads(
    touches: DataFrame,
    run_dates: DateRange,
    verticals: Sequence[str] = FUNNEL_RULES.verticals,
) -> DataFrame:
    """Reconstruct the date range, row count and status of each scheduled daily load, starting from an empty history.

    Runs depend on each other only through the high-water mark, the latest reported date seen so far. A single scan
    for each cell's first arrival therefore determines all runs, and the remaining work is bounded by the date range.
    """
    first_run = greatest("date", _next_run_date(F.min("loaded_at")))
    cell_arrivals = (
        touches.filter(run_dates.covers())
        .groupBy("date", *CELL_KEYS)
        .agg(first_run.alias("seen_on"))
    )

    reported_date = when(col("vertical").isin(*verticals), col("date"))
    previously_seen_date = when(col("seen_on") < col("run_date"), reported_date)
    resume_date = coalesce(
        F.max(previously_seen_date).over(Window.partitionBy("run_date")) + 1,
        lit(run_dates.first),
    )
    runs = (
        cell_arrivals.filter(run_dates.covers("seen_on"))
        .withColumn("run_date", explode(sequence("seen_on", lit(run_dates.last))))
        .withColumn("range_start", resume_date)
        .groupBy("run_date", "range_start")
        .agg(
            expr("count_if(date >= range_start) AS funnel_rows"),
            F.max(reported_date).alias("last_day"),
        )
    )

    range_start = coalesce("range_start", lit(run_dates.first))
    row_count = coalesce("funnel_rows", lit(0))
    status = daily_load_status(row_count, datediff("run_date", range_start) + 1)
    schedule = create_cross_product_table(
        touches.sparkSession, "run_date date", run_dates
    )
    return schedule.join(runs, "run_date", "left").select(
        "run_date",
        range_start.alias("range_start"),
        row_count.alias("funnel_rows"),
        status.alias("status"),
        "last_day",
    )


def audit_unclosed_months(touches: DataFrame) -> DataFrame:
    """Compare the users and leads available to each month's last run with the complete totals, per month and cell."""
    is_on_time = _next_run_date(col("loaded_at")) <= last_day("date")
    groups = GroupSpec(
        "complete boolean",
        "in_time boolean",
        {(False,): [(True,)], (True,): [(True,), (False,)]},
    )
    flagged_touches = touches.withColumns(
        {"month": month_start(), "in_time": is_on_time}
    )
    counts = count_groups(
        flagged_touches, groups, ["month", *CELL_KEYS], ["users", "total_leads"]
    )
    is_complete = col("complete")
    agg_exprs = [
        total(when(condition, col(measure))).alias(f"{prefix}{measure}")
        for measure in ("users", "total_leads")
        for prefix, condition in (("", is_complete), ("stored_", ~is_complete))
    ]
    missed_share = 1 - try_divide("stored_total_leads", "total_leads")
    return (
        counts.groupBy(month_label("month").alias("month"), *CELL_KEYS)
        .agg(*agg_exprs)
        .withColumn("missed_share", missed_share)
    )


def compute_arrival_lag(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows by table, month and ingestion lag in days, with the cumulative share loaded at each lag."""
    lag = datediff(utc_date("loaded_at"), "date").alias("lag_days")
    events = union_with_label(
        "table_name",
        **{name: df.select("date", "loaded_at") for name, df in tables.items()},
    )
    month_window = Window.partitionBy("table_name", "month")
    cumulative_share = F.sum("row_count").over(
        month_window.orderBy("lag_days")
    ) / F.sum("row_count").over(month_window)
    return (
        events.groupBy("table_name", month_start().alias("month"), lag)
        .agg(count("*").alias("row_count"))
        .withColumn("arrived_share", cumulative_share)
        .withColumn("month", month_label("month"))
    )


def audit_join_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Profile a join key in one row. Null keys drop rows from a join, and duplicate keys cause fan-out."""
    rows_per_key = col("copies")
    rows_per_valid_key = when(reduce(and_, map(isnotnull, key_columns)), rows_per_key)
    key_counts = df.groupBy(*key_columns).agg(count("*").alias("copies"))
    return key_counts.agg(
        total(rows_per_key).alias("row_count"),
        total(when(rows_per_valid_key.isNull(), rows_per_key)).alias("null_key_rows"),
        count(rows_per_valid_key).alias("distinct_keys"),
        count_if(rows_per_valid_key > 1).alias("repeated_keys"),
        total(rows_per_valid_key - 1).alias("surplus_rows"),
        coalesce(F.max(rows_per_valid_key), lit(0)).alias("most_rows"),
    )


def find_unmapped_touches(
    touches: DataFrame,
    categories: DataFrame,
    verticals: Sequence[str] = FUNNEL_RULES.verticals,
) -> DataFrame:
    """Summarize touches that do not map to a reported vertical, by `reason` and raw category id."""
    reason = first_match(
        [
            (isnull("category_id"), "no_category"),
            (isnull("category"), "not_an_integer"),
            (isnull("listed"), "unknown_category"),
            (isnull("vertical"), "no_vertical"),
            (~col("vertical").isin(*verticals), "other_vertical"),
        ]
    )
    return (
        touches.join(
            broadcast_if_small(categories).withColumn("listed", lit(True)),
            "category",
            "left",
        )
        .withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .groupBy("reason", "category_id", "client_id")
        .agg(count("*").alias("touches"), F.sum("lead_count").alias("total_leads"))
        .groupBy("reason", "category_id")
        .agg(
            *sum_columns("touches"),
            count("client_id").alias("users"),
            *sum_columns("total_leads"),
        )
    )


def audit_spend_coverage(touches: DataFrame, campaign_spend: DataFrame) -> DataFrame:
    """Report whether each campaign has traffic, spend or both, and compare network-reported leads with tracked leads."""
    traffic = count_funnel(touches, ["campaign"])
    status = first_match(
        [(isnull("spend"), "traffic_only"), (isnull("users"), "spend_only")], "both"
    )
    lead_difference = (col("spend_leads") - col("total_leads")).alias("lead_difference")
    return join_null_safe(traffic, campaign_spend, ["campaign"], "full").select(
        "campaign",
        status.alias("status"),
        "users",
        "total_leads",
        "spend",
        "spend_leads",
        lead_difference,
    )


def describe_table(df: DataFrame, date_column: str | None = None) -> DataFrame:
    """Return a one-row profile of a table: row count, number of top-level nulls and date coverage."""
    null_count = reduce(add, (isnull(column).cast("int") for column in df.columns))
    day = col(date_column) if date_column else lit(None).cast("date")
    day_count = count("day") if date_column else lit(None).cast("bigint")
    daily_counts = df.groupBy(day.alias("day")).agg(
        count("*").alias("row_count"), F.sum(null_count).alias("null_cells")
    )
    return daily_counts.agg(
        *sum_columns("row_count", "null_cells"),
        F.min("day").alias("first_date"),
        F.max("day").alias("last_date"),
        day_count.alias("days"),
    )
