"""Exact funnel counts: distinct users who visited, viewed an ad, saved an ad or sent a lead.

Users are distinct within a row but may appear in many rows, so the counts are not additive and one grain
can't be rolled up from another. Each grain is computed directly from the touches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc,
    expr,
    map_from_entries,
    struct,
    try_element_at,
)

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import month_label, month_start
from adfunnel.functions.frames import add_row_number, explode_values
from adfunnel.functions.scalars import sum_columns

CELL_KEYS = ("vertical", "channel")
MEASURES = ("users", "adview_users", "lead_users", "total_leads")

# Maps each step's measure to the touch count column that must be positive for a client to reach that step.
STEPS = {
    "save_users": "save_count",
    "adview_users": "adview_count",
    "lead_users": "lead_count",
}


def get_required_touch_fields(measures: Sequence[str]) -> list[str]:
    """Return the touch fields needed to compute `measures`."""
    count_fields = {
        STEPS.get(measure, "lead_count") for measure in measures if measure != "users"
    }
    return ["category_id", *sorted(count_fields)]


def build_step_flags(measures: Sequence[str] = MEASURES) -> dict[str, Column]:
    """Map `users` and each step in `measures` to the condition under which a touch's client counts toward it."""
    has_client_id = col("client_id").isNotNull()
    return {"users": has_client_id} | {
        step: has_client_id & (col(STEPS[step]) > 0)
        for step in measures
        if step in STEPS
    }


def count_funnel(touches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the four `MEASURES` per group.

    Steps are independent: a lead user need not have viewed an ad. A null client ID adds leads but no user.

    Rows are first aggregated to one per group and client, then counted. This shuffles each client once rather
    than once per distinct count, distributes a skewed campaign across all tasks, pre-aggregates a high-volume
    client before the shuffle, and also works on streaming DataFrames.
    """
    steps = [measure for measure in MEASURES if measure in STEPS]
    step_flags = [expr(f"bool_or({STEPS[step]} > 0) AS {step}") for step in steps]
    step_counts = [
        expr(f"count(client_id) FILTER (WHERE {step}) AS {step}") for step in steps
    ]
    clients = touches.groupBy(*by, "client_id").agg(
        *step_flags, F.sum("lead_count").alias("total_leads")
    )
    return clients.groupBy(*by).agg(
        count("client_id").alias("users"), *step_counts, *sum_columns("total_leads")
    )


def count_monthly_funnel(touches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Apply `count_funnel` per calendar `month` and group."""
    counts = count_funnel(touches.withColumn("month", month_start()), ["month", *by])
    return counts.withColumn("month", month_label("month"))


def build_funnel_summary(touches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the funnel per vertical and channel. Pass `by=["date"]` for the daily funnel."""
    return count_funnel(touches, [*by, *CELL_KEYS])


def filter_by_min_users(
    campaigns: DataFrame, min_users: int = FUNNEL_RULES.min_campaign_users
) -> DataFrame:
    """Keep campaign rows with at least `min_users` users, since rates from smaller samples are unreliable."""
    return campaigns.filter(col("users") >= min_users)


def build_campaign_funnel(
    touches: DataFrame,
    min_users: int = FUNNEL_RULES.min_campaign_users,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the funnel per vertical, channel and raw campaign name, keeping rows with at least `min_users` users."""
    return filter_by_min_users(
        count_funnel(touches, [*by, *CELL_KEYS, "campaign"]), min_users
    )


def rank_campaigns(
    campaigns: DataFrame, by: Sequence[str] = (), row_count: int | None = None
) -> DataFrame:
    """Add each row's `rank` within its vertical, ordered by users descending, then by channel and campaign name.

    Pass `row_count` if the number of rows is already known from a quality check.
    """
    order = [desc("users"), asc("channel"), asc_nulls_last("campaign")]
    return add_row_number(
        campaigns, "rank", [*by, "vertical"], order, at_most=row_count
    )


def fill_grid(
    summary: DataFrame, rules: FunnelRules = FUNNEL_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return exactly one row per period in `summary` and reported vertical and channel, filling missing cells with 0.

    Without `by`, the full grid is returned even if `summary` is empty. The input is scanned only once: each
    period has few cells, so they are collected into a map and looked up for each grid row.
    """
    measures = [column for column in summary.columns if column not in (*by, *CELL_KEYS)]
    cell_map = map_from_entries(
        collect_list(struct(struct(*CELL_KEYS), struct(*measures)))
    )
    return (
        summary.groupBy(*by)
        .agg(cell_map.alias("cells"))
        .withColumn("vertical", explode_values(rules.verticals))
        .withColumn("channel", explode_values(rules.channels))
        .withColumn("found", try_element_at("cells", struct(*CELL_KEYS)))
        .selectExpr(
            *by,
            *CELL_KEYS,
            *(f"coalesce(found.{name}, 0) AS {name}" for name in measures),
        )
    )
