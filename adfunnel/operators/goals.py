"""Derive conversion and cost targets from the plan, resolve them by period, and rate results against them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    isnull,
    lit,
    try_divide,
    when,
)

from adfunnel.config import FUNNEL_RULES, REVIEW_RULES
from adfunnel.functions.frames import explode_values, create_literal_table
from adfunnel.functions.scalars import nan_to_null
from adfunnel.operators.periods import ROLLING, YEAR_TO_DATE

# Maps each goal metric to its (numerator, denominator) plan metrics.
GOAL_METRICS = {
    "cr": ("lead_users", "users"),
    "cpl": ("budget", "leads"),
    "cp_dau": ("budget", "users"),
    "cp_dwl": ("budget", "lead_users"),
    "cp_mau": ("budget", "monthly_users"),
    "cp_mwl": ("budget", "monthly_lead_users"),
}
# The metrics that campaigns are rated on; only these have monthly targets.
RATED_METRICS = ("cr", "cpl")
SECOND_HALF_START = 7
# Manually entered targets are rounded to these increments.
RATE_STEP, COST_STEP = 0.0001, 1.0
# Round ratios before comparing them with a threshold so floating-point error can't change the result.
COMPARISON_PLACES = 9

GOAL_KEY = ["vertical", "period", "metric"]


def select_sheet(figures: DataFrame, name: str) -> DataFrame:
    """Return the rows of one manually maintained sheet: "plan", "goal" or "health"."""
    return figures.filter(col("sheet") == name).drop("sheet")


def sum_metric(metric: str, value_column: str = "amount") -> Column:
    """Sum one metric from long-format rows, returning null if it has no values."""
    return F.sum(when(col("metric") == metric, col(value_column)))


def _list_months(year: int) -> list[str]:
    return [f"{year}-{month:02d}" for month in range(1, 13)]


def _get_goal_period(year: int, month: int | None, metric: str) -> str:
    """Return the stored period whose target applies to a month, or to the whole year if `month` is None."""
    if month is not None and month >= SECOND_HALF_START:
        return f"{year}-H2"
    if month is not None and metric in RATED_METRICS:
        return f"{year}-{month:02d}"
    return str(year)


def derive_goals_from_plan(plan: DataFrame, year: int) -> DataFrame:
    """Compute each metric's monthly, second-half and annual `target` as a ratio of sums."""
    months = _list_months(year)
    month = col("period")
    second_half = when(month >= months[SECOND_HALF_START - 1], f"{year}-H2")
    rollup_periods = array_compact(array(month, second_half, lit(str(year))))
    ratios = [
        try_divide(sum_metric(numerator), sum_metric(denominator)).alias(metric)
        for metric, (numerator, denominator) in GOAL_METRICS.items()
    ]
    return (
        plan.filter(month.isin(months))
        .withColumn("period", explode(rollup_periods))
        .groupBy("vertical", "period")
        .agg(*ratios)
        .unpivot(["vertical", "period"], list(GOAL_METRICS), "metric", "target")
    )


def resolve_goals(
    goals: DataFrame, as_of: date, verticals: Sequence[str] = FUNNEL_RULES.verticals
) -> DataFrame:
    """Look up the stored `target` for every vertical, metric and reporting period of the year.

    January to June have monthly conversion rate and cost-per-lead targets and use annual targets for other metrics.
    July to December share the H2 targets. The rolling period uses the targets for the month of `as_of`, and the
    year to date uses the annual targets. Missing targets remain null.
    """
    month_numbers = {
        label: number for number, label in enumerate(_list_months(as_of.year), start=1)
    }
    month_numbers |= {ROLLING: as_of.month, YEAR_TO_DATE: None}
    period_mappings = [
        (period, metric, _get_goal_period(as_of.year, month, metric))
        for period, month in month_numbers.items()
        for metric in GOAL_METRICS
    ]
    period_lookup = create_literal_table(
        goals.sparkSession,
        period_mappings,
        "period string, metric string, goal_period string",
    )
    stored_goals = goals.withColumnsRenamed(
        {"period": "goal_period", "amount": "target"}
    )
    return (
        period_lookup.withColumn("vertical", explode_values(verticals))
        .join(stored_goals, ["vertical", "goal_period", "metric"], "left")
        .select(*GOAL_KEY, "goal_period", "target")
    )


def reconcile_goals(goals: DataFrame, plan: DataFrame, year: int) -> DataFrame:
    """Return targets that are "missing", "unexpected", or at least one rounding increment off the plan ("differs")."""
    required_keys = {
        (_get_goal_period(year, month, metric), metric)
        for month in (None, *range(1, 13))
        for metric in GOAL_METRICS
    }
    expected_goals = (
        derive_goals_from_plan(plan, year)
        .join(
            create_literal_table(
                plan.sparkSession, required_keys, "period string, metric string"
            ),
            ["period", "metric"],
        )
        .select(*GOAL_KEY, col("target").alias("plan_target"))
        .filter("plan_target IS NOT NULL")
    )
    stored_goals = goals.select(*GOAL_KEY, col("amount").alias("stored_target")).filter(
        "stored_target IS NOT NULL"
    )
    abs_diff = F.round(
        F.abs(col("stored_target") - col("plan_target")), COMPARISON_PLACES
    )
    tolerance = when(col("metric") == "cr", RATE_STEP).otherwise(COST_STEP)
    issue = (
        when(isnull("stored_target"), "missing")
        .when(isnull("plan_target"), "unexpected")
        .when(abs_diff >= tolerance, "differs")
    )
    return (
        stored_goals.join(expected_goals, GOAL_KEY, "full")
        .withColumn("issue", issue)
        .filter("issue IS NOT NULL")
    )


def attach_goals(df: DataFrame, resolved_goals: DataFrame) -> DataFrame:
    """Add the `cr_goal` and `cpl_goal` for each row's period and vertical."""
    targets = [
        sum_metric(metric, "target").alias(f"{metric}_goal") for metric in RATED_METRICS
    ]
    return df.join(
        resolved_goals.groupBy("period", "vertical").agg(*targets),
        ["period", "vertical"],
        "left",
    )


def rate_against_goals(
    efficiency: DataFrame,
    resolved_goals: DataFrame,
    margin: float = REVIEW_RULES.goal_margin,
) -> DataFrame:
    """Add `cr_rating` and `cpl_rating`: green at goal or better, yellow up to `margin` worse, otherwise red.

    The rating is null if the value is missing or the goal is missing or not positive.
    """

    def rate_metric(metric: str, higher_is_better: bool) -> Column:
        goal = nan_to_null(f"{metric}_goal")
        relative_gap = when(goal > 0, col(metric) / goal - 1)
        shortfall = F.round(
            -relative_gap if higher_is_better else relative_gap, COMPARISON_PLACES
        )
        return (
            when(shortfall <= 0, "green")
            .when(shortfall <= margin, "yellow")
            .when(shortfall > margin, "red")
        )

    ratings = {
        "cr_rating": rate_metric("cr", True),
        "cpl_rating": rate_metric("cpl", False),
    }
    return attach_goals(efficiency, resolved_goals).withColumns(ratings)


def compare_with_goals(actuals: DataFrame, resolved_goals: DataFrame) -> DataFrame:
    """Add `target` and `met` to long-format `actual` values. Higher is better for rates, lower for costs."""
    actual = col("actual")
    target = nan_to_null("target")
    is_met = when(col("metric") == "cr", actual >= target).otherwise(actual <= target)
    return actuals.join(
        resolved_goals.drop("goal_period"), GOAL_KEY, "left"
    ).withColumn("met", is_met)


def goal_gap(kpis: DataFrame, resolved_goals: DataFrame) -> DataFrame:
    """Compute the signed difference between each vertical's rolling `cr` and `cpl` and their targets."""
    rolling_kpis = kpis.filter(col("period") == ROLLING)
    actuals = rolling_kpis.unpivot(
        ["vertical", "period"], list(RATED_METRICS), "metric", "actual"
    )
    gap = col("actual") - col("target")
    return (
        compare_with_goals(actuals, resolved_goals)
        .withColumns({"gap": gap, "relative_gap": try_divide(gap, "target")})
        .select("vertical", "metric", "actual", "target", "gap", "relative_gap", "met")
    )
