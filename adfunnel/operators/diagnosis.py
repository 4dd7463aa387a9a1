"""Infers likely causes of campaign underperformance from month-over-month rate changes."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lit,
    map_from_arrays,
    to_date,
    try_divide,
    when,
)

from adfunnel.config import FUNNEL_RULES, REVIEW_RULES
from adfunnel.functions.frames import create_cross_product_table, join_null_safe
from adfunnel.functions.scalars import map_literal_values
from adfunnel.operators.goals import COMPARISON_PLACES
from adfunnel.operators.trends import filter_monthly_periods

UNKNOWN = "unknown"

# Recommended action for each likely cause.
ACTIONS = {
    "no_history": "Too new for a trend: check tracking and targeting, and look again next month.",
    "audience_or_creative": "Refresh the creatives and narrow or rotate the audience.",
    "landing_or_intent": "Check that the landing page and the search terms match what the ad promises.",
    "auction_cost": "Revisit bids, placements and budget pacing; the same leads have become dearer.",
    "improving_below_goal": "Keep the recent changes and hold the budget until the goal is reached.",
    "below_goal": "Compare its setup with the vertical's best campaigns and move budget to them.",
}
# Three causes require a change classified as bad. The rest are catch-alls so every red campaign gets an action.
RULE_SETS = {
    "full": tuple(ACTIONS),
    "no_catch_all": ("audience_or_creative", "landing_or_intent", "auction_cost"),
}

ROW_KEY = ["vertical", "channel", "campaign"]


def previous_month_value(value: Column | str) -> Column:
    """Return `value` for the same vertical and campaign in the previous calendar month, or null if it is missing."""
    campaign_window = Window.partitionBy("vertical", "campaign").orderBy("month")
    month_start = to_date("month", "yyyy-MM")
    is_consecutive = (
        add_months(lag(month_start).over(campaign_window), 1) == month_start
    )
    return when(is_consecutive, lag(value).over(campaign_window))


def compute_month_over_month(
    efficiency: DataFrame, threshold: float = REVIEW_RULES.swing
) -> DataFrame:
    """Compute each campaign's relative change in `cr` and `cpl`, classified as good, ok, bad or unknown."""

    def classify_change(
        change_column: str, increase_label: str, decrease_label: str
    ) -> Column:
        change = F.round(change_column, COMPARISON_PLACES)
        label = when(change >= threshold, increase_label).when(
            change <= -threshold, decrease_label
        )
        return label.when(change.isNotNull(), "ok").otherwise(UNKNOWN)

    changes = {
        f"{name}_change": try_divide(name, previous_month_value(name)) - 1
        for name in ("cr", "cpl")
    }
    classes = {
        "cr_class": classify_change("cr_change", "good", "bad"),
        "cpl_class": classify_change("cpl_change", "bad", "good"),
    }
    return (
        filter_monthly_periods(efficiency)
        .groupBy(col("period").alias("month"), "vertical", "campaign")
        .agg(
            try_divide(F.sum("lead_users"), F.sum("users")).alias("cr"),
            F.max("cpl").alias("cpl"),
        )
        .withColumns(changes)
        .withColumns(classes)
    )


def infer_likely_cause(is_red: Column) -> Column:
    """Infer the cause with a decision tree over `cr_class` and `cpl_class`. Every red row gets a cause."""
    cr_class = col("cr_class")
    cpl_class = col("cpl_class")
    return (
        when(cr_class == UNKNOWN, when(is_red, "no_history"))
        .when((cr_class == "bad") & (cpl_class == "bad"), "audience_or_creative")
        .when(cr_class == "bad", "landing_or_intent")
        .when(cpl_class == "bad", "auction_cost")
        .when(
            is_red & (cr_class == "good") & (cpl_class == "good"),
            "improving_below_goal",
        )
        .when(is_red, "below_goal")
    )


def diagnose_campaigns(rated: DataFrame, monthly_changes: DataFrame) -> DataFrame:
    """Assign a likely `cause` and an `action` to one period's rated rows, based on one month's rate changes.

    Causes are inferred heuristically and never verified with the ad networks, so `confirmed` is always false.
    """
    class_columns = ["cr_class", "cpl_class"]
    return (
        join_null_safe(
            rated,
            monthly_changes.select("vertical", "campaign", *class_columns),
            ["vertical", "campaign"],
        )
        .select(*ROW_KEY, "cr_rating", *class_columns)
        .fillna(UNKNOWN, class_columns)
        .withColumn("cause", infer_likely_cause(col("cr_rating") == "red"))
        .withColumns(
            {
                "action": map_literal_values(col("cause"), ACTIONS),
                "confirmed": lit(False),
            }
        )
    )


def _select_red_campaigns(rated: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the red rows with their conversion rate and `cause`, which is null unless the diagnosis has an action."""
    red_campaigns = rated.filter(col("cr_rating") == "red").select(*ROW_KEY, "cr")
    return join_null_safe(
        red_campaigns,
        diagnoses.dropna(subset="action").select(*ROW_KEY, "cause"),
        ROW_KEY,
    )


def find_undiagnosed_campaigns(rated: DataFrame, diagnoses: DataFrame) -> DataFrame:
    """Return the red rows that are missing a cause or an action in `diagnoses`. The result should be empty."""
    return _select_red_campaigns(rated, diagnoses).filter(isnull("cause")).drop("cause")


def evaluate_rule_sets(
    rated: DataFrame,
    diagnoses: DataFrame,
    rule_sets: Mapping[str, Sequence[str]] = RULE_SETS,
) -> DataFrame:
    """Return each red row once per `rule_set`, with a `diagnosed` flag for whether the set includes its cause."""
    coverage_flags = [
        col("cause").isin(*causes).eqNullSafe(True) for causes in rule_sets.values()
    ]
    results = explode(map_from_arrays(lit(list(rule_sets)), array(*coverage_flags)))
    return _select_red_campaigns(rated, diagnoses).select(
        results.alias("rule_set", "diagnosed"), *ROW_KEY, "cr"
    )


def compute_rule_set_coverage(
    evaluations: DataFrame,
    rule_sets: Iterable[str] = RULE_SETS,
    verticals: Sequence[str] = FUNNEL_RULES.verticals,
) -> DataFrame:
    """Count red and undiagnosed rows per vertical and rule set; `passed` is true when no row is undiagnosed."""
    keys = ["vertical", "rule_set"]
    counts = evaluations.groupBy(*keys).agg(
        count("*").alias("red_rows"),
        count_if(~col("diagnosed")).alias("undiagnosed_rows"),
    )
    grid = create_cross_product_table(
        evaluations.sparkSession,
        "vertical string, rule_set string",
        verticals,
        rule_sets,
    )
    return (
        grid.join(counts, keys, "left")
        .fillna(0)
        .withColumn("passed", col("undiagnosed_rows") == 0)
    )
