"""Identifies the lever behind a campaign's month-over-month change, using the history of all campaigns.

Cost per lead is the product of four levers. A lever's observed change is a real change plus sampling noise,
which the decision tree can't separate. This module fits a random-effects model (DerSimonian and Laird, 1986),
which needs no labeled causes: it estimates the variance of each lever's real month-over-month changes,
and applies shrinkage to every observed change to estimate its real component.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    exp,
    expm1,
    expr,
    greatest,
    lit,
    log,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from adfunnel.functions.frames import join_null_safe
from adfunnel.functions.scalars import sum_columns
from adfunnel.operators.diagnosis import previous_month_value
from adfunnel.operators.funnel import MEASURES
from adfunnel.operators.trends import filter_monthly_periods
from adfunnel.session import materialize

NO_REAL_CHANGE = "no_real_change"
# Each lever is a (numerator, denominator) ratio where higher is worse. Their product is spend / leads.
LEVERS = {
    "auction_cost": ("spend", "users"),
    "audience_or_creative": ("users", "adview_users"),
    "landing_or_intent": ("adview_users", "lead_users"),
    "contact_depth": ("lead_users", "total_leads"),
}
CAMPAIGN_MONTH_KEY = ["month", "vertical", "campaign"]

# Lower bound for all log-scale variances.
MIN_VARIANCE = 1e-6
# With this slope, the logistic function approximates the normal CDF to within 0.01.
NORMAL_SLOPE = 1.702


def compute_lever_shifts(efficiency: DataFrame) -> DataFrame:
    """Return the log change (`shift`) and its sampling variance (`noise`) per month, vertical, campaign and `lever`."""

    def smooth(name: str) -> Column:
        return when(col(name) >= 0, col(name) + 0.5)

    def compute_log_change(numerator: str, denominator: str) -> Column:
        log_ratio = log(smooth(numerator) / smooth(denominator))
        # Binomial variance of a log proportion, kept positive when the two counts are equal.
        variance = (F.abs(col(numerator) - col(denominator)) + 1) / (
            smooth(numerator) * smooth(denominator)
        )
        shift_variance = greatest(
            variance + previous_month_value(variance), lit(MIN_VARIANCE)
        )
        return struct(
            (log_ratio - previous_month_value(log_ratio)).alias("shift"),
            shift_variance.alias("noise"),
        )

    return (
        filter_monthly_periods(efficiency)
        .withColumnRenamed("period", "month")
        .groupBy(*CAMPAIGN_MONTH_KEY)
        .agg(*sum_columns(*MEASURES), F.max("spend").alias("spend"))
        .withColumns(
            {lever: compute_log_change(*ratio) for lever, ratio in LEVERS.items()}
        )
        .unpivot(CAMPAIGN_MONTH_KEY, list(LEVERS), "lever", "change")
        .select(*CAMPAIGN_MONTH_KEY, "lever", "change.*")
        .dropna(subset="shift")
    )


def fit_lever_priors(shifts: DataFrame) -> DataFrame:
    """Estimate each lever's mean shift across campaigns (`drift`) and the variance of its real changes (`spread`)."""
    lever_stats = (
        shifts.selectExpr("lever", "shift", "1 / noise AS weight")
        .groupBy("lever")
        .agg(
            expr("count(*) AS n"),
            expr("sum(weight) AS weights"),
            expr("sum(weight * weight) AS squared_weights"),
            expr("sum(weight * shift) / sum(weight) AS drift"),
            expr("sum(weight * shift * shift) AS squares"),
        )
    )
    excess_dispersion = expr("squares - weights * drift * drift - (n - 1)")
    spread = when(
        col("n") > 1,
        try_divide(excess_dispersion, expr("weights - squared_weights / weights")),
    )
    return lever_stats.select(
        "lever", "drift", greatest(spread, lit(MIN_VARIANCE)).alias("spread"), "weights"
    )


def estimate_real_shifts(efficiency: DataFrame) -> DataFrame:
    """Return the shrinkage estimate of each lever's shift (`real`) and its standard error (`uncertainty`)."""
    shifts = materialize(compute_lever_shifts(efficiency))
    reliability = col("spread") / (col("spread") + col("noise"))
    real_shift = col("drift") + reliability * (col("shift") - col("drift"))
    # The drift is also an estimate; its error contributes more when a campaign's own data is less reliable.
    uncertainty = sqrt(
        reliability * col("noise") + (1 - reliability) ** 2 / col("weights")
    )
    with_priors = shifts.join(broadcast(fit_lever_priors(shifts)), "lever")
    return with_priors.select(
        *CAMPAIGN_MONTH_KEY,
        "lever",
        real_shift.alias("real"),
        uncertainty.alias("uncertainty"),
    )


def explain_cpl_changes(
    efficiency: DataFrame, min_effect: float = 0.1, min_probability: float = 0.9
) -> DataFrame:
    """Return the credible lever with the largest shift as `learned_cause`, per campaign month with a previous month.

    `cpl_effect` is the relative change in cost per lead attributed to this lever, and `chance_real` is the
    probability that its true effect exceeds `min_effect`. A lever is credible if that is at least `min_probability`.
    If none is, the cause is "no_real_change" and the metrics describe the lever with the largest estimated shift.
    """
    real_shift = col("real")
    uncertainty = col("uncertainty")
    probability = 1 / (
        1
        + exp(
            -NORMAL_SLOPE * (F.abs(real_shift) - math.log1p(min_effect)) / uncertainty
        )
    )
    metrics = probability.alias("chance_real"), expm1(real_shift).alias("cpl_effect")
    candidate = struct(
        probability >= min_probability, F.abs(real_shift), "lever", *metrics
    )
    is_credible = col("chance_real") >= min_probability
    return (
        estimate_real_shifts(efficiency)
        .groupBy(*CAMPAIGN_MONTH_KEY)
        .agg(F.max(candidate).alias("largest"))
        .select(*CAMPAIGN_MONTH_KEY, "largest.*")
        .withColumn(
            "learned_cause", when(is_credible, col("lever")).otherwise(NO_REAL_CHANGE)
        )
        .select(*CAMPAIGN_MONTH_KEY, "learned_cause", "chance_real", "cpl_effect")
    )


def predict_findings(efficiency: DataFrame, confirmed: DataFrame) -> DataFrame:
    """Predict the cause an account review would find for each campaign month, training on the `confirmed` findings.

    Uses Gaussian naive Bayes over `estimate_real_shifts`, with a mean per cause and lever and one variance per lever.
    Each month is held out from its own training data, so `predicted_cause` can be evaluated against `confirmed_cause`.
    """
    findings = confirmed.select(
        *CAMPAIGN_MONTH_KEY, col("cause").alias("confirmed_cause")
    ).dropna(subset="confirmed_cause")
    shifts = materialize(
        join_null_safe(
            estimate_real_shifts(efficiency), findings.distinct(), CAMPAIGN_MONTH_KEY
        )
    )
    moments = map(
        expr, ("count(*) AS n", "sum(real) AS sum", "sum(real * real) AS squares")
    )
    by_month = shifts.dropna(subset="confirmed_cause").groupBy(
        expr("month AS source"), "lever", "confirmed_cause"
    )
    lever_window = "OVER (PARTITION BY month, lever)"
    models = (
        shifts.select("month", "lever")
        .distinct()
        .join(by_month.agg(*moments), "lever")
        .filter("source != month")
        .groupBy("month", "lever", col("confirmed_cause").alias("cause"))
        .agg(*sum_columns("n", "sum", "squares"))
        .selectExpr(
            *(
                "month",
                "lever",
                "cause",
                "sum / n AS mean",
                f"n / sum(n) {lever_window} AS prior",
            ),
            f"greatest(sum(squares - sum * sum / n) {lever_window} / sum(n) {lever_window}, {MIN_VARIANCE}) AS variance",
        )
    )
    log_odds = expr("avg(ln(prior)) - sum(pow(real - mean, 2) / variance) / 2 AS odds")
    scored = (
        shifts.join(models, ["month", "lever"])
        .groupBy(*CAMPAIGN_MONTH_KEY, "confirmed_cause", "cause")
        .agg(log_odds)
    )
    ranked_causes = sort_array(collect_list(struct("odds", "cause")), asc=False).alias(
        "ranked"
    )
    probability = "1 / aggregate(ranked, 0D, (total, it) -> total + exp(it.odds - ranked[0].odds)) AS chance"
    rankings = scored.groupBy(*CAMPAIGN_MONTH_KEY, "confirmed_cause").agg(ranked_causes)
    return rankings.selectExpr(
        *CAMPAIGN_MONTH_KEY,
        "ranked[0].cause AS predicted_cause",
        probability,
        "confirmed_cause",
    )
