"""Approximate queries, forecasts and machine learning models."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import join_null_safe
from adfunnel.models import (
    assists,
    audiences,
    forecast,
    prices,
    root_causes,
    user_sketches,
)
from adfunnel.operators.diagnosis import infer_likely_cause
from adfunnel.operators.goals import rate_against_goals
from adfunnel.operators.listings import filter_eligible_ads
from adfunnel.operators.periods import (
    ROLLING,
    YEAR_TO_DATE,
    filter_date_range,
    rolling_window,
)
from adfunnel.operators.traffic import filter_identified_clients, filter_paid_traffic
from adfunnel.plans.datasets import monthly_timeframe, read_reported_touches
from adfunnel.plans.review import Review
from adfunnel.plans.scoring import SCORES, train_and_score
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def approx_period_users(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Store daily sketches per vertical and channel, then estimate the rolling, monthly and year-to-date funnels."""
    periods = {
        ROLLING: DateRange.rolling(as_of, FUNNEL_RULES.window_days),
        YEAR_TO_DATE: DateRange.year_to_date(as_of),
    }
    months = [f"{as_of.year}-{month:02d}" for month in range(1, as_of.month + 1)]
    periods |= {month: DateRange.month(month) for month in months}
    start_date = min(date_range.first for date_range in periods.values())

    store = Store.scratch(spark)
    touches = filter_date_range(
        read_reported_touches(Sources(spark, location)), start_date, as_of
    )
    user_sketches.store_sketches(store, user_sketches.build_daily_sketches(touches))
    return user_sketches.estimate_period_funnels(
        store.read(user_sketches.DAILY_SKETCHES), periods
    )


def approx_campaign_overlap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Find campaign pairs with substantial audience overlap in the rolling window."""
    touches = rolling_window(read_reported_touches(Sources(spark, location)), as_of)
    return audiences.find_similar_audiences(filter_identified_clients(touches))


def approx_price_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate property price terciles per city, category, ad type and approval year."""
    return prices.compute_price_terciles(
        filter_eligible_ads(Sources(spark, location).read("ads"))
    )


def fit_price_uplifts(spark: SparkSession, location: str) -> DataFrame:
    """Fit yearly property price uplift factors from the listings, for comparison with the configured ones."""
    return prices.fit_uplifts(filter_eligible_ads(Sources(spark, location).read("ads")))


def campaign_assisted_conversion(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each campaign's probability of producing a lead on the same visit or a later one."""
    visits = filter_date_range(
        Sources(spark, location).visits(["lead_count"]),
        FUNNEL_RULES.history_start,
        as_of,
    )
    return assists.compute_assisted_conversion(
        filter_identified_clients(filter_paid_traffic(visits))
    )


def lead_propensity(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Score paid visits in the rolling window with a model trained on visits before the window."""
    store = Store.scratch(spark)
    train_and_score(
        Sources(spark, location),
        store,
        DateRange.rolling(as_of, FUNNEL_RULES.window_days),
    )
    return store.read(SCORES)


def forecast_daily_leads(
    spark: SparkSession,
    location: str,
    as_of: date = REPORT_DATE,
    horizon_days: int = 14,
) -> DataFrame:
    """Forecast leads for the last `horizon_days` complete days from prior history, for backtesting against actuals."""
    training_range = DateRange(
        FUNNEL_RULES.history_start, as_of - timedelta(days=horizon_days + 1)
    )
    return forecast.forecast_leads(
        read_reported_touches(Sources(spark, location)), training_range, horizon_days
    )


def _build_monthly_review(spark: SparkSession, location: str, as_of: date) -> Review:
    timeframes = [monthly_timeframe(as_of)]
    return Review.from_sources(
        Sources(spark, location), as_of, campaigns=timeframes, spend=timeframes
    )


def _with_rule_cause(causes: DataFrame, review: Review) -> DataFrame:
    rated = rate_against_goals(
        review.swings.withColumn("period", col("month")), review.targets
    )
    rule_cause = infer_likely_cause(col("cr_rating") == "red").alias("rule_cause")
    rule_based_causes = rated.select(
        *root_causes.CAMPAIGN_MONTH_KEY, "cr_change", "cpl_change", rule_cause
    )
    return join_null_safe(causes, rule_based_causes, root_causes.CAMPAIGN_MONTH_KEY)


def learn_root_causes(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the model-inferred cause of each month-over-month change, alongside the rule-based `rule_cause`."""
    review = _build_monthly_review(spark, location, as_of)
    return _with_rule_cause(root_causes.explain_cpl_changes(review.efficiency), review)


def predict_confirmed_causes(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Predict the cause of each monthly change from past findings, alongside the confirmed and rule-based causes."""
    review = _build_monthly_review(spark, location, as_of)
    predictions = root_causes.predict_findings(
        review.efficiency, review.sources.read("confirmed_causes")
    )
    return _with_rule_cause(predictions, review)
