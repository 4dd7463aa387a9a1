"""Attributes leads to the paid visits that generated them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    expr,
    isnull,
    lit,
    when,
)

from adfunnel.config import FUNNEL_RULES, PROPERTY_SEGMENT_RULES, SegmentRules
from adfunnel.functions.dates import month_label, month_start
from adfunnel.functions.frames import (
    JoinKeyBloomFilter,
    join_aggregated_facts,
    union_with_label,
)
from adfunnel.functions.scalars import first_match, total, sum_columns
from adfunnel.operators.listings import has_segment, in_categories, is_eligible
from adfunnel.operators.traffic import is_paid, filter_paid_traffic
from adfunnel.session import materialize_with_metric
from adfunnel.sources.schemas import VISIT_KEY


def attribute_leads(
    leads: DataFrame,
    visits: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    channels: Sequence[str] = FUNNEL_RULES.channels,
    visit_columns: Sequence[str] = (),
) -> DataFrame:
    """Count matching pairs of lead and paid visit rows as `paid_leads`, per visit and listing.

    Rows are not deduplicated: a lead whose visit row appears twice counts twice. Both sides are
    pre-aggregated and their counts multiplied, so duplicates never fan out in the join. Few visits
    have a lead, and the rest are filtered out before the shuffle.
    """
    lead_counts = (
        leads.filter(in_categories(rules))
        .groupBy(*VISIT_KEY, "ad_id")
        .agg(count("*").alias("lead_rows"))
    )
    visit_rows = count("*").alias("visit_rows")
    matched = join_aggregated_facts(
        lead_counts,
        filter_paid_traffic(visits, channels),
        VISIT_KEY,
        [visit_rows],
        visit_columns,
    )
    pair_count = col("lead_rows") * col("visit_rows")
    return matched.select(
        *VISIT_KEY, *visit_columns, "ad_id", pair_count.alias("paid_leads")
    )


def attribute_counted_leads(
    leads: DataFrame,
    visits: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    channels: Sequence[str] = FUNNEL_RULES.channels,
) -> DataFrame:
    """Attribute leads like `attribute_leads`, for deduplicated tables with a `rows` count. Visit columns are kept.

    The join needs no shuffle if both tables are bucketed identically by client and visit ID.
    """
    lead_counts = leads.filter(in_categories(rules)).withColumnsRenamed(
        {"date": "lead_date", "rows": "lead_rows"}
    )
    # Using the date as a third join key would make Spark ignore the bucketing.
    is_same_day = datediff("date", "lead_date") == 0
    matched = (
        filter_paid_traffic(visits, channels)
        .join(lead_counts, ["client_id", "visit_id"])
        .filter(is_same_day)
    )
    return matched.withColumn("paid_leads", col("rows") * col("lead_rows")).drop(
        "rows", "lead_rows", "lead_date"
    )


def compute_filter_pass_rates(
    leads: DataFrame,
    visits: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    channels: Sequence[str] = FUNNEL_RULES.channels,
) -> DataFrame:
    """Count monthly `paid_visits`, those `with_lead`, and those that pass the lead key Bloom filter (`shuffled`).

    `false_pass_rate` is the false positive rate: the share of visits without a lead that are still shuffled.
    """
    lead_keys, key_count = materialize_with_metric(
        leads.filter(in_categories(rules)).select(*VISIT_KEY).distinct(), count("*")
    )
    paid_visits = filter_paid_traffic(visits, channels).select(*VISIT_KEY)
    candidates = (
        JoinKeyBloomFilter(lead_keys, VISIT_KEY, key_count=key_count)
        .possible_partners(paid_visits)
        .groupBy(*VISIT_KEY)
        .count()
    )
    flagged = candidates.join(
        lead_keys.withColumn("has_lead", lit(True)), list(VISIT_KEY), "left"
    )
    step_counts = union_with_label(
        "step", paid=paid_visits.groupBy("date").count(), passed=flagged
    )
    conditions = {
        "paid_visits": "step = 'paid'",
        "with_lead": "has_lead",
        "shuffled": "step = 'passed'",
    }
    monthly = step_counts.groupBy(month_label().alias("month")).agg(
        *(
            total(when(expr(condition), col("count"))).alias(name)
            for name, condition in conditions.items()
        )
    )
    return monthly.withColumn(
        "false_pass_rate",
        expr("try_divide(shuffled - with_lead, paid_visits - with_lead)"),
    )


def count_leads_per_ad(attributed: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum paid leads per listing. Pre-aggregating prevents a promoted listing from skewing downstream joins."""
    return attributed.groupBy(*by, "ad_id").agg(*sum_columns("paid_leads"))


def join_ads_with_leads(ads: DataFrame, ad_leads: DataFrame) -> DataFrame:
    """Return the listings that have paid leads, with their counts. Only these need a segment assigned."""
    return ads.join(ad_leads, "ad_id")


def count_segment_leads(segmented: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count paid leads and the distinct `ads` that received them, per segment.

    A listing's leads count once per occurrence in the new-build list, using a weight instead of duplicate rows.
    """
    weighted_leads = col("paid_leads") * coalesce("times_listed", lit(1))
    return segmented.groupBy(*by, "segment").agg(
        F.sum(weighted_leads).alias("paid_leads"), count_distinct("ad_id").alias("ads")
    )


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def count_lead_outcomes(
    leads: DataFrame,
    visits: DataFrame,
    ads: DataFrame,
    rules: SegmentRules = PROPERTY_SEGMENT_RULES,
    channels: Sequence[str] = FUNNEL_RULES.channels,
) -> DataFrame:
    """Count lead rows per month and outcome. Each row counts once, under the first attribution step it fails, if any."""
    is_other_category = _is_not_true(in_categories(rules)).alias("foreign")
    lead_counts = leads.groupBy(*VISIT_KEY, "ad_id", is_other_category).agg(
        count("*").alias("lead_rows")
    )
    is_unpaid = _is_not_true(bool_or(is_paid(channels))).alias("unpaid")
    visit_outcome = first_match(
        [
            (col("foreign"), "other_category"),
            (isnull("unpaid"), "no_visit"),
            (col("unpaid"), "unpaid_or_bot"),
        ]
    )
    # Only leads that pass the visit checks need a listing lookup; the rest aggregate to a few rows per month.
    lookup_ad_id = when(visit_outcome.isNull(), col("ad_id")).alias("ad_id")
    visit_outcome_counts = (
        join_aggregated_facts(lead_counts, visits, VISIT_KEY, [is_unpaid], how="left")
        .groupBy(
            month_start().alias("month"),
            visit_outcome.alias("visit_outcome"),
            lookup_ad_id,
        )
        .agg(*sum_columns("lead_rows"))
    )
    ad_outcome = first_match(
        [
            (_is_not_true(is_eligible(rules)), "ineligible_ad"),
            (_is_not_true(has_segment(rules)), "no_segment"),
        ],
        "attributed",
    )
    outcome = coalesce("visit_outcome", "ad_outcome", lit("unknown_ad"))
    return (
        visit_outcome_counts.join(
            ads.select("ad_id", ad_outcome.alias("ad_outcome")), "ad_id", "left"
        )
        .groupBy("month", outcome.alias("outcome"))
        .agg(*sum_columns("lead_rows"))
        .withColumn(
            "month_share",
            col("lead_rows") / F.sum("lead_rows").over(Window.partitionBy("month")),
        )
        .withColumn("month", month_label("month"))
    )
