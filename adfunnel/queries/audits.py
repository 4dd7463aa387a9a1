"""Reports on data quality and the manually maintained campaign naming rules."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from adfunnel.config import FUNNEL_RULES, MINIMUM_ROWS, NETWORK_RULES, NetworkRule
from adfunnel.documents.layout import LIVE, MONTHLY, SEGMENT
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import union_with_label
from adfunnel.operators import networks, quality
from adfunnel.operators.demand import get_latest_week
from adfunnel.operators.periods import Timeframe, filter_date_range, rolling_window
from adfunnel.operators.spend import compute_campaign_spend
from adfunnel.operators.traffic import explode_touches, filter_paid_traffic
from adfunnel.plans import datasets
from adfunnel.plans.archive import latest_dataset
from adfunnel.plans.live import carry_forward_saves
from adfunnel.plans.outcome import get_tables_to_validate
from adfunnel.plans.segments import read_effectiveness_week
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.schemas import FACT_TABLES, JOIN_KEYS
from adfunnel.sources.warehouse import Sources

# Proposed rules: recognise network tags as name prefixes, and give explicit tags precedence over other patterns.
PROPOSED_NETWORK_RULES = (
    NetworkRule("Google", "^gg_"),
    NetworkRule("Facebook", "^fb_|_fb_"),
    *NETWORK_RULES,
)


def _read_campaign_names(spark: SparkSession, location: str) -> DataFrame:
    return networks.count_visits_by_campaign(
        filter_paid_traffic(Sources(spark, location).visits())
    )


def classify_networks(spark: SparkSession, location: str) -> DataFrame:
    """Classify each paid campaign and channel by ad network."""
    classified = networks.classify_network(_read_campaign_names(spark, location))
    return classified.select("campaign", "channel", "network", "visit_rows")


def network_rule_change(
    spark: SparkSession,
    location: str,
    old_rules: Sequence[NetworkRule] = NETWORK_RULES,
    new_rules: Sequence[NetworkRule] = PROPOSED_NETWORK_RULES,
) -> DataFrame:
    """Return the campaigns whose network differs between `old_rules` and `new_rules`."""
    relabelled = networks.find_relabelled_campaigns(
        _read_campaign_names(spark, location), old_rules, new_rules
    )
    return relabelled.select(
        "campaign", "channel", "old_network", "new_network", "visit_rows"
    )


def check_row_counts(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Run the refresh jobs' minimum row count checks without writing any data."""
    sources = Sources(spark, location)
    rolling, month = timeframes = datasets.rolling_timeframe(as_of), Timeframe(
        DateRange.month_to_date(as_of), "month"
    )
    counts = datasets.count_datasets(
        sources, summaries=timeframes, campaigns=timeframes, spend=[rolling]
    )
    tables = {
        LIVE: get_tables_to_validate(counts[rolling]),
        MONTHLY: get_tables_to_validate(counts[month]),
        SEGMENT: {
            "effectiveness": read_effectiveness_week(
                sources, get_latest_week(sources.read("effectiveness"))
            )
        },
    }
    checks = {
        name: quality.check_row_counts(tables[name], minimums)
        for name, minimums in MINIMUM_ROWS.items()
    }
    return union_with_label("dataset", **checks)


def check_daily_load(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Report whether each scheduled daily load up to `as_of` found data, expected source lag or a data gap."""
    touches = datasets.read_attributed_touches(Sources(spark, location))
    return quality.audit_daily_loads(
        touches, DateRange(FUNNEL_RULES.history_start, as_of)
    )


def month_close_gap(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Measure late-arriving data missed by each completed month's last run, showing why closing days are needed."""
    touches = datasets.read_reported_touches(Sources(spark, location))
    return quality.audit_unclosed_months(
        filter_date_range(
            touches, FUNNEL_RULES.history_start, as_of - timedelta(days=as_of.day)
        )
    )


def stale_saves(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Compare carried-forward save counts with actual counts, showing the drift that a recount would correct."""
    sources = Sources(spark, location)
    window = datasets.rolling_timeframe(as_of)
    counts = datasets.count_datasets(
        sources, [window], [window], measures=["users", "save_users"]
    )[window]
    previous = latest_dataset(sources.read("stored_snapshots"), LIVE)
    comparison = carry_forward_saves(
        counts.map(lambda df: df.withColumnRenamed("save_users", "true_saves")),
        previous,
    )
    summary, campaigns, _ = datasets.build_reported_dataset(comparison, window)
    metric_exprs = [
        "users",
        "save_users AS carried_saves",
        "true_saves",
        "save_users - true_saves AS drift",
    ]
    combined = union_with_label("section", summary=summary, campaign=campaigns)
    return combined.selectExpr(
        "section", "vertical", "channel", "campaign", *metric_exprs
    )


def source_lag(spark: SparkSession, location: str) -> DataFrame:
    """Report the arrival lag in days for each fact table."""
    sources = Sources(spark, location)
    return quality.compute_arrival_lag(
        {name: sources.read(name) for name in FACT_TABLES}
    )


def join_key_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count null and duplicate join keys per table, since they silently drop or fan out leads."""
    sources = Sources(spark, location)
    audits = {
        name: quality.audit_join_keys(sources.read(name), key)
        for name, key in JOIN_KEYS.items()
    }
    return union_with_label("table_name", **audits)


def unmapped_touches(spark: SparkSession, location: str) -> DataFrame:
    """Report paid traffic excluded from all funnels because its category doesn't map to a reported vertical."""
    sources = Sources(spark, location)
    touches = explode_touches(
        filter_paid_traffic(sources.visits(["category_id", "lead_count"]))
    )
    return quality.find_unmapped_touches(touches, sources.read("categories"))


def spend_coverage(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Reconcile traffic with the spend feed per campaign over the rolling window."""
    sources = Sources(spark, location)
    touches = rolling_window(datasets.read_reported_touches(sources), as_of)
    return quality.audit_spend_coverage(
        touches, compute_campaign_spend(rolling_window(sources.read("spend"), as_of))
    )
