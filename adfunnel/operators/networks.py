"""Classify campaigns by ad network using campaign naming conventions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from adfunnel.config import NETWORK_RULES, NetworkRule
from adfunnel.functions.scalars import first_match
from adfunnel.operators.campaigns import roll_up_campaigns
from adfunnel.session import materialize

OTHER_NETWORK = "Other"


def _matches_rule(rule: NetworkRule) -> Column:
    matches_pattern = col("campaign").rlike(f"(?is){rule.pattern}")
    return (
        matches_pattern
        if rule.channel is None
        else matches_pattern & (col("channel") == rule.channel)
    )


def classify_network(
    df: DataFrame,
    rules: Sequence[NetworkRule] = NETWORK_RULES,
    output_column: str = "network",
) -> DataFrame:
    """Add the network of the first rule that matches each row's campaign and channel."""
    return df.withColumn(
        output_column,
        first_match(
            ((_matches_rule(rule), rule.network) for rule in rules), OTHER_NETWORK
        ),
    )


def count_visits_by_campaign(visits: DataFrame) -> DataFrame:
    """Count `visit_rows` per campaign and channel, so regexes run once per pair rather than once per visit."""
    return visits.groupBy("campaign", "channel").agg(count("*").alias("visit_rows"))


def find_relabelled_campaigns(
    campaigns: DataFrame,
    old_rules: Sequence[NetworkRule],
    new_rules: Sequence[NetworkRule],
) -> DataFrame:
    """Return the campaigns whose network would change under `new_rules`, with the old and new labels."""
    # Materialize to prevent predicate pushdown to the scan, which would evaluate every regex on every visit.
    campaigns = materialize(campaigns)
    labelled = classify_network(
        classify_network(campaigns, old_rules, "old_network"), new_rules, "new_network"
    )
    return labelled.filter(col("old_network") != col("new_network"))


def network_split(
    efficiency: DataFrame, rules: Sequence[NetworkRule] = NETWORK_RULES
) -> DataFrame:
    """Aggregate funnel counts, cost and rates by period, vertical and network."""
    return roll_up_campaigns(
        classify_network(efficiency, rules), ["period", "vertical", "network"]
    )
