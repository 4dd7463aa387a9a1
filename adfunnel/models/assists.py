"""Assisted conversions: credits campaigns for the leads that their visitors submit on later visits.

Journeys are modelled as an absorbing Markov chain over campaigns: each step converts, transitions to the campaign
of the client's next step, or ends the journey. A campaign's eventual rate is its probability of reaching a conversion.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    asc,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    nth_value,
    spark_partition_id,
    struct,
    when,
)

from adfunnel.functions.scalars import sum_columns
from adfunnel.session import materialize, materialize_with_metric
from adfunnel.sources.schemas import VISIT_KEY

# Convergence threshold: iteration stops once no rate can change by more than this.
TOLERANCE = 1e-13
STEPS_PER_CHECKPOINT = 12


def link_journey_steps(visits: DataFrame) -> DataFrame:
    """Return each step's campaign as `node`, whether it `converts`, and otherwise the client's `next` node, if any.

    A node is a struct, which distinguishes a null campaign from a missing step. Journeys are range-partitioned, so
    a long one can span several tasks. Steps are first linked within their `range` partition, then each client's last
    step in a partition is linked to its first step in the next.
    """
    converts = bool_or((array_max("touches.lead_count") > 0).eqNullSafe(True))
    steps = visits.groupBy(*VISIT_KEY, "campaign").agg(converts.alias("converts"))
    order = [asc("date"), asc_nulls_last("visit_id"), asc_nulls_last("campaign")]
    partitioned = steps.repartitionByRange("client_id", *order).withColumn(
        "range", spark_partition_id()
    )

    in_range = Window.partitionBy("client_id", "range").orderBy(*order)
    across_ranges = Window.partitionBy(
        "client_id", when(isnotnull("next_here"), col("range"))
    ).orderBy("range")
    next_node = when(
        ~col("converts"), coalesce("next_here", lead("first_here").over(across_ranges))
    )
    return (
        partitioned.withColumn("node", struct("campaign"))
        .withColumns(
            {
                "next_here": lead("node").over(in_range),
                "first_here": nth_value("node", 1).over(in_range),
            }
        )
        .select("client_id", "range", "node", "converts", next_node.alias("next"))
    )


def _build_markov_chain(steps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return per-campaign counts, and the edges between distinct campaigns with their transition probability `chance`.

    Self-loops don't affect the absorption probabilities. Dropping them and normalising by the remaining
    `leaving` steps gives the same solution in far fewer iterations.
    """
    counts = count("*").alias("step_count"), count_if("converts").alias("conversions")
    transitions = materialize(steps.groupBy("node", "next").agg(*counts))
    is_exit = ~col("node").eqNullSafe(col("next"))
    exit_count = F.sum(when(is_exit, col("step_count"))).alias("leaving")
    campaigns = materialize(
        transitions.groupBy("node").agg(
            *sum_columns("step_count", "conversions"), exit_count
        )
    )
    edges = transitions.filter(is_exit & isnotnull("next")).join(
        campaigns.select("node", "leaving"), "node"
    )
    return campaigns, materialize(
        edges.selectExpr(
            "node AS origin", "next AS node", "step_count / leaving AS chance"
        )
    )


def compute_assisted_conversion(visits: DataFrame) -> DataFrame:
    """Compute each campaign's `step_count`, `direct_rate` and `eventual_rate` from visits of identified clients.

    Each iteration advances all journeys by one step and tracks the unabsorbed probability (`undecided`), which bounds
    the remaining error and converges to zero because every journey ends. Each iteration shuffles the rates once.
    Iterations between two checkpoints reuse one shuffle of the edges, and the error is measured at each checkpoint.
    """
    campaigns, edges = _build_markov_chain(link_journey_steps(visits))
    base_rates = campaigns.selectExpr(
        "node", "conversions / leaving AS rate", "0D AS undecided"
    )
    state = base_rates.withColumn("undecided", lit(1.0))
    error_bound = 1.0
    while error_bound and error_bound > TOLERANCE:
        for _ in range(STEPS_PER_CHECKPOINT):
            edge_rates = edges.join(state.hint("merge"), "node")
            contributions = edge_rates.selectExpr(
                "origin", "chance * rate", "chance * undecided"
            )
            state = (
                base_rates.union(contributions)
                .groupBy("node")
                .agg(*sum_columns("rate", "undecided"))
            )
        state, error_bound = materialize_with_metric(state, F.max("undecided"))
    return campaigns.join(state, "node").selectExpr(
        "node.campaign",
        "step_count",
        "conversions / step_count AS direct_rate",
        "least(rate, 1D) AS eventual_rate",
    )
