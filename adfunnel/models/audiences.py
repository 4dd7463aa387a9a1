"""Finds campaigns with overlapping audiences using a set-similarity join.

A typical client is in few audiences, so its campaign pairs are generated directly. A high-degree client, such
as an unflagged crawler, would pair nearly all campaigns with each other, so these clients go through a prefix
filter (Chaudhuri, Ganti and Kaushik, ICDE 2006), which has no false negatives.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from adfunnel.functions.frames import (
    MAX_SINGLE_TASK_ROWS,
    broadcast_if_small,
    add_row_number,
)
from adfunnel.session import materialize

# Each pair is ordered by audience size, so that it is verified from its smaller side.
PAIR_COLUMNS = ["small", "small_users", "large", "large_users"]


def _generate_candidate_pairs(
    members: DataFrame, min_similarity: float, max_task_audiences: int
) -> DataFrame:
    """Return one row per client and pair of its campaigns whose size ratio is at least `min_similarity`.

    Clients in more than `max_task_audiences` campaigns are salted to spread the self-join over several tasks.
    """
    num_salts = ceil(col("audiences") / max_task_audiences)
    salts = {
        "small": pmod(xxhash64("campaign"), num_salts),
        "large": explode(sequence(lit(0), num_salts - 1)),
    }
    small, large = (
        members.withColumn("piece", salt).selectExpr(
            "client_id", "piece", f"campaign {side}", f"users {side}_users"
        )
        for side, salt in salts.items()
    )
    is_ordered = expr(
        "small_users < large_users OR (small_users = large_users AND small < large)"
    )
    has_similar_size = col("small_users") / col("large_users") >= min_similarity
    return (
        small.join(large, ["client_id", "piece"])
        .filter(is_ordered & has_similar_size)
        .select(*PAIR_COLUMNS)
    )


def _apply_prefix_filter(
    members: DataFrame, min_similarity: float, min_users: int, single_task_rows: int
) -> DataFrame:
    """Drop each campaign's k - 1 highest-degree clients, where k is the minimum overlap of any similar pair."""
    users = col("users")
    overlap_bound = min_similarity * greatest(
        users, (users + min_users) / (1 + min_similarity)
    )
    min_overlap = ceil(F.round(overlap_bound, 6))
    ranked = add_row_number(
        members,
        "place",
        ["campaign"],
        [desc("audiences"), asc("client_id")],
        single_task_rows,
    )
    return ranked.filter(col("place") >= min_overlap)


def find_similar_audiences(
    touches: DataFrame,
    min_similarity: float = 0.03,
    min_users: int = 25,
    roaming_from: int = 16,
    single_task_rows: int = MAX_SINGLE_TASK_ROWS,
) -> DataFrame:
    """Return pairs of campaigns with at least `min_users` each and a `jaccard` similarity of at least `min_similarity`.

    Clients in `roaming_from` or more audiences go through the prefix filter. This only affects performance:
    sizes and similarities are exact either way.
    """
    members = materialize(touches.select("campaign", "client_id").dropna().distinct())
    sizes = (
        members.groupBy("campaign")
        .agg(count("*").alias("users"))
        .filter(col("users") >= min_users)
    )
    # Materialize the sizes first: joining directly on the aggregate would stop Spark from splitting a skewed campaign.
    shared_members = materialize(
        members.join(broadcast_if_small(materialize(sizes)), "campaign")
        .withColumn("audiences", count("*").over(Window.partitionBy("client_id")))
        .filter(col("audiences") > 1)
    )
    low_degree = shared_members.filter(col("audiences") < roaming_from)
    high_degree = shared_members.filter(col("audiences") >= roaming_from)

    prefixes = _apply_prefix_filter(
        high_degree, min_similarity, min_users, single_task_rows
    )
    direct_pairs = _generate_candidate_pairs(
        low_degree, min_similarity, math.isqrt(single_task_rows)
    ).withColumn("shared", lit(1))
    prefix_pairs = _generate_candidate_pairs(
        prefixes, min_similarity, math.isqrt(single_task_rows)
    )
    candidates = materialize(
        direct_pairs.unionByName(prefix_pairs.withColumn("shared", lit(0)))
        .groupBy(*PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    high_degree_matches = (
        candidates.join(
            high_degree.selectExpr("campaign AS small", "client_id"), "small"
        )
        .join(
            high_degree.selectExpr("campaign AS large", "client_id"),
            ["large", "client_id"],
            "left_semi",
        )
        .select(*PAIR_COLUMNS, lit(1).alias("shared"))
    )

    overlap = F.sum("shared")
    sides = (
        expr(f"struct({side} AS name, {side}_users AS n)")
        for side in ("small", "large")
    )
    return (
        candidates.unionByName(high_degree_matches)
        .groupBy(*PAIR_COLUMNS)
        .agg(
            (overlap / (col("small_users") + col("large_users") - overlap)).alias(
                "jaccard"
            )
        )
        .filter(col("jaccard") >= min_similarity)
        .withColumn("sides", sort_array(array(*sides)))
        .selectExpr(
            "sides[0].name AS campaign_a",
            "sides[1].name AS campaign_b",
            "sides[0].n AS users_a",
            "sides[1].n AS users_b",
            "jaccard",
        )
    )
