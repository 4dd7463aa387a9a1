"""Carries save counts forward from the previous rolling dataset, so the daily refresh does not need to read them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from adfunnel.config import FUNNEL_RULES
from adfunnel.functions.frames import join_null_safe
from adfunnel.operators.funnel import CELL_KEYS
from adfunnel.operators.traffic import filter_verticals


def carry_forward_summary_saves(summary: DataFrame, previous: DataFrame) -> DataFrame:
    """Add each cell's previous `save_users`, defaulting to 0.

    Apply this before `fill_grid`, so that saves are not carried forward for cells that no longer have traffic.
    """
    return summary.join(
        previous.select(*CELL_KEYS, "save_users"), list(CELL_KEYS), "left"
    ).fillna({"save_users": 0})


def carry_forward_campaign_saves(
    campaigns: DataFrame,
    previous: DataFrame,
    keys: Sequence[str] = ("campaign",),
    verticals: Sequence[str] = FUNNEL_RULES.verticals,
) -> DataFrame:
    """Add the previous `save_users` by joining on `keys`, defaulting to 0.

    The default join key is the campaign name. Previous rows are deduplicated by keeping the last one, ordered by
    position in `verticals` and then by rank, so the value may come from another vertical and exceed the row's users.
    Include the vertical and channel in `keys` to preserve each row's own value.
    """
    sort_key = struct(array_position(lit(list(verticals)), col("vertical")), "rank")
    grouped = filter_verticals(previous, verticals).groupBy(*keys)
    previous_saves = grouped.agg(max_by("save_users", sort_key).alias("save_users"))
    return join_null_safe(campaigns, previous_saves, keys).fillna({"save_users": 0})
