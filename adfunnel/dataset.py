"""Common structure of the live, monthly and daily datasets."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from adfunnel.functions.frames import union_with_label

SECTIONS = ("summary", "campaign", "spend")

_COLUMN_ORDER = (
    *(
        "snapshot_id",
        "month",
        "date",
        "section",
        "vertical",
        "channel",
        "campaign",
        "rank",
    ),
    *(
        "users",
        "save_users",
        "adview_users",
        "lead_users",
        "total_leads",
        "spend_leads",
        "spend",
    ),
)


class Dataset(NamedTuple):
    """Funnel summary, campaign funnels and campaign spend. Sections that aren't stored or requested are None."""

    summary: DataFrame | None = None
    campaigns: DataFrame | None = None
    spend: DataFrame | None = None

    def map(self, transform: Callable[[DataFrame], DataFrame]) -> Dataset:
        """Apply `transform` to every section that is not None."""
        return Dataset(*(None if df is None else transform(df) for df in self))

    def stacked(self) -> DataFrame:
        """Union all sections into one DataFrame, labelled by `section`. Missing columns are filled with null."""
        union_df = union_with_label(
            "section",
            **{name: df for name, df in zip(SECTIONS, self) if df is not None},
        )
        return union_df.select(
            *(column for column in _COLUMN_ORDER if column in union_df.columns)
        )

    def checksums(self, *group_cols: str) -> DataFrame:
        """Return row counts and totals. `user_cell_sum` sums summary rows and is not a distinct user count."""
        return (
            self.stacked()
            .groupBy(*group_cols)
            .agg(
                expr("count_if(section = 'summary') AS cells"),
                expr(
                    "coalesce(sum(users) FILTER (WHERE section = 'summary'), 0) AS user_cell_sum"
                ),
                expr(
                    "coalesce(sum(total_leads) FILTER (WHERE section = 'summary'), 0) AS total_leads"
                ),
                expr("count_if(section = 'campaign') AS campaign_rows"),
                expr("count_if(section = 'spend') AS spend_rows"),
                expr("coalesce(sum(spend), 0) AS spend"),
            )
        )
