"""Reconstruct historical dashboard metrics using only the archived documents.

The review operators group by a `period` column. Here it is a struct identifying the daily snapshot and the period name,
so all snapshots and periods are processed in a single pass.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    date_add,
    date_format,
    datediff,
    explode,
    lit,
    struct,
    when,
    year,
)

from adfunnel.config import FUNNEL_RULES, REVIEW_RULES, FunnelRules, ReviewRules
from adfunnel.dataset import Dataset
from adfunnel.documents import importing
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY
from adfunnel.functions.dates import month_label
from adfunnel.functions.frames import union_with_label, union_all
from adfunnel.functions.scalars import sum_columns
from adfunnel.operators import campaigns, trends
from adfunnel.operators.funnel import CELL_KEYS, MEASURES
from adfunnel.operators.periods import ROLLING, YEAR_TO_DATE
from adfunnel.operators.traffic import filter_verticals
from adfunnel.session import materialize, run_concurrently

_PART_COLUMNS = {
    "campaigns": ((*CELL_KEYS, "campaign"), MEASURES),
    "spend": (("campaign",), ("spend_leads", "spend")),
}


def replay_reviews(
    archive_df: DataFrame,
    periods: Sequence[str] | None = None,
    rules: ReviewRules = REVIEW_RULES,
    funnel_rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Compute the daily trend and average cost per lead for each daily document over `periods` (default: all).

    Each daily document is matched to the latest readable live and monthly documents preceding it, and evaluated as of
    the day after its latest summary date. Campaign rows are used as stored, whatever threshold originally filtered them.
    """
    kinds = (LIVE, MONTHLY, DAILY)
    reads = [
        partial(
            materialize, importing.parse_documents(archive_df, kind).filter("readable")
        )
        for kind in kinds
    ]
    documents = dict(zip(kinds, run_concurrently(archive_df.sparkSession, reads)))
    live, monthly, daily = (
        _normalize_dataset(
            importing.flatten_dataset(documents[kind], kind), funnel_rules
        )
        for kind in kinds
    )
    runs_df = materialize(_match_run_documents(documents, daily.summary))

    def explode_periods(df: DataFrame, kind: str, *period_names: Column) -> DataFrame:
        joined_df = df.withColumnRenamed("snapshot_id", kind).join(runs_df, kind)
        exploded_df = joined_df.withColumn(
            "name", explode(array_compact(array(*period_names)))
        )
        filtered_df = (
            exploded_df
            if periods is None
            else exploded_df.filter(col("name").isin(*periods))
        )
        return filtered_df.withColumn(
            "period", struct(col(DAILY).alias("snapshot_id"), "as_of", "name")
        )

    def aggregate_by_period(part: str) -> DataFrame:
        (keys, measures), month = _PART_COLUMNS[part], col("month")
        ytd_label = when(month.startswith(date_format("as_of", "yyyy-")), YEAR_TO_DATE)
        monthly_df = getattr(monthly, part).filter(
            month.rlike(r"\A[0-9]{4}-(0[1-9]|1[0-2])\z")
        )
        period_dfs = [
            explode_periods(getattr(live, part), LIVE, lit(ROLLING)),
            explode_periods(monthly_df, MONTHLY, month, ytd_label),
        ]
        return (
            union_all(period_dfs).groupBy("period", *keys).agg(*sum_columns(*measures))
        )

    active_df = campaigns.filter_active_campaigns(
        aggregate_by_period("campaigns"), rules
    )
    efficiency_df = materialize(
        campaigns.add_campaign_efficiency(active_df, aggregate_by_period("spend"))
    )
    average_cpl_df = campaigns.average_cpl(efficiency_df, rules.min_average_users)

    rolling_label = when(datediff("as_of", "date") <= funnel_rules.window_days, ROLLING)
    daily_period_names = (
        rolling_label,
        month_label(),
        when(year("date") == year("as_of"), YEAR_TO_DATE),
    )
    summary_df, spend_df = (
        explode_periods(df, DAILY, *daily_period_names)
        for df in (daily.summary, daily.spend)
    )
    return (
        trends.daily_trend(summary_df, spend_df, efficiency_df, by=["period"])
        .join(
            average_cpl_df.select(
                "period", "vertical", col("cpl").alias("average_cpl")
            ),
            ["period", "vertical"],
            "left",
        )
        .selectExpr(
            *(
                "period.snapshot_id",
                "period.as_of",
                "period.name AS period",
                "date",
                "vertical",
            ),
            *("cr", "spend", "spend_leads", "cpl", "average_cpl"),
        )
    )


def _normalize_dataset(dataset: Dataset, rules: FunnelRules) -> Dataset:
    """Apply the dashboard's filters and defaults: null metrics become 0 and null campaign names become "null"."""
    summary_df, campaigns_df, spend_df = dataset.map(lambda df: df.fillna(0))
    if campaigns_df is not None:
        campaigns_df = (
            filter_verticals(campaigns_df, rules.verticals)
            .filter(col("users") > 0)
            .fillna({"campaign": "null"})
        )
    return Dataset(
        filter_verticals(summary_df, rules.verticals), campaigns_df, spend_df
    )


def _match_run_documents(
    documents: dict[str, DataFrame], daily_summary_df: DataFrame
) -> DataFrame:
    """Return each daily snapshot ID with its matching live and monthly snapshot IDs and its `as_of` date.

    The unpartitioned window sorts only one ID per document.
    """
    snapshot_ids_df = union_with_label(
        "kind", **{kind: df.select("snapshot_id") for kind, df in documents.items()}
    )
    cumulative_window = Window.orderBy("snapshot_id")
    latest_ids = {
        kind: F.max(when(col("kind") == kind, col("snapshot_id"))).over(
            cumulative_window
        )
        for kind in documents
    }
    as_of_df = daily_summary_df.groupBy("snapshot_id").agg(
        date_add(F.max("date"), 1).alias("as_of")
    )
    return (
        snapshot_ids_df.withColumns(latest_ids)
        .join(as_of_df, "snapshot_id")
        .select(*documents, "as_of")
    )
