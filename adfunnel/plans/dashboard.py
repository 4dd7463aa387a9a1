"""Writes every panel of the campaign review as a table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from adfunnel.functions.frames import create_cross_product_table, union_with_label
from adfunnel.operators import diagnosis
from adfunnel.operators.periods import ROLLING
from adfunnel.plans.review import Review, filter_period
from adfunnel.session import materialize, run_concurrently
from adfunnel.sources.store import Store, Table

MANIFEST = Table(
    "dashboard/manifest",
    "panel string, vertical string, row_count bigint, total_leads bigint",
)
UNDIAGNOSED = Table(
    "undiagnosed_campaigns",
    "rule_set string, vertical string, channel string, campaign string, cr double",
)


class UndiagnosedCampaignsError(RuntimeError):
    """Raised when the dashboard would show a red-rated campaign with no diagnosis for its owner to act on."""


def audit_diagnosis_coverage(review: Review, store: Store) -> DataFrame:
    """Write the red-rated campaigns that each rule set misses to `UNDIAGNOSED` and return the counts per vertical."""
    evaluated = materialize(
        diagnosis.evaluate_rule_sets(
            filter_period(review.rated, ROLLING), review.diagnoses
        )
    )
    store.replace(UNDIAGNOSED, evaluated.filter(~col("diagnosed")))
    return diagnosis.compute_rule_set_coverage(
        evaluated, verticals=review.funnel_rules.verticals
    )


def _build_manifest(
    store: Store, tables: dict[str, Table], verticals: tuple[str, ...]
) -> DataFrame:
    """Count rows and leads per panel and vertical by reading back the written tables."""
    written_panels = {
        panel: store.read(table).select(
            *(name for name in ("vertical", "total_leads") if name in table.columns)
        )
        for panel, table in tables.items()
    }
    keys = ["panel", "vertical"]
    counts = union_with_label("panel", **written_panels).groupBy(*keys)
    counts = counts.agg(
        count("*").alias("row_count"), F.sum("total_leads").alias("total_leads")
    )
    expected_keys = create_cross_product_table(
        store.spark, "panel string, vertical string", tables, verticals
    )
    return expected_keys.join(counts, keys, "left").fillna({"row_count": 0})


def publish_dashboard(review: Review, segments: DataFrame, store: Store) -> DataFrame:
    """Overwrite the panel tables under `dashboard/`, partitioned by vertical, then write and return their manifest.

    Nothing is written if a red-rated campaign lacks a diagnosis.
    """
    undiagnosed_row = review.undiagnosed().first()
    if undiagnosed_row is not None:
        raise UndiagnosedCampaignsError(
            f"No diagnosis for {undiagnosed_row.campaign!r} in {undiagnosed_row.vertical}, and maybe more."
        )
    panels = {
        "cards": review.cards(),
        "monthly_trend": review.monthly_trend(),
        "daily_trend": review.daily_trend(),
        "goal_gap": review.goal_gap(),
        "health": review.market_health(),
        "segments": segments,
        "networks": review.network_split(),
        "campaigns": review.rated,
        "details": review.details(),
    }
    tables = {
        panel: Table.like(f"dashboard/{panel}", df, "vertical")
        for panel, df in panels.items()
    }
    run_concurrently(
        store.spark,
        [partial(store.replace, tables[panel], df) for panel, df in panels.items()],
    )
    store.replace(
        MANIFEST, _build_manifest(store, tables, review.funnel_rules.verticals)
    )
    store.record("dashboard", as_of=review.as_of)
    return store.read(MANIFEST)
