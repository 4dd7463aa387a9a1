"""Compute marketplace health readings from source data, in place of the manually maintained ones."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.operators import health
from adfunnel.session import materialize
from adfunnel.sources.schemas import SCHEMAS
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

MEASURED_HEALTH = Table("measured_health", SCHEMAS["vertical_figures"], "period")


def refresh_health(
    sources: Sources,
    store: Store,
    as_of: date,
    window_days: int = FUNNEL_RULES.window_days,
    rules: FunnelRules = FUNNEL_RULES,
) -> DataFrame:
    """Return each vertical's health readings over `as_of` and the preceding `window_days`.

    Also write them to the `as_of` partition of `MEASURED_HEALTH` in health sheet format. Earlier periods are preserved.
    """
    visits_df = sources.visits(["category_id", "adview_count"])
    input_dfs = (
        sources.read("ads"),
        visits_df,
        *map(sources.read, ("leads", "categories", "listing_periods")),
    )
    readings_df = materialize(
        health.compute_health_readings(
            *input_dfs, DateRange.rolling(as_of, window_days), rules
        )
    )
    unpivoted_df = readings_df.unpivot(
        "vertical", list(health.READINGS), "metric", "amount"
    )
    label_columns = {"sheet": lit("health"), "period": lit(as_of.isoformat())}
    store.overwrite_partitions(MEASURED_HEALTH, unpivoted_df.withColumns(label_columns))
    return readings_df
