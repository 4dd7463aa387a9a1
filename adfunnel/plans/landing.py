"""Copy the warehouse tables, unchanged, into a landing layout optimized for the refresh jobs' reads."""

from functools import partial

from pyspark.sql import DataFrame

from adfunnel.functions.frames import union_with_label
from adfunnel.operators.quality import describe_table
from adfunnel.session import run_concurrently
from adfunnel.sources.schemas import FACT_TABLES, WAREHOUSE_SCHEMAS
from adfunnel.sources.store import Store, Table
from adfunnel.sources.warehouse import Sources

LANDING_FOLDER = "sources"
DATE_COLUMNS = dict.fromkeys(FACT_TABLES, "date") | {"effectiveness": "week_ending"}


def _land(sources: Sources, store: Store, name: str) -> None:
    df, partition_column = sources.read(name), None
    if name in FACT_TABLES:
        # Rebalance to coalesce small date partitions and split skewed ones across tasks.
        df = df.hint("rebalance", "date")
        partition_column = "date"
    store.replace(
        Table(
            f"{LANDING_FOLDER}/{name}.parquet",
            WAREHOUSE_SCHEMAS[name],
            partition_column,
        ),
        df,
    )


def load_sources(sources: Sources, store: Store) -> Sources:
    """Validate all schemas, then overwrite the landed copy of each table. Fact tables are partitioned by date."""
    landed_sources = Sources(store.spark, store.path(LANDING_FOLDER))
    if store.files.qualified(landed_sources.location) == store.files.qualified(
        sources.location
    ):
        raise ValueError(
            f"The sources at {sources.location} can't be landed onto themselves."
        )
    sources.verify(WAREHOUSE_SCHEMAS)
    run_concurrently(
        store.spark,
        [partial(_land, sources, store, name) for name in WAREHOUSE_SCHEMAS],
    )
    return landed_sources


def describe_sources(sources: Sources) -> DataFrame:
    """Profile the size, null values and date range of each warehouse table."""
    profiles = {
        name: describe_table(sources.read(name), DATE_COLUMNS.get(name))
        for name in WAREHOUSE_SCHEMAS
    }
    return union_with_label("table_name", **profiles)
