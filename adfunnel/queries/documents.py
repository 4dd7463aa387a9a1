"""Import and export the dashboard's JSON documents. Exports return the written file as one row per scalar value."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from adfunnel.config import get_run_timestamp
from adfunnel.dataset import SECTIONS, Dataset
from adfunnel.documents import exporting
from adfunnel.documents.importing import report_documents
from adfunnel.documents.json_file import read_scalars
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, SEGMENT, SEGMENT_FIELDS
from adfunnel.functions.frames import union_with_label
from adfunnel.plans import archive, datasets, live
from adfunnel.plans.past_reviews import replay_reviews
from adfunnel.plans.segments import refresh_segments
from adfunnel.queries import REPORT_DATE
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import Sources


def _read_archived_snapshots(spark: SparkSession, location: str) -> DataFrame:
    return Sources(spark, location).read("stored_snapshots")


def _import_snapshots(spark: SparkSession, location: str, kind: str) -> DataFrame:
    tables = archive.import_archive(
        Store.scratch(spark), _read_archived_snapshots(spark, location), kind
    )
    return Dataset(*(tables.get(section) for section in SECTIONS)).stacked()


def _build_live_dataset(
    spark: SparkSession, location: str, as_of: date, with_spend: bool
) -> Dataset:
    timeframe = datasets.rolling_timeframe(as_of)
    spend_timeframes = [timeframe] if with_spend else []
    counts = datasets.count_datasets(
        Sources(spark, location), [timeframe], [timeframe], spend_timeframes
    )[timeframe]
    previous = archive.latest_dataset(_read_archived_snapshots(spark, location), LIVE)
    return datasets.build_reported_dataset(
        live.carry_forward_saves(counts, previous), timeframe
    )


def import_live_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Import the archived live documents as flattened rows."""
    return _import_snapshots(spark, location, LIVE)


def import_monthly_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Import the archived monthly documents as flattened rows."""
    return _import_snapshots(spark, location, MONTHLY)


def import_daily_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Import the archived daily documents as flattened rows."""
    return _import_snapshots(spark, location, DAILY)


def import_segment_snapshots(spark: SparkSession, location: str) -> DataFrame:
    """Import the archived segment documents as flattened rows, with each grand total at rank 0."""
    tables = archive.import_archive(
        Store.scratch(spark), _read_archived_snapshots(spark, location), SEGMENT
    )
    df = union_with_label(
        "section",
        segment=tables["segment"],
        total=tables["total"].withColumn("rank", lit(0)),
    )
    segment_columns = (column for column, _ in SEGMENT_FIELDS.values())
    return df.select(
        "snapshot_id", "vertical", "week_ending", "section", "rank", *segment_columns
    )


def refresh_report(spark: SparkSession, location: str) -> DataFrame:
    """Summarise each archived document, flagging malformed documents and daily cursors that don't match their data."""
    return report_documents(_read_archived_snapshots(spark, location))


def replay_archived_reviews(
    spark: SparkSession, location: str, periods: Sequence[str] | None = None
) -> DataFrame:
    """Reconstruct the dashboard's daily trend and average cost per lead for each archived day and period."""
    return replay_reviews(_read_archived_snapshots(spark, location), periods)


def carry_saves(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Recompute rolling user counts, carrying forward save counts from the latest archived live document."""
    funnels = _build_live_dataset(spark, location, as_of, with_spend=False).stacked()
    return funnels.select(
        "section", "vertical", "channel", "campaign", "users", "save_users"
    )


def export_live_snapshot(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the rolling dataset as the live document."""
    path = archive.get_document_path(Store.scratch(spark), LIVE)
    dataset = _build_live_dataset(spark, location, as_of, with_spend=True)
    exporting.export_live(
        datasets.add_campaign_ranks(dataset, datasets.rolling_timeframe(as_of)),
        path,
        get_run_timestamp(as_of),
    )
    return read_scalars(spark, path)


def export_monthly_snapshot(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the months that had paid traffic as the month-keyed document."""
    path = archive.get_document_path(Store.scratch(spark), MONTHLY)
    timeframe = datasets.monthly_timeframe(as_of)
    dataset = datasets.build_reported_dataset(
        datasets.count_dataset(Sources(spark, location), timeframe), timeframe
    )
    dataset = dataset._replace(
        spend=dataset.spend.join(dataset.summary, "month", "left_semi")
    )
    exporting.export_monthly(
        datasets.add_campaign_ranks(dataset, timeframe),
        path,
        get_run_timestamp(as_of),
        as_of,
    )
    return read_scalars(spark, path)


def export_daily_snapshot(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Write the daily history as the day-keyed document."""
    path = archive.get_document_path(Store.scratch(spark), DAILY)
    timeframe = datasets.daily_timeframe(as_of)
    counts = datasets.count_datasets(
        Sources(spark, location), summaries=[timeframe], spend=[timeframe]
    )[timeframe]
    exporting.export_daily(
        datasets.build_reported_dataset(counts, timeframe),
        path,
        get_run_timestamp(as_of),
        as_of,
    )
    return read_scalars(spark, path)


def export_segment_snapshot(
    spark: SparkSession, location: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Refresh the property segments and, if the refresh succeeds, write them as the segment document."""
    store = Store.scratch(spark)
    refresh_segments(Sources(spark, location), store)
    archive.export_if_changed(
        store, SEGMENT, as_of, generated_at=get_run_timestamp(as_of)
    )
    return read_scalars(spark, archive.get_document_path(store, SEGMENT))
