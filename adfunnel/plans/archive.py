"""Imports JSON documents into the store's tables and exports the tables as JSON documents."""

import logging
from collections.abc import Mapping
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, get

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.dataset import SECTIONS, Dataset
from adfunnel.documents import exporting, importing
from adfunnel.documents.json_file import merge_members
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, SECTION_KEYS, SEGMENT
from adfunnel.documents.splitting import UnreadableDocument
from adfunnel.plans.daily import write_spend_days, write_summary_days
from adfunnel.plans.live import read_live, write_live
from adfunnel.plans.monthly import write_months
from adfunnel.plans.segments import write_segments
from adfunnel.plans.tables import (
    ADOPTED_TEXT,
    DAILY_SPEND,
    DAILY_SUMMARY,
    MONTHLY_HISTORY,
    SEGMENT_TOTALS,
    SEGMENTS,
)
from adfunnel.session import materialize, materialize_with_metric, run_concurrently
from adfunnel.sources.store import Store, Table

log = logging.getLogger(__name__)


def get_document_path(store: Store, kind: str) -> str:
    """Return the path from which the dashboard reads a dataset's JSON document."""
    return store.path("documents", f"{kind}.json")


def export_if_changed(
    store: Store,
    kind: str,
    as_of: date,
    rules: FunnelRules = FUNNEL_RULES,
    generated_at: datetime | None = None,
) -> None:
    """Write a dataset's JSON document if its tables changed since the last export. `generated_at` defaults to now.

    Imported months and days are preserved verbatim until this pipeline recomputes them. In the segment document,
    only the verticals that changed are rewritten.
    """
    progress = store.progress(kind)
    path = get_document_path(store, kind)
    timestamp = generated_at or datetime.now(UTC)
    if progress.get("exported", True) or progress.get("adopting"):
        return
    if kind == LIVE:
        exporting.export_live(read_live(store), path, timestamp, rules)
    elif kind == MONTHLY:
        through_date = progress.get("current_month_through")
        history = Dataset(*MONTHLY_HISTORY.read(store))
        exporting.export_monthly(
            history,
            path,
            timestamp,
            through_date and date.fromisoformat(through_date),
            _read_adopted_text(store, kind),
        )
    elif kind == DAILY:
        history = Dataset(
            summary=DAILY_SUMMARY.read(store), spend=DAILY_SPEND.read(store)
        )
        exporting.export_daily(
            history, path, timestamp, as_of, rules, _read_adopted_text(store, kind)
        )
    else:
        published = progress.get("published", []) if store.files.exists(path) else []
        changed = (
            store.read(table).filter(~col("vertical").isin(published))
            for table in (SEGMENTS, SEGMENT_TOTALS)
        )
        exporting.export_segments(*changed, path, timestamp)
    _record_exported(store, kind)


def _read_adopted_text(store: Store, kind: str) -> DataFrame | None:
    return store.read(ADOPTED_TEXT[kind]) if store.holds(ADOPTED_TEXT[kind]) else None


def _record_exported(store: Store, kind: str, **extra_fields: object) -> None:
    segment_fields = (
        {"published": list(store.progress(kind).get("weeks", {}))}
        if kind == SEGMENT
        else {}
    )
    store.record(kind, exported=True, **segment_fields, **extra_fields)


def bootstrap_from_document(store: Store, kind: str) -> None:
    """Populate a dataset's tables from its document if only the document exists, preserving save counts and history.

    The document is not modified. An interrupted bootstrap restarts from scratch, and exports are skipped until it ends.
    An unreadable document raises `UnreadableDocument`: it is the only copy, so it must not be overwritten.
    """
    progress = store.progress(kind)
    path = get_document_path(store, kind)
    if (progress and not progress.get("adopting")) or not store.files.exists(path):
        return
    try:
        document = importing.read_document(store.spark, path, kind)
    except UnreadableDocument as error:
        raise UnreadableDocument(
            f"{path} can't be read, because {error}; repair it or move it away"
        ) from error
    store.record(kind, adopting=True)
    seed(store, document, kind)
    _record_exported(store, kind, adopting=False)


def latest_dataset(archive: DataFrame, kind: str) -> Dataset:
    """Return the tables of the latest readable live, monthly or daily document, or empty tables if there is none."""
    return _document_to_dataset(
        materialize(importing.get_latest_document(archive, kind)), kind
    )


def _document_to_dataset(document: DataFrame, kind: str) -> Dataset:
    return importing.flatten_dataset(document, kind).map(
        lambda df: df.drop("snapshot_id")
    )


def restore_from_archive(store: Store, archive: DataFrame, kind: str) -> None:
    """Seed the store from the latest readable document of the given kind, so that jobs resume from that state."""
    if kind not in ADOPTED_TEXT:
        _write_tables(
            store, materialize(importing.get_latest_document(archive, kind)), kind
        )
        return
    body, row_count = materialize_with_metric(
        importing.get_latest_body(archive, kind), count("*")
    )
    if row_count:
        seed(store, importing.split_document(body, kind), kind)


def seed(store: Store, document: importing.Document, kind: str) -> None:
    """Upsert a document's periods into the store, leaving other periods unchanged."""
    if kind in ADOPTED_TEXT:
        members = document.members
        existing_members = _read_adopted_text(store, kind)
        if existing_members is not None:
            sections = [key for key in SECTION_KEYS[kind] if key]
            members = materialize(
                merge_members(
                    existing_members.filter(get("parent", 0).isin(sections)), members
                )
            )
        store.replace(ADOPTED_TEXT[kind], members)
    _write_tables(store, document.parts, kind)


def _write_tables(store: Store, document: DataFrame, kind: str) -> None:
    if kind == SEGMENT:
        weeks = (
            importing.extract_segment_entries(document)
            .select("vertical", "week_ending")
            .collect()
        )
        write_segments(store, *importing.flatten_segments(document), dict(weeks))
        return
    history = _document_to_dataset(document, kind)
    if kind == LIVE:
        write_live(store, history, as_of=None)
    elif kind == MONTHLY:
        write_months(
            store,
            history,
            history.stacked().agg(collect_set("month")).first()[0],
            adopted=True,
        )
    else:
        write_spend_days(store, history.spend, adopted=True)
        write_summary_days(store, history.summary, adopted=True)
        store.record(
            DAILY,
            last_day=history.summary.agg(F.max("date")).first()[0],
            exported=False,
        )


def import_archive(
    store: Store, archive: DataFrame, kind: str
) -> Mapping[str, DataFrame]:
    """Write all documents of the given kind to flat `archive_*` tables and return the tables keyed by section.

    Unreadable documents don't fail the import; they are listed in the "unreadable" section.
    """
    documents, unreadable_ids = importing.parse_periods(archive, kind)
    if kind == SEGMENT:
        sections = dict(
            zip(("segment", "total"), importing.flatten_segments(documents))
        )
    else:
        named_sections = zip(SECTIONS, importing.flatten_dataset(documents, kind))
        sections = {name: df for name, df in named_sections if df is not None}
    sections["unreadable"] = unreadable_ids

    tables = {
        name: Table.like(f"archive_{kind}_{name}", df) for name, df in sections.items()
    }
    write_jobs = [
        partial(store.replace, tables[name], df) for name, df in sections.items()
    ]
    unreadable_count, *_ = run_concurrently(
        store.spark, [sections["unreadable"].count, *write_jobs]
    )
    if unreadable_count:
        log.warning(
            "%d %s documents are unreadable; see %s",
            unreadable_count,
            kind,
            store.path(tables["unreadable"].name),
        )
    return {name: store.read(table) for name, table in tables.items()}
