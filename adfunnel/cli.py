"""Command-line interface with one subcommand per job. Exits with status 1 if a check blocks a write."""

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from datetime import UTC, date, datetime
from functools import partial

from adfunnel.config import FUNNEL_RULES, FunnelRules
from adfunnel.documents.importing import read_document
from adfunnel.documents.layout import DAILY, LIVE, MONTHLY, SEGMENT
from adfunnel.documents.splitting import UnreadableDocument
from adfunnel.functions.dates import DateRange
from adfunnel.operators.quality import FAILED, WRITTEN
from adfunnel.plans import archive, daily, dashboard, landing, monthly, refresh
from adfunnel.plans.estimated_segments import refresh_estimated_segments
from adfunnel.plans.market_health import MEASURED_HEALTH, refresh_health
from adfunnel.plans.other_segments import refresh_other_segments
from adfunnel.plans.outcome import Outcome
from adfunnel.plans.review import NeverRefreshedError, Review
from adfunnel.plans.scoring import train_and_score
from adfunnel.plans.tables import SEGMENTS
from adfunnel.plans.visit_buckets import CAMPAIGN_AD_LEADS, attribute_history
from adfunnel.session import session_builder
from adfunnel.sources.day_table import TARGET_FILE_BYTES
from adfunnel.sources.store import Store
from adfunnel.sources.warehouse import CATALOG, SchemaMismatchError, Sources
from adfunnel.streaming.daily_funnel import stream_daily_funnel, stream_late_visits
from adfunnel.streaming.daily_spend import stream_daily_spend
from adfunnel.streaming.lead_attribution import stream_lead_attribution
from adfunnel.streaming.monthly_campaigns import stream_monthly_campaigns
from adfunnel.streaming.runner import StreamOptions

Arguments = argparse.Namespace
Outcomes = Mapping[str, Outcome]

TRAFFIC_SOURCES = ("visits", "categories")
# Source tables read by each streaming job.
STREAM_SOURCES = {
    "daily-funnel": TRAFFIC_SOURCES,
    "late-visits": ("visits",),
    "monthly-campaigns": TRAFFIC_SOURCES,
    "daily-spend": ("spend",),
    "lead-attribution": ("leads", "visits"),
}


def _build_funnel_rules(args: Arguments) -> FunnelRules:
    return replace(
        FUNNEL_RULES,
        history_start=args.history_start,
        min_campaign_users=args.min_campaign_users,
    )


def _run_refresh(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Refresh the live, monthly, daily and segment datasets and their documents."""
    rules = replace(_build_funnel_rules(args), closing_days=args.closing_days)
    options = {"recount_saves": args.recount_saves, "incremental": args.incremental}
    reports = refresh.refresh_all(sources, store, args.as_of, rules, **options)
    return {report.stage: Outcome(report.status, report.reason) for report in reports}


def _run_backfill(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Recompute whole past months."""
    sources.verify([*TRAFFIC_SOURCES, "spend"])
    archive.bootstrap_from_document(store, MONTHLY)
    outcomes = monthly.backfill_months(
        sources, store, args.months, _build_funnel_rules(args)
    )
    archive.export_if_changed(store, MONTHLY, args.as_of, _build_funnel_rules(args))
    return outcomes


def _run_merge_late(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Restate the daily funnel for days with late-arriving visits."""
    sources.verify(TRAFFIC_SOURCES)
    archive.bootstrap_from_document(store, DAILY)
    outcome = daily.merge_late_days(
        sources, store, args.as_of, _build_funnel_rules(args)
    )
    archive.export_if_changed(store, DAILY, args.as_of, _build_funnel_rules(args))
    return {DAILY: outcome}


def _run_compact(_sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Compact the daily history's small files for each completed month."""
    return {DAILY: daily.compact_history(store, args.as_of, args.target_mb << 20)}


def _run_other_segments(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Refresh the segments of verticals whose teams supply their own metrics and price thresholds."""
    sources.verify(
        [*TRAFFIC_SOURCES, "leads", "ads", "other_price_tiers", "other_effectiveness"]
    )
    archive.bootstrap_from_document(store, SEGMENT)
    outcomes = refresh_other_segments(
        sources, store, args.verticals, _build_funnel_rules(args)
    )
    archive.export_if_changed(store, SEGMENT, args.as_of)
    return outcomes


def _run_estimate_segments(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Refresh the segments of verticals that have no upstream metrics."""
    sources.verify(
        [*TRAFFIC_SOURCES, "leads", "ads", "listing_periods", "effectiveness"]
    )
    archive.bootstrap_from_document(store, SEGMENT)
    outcomes = refresh_estimated_segments(
        sources, store, args.verticals, _build_funnel_rules(args)
    )
    archive.export_if_changed(store, SEGMENT, args.as_of)
    return outcomes


def _run_attribution(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Load new days of visits and leads into buckets, and attribute all paid leads to campaigns and listings."""
    sources.verify(["visits", "leads"])
    attribute_history(
        sources, store, DateRange(args.history_start, args.as_of), args.buckets
    )
    return {
        "attribution": Outcome(WRITTEN, f"under {store.path(CAMPAIGN_AD_LEADS.name)}")
    }


def _run_health(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Compute the marketplace health metrics and add them to the store's health table."""
    sources.verify([*TRAFFIC_SOURCES, "leads", "ads", "listing_periods"])
    refresh_health(sources, store, args.as_of, args.window_days)
    return {"health": Outcome(WRITTEN, f"under {store.path(MEASURED_HEALTH.name)}")}


def _run_publish(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Write the dashboard's panels from the stored datasets."""
    review = Review.from_store(sources, store, funnel_rules=_build_funnel_rules(args))
    sources.verify(["vertical_figures", "landing_pages"])
    dashboard.publish_dashboard(review, store.read(SEGMENTS), store)
    return {
        "dashboard": Outcome(
            WRITTEN, f"as of {review.as_of}, under {store.path('dashboard')}"
        )
    }


def _land(sources: Sources, store: Store, _args: Arguments) -> Outcomes:
    """Validate the warehouse tables and copy them into the store, partitioned by date."""
    return {
        "sources": Outcome(
            WRITTEN, f"under {landing.load_sources(sources, store).location}"
        )
    }


def _run_restore(_sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Seed the store from an existing JSON document."""
    if not store.files.exists(args.file):
        return {args.kind: Outcome(FAILED, f"{args.file} is missing")}
    archive.seed(store, read_document(store.spark, args.file, args.kind), args.kind)
    return {args.kind: Outcome(WRITTEN, f"from {args.file}")}


def _run_score(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Train the lead propensity model and score the rolling window's visits."""
    sources.verify(["visits"])
    model_metrics = train_and_score(
        sources, store, DateRange.rolling(args.as_of, FUNNEL_RULES.window_days)
    )
    return {"scores": Outcome(WRITTEN, str(model_metrics))}


def _run_stream(sources: Sources, store: Store, args: Arguments) -> Outcomes:
    """Run a streaming job that processes new files in the source directories."""
    sources.verify(STREAM_SOURCES[args.job])
    dates = DateRange(args.history_start, date.max)
    rules = _build_funnel_rules(args)
    jobs = {
        "daily-funnel": partial(stream_daily_funnel, dates=dates, rules=rules),
        "late-visits": partial(stream_late_visits, dates=dates, rules=rules),
        "monthly-campaigns": partial(
            stream_monthly_campaigns, dates=dates, rules=rules
        ),
        "daily-spend": partial(stream_daily_spend, dates=dates),
        "lead-attribution": partial(stream_lead_attribution, rules=rules),
    }
    jobs[args.job](
        sources.as_streams(), store, options=StreamOptions(args.every)
    ).awaitTermination()
    return {args.job: Outcome(WRITTEN, "caught up")}


def _validate_month(text: str) -> str:
    DateRange.month(text)
    return text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adfunnel", description="Paid-marketing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    today = datetime.now(UTC).date()

    def add_command(
        name: str, handler: Callable[..., Outcomes], reads_sources: bool = True
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, sources="", format="parquet", columns={})
        subparser.add_argument(
            "--store", required=True, help="folder of the result tables and documents"
        )
        if reads_sources:
            subparser.add_argument(
                "--sources",
                required=True,
                help="folder or database of the input tables",
            )
            subparser.add_argument("--format", choices=["parquet", "orc", CATALOG])
            subparser.add_argument(
                "--columns",
                type=json.loads,
                help='renames, as {"table": {"theirs": "ours"}}',
            )
            subparser.add_argument(
                "--as-of",
                type=date.fromisoformat,
                default=today,
                help="default: today, in UTC",
            )
            subparser.add_argument(
                "--history-start",
                type=date.fromisoformat,
                default=FUNNEL_RULES.history_start,
            )
            subparser.add_argument(
                "--min-campaign-users",
                type=int,
                default=FUNNEL_RULES.min_campaign_users,
            )
        return subparser

    subparser = add_command("refresh", _run_refresh)
    subparser.add_argument(
        "--recount-saves",
        action="store_true",
        help="count saves instead of carrying them over",
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="keep client bitmaps, and read only changed days",
    )
    subparser.add_argument(
        "--closing-days",
        type=int,
        default=FUNNEL_RULES.closing_days,
        help="days on which last month is redone too",
    )
    add_command("backfill", _run_backfill).add_argument(
        "months", nargs="+", type=_validate_month, metavar="YYYY-MM"
    )
    add_command("merge-late", _run_merge_late)
    subparser = add_command("compact", _run_compact, reads_sources=False)
    subparser.add_argument(
        "--as-of", type=date.fromisoformat, default=today, help="default: today, in UTC"
    )
    subparser.add_argument(
        "--target-mb",
        type=int,
        default=TARGET_FILE_BYTES >> 20,
        help="size of a merged file",
    )
    add_command("other-segments", _run_other_segments).add_argument(
        "verticals", nargs="+", metavar="vertical"
    )
    add_command("estimate-segments", _run_estimate_segments).add_argument(
        "verticals", nargs="+", metavar="vertical"
    )
    add_command("attribute", _run_attribution).add_argument(
        "--buckets", type=int, help="default: by the busiest day"
    )
    add_command("health", _run_health).add_argument(
        "--window-days", type=int, default=FUNNEL_RULES.window_days
    )
    add_command("publish", _run_publish)
    add_command("land", _land)
    add_command("score", _run_score)
    subparser = add_command("restore", _run_restore, reads_sources=False)
    subparser.add_argument("kind", choices=[LIVE, MONTHLY, DAILY, SEGMENT])
    subparser.add_argument("file")
    subparser = add_command("stream", _run_stream)
    subparser.add_argument("job", choices=STREAM_SOURCES)
    subparser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, with a batch e.g. every "5 minutes"',
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("adfunnel").setLevel(logging.INFO)
    spark = session_builder().getOrCreate()
    sources = Sources(spark, args.sources, args.format, args.columns)
    try:
        outcomes = args.run(sources, Store(spark, args.store), args)
    except (
        SchemaMismatchError,
        NeverRefreshedError,
        UnreadableDocument,
        dashboard.UndiagnosedCampaignsError,
    ) as exc:
        outcomes = {args.command: Outcome(FAILED, str(exc))}
    for name, (status, reason) in outcomes.items():
        print(f"{name}: {status} ({reason})")
    return int(any(outcome.status == FAILED for outcome in outcomes.values()))
