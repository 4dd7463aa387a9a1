"""Definitions of the tables maintained by the refresh jobs."""

from adfunnel.documents.json_file import MEMBER_SCHEMA
from adfunnel.documents.layout import DAILY, MONTHLY
from adfunnel.sources.day_table import DayPartitionedTable
from adfunnel.sources.slotted import SlottedTables
from adfunnel.sources.store import Table

_FUNNEL_DDL = "users bigint, adview_users bigint, lead_users bigint, total_leads bigint"
_CELL_DDL = f"vertical string, channel string, {_FUNNEL_DDL}"
_CAMPAIGN_DDL = (
    f"vertical string, channel string, campaign string, rank int, {_FUNNEL_DDL}"
)
_SPEND_DDL = "campaign string, spend_leads bigint, spend bigint"
_DEMAND_DDL = (
    "distinct_ads bigint, lead_users double, total_leads bigint, lead_need double, lead_deficit double, "
    "extra_users_needed double"
)
_PAID_DDL = "paid_leads bigint, paid_share double"
# Flags history rows that were imported from a document rather than computed by this pipeline.
_ORIGIN_DDL = "adopted boolean"

# The rolling dataset is double-buffered across two slots, so the active slot is never overwritten.
LIVE_TABLES = (
    Table("live_summary", f"{_CELL_DDL}, save_users bigint, slot string", "slot"),
    Table("live_campaigns", f"{_CAMPAIGN_DDL}, save_users bigint, slot string", "slot"),
    Table("live_spend", f"{_SPEND_DDL}, slot string", "slot"),
)

MONTHLY_HISTORY = SlottedTables(
    MONTHLY,
    "month",
    {
        "monthly_summary": f"month string, {_CELL_DDL}, {_ORIGIN_DDL}",
        "monthly_campaigns": f"month string, {_CAMPAIGN_DDL}, {_ORIGIN_DDL}",
        "monthly_spend": f"month string, {_SPEND_DDL}, {_ORIGIN_DDL}",
    },
)

DAILY_SUMMARY = DayPartitionedTable(
    "daily_summary",
    f"date date, {_CELL_DDL}, {_ORIGIN_DDL}",
    ("date", "vertical", "channel"),
)
DAILY_SPEND = DayPartitionedTable(
    "daily_spend", f"date date, {_SPEND_DDL}, {_ORIGIN_DDL}", ("date", "campaign")
)

# Raw text of the imported history documents. Preserves fields the tables omit, such as saves and unknown keys.
ADOPTED_TEXT = {
    kind: Table(f"adopted_{kind}_text", MEMBER_SCHEMA) for kind in (MONTHLY, DAILY)
}

SEGMENTS = Table(
    "segments",
    "vertical string, week_ending date, segment string, domain string, category_name string, region string, "
    f"tier string, is_focus boolean, {_DEMAND_DDL}, quadrant string, {_PAID_DDL}, rank int",
    "vertical",
)
SEGMENT_TOTALS = Table(
    "segment_totals",
    f"vertical string, week_ending date, {_DEMAND_DDL}, {_PAID_DDL}",
    "vertical",
)
