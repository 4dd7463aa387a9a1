"""Mappings from the JSON field names that the dashboard expects to DataFrame columns."""

from typing import NamedTuple

LIVE = "live"
MONTHLY = "monthly"
DAILY = "daily"
SEGMENT = "segment"

# Funnel metrics. Campaign rows are serialized as lists: name, channel, then these values in this order.
FUNNEL_FIELDS = {
    "dau": "users",
    "save": "save_users",
    "adview": "adview_users",
    "lead": "lead_users",
    "totalLead": "total_leads",
}
FUNNEL_FIELDS_WITHOUT_SAVES = {
    field: column for field, column in FUNNEL_FIELDS.items() if field != "save"
}

# Fields of a campaign's spend entry.
SPEND_FIELDS = {"lead": "spend_leads", "spend": "spend"}

# Segment rows contain dimensions and measures; the grand total contains only the measures.
SEGMENT_FIELDS = {
    "segment_full": ("segment", "string"),
    "domain": ("domain", "string"),
    "category_name": ("category_name", "string"),
    "region": ("region", "string"),
    "tier": ("tier", "string"),
    "is_focus_segment": ("is_focus", "boolean"),
    "distinct_ads": ("distinct_ads", "bigint"),
    "dau_w_lead": ("lead_users", "double"),
    "total_leads": ("total_leads", "bigint"),
    "total_lead_need": ("lead_need", "double"),
    "lead_gap": ("lead_deficit", "double"),
    "dwl_gap": ("extra_users_needed", "double"),
    "quadrant_demand_supply": ("quadrant", "string"),
    "digital_leads": ("paid_leads", "bigint"),
    "digital_pct": ("paid_share", "double"),
}
TOTAL_FIELDS = {
    field: spec
    for field, spec in SEGMENT_FIELDS.items()
    if spec[1] in ("bigint", "double")
}


class SectionKeys(NamedTuple):
    """Top-level JSON keys for the sections of a dataset's document."""

    summary: str
    campaigns: str | None
    spend: str


SECTION_KEYS = {
    LIVE: SectionKeys("summary", "campaigns", "spend_last30"),
    MONTHLY: SectionKeys("monthly_summary", "monthly_campaigns", "spend_by_month"),
    DAILY: SectionKeys("daily_summary", None, "spend_by_day"),
}

# The period key, if any, that forms the first nesting level within each section.
PERIOD_KEYS = {LIVE: (), MONTHLY: ("month",), DAILY: ("date",)}
