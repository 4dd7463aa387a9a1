"""Declared schemas of the input tables."""

from collections.abc import Iterable

# A touch is a visit's activity in one category.
TOUCH_FIELDS = {
    "category_id": "string",
    "adview_count": "bigint",
    "lead_count": "bigint",
    "save_count": "bigint",
}


def visits_schema(touch_fields: Iterable[str] = TOUCH_FIELDS) -> str:
    """Return the visits schema with only the given touch fields.

    Spark reads every field of an exploded struct once two of them are used, so jobs prune the nested schema here.
    """
    touch_ddl = ", ".join(f"{name}: {TOUCH_FIELDS[name]}" for name in touch_fields)
    return (
        "date date, client_id string, visit_id bigint, channel string, campaign string, is_bot boolean, "
        f"touches array<struct<{touch_ddl}>>, loaded_at timestamp"
    )


# The tables that the refresh jobs read.
WAREHOUSE_SCHEMAS = {
    "visits": visits_schema(),
    "categories": "category bigint, vertical string",
    "spend": "date date, campaign string, leads bigint, spend decimal(18,2), loaded_at timestamp",
    "leads": (
        "date date, client_id string, visit_id bigint, ad_id bigint, category bigint, loaded_at timestamp"
    ),
    "ads": (
        "ad_id bigint, category bigint, city_id bigint, city_name string, ad_type string, price double, "
        "approved_at timestamp"
    ),
    "price_tiers": "city_id bigint, category bigint, ad_type string, mid_price double, high_price double",
    "legacy_tiers": "city_name string, category bigint, ad_type string, split_price double",
    "primary_ads": "ad_id bigint",
    "effectiveness": (
        "week_ending date, segment string, domain string, category_name string, region string, tier string, "
        "is_focus boolean, distinct_ads bigint, lead_users double, total_leads bigint, lead_need double, "
        "lead_deficit double, extra_users_needed double, quadrant string"
    ),
}

# The warehouse tables, the campaign review's input sheets, the document archive, and other teams' tables.
SCHEMAS = {
    **WAREHOUSE_SCHEMAS,
    "vertical_figures": "sheet string, vertical string, period string, metric string, amount double",
    "landing_pages": "campaign string, vertical string, url string",
    "stored_snapshots": "snapshot_id bigint, kind string, body string",
    "listing_periods": "ad_id bigint, live_from date, live_until date",
    "other_price_tiers": (
        "city_id bigint, category bigint, ad_type string, approval_year bigint, mid_price double, "
        "high_price double, category_name string"
    ),
    "other_effectiveness": f"vertical string, {WAREHOUSE_SCHEMAS['effectiveness']}",
    "confirmed_causes": "month string, vertical string, campaign string, cause string",
}

# Fact tables: each row has an event date (`date`) and an ingestion time (`loaded_at`).
FACT_TABLES = ("visits", "leads", "spend")

VISIT_KEY = ("date", "client_id", "visit_id")

# The join keys of each lookup table.
JOIN_KEYS = {
    "visits": VISIT_KEY,
    "categories": ("category",),
    "ads": ("ad_id",),
    "price_tiers": ("city_id", "category", "ad_type"),
    "legacy_tiers": ("city_name", "category", "ad_type"),
    "primary_ads": ("ad_id",),
}
