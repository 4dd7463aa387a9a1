"""Reference DuckDB SQL for the document imports. Assumes any valid JSON has correct types and no duplicate keys."""

from adfunnel.queries.funnels_sql import (
    IN_WINDOW,
    ROLLING_CAMPAIGN_FUNNEL,
    ROLLING_FUNNEL,
    TOUCHES,
    VERTICAL_LIST,
)

DOCUMENTS = """(
SELECT snapshot_id, kind, CASE WHEN json_type(try_cast(body AS JSON)) = 'OBJECT' THEN body::JSON END AS node
FROM stored_snapshots
)"""


def latest_id_sql(kind: str) -> str:
    """Build a scalar subquery for the ID of the latest parseable document of the given kind."""
    return f"(SELECT max(snapshot_id) FROM {DOCUMENTS} WHERE kind = '{kind}' AND node IS NOT NULL)"


def _explode_json_sql(kind: str, path: str, *keys: str) -> str:
    """Build a subquery that explodes the JSON at `path` into `node` rows, one object or array level per key."""
    subquery = f"(SELECT snapshot_id, json_extract(node, '{path}') AS node FROM {DOCUMENTS} WHERE kind = '{kind}')"
    for key in keys:
        subquery = f"""(
SELECT above.* EXCLUDE (node), member.key AS {key}, member.value AS node
FROM {subquery} AS above, json_each(above.node) AS member WHERE member.key IS NOT NULL
)"""
    return subquery


def _extract_fields_sql(sql_type: str, **columns: str | int) -> str:
    return ", ".join(
        f"(node ->> {field!r})::{sql_type} AS {column}"
        for column, field in columns.items()
    )


_RANK_COLUMN = "position::INT + 1 AS rank"
_NAME_COLUMNS = _extract_fields_sql("VARCHAR", channel=1, campaign=0)
_FUNNEL_COLUMNS = _extract_fields_sql(
    "BIGINT",
    users="dau",
    adview_users="adview",
    lead_users="lead",
    total_leads="totalLead",
)
_SPEND_COLUMNS = _extract_fields_sql("BIGINT", spend_leads="lead", spend="spend")

IMPORT_LIVE_SNAPSHOTS = f"""
SELECT snapshot_id, 'campaign' AS section, vertical, {_NAME_COLUMNS}, {_RANK_COLUMN},
       {_extract_fields_sql("BIGINT", users=2, save_users=3, adview_users=4, lead_users=5, total_leads=6)}
FROM {_explode_json_sql("live", "$.campaigns", "vertical", "position")}
UNION ALL BY NAME
SELECT snapshot_id, 'summary' AS section, vertical, channel, {_FUNNEL_COLUMNS}, {_extract_fields_sql("BIGINT", save_users="save")}
FROM {_explode_json_sql("live", "$.summary", "vertical", "channel")}
UNION ALL BY NAME
SELECT snapshot_id, 'spend' AS section, campaign, {_SPEND_COLUMNS} FROM {_explode_json_sql("live", "$.spend_last30", "campaign")}
"""

IMPORT_MONTHLY_SNAPSHOTS = f"""
SELECT snapshot_id, month, 'campaign' AS section, vertical, {_NAME_COLUMNS}, {_RANK_COLUMN},
       {_extract_fields_sql("BIGINT", users=2, adview_users=3, lead_users=4, total_leads=5)}
FROM {_explode_json_sql("monthly", "$.monthly_campaigns", "month", "vertical", "position")}
UNION ALL BY NAME
SELECT snapshot_id, month, 'summary' AS section, vertical, channel, {_FUNNEL_COLUMNS}
FROM {_explode_json_sql("monthly", "$.monthly_summary", "month", "vertical", "channel")}
UNION ALL BY NAME
SELECT snapshot_id, month, 'spend' AS section, campaign, {_SPEND_COLUMNS}
FROM {_explode_json_sql("monthly", "$.spend_by_month", "month", "campaign")}
"""

IMPORT_DAILY_SNAPSHOTS = f"""
SELECT snapshot_id, try_cast(day AS DATE) AS date, * EXCLUDE (snapshot_id, day)
FROM (
    SELECT snapshot_id, day, 'summary' AS section, vertical, channel, NULL::VARCHAR AS campaign, {_FUNNEL_COLUMNS}
    FROM {_explode_json_sql("daily", "$.daily_summary", "day", "vertical", "channel")}
    UNION ALL BY NAME
    SELECT snapshot_id, day, 'spend' AS section, campaign, {_SPEND_COLUMNS}
    FROM {_explode_json_sql("daily", "$.spend_by_day", "day", "campaign")}
)
WHERE date::VARCHAR = day
"""

_DEMAND_COLUMNS = f"""
{_extract_fields_sql("BIGINT", distinct_ads="distinct_ads", total_leads="total_leads", paid_leads="digital_leads")},
{_extract_fields_sql("DOUBLE", lead_users="dau_w_lead", lead_need="total_lead_need", lead_deficit="lead_gap")},
{_extract_fields_sql("DOUBLE", extra_users_needed="dwl_gap", paid_share="digital_pct")}
"""
IMPORT_SEGMENT_SNAPSHOTS = f"""
WITH weeks AS (
    SELECT snapshot_id, vertical, try_cast(node ->> 'week_ending' AS DATE) AS week_ending, node AS entry
    FROM {_explode_json_sql("segment", "$", "vertical")}
)
SELECT snapshot_id, vertical, week_ending, section, rank, segment, domain, category_name, region, tier, is_focus,
       distinct_ads, lead_users, total_leads, lead_need, lead_deficit, extra_users_needed, quadrant,
       paid_leads, paid_share
FROM (
    SELECT *, 'segment' AS section, {_RANK_COLUMN}, {_DEMAND_COLUMNS}, {_extract_fields_sql("BOOLEAN", is_focus="is_focus_segment")},
           {_extract_fields_sql("VARCHAR", segment="segment_full", domain="domain", category_name="category_name")},
           {_extract_fields_sql("VARCHAR", region="region", tier="tier", quadrant="quadrant_demand_supply")}
    FROM (SELECT weeks.*, item.key AS position, item.value AS node FROM weeks, json_each(entry, '$.segments') AS item)
    UNION ALL BY NAME
    SELECT *, 'total' AS section, 0 AS rank, {_DEMAND_COLUMNS}
    FROM (SELECT *, json_extract(entry, '$.grand_total') AS node FROM weeks) WHERE json_type(node) = 'OBJECT'
)
"""

REFRESH_REPORT = f"""
WITH cells AS (
    SELECT snapshot_id, NULL AS period, node FROM {_explode_json_sql("live", "$.summary", "vertical", "channel")}
    UNION ALL SELECT snapshot_id, period, node
    FROM {_explode_json_sql("monthly", "$.monthly_summary", "period", "vertical", "channel")}
    UNION ALL SELECT snapshot_id, period, node
    FROM {_explode_json_sql("daily", "$.daily_summary", "period", "vertical", "channel")}
), listed AS (
    SELECT *, node IS NOT NULL AS readable, node ->> 'current_month' AS current_month,
           CASE WHEN readable AND kind <> 'live'
                THEN coalesce(json_keys(node, '$.' || kind || '_summary'), []) END AS held
    FROM {DOCUMENTS} WHERE kind IN ('live', 'monthly', 'daily')
)
SELECT snapshot_id, kind, readable,
       CASE WHEN readable THEN (
           SELECT coalesce(sum((c.node ->> 'dau')::BIGINT), 0)::BIGINT FROM cells AS c
           WHERE c.snapshot_id = d.snapshot_id AND (d.kind <> 'monthly' OR c.period = d.current_month)
       ) END AS user_cell_sum,
       len(held) AS periods, list_min(held) AS first_period, list_max(held) AS last_period,
       CASE WHEN kind = 'daily' AND len(held) > 0
            THEN (node ->> 'last_day') IS NOT DISTINCT FROM list_max(held) END AS cursor_ok
FROM listed AS d
"""

PREVIOUS_LIVE = f"""
SELECT * EXCLUDE (snapshot_id) FROM ({IMPORT_LIVE_SNAPSHOTS}) WHERE snapshot_id = {latest_id_sql("live")}
"""

CARRY_SAVES = f"""
WITH previous AS ({PREVIOUS_LIVE}), by_cell AS (
    SELECT vertical, channel, save_users
    FROM previous SEMI JOIN (SELECT * FROM {TOUCHES} WHERE {IN_WINDOW}) USING (vertical, channel)
    WHERE section = 'summary'
), by_name AS (
    SELECT DISTINCT ON (campaign) campaign AS name, save_users
    FROM previous WHERE section = 'campaign' AND vertical IN {VERTICAL_LIST}
    ORDER BY list_position(['pty', 'veh', 'gds', 'jobs'], vertical) DESC, rank DESC
)
SELECT 'summary' AS section, vertical, channel, NULL::VARCHAR AS campaign, users, coalesce(save_users, 0) AS save_users
FROM ({ROLLING_FUNNEL}) LEFT JOIN by_cell USING (vertical, channel)
UNION ALL
SELECT 'campaign', vertical, channel, campaign, users, coalesce(save_users, 0)
FROM ({ROLLING_CAMPAIGN_FUNNEL}) LEFT JOIN by_name ON name IS NOT DISTINCT FROM campaign
"""
