"""Reference DuckDB SQL for the data quality reports. Not tuned for performance."""

from adfunnel.queries.documents_sql import CARRY_SAVES
from adfunnel.queries.funnels_sql import (
    ANY_TOUCHES,
    FUNNEL_AGGREGATES,
    IN_AUGUST,
    IN_WINDOW,
    IS_PAID,
    RAW_TOUCHES,
    RECOUNT_SAVE_USERS,
    ROLLING_SPEND,
    TOUCHES,
    VERTICAL_LIST,
)

LOWER_NAME = (
    "translate(campaign, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NETWORK = f"""
CASE WHEN regexp_matches({LOWER_NAME}, '_gg_|pmax|dsa|demandgen|_google_') THEN 'Google'
     WHEN contains({LOWER_NAME}, '_fb_') OR {LOWER_NAME} LIKE '%b2s_surround%' THEN 'Facebook'
     WHEN contains({LOWER_NAME}, 'search') THEN 'Google'
     WHEN channel = 'Display' AND contains({LOWER_NAME}, 'clicklink') THEN 'Facebook'
     ELSE 'Other' END
"""

CLASSIFY_NETWORKS = f"""
SELECT campaign, channel, {NETWORK} AS network, count(*) AS visit_rows
FROM visits WHERE {IS_PAID} GROUP BY campaign, channel
"""

NETWORK_RULE_CHANGE = f"""
SELECT campaign, channel, network AS old_network,
       CASE WHEN starts_with({LOWER_NAME}, 'gg_') THEN 'Google'
            WHEN starts_with({LOWER_NAME}, 'fb_') OR contains({LOWER_NAME}, '_fb_') THEN 'Facebook'
            ELSE network END AS new_network,
       visit_rows
FROM ({CLASSIFY_NETWORKS}) WHERE old_network <> new_network
"""


def funnel_row_count_sql(keys: str, condition: str, min_users: int) -> str:
    """Build a scalar subquery that counts funnel rows grouped by `keys`, including unreported verticals."""
    return f"""(
SELECT count(*) FROM (
    SELECT 1 FROM {ANY_TOUCHES} WHERE {condition} GROUP BY {keys} HAVING count(DISTINCT client_id) >= {min_users}
))"""


CHECK_ROW_COUNTS = f"""
SELECT dataset, check_name, row_count, minimum::BIGINT AS minimum, row_count >= minimum AS passed
FROM (
    SELECT 'live', 'funnel', {funnel_row_count_sql("vertical, channel", IN_WINDOW, 0)}, 4
    UNION ALL SELECT 'live', 'campaigns', {funnel_row_count_sql("vertical, channel, campaign", IN_WINDOW, 100)}, 50
    UNION ALL SELECT 'live', 'spend', count(*), 20 FROM ({ROLLING_SPEND})
    UNION ALL SELECT 'monthly', 'funnel', {funnel_row_count_sql("vertical, channel", IN_AUGUST, 0)}, 4
    UNION ALL SELECT 'monthly', 'campaigns', {funnel_row_count_sql("vertical, channel, campaign", IN_AUGUST, 100)}, 10
    UNION ALL SELECT 'segment', 'effectiveness', count(*), 10
    FROM effectiveness WHERE week_ending = (SELECT max(week_ending) FROM effectiveness)
) AS gates(dataset, check_name, row_count, minimum)
"""

CHECK_DAILY_LOAD = f"""
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT date, vertical, channel, min(epoch_us(loaded_at)) AS arrived FROM {ANY_TOUCHES} GROUP BY ALL
), runs(run_date, range_start, funnel_rows, last_day) AS (
    SELECT DATE '2025-12-31', NULL::DATE, 0::BIGINT, NULL::DATE
    UNION ALL
    SELECT today, since, count(date), coalesce(max(date) FILTER (vertical IN {VERTICAL_LIST}), last_day)
    FROM (SELECT run_date + 1 AS today, coalesce(last_day + 1, DATE '2026-01-01') AS since, last_day
          FROM runs WHERE run_date < DATE '2026-08-22')
    LEFT JOIN cells ON date BETWEEN since AND today AND arrived <= epoch_us(today + TIME '03:00:00')
    GROUP BY today, since, last_day
)
SELECT run_date, range_start, funnel_rows,
       CASE WHEN funnel_rows > 0 THEN 'written' WHEN range_start = run_date THEN 'skipped' ELSE 'failed' END AS status,
       last_day
FROM runs WHERE range_start IS NOT NULL
"""

MONTH_CLOSE_GAP = f"""
SELECT month, vertical, channel, count(DISTINCT client_id) AS users,
       count(DISTINCT client_id) FILTER (in_time) AS stored_users, coalesce(sum(lead_count), 0)::BIGINT AS total_leads,
       coalesce(sum(lead_count) FILTER (in_time), 0)::BIGINT AS stored_total_leads,
       1 - stored_total_leads / nullif(total_leads, 0) AS missed_share
FROM (SELECT *, epoch_us(loaded_at) <= epoch_us(last_day(date) + TIME '03:00:00') AS in_time FROM {TOUCHES})
WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-07-31' GROUP BY month, vertical, channel
"""

STALE_SAVES = f"""
SELECT c.* EXCLUDE (save_users), c.save_users AS carried_saves, r.save_users AS true_saves,
       c.save_users - r.save_users AS drift
FROM ({CARRY_SAVES}) AS c JOIN ({RECOUNT_SAVE_USERS}) AS r ON r.section = c.section AND r.vertical = c.vertical
    AND r.channel = c.channel AND r.campaign IS NOT DISTINCT FROM c.campaign
"""

SOURCE_LAG = """
WITH counted AS (
    SELECT table_name, strftime(date, '%Y-%m') AS month,
           (make_timestamp(epoch_us(loaded_at))::DATE - date)::INT AS lag_days, count(*) AS row_count
    FROM (SELECT 'visits' AS table_name, date, loaded_at FROM visits
          UNION ALL SELECT 'leads', date, loaded_at FROM leads
          UNION ALL SELECT 'spend', date, loaded_at FROM spend)
    GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY table_name, month ORDER BY lag_days)
          / sum(row_count) OVER (PARTITION BY table_name, month) AS arrived_share
FROM counted
"""


def _key_audit_sql(table: str, *key_columns: str) -> str:
    return f"""
SELECT '{table}' AS table_name, coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (NOT whole), 0)::BIGINT AS null_key_rows, count(*) FILTER (whole) AS distinct_keys,
       count(*) FILTER (whole AND n > 1) AS repeated_keys,
       coalesce(sum(n - 1) FILTER (whole), 0)::BIGINT AS surplus_rows, coalesce(max(n) FILTER (whole), 0) AS most_rows
FROM (SELECT {" AND ".join(f"{column} IS NOT NULL" for column in key_columns)} AS whole, count(*) AS n
      FROM {table} GROUP BY {", ".join(key_columns)})
"""


JOIN_KEY_AUDIT = "UNION ALL".join(
    [
        _key_audit_sql("visits", "date", "client_id", "visit_id"),
        _key_audit_sql("categories", "category"),
        _key_audit_sql("ads", "ad_id"),
        _key_audit_sql("primary_ads", "ad_id"),
        _key_audit_sql("price_tiers", "city_id", "category", "ad_type"),
        _key_audit_sql("legacy_tiers", "city_name", "category", "ad_type"),
    ]
)

UNMAPPED_TOUCHES = f"""
SELECT CASE WHEN category_id IS NULL THEN 'no_category' WHEN t.category IS NULL THEN 'not_an_integer'
            WHEN c.category IS NULL THEN 'unknown_category' WHEN vertical IS NULL THEN 'no_vertical'
            WHEN vertical NOT IN {VERTICAL_LIST} THEN 'other_vertical' END AS reason,
       category_id, count(*) AS touches, count(DISTINCT client_id) AS users,
       coalesce(sum(lead_count), 0)::BIGINT AS total_leads
FROM {RAW_TOUCHES} AS t LEFT JOIN categories AS c ON c.category = t.category
WHERE reason IS NOT NULL GROUP BY ALL
"""

SPEND_COVERAGE = f"""
SELECT coalesce(t.campaign, s.campaign) AS campaign,
       CASE WHEN users IS NULL THEN 'spend_only' WHEN spend IS NULL THEN 'traffic_only' ELSE 'both' END AS status,
       users, total_leads, spend, spend_leads, spend_leads - total_leads AS lead_difference
FROM (SELECT campaign, {FUNNEL_AGGREGATES} FROM {TOUCHES} WHERE {IN_WINDOW} GROUP BY ALL) AS t
FULL JOIN ({ROLLING_SPEND}) AS s ON s.campaign IS NOT DISTINCT FROM t.campaign
"""
