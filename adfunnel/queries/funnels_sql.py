"""Unoptimized DuckDB reference SQL for the funnel and spend reports."""

VERTICAL_LIST = "('pty', 'veh', 'gds', 'jobs')"
VERTICALS = "(SELECT unnest(['pty', 'veh', 'gds', 'jobs']) AS vertical)"
CELLS = (
    f"(SELECT vertical, unnest(['Paid Search', 'Display']) AS channel FROM {VERTICALS})"
)
CALENDAR = "(SELECT DATE '2026-01-01' + range::INT AS date FROM range(234))"

IN_WINDOW = "date BETWEEN DATE '2026-07-23' AND DATE '2026-08-22'"
IN_AUGUST = "date BETWEEN DATE '2026-08-01' AND DATE '2026-08-22'"
IN_HISTORY = "date BETWEEN DATE '2026-01-01' AND DATE '2026-08-22'"
IS_PAID = "channel IN ('Paid Search', 'Display') AND is_bot IS NOT TRUE"

RAW_TOUCHES = f"""(
SELECT * EXCLUDE (touch), touch.*, strftime(date, '%Y-%m') AS month,
       CASE WHEN regexp_full_match(touch.category_id, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(touch.category_id) AS BIGINT) END AS category
FROM (SELECT * EXCLUDE (touches), unnest(touches) AS touch FROM visits WHERE {IS_PAID})
)"""
ANY_TOUCHES = f"(SELECT * FROM {RAW_TOUCHES} JOIN categories USING (category) WHERE vertical IS NOT NULL)"
TOUCHES = f"(SELECT * FROM {ANY_TOUCHES} WHERE vertical IN {VERTICAL_LIST})"

FUNNEL_AGGREGATES = """
count(DISTINCT client_id) AS users,
count(DISTINCT client_id) FILTER (adview_count > 0) AS adview_users,
count(DISTINCT client_id) FILTER (lead_count > 0) AS lead_users,
coalesce(sum(lead_count), 0)::BIGINT AS total_leads
"""
RANK_ORDER = "users DESC, channel = 'Display' DESC, campaign NULLS LAST"
SPEND_AGGREGATES = """
coalesce(sum(leads), 0)::BIGINT AS spend_leads,
(floor(sum(spend) + 0.5) - (sum(spend) % 2 = 0.5)::INT)::BIGINT AS spend
"""


def period_cells_sql(period: str, condition: str) -> str:
    """Return funnel SQL for all vertical/channel pairs in each month or date with a paid touch matching `condition`."""
    return f"""
WITH chosen AS (SELECT * FROM {TOUCHES} WHERE {condition})
SELECT {period}, vertical, channel, {FUNNEL_AGGREGATES}
FROM (SELECT * FROM (SELECT DISTINCT {period} FROM chosen), {CELLS})
LEFT JOIN chosen USING ({period}, vertical, channel)
GROUP BY ALL
"""


def monthly_campaigns_sql(condition: str) -> str:
    """Return SQL that ranks campaigns per month and vertical, using the touches matching `condition`."""
    return f"""
SELECT *, row_number() OVER (PARTITION BY month, vertical ORDER BY {RANK_ORDER})::INT AS rank
FROM (SELECT month, vertical, channel, campaign, {FUNNEL_AGGREGATES} FROM {TOUCHES} WHERE {condition} GROUP BY ALL)
WHERE users >= 100
"""


def spend_sql(keys: str, condition: str) -> str:
    """Return SQL that aggregates net spend by `keys` over the rows matching `condition`."""
    return f"""
SELECT {keys}, {SPEND_AGGREGATES}
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM spend WHERE {condition}) AS feed
GROUP BY {keys} HAVING sum(feed.spend) > 0
"""


PAID_TOUCHES = f"""
SELECT date, client_id, visit_id, channel, campaign, vertical, count(*) AS touches,
       coalesce(sum(adview_count), 0)::BIGINT AS adviews, coalesce(sum(lead_count), 0)::BIGINT AS total_leads
FROM {ANY_TOUCHES} GROUP BY ALL
"""

ROLLING_FUNNEL = f"""
SELECT vertical, channel, {FUNNEL_AGGREGATES}
FROM {CELLS} LEFT JOIN (SELECT * FROM {TOUCHES} WHERE {IN_WINDOW}) USING (vertical, channel)
GROUP BY ALL
"""

ROLLING_CAMPAIGN_FUNNEL = f"""
SELECT *, row_number() OVER (PARTITION BY vertical ORDER BY {RANK_ORDER})::INT AS rank
FROM (SELECT vertical, channel, campaign, {FUNNEL_AGGREGATES} FROM {TOUCHES} WHERE {IN_WINDOW} GROUP BY ALL)
WHERE users >= 100
"""

MONTHLY_FUNNEL = period_cells_sql("month", IN_HISTORY)
MONTHLY_CAMPAIGN_FUNNEL = monthly_campaigns_sql(IN_HISTORY)
DAILY_FUNNEL = period_cells_sql("date", IN_HISTORY)

ROLLING_SPEND = spend_sql("campaign", IN_WINDOW)
MONTHLY_SPEND = spend_sql("month, campaign", IN_HISTORY)
DAILY_SPEND = spend_sql("date, campaign", IN_HISTORY)

_SAVE_USER_AGGREGATES = "count(DISTINCT client_id) AS users, count(DISTINCT client_id) FILTER (save_count > 0) AS save_users"
RECOUNT_SAVE_USERS = f"""
WITH recent AS (SELECT * FROM {TOUCHES} WHERE {IN_WINDOW})
SELECT 'summary' AS section, vertical, channel, NULL::VARCHAR AS campaign, {_SAVE_USER_AGGREGATES}
FROM {CELLS} LEFT JOIN recent USING (vertical, channel) GROUP BY ALL
UNION ALL
SELECT 'campaign', vertical, channel, campaign, {_SAVE_USER_AGGREGATES} FROM recent GROUP BY ALL HAVING users >= 100
"""

ALLOCATE_SPEND = f"""
WITH reach AS (
    SELECT month, campaign, vertical, {FUNNEL_AGGREGATES} FROM {TOUCHES} WHERE {IN_HISTORY} GROUP BY ALL HAVING users > 0
), split AS (
    SELECT s.month, s.campaign, coalesce(r.vertical, 'unallocated') AS vertical, coalesce(r.users, 0) AS users,
           coalesce(r.total_leads, 0) AS total_leads,
           s.spend * coalesce(r.users / sum(r.users) OVER (PARTITION BY s.month, s.campaign), 1) AS allocated_spend
    FROM ({MONTHLY_SPEND}) AS s
    LEFT JOIN reach AS r ON r.month = s.month AND r.campaign IS NOT DISTINCT FROM s.campaign
)
SELECT *, allocated_spend / nullif(total_leads, 0) AS cpl FROM split
"""

FUNNEL_ROLLUP = f"""
SELECT coalesce(quarter, '2026') AS period, coalesce(t.vertical, 'all') AS vertical,
       coalesce(t.channel, 'all') AS channel, {FUNNEL_AGGREGATES}
FROM (SELECT *, '2026-Q' || quarter(date) AS quarter FROM {TOUCHES} WHERE {IN_HISTORY}) AS t
GROUP BY CUBE (t.quarter, t.vertical, t.channel) HAVING count(*) > 0
"""

ROLLING_FUNNEL_HISTORY = f"""
SELECT as_of, vertical, channel, {FUNNEL_AGGREGATES}
FROM (SELECT date AS as_of, vertical, channel FROM {CALENDAR}, {CELLS})
LEFT JOIN (SELECT *, date + unnest(range(31))::INT AS as_of FROM {TOUCHES}) USING (as_of, vertical, channel)
GROUP BY ALL
"""

PLAN_PACING = f"""
WITH spread AS (
    SELECT * REPLACE (date + unnest(range(last_day(date) - date + 1))::INT AS date) FROM {TOUCHES}
), so_far AS (
    SELECT date, vertical, {FUNNEL_AGGREGATES}
    FROM (SELECT * FROM {CALENDAR}, {VERTICALS}) LEFT JOIN spread USING (date, vertical) GROUP BY ALL
), planned AS (
    SELECT s.date, s.vertical, users, total_leads,
           max(amount * day(date) / day(last_day(date))) FILTER (metric = 'monthly_users') AS planned_users,
           max(amount * day(date) / day(last_day(date))) FILTER (metric = 'leads') AS planned_leads
    FROM so_far AS s
    LEFT JOIN vertical_figures AS f ON sheet = 'plan' AND f.vertical = s.vertical AND period = strftime(date, '%Y-%m')
    GROUP BY ALL
)
SELECT *, users / nullif(planned_users, 0) AS user_pace, total_leads / nullif(planned_leads, 0) AS lead_pace
FROM planned
"""

VERTICAL_OVERLAP = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY month, vertical) AS users
    FROM (SELECT month, vertical, client_id, bool_or(lead_count > 0) AS sent
          FROM {TOUCHES} WHERE {IN_HISTORY} AND client_id IS NOT NULL GROUP BY ALL)
)
SELECT month, a.vertical AS vertical_a, b.vertical AS vertical_b, a.users AS users_a, b.users AS users_b,
       count(*) AS shared_users, count(*) FILTER (a.sent AND b.sent) AS shared_lead_users,
       count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members AS a JOIN members AS b USING (month, client_id)
WHERE a.vertical < b.vertical GROUP BY 1, 2, 3, 4, 5
"""
