"""Unoptimized DuckDB reference SQL for the segment reports."""

from adfunnel.queries.funnels_sql import (
    CALENDAR,
    IN_HISTORY,
    IN_WINDOW,
    IS_PAID,
    VERTICALS,
)

LATEST_WEEK = "(SELECT max(week_ending) FROM effectiveness)"
WEEK_ROWS = f"(SELECT * FROM effectiveness WHERE week_ending = {LATEST_WEEK})"

_TIERED_ADS = """(
WITH scaled AS (
    SELECT ads.* REPLACE (nullif(price, 'NaN') AS price),
           year(make_timestamp(epoch_us(approved_at)))::INT AS approval_year,
           CASE approval_year WHEN 2024 THEN 1e0 WHEN 2025 THEN 1.10e0
                WHEN 2026 THEN CASE city_name = 'Hà Nội' WHEN true THEN 1.3225e0 WHEN false THEN 1.265e0 END
           END AS factor,
           nullif(mid_price, 'NaN') * factor AS mid, nullif(high_price, 'NaN') * factor AS high,
           nullif(split_price, 'NaN') AS split
    FROM ads LEFT JOIN price_tiers USING (city_id, category, ad_type)
    LEFT JOIN legacy_tiers USING (city_name, category, ad_type)
    WHERE category BETWEEN 1000 AND 1050 AND approved_at IS NOT NULL
)
SELECT *, CASE WHEN approval_year < 2024 THEN CASE price < split WHEN true THEN 'low' WHEN false THEN 'high_mid' END
               WHEN price < mid THEN 'low'
               ELSE CASE price < high WHEN true THEN 'mid' WHEN false THEN 'high' END END AS tier
FROM scaled
)"""

AD_PRICE_TIERS = f"SELECT ad_id, approval_year, factor, tier FROM {_TIERED_ADS}"

_REGION = """
coalesce(MAP {'Tp Hồ Chí Minh': 'HCM', 'Bình Dương': 'BD', 'Hà Nội': 'HN', 'Đà Nẵng': 'DN'}[city_name], 'other')
"""

AD_SEGMENTS = f"""
SELECT *, domain || '-' || category_name || '-' || region || '-' || tier AS segment
FROM (
    SELECT a.ad_id,
           CASE ad_type WHEN 'let' THEN 'rental'
                WHEN 'sell' THEN if(p.ad_id IS NULL, 'secondary_sale', 'primary_sale') END AS domain,
           MAP {{1010: 'Apartments', 1020: 'Houses', 1030: 'Offices', 1040: 'Land', 1050: 'Rooms'}}[category::INT]
               AS category_name,
           {_REGION} AS region,
           coalesce(tier, 'unknown') AS tier
    FROM {_TIERED_ADS} AS a LEFT JOIN primary_ads AS p ON p.ad_id = a.ad_id
)
"""

LEAD_VISIT_PAIRS = f"""(
SELECT date, ad_id, campaign, epoch_us(leads.loaded_at) - epoch_us(visits.loaded_at) AS micros_apart
FROM leads JOIN visits USING (date, client_id, visit_id) WHERE category BETWEEN 1000 AND 1050 AND {IS_PAID}
)"""
_WEEK_PAIRS = (
    f"(SELECT * FROM {LEAD_VISIT_PAIRS} WHERE {LATEST_WEEK} - date BETWEEN 0 AND 6)"
)

PAID_LEADS_PER_AD = (
    f"SELECT ad_id, count(*) AS paid_leads FROM {_WEEK_PAIRS} GROUP BY ad_id"
)

SEGMENT_PAID_LEADS = f"""
SELECT segment, count(*) AS paid_leads, count(DISTINCT ad_id) AS ads
FROM {_WEEK_PAIRS} JOIN ({AD_SEGMENTS}) USING (ad_id) GROUP BY segment
"""

# Round half to even at four decimal places, using integer arithmetic so that ties are exact.
_PAID_SHARE = """
CASE WHEN total_leads > 0 THEN ((paid_leads * 20000 + total_leads) // (2 * total_leads)
     - (paid_leads * 20000 % (4 * total_leads) = total_leads)::INT) / 10000 END
"""
_WEEK_WITH_PAID_LEADS = f"""(
SELECT e.*, coalesce(p.paid_leads, 0) AS paid_leads
FROM {WEEK_ROWS} AS e LEFT JOIN ({SEGMENT_PAID_LEADS}) AS p ON p.segment IS NOT DISTINCT FROM e.segment
)"""


def _demand_sql(weekly_query: str) -> str:
    """Build SQL for the stored demand rows of each vertical in `weekly_query` that meets the minimum row count."""
    return f"""
SELECT * EXCLUDE (rank), {_PAID_SHARE} AS paid_share, rank
FROM (
    SELECT w.* REPLACE (
               coalesce(distinct_ads, 0) AS distinct_ads, coalesce(total_leads, 0) AS total_leads,
               round_even(coalesce(lead_users, 0), 1) AS lead_users, round_even(coalesce(lead_need, 0), 1) AS lead_need,
               round_even(coalesce(lead_deficit, 0), 1) AS lead_deficit,
               round_even(extra_users_needed, 1) AS extra_users_needed),
           row_number() OVER (own ORDER BY w.lead_deficit DESC NULLS LAST, segment NULLS LAST)::INT AS rank
    FROM ({weekly_query}) AS w WINDOW own AS (PARTITION BY vertical) QUALIFY count(*) OVER own >= 10
)
"""


SEGMENT_DEMAND = _demand_sql(
    f"SELECT 'pty' AS vertical, * FROM {_WEEK_WITH_PAID_LEADS}"
)

OTHER_SEGMENT_DEMAND = _demand_sql(f"""
WITH weeks AS (
    FROM other_effectiveness WHERE vertical IN ('veh', 'gds', 'jobs')
    QUALIFY week_ending = max(week_ending) OVER (PARTITION BY vertical)
), placed AS (
    SELECT vertical, ad_id,
           CASE ads.ad_type WHEN 'sell' THEN 'sale' WHEN 'let' THEN 'rental' END
           || '-' || (SELECT min(category_name) FROM other_price_tiers AS named WHERE named.category = ads.category)
           || '-' || {_REGION} || '-' || CASE
               WHEN isnan(price) THEN 'unknown' WHEN price < nullif(mid_price, 'NaN') THEN 'low'
               WHEN price < nullif(high_price, 'NaN') THEN 'mid' WHEN price >= high_price THEN 'high' ELSE 'unknown'
           END AS segment
    FROM ads JOIN categories USING (category)
    LEFT JOIN other_price_tiers AS t ON t.city_id = ads.city_id AND t.category = ads.category
        AND t.ad_type = ads.ad_type AND approval_year = year(make_timestamp(epoch_us(approved_at)))
    WHERE approved_at IS NOT NULL
), paid AS (
    SELECT vertical, segment, date FROM leads JOIN visits USING (date, client_id, visit_id)
    JOIN categories USING (category) JOIN placed USING (vertical, ad_id) WHERE {IS_PAID}
)
SELECT *, (SELECT count(*) FROM paid WHERE paid.vertical = weeks.vertical
           AND paid.segment IS NOT DISTINCT FROM weeks.segment AND week_ending - date BETWEEN 0 AND 6) AS paid_leads
FROM weeks
""")

SEGMENT_TOTAL = f"""
SELECT *, {_PAID_SHARE} AS paid_share
FROM (
    SELECT week_ending, coalesce(sum(distinct_ads), 0)::BIGINT AS distinct_ads,
           round_even(coalesce(sum(lead_users), 0), 1) AS lead_users,
           coalesce(sum(total_leads), 0)::BIGINT AS total_leads,
           round_even(coalesce(sum(lead_need), 0), 1) AS lead_need,
           round_even(coalesce(sum(lead_deficit), 0), 1) AS lead_deficit, sum(paid_leads)::BIGINT AS paid_leads
    FROM {_WEEK_WITH_PAID_LEADS} GROUP BY week_ending
)
"""

CAMPAIGN_SEGMENT_LEADS = f"""
SELECT c.*, paid_leads / sum(paid_leads) OVER (PARTITION BY c.segment) AS segment_share,
       paid_leads / sum(paid_leads) OVER (PARTITION BY campaign) AS campaign_share, lead_deficit > 0 AS short_of_leads
FROM (SELECT campaign, segment, count(*) AS paid_leads
      FROM {_WEEK_PAIRS} JOIN ({AD_SEGMENTS}) USING (ad_id) GROUP BY ALL) AS c
LEFT JOIN {WEEK_ROWS} AS e ON e.segment IS NOT DISTINCT FROM c.segment
"""

PAID_SHARE_HISTORY = f"""
WITH weekly AS (
    SELECT e.week_ending, e.segment, coalesce(e.total_leads, 0) AS total_leads, count(p.date) AS paid_leads
    FROM effectiveness AS e
    LEFT JOIN (SELECT date, segment FROM {LEAD_VISIT_PAIRS} JOIN ({AD_SEGMENTS}) USING (ad_id)) AS p
        ON p.segment IS NOT DISTINCT FROM e.segment AND p.date BETWEEN e.week_ending - 6 AND e.week_ending
    GROUP BY ALL
)
SELECT *, {_PAID_SHARE} AS paid_share,
       CASE WHEN paid_share >= 0.3 THEN 'green' WHEN paid_share >= 0.15 THEN 'yellow'
            WHEN paid_share < 0.15 THEN 'red' END AS band
FROM weekly
"""

_VISIT_JOIN_CONDITION = (
    "v.client_id = l.client_id AND v.visit_id = l.visit_id AND v.date = l.date"
)
LEAD_ATTRIBUTION_LOSSES = f"""
WITH judged AS (
    SELECT strftime(l.date, '%Y-%m') AS month,
           CASE WHEN (l.category BETWEEN 1000 AND 1050) IS NOT TRUE THEN 'other_category'
                WHEN NOT EXISTS (SELECT 1 FROM visits AS v WHERE {_VISIT_JOIN_CONDITION}) THEN 'no_visit'
                WHEN NOT EXISTS (SELECT 1 FROM visits AS v WHERE {_VISIT_JOIN_CONDITION} AND {IS_PAID}) THEN 'unpaid_or_bot'
                WHEN a.ad_id IS NULL THEN 'unknown_ad'
                WHEN approved_at IS NULL OR (a.category BETWEEN 1000 AND 1050) IS NOT TRUE THEN 'ineligible_ad'
                WHEN a.category IN (1010, 1020, 1030, 1040, 1050) AND ad_type IN ('sell', 'let') THEN 'attributed'
                ELSE 'no_segment' END AS outcome
    FROM leads AS l LEFT JOIN ads AS a ON a.ad_id = l.ad_id
)
SELECT month, outcome, count(*) AS lead_rows, count(*) / sum(count(*)) OVER (PARTITION BY month) AS month_share
FROM judged GROUP BY month, outcome
"""

CAMPAIGN_AD_LEADS = f"""
SELECT date, campaign, ad_id, count(*) AS paid_leads FROM {LEAD_VISIT_PAIRS} WHERE {IN_HISTORY} GROUP BY ALL
"""

# Omits the visit filter's false positives, which can't be derived from the source tables.
PAID_VISITS_WITH_LEADS = f"""
SELECT strftime(date, '%Y-%m') AS month, count(*) AS paid_visits, count(has_lead) AS with_lead
FROM visits LEFT JOIN (
    SELECT DISTINCT date, client_id, visit_id, true AS has_lead FROM leads WHERE category BETWEEN 1000 AND 1050
) USING (date, client_id, visit_id)
WHERE {IS_PAID} GROUP BY ALL
"""

MEASURED_METRICS = f"""
WITH placed AS (SELECT ad_id, category, vertical FROM ads JOIN categories USING (category)),
live_days AS (
    SELECT DISTINCT ad_id, date, true AS served FROM listing_periods, {CALENDAR}
    WHERE {IN_WINDOW} AND date BETWEEN live_from AND coalesce(live_until, date)
), contacts AS (
    SELECT vertical, ad_id, client_id, served
    FROM leads JOIN placed USING (ad_id) LEFT JOIN live_days USING (ad_id, date) WHERE {IN_WINDOW}
), live AS (
    SELECT *, (SELECT count(served) FROM contacts WHERE contacts.ad_id = placed.ad_id) AS leads
    FROM placed SEMI JOIN live_days USING (ad_id)
), viewed AS (
    SELECT vertical, category, touch.adview_count AS views
    FROM (SELECT unnest(touches) AS touch FROM visits WHERE {IN_WINDOW} AND is_bot IS NOT TRUE)
    JOIN categories ON category = try_cast(trim(touch.category_id) AS BIGINT)
    WHERE regexp_full_match(touch.category_id, ' *[+-]?[0-9]+ *')
), judged AS (
    SELECT *, (SELECT coalesce(sum(views), 0) FROM viewed WHERE viewed.category = live.category)
                  / count(*) OVER (PARTITION BY category)
            < (SELECT coalesce(sum(views), 0) FROM viewed WHERE viewed.vertical = live.vertical)
                  / count(*) OVER (PARTITION BY vertical) AS little_seen
    FROM live
), demand AS (
    SELECT vertical, count(DISTINCT client_id) AS buyers, count(DISTINCT client_id) FILTER (served) AS served_buyers
    FROM {VERTICALS} LEFT JOIN contacts USING (vertical) GROUP BY vertical
)
SELECT vertical, count(ad_id) AS live_ads, buyers,
       count(*) FILTER (leads > 0) / nullif(live_ads, 0) AS ad_coverage,
       served_buyers / nullif(buyers, 0) AS buyer_coverage,
       sum(leads) / nullif(live_ads, 0) AS demand_balance, live_ads / nullif(buyers, 0) AS supply_balance,
       count(*) FILTER (leads = 0 AND NOT little_seen) / nullif(live_ads, 0) AS conversion_issue_rate,
       count(*) FILTER (leads = 0 AND little_seen) / nullif(live_ads, 0) AS demand_issue_rate
FROM demand LEFT JOIN judged USING (vertical) GROUP BY vertical, buyers, served_buyers
"""
