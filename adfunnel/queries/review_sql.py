"""Unoptimized DuckDB reference SQL for the campaign review."""

from adfunnel.operators.diagnosis import ACTIONS
from adfunnel.queries import funnels_sql as funnels
from adfunnel.queries.audits_sql import LOWER_NAME, NETWORK
from adfunnel.queries.documents_sql import CARRY_SAVES
from adfunnel.queries.funnels_sql import CELLS, VERTICALS
from adfunnel.queries.segments_sql import SEGMENT_DEMAND

_METRICS = "unnest(['cr', 'cpl', 'cp_dau', 'cp_dwl', 'cp_mau', 'cp_mwl'])"
_SUMS = ", ".join(
    f"coalesce(sum({name}), 0)::BIGINT AS {name}"
    for name in ("users", "adview_users", "lead_users", "total_leads")
)

GOALS_FROM_PLAN = f"""
WITH fed AS (
    SELECT vertical, metric, amount, unnest([period, '2026', if(period >= '2026-07', '2026-H2', NULL)]) AS period
    FROM vertical_figures WHERE sheet = 'plan' AND regexp_full_match(vertical_figures.period, '2026-(0[1-9]|1[0-2])')
), ratios AS (
    SELECT {_METRICS} AS name, unnest(['lead_users', 'budget', 'budget', 'budget', 'budget', 'budget']) AS above,
           unnest(['users', 'leads', 'users', 'lead_users', 'monthly_users', 'monthly_lead_users']) AS below
)
SELECT vertical, period, name AS metric,
       sum(amount) FILTER (fed.metric = above) / nullif(sum(amount) FILTER (fed.metric = below), 0) AS target
FROM fed, ratios WHERE period IS NOT NULL GROUP BY vertical, period, name
"""

RESOLVE_GOALS = f"""
WITH routes AS (
    SELECT vertical, period, metric,
           CASE WHEN period = 'ytd' THEN '2026' WHEN period = 'rolling' OR period >= '2026-07' THEN '2026-H2'
                WHEN metric IN ('cr', 'cpl') THEN period ELSE '2026' END AS goal_period
    FROM {VERTICALS}, (SELECT {_METRICS} AS metric),
         (SELECT printf('2026-%02d', range) AS period FROM range(1, 13) UNION ALL VALUES ('rolling'), ('ytd'))
)
SELECT r.*, f.amount AS target
FROM routes AS r LEFT JOIN vertical_figures AS f
    ON f.sheet = 'goal' AND f.vertical = r.vertical AND f.period = r.goal_period AND f.metric = r.metric
"""

RECONCILE_GOALS = f"""
SELECT vertical, period, metric, amount AS stored_target, target AS plan_target,
       CASE WHEN amount IS NULL THEN 'missing' WHEN target IS NULL THEN 'unexpected'
            WHEN abs(amount - target) >= if(metric = 'cr', 0.0001, 1) THEN 'differs' END AS issue
FROM (SELECT * FROM vertical_figures WHERE sheet = 'goal' AND amount IS NOT NULL)
FULL JOIN (
    SELECT * FROM ({GOALS_FROM_PLAN})
    WHERE target IS NOT NULL AND (period IN ('2026', '2026-H2') OR (period <= '2026-06' AND metric IN ('cr', 'cpl')))
) USING (vertical, period, metric)
WHERE issue IS NOT NULL
"""

SUPPLY_DEMAND_HEALTH = """
SELECT vertical, period,
       nullif(max(amount) FILTER (metric = 'ad_coverage'), 'NaN') >= 0.70 AS ad_coverage_ok,
       nullif(max(amount) FILTER (metric = 'buyer_coverage'), 'NaN') >= 0.70 AS buyer_coverage_ok,
       nullif(max(amount) FILTER (metric = 'demand_balance'), 'NaN') >= 0.50 AS demand_balance_ok,
       nullif(max(amount) FILTER (metric = 'supply_balance'), 'NaN') >= 1.0 AS supply_balance_ok,
       if(ad_coverage_ok AND buyer_coverage_ok AND demand_balance_ok AND supply_balance_ok, 'healthy', 'weak') AS badge,
       max(amount) FILTER (metric = 'conversion_issue_rate') AS conversion_issue_rate,
       max(amount) FILTER (metric = 'demand_issue_rate') AS demand_issue_rate
FROM vertical_figures WHERE sheet = 'health' GROUP BY vertical, period
"""

_ACTION = f"CASE cause {' '.join(f'WHEN $${cause}$$ THEN $${text}$$' for cause, text in ACTIONS.items())} END"

# CTEs shared by the review queries. DuckDB evaluates only the ones a query references.
_REVIEW_CTES = f"""
WITH monthly_cells AS ({funnels.MONTHLY_FUNNEL}),
monthly_rows AS ({funnels.MONTHLY_CAMPAIGN_FUNNEL}),
monthly_costs AS ({funnels.MONTHLY_SPEND}),
daily_cells AS ({funnels.DAILY_FUNNEL}),
goals AS ({RESOLVE_GOALS}),
rated_goals AS (
    SELECT period, vertical, max(target) FILTER (metric = 'cr') AS cr_goal,
           max(target) FILTER (metric = 'cpl') AS cpl_goal
    FROM goals GROUP BY ALL
), cells AS (
    SELECT 'rolling' AS period, * FROM ({funnels.ROLLING_FUNNEL})
    UNION ALL SELECT * FROM monthly_cells
    UNION ALL SELECT 'ytd', vertical, channel, {_SUMS}
    FROM {CELLS} LEFT JOIN monthly_cells USING (vertical, channel) GROUP BY ALL
), campaigns AS (
    SELECT 'rolling' AS period, * EXCLUDE (rank) FROM ({funnels.ROLLING_CAMPAIGN_FUNNEL})
    UNION ALL SELECT * EXCLUDE (rank) FROM monthly_rows
    UNION ALL SELECT 'ytd', vertical, channel, campaign, {_SUMS} FROM monthly_rows GROUP BY ALL
), costs AS (
    SELECT 'rolling' AS period, * FROM ({funnels.ROLLING_SPEND})
    UNION ALL SELECT * FROM monthly_costs
    UNION ALL SELECT 'ytd', campaign, sum(spend_leads)::BIGINT, sum(spend)::BIGINT FROM monthly_costs GROUP BY ALL
), shares AS (
    SELECT *, users / sum(users) OVER (PARTITION BY period, campaign) AS vertical_share
    FROM (SELECT period, vertical, campaign, {_SUMS} FROM campaigns GROUP BY ALL)
), active AS (
    SELECT * FROM (
        SELECT c.*, vertical_share FROM campaigns AS c
        JOIN shares AS s ON s.period = c.period AND s.vertical = c.vertical
            AND s.campaign IS NOT DISTINCT FROM c.campaign
    )
    WHERE vertical_share >= 0.5 AND (campaign IN ('veh_search_lunarlane', 'pty_b2s.surround_lunarloft')
                                     OR contains({LOWER_NAME}, 'install')) IS NOT TRUE
), efficiency AS (
    SELECT a.period, vertical, channel, a.campaign, users, lead_users, total_leads, spend, lead_users / users AS cr,
           spend / nullif(sum(total_leads) OVER (PARTITION BY a.period, vertical, a.campaign), 0) AS cpl,
           spend / nullif(spend_leads, 0) AS reported_cpl
    FROM active AS a LEFT JOIN costs AS c ON c.period = a.period AND c.campaign IS NOT DISTINCT FROM a.campaign
), vertical_costs AS (
    SELECT period, vertical, sum(spend)::BIGINT AS spend, sum(spend) / nullif(sum(leads), 0) AS cpl
    FROM (SELECT period, vertical, campaign, spend, sum(total_leads) AS leads
          FROM efficiency WHERE spend IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), kpis AS (
    SELECT *, lead_users / nullif(users, 0) AS cr
    FROM (SELECT period, vertical, {_SUMS} FROM cells GROUP BY ALL) LEFT JOIN vertical_costs USING (period, vertical)
), rated AS (
    SELECT period, vertical, channel, campaign, cr, cpl, cr_goal, cpl_goal,
           CASE WHEN cr IS NULL OR (cr_goal > 0) IS NOT TRUE THEN NULL WHEN round(cr / cr_goal, 9) >= 1 THEN 'green'
                WHEN round(cr / cr_goal, 9) >= 0.8 THEN 'yellow' ELSE 'red' END AS cr_rating,
           CASE WHEN cpl IS NULL OR (cpl_goal > 0) IS NOT TRUE THEN NULL WHEN round(cpl / cpl_goal, 9) <= 1 THEN 'green'
                WHEN round(cpl / cpl_goal, 9) <= 1.2 THEN 'yellow' ELSE 'red' END AS cpl_rating
    FROM efficiency LEFT JOIN rated_goals USING (period, vertical)
), rates AS (
    SELECT period AS month, vertical, campaign, sum(lead_users) / sum(users) AS cr, max(cpl) AS cpl
    FROM efficiency WHERE period LIKE '2026-%' GROUP BY ALL
), swings AS (
    SELECT m.*, m.cr / nullif(p.cr, 0) - 1 AS cr_change, m.cpl / nullif(p.cpl, 0) - 1 AS cpl_change,
           CASE WHEN cr_change IS NULL THEN 'unknown' WHEN round(cr_change, 9) >= 0.15 THEN 'good'
                WHEN round(cr_change, 9) <= -0.15 THEN 'bad' ELSE 'ok' END AS cr_class,
           CASE WHEN cpl_change IS NULL THEN 'unknown' WHEN round(cpl_change, 9) >= 0.15 THEN 'bad'
                WHEN round(cpl_change, 9) <= -0.15 THEN 'good' ELSE 'ok' END AS cpl_class
    FROM rates AS m LEFT JOIN rates AS p ON p.vertical = m.vertical AND p.campaign IS NOT DISTINCT FROM m.campaign
        AND try_cast(p.month[6:] AS INT) + 1 = try_cast(m.month[6:] AS INT)
), diagnoses AS (
    SELECT *, CASE WHEN cr_class = 'unknown' THEN if(cr_rating = 'red', 'no_history', NULL)
                   WHEN cr_class = 'bad' THEN if(cpl_class = 'bad', 'audience_or_creative', 'landing_or_intent')
                   WHEN cpl_class = 'bad' THEN 'auction_cost'
                   WHEN cr_rating = 'red'
                   THEN if(cr_class = 'good' AND cpl_class = 'good', 'improving_below_goal', 'below_goal') END AS cause
    FROM (SELECT r.vertical, channel, r.campaign, cr_rating,
                 coalesce(cr_class, 'unknown') AS cr_class, coalesce(cpl_class, 'unknown') AS cpl_class
          FROM rated AS r LEFT JOIN swings AS s
              ON month = '2026-08' AND s.vertical = r.vertical AND s.campaign IS NOT DISTINCT FROM r.campaign
          WHERE period = 'rolling')
), swept AS (
    SELECT unnest(['full', 'no_catch_all']) AS rule_set, r.vertical, r.channel, r.campaign, cr,
           unnest([cause IS NULL,
                   cause IS NULL OR cause IN ('no_history', 'improving_below_goal', 'below_goal')]) AS missed
    FROM rated AS r LEFT JOIN diagnoses AS d
        ON d.vertical = r.vertical AND d.channel = r.channel AND d.campaign IS NOT DISTINCT FROM r.campaign
    WHERE period = 'rolling' AND r.cr_rating = 'red'
)
"""

YEAR_TO_DATE = f"""{_REVIEW_CTES}
SELECT * EXCLUDE (period) FROM (
    SELECT 'campaign' AS section, * FROM campaigns
    UNION ALL BY NAME SELECT 'summary' AS section, * FROM cells
    UNION ALL BY NAME SELECT 'spend' AS section, * FROM costs
) WHERE period = 'ytd'
"""

CAMPAIGN_VERTICAL_SHARE = f"""{_REVIEW_CTES}
SELECT period, vertical, campaign, users, vertical_share, vertical_share < 0.3 AS inflated_cpl FROM shares
"""

ACTIVE_CAMPAIGNS = f"{_REVIEW_CTES} SELECT * FROM active"
CAMPAIGN_EFFICIENCY = f"{_REVIEW_CTES} SELECT * FROM efficiency"
RATE_CAMPAIGNS = f"{_REVIEW_CTES} SELECT * FROM rated"
MONTH_OVER_MONTH = f"{_REVIEW_CTES} SELECT * FROM swings"
DIAGNOSE_CAMPAIGNS = (
    f"{_REVIEW_CTES} SELECT *, {_ACTION} AS action, false AS confirmed FROM diagnoses"
)
UNDIAGNOSED_CAMPAIGNS = (
    f"{_REVIEW_CTES} SELECT * EXCLUDE (missed) FROM swept WHERE missed"
)

DIAGNOSIS_COVERAGE = f"""{_REVIEW_CTES}
SELECT vertical, rule_set, count(missed) AS red_rows, count(*) FILTER (missed) AS undiagnosed_rows,
       undiagnosed_rows = 0 AS passed
FROM (SELECT vertical, unnest(['full', 'no_catch_all']) AS rule_set FROM {VERTICALS})
LEFT JOIN swept USING (vertical, rule_set) GROUP BY vertical, rule_set
"""

CAMPAIGN_TABLE = f"""{_REVIEW_CTES}
SELECT period, vertical, campaign, channel, users, lead_users, total_leads, cr, cpl,
       row_number() OVER (PARTITION BY period, vertical ORDER BY cpl NULLS LAST, campaign)::INT AS position
FROM efficiency WHERE channel = 'Paid Search' AND contains({LOWER_NAME}, 'pmax')
"""

NETWORK_SPLIT = f"""{_REVIEW_CTES}
SELECT period, vertical, network, count(*) FILTER (nth = 1) AS campaigns, sum(users)::BIGINT AS users,
       sum(lead_users)::BIGINT AS lead_users, sum(total_leads)::BIGINT AS total_leads,
       (sum(e.spend) FILTER (nth = 1))::BIGINT AS spend, sum(lead_users) / sum(users) AS cr,
       sum(e.spend) FILTER (nth = 1) / nullif(sum(total_leads) FILTER (e.spend IS NOT NULL), 0) AS cpl
FROM (SELECT *, {NETWORK} AS network, row_number() OVER (PARTITION BY period, vertical, network, campaign) AS nth
      FROM efficiency) AS e
GROUP BY period, vertical, network
"""

OVERVIEW_KPIS = f"""{_REVIEW_CTES}
SELECT period, vertical, users, if(period = 'rolling', saves, 0) AS save_users, adview_users, lead_users,
       total_leads, cpl AS average_cpl
FROM kpis JOIN (
    SELECT vertical, sum(save_users)::BIGINT AS saves FROM ({CARRY_SAVES}) WHERE section = 'summary' GROUP BY ALL
) USING (vertical)
"""

MONTHLY_TREND = f"""{_REVIEW_CTES}
SELECT period AS month, vertical, cr, cpl, cr_goal, cpl_goal, period = '2026-08' AS month_to_date
FROM kpis LEFT JOIN rated_goals USING (period, vertical) WHERE period LIKE '2026-%'
"""

DAILY_TREND = f"""{_REVIEW_CTES}
SELECT *, spend / nullif(spend_leads, 0) AS cpl
FROM (SELECT date, vertical, sum(lead_users) / nullif(sum(users), 0) AS cr FROM daily_cells GROUP BY ALL)
LEFT JOIN (
    SELECT date, vertical, sum(spend)::BIGINT AS spend, sum(spend_leads)::BIGINT AS spend_leads
    FROM ({funnels.DAILY_SPEND}) AS s
    JOIN (SELECT campaign, min(vertical) AS vertical FROM active WHERE period = 'ytd' GROUP BY campaign) AS h
        ON h.campaign IS NOT DISTINCT FROM s.campaign
    GROUP BY ALL
) USING (date, vertical)
"""

COST_PER_USER = f"""{_REVIEW_CTES}
SELECT period AS month, vertical, metric, spend, user_count, spend / nullif(user_count, 0) AS actual, target,
       actual <= target AS met
FROM (
    SELECT period, vertical, spend, unnest(['cp_dau', 'cp_dwl', 'cp_mau', 'cp_mwl']) AS metric,
           unnest([d.users, d.lead_users, kpis.users, kpis.lead_users]) AS user_count
    FROM kpis JOIN (SELECT strftime(date, '%Y-%m') AS period, vertical, {_SUMS} FROM daily_cells GROUP BY ALL) AS d
        USING (period, vertical)
) LEFT JOIN goals USING (period, vertical, metric)
"""

GOAL_GAP = f"""{_REVIEW_CTES}
SELECT vertical, metric, if(metric = 'cr', cr, cpl) AS actual, target, actual - target AS gap,
       gap / nullif(target, 0) AS relative_gap, if(metric = 'cr', gap >= 0, gap <= 0) AS met
FROM kpis JOIN goals USING (period, vertical) WHERE period = 'rolling' AND metric IN ('cr', 'cpl')
"""

CAMPAIGN_DETAIL = f"""{_REVIEW_CTES}
SELECT vertical, s.campaign, users, adview_users, lead_users, total_leads, lead_users / users AS cr, spend,
       spend / nullif(total_leads, 0) AS cpl, vertical_share, vertical_share < 0.3 AS inflated_cpl,
       (SELECT coalesce(list(DISTINCT cause ORDER BY cause), []) FROM diagnoses AS d
        WHERE d.vertical = s.vertical AND d.campaign IS NOT DISTINCT FROM s.campaign AND cause IS NOT NULL) AS causes,
       (SELECT coalesce(list(DISTINCT url ORDER BY url), []) FROM landing_pages AS p
        WHERE p.vertical = s.vertical AND p.campaign = s.campaign AND url IS NOT NULL) AS landing_urls
FROM shares AS s LEFT JOIN costs AS c ON c.period = s.period AND c.campaign IS NOT DISTINCT FROM s.campaign
WHERE s.period = 'rolling'
"""


def _panel_sql(panel: str, query: str, leads_expr: str = "NULL") -> str:
    return f"""
SELECT '{panel}' AS panel, v.vertical, count(p.vertical) AS row_count, sum({leads_expr})::BIGINT AS total_leads
FROM {VERTICALS} AS v LEFT JOIN ({query}) AS p ON p.vertical = v.vertical GROUP BY v.vertical
"""


DASHBOARD_MANIFEST = "UNION ALL".join(
    [
        _panel_sql("cards", OVERVIEW_KPIS, "total_leads"),
        _panel_sql("monthly_trend", MONTHLY_TREND),
        _panel_sql("daily_trend", DAILY_TREND),
        _panel_sql("goal_gap", GOAL_GAP),
        _panel_sql("health", SUPPLY_DEMAND_HEALTH),
        _panel_sql("segments", SEGMENT_DEMAND, "total_leads"),
        _panel_sql("networks", NETWORK_SPLIT, "total_leads"),
        _panel_sql("campaigns", RATE_CAMPAIGNS),
        _panel_sql("details", CAMPAIGN_DETAIL, "total_leads"),
    ]
)
