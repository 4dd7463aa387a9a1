"""DuckDB reference SQL for the expected store contents after each refresh job simulation."""

from adfunnel.queries import funnels_sql as funnels
from adfunnel.queries.audits_sql import CHECK_ROW_COUNTS
from adfunnel.queries.documents_sql import (
    CARRY_SAVES,
    IMPORT_MONTHLY_SNAPSHOTS,
    PREVIOUS_LIVE,
    latest_id_sql,
)
from adfunnel.queries.funnels_sql import (
    ANY_TOUCHES,
    IN_AUGUST,
    IN_HISTORY,
    period_cells_sql,
    spend_sql,
)
from adfunnel.queries.segments_sql import SEGMENT_DEMAND


def _loaded_by_sql(run_date: str) -> str:
    return f"loaded_at <= TIMESTAMPTZ '{run_date} 03:00:00+00'"


def _profile_sql(table: str, date_col: str | None = None) -> str:
    date_stats = (
        f"min({date_col}), max({date_col}), count(DISTINCT {date_col})"
        if date_col
        else "NULL::DATE, NULL::DATE, NULL::BIGINT"
    )
    null_count = f"SELECT list_sum(list_value(*COLUMNS(*)))::BIGINT FROM (SELECT count(*) - count(COLUMNS(*)) FROM {table})"
    return f"SELECT '{table}', count(*), ({null_count}), {date_stats} FROM {table}"


_PROFILES = [
    *(_profile_sql(table, "date") for table in ("visits", "leads", "spend")),
    *(
        _profile_sql(table)
        for table in ("categories", "ads", "price_tiers", "legacy_tiers", "primary_ads")
    ),
    _profile_sql("effectiveness", "week_ending"),
]
LANDED_SOURCES = f"""
SELECT * FROM ({" UNION ALL ".join(_PROFILES)})
    AS landed(table_name, row_count, null_cells, first_date, last_date, days)
"""

REFRESHED_LIVE = f"""
WITH gate AS (SELECT bool_and(passed) AS passed FROM ({CHECK_ROW_COUNTS}) WHERE dataset = 'live'),
counted AS (
    SELECT 'summary' AS section, * FROM ({funnels.ROLLING_FUNNEL})
    UNION ALL BY NAME SELECT 'campaign' AS section, * FROM ({funnels.ROLLING_CAMPAIGN_FUNNEL})
), fresh AS (
    SELECT c.*, save_users FROM counted AS c JOIN ({CARRY_SAVES}) AS s ON s.section = c.section
        AND s.vertical = c.vertical AND s.channel = c.channel AND s.campaign IS NOT DISTINCT FROM c.campaign
    UNION ALL BY NAME SELECT 'spend' AS section, * FROM ({funnels.ROLLING_SPEND})
)
SELECT *, 'failed' AS status FROM ({PREVIOUS_LIVE}) WHERE NOT (SELECT passed FROM gate)
UNION ALL BY NAME SELECT *, 'written' AS status FROM fresh WHERE (SELECT passed FROM gate)
"""

RECOMPUTED_WINDOW = f"""
SELECT s.*, adview_users, lead_users, total_leads FROM ({funnels.RECOUNT_SAVE_USERS}) AS s JOIN (
    SELECT 'summary' AS section, * FROM ({funnels.ROLLING_FUNNEL})
    UNION ALL BY NAME SELECT 'campaign' AS section, * FROM ({funnels.ROLLING_CAMPAIGN_FUNNEL})
) AS c ON s.section = c.section AND s.vertical = c.vertical AND s.channel = c.channel
    AND s.campaign IS NOT DISTINCT FROM c.campaign
"""

LAST_ARRIVALS = """
SELECT source, date, make_timestamp(max(epoch_us(loaded_at)))::DATE AS last_arrival,
       (last_arrival - date)::INT AS days_to_settle
FROM (SELECT 'visits' AS source, date, loaded_at FROM visits
      UNION ALL SELECT 'leads', date, loaded_at FROM leads UNION ALL SELECT 'spend', date, loaded_at FROM spend)
GROUP BY source, date
"""


def _monthly_store_sql(condition: str) -> str:
    """Return the `passing` and `store` CTEs after recomputing months from the source rows matching `condition`."""
    return f"""
WITH passing AS (
    SELECT month FROM (
        SELECT month, vertical, channel, count(DISTINCT client_id) AS users
        FROM {ANY_TOUCHES} WHERE {condition} GROUP BY month, vertical, channel, campaign
    ) GROUP BY month HAVING count(DISTINCT (vertical, channel)) >= 4 AND count(*) FILTER (users >= 100) >= 10
), fresh AS (
    SELECT 'summary' AS section, * FROM ({period_cells_sql("month", condition)})
    UNION ALL BY NAME SELECT 'campaign' AS section, * FROM ({funnels.monthly_campaigns_sql(condition)})
    UNION ALL BY NAME SELECT 'spend' AS section, * FROM ({spend_sql("month, campaign", condition)})
), store AS (
    SELECT * EXCLUDE (snapshot_id) FROM ({IMPORT_MONTHLY_SNAPSHOTS}) ANTI JOIN passing USING (month)
    WHERE snapshot_id = {latest_id_sql("monthly")}
    UNION ALL BY NAME SELECT * FROM fresh SEMI JOIN passing USING (month)
)
"""


# The mid-August run is omitted: the last run reads a superset of its rows, so it passes and overwrites any output.
_LAST_RUN_OF_EACH_MONTH = f"""(
(date BETWEEN DATE '2026-07-01' AND DATE '2026-07-31' AND {_loaded_by_sql("2026-07-31")})
OR ({IN_AUGUST} AND {_loaded_by_sql("2026-08-22")})
)"""
REFRESHED_MONTHS = f"{_monthly_store_sql(_LAST_RUN_OF_EACH_MONTH)} SELECT * FROM store"


def _since_july_sql(run_date: str) -> str:
    """Return the monthly store CTEs after the daily runs through `run_date`. July is last recomputed on 2 August."""
    july_filter = _loaded_by_sql(min(run_date, "2026-08-02"))
    august_filter = _loaded_by_sql(run_date)
    in_range = f"date BETWEEN DATE '2026-07-01' AND DATE '{run_date}'"
    return _monthly_store_sql(
        f"{in_range} AND if(date < DATE '2026-08-01', {july_filter}, {august_filter})"
    )


RECOVERED_MONTHS = f"""
SELECT unnest([1, 2, 3, 4]) AS run, * FROM ({_since_july_sql("2026-07-31")} FROM store)
UNION ALL SELECT 5, * FROM ({_since_july_sql("2026-08-02")} FROM store)
"""

_ATTEMPTED_MONTHS_BY_RUN = {
    "2026-07-31": ["2026-07"],
    "2026-08-01": ["2026-07", "2026-08"],
    "2026-08-02": ["2026-07", "2026-08"],
    "2026-08-03": ["2026-08"],
}
CLOSED_MONTHS = " UNION ALL ".join(f"""FROM ({_since_july_sql(day)}
SELECT DATE '{day}' AS as_of, *, CASE
    WHEN month NOT IN {attempted_months} THEN 'kept' WHEN month IN (FROM passing) THEN 'written'
    WHEN month || '-01' = '{day}' AND NOT EXISTS (FROM {ANY_TOUCHES} WHERE date = '{day}' AND {_loaded_by_sql(day)})
        THEN 'kept' ELSE 'failed' END AS status
FROM store)""" for day, attempted_months in _ATTEMPTED_MONTHS_BY_RUN.items())

BACKFILLED_MONTHS = f"""{_monthly_store_sql("date BETWEEN DATE '2026-01-01' AND DATE '2026-07-31'")}
SELECT month, CASE WHEN month IN (SELECT month FROM passing) THEN 'written' WHEN asked THEN 'failed'
                   ELSE 'kept' END AS status,
       coalesce(sum(users) FILTER (section = 'summary'), 0)::BIGINT AS user_cell_sum,
       coalesce(sum(total_leads) FILTER (section = 'summary'), 0)::BIGINT AS total_leads,
       count(*) FILTER (section = 'campaign') AS campaign_rows, count(*) FILTER (section = 'spend') AS spend_rows,
       coalesce(sum(spend), 0)::BIGINT AS spend
FROM store FULL JOIN (SELECT '2026-0' || range AS month, true AS asked FROM range(1, 8)) USING (month)
GROUP BY 1, 2
"""


def _daily_store_sql(runs: dict[str, str]) -> str:
    """Return CTEs defining `store` after the daily loads in `runs`, a mapping of run date to source row filter."""
    ctes = [f"days_0 AS (SELECT * FROM ({funnels.DAILY_FUNNEL}) WHERE false)"]
    for run, (as_of, source_filter) in enumerate(runs.items(), start=1):
        watermark = (
            f"(SELECT coalesce(max(date), DATE '2025-12-31') FROM days_{run - 1})"
        )
        condition = f"date > {watermark} AND date <= DATE '{as_of}' AND {source_filter}"
        ctes += [
            f"days_{run} AS MATERIALIZED (FROM days_{run - 1} UNION ALL FROM ({period_cells_sql('date', condition)}))",
            f"""costs_{run} AS (SELECT *, {run} AS run FROM ({spend_sql("date, campaign", condition)})
                WHERE EXISTS (SELECT 1 FROM {ANY_TOUCHES} WHERE {condition}))""",
        ]
    spend_union = " UNION ALL ".join(
        f"FROM costs_{run}" for run in range(1, len(runs) + 1)
    )
    return f"""
WITH {", ".join(ctes)}, store AS (
    SELECT date, 'summary' AS section, vertical, channel, NULL::VARCHAR AS campaign, * EXCLUDE (date, vertical, channel)
    FROM days_{len(runs)}
    UNION ALL BY NAME
    SELECT 'spend' AS section, * EXCLUDE (run) FROM ({spend_union}) QUALIFY run = max(run) OVER (PARTITION BY date, campaign)
)
"""


_DAILY_RUNS = ("2026-08-10", "2026-08-11", "2026-08-12", "2026-08-13", "2026-08-22")
APPENDED_DAYS = f"{_daily_store_sql({day: _loaded_by_sql(day) for day in _DAILY_RUNS})} SELECT * FROM store"

RESUMED_DAYS = f"""{_daily_store_sql({"2026-07-31": "true", "2026-08-22": "true"})}
SELECT date, count(users) AS cells, coalesce(sum(users), 0)::BIGINT AS user_cell_sum,
       coalesce(sum(total_leads), 0)::BIGINT AS total_leads, count(spend) AS spend_rows,
       coalesce(sum(spend), 0)::BIGINT AS spend
FROM store GROUP BY date
"""

# Omits the file count, which cannot be derived from the source tables.
COMPACTED_DAYS = f"""{_daily_store_sql({"2026-08-10": "true", "2026-08-22": "true"})}
SELECT section, strftime(date, '%Y-%m') AS month, date < DATE '2026-08-01' AS closed, count(DISTINCT date) AS days,
       count(*) AS row_count, sum(coalesce(total_leads, spend_leads))::BIGINT AS leads, sum(spend)::BIGINT AS spend
FROM store GROUP BY ALL
"""

MERGED_DAYS = f"""
SELECT n.*, p.users AS previous_users, p.total_leads AS previous_leads,
       CASE WHEN p.users IS NULL THEN 'inserted' WHEN n = p THEN 'unchanged' ELSE 'updated' END AS change
FROM ({funnels.DAILY_FUNNEL}) AS n
LEFT JOIN ({period_cells_sql("date", f"{IN_HISTORY} AND {_loaded_by_sql('2026-08-15')}")}) AS p
    ON p.date = n.date AND p.vertical = n.vertical AND p.channel = n.channel
"""

STAGE_REPORTS = f"""
WITH gates AS (SELECT dataset AS stage, bool_and(passed) AS passed FROM ({CHECK_ROW_COUNTS}) GROUP BY ALL),
fresh(place, stage, stored_rows, total_leads, last_period) AS (
    SELECT 1, 'live', count(*), sum(total_leads), '2026-08-22' FROM ({funnels.ROLLING_FUNNEL})
    UNION ALL SELECT 2, 'monthly', 8, sum(total_leads), '2026-08' FROM ({period_cells_sql("month", IN_AUGUST)})
    UNION ALL SELECT 3, 'daily', count(*), sum(total_leads), max(date)::VARCHAR FROM ({funnels.DAILY_FUNNEL})
    UNION ALL SELECT 4, 'segment', count(*), sum(total_leads), max(week_ending)::VARCHAR FROM ({SEGMENT_DEMAND})
), alone AS (
    SELECT *, CASE
        WHEN stage = 'daily' THEN CASE
            WHEN EXISTS (SELECT 1 FROM {ANY_TOUCHES} WHERE date BETWEEN since AND DATE '2026-08-22') THEN 'written'
            WHEN since >= DATE '2026-08-22' THEN 'skipped' ELSE 'failed' END
        WHEN stage = 'segment' AND ((passed AND run = 2) OR NOT EXISTS (FROM effectiveness)) THEN 'skipped'
        ELSE if(passed, 'written', 'failed') END AS verdict
    FROM (SELECT *, coalesce(if(run = 2, try_cast(last_period AS DATE) + 1, NULL), DATE '2026-01-01') AS since
          FROM (SELECT *, unnest([1, 2]) AS run FROM fresh LEFT JOIN gates USING (stage)))
), in_order AS (
    SELECT *, if(place > min(place) FILTER (verdict = 'failed') OVER (PARTITION BY run), 'not_run', verdict) AS status
    FROM alone
)
SELECT run, stage, status, if(held, stored_rows, 0) AS stored_rows,
       if(held, coalesce(total_leads, 0), 0)::BIGINT AS total_leads, if(held, last_period, NULL) AS last_period
FROM (SELECT *, bool_or(status = 'written') OVER (PARTITION BY stage ORDER BY run) AS held FROM in_order)
"""
