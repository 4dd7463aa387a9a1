"""DuckDB reference SQL that computes the final output of the streaming jobs from the static tables."""

from adfunnel.queries.funnels_sql import (
    FUNNEL_AGGREGATES,
    IN_HISTORY,
    MONTHLY_CAMPAIGN_FUNNEL,
    TOUCHES,
)
from adfunnel.queries.segments_sql import LEAD_VISIT_PAIRS

CLOSED_DAY_FUNNEL = f"""
SELECT date, vertical, channel, {FUNNEL_AGGREGATES}
FROM (SELECT *, epoch_us(date + INTERVAL 3 DAY) AS closes FROM {TOUCHES} WHERE {IN_HISTORY})
WHERE epoch_us(loaded_at) < closes AND closes <= (SELECT max(epoch_us(loaded_at)) FROM visits)
GROUP BY ALL
"""

MISSED_BY_CLOSED_DAYS = f"""
SELECT date, vertical, channel, count(*) AS late_touches, count(DISTINCT client_id) AS late_clients,
       coalesce(sum(lead_count), 0)::BIGINT AS late_leads, max(delay) // 3600000000 AS most_hours_late
FROM (SELECT *, epoch_us(loaded_at) - epoch_us(date + INTERVAL 3 DAY) AS delay FROM {TOUCHES} WHERE {IN_HISTORY})
WHERE delay >= 0 GROUP BY ALL
"""

RUNNING_MONTHLY_CAMPAIGNS = f"SELECT * EXCLUDE (rank) FROM ({MONTHLY_CAMPAIGN_FUNNEL})"

TIMELY_PAID_LEADS = f"""
SELECT date, ad_id, count(*) AS paid_leads FROM {LEAD_VISIT_PAIRS} WHERE abs(micros_apart) <= 48 * 3600e6 GROUP BY ALL
"""
