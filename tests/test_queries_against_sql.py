"""Compare every query expressible in SQL against its reference SQL, run by DuckDB on the same tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from adfunnel.queries import (
    audits,
    audits_sql,
    documents,
    documents_sql,
    funnels,
    funnels_sql,
    refreshes,
    refreshes_sql,
    review,
    review_sql,
    segments,
    segments_sql,
    streams,
    streams_sql,
)
from tests.awkward_tables import generate_edge_case_tables
from tests.support import assert_matches_sql, write_sources

REFERENCE_SQL = {
    funnels.paid_touches: funnels_sql.PAID_TOUCHES,
    funnels.rolling_funnel: funnels_sql.ROLLING_FUNNEL,
    funnels.rolling_campaign_funnel: funnels_sql.ROLLING_CAMPAIGN_FUNNEL,
    funnels.monthly_funnel: funnels_sql.MONTHLY_FUNNEL,
    funnels.monthly_campaign_funnel: funnels_sql.MONTHLY_CAMPAIGN_FUNNEL,
    funnels.daily_funnel: funnels_sql.DAILY_FUNNEL,
    funnels.recount_save_users: funnels_sql.RECOUNT_SAVE_USERS,
    funnels.rolling_spend: funnels_sql.ROLLING_SPEND,
    funnels.monthly_spend: funnels_sql.MONTHLY_SPEND,
    funnels.daily_spend: funnels_sql.DAILY_SPEND,
    funnels.allocate_spend: funnels_sql.ALLOCATE_SPEND,
    funnels.funnel_rollup: funnels_sql.FUNNEL_ROLLUP,
    funnels.rolling_funnel_history: funnels_sql.ROLLING_FUNNEL_HISTORY,
    funnels.plan_pacing: funnels_sql.PLAN_PACING,
    funnels.vertical_overlap: funnels_sql.VERTICAL_OVERLAP,
    review.year_to_date: review_sql.YEAR_TO_DATE,
    review.campaign_vertical_share: review_sql.CAMPAIGN_VERTICAL_SHARE,
    review.active_campaigns: review_sql.ACTIVE_CAMPAIGNS,
    review.campaign_efficiency: review_sql.CAMPAIGN_EFFICIENCY,
    review.campaign_table: review_sql.CAMPAIGN_TABLE,
    review.network_split: review_sql.NETWORK_SPLIT,
    review.overview_kpis: review_sql.OVERVIEW_KPIS,
    review.monthly_trend: review_sql.MONTHLY_TREND,
    review.daily_trend: review_sql.DAILY_TREND,
    review.cost_per_user: review_sql.COST_PER_USER,
    review.goals_from_plan: review_sql.GOALS_FROM_PLAN,
    review.resolve_goals: review_sql.RESOLVE_GOALS,
    review.reconcile_goals: review_sql.RECONCILE_GOALS,
    review.rate_campaigns: review_sql.RATE_CAMPAIGNS,
    review.goal_gap: review_sql.GOAL_GAP,
    review.month_over_month: review_sql.MONTH_OVER_MONTH,
    review.diagnose_campaigns: review_sql.DIAGNOSE_CAMPAIGNS,
    review.diagnosis_coverage: review_sql.DIAGNOSIS_COVERAGE,
    review.undiagnosed_campaigns: review_sql.UNDIAGNOSED_CAMPAIGNS,
    review.campaign_detail: review_sql.CAMPAIGN_DETAIL,
    review.supply_demand_health: review_sql.SUPPLY_DEMAND_HEALTH,
    review.publish_dashboard: review_sql.DASHBOARD_MANIFEST,
    segments.ad_price_tiers: segments_sql.AD_PRICE_TIERS,
    segments.ad_segments: segments_sql.AD_SEGMENTS,
    segments.paid_leads_per_ad: segments_sql.PAID_LEADS_PER_AD,
    segments.segment_paid_leads: segments_sql.SEGMENT_PAID_LEADS,
    segments.segment_total: segments_sql.SEGMENT_TOTAL,
    segments.campaign_segment_leads: segments_sql.CAMPAIGN_SEGMENT_LEADS,
    segments.paid_share_history: segments_sql.PAID_SHARE_HISTORY,
    segments.lead_attribution_losses: segments_sql.LEAD_ATTRIBUTION_LOSSES,
    segments.bucketed_lead_attribution: segments_sql.CAMPAIGN_AD_LEADS,
    segments.supply_demand_metrics: segments_sql.MEASURED_METRICS,
    audits.classify_networks: audits_sql.CLASSIFY_NETWORKS,
    audits.network_rule_change: audits_sql.NETWORK_RULE_CHANGE,
    audits.check_row_counts: audits_sql.CHECK_ROW_COUNTS,
    audits.check_daily_load: audits_sql.CHECK_DAILY_LOAD,
    audits.month_close_gap: audits_sql.MONTH_CLOSE_GAP,
    audits.stale_saves: audits_sql.STALE_SAVES,
    audits.source_lag: audits_sql.SOURCE_LAG,
    audits.join_key_audit: audits_sql.JOIN_KEY_AUDIT,
    audits.unmapped_touches: audits_sql.UNMAPPED_TOUCHES,
    audits.spend_coverage: audits_sql.SPEND_COVERAGE,
    documents.import_live_snapshots: documents_sql.IMPORT_LIVE_SNAPSHOTS,
    documents.import_monthly_snapshots: documents_sql.IMPORT_MONTHLY_SNAPSHOTS,
    documents.import_daily_snapshots: documents_sql.IMPORT_DAILY_SNAPSHOTS,
    documents.import_segment_snapshots: documents_sql.IMPORT_SEGMENT_SNAPSHOTS,
    documents.refresh_report: documents_sql.REFRESH_REPORT,
    documents.carry_saves: documents_sql.CARRY_SAVES,
    refreshes.load_sources: refreshes_sql.LANDED_SOURCES,
    refreshes.refresh_all: refreshes_sql.STAGE_REPORTS,
    refreshes.refresh_live: refreshes_sql.REFRESHED_LIVE,
    refreshes.refresh_month: refreshes_sql.REFRESHED_MONTHS,
    refreshes.close_month: refreshes_sql.CLOSED_MONTHS,
    refreshes.recover_month_refresh: refreshes_sql.RECOVERED_MONTHS,
    refreshes.backfill_months: refreshes_sql.BACKFILLED_MONTHS,
    refreshes.append_days: refreshes_sql.APPENDED_DAYS,
    refreshes.resume_daily_history: refreshes_sql.RESUMED_DAYS,
    refreshes.merge_late_days: refreshes_sql.MERGED_DAYS,
    refreshes.incremental_rolling_funnel: refreshes_sql.RECOMPUTED_WINDOW,
    refreshes.arrival_index: refreshes_sql.LAST_ARRIVALS,
    refreshes.refresh_segments: segments_sql.SEGMENT_DEMAND,
    refreshes.refresh_other_segments: segments_sql.OTHER_SEGMENT_DEMAND,
    streams.stream_daily_funnel: streams_sql.CLOSED_DAY_FUNNEL,
    streams.stream_late_visits: streams_sql.MISSED_BY_CLOSED_DAYS,
    streams.stream_monthly_campaigns: streams_sql.RUNNING_MONTHLY_CAMPAIGNS,
    streams.stream_daily_spend: funnels_sql.DAILY_SPEND,
    streams.stream_lead_attribution: streams_sql.TIMELY_PAID_LEADS,
}


@pytest.fixture(scope="module")
def folders(spark, data_dir, tmp_path_factory):
    return {
        "sample": str(data_dir / "sf0.01"),
        "awkward": write_sources(
            spark, tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_sources(spark, tmp_path_factory.mktemp("empty"), categories=[]),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, folders):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""

    def compare(query, tables):
        assert_matches_sql(
            query(spark, folders[tables]), folders[tables], REFERENCE_SQL[query]
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
