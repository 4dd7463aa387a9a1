"""Regression tests for the physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest

from adfunnel.functions.frames import broadcast_if_small
from adfunnel.queries import audits, funnels, segments
from adfunnel.sources.warehouse import Sources
from tests.support import CATEGORIES, table, visit, write_sources


def get_physical_plan(df) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def find_visit_scans(plan: str) -> list[str]:
    return [node for node in plan.split("\n\n") if "visits.parquet" in node]


@pytest.mark.parametrize(
    "query",
    [
        funnels.paid_touches,
        funnels.rolling_funnel,
        funnels.monthly_funnel,
        funnels.daily_funnel,
        funnels.allocate_spend,
        funnels.funnel_rollup,
        funnels.rolling_funnel_history,
        funnels.plan_pacing,
        funnels.vertical_overlap,
        segments.segment_total,
        segments.paid_share_history,
        segments.lead_attribution_losses,
        audits.check_daily_load,
        audits.unmapped_touches,
        audits.spend_coverage,
    ],
    ids=lambda query: query.__name__,
)
def test_visits_are_scanned_once_without_python_udfs_or_cross_joins(
    spark, data_dir, query
):
    plan = get_physical_plan(query(spark, str(data_dir / "sf0.001")))
    assert len(find_visit_scans(plan)) == 1
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


def test_funnel_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    plan = get_physical_plan(funnels.rolling_funnel(spark, str(data_dir / "sf0.001")))
    (scan,) = find_visit_scans(plan)
    for pushed_filter in (
        "GreaterThanOrEqual(date,2026-07-23)",
        "In(channel",
        "EqualNullSafe(is_bot,true)",
    ):
        assert pushed_filter in scan
    assert not re.search("save_count|campaign|visit_id|loaded_at", scan)
    assert "Expand" not in plan and plan.count("RLIKE") == 1


def test_rollup_skips_partial_aggregation_in_scan_stage(spark, tmp_path):
    with redirect_stdout(StringIO()) as output:
        funnels.funnel_rollup(
            spark, write_sources(spark, tmp_path, visits=[visit()])
        ).explain()
    *_, count_stage, scan_stage = output.getvalue().split("Exchange hashpartitioning")
    assert (
        "FileScan" in scan_stage
        and "Aggregate" not in scan_stage
        and "client_id" in count_stage
    )


def test_attribution_scans_one_week_of_visits_and_prunes_touches_column(
    spark, data_dir
):
    (scan,) = find_visit_scans(
        get_physical_plan(segments.segment_paid_leads(spark, str(data_dir / "sf0.001")))
    )
    assert "GreaterThanOrEqual(date,2026-08-10)" in scan and "touches" not in scan


@pytest.mark.parametrize(
    "query", [segments.paid_leads_per_ad, segments.lead_attribution_losses]
)
def test_visits_without_leads_are_filtered_before_shuffle(spark, data_dir, query):
    with redirect_stdout(StringIO()) as output:
        query(spark, str(data_dir / "sf0.001")).explain()
    plan_above_scan = re.split(r"FileScan parquet [^ ]*is_bot", output.getvalue())[0]
    assert "_bits" in plan_above_scan.rpartition("Exchange hashpartitioning")[2]


def test_date_partitioned_visits_use_partition_pruning(spark, tmp_path):
    sources = Sources(spark, str(tmp_path))
    table(spark, "visits", [visit()]).write.partitionBy("date").parquet(
        sources.path("visits")
    )
    table(spark, "categories", CATEGORIES).write.parquet(sources.path("categories"))
    (scan,) = find_visit_scans(
        get_physical_plan(funnels.rolling_funnel(spark, str(tmp_path)))
    )
    assert re.search(r"PartitionFilters: .*>= 2026-07-23.*<= 2026-08-22", scan)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(5, "BroadcastHashJoin"), (4, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit(spark, max_rows, join):
    fact_df = spark.range(100).hint("merge")
    assert join in get_physical_plan(
        fact_df.join(broadcast_if_small(spark.range(5), max_rows), "id")
    )
