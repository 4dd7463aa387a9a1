import unicodedata
from datetime import date, timedelta

import pytest

from adfunnel.functions.frames import create_literal_table
from adfunnel.operators import attribution, demand, health, listings
from adfunnel.plans.estimated_segments import refresh_estimated_segments
from adfunnel.plans.market_health import MEASURED_HEALTH, refresh_health
from adfunnel.plans.segments import aggregate_leads_by_segment, count_weekly_ad_leads
from adfunnel.plans.tables import SEGMENTS
from adfunnel.queries.segments import supply_demand_metrics
from tests.support import (
    AS_OF,
    ad_row,
    utc_timestamp,
    lead_row,
    collect_as_dict,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
    week_row,
)

WEEK_ENDING = date(2026, 8, 16)
NAN = float("nan")
PRICE_TIERS = [
    (1, 1010, "sell", 100.0, 160.0),
    (2, 1010, "sell", None, 160.0),
    (3, 1010, "sell", NAN, NAN),
]
LEGACY_TIERS = [("Đà Nẵng", 1010, "sell", 120.0)]


def make_tiered_ads_df(spark, ads):
    thresholds = table(spark, "price_tiers", PRICE_TIERS), table(
        spark, "legacy_tiers", LEGACY_TIERS
    )
    return listings.build_tiered_ads(table(spark, "ads", ads), *thresholds)


def test_price_tiers(spark):
    cases = [
        ({"price": 99.0}, "low"),
        ({"price": 100.0}, "mid"),
        ({"price": 160.0}, "high"),
        # In double-precision arithmetic, 100 * 1.1 is slightly greater than 110.
        ({"price": 110.0, "year": 2025}, "low"),
        ({"price": 105.0, "approved": utc_timestamp(date(2025, 1, 1))}, "low"),
        ({"price": 130.0, "year": 2026, "city": "Hà Nội"}, "low"),
        (
            {
                "price": 130.0,
                "year": 2026,
                "city": unicodedata.normalize("NFD", "Hà Nội"),
            },
            "mid",
        ),
        ({"price": 130.0, "year": 2026, "city": None}, None),
        ({"price": 130.0, "year": 2025, "city": None}, "mid"),
        ({"price": 119.0, "year": 2023}, "low"),
        ({"price": 120.0, "year": 2023}, "high_mid"),
        ({"year": 2027}, None),
        ({"price": None}, None),
        ({"price": NAN}, None),
        ({"city_id": 2}, "mid"),
        ({"city_id": 3}, None),
        ({"city_id": 4}, None),
    ]
    ads = [ad_row(ad_id, **fields) for ad_id, (fields, _) in enumerate(cases)]
    assert collect_as_dict(make_tiered_ads_df(spark, ads), "ad_id", "tier") == dict(
        enumerate(tier for _, tier in cases)
    )


def test_segment_keys(spark):
    ads = [
        ad_row(1),
        ad_row(2),
        ad_row(3, ad_type="let", city=None),
        ad_row(4, ad_type="buy"),
        ad_row(5, category=1000),
    ]
    ineligible_ads = [ad_row(6, year=None), ad_row(7, category=1051)]
    segmented_df = listings.assign_segments(
        make_tiered_ads_df(spark, ads + ineligible_ads),
        table(spark, "primary_ads", [(1,), (3,)]),
    )
    assert collect_as_dict(segmented_df, "ad_id", "segment") == {
        1: "primary_sale-Apartments-DN-low",
        2: "secondary_sale-Apartments-DN-low",
        3: "rental-Apartments-other-unknown",
        4: None,
        5: None,
    }


def test_duplicate_rows_multiply_lead_counts_without_join_explosion(spark):
    num_copies = 20_000
    sources = create_sources(
        spark,
        visits=[visit()] * num_copies + [visit(None), visit("bot", bot=True)],
        leads=[lead_row()] * num_copies
        + [
            lead_row(None),
            lead_row("bot"),
            lead_row(category=2010),
            lead_row(number=2),
        ],
        ads=[ad_row(1)],
        primary_ads=[(1,)] * num_copies,
    )
    assert collect_sorted_rows(
        aggregate_leads_by_segment(
            sources, count_weekly_ad_leads(sources, WEEK_ENDING)
        ),
        "paid_leads",
        "ads",
    ) == [(num_copies**3, 1)]


def test_each_lead_gets_first_matching_outcome(spark):
    leads = [
        lead_row(category=None),
        lead_row(None),
        lead_row("bot"),
        lead_row(ad=None),
        lead_row(ad=9),
        lead_row(ad=2),
        lead_row(ad=3),
        lead_row(),
    ]
    outcomes_df = attribution.count_lead_outcomes(
        table(spark, "leads", leads),
        table(
            spark,
            "visits",
            [
                visit(),
                visit(),
                visit(channel=None),
                visit(None),
                visit("bot", bot=True),
            ],
        ),
        table(
            spark, "ads", [ad_row(1), ad_row(2, category=None), ad_row(3, ad_type=None)]
        ),
    )
    single_lead_outcomes = [
        "other_category",
        "no_visit",
        "unpaid_or_bot",
        "ineligible_ad",
        "no_segment",
        "attributed",
    ]
    assert collect_as_dict(outcomes_df, "outcome", "lead_rows") == dict.fromkeys(
        single_lead_outcomes, 1
    ) | {"unknown_ad": 2}


def test_segment_demand_and_total(spark):
    effectiveness_df = table(
        spark,
        "effectiveness",
        [
            week_row("b", leads=2, deficit=1.04, extra=1.5),
            week_row("a", leads=30, deficit=1.01, extra=2.0),
            week_row(None, leads=None, deficit=None, extra=None),
        ],
    )
    paid_leads_df = create_literal_table(
        spark,
        [("b", 3), (None, 2), ("not listed", 50)],
        "segment string, paid_leads long",
    )
    columns = [
        "rank",
        "segment",
        "lead_users",
        "lead_deficit",
        "extra_users_needed",
        "paid_leads",
        "paid_share",
    ]
    assert collect_sorted_rows(
        demand.compute_segment_demand(effectiveness_df, paid_leads_df), *columns
    ) == [
        (1, "b", 1.2, 1.0, 1.5, 3, 1.5),
        (2, "a", 1.2, 1.0, 2.0, 0, 0.0),
        (3, None, 1.2, 0.0, None, 2, None),
    ]
    total = demand.compute_segment_total(effectiveness_df, paid_leads_df).first()
    assert (
        total.lead_users,
        total.extra_users_needed,
        total.paid_leads,
        total.paid_share,
    ) == (3.8, 3.5, 5, 0.1562)


def test_paid_share_band_lower_bounds_are_inclusive(spark):
    expected = {0.1499: "red", 0.15: "yellow", 0.3: "green", None: None}
    shares_df = create_literal_table(
        spark, [(share,) for share in expected], "paid_share double"
    )
    assert (
        collect_as_dict(demand.add_paid_share_band(shares_df), "paid_share", "band")
        == expected
    )


@pytest.mark.parametrize("window_days", [30, 100])
def test_refresh_health_computes_and_stores_metrics(spark, store, window_days):
    sources = create_sources(
        spark,
        ads=[
            ad_row(1, year=2022),
            ad_row(2, year=2026),
            ad_row(3, year=2022),
            *(ad_row(n, year=2026, category=1020) for n in (4, 5)),
        ],
        visits=[
            visit("a", touch(adviews=9, leads=1), channel="Direct"),
            visit("b"),
            visit("bot", bot=True),
        ],
        leads=[
            lead_row("a"),
            lead_row("too early", 2),
            *[lead_row("b", 2, day=AS_OF)] * 2,
            lead_row(None, 2, day=WEEK_ENDING),
        ],
        listing_periods=[
            (2, WEEK_ENDING, None),
            (3, date(2022, 6, 1), AS_OF - timedelta(window_days + 1)),
            (3, AS_OF, WEEK_ENDING),
        ]
        + [
            (4, WEEK_ENDING, WEEK_ENDING),
            (4, WEEK_ENDING, AS_OF),
            (5, date(2026, 6, 1), date(2026, 7, 23)),
        ],
    )
    metrics_df = refresh_health(sources, store, AS_OF, window_days)
    by_vertical = {row[0]: row[1:] for row in collect_sorted_rows(metrics_df)}
    assert by_vertical["pty"] == (3, 3, 1 / 3, 1 / 3, 1.0, 1.0, 0.0, 2 / 3)
    assert by_vertical["veh"] == (0, 0, *[None] * 6)
    stored_metrics_df = health.pivot_health_readings(
        store.read(MEASURED_HEALTH).filter("sheet = 'health' AND period = '2026-08-22'")
    )
    assert collect_sorted_rows(
        stored_metrics_df, "vertical", *health.READINGS
    ) == collect_sorted_rows(metrics_df, "vertical", *health.READINGS)


def test_ad_coverage_and_issue_rates_sum_to_one(spark, data_dir):
    metrics = supply_demand_metrics(spark, str(data_dir / "sf0.001")).collect()
    assert [
        row.ad_coverage + row.conversion_issue_rate + row.demand_issue_rate
        for row in metrics
    ] == pytest.approx([1] * 4)


def test_estimated_segments_sum_to_vertical_listing_and_lead_totals(spark, store):
    cities = ["Hà Nội", "Đà Nẵng"]
    vehicle_ads = [
        ad_row(n, float(n), 2022, 2010, cities[n % 2], ["sell", "let"][n // 2 % 2])
        for n in range(1, 61)
    ]
    sources = create_sources(
        spark,
        ads=[*vehicle_ads, ad_row(98, None, category=2010), ad_row(99, category=3010)],
        listing_periods=[
            (n, date(2022, 6, 1), date(2023, 1, 1) if n == 98 else None)
            for n in range(1, 100)
        ],
        visits=[visit("paid"), visit("organic", channel="Direct")],
        leads=[
            lead_row("paid", 1, category=2010),
            lead_row("organic", 1, category=2010),
            lead_row("paid", 60, category=2010),
        ],
        effectiveness=[week_row("upstream", leads=10, need=20.0)],
    )
    outcomes = refresh_estimated_segments(
        sources, store, ["veh", "gds", "jobs", "boats"]
    )
    assert [outcome.status for outcome in outcomes.values()] == [
        "written",
        "failed",
        "skipped",
        "skipped",
    ]
    segments_df = store.read(SEGMENTS)
    totals_df = segments_df.groupBy("vertical").sum(
        "distinct_ads", "total_leads", "paid_leads", "lead_need"
    )
    assert collect_sorted_rows(totals_df) == [("veh", 60, 3, 2, 6.0)]
    assert collect_as_dict(
        segments_df.filter("paid_leads > 0"), "segment", "paid_share"
    ) == {
        "sale-2010-DN-low": 0.5,
        "sale-2010-HN-high": 1.0,
    }
    rerun_outcomes = refresh_estimated_segments(
        sources.overriding(ads=None, leads=None, visits=None), store, ["veh"]
    )
    assert rerun_outcomes["veh"].status == "skipped"
