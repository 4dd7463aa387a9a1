"""Test the built-in queries on a small synthetic dataset against hand-calculated results.

| Day     | Campaign  | Channel     | Clients | Lead users x leads | Spend (reported leads) |
| 10 July | pty_pmax  | Paid Search | 100     | 20 x 1             | 400 (10)               |
| 31 July | unnamed   | Paid Search | 1       | 1 x 5              |                        |
| 12 Aug  | pty_pmax  | Paid Search | 200     | 10 x 2             | 1,000 (25)             |
| 12 Aug  | pty_fb_x  | Display     | 100     | 5 x 1              |                        |

The Display clients are a subset of the 200 Paid Search clients. Ten of them also visit the vehicles
vertical, where two submit a lead.
"""

from datetime import date
from functools import partial

import pytest
from pytest import approx

from adfunnel.queries import audits, funnels, models, refreshes, review, segments
from adfunnel.session import alongside
from tests.support import (
    DAY,
    ad_row,
    utc_timestamp,
    spend_row,
    lead_row,
    collect_sorted_rows,
    touch,
    visit,
    week_row,
    write_sources,
)

SEARCH = "Paid Search"
GOOGLE = "pty_pmax"
FACEBOOK = "pty_fb_x"
JULY_10 = date(2026, 7, 10)
JULY_31 = date(2026, 7, 31)
LAST_WEEK = date(2026, 8, 9)
WEEK = date(2026, 8, 16)
NEW_BUILDS = "primary_sale-Apartments-DN-low"
RENTALS = "rental-Apartments-DN-unknown"
CARS = "sale-Cars-DN-mid"
GOALS = {"cr": 0.1, "cpl": 40.0, "cp_dau": 4.0, "cp_dwl": 50.0}
LIVE_DOCUMENT_JSON = '{"summary": {"pty": {"Paid Search": {"save": 9}}}, "campaigns": {"pty": [["pty_pmax", "Display", 1, 3]]}}'


def make_source_rows() -> dict[str, list]:
    search_visit = partial(visit, channel=SEARCH, campaign=GOOGLE)
    display_visit = partial(visit, number=2, campaign=FACEBOOK)
    visits = [
        search_visit(f"j{n}", touch(leads=int(n < 20)), day=JULY_10) for n in range(100)
    ]
    visits += [
        search_visit(f"c{n}", touch("1010", int(n < 50), 2 * (n < 10), int(n < 4)))
        for n in range(200)
    ]
    visits += [
        display_visit(f"c{n}", touch(leads=int(n < 5)), touch("2010", leads=int(n < 2)))
        for n in range(10)
    ]
    visits += [display_visit(f"c{n}") for n in range(10, 100)]
    visits += [
        search_visit("late", touch(leads=5), day=JULY_31, campaign=None),
        visit(None, bot=True),
    ]
    visits += [
        display_visit(
            "junk", *map(touch, (None, "x1", "555", "9010")), touch("7010", leads=3)
        )
    ] * 2
    vehicle_week_rows = [
        week_row(CARS, leads=4),
        *(week_row(f"other {n}") for n in range(9)),
    ]
    return {
        "visits": visits,
        "spend": [
            spend_row(400, GOOGLE, JULY_10, 10),
            spend_row(1000, GOOGLE, leads=25),
            spend_row(70, "radio", loaded=utc_timestamp(DAY, 72)),
        ],
        "leads": [
            lead_row("c0", 1),
            lead_row("c1", 2),
            lead_row("c0", 2, number=2),
            lead_row("c0", 4, number=2, category=2010),
        ],
        "ads": [
            ad_row(1),
            ad_row(2, ad_type="let"),
            ad_row(3, 60.0, 2025),
            ad_row(4, 50.0, 2025, 2010),
        ],
        "price_tiers": [(1, 1010, "sell", 100.0, 160.0)],
        "primary_ads": [(1,), (1,), (None,)],
        "effectiveness": [
            week_row(NEW_BUILDS, WEEK, 5),
            week_row(RENTALS, WEEK, 20, 0.0),
        ]
        + [week_row(RENTALS, LAST_WEEK, 0)],
        "vertical_figures": [
            ("goal", "pty", "2026-H2", metric, amount)
            for metric, amount in GOALS.items()
        ]
        + [
            ("plan", "pty", "2026-08", "monthly_users", 620.0),
            ("plan", "pty", "2026-08", "leads", 31.0),
        ],
        "landing_pages": [(GOOGLE, "pty", url) for url in ("/b", "/a", "/a", None)]
        + [(GOOGLE, "veh", "/c")],
        "stored_snapshots": [(1, "live", LIVE_DOCUMENT_JSON)],
        "other_price_tiers": [
            (1, 2010, "sell", 2024, 60.0, 90.0, "Cars"),
            (1, 2010, "sell", 2025, 50.0, 90.0, None),
        ],
        "other_effectiveness": [("veh", *row) for row in vehicle_week_rows]
        + [("gds", *vehicle_week_rows[0])],
    }


def rolling_daily_trend(spark, location):
    return review.daily_trend(spark, location, period="rolling")


def july_daily_trend(spark, location):
    return review.daily_trend(spark, location, period="2026-07")


PROPERTY, EVERY_ROW = "vertical = 'pty'", "true"
EXPECTED_TREND = [
    (JULY_10, "pty", 0.2, 400, 10, 40),
    (JULY_31, "pty", 1, None, None, None),
    (DAY, "pty", 0.05, 1000, 25, 40),
]
# Maps each query to a (filter condition, expected rows) pair.
EXPECTED_RESULTS = {
    review.daily_trend: (PROPERTY, EXPECTED_TREND),
    rolling_daily_trend: (PROPERTY, EXPECTED_TREND[1:]),
    july_daily_trend: (PROPERTY, EXPECTED_TREND[:2]),
    review.monthly_trend: (
        PROPERTY,
        [
            ("2026-07", "pty", 21 / 101, 20, 0.1, 40, False),
            ("2026-08", "pty", 0.05, 50, 0.1, 40, True),
        ],
    ),
    review.cost_per_user: (
        f"{PROPERTY} AND month = '2026-08'",
        [
            ("2026-08", "pty", "cp_dau", 1000, 300, 1000 / 300, 4, True),
            ("2026-08", "pty", "cp_dwl", 1000, 15, 1000 / 15, 50, False),
            ("2026-08", "pty", "cp_mau", 1000, 300, 1000 / 300, None, None),
            ("2026-08", "pty", "cp_mwl", 1000, 15, 1000 / 15, None, None),
        ],
    ),
    review.goal_gap: (
        PROPERTY,
        [
            ("pty", "cpl", 50, 40, 10, 0.25, False),
            (
                "pty",
                "cr",
                16 / 301,
                0.1,
                approx(16 / 301 - 0.1),
                approx(160 / 301 - 1),
                False,
            ),
        ],
    ),
    review.campaign_detail: (
        EVERY_ROW,
        [
            (
                "pty",
                FACEBOOK,
                100,
                0,
                5,
                5,
                0.05,
                None,
                None,
                1,
                False,
                ["no_history"],
                [],
            ),
            (
                "pty",
                GOOGLE,
                200,
                50,
                10,
                20,
                0.05,
                1000,
                50,
                1,
                False,
                ["audience_or_creative"],
                ["/a", "/b"],
            ),
        ],
    ),
    review.network_split: (
        "period = 'ytd'",
        [
            ("ytd", "pty", "Facebook", 1, 100, 5, 5, None, 0.05, None),
            ("ytd", "pty", "Google", 1, 300, 30, 40, 1400, 0.1, 35),
        ],
    ),
    review.diagnosis_coverage: (
        PROPERTY,
        [("pty", "full", 2, 0, True), ("pty", "no_catch_all", 2, 1, False)],
    ),
    funnels.plan_pacing: (
        f"{PROPERTY} AND date = '{DAY}'",
        [(DAY, "pty", 200, 25, 240, 12, 200 / 240, 25 / 12)],
    ),
    funnels.vertical_overlap: (
        EVERY_ROW,
        [("2026-08", "pty", "veh", 200, 10, 10, 2, 0.05)],
    ),
    funnels.paid_touches: (
        "client_id IN ('c0', 'junk') OR client_id IS NULL",
        [
            (DAY, "c0", 1, SEARCH, GOOGLE, "pty", 1, 1, 2),
            (DAY, "c0", 2, "Display", FACEBOOK, "pty", 1, 0, 1),
            (DAY, "c0", 2, "Display", FACEBOOK, "veh", 1, 0, 1),
            (DAY, "junk", 2, "Display", FACEBOOK, "pets", 2, 0, 6),
        ],
    ),
    audits.source_lag: (
        "table_name = 'spend'",
        [
            ("spend", "2026-07", 1, 1, 1),
            ("spend", "2026-08", 1, 1, 0.5),
            ("spend", "2026-08", 3, 1, 1),
        ],
    ),
    audits.join_key_audit: (
        "table_name IN ('visits', 'primary_ads', 'legacy_tiers')",
        [
            ("legacy_tiers", 0, 0, 0, 0, 0, 0),
            ("primary_ads", 3, 1, 1, 1, 1, 2),
            ("visits", 404, 1, 402, 1, 1, 2),
        ],
    ),
    audits.unmapped_touches: (
        EVERY_ROW,
        [
            ("no_category", None, 2, 1, 0),
            ("no_vertical", "9010", 2, 1, 0),
            ("not_an_integer", "x1", 2, 1, 0),
            ("other_vertical", "7010", 2, 1, 6),
            ("unknown_category", "555", 2, 1, 0),
        ],
    ),
    audits.spend_coverage: (
        EVERY_ROW,
        [
            (FACEBOOK, "traffic_only", 100, 7, None, None, None),
            (GOOGLE, "both", 200, 20, 1000, 25, 5),
            ("radio", "spend_only", None, None, 70, 1, None),
            (None, "traffic_only", 1, 5, None, None, None),
        ],
    ),
    audits.month_close_gap: (
        EVERY_ROW,
        [("2026-07", "pty", SEARCH, 101, 100, 25, 20, approx(0.2))],
    ),
    audits.stale_saves: (
        "drift != 0",
        [
            ("campaign", "pty", SEARCH, GOOGLE, 200, 3, 4, -1),
            ("summary", "pty", SEARCH, None, 201, 9, 4, 5),
        ],
    ),
    segments.campaign_segment_leads: (
        EVERY_ROW,
        [
            (FACEBOOK, RENTALS, 1, 0.5, 1, False),
            (GOOGLE, NEW_BUILDS, 2, 1, 2 / 3, True),
            (GOOGLE, RENTALS, 1, 0.5, 1 / 3, False),
        ],
    ),
    segments.paid_share_history: (
        EVERY_ROW,
        [
            (LAST_WEEK, RENTALS, 0, 0, None, None),
            (WEEK, NEW_BUILDS, 5, 2, 0.4, "green"),
            (WEEK, RENTALS, 20, 2, 0.1, "red"),
        ],
    ),
    models.fit_price_uplifts: (
        EVERY_ROW,
        [("other", 2024, 2, 1), ("other", 2025, 1, approx(60 / 50))],
    ),
}


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    return write_sources(spark, tmp_path_factory.mktemp("market"), **make_source_rows())


@pytest.fixture(scope="module")
def results(spark, location):
    with alongside(spark) as submit:
        yield {
            query: submit(
                lambda query=query: collect_sorted_rows(
                    query(spark, location).filter(EXPECTED_RESULTS[query][0])
                )
            )
            for query in EXPECTED_RESULTS
        }


@pytest.mark.parametrize("query", EXPECTED_RESULTS, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(results, query):
    assert results[query].result() == EXPECTED_RESULTS[query][1]


def test_other_verticals_use_their_own_weeks_names_and_yearly_thresholds(
    spark, location
):
    segments_df = refreshes.refresh_other_segments(spark, location)
    assert collect_sorted_rows(segments_df.groupBy("vertical").count()) == [("veh", 10)]
    assert collect_sorted_rows(
        segments_df.filter("paid_leads > 0"), "segment", "paid_leads", "paid_share"
    ) == [(CARS, 1, 0.25)]


def test_propensity_score_matches_lead_rate_of_similar_training_visits(spark, location):
    scores = models.lead_propensity(spark, location).collect()
    assert len(scores) == 302 and sum(row.has_lead for row in scores) == 17
    assert [row.score for row in scores if row.client_id == "c199"] == [
        approx(20.5 / 101, abs=0.005)
    ]
