"""Small synthetic source tables dense with edge cases: nulls, duplicates, ties and malformed values."""

import json
import random
import unicodedata
from datetime import date, timedelta

from tests.support import (
    CATEGORIES,
    ad_row,
    utc_timestamp,
    spend_row,
    lead_row,
    touch,
    visit,
    week_row,
)

NAN = float("nan")
DAYS = [
    date(2025, 12, 31),
    date(2026, 1, 1),
    date(2026, 5, 31),
    date(2026, 7, 22),
    date(2026, 7, 23),
]
DAYS += [
    date(2026, 7, 30),
    *(date(2026, 8, day) for day in (1, 9, 10, 12, 16, 20, 22, 23)),
]
CAMPAIGNS = [
    None,
    "null",
    'a/b~c "PMax" \\ \n 🌙',
    "x_fb_clicklink",
    "fb_search_INSTALL",
    "b2s\nsurround",
]
CAMPAIGNS += ["", "İnstall clicklink", "gg_ſearch"]
CATEGORY_IDS = ["1010", " +01020 ", "2010", "3010", "6010"]
INVALID_CATEGORY_IDS = [
    "7010",
    "9010",
    "1010\n",
    "\t1010",
    "1010.0",
    "1e3",
    "",
    None,
    "9" * 19,
    "٣٠١٠",
    "-1010",
]
CITIES = [
    "Hà Nội",
    unicodedata.normalize("NFD", "Hà Nội"),
    "Tp Hồ Chí Minh",
    "Huế",
    None,
]


def _generate_visits(rng: random.Random) -> list:
    rows = []
    for _ in range(30_000):
        campaign_index = rng.randrange(len(CAMPAIGNS))
        category_ids = (
            [CATEGORY_IDS[campaign_index % 5]] * 6
            + CATEGORY_IDS
            + [rng.choice(INVALID_CATEGORY_IDS)]
        )
        counts = [None, 0, 0, 0, 0, 1, 3, -1]
        touches = [
            touch(rng.choice(category_ids), *rng.choices(counts, k=3))
            for _ in range(rng.randrange(1, 4))
        ]
        day = rng.choice(DAYS)
        row = visit(
            rng.choice(
                [None, "", "opt-out0", *(f"c{rng.randrange(9_000)}" for _ in range(30))]
            ),
            day=day,
            number=rng.choice([None, 1, 2, 3, 4]),
            channel=rng.choice(["Display", "Paid Search"] * 8 + ["display", None]),
            campaign=CAMPAIGNS[campaign_index],
            bot=rng.choice([False] * 10 + [None, True]),
            loaded=utc_timestamp(
                day, rng.choice([-50, 3, 25, 25, 25, 27, 27.001, 71.999, 72, 200])
            ),
        )
        touches = rng.choice([touches] * 30 + [None, [], [None, *touches]])
        rows += [(*row[:6], touches, row[7])] * rng.choice([1] * 20 + [2])
    return rows


def _generate_figures(rng: random.Random) -> list:
    sheets = {
        "plan": (
            [
                "users",
                "lead_users",
                "monthly_users",
                "monthly_lead_users",
                "leads",
                "budget",
            ],
            [700.0, 90.0],
        ),
        "goal": (
            ["cr", "cpl", "cp_dau", "cp_dwl", "cp_mau", "cp_mwl"],
            [0.3, 0.4, 0.6, 2.0, -1.0],
        ),
        "health": (
            [
                "ad_coverage",
                "buyer_coverage",
                "demand_balance",
                "supply_balance",
                "other",
            ],
            [0.7, 1.0, NAN],
        ),
    }
    return [
        (sheet, vertical, period, metric, rng.choice([None, 0.0, *amounts * 3]))
        for sheet, (metrics, amounts) in sheets.items()
        for vertical in ("pty", "veh", "gds", "pets")
        for period in (
            "2026-01",
            "2026-05",
            "2026-07",
            "2026-08",
            "2026-13",
            "2026-H2",
            "2026",
        )
        for metric in metrics
        if rng.random() < 0.9
    ]


def _generate_snapshots() -> list:
    metrics = {"dau": 9, "save": 4, "adview": 3, "lead": 2, "totalLead": 5}
    live = {
        "summary": {"pty": {"Display": metrics}, "pets": {"Display": metrics}},
        "campaigns": {
            "jobs": [
                [None, "Display", 1, 7, 1, 1, 1],
                ["null", "Display", 1, None, 1, 1, 1],
            ],
            "pty": [
                [None, "Display", 1, 8, 1, 1, 1],
                ["null", "Display", 1, 6, 1, 1, 1],
            ],
        },
    }
    monthly = {
        "monthly_summary": {
            month: {"pets": {"Display": metrics}}
            for month in ("2025-11", "2026-03", "2026-07")
        },
        "spend_by_month": {"2026-08": {"retired": {"lead": 1, "spend": 2}}},
    }
    return [
        (1, "live", json.dumps(live)),
        (2, "monthly", json.dumps(monthly)),
        (3, "live", '{"summary": {'),
    ]


def _generate_leads(rng: random.Random, visits: list) -> list:
    return [
        lead_row(
            client_id,
            ad=rng.choice([None, *range(1, 70)]),
            day=day,
            number=visit_id,
            category=rng.choice([1000, 1010, 1050, 1051, 2010, None]),
            loaded=loaded_at
            + timedelta(hours=rng.choice([-48.001, -48, 0, 48, 48.001])),
        )
        for day, client_id, visit_id, *_, loaded_at in rng.choices(visits, k=4_000)
    ]


def _generate_ads(rng: random.Random) -> list:
    return [
        ad_row(
            ad_id,
            price=rng.choice([None, NAN, 0.0, 99.0, 100.0, 110.0, 130.0, 160.0, 250.0]),
            year=rng.choice([None, 2023, 2024, 2025, 2026, 2026, 2027]),
            category=rng.choice([1000, 1010, 1010, 1010, 2010, None]),
            city=rng.choice(CITIES),
            ad_type=rng.choice(["sell", "sell", "let", "Sell", None]),
            city_id=rng.choice([1, 1, 2, None]),
        )
        for ad_id in range(1, 65)
    ]


def _generate_spend(rng: random.Random) -> list:
    return [
        spend_row(
            rng.choice([None, 0, 0.4, 2.5, 3.5, -700, 900]),
            campaign,
            day,
            leads=rng.choice([None, 0, 4]),
            loaded=utc_timestamp(day, rng.choice([2, 25, 25, 400])),
        )
        for campaign in [*CAMPAIGNS[:-1], *(f"offline {n}" for n in range(25))]
        for day in rng.choices(DAYS, k=20)
    ]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = random.Random(seed)
    visits = _generate_visits(rng)
    segments = [None] + [
        f"{domain}-Apartments-{region}-{tier}"
        for domain in ("rental", "secondary_sale", "primary_sale")
        for region in ("HN", "other")
        for tier in ("low", "mid", "unknown")
    ]
    return {
        "visits": visits,
        "leads": _generate_leads(rng, visits),
        "ads": _generate_ads(rng),
        "spend": _generate_spend(rng),
        "categories": CATEGORIES,
        "primary_ads": [(None,), (999,), *((rng.randrange(1, 30),) for _ in range(25))],
        "price_tiers": [(1, 1010, "sell", 100.0, 160.0)] * 2
        + [
            (1, 1010, "let", None, 160.0),
            (2, 1010, "sell", NAN, None),
            (None, 1010, "sell", 1.0, 2.0),
        ],
        "legacy_tiers": [
            (city, 1010, "sell", threshold)
            for city in CITIES[::2]
            for threshold in (100.0, 130.0)
        ],
        "effectiveness": [
            week_row(
                segment,
                week,
                rng.choice([None, 0, 32, 160]),
                *rng.choices([None, 0.0, 0.25, 2.75], k=3),
            )
            for week in (date(2026, 8, 12), date(2026, 8, 16))
            for segment in segments
        ],
        "vertical_figures": _generate_figures(rng),
        "landing_pages": [("null", "pty", url) for url in ("/b", "/a", "/a", None)]
        + [("", "gds", None)],
        "stored_snapshots": _generate_snapshots(),
    }
