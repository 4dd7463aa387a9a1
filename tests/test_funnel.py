from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adfunnel.config import FunnelRules
from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import create_literal_table
from adfunnel.operators import funnel, reach, spend
from adfunnel.operators.client_profiles import count_profiles
from adfunnel.operators.funnel import MEASURES
from adfunnel.operators.periods import (
    Timeframe,
    month_to_date,
    rolling_window,
    week_window,
)
from adfunnel.operators.reach import Grain
from adfunnel.operators.saves import carry_forward_campaign_saves
from adfunnel.plans.datasets import read_reported_touches
from tests.support import (
    AS_OF,
    DAY,
    spend_row,
    collect_as_dict,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
)

DATE_RANGE = DateRange(date(2026, 3, 29), date(2026, 4, 3))
SHORT_WINDOW_RULES = FunnelRules(
    channels=("Display",), verticals=("pty", "veh"), window_days=2
)

counts = st.sampled_from([None, 0, 1, 2, -1])
random_touches = st.lists(
    st.tuples(
        st.dates(
            DATE_RANGE.first - timedelta(days=3), DATE_RANGE.last + timedelta(days=1)
        ),
        st.sampled_from([None, "", "a", "b"]),
        st.sampled_from(["pty", "veh"]),
        counts,
        counts,
    ),
    max_size=40,
)


def make_touches_df(spark, *visits):
    return read_reported_touches(create_sources(spark, visits=visits))


def expected_funnel(touches) -> tuple:
    steps = (
        touches,
        [t for t in touches if (t[3] or 0) > 0],
        [t for t in touches if (t[4] or 0) > 0],
    )
    return (
        *(len({t[1] for t in step} - {None}) for step in steps),
        sum(t[4] or 0 for t in touches),
    )


@pytest.mark.parametrize(
    ("window", "oldest"), [(rolling_window, 30), (month_to_date, 21), (week_window, 6)]
)
def test_window_bounds_are_inclusive(spark, window, oldest):
    visits = [
        visit(number=age, day=AS_OF - timedelta(days=age))
        for age in (oldest + 1, oldest, 0, -1)
    ]
    assert collect_sorted_rows(
        window(table(spark, "visits", visits), AS_OF), "visit_id"
    ) == [(0,), (oldest,)]


def test_keeps_only_mapped_touches_from_paid_non_bot_visits(spark):
    visits_without_touches = [
        (*visit()[:6], touches, visit()[7]) for touches in (None, [], [None])
    ]
    touches = make_touches_df(
        spark,
        visit("human"),
        visit("unflagged", bot=None),
        visit("bot", bot=True),
        visit("unpaid", channel="display"),
        visit(
            "unmapped",
            *(touch(category) for category in ("n/a", "5", "7010", "9010", None)),
        ),
        *visits_without_touches,
    )
    assert collect_sorted_rows(touches, "client_id") == [("human",), ("unflagged",)]


def test_clients_are_deduplicated_per_vertical_and_null_client_adds_only_leads(spark):
    touches = make_touches_df(
        spark,
        visit("a", touch(leads=1), touch("2010", adviews=1, leads=None)),
        visit("a", touch(leads=1), day=AS_OF),
        visit(None, touch("3010", adviews=1, leads=2)),
    )
    assert collect_sorted_rows(
        funnel.build_funnel_summary(touches), "vertical", *MEASURES
    ) == [
        ("gds", 0, 0, 0, 2),
        ("pty", 1, 0, 1, 2),
        ("veh", 1, 1, 0, 0),
    ]


def test_fill_grid_zero_fills_empty_window_but_skips_days_without_traffic(spark):
    zero_filled_df = funnel.fill_grid(
        funnel.build_funnel_summary(make_touches_df(spark))
    )
    assert collect_sorted_rows(zero_filled_df, *MEASURES) == [(0, 0, 0, 0)] * 8
    daily_df = funnel.fill_grid(
        funnel.build_funnel_summary(make_touches_df(spark, visit()), ["date"]),
        by=["date"],
    )
    assert collect_sorted_rows(daily_df, "date", "users") == [(DAY, 0)] * 7 + [(DAY, 1)]


def test_campaign_ranking_applies_min_users_threshold_and_breaks_ties(spark):
    user_counts = {
        ("Display", "small"): 99,
        ("Paid Search", "big"): 101,
        ("Paid Search", "a"): 100,
    }
    user_counts |= {("Display", name): 100 for name in (None, "b", "Z")}
    visits = [
        visit(f"c{n}", channel=key[0], campaign=key[1])
        for key, user_count in user_counts.items()
        for n in range(user_count)
    ]
    ranked_df = funnel.rank_campaigns(
        funnel.build_campaign_funnel(make_touches_df(spark, *visits))
    )
    assert collect_as_dict(ranked_df, "rank", "campaign") == {
        1: "big",
        2: "Z",
        3: "b",
        4: None,
        5: "a",
    }


def test_multi_grain_counts_match_separate_aggregations(spark):
    visits = [
        visit(
            f"c{n % 5}",
            day=DATE_RANGE.first + timedelta(n % 7),
            campaign=[None, "x"][n % 2],
        )
        for n in range(30)
    ]
    touches = make_touches_df(spark, *visits)
    overall_grain = Grain(Timeframe(DATE_RANGE))
    monthly_grain = Grain(Timeframe(DATE_RANGE, "month"), by_campaign=True)
    counts_by_grain = reach.count_grains(touches, [overall_grain, monthly_grain])
    touches_in_range = touches.filter(DATE_RANGE.covers())
    assert collect_sorted_rows(counts_by_grain[overall_grain]) == collect_sorted_rows(
        funnel.build_funnel_summary(touches_in_range)
    )
    assert collect_sorted_rows(counts_by_grain[monthly_grain]) == collect_sorted_rows(
        funnel.count_monthly_funnel(touches_in_range, [*funnel.CELL_KEYS, "campaign"])
    )


def test_partitions_scale_with_touches_and_skewed_client_is_split_but_counted_once(
    spark,
):
    def make_visit(client, n):
        visit_touch = touch(adviews=int(n == 7), leads=n % 3)
        return visit(
            client,
            visit_touch,
            day=DATE_RANGE.first + timedelta(n % 6),
            campaign=f"x{n % 5}",
        )

    touches = make_touches_df(
        spark,
        *(
            make_visit(client, n)
            for n in range(200)
            for client in ("busy", None, f"c{n}")
        ),
    )
    partitioner = reach.ClientSpread.sized_for(touches, task_rows=12)
    assert partitioner.tasks >= 50 and partitioner.busy == ["busy"]
    client_partitions = (
        partitioner.deal(touches, ["campaign"])
        .selectExpr("client_id", "spark_partition_id()")
        .distinct()
        .collect()
    )
    assert all(
        sum(client == hot_key for client, _ in client_partitions) > 10
        for hot_key in ("busy", None)
    )

    overall_grain = Grain(Timeframe(DATE_RANGE))
    monthly_grain = Grain(Timeframe(DATE_RANGE, "month"), by_campaign=True)
    counts_by_grain = reach.count_grains(
        touches, [overall_grain, monthly_grain], spread=partitioner
    )
    assert collect_sorted_rows(counts_by_grain[overall_grain]) == collect_sorted_rows(
        funnel.build_funnel_summary(touches)
    )
    assert collect_sorted_rows(counts_by_grain[monthly_grain]) == collect_sorted_rows(
        funnel.count_monthly_funnel(touches, [*funnel.CELL_KEYS, "campaign"])
    )


def test_identical_client_profiles_are_preaggregated_to_one_row_per_level(spark):
    constant_exprs = (
        "0 AS block",
        "'pty' AS vertical",
        "'Display' AS channel",
        "'x' AS campaign",
        "false AS is_divided",
    )
    varying_exprs = (
        "string(id div 2) AS client_id",
        "if(id % 2 = 0, 5L, 6L) AS mask",
        "id % 2 * 3 AS leads",
        "true AS users",
    )
    touches = spark.range(0, 30_000, 1, 1).selectExpr(*constant_exprs, *varying_exprs)
    profiles = count_profiles(touches, ["users"], {False: [3], True: [4]})
    assert collect_sorted_rows(profiles, "campaign", "users", "leads", "rows") == [
        ("x", 4, 0, 15_000),
        ("x", 4, 3, 15_000),
        (None, 2, 3, 15_000),
        (None, 3, 0, 15_000),
    ]


def test_map_in_arrow_receives_five_columns_and_preserves_string_values(spark, capsys):
    labels = [
        ("a", "bc", None),
        ("ab", "c", None),
        ("ab", "c", ""),
        ("ab", "", "c"),
        (None, "c", "\xff\xfe\0"),
    ]
    touches = create_literal_table(
        spark, labels, "vertical string, channel string, campaign string"
    ).selectExpr(
        "*",
        "'c' AS client_id",
        "0 AS block",
        "1L AS mask",
        "0L AS leads",
        "true AS users",
        "false AS is_divided",
    )
    profiles = count_profiles(touches.coalesce(1), ["users"], {True: [1]})
    profiles.explain()
    (map_in_arrow_line,) = [
        line for line in capsys.readouterr().out.splitlines() if "MapInArrow" in line
    ]
    assert map_in_arrow_line.partition(")")[0].count("#") == 5
    assert set(
        collect_sorted_rows(profiles, *funnel.CELL_KEYS, "campaign", "rows")
    ) == {(*label, 1) for label in labels}


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(random_touches)
def test_overlapping_group_counts_match_reference_implementation(spark, rows):
    category_codes = {"pty": "1010", "veh": "2010"}
    touches = make_touches_df(
        spark,
        *(visit(t[1], touch(category_codes[t[2]], t[3], t[4]), day=t[0]) for t in rows),
    )

    def compute_expected(start_date, end_date, vertical):
        return expected_funnel(
            [
                t
                for t in rows
                if start_date <= t[0] <= end_date and vertical in (t[2], "all")
            ]
        )

    history = collect_sorted_rows(
        reach.compute_rolling_history(touches, DATE_RANGE, SHORT_WINDOW_RULES),
        "as_of",
        "vertical",
        *MEASURES,
    )
    progress = collect_sorted_rows(
        reach.compute_month_to_date_progress(
            touches, DATE_RANGE, SHORT_WINDOW_RULES.verticals
        )
    )
    assert len(history) == len(progress) == 2 * DATE_RANGE.days
    for day, vertical, *measures in history:
        assert tuple(measures) == compute_expected(
            day - timedelta(days=2), day, vertical
        )
    for day, vertical, *measures in progress:
        assert (
            tuple(measures) == compute_expected(day.replace(day=1), day, vertical)[::3]
        )

    periods = {
        "2026-Q1": (date.min, date(2026, 3, 31)),
        "2026-Q2": (date(2026, 4, 1), DATE_RANGE.last),
    }
    for period, vertical, _, *measures in collect_sorted_rows(
        reach.build_funnel_rollup(touches, DATE_RANGE.last, SHORT_WINDOW_RULES)
    ):
        assert tuple(measures) == compute_expected(
            *periods.get(period, (date.min, DATE_RANGE.last)), vertical
        )


def test_spend_is_netted_and_filtered_before_rounding_half_to_even(spark):
    amounts_by_campaign = {
        "refunded": [5, -9],
        "even": [5, -5],
        "unknown": [None],
        None: [0.4],
        "low": [2.5],
        "high": [3, 0.5],
    }
    spend_df = table(
        spark,
        "spend",
        [
            spend_row(amount, campaign)
            for campaign, amounts in amounts_by_campaign.items()
            for amount in amounts
        ],
    )
    assert collect_as_dict(
        spend.compute_campaign_spend(spend_df), "campaign", "spend"
    ) == {None: 0, "low": 2, "high": 4}


def test_allocated_spend_sums_to_campaign_spend(spark):
    touches = make_touches_df(
        spark,
        *(visit(client, touch(leads=1)) for client in "abc"),
        visit("a", touch("2010")),
        visit(None, touch("3010", leads=1)),
        visit(None, touch(leads=1), campaign="anonymous"),
    )
    spend_rows = [("2026-08", "spring", 100), ("2026-08", "anonymous", 7)]
    allocated_df = spend.allocate_by_users(
        create_literal_table(
            spark, spend_rows, "month string, campaign string, spend long"
        ),
        touches,
    )
    assert collect_sorted_rows(allocated_df, "vertical", "allocated_spend", "cpl") == [
        ("pty", 75.0, 25.0),
        ("unallocated", 7.0, None),
        ("veh", 25.0, None),
    ]


def test_saves_carry_forward_from_last_previous_row_per_join_key(spark):
    previous_df = create_literal_table(
        spark,
        [
            ("jobs", "x", 1, 5),
            ("jobs", "x", 2, 3),
            ("pty", "x", 9, 7),
            ("pets", "x", 9, 9),
            ("veh", None, 1, 2),
        ],
        "vertical string, campaign string, rank int, save_users long",
    )
    current_df = create_literal_table(
        spark,
        [("pty", "x"), ("pty", None), ("pty", "new")],
        "vertical string, campaign string",
    )
    by_campaign, by_vertical_and_campaign = (
        carry_forward_campaign_saves(current_df, previous_df, join_keys)
        for join_keys in (["campaign"], ["vertical", "campaign"])
    )
    assert collect_as_dict(by_campaign, "campaign", "save_users") == {
        "x": 3,
        None: 2,
        "new": 0,
    }
    assert collect_as_dict(by_vertical_and_campaign, "campaign", "save_users") == {
        "x": 7,
        None: 0,
        "new": 0,
    }
