from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from adfunnel.config import NETWORK_RULES, NetworkRule
from adfunnel.functions.frames import create_literal_table
from adfunnel.operators import campaigns, diagnosis, goals, health, networks
from tests.support import AS_OF, collect_as_dict, collect_sorted_rows

SHEET_SCHEMA = "vertical string, period string, metric string, amount double"


def campaign_rows(spark, *rows):
    """Build a rolling-period DataFrame from (vertical, channel, campaign, users, leads) tuples."""
    df = create_literal_table(
        spark,
        rows,
        "vertical string, channel string, campaign string, users long, total_leads long",
    )
    return df.withColumns({"period": lit("rolling"), "lead_users": col("total_leads")})


def spend_rows(spark, **amounts):
    rows = [("rolling", name, 4, amount) for name, amount in amounts.items()]
    return create_literal_table(
        spark, rows, "period string, campaign string, spend_leads long, spend long"
    )


def test_network_rules_apply_in_order(spark):
    expected = {
        "x_GG_y": "Google",
        "x_fb_leadsale": "Google",
        "x_fb_search": "Facebook",
        "b2s🌙surround": "Facebook",
        "b2s\nsurround": "Facebook",
        "b2ssurround": "Other",
        "research_clicklink": "Google",
        "ſearch": "Other",
        "gg_first": "Other",
        "clicklink": "Facebook",
        None: "Other",
    }
    rows = [(name, "Display") for name in expected] + [("clicklink too", "Paid Search")]
    classified_df = networks.classify_network(
        create_literal_table(spark, rows, "campaign string, channel string")
    )
    assert collect_as_dict(classified_df, "campaign", "network") == expected | {
        "clicklink too": "Other"
    }


def test_rule_change_reports_only_relabelled_campaigns(spark):
    campaigns_df = create_literal_table(
        spark,
        [("tt_pmax", "Display"), ("pmax", "Display")],
        "campaign string, channel string",
    )
    relabelled_df = networks.find_relabelled_campaigns(
        campaigns_df, NETWORK_RULES, (NetworkRule("Video", "^tt_"), *NETWORK_RULES)
    )
    assert collect_sorted_rows(relabelled_df) == [
        ("tt_pmax", "Display", "Google", "Video")
    ]


def test_active_campaigns_include_50_percent_shares_and_null_names(spark):
    campaigns_df = campaign_rows(
        spark,
        ("pty", "Display", "split", 200, 0),
        ("pty", "Paid Search", "split", 300, 0),
        ("veh", "Display", "split", 300, 0),
        ("gds", "Display", "split", 200, 0),
        *(
            ("jobs", "Display", name, 100, 0)
            for name in (None, "reINSTALL", "veh_search_lunarlane")
        ),
    )
    active_df = campaigns.filter_active_campaigns(campaigns_df)
    assert collect_sorted_rows(active_df, "vertical", "campaign") == [
        ("jobs", None),
        ("pty", "split"),
        ("pty", "split"),
    ]
    assert collect_sorted_rows(
        campaigns.add_vertical_share(campaigns_df).filter("inflated_cpl"), "vertical"
    ) == [("gds",)]


def test_spend_is_not_double_counted_across_channels(spark):
    campaigns_df = campaign_rows(
        spark,
        ("pty", "Display", "both", 100, 1),
        ("pty", "Paid Search", "both", 100, 9),
        ("pty", "Display", "free", 100, 50),
        ("pty", "Display", "barren", 100, 0),
        ("pty", "Display", "small", 99, 1),
    )
    efficiency_df = campaigns.add_campaign_efficiency(
        campaigns_df, spend_rows(spark, both=100, barren=20, small=8)
    )
    assert collect_sorted_rows(efficiency_df, "campaign", "cpl", "reported_cpl") == [
        ("barren", None, 5.0),
        *[("both", 10.0, 25.0)] * 2,
        ("free", None, None),
        ("small", 8.0, 2.0),
    ]
    assert collect_sorted_rows(
        campaigns.average_cpl(efficiency_df), "spend", "cpl"
    ) == [(120, 12.0)]


def test_campaign_table_sorts_in_both_directions_with_nulls_last(spark):
    campaigns_df = campaign_rows(
        spark,
        *(("pty", "Display", name, 100, 1) for name in ("cheap", "dear", "free", None)),
    )
    efficiency_df = campaigns.add_campaign_efficiency(
        campaigns_df, spend_rows(spark, cheap=1, dear=9)
    )

    def get_campaign_order(**options):
        return [
            name
            for _, name in collect_sorted_rows(
                campaigns.build_campaign_table(efficiency_df, **options),
                "position",
                "campaign",
            )
        ]

    assert get_campaign_order(sort="cpl") == ["dear", "cheap", "free", None]
    assert get_campaign_order(sort="cpl", ascending=True, search="E") == [
        "cheap",
        "dear",
        "free",
    ]
    assert get_campaign_order(channel="Paid Search") == []
    with pytest.raises(ValueError, match="colour"):
        get_campaign_order(sort="colour")


def test_rolling_period_uses_goals_for_as_of_month(spark):
    stored_goals_df = create_literal_table(spark, [], SHEET_SCHEMA)
    for as_of, expected in {
        date(2026, 6, 30): ("2026-06", "2026"),
        date(2026, 7, 1): ("2026-H2", "2026-H2"),
    }.items():
        rolling_df = goals.resolve_goals(stored_goals_df, as_of, ["pty"]).filter(
            "period = 'rolling'"
        )
        goal_periods = collect_as_dict(rolling_df, "metric", "goal_period")
        assert (goal_periods["cr"], goal_periods["cp_dau"]) == expected


def test_goals_are_reconciled_with_ratios_of_plan_sums(spark):
    plan_amounts = {("2026-01", "users"): 1e4, ("2026-01", "lead_users"): 1135.0}
    plan_amounts |= {("2026-07", "users"): 3e4, ("2026-07", "lead_users"): 6865.0}
    plan_df = create_literal_table(
        spark,
        [("pty", *key, amount) for key, amount in plan_amounts.items()],
        SHEET_SCHEMA,
    )
    manual_goals = {"2026-01": 0.1134, "2026": 0.20004, "2026-08": 0.3}
    stored_goals_df = create_literal_table(
        spark,
        [("pty", period, "cr", amount) for period, amount in manual_goals.items()],
        SHEET_SCHEMA,
    )
    issues = collect_as_dict(
        goals.reconcile_goals(stored_goals_df, plan_df, 2026), "period", "issue"
    )
    assert issues == {
        "2026-01": "differs",
        "2026-H2": "missing",
        "2026-08": "unexpected",
    }


def test_rating_thresholds_are_inclusive(spark):
    targets = [
        ("pty", "2026-H2", "cr", 0.1),
        ("pty", "2026-H2", "cpl", 0.3),
        ("veh", "2026-H2", "cr", 0.0),
    ]
    cases = [
        ("pty", 0.1, 0.1 + 0.2, "green"),
        ("pty", 0.08, 0.36, "yellow"),
        ("pty", 0.0799, 0.3601, "red"),
        ("pty", None, None, None),
        ("veh", 0.1, 0.3, None),
    ]
    rates_df = create_literal_table(
        spark, cases, "vertical string, cr double, cpl double, expected string"
    )
    resolved_goals_df = goals.resolve_goals(
        create_literal_table(spark, targets, SHEET_SCHEMA), AS_OF
    )
    for row in goals.rate_against_goals(
        rates_df.withColumn("period", lit("rolling")), resolved_goals_df
    ).collect():
        assert row.cr_rating == row.cpl_rating == row.expected


def test_month_over_month_uses_inclusive_thresholds_and_requires_consecutive_months(
    spark,
):
    history = {
        "2025-12": 400,
        "2026-01": 460,
        "2026-02": 391,
        "2026-03": 390,
        "2026-05": 0,
        "2026-06": 5,
        "ytd": 1,
    }
    history_df = create_literal_table(
        spark, history.items(), "period string, lead_users long"
    ).selectExpr(
        "*",
        "'pty' AS vertical",
        "string(NULL) AS campaign",
        "1000 AS users",
        "double(lead_users) AS cpl",
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            diagnosis.compute_month_over_month(history_df),
            "month",
            "cr_class",
            "cpl_class",
        )
    ] == [
        ("unknown", "unknown"),
        ("good", "bad"),
        ("bad", "good"),
        ("ok", "ok"),
        ("unknown", "unknown"),
        ("unknown", "unknown"),
    ]


def test_every_red_campaign_is_diagnosed_regardless_of_trend(spark):
    class_pairs = list(product(["good", "ok", "bad", "unknown"], repeat=2))
    trends_df = create_literal_table(
        spark,
        [("pty", f"{cr}/{cpl}", cr, cpl) for cr, cpl in class_pairs],
        "vertical string, campaign string, cr_class string, cpl_class string",
    )
    names = [None, *(f"{cr}/{cpl}" for cr, cpl in class_pairs)]
    rated_df = create_literal_table(
        spark,
        [
            ("pty", rating, name, 0.1, rating)
            for name in names
            for rating in ("red", "green")
        ],
        "vertical string, channel string, campaign string, cr double, cr_rating string",
    )
    diagnoses_df = diagnosis.diagnose_campaigns(rated_df, trends_df)
    assert diagnosis.find_undiagnosed_campaigns(rated_df, diagnoses_df).isEmpty()

    red_causes, green_causes = (
        collect_as_dict(diagnoses_df.filter(f"channel = '{c}'"), "campaign", "cause")
        for c in ("red", "green")
    )
    assert (red_causes[None], red_causes["unknown/bad"], red_causes["good/good"]) == (
        "no_history",
        "no_history",
        "improving_below_goal",
    )
    assert (green_causes["bad/bad"], green_causes["bad/unknown"]) == (
        "audience_or_creative",
        "landing_or_intent",
    )
    assert (
        green_causes["good/bad"],
        green_causes["unknown/bad"],
        green_causes["ok/ok"],
    ) == ("auction_cost", None, None)
    assert len(set(diagnosis.ACTIONS.values())) == len(set(red_causes.values()))

    incomplete_df = diagnoses_df.filter("cause != 'improving_below_goal'")
    assert collect_sorted_rows(
        diagnosis.find_undiagnosed_campaigns(rated_df, incomplete_df)
    ) == [("pty", "red", "good/good", 0.1)]


def test_vertical_is_healthy_at_thresholds_and_weak_with_missing_metric(spark):
    thresholds = {"ad_coverage": 0.7, "buyer_coverage": 0.7, "demand_balance": 0.5}
    supply_cases = {"on": 1.0, "under": 0.999, "nan": float("nan"), "null": None}
    rows = [
        ("pty", case, "supply_balance", value) for case, value in supply_cases.items()
    ]
    rows += [
        ("pty", case, metric, value)
        for case in supply_cases
        for metric, value in thresholds.items()
    ]
    health_df = health.assess_supply_demand_health(
        health.pivot_health_readings(create_literal_table(spark, rows, SHEET_SCHEMA))
    )
    assert collect_sorted_rows(health_df, "period", "supply_balance_ok", "badge") == [
        ("nan", None, "weak"),
        ("null", None, "weak"),
        ("on", True, "healthy"),
        ("under", False, "weak"),
    ]


def test_nan_goal_yields_null_rating_and_null_met_flag(spark):
    stored_goals_df = create_literal_table(
        spark,
        [("pty", "2026-H2", metric, float("nan")) for metric in ("cr", "cpl")],
        SHEET_SCHEMA,
    )
    resolved_goals_df = goals.resolve_goals(stored_goals_df, AS_OF)
    rates_df = create_literal_table(
        spark,
        [("rolling", "pty", 0.1, 5.0)],
        "period string, vertical string, cr double, cpl double",
    )
    assert collect_sorted_rows(
        goals.rate_against_goals(rates_df, resolved_goals_df), "cr_rating", "cpl_rating"
    ) == [(None, None)]
    assert (
        collect_sorted_rows(goals.goal_gap(rates_df, resolved_goals_df), "met")
        == [(None,)] * 2
    )
