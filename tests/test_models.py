import math
import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from adfunnel.functions.dates import DateRange
from adfunnel.functions.frames import create_literal_table
from adfunnel.models import (
    assists,
    audiences,
    forecast,
    prices,
    propensity,
    root_causes,
    user_sketches,
)
from adfunnel.operators.listings import filter_eligible_ads
from adfunnel.operators.traffic import filter_paid_traffic
from adfunnel.plans import scoring
from adfunnel.plans.datasets import read_reported_touches
from adfunnel.queries import models
from adfunnel.queries.funnels_sql import (
    DAILY_FUNNEL,
    FUNNEL_AGGREGATES,
    IN_HISTORY,
    IN_WINDOW,
    IS_PAID,
    TOUCHES,
)
from adfunnel.sources.warehouse import Sources
from tests.support import (
    AS_OF,
    DAY,
    ad_row,
    connect_duckdb,
    collect_as_dict,
    collect_sorted_rows,
    create_sources,
    table,
    touch,
    visit,
)

IDENTIFIED_CLIENT_FILTER = "client_id NOT IN ('', 'opt-out0')"


def test_approx_user_counts_are_close_to_exact_counts(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    period_filters = {"month": IN_HISTORY, "'ytd'": IN_HISTORY, "'rolling'": IN_WINDOW}
    sql = " UNION ALL ".join(
        f"SELECT {period}, vertical, channel, {FUNNEL_AGGREGATES} FROM {TOUCHES} WHERE {date_filter} GROUP BY ALL"
        for period, date_filter in period_filters.items()
    )
    exact_rows = sorted(connect_duckdb(source_dir).execute(sql).fetchall())
    for estimate, exact in zip(
        collect_sorted_rows(models.approx_period_users(spark, str(source_dir))),
        exact_rows,
        strict=True,
    ):
        assert estimate[:3] == exact[:3] and estimate[6] == exact[6]
        assert estimate[3:6] == pytest.approx(exact[3:6], rel=0.05, abs=2)


def test_sketches_count_empty_client_id_and_keep_zeros_exact(spark):
    visits = [visit(""), visit("", day=AS_OF), visit(None, touch(leads=2))]
    touches_df = read_reported_touches(create_sources(spark, visits=visits))
    estimates_df = user_sketches.estimate_period_funnels(
        user_sketches.build_daily_sketches(touches_df), {"all": DateRange(DAY, AS_OF)}
    )
    assert collect_sorted_rows(estimates_df) == [("all", "pty", "Display", 1, 0, 0, 2)]


def expected_similar_pairs(memberships, threshold) -> list:
    clients = defaultdict(set)
    for campaign, client in memberships:
        clients[campaign].add(client)
    pairs = combinations(
        sorted(name for name in clients if len(clients[name]) >= 25), 2
    )
    scored_pairs = [
        (
            a,
            b,
            len(clients[a]),
            len(clients[b]),
            len(clients[a] & clients[b]) / len(clients[a] | clients[b]),
        )
        for a, b in pairs
    ]
    return [pair for pair in scored_pairs if pair[4] >= threshold]


@pytest.mark.parametrize(
    ("roaming_from", "single_task_rows"), [(2, 16), (5, 10**6), (1_000, 10**6)]
)
def test_similar_audiences_match_brute_force_jaccard(
    spark, roaming_from, single_task_rows
):
    rng = random.Random(3)
    memberships = [(f"k{n}", "crawler") for n in range(60)]
    memberships += [
        (f"k{n}", f"c{int(9_000 * rng.random() ** 3)}")
        for n in range(60)
        for _ in range(20 + n * n // 20)
    ]
    for campaign in ("tiny", "twin"):
        memberships += [
            (campaign, client)
            for client in ["crawler", "c0", *(f"{campaign}{n}" for n in range(23))]
        ]
    touches_df = create_literal_table(
        spark, memberships, "campaign string, client_id string"
    )
    pairs_df = audiences.find_similar_audiences(
        touches_df, roaming_from=roaming_from, single_task_rows=single_task_rows
    )
    expected = expected_similar_pairs(memberships, 0.03)
    assert (
        collect_sorted_rows(pairs_df) == expected
        and ("tiny", "twin", 25, 25, 2 / 48) in expected
    )


def test_campaign_overlap_matches_brute_force_on_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    sql = f"SELECT campaign, client_id FROM {TOUCHES} WHERE {IN_WINDOW} AND campaign NOTNULL AND {IDENTIFIED_CLIENT_FILTER}"
    expected = expected_similar_pairs(
        connect_duckdb(source_dir).execute(sql).fetchall(), 0.03
    )
    assert (
        expected
        and collect_sorted_rows(models.approx_campaign_overlap(spark, str(source_dir)))
        == expected
    )


def test_price_terciles_are_within_rank_tolerance(spark, data_dir):
    source_dir = data_dir / "sf0.1"
    sql = """SELECT city_id, category, ad_type, year(make_timestamp(epoch_us(approved_at))), list(price) FROM ads
             WHERE category BETWEEN 1000 AND 1050 AND approved_at NOTNULL AND price > 0 AND isfinite(price)
             GROUP BY ALL"""
    prices_by_group = {
        row[:4]: np.array(row[4])
        for row in connect_duckdb(source_dir).execute(sql).fetchall()
    }
    for *key, count, lower, upper in models.approx_price_quantiles(
        spark, str(source_dir)
    ).collect():
        group = prices_by_group.pop(tuple(key))
        assert count == len(group) and lower <= upper
        for quantile, price in ((1 / 3, lower), (2 / 3, upper)):
            assert (
                price in group
                and (group < price).mean() <= quantile + 0.01
                and (group <= price).mean() >= quantile - 0.01
            )
    assert not prices_by_group


def test_uplifts_match_dense_least_squares_and_are_null_when_unidentifiable(spark):
    rng = random.Random(5)
    years_by_city = {1: [2023, 2024], 2: [2024, 2025, 2023], 3: [2025, 2026]}
    sample = [
        (city, rng.choice(years), rng.uniform(1, 9) * 10**city)
        for city, years in years_by_city.items()
        for _ in range(30)
    ]
    ads = [
        ad_row(n, price, year, city_id=city)
        for n, (city, year, price) in enumerate(sample)
    ]
    ads += [
        ad_row(100, year=2020, city_id=4),
        ad_row(101, year=2021, city_id=4),
        ad_row(102, year=2025, city="Hà Nội"),
    ]
    ads += [
        ad_row(103, float("nan")),
        ad_row(104, float("inf")),
        ad_row(105, 0.0),
        ad_row(106, city=None),
    ]

    fitted_years = [2023, 2025, 2026]
    design_matrix = [
        [city == c for c in years_by_city] + [year == y for y in fitted_years]
        for city, year, _ in sample
    ]
    year_effects = np.linalg.lstsq(
        np.array(design_matrix, float), np.log([price for *_, price in sample])
    )[0][3:]
    uplifts_df = prices.fit_uplifts(filter_eligible_ads(table(spark, "ads", ads)))
    expected = {
        2020: None,
        2021: None,
        2024: 1.0,
        **dict(zip(fitted_years, np.exp(year_effects))),
    }
    assert collect_as_dict(
        uplifts_df.where("area = 'other'"), "approval_year", "factor"
    ) == pytest.approx(expected)
    assert collect_sorted_rows(uplifts_df.where("area = 'HN'")) == [
        ("HN", 2025, 1, None)
    ]
    assert uplifts_df.agg(F.sum("ads")).first()[0] == 93


def solve_reference_markov_chain(steps) -> dict:
    """Solve the Markov chain with NumPy from (client, date, visit ID, campaign, converted) rows."""
    journeys = defaultdict(lambda: defaultdict(bool))
    for client, *step, converted in steps:
        journeys[client][tuple(step)] |= bool(converted)
    state_index = {
        campaign: i for i, campaign in enumerate({step[3] for step in steps})
    }
    step_counts = np.zeros(len(state_index))
    conversions = np.zeros(len(state_index))
    transitions = np.zeros((len(state_index), len(state_index)))
    for journey in journeys.values():
        sorted_steps = sorted(
            journey, key=lambda step: [(field is None, field) for field in step]
        )
        for step, next_step in pairwise([*sorted_steps, None]):
            step_counts[state_index[step[2]]] += 1
            conversions[state_index[step[2]]] += journey[step]
            if next_step and not journey[step]:
                transitions[state_index[step[2]], state_index[next_step[2]]] += 1
    rates = np.linalg.solve(np.diag(step_counts) - transitions, conversions)
    return {
        campaign: pytest.approx(row, abs=1e-11)
        for campaign, row in zip(
            state_index, zip(step_counts, conversions / step_counts, rates)
        )
    }


def make_visits_df(spark, steps):
    rows = [
        visit(
            client,
            touch(leads=1 if converted else None),
            day=day,
            number=visit_id,
            campaign=campaign,
        )
        for client, day, visit_id, campaign, converted in steps
    ]
    return table(spark, "visits", rows)


def test_assisted_conversion_matches_reference_on_random_journeys(spark):
    rng = random.Random(9)
    steps = [
        (
            rng.choice(["hot", f"c{n % 60}"]),
            DAY + timedelta(rng.randrange(4)),
            rng.choice([None, 1, 2, 3]),
            rng.choice([None, "k1", "k2", "k3"]),
            n % 9 == 0,
        )
        for n in range(400)
    ]
    steps = [
        (client, day, visit_id, campaign and f"k{campaign}", converted)
        for client, day, visit_id, campaign, converted in steps
    ]
    rates_df = assists.compute_assisted_conversion(make_visits_df(spark, steps))
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(rates_df)
    } == solve_reference_markov_chain(steps)


def test_skewed_client_day_is_linked_across_partitions(spark, many_partitions):
    steps = [
        ("crawler", DAY, visit_id, f"k{visit_id:03d}", False) for visit_id in range(400)
    ]
    linked_steps = (
        assists.link_journey_steps(make_visits_df(spark, steps))
        .select("node.campaign", "next.campaign", "range")
        .collect()
    )
    assert sorted(row[:2] for row in linked_steps) == list(
        pairwise([*(step[3] for step in steps), None])
    )
    assert len({row.range for row in linked_steps}) > 4


def test_assisted_conversion_handles_self_transitions_and_null_campaigns(spark):
    steps = [
        ("a", DAY, 1, "x", False),
        ("a", DAY, 2, "x", False),
        ("a", DAY, 3, None, False),
    ]
    steps += [("a", AS_OF, 1, "x", True)]
    steps += [(f"c{n}", DAY, 1, ["x", None][n % 2], n < 9) for n in range(200)]
    rates_df = assists.compute_assisted_conversion(make_visits_df(spark, steps))
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(rates_df)
    } == solve_reference_markov_chain(steps)


def test_assisted_conversion_matches_reference_on_sample_data(spark, data_dir):
    source_dir = data_dir / "sf0.01"
    sql = f"""SELECT client_id, date, visit_id, campaign, list_max([t.lead_count FOR t IN touches]) > 0
              FROM visits WHERE {IS_PAID} AND {IN_HISTORY} AND {IDENTIFIED_CLIENT_FILTER}"""
    rates_df = models.campaign_assisted_conversion(spark, str(source_dir))
    assert {
        row[0]: row[1:] for row in collect_sorted_rows(rates_df)
    } == solve_reference_markov_chain(
        connect_duckdb(source_dir).execute(sql).fetchall()
    )


def area_under_curve(scores, labels) -> float:
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def test_propensity_model_outperforms_baselines_and_reports_metrics(
    spark, data_dir, store
):
    source_dir = data_dir / "sf0.01"
    window = DateRange.rolling(AS_OF, 30)
    sources = Sources(spark, str(source_dir))
    metrics = scoring.train_and_score(sources, store, window)
    sql = f"""SELECT date::VARCHAR AS date, client_id, visit_id,
                     coalesce(max(list_max([t.lead_count FOR t IN touches])) > 0, false) AS sent,
                     coalesce(sum(list_sum([t.adview_count FOR t IN touches])), 0) AS views
              FROM visits WHERE {IS_PAID} AND client_id NOTNULL AND visit_id NOTNULL GROUP BY ALL"""
    visits_pdf = connect_duckdb(source_dir).execute(sql).df()
    scores_pdf = (
        store.read(scoring.SCORES)
        .withColumn("date", col("date").cast("string"))
        .toArrow()
        .to_pandas()
    )
    holdout_pdf = visits_pdf[
        visits_pdf.date.between(str(window.first), str(window.last))
    ].merge(scores_pdf, how="outer")
    assert (
        holdout_pdf.sent == holdout_pdf.has_lead
    ).all() and holdout_pdf.score.between(0, 1, "neither").all()

    def log_loss(probability):
        return -np.log(np.where(holdout_pdf.sent, probability, 1 - probability)).mean()

    auc = area_under_curve(holdout_pdf.score, holdout_pdf.sent)
    assert metrics == pytest.approx(
        (len(holdout_pdf), log_loss(holdout_pdf.score), auc), abs=1e-4
    )
    assert metrics.log_loss < log_loss(
        visits_pdf[visits_pdf.date < str(window.first)].sent.mean()
    )
    assert auc > area_under_curve(holdout_pdf.views, holdout_pdf.sent)
    assert (
        store.progress(scoring.JOB)["log_loss"] == metrics.log_loss
        and store.progress(scoring.JOB)["converged"]
    )

    model = scoring.load_model(store)
    features_df = propensity.build_visit_features(
        filter_paid_traffic(sources.read("visits")).where(col("date") == DAY)
    )
    pipeline_scores = sorted(
        row.probability[1] for row in model.transform(features_df).collect()
    )
    assert sorted(holdout_pdf[holdout_pdf.date == str(DAY)].score) == pytest.approx(
        pipeline_scores
    )


@pytest.mark.parametrize("training_visits", [0, 1, 200])
def test_holdout_labels_do_not_leak_into_scores(spark, store, training_visits):
    training_date = date(2026, 1, 1)
    history = [
        visit(f"c{n}", touch(adviews=n % 5, leads=n % 5 // 4), day=training_date)
        for n in range(training_visits)
    ]

    def score_holdout(leads):
        holdout_visits = [
            visit("a", touch(adviews=3, leads=leads), campaign="unseen"),
            (*visit("b")[:6], None, visit()[7]),
        ]
        scoring.train_and_score(
            create_sources(spark, visits=history + holdout_visits),
            store,
            DateRange(DAY, AS_OF),
        )
        return collect_as_dict(store.read(scoring.SCORES), "client_id", "score")

    scores_without_leads = score_holdout(None)
    assert len(scores_without_leads) == 2 and all(
        0 < score < 1 for score in scores_without_leads.values()
    )
    assert score_holdout(5) == scores_without_leads


def test_training_reports_non_convergence_at_max_iterations(spark):
    visits_df = table(
        spark,
        "visits",
        [visit(f"c{n}", touch(adviews=n % 5, leads=n % 5 // 4)) for n in range(200)],
    )
    assert not propensity.has_converged(
        propensity.train(
            propensity.build_visit_features(visits_df, 8), max_iterations=1
        )
    )


def test_oldest_training_weeks_contribute_to_weekly_seasonality(spark):
    training_range = DateRange(date(2026, 1, 1), date(2026, 8, 7))
    leads_by_day = {
        day: 30_000 if day.weekday() == 6 and day.month < 5 else 10_000
        for day in training_range
    }
    sources = create_sources(
        spark,
        visits=[
            visit("c", touch(leads=count), day=day)
            for day, count in leads_by_day.items()
        ],
    )
    forecast_df = forecast.forecast_leads(
        read_reported_touches(sources), training_range, 2
    ).where("forecast_leads > 0")
    (_, saturday_leads), (_, sunday_leads) = collect_sorted_rows(
        forecast_df, "date", "forecast_leads"
    )
    assert 1.2 < sunday_leads / saturday_leads < 2


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_outperforms_seasonal_naive_baseline(spark, data_dir, size):
    rows = models.forecast_daily_leads(spark, str(data_dir / size)).collect()
    daily_leads = {
        row[:3]: row[6]
        for row in connect_duckdb(data_dir / size).execute(DAILY_FUNNEL).fetchall()
    }
    assert len(rows) == 112
    for row in rows:
        baseline_date = date(2026, 8, (row.date.day - 1) % 7 + 1)
        assert (row.actual_leads, row.baseline_leads) == (
            daily_leads[row[:3]],
            daily_leads[(baseline_date, *row[1:3])],
        )
    errors = [
        sum(abs(row[column] - row.actual_leads) for row in rows)
        for column in ("forecast_leads", "baseline_leads")
    ]
    assert errors[0] < errors[1]


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark):
    training_range = DateRange(date(2026, 5, 1), date(2026, 8, 7))
    days = [
        training_range.first + timedelta(days=n) for n in range(training_range.days)
    ]
    history = [
        visit("c", touch(leads=20_000 if day.weekday() == 6 else 10_000), day=day)
        for day in days
    ]
    future_visits = [
        visit("c", touch(category, leads=10**6), day=DAY)
        for category in ("1010", "2010")
    ]
    touches_df = read_reported_touches(
        create_sources(spark, visits=history + future_visits)
    )
    rows = forecast.forecast_leads(touches_df, training_range).collect()
    for row in rows:
        expected = 20_000 if row.date.weekday() == 6 else 10_000
        assert row.forecast_leads == pytest.approx(
            expected if row[1:3] == ("pty", "Display") else 0, rel=0.01, abs=0
        )


def test_forecast_adapts_to_level_shift_in_last_week(spark):
    training_range = DateRange(date(2026, 5, 1), date(2026, 8, 7))
    history = [
        visit("c", touch(leads=15_000 if day.month == 8 else 10_000), day=day)
        for day in training_range
    ]
    forecast_df = forecast.forecast_leads(
        read_reported_touches(create_sources(spark, visits=history)),
        training_range,
        horizon_days=1,
    )
    assert forecast_df.agg(F.max("forecast_leads")).first()[0] == pytest.approx(
        15_000, rel=0.02
    )


def test_injected_shocks_are_attributed_to_correct_levers(spark):
    rng = random.Random(2)
    rows = []
    injected_causes = {}
    for n in range(200):
        cause = injected_causes[f"k{n}"] = rng.choice(
            [root_causes.NO_REAL_CHANGE] * 12 + list(root_causes.LEVERS)
        )
        for month in ("2026-07", "2026-08"):
            cost_factor, view_factor, intent_factor, depth_factor = (
                math.exp(rng.gauss(0, 0.03))
                * (1.6 if month == "2026-08" and lever == cause else 1)
                for lever in root_causes.LEVERS
            )
            funnel_counts = (
                np.cumprod(
                    [50_000, 0.7 / view_factor, 0.2 / intent_factor, 3 / depth_factor]
                )
                .astype(int)
                .tolist()
            )
            rows.append((month, "pty", f"k{n}", *funnel_counts, int(1e7 * cost_factor)))
    rows += [
        (month, "pty", None, 100, 0, 0, 0, None) for month in ("2026-07", "2026-08")
    ]
    # Leads drop by half, but the counts are small enough that this could be sampling noise.
    rows += [
        ("2026-07", "pty", "tiny", 100, 70, 4, 12, 20_000),
        ("2026-08", "pty", "tiny", 100, 70, 2, 6, 20_000),
    ]
    # A high-confidence increase in cost per user alongside a larger but uncertain drop in conversion.
    rows += [("2026-07", "pty", "both", 90_000, 60_000, 40, 120, 10_000_000)]
    rows += [("2026-08", "pty", "both", 90_000, 60_000, 8, 24, 11_100_000)]
    schema = (
        "period string, vertical string, campaign string, "
        "users long, adview_users long, lead_users long, total_leads long, spend long"
    )
    explanations = root_causes.explain_cpl_changes(
        create_literal_table(spark, rows, schema)
    ).collect()
    assert len(explanations) == 203 and all(
        0 <= row.chance_real <= 1 for row in explanations
    )
    assert all(
        (row.learned_cause in root_causes.LEVERS) == (row.chance_real >= 0.9)
        for row in explanations
    )
    assert (
        sum(
            row.learned_cause == injected_causes.get(row.campaign)
            for row in explanations
        )
        >= 195
    )
    assert [row.learned_cause for row in explanations if row.campaign == "tiny"] == [
        root_causes.NO_REAL_CHANGE
    ]
    assert [row.learned_cause for row in explanations if row.campaign == "both"] == [
        "auction_cost"
    ]
    shifts_df = root_causes.estimate_real_shifts(
        create_literal_table(spark, rows, schema)
    ).where("campaign = 'both'")
    assert shifts_df.orderBy(desc("real")).first().lever == "landing_or_intent"
    effects = [
        row.cpl_effect
        for row in explanations
        if row.learned_cause != root_causes.NO_REAL_CHANGE
    ]
    assert np.median(effects) == pytest.approx(0.6, abs=0.05)


def test_learned_causes_are_reported_with_rule_based_causes(spark, data_dir):
    rows = models.learn_root_causes(spark, str(data_dir / "sf0.01")).collect()
    assert len({row[:3] for row in rows}) == len(rows) > 0
    assert all(
        row.rule_cause for row in rows if row.cr_change and row.cr_change < -0.15
    )
    assert {row.learned_cause for row in rows} > {
        root_causes.NO_REAL_CHANGE,
        "auction_cost",
    }


def test_cause_classifier_outperforms_rules_on_holdout_months(spark, data_dir):
    rows = (
        models.predict_confirmed_causes(spark, str(data_dir / "sf0.1"))
        .dropna(subset="confirmed_cause")
        .collect()
    )
    rule_causes = [
        row.rule_cause if row.rule_cause in root_causes.LEVERS else "no_fault"
        for row in rows
    ]
    accuracy = np.mean([row.predicted_cause == row.confirmed_cause for row in rows])
    assert (
        accuracy
        > np.mean(
            [cause == row.confirmed_cause for cause, row in zip(rule_causes, rows)]
        )
        and accuracy > 0.6
    )
    assert len(rows) > 100 and all(0.25 <= row.chance <= 1 for row in rows)
