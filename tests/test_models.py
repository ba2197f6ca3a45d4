"""Tests that models beat simple baselines on holdout data, without data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seatlens.models import demand, idle_risk, profiles
from seatlens.queries import models
from seatlens.queries.common import read_usage_history
from seatlens.queries.seat_history import SEAT_MONTHS_CTE
from seatlens.sources.tables import read_table
from tests.compare import assert_matches_sql, assert_same_rows, run_sql
from tests.tables import write_tables


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def area_under_roc(scores, labels):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def clear_logins_from(history, start_date):
    """Zero out login counts for billing months on or after `start_date`."""
    factor = F.when(F.col("billing_month") >= start_date, 0).otherwise(1)
    return history.withColumn("login_count", F.col("login_count") * factor)


def test_idle_risk_scores_seats_used_in_previous_month(spark, data_dir):
    rows = models.zombie_risk_model(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(
            data_dir,
            f"""
        WITH {SEAT_MONTHS_CTE}
        SELECT sub_id, tool_name, was.n, now.n = 0
        FROM seat_months now JOIN seat_months was USING (sub_id, tool_name)
        WHERE now.is_latest AND was.m + INTERVAL 1 MONTH = now.m AND was.n > 0
    """,
        ),
    )
    assert all(0 <= row.risk <= 1 for row in rows)


def test_idle_risk_beats_login_count_and_constant_baselines(spark, large_dir):
    pdf = models.zombie_risk_model(spark, large_dir).toPandas()
    labels = pdf.went_idle
    assert area_under_roc(pdf.risk, labels) > area_under_roc(
        -pdf.previous_logins, labels
    )
    assert ((pdf.risk - labels) ** 2).mean() < labels.var(ddof=0)


def test_idle_risk_ignores_latest_month(spark, sample_dir):
    history = read_usage_history(spark, sample_dir)
    original_scores, masked_scores = (
        {row[:2]: row.risk for row in idle_risk.backtest(df).collect()}
        for df in (history, clear_logins_from(history, date(2025, 6, 1)))
    )
    assert original_scores == masked_scores


def test_idle_risk_defaults_to_half_without_training_data(spark, tmp_path):
    history = [
        ("S1", "E1", "chat", "2025-05-01", 3),
        ("S1", "E1", "chat", "2025-06-01", 0),
    ]
    df = models.zombie_risk_model(
        spark, write_tables(tmp_path, historical_usage_logs=history)
    )
    assert df.collect() == [("S1", "chat", 3, True, 0.5)]


def test_idle_risk_prediction_from_previous_month_matches_backtest(spark, sample_dir):
    history = read_usage_history(spark, sample_dir)
    seats = read_table(spark, sample_dir, "subscriptions")
    outlook = idle_risk.predict_idle_risk(
        history.where(F.col("billing_month") < date(2025, 6, 1)), seats
    )
    predicted = {row[:2]: row.risk for row in outlook.collect()}
    backtested = {row[:2]: row.risk for row in idle_risk.backtest(history).collect()}
    assert {seat: predicted[seat] for seat in backtested} == pytest.approx(
        backtested, abs=1e-6
    )


def test_forecast_covers_each_tool_and_holdout_month(spark, data_dir):
    rows = models.seat_demand_forecast(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows],
        run_sql(
            data_dir,
            f"""
        WITH {SEAT_MONTHS_CTE},
        aged AS (
            SELECT *, max(m) OVER () AS latest, date_diff('month', m, latest) AS age
            FROM seat_months
        )
        SELECT tool_name, (latest - to_months(back))::DATE,
               count(*) FILTER (n > 0 AND age = back), count(*) FILTER (n > 0 AND age = 3)
        FROM (SELECT *, unnest([0, 1, 2]) AS back FROM aged) GROUP BY ALL HAVING max(age) >= 3
    """,
        ),
    )
    assert all(0 <= row.forecast_seats < np.inf for row in rows)


def test_forecast_beats_naive_baseline(spark, large_dir):
    pdf = models.seat_demand_forecast(spark, large_dir).toPandas()
    errors = (
        pdf[["forecast_seats", "baseline_seats"]]
        .sub(pdf.actual_seats, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_seats < 0.8 * errors.baseline_seats


def test_forecast_ignores_holdout_months(spark, sample_dir):
    history = read_usage_history(spark, sample_dir)
    masked_df = demand.backtest(clear_logins_from(history, date(2025, 4, 1))).drop(
        "actual_seats"
    )
    assert_same_rows(demand.backtest(history).drop("actual_seats"), masked_df.collect())


def test_outlook_extrapolates_trend_and_clips_at_zero(spark, tmp_path):
    history = [
        (f"S{seat}", None, tool, date(2024, month, 1), 5)
        for month in range(1, 13)
        for tool, seats in (("growing", 10 * month), ("fading", 61 - 5 * month))
        for seat in range(seats)
    ]
    df = models.seat_demand_outlook(
        spark, write_tables(tmp_path, historical_usage_logs=history)
    )
    outlook = {
        (row.tool_name, row.billing_month): row.forecast_seats for row in df.collect()
    }
    assert outlook == pytest.approx(
        {
            (tool, date(2025, month, 1)): seats
            for month in (1, 2, 3)
            for tool, seats in (("growing", 120 + 10 * month), ("fading", 0))
        },
        abs=1.5,
    )


def test_renewal_keeps_headroom_and_never_adds_seats(spark, tmp_path):
    paid = {"roomy": 80, "tight": 52, "new": 3}
    used = {"roomy": 50, "tight": 50}
    data_dir = write_tables(
        tmp_path,
        subscriptions=[
            (f"S{n}", "E1", t, 2, "Active") for t in paid for n in range(paid[t])
        ],
        historical_usage_logs=[
            (f"S{n}", "E1", tool, "2025-06-01", 9)
            for tool in used
            for n in range(used[tool])
        ],
    )
    assert_same_rows(
        models.renewal_plan(spark, data_dir),
        [("roomy", 80, 50, 55, 600), ("tight", 52, 50, 52, 0), ("new", 3, None, 3, 0)],
    )


def test_renewal_covers_forecast_growth_over_full_term(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        subscriptions=[(f"S{n}", "E1", "chat", 2, "Active") for n in range(300)],
        historical_usage_logs=[
            (f"S{n}", "E1", "chat", date(2024, month, 1), 5)
            for month in range(1, 13)
            for n in range(10 * month)
        ],
    )
    # 120 seats plus 10 per month, damped by 2% monthly: 148.8 after 3 months and 225.5 after 12.
    for term, seats in [(3, 149), (12, 226)]:
        plan = models.renewal_plan(spark, data_dir, term, headroom=0).first()
        assert (plan.seats_to_renew, plan.term_saving) == (
            seats,
            (300 - seats) * 2 * term,
        )


def test_contract_renewals_apply_seat_minimums_and_volume_discounts(run):
    tiers = [(60, Decimal(9)), (52, Decimal(8)), (None, Decimal(1)), (10, None)]
    terms = {
        "floor": (70, None),
        "stepped": (None, tiers),
        "plain": (None, []),
        "new": (None, tiers),
    }
    df = run(
        models.contract_renewals,
        vendor_contracts=[
            (n, tool, "2025-09-01", 6, min_seats, 10, prices)
            for n, (tool, (min_seats, prices)) in enumerate(terms.items())
        ],
        subscriptions=[
            (f"S{n}", "E1", tool, 10, "Active") for tool in terms for n in range(80)
        ],
        historical_usage_logs=[
            (f"S{n}", "E1", tool, "2025-06-01", 9)
            for tool in list(terms)[:3]
            for n in range(40)
        ],
    )
    assert_same_rows(
        df["tool_name", "seats_to_renew", "seat_cost", "term_cost", "term_saving"],
        [
            ("floor", 70, 10, 4200, 600),
            ("stepped", 52, 8, 2496, 2304),
            ("plain", 44, 10, 2640, 2160),
            ("new", 80, 9, 4320, 480),
        ],
    )


def test_unpaid_seats_have_zero_cost_at_risk(run):
    df = run(
        models.zombie_risk_outlook,
        subscriptions=[
            ("S1", "E1", "chat", 8, "Active"),
            ("S1", "E1", "chat", 90, "Cancelled"),
            ("S2", "E1", "chat", 8, "Cancelled"),
        ],
        historical_usage_logs=[
            (f"S{n}", "E1", "chat", "2025-06-01", 3) for n in (1, 2, 3)
        ],
    )
    assert_same_rows(
        df["sub_id", "risk", "cost_at_risk"],
        [("S1", 0.5, 4), ("S2", 0.5, 0), ("S3", 0.5, 0)],
    )


def test_recommendations_handle_large_price_list(run):
    adoptions = [("E1", "t4000"), ("E1", "t17"), ("E2", "t4000"), ("E3", "t9")]
    df = run(
        models.tool_recommendations,
        tool_prices=[(f"t{n}", 1) for n in range(4001)],
        historical_usage_logs=[
            (None, *adoption, "2025-01-01", 1) for adoption in adoptions
        ],
    )
    recommendations = df.where("emp_id = 'E2'").orderBy("rank_no").collect()
    assert [row.tool_name for row in recommendations] == [
        "t17",
        "t9",
        "t0",
        "t1",
        "t10",
    ]


def test_usage_features_match_sql(spark, data_dir):
    assert_same_rows(
        models.usage_segments(spark, data_dir).drop("segment"),
        run_sql(
            data_dir,
            """
        SELECT emp_id, avg(ln(1 + greatest(login_count, 0))), avg((login_count <= 0)::INT),
               avg((login_count BETWEEN 1 AND 4)::INT)
        FROM historical_usage_logs WHERE emp_id IS NOT NULL AND login_count IS NOT NULL GROUP BY 1
    """,
        ),
    )


def test_segments_are_converged_ordered_and_tighter_than_quartiles(spark, large_dir):
    pdf = models.usage_segments(spark, large_dir).toPandas()
    features = pdf[profiles.FEATURE_COLUMNS] / pdf[profiles.FEATURE_COLUMNS].std(ddof=0)
    centroids = features.groupby(pdf.segment).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.intensity.is_monotonic_increasing
    )

    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.99

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    quartiles = pd.qcut(pdf.intensity.rank(method="first"), 4, labels=False)
    assert compute_inertia(pdf.segment) < compute_inertia(quartiles)


def test_segments_do_not_depend_on_partitioning(spark, sample_dir, request):
    history = read_usage_history(spark, sample_dir)
    expected = profiles.assign_usage_segments(history).collect()
    request.getfixturevalue("many_partitions")
    assert_same_rows(profiles.assign_usage_segments(history.repartition(5)), expected)


@pytest.mark.parametrize(
    ("counts", "segments"),
    [
        ([7, 7], [0, 0]),
        ([0, 0, 0, 9], [0, 0, 0, 1]),
        ([0] * 500 + [3, 20, 900], [0] * 500 + [1, 2, 3]),
    ],
)
def test_segments_with_mostly_identical_usage(spark, tmp_path, counts, segments):
    history = [(None, f"E{n:03d}", None, None, count) for n, count in enumerate(counts)]
    df = models.usage_segments(
        spark, write_tables(tmp_path, historical_usage_logs=history)
    )
    assert [row.segment for row in df.orderBy("emp_id").collect()] == segments


@pytest.mark.parametrize(
    "loners", [994, 995], ids=["exactly enough", "one person too many"]
)
def test_bundles_at_min_support_boundary(spark, tmp_path, loners):
    usage = [(f"E{n}", tool) for n in range(4) for tool in "abc"] + [
        ("E4", "a"),
        ("E4", "b"),
    ]
    usage += [("robot", tool) for tool in ["a", "b", "c", *map(str, range(300))]]
    usage += [(f"L{n}", f"rare {n}") for n in range(loners)]
    data_dir = write_tables(
        tmp_path, usage_logs=[(None, *pair, None, 5) for pair in usage * 2]
    )
    bundles = models.tool_bundles(spark, data_dir)
    assert_matches_sql(bundles, data_dir, models.TOOL_BUNDLES_SQL)
    assert bundles.count() == (4 if loners == 994 else 1)


@pytest.mark.parametrize("folder", ["large_dir", "odd_dir"])
def test_recommendations_are_valid_and_beat_popularity_baseline(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listed_tools = {
        tool for (tool,) in run_sql(data_dir, "SELECT tool_name FROM tool_prices")
    }
    adoptions = dict(
        run_sql(
            data_dir,
            """
        SELECT emp_id, list(tool_name ORDER BY adopted, tool_name) FROM (
            SELECT emp_id, tool_name, min(billing_month) AS adopted
            FROM historical_usage_logs JOIN tool_prices USING (tool_name)
            WHERE emp_id IS NOT NULL AND billing_month IS NOT NULL AND login_count > 0 GROUP BY ALL
        ) GROUP BY emp_id
    """,
        )
    )
    held_out = {
        emp_id: tools.pop() for emp_id, tools in adoptions.items() if len(tools) >= 3
    }
    user_counts = Counter(tool for tools in adoptions.values() for tool in tools)
    by_popularity = sorted(listed_tools, key=lambda tool: (-user_counts[tool], tool))
    recs = defaultdict(list)
    for row in sorted(models.tool_recommendations(spark, data_dir).collect()):
        recs[row.emp_id].append(row)

    hits = baseline_hits = 0
    assert recs.keys() <= adoptions.keys()
    for emp_id, tools in adoptions.items():
        rows, candidates = recs[emp_id], [
            tool for tool in by_popularity if tool not in tools
        ]
        names = {row.tool_name for row in rows}
        scores = [row.score for row in rows]
        assert [row.rank_no for row in rows] == list(range(1, len(candidates[:5]) + 1))
        assert len(names) == len(rows) and names <= set(candidates)
        assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()
        assert all(row.held_out_tool == held_out.get(emp_id) for row in rows)
        hits += held_out.get(emp_id) in names
        baseline_hits += held_out.get(emp_id) in candidates[:5]
    assert len(held_out) < 1000 or hits > 1.5 * baseline_hits


def test_shared_seat_detection_flags_only_shared_and_automated_seats(spark, tmp_path):
    rng = random.Random(1)
    monday = datetime(2025, 6, 2)

    def sample_work_time():
        day = monday + timedelta(weeks=rng.randrange(8), days=rng.randrange(5))
        return day + timedelta(hours=rng.gauss(13, 2.5))

    # Synthetic logins: 300 normal seats, one high-volume seat, and three that should be flagged.
    normal_seats = [f"S{n}" for n in range(300)]
    logins = [
        (seat, seat, sample_work_time())
        for seat in normal_seats
        for _ in range(rng.randrange(1, 60))
    ]
    logins += [
        ("busy", "guest" if n % 50 == 0 else "busy", sample_work_time())
        for n in range(5000)
    ]
    logins += [
        ("robot", "robot", monday + timedelta(days=rng.uniform(0, 56)))
        for _ in range(5000)
    ]
    logins += [
        ("timer", "timer", sample_work_time().replace(minute=15)) for _ in range(30)
    ]
    logins += [
        ("shared", rng.choice(["shared", "a", "b"]), sample_work_time())
        for _ in range(30)
    ]
    events = [
        (n, *ids, "chat", ts, "success", ts) for n, (*ids, ts) in enumerate(logins)
    ]
    login_counts = Counter(seat for seat, _, _ in logins)
    data_dir = write_tables(
        tmp_path,
        login_events=events + events[::7],
        subscriptions=[
            (seat, seat, "chat", 8, "Active") for seat in login_counts if seat != "S0"
        ]
        * 2,
    )
    rows = models.shared_seat_detection(spark, data_dir).collect()
    assert_same_rows([(row.sub_id, row.logins) for row in rows], login_counts.items())
    assert {row.sub_id: row.reasons for row in rows if row.flagged} == {
        "robot": "around_the_clock",
        "timer": "on_a_timer",
        "shared": "used_by_others",
    }


def test_sharing_model_detects_sharing_on_holdout_seats(spark, large_dir):
    pdf = models.seat_sharing_model(spark, large_dir).toPandas()
    assert [(len(pdf),)] == run_sql(
        large_dir,
        """
        SELECT count(DISTINCT sub_id) FROM (FROM login_events UNION ALL FROM regional_logins)
        WHERE outcome = 'success'
    """,
    )
    holdout = pdf[pdf.held_out & pdf.verdict.notna()]
    flagged = holdout.predicted != "personal"
    is_positive = holdout.verdict != "personal"
    assert flagged[is_positive].mean() > 0.8 and flagged[~is_positive].mean() < 0.05
    assert area_under_roc(holdout.chance_not_personal, is_positive) > 0.95


@pytest.mark.parametrize(
    ("reviews", "predicted"),
    [
        ([], None),
        (
            [
                (1, "S1", "personal", "2025-08-01"),
                (2, "S1", "shared", "2025-08-02"),
                (3, "S1", "unclear", "2025-08-03"),
            ],
            "shared",
        ),
    ],
)
def test_sharing_model_uses_latest_conclusive_review_if_any(run, reviews, predicted):
    logins = [
        (n, f"S{n}", None, None, "2025-06-01", "success", "2025-06-01") for n in (1, 2)
    ]
    df = run(
        models.seat_sharing_model, regional_logins=logins * 2, seat_reviews=reviews
    )
    assert_same_rows(
        df["sub_id", "active_minutes", "predicted"],
        [("S1", 1, predicted), ("S2", 1, predicted)],
    )
