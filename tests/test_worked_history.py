"""Tests for cohort and monthly history queries, using hand-calculated expected results."""

from datetime import date

from seatlens.queries import cohorts, seat_history, steps
from tests.compare import assert_same_rows


def month(number):
    return date(2025, number, 1)


COHORT_TABLES = {
    "employees": [("E1", None, None, "Sales"), ("E1", None, None, "HR")],
    "subscriptions": [
        ("S1", "E1", cohorts.WATCHED_TOOL, 1, "Cancelled", "2025-01-31"),
        ("S1", "E1", cohorts.WATCHED_TOOL, 1, "Active", "2024-01-02"),
        ("S2", "E1", cohorts.WATCHED_TOOL, 1, "Active", "2023-01-15"),
        (None, "E1", cohorts.WATCHED_TOOL, 1, "Active", "2025-01-15"),
    ],
    "historical_usage_logs": [
        ("S1", "E1", "chat", "2025-01-31", 0),
        ("S2", "E1", "chat", "2025-02-01", 3),
        ("S2", "E1", "chat", "2025-02-01", None),
        ("S1", "E1", "chat", None, 5),
        (None, None, "chat", "2025-06-01", 5),
    ],
}
START_DATE = date(2025, 1, 31)


def test_cohort_starts_at_first_bill_even_without_logins(run):
    rows = run(cohorts.cohort_start, **COHORT_TABLES)
    assert_same_rows(rows, [("E1", "chat", START_DATE), (None, "chat", month(6))])


def test_cohort_activity_uses_calendar_month_offsets(run):
    assert_same_rows(
        run(cohorts.cohort_activity, **COHORT_TABLES),
        [
            ("E1", "chat", START_DATE, *row)
            for row in [
                (START_DATE, 0, 0),
                (month(2), 1, 3),
                (month(2), 1, None),
                (None, None, 5),
            ]
        ],
    )


def test_department_retention_treats_missing_month_as_not_retained(run):
    extended_history = [
        *COHORT_TABLES["historical_usage_logs"],
        ("S9", "E9", "crm", "2025-03-31", 1),
    ]
    rows = run(
        cohorts.department_retention,
        **COHORT_TABLES | {"historical_usage_logs": extended_history}
    )
    assert_same_rows(
        rows,
        [
            ("HR", "chat", 0, 1, 0, 0),
            ("HR", "chat", 1, 1, 1, 100),
            ("HR", "chat", 2, 1, 0, 0),
            (None, "crm", 0, 1, 1, 100),
        ],
    )


def test_cohort_segment_uses_earliest_january_start(run):
    assert_same_rows(
        run(cohorts.cohort_segment, **COHORT_TABLES), [("S1", date(2024, 1, 1))]
    )


def test_segment_flag_does_not_duplicate_rows(run):
    flags_df = run(steps.flag_segment, **COHORT_TABLES)["sub_id", "in_segment"]
    assert_same_rows(
        flags_df, [("S1", True)] * 2 + [("S2", False)] * 2 + [(None, False)]
    )
    assert_same_rows(
        run(cohorts.segment_retention, **COHORT_TABLES),
        [("chat", True, 0, 0, 1, 0), ("chat", False, 1, 1, 2, 50)],
    )


def test_retention_horizon_ends_after_month_eleven(spark, example_dir):
    rows = steps.retention_horizon(spark, example_dir).filter(
        "sub_id IN ('S01', 'S98')"
    )
    assert_same_rows(
        rows["months_active", "login_count"], [(0, 9), (1, 3), (2, 0), (11, 1)]
    )


def test_billing_month_spine_stops_at_twelve_months_or_as_of_date(run):
    start_dates = {
        "S1": "2025-05-31",
        "S2": "2025-07-01",
        "S3": None,
        "S4": "2024-01-31",
    }
    subscriptions = [
        (sub_id, None, "chat", 1, "Cancelled", start)
        for sub_id, start in start_dates.items()
    ]
    assert_same_rows(
        run(seat_history.billing_month_spine, subscriptions=subscriptions),
        [
            ("S1", None, "chat", month(5), 0),
            ("S1", None, "chat", month(6), 1),
            *(("S4", None, "chat", date(2024, n + 1, 1), n) for n in range(12)),
        ],
    )


def test_finds_leading_interior_and_trailing_billing_gaps(run):
    rows = run(
        seat_history.billing_gaps,
        subscriptions=[
            ("S1", "E1", "chat", 1, "Active", "2024-12-20"),
            ("S1", "E1", "chat", 1, "Cancelled", "2024-01-01"),
            ("S2", "E1", "chat", 1, "Active", "2025-07-01"),
        ],
        historical_usage_logs=[
            ("S1", None, None, "2025-02-14"),
            ("S1", None, None, "2025-04-01"),
        ],
    )
    assert_same_rows(
        rows,
        [
            ("S1", date(2024, 12, 1), month(1), 2),
            ("S1", month(3), month(3), 1),
            ("S1", month(5), month(6), 2),
        ],
    )


# Monthly login counts from January to June; None means there is no row for that month.
LOGINS = {
    "S1": [9, 9, 2, 0, -1, 0],
    "S2": [0, 0, 0, None, 0, 0],
    "S3": [None, None, 9, None, 9, 9],
    "S4": [9, 0],
}
MONTHLY_USAGE_TABLES = {
    "subscriptions": [
        ("S1", "E1", "chat", 8, "Active"),
        ("S1", "E1", "chat", 10, "Cancelled"),
    ],
    "historical_usage_logs": [
        ("S1", "E1", "chat", "2025-01-20", 0),
        *(
            (sub_id, "E1", "chat", month(month_number), login_count)
            for sub_id, counts in LOGINS.items()
            for month_number, login_count in enumerate(counts, start=1)
            if login_count is not None
        ),
    ],
}


def test_missing_month_ends_idle_streak(run):
    assert_same_rows(
        run(seat_history.idle_streaks, **MONTHLY_USAGE_TABLES),
        [
            ("S1", "chat", month(4), month(6), 3, 30, True),
            ("S2", "chat", month(1), month(3), 3, None, False),
        ],
    )


def test_waste_trend_reports_monthly_change_and_running_total(run):
    assert_same_rows(
        run(seat_history.monthly_waste_trend, **MONTHLY_USAGE_TABLES),
        [
            ("chat", month(1), 3, 1, 0, 10, 0, None, 0),
            ("chat", month(2), 3, 2, 0, 10, 0, 0, 0),
            ("chat", month(3), 3, 1, 1, 10, 10, 10, 10),
            ("chat", month(4), 1, 1, 0, 10, 10, 0, 20),
            ("chat", month(5), 3, 2, 0, 10, 10, 0, 30),
            ("chat", month(6), 3, 2, 0, 10, 10, 0, 40),
        ],
    )


def test_seat_still_in_use_is_censored_not_lapsed(run):
    assert_same_rows(
        run(seat_history.seat_survival, **MONTHLY_USAGE_TABLES),
        [("chat", 1, 3, 1, 0, 2 / 3), ("chat", 3, 2, 1, 1, 1 / 3)],
    )


def test_tier_transition_counts_and_probabilities(run):
    assert_same_rows(
        run(seat_history.tier_transitions, **MONTHLY_USAGE_TABLES),
        [
            ("chat", "healthy", "healthy", 2, 0.4),
            ("chat", "healthy", "at_risk", 1, 0.2),
            ("chat", "healthy", "zombie", 1, 0.2),
            ("chat", "healthy", "unbilled", 1, 0.2),
            ("chat", "at_risk", "zombie", 1, 1),
            ("chat", "zombie", "zombie", 5, 5 / 7),
            ("chat", "zombie", "unbilled", 2, 2 / 7),
        ],
    )


def test_projected_healthy_seat_count_halves_each_month(run):
    expected = []
    for months_ahead in range(13):
        healthy = 0.5**months_ahead
        at_risk = 0.5 ** (months_ahead + 1) if months_ahead else 0
        seats_by_tier = {
            "healthy": healthy,
            "at_risk": at_risk,
            "zombie": 3 - healthy - at_risk,
        }
        expected += [
            ("chat", months_ahead, *tier_count) for tier_count in seats_by_tier.items()
        ]
    assert_same_rows(
        run(seat_history.tier_projection, **MONTHLY_USAGE_TABLES), expected
    )
