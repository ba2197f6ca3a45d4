"""Tests for login event and change feed queries, using hand-calculated expected results."""

from datetime import date, datetime, timedelta

import pytest

from seatlens.queries import feeds, logins, people, quality
from tests.compare import assert_same_rows

at = datetime.fromisoformat


def make_login_events(*attempts):
    """Build E1's chat login events from (sub_id, time[, outcome]), duplicating the first."""
    rows = [
        (
            event_id,
            sub_id,
            "E1",
            "chat",
            event_time,
            *(outcome or ["success"]),
            event_time,
        )
        for event_id, (sub_id, event_time, *outcome) in enumerate(attempts)
    ]
    return [rows[0], *rows]


def moves(*changes):
    """Each (person, department, status, time) as a personnel change, numbered in order."""
    return [
        (change_id, *change, change[-1]) for change_id, change in enumerate(changes)
    ]


def test_peak_demand_releases_seat_after_exactly_one_hour(run):
    rows = run(
        logins.peak_seat_demand,
        login_events=make_login_events(
            ("S1", "2025-06-01T09:00"),
            ("S2", "2025-06-01T10:00"),
            ("S2", "2025-06-01T10:50"),
            ("S4", "2025-06-01T10:55", "denied"),
            ("S3", "2025-06-01T11:49"),
            ("S1", "2025-06-02T09:00"),
            ("S2", "2025-06-02T09:00"),
        ),
        subscriptions=[("S1", "E1", "chat", 8, "Active")] * 2
        + [("S2", "E1", "chat", 8, "Cancelled")],
    )
    assert_same_rows(rows, [("chat", 2, at("2025-06-01T11:49"), 3, 1)])


def test_reconciles_vendor_counts_with_june_login_events(run):
    rows = run(
        logins.snapshot_login_reconcile,
        login_events=make_login_events(
            ("S1", "2025-06-01"), ("S1", "2025-07-01"), ("S1", "2025-06-09", "denied")
        ),
        usage_logs=[
            (sub_id, "E1", "chat", None, count)
            for sub_id, count in [
                ("S1", 0),
                ("S1", -1),
                ("S1", 1),
                ("S1", 2),
                ("S1", None),
                (None, 0),
            ]
        ],
    )
    assert_same_rows(rows, [("chat", 6, 1, 2, 2, 1, 1)])


def test_denied_seat_is_locked_out_until_next_successful_login(run):
    rows = run(
        logins.denied_seats,
        login_events=make_login_events(
            ("S1", "2025-06-02", "denied"),
            ("S2", "2025-06-02", "denied"),
            ("S2", "2025-06-03"),
        ),
        subscriptions=[
            ("S1", "E1", "chat", 8, "Active"),
            ("S2", "E1", "chat", None, "Active"),
        ],
    )
    assert_same_rows(
        rows,
        [
            ("S1", "E1", "chat", 8, 1, at("2025-06-02"), None, True),
            ("S2", "E1", "chat", 0, 1, at("2025-06-02"), at("2025-06-03"), False),
        ],
    )


def test_anomalies_include_zero_login_day_and_exclude_score_of_exactly_three(run):
    monday_counts = [15, 0, 15, 27, 15]
    timestamps = [
        at("2025-06-02") + timedelta(weeks=week)
        for week, n in enumerate(monday_counts)
        for _ in range(n)
    ]
    rows = run(
        logins.login_anomalies,
        login_events=make_login_events(*(("S1", ts) for ts in timestamps)),
    )
    assert_same_rows(rows, [("chat", date(2025, 6, 9), 0, 15, -3.75)])


def test_feed_delays_use_calendar_days_and_count_duplicates_separately(run):
    late_event = (
        9,
        "S1",
        "E1",
        "chat",
        "2025-06-01T23:59",
        "success",
        "2025-06-02T00:01",
    )
    rows = run(
        quality.feed_delays,
        login_events=[*make_login_events(("S1", "2025-06-01")), late_event],
    )
    assert_same_rows(
        rows, [("login_events", 0, 1, 1, 0.5), ("login_events", 1, 1, 0, 1)]
    )


def test_counts_logins_between_termination_and_rehire(run):
    timestamps = [
        "2025-06-01T12:00",
        "2025-06-01T11:59",
        "2025-06-03T00:01",
        "2025-06-10T00:00",
    ]
    rows = run(
        people.logins_after_termination,
        login_events=make_login_events(*(("S1", ts) for ts in timestamps)),
        employee_changes=moves(
            ("E1", "Sales", "Active", timestamps[0]),
            ("E1", "Sales", " TERMINATED", timestamps[0]),
            ("E1", "Sales", "Active", timestamps[3]),
        ),
    )
    assert_same_rows(
        rows,
        [("E1", at(timestamps[0]), "chat", 2, at(timestamps[0]), at(timestamps[2]), 2)],
    )


def test_counts_billing_from_month_after_termination(run):
    rows = run(
        people.billing_after_termination,
        employee_changes=moves(
            *(
                (emp_id, "Sales", "Terminated", "2025-01-02")
                for emp_id in ("E1", "E2", "E3", "E4")
            ),
            ("E4", "Sales", "Active", "2025-02-01"),
        ),
        subscriptions=[("S1", "E1", "chat", 8, "Cancelled")],
        historical_usage_logs=[
            ("S1", "E1", "chat", "2025-02-01"),
            ("S1", "E1", "chat", "2025-02-15"),
            ("S2", "E2", "chat", "2025-05-01"),
            ("S3", "E3", "chat", "2025-01-31"),
            ("S4", "E4", "chat", "2025-05-01"),
        ],
    )
    assert_same_rows(rows, [("Sales", 3, 2, 2, 8, 2.5)])


def test_chargeback_is_prorated_by_days_in_each_department(run):
    rows = run(
        people.department_chargeback,
        employee_changes=moves(
            ("E1", "HR", "Active", "2025-06-06T23:59"),
            ("E1", "Sales", "Active", "2025-06-06T23:59"),
            ("E1", "Sales", " terminated", "2025-06-21T00:00"),
        )
        * 2,
        subscriptions=[
            ("S1", "E1", "chat", 30, "Active"),
            ("S1", "E1", "chat", 60, "Cancelled"),
        ],
        historical_usage_logs=[
            ("S1", "E1", "chat", "2025-06-01", 0),
            ("S1", "E2", "chat", "2025-06-15", None),
            ("S1", "E1", "chat", "2025-07-01", 3),
            ("S2", None, "chat", "2025-06-01", None),
        ],
    )
    assert_same_rows(
        rows,
        [
            (date(2025, 6, 1), None, 5 + 30, 10, 0, 10),
            (date(2025, 6, 1), "Sales", 25, 50, 20, 30),
            (date(2025, 7, 1), "Sales", 31, 60, 60, 0),
        ],
    )


JULY_TABLES = {
    "employees": [
        ("E1", None, None, "Sales", "Active"),
        ("E2", None, None, "Sales", "Active"),
    ],
    "subscriptions": [
        ("S1", "E1", "chat", 31, "Active"),
        ("S2", "E1", "crm", 62, "Active"),
        ("S3", "E2", "wiki", 93, "Active"),
    ],
    "usage_logs": [
        ("S1", "E1", "chat", None, 0),
        ("S2", "E1", "crm", None, 4),
        ("S3", "E2", "wiki", None, 9),
    ],
    "subscription_changes": [
        (
            1,
            "delete",
            "S1",
            None,
            None,
            None,
            None,
            None,
            "2025-07-16T00:00",
            "2025-07-01",
        ),
        (
            3,
            "update",
            "S2",
            "E1",
            "crm",
            124,
            "Active",
            None,
            "2025-07-10T23:59",
            "2025-07-30",
        ),
        (
            2,
            "update",
            "S2",
            "E1",
            "crm",
            62,
            "Cancelled",
            None,
            "2025-07-10T23:59",
            "2025-07-31",
        ),
    ],
    "employee_changes": moves(("E2", "Sales", "Terminated", "2025-07-15T23:59")),
    "usage_exports": [
        (1, "S2", "E1", "crm", None, "20", "2025-07-20"),
        (2, "S2", "E1", "crm", None, "n/a", "2025-07-21"),
    ],
}


def test_prorated_spend_uses_end_of_day_state(run):
    assert_same_rows(
        run(feeds.prorated_spend, **JULY_TABLES),
        [("chat", 15, 15), ("crm", 31, 9 * 2 + 22 * 4), ("wiki", 31, 93)],
    )


def test_audit_as_of_applies_changes_effective_by_end_of_day(run):
    assert_same_rows(
        run(feeds.audit_as_of, **JULY_TABLES),
        [("crm", 1, 124, 1488), ("wiki", 1, 93, 1116), ("chat", 1, 31, 372)],
    )


def test_audit_as_of_rejects_date_before_extract(spark, example_dir):
    assert feeds.audit_as_of(spark, example_dir, date(2025, 6, 30)).count() == 3
    with pytest.raises(ValueError, match="extracted on 2025-06-30"):
        feeds.audit_as_of(spark, example_dir, date(2025, 6, 29))


def test_audit_diff_reports_resolved_and_new_waste(run):
    assert_same_rows(
        run(feeds.audit_run_diff, **JULY_TABLES),
        [
            ("zombie", "absent", 1, 31, 0),
            ("at_risk", "healthy", 1, 62, 124),
            ("healthy", "terminated", 1, 93, 93),
        ],
    )
