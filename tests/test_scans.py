"""Tests for Parquet predicate pushdown, column pruning and scanning large tables only once."""

import re

import pytest

from seatlens.queries import cohorts, logins, seat_history, waste


@pytest.fixture
def scans(spark, sample_dir, settings, capsys):
    """Return a function listing (pushed filters, columns read) for a query's scans of a table."""
    settings({"spark.sql.maxMetadataStringLength": "10000"})

    def get_scans(query, table):
        query(spark, sample_dir).explain("formatted")
        scan_pattern = (
            rf"/{table}\.parquet]\n(?:PushedFilters: (.*)\n)?ReadSchema: (.*)"
        )
        matches = re.findall(scan_pattern, capsys.readouterr().out)
        return [(filters, re.findall(r"(\w+):", schema)) for filters, schema in matches]

    return get_scans


def test_rollup_pushes_down_active_filter_and_prunes_pii_columns(scans):
    ((filters, _),) = scans(waste.tool_rollup, "subscriptions")
    ((_, columns),) = scans(waste.tool_rollup, "employees")
    assert "(license_status,Active)" in filters
    assert columns == ["emp_id", "department", "status"]


@pytest.mark.parametrize(
    "query",
    [
        cohorts.cohort_retention,
        cohorts.segment_retention,
        seat_history.monthly_waste_trend,
        seat_history.seat_survival,
    ],
)
def test_main_plan_scans_history_once(scans, query):
    assert len(scans(query, "historical_usage_logs")) == 1


def test_login_month_filter_is_pushed_down(scans):
    ((filters, columns),) = scans(logins.snapshot_login_reconcile, "login_events")
    for predicate in (
        "(outcome,success)",
        "GreaterThanOrEqual(login_time",
        "LessThan(login_time",
    ):
        assert predicate in filters
    assert columns == ["event_id", "sub_id", "login_time", "outcome"]
