"""Check that small incremental batches stay cheap regardless of how much data is stored."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seatlens.catalog import get_query_sql
from seatlens.operators import cohorts
from seatlens.plans import retention
from seatlens.plans.tables import SUBSCRIPTIONS
from seatlens.queries import feeds, streams
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table
from tests.compare import assert_matches_sql
from tests.tables import add_file, write_tables

MANY_IDS = range(2000)


def seat_changes(numbers, day):
    return [
        (
            day * 10**4 + n,
            "update",
            f"S{n}",
            "E1",
            "chat",
            day,
            "Active",
            None,
            *july_timestamps(day),
        )
        for n in numbers
    ]


def exports(numbers, day):
    return [
        (
            day * 10**4 + n,
            f"S{n}",
            "E1",
            "chat",
            None,
            str(day),
            july_timestamps(day)[0],
        )
        for n in numbers
    ]


def transfers(numbers, day):
    return [
        (day * 10**4 + n, f"E{n}", f"team {day}", "Active", *july_timestamps(day))
        for n in numbers
    ]


def logins(numbers, day):
    login_time, received_at = july_timestamps(day)
    return [
        (day * 10**4 + n, f"S{n}", "E1", "chat", login_time, "success", received_at)
        for n in numbers
    ]


def july_timestamps(day):
    return (datetime(2025, 6, 30) + timedelta(days=day),) * 2


def stored_rows(store_dir):
    return sum(
        pq.read_metadata(file).num_rows for file in Path(store_dir).rglob("*.parquet")
    )


@pytest.mark.parametrize(
    ("job", "feed", "changes", "rows_each"),
    [
        # Each change is also logged. A transfer or a later login closes one period and opens another.
        (feeds.merge_subscription_changes, "subscription_changes", seat_changes, 2),
        (feeds.upsert_usage_snapshot, "usage_exports", exports, 2),
        (feeds.employee_status_history, "employee_changes", transfers, 3),
        (streams.stream_monthly_usage, "login_events", logins, 2),
        (streams.stream_inactivity_alerts, "login_events", logins, 2),
    ],
)
def test_incremental_batch_writes_only_changed_rows(
    spark, tmp_path, job, feed, changes, rows_each
):
    data_dir = write_tables(tmp_path, **{feed: changes(MANY_IDS, 1)})
    store_dir = str(tmp_path / "store")
    job(spark, data_dir, store_dir=store_dir)
    count_before = stored_rows(store_dir)
    add_file(tmp_path, feed, changes(range(20), 2))
    assert_matches_sql(
        job(spark, data_dir, store_dir=store_dir), data_dir, get_query_sql(job)
    )
    assert stored_rows(store_dir) - count_before in (20 * rows_each, 20 * rows_each + 1)


def test_bucket_count_is_configurable(spark, tmp_path):
    data_dir = write_tables(tmp_path, subscriptions=[(f"S{n}",) for n in MANY_IDS])
    feeds.merge_subscription_changes(
        spark, data_dir, store_dir=str(tmp_path / "store"), buckets=3
    )
    assert Store(spark, str(tmp_path / "store")).parts(SUBSCRIPTIONS) == ["0", "1", "2"]


@pytest.mark.parametrize(
    "job", [streams.stream_login_sessions, streams.stream_rolling_usage]
)
def test_late_login_reads_only_nearby_date_partitions(
    spark, tmp_path, monkeypatch, job
):
    history = [row for day in (-180, -90, 1, 20) for row in logins(range(5), day)]
    data_dir = write_tables(tmp_path, login_events=history)
    store_dir = str(tmp_path / "store")
    job(spark, data_dir, store_dir)
    add_file(tmp_path, "login_events", logins([7], -180))

    days_read = set()
    original_days_between = Store.days_between

    def spy_days_between(*args):
        days_read.update(days := original_days_between(*args))
        return days

    monkeypatch.setattr(Store, "days_between", spy_days_between)
    assert_matches_sql(job(spark, data_dir, store_dir), data_dir, get_query_sql(job))
    assert days_read == {"2025-01-01"}


def test_late_login_merges_into_multi_day_session(spark, tmp_path):
    times = [datetime(2025, 7, 1) + timedelta(minutes=30 * step) for step in range(300)]
    events = [
        (n, "S1", "E1", "chat", time, "success", time)
        for n, time in enumerate([times[1], *times])
    ]
    data_dir = write_tables(tmp_path, login_events=events[1:])
    store_dir = str(tmp_path / "store")
    streams.stream_login_sessions(spark, data_dir, store_dir)
    add_file(tmp_path, "login_events", events[:1])
    sessions_df = streams.stream_login_sessions(spark, data_dir, store_dir)
    assert sessions_df.collect() == [("S1", times[0], times[-1], 301)]


def test_backfill_aggregates_only_affected_members(spark, tmp_path, store, monkeypatch):
    rows = [(None, f"E{n}", "chat", "2025-02-01", 1) for n in MANY_IDS] + [
        (None, "E7", "chat", "2025-01-01", 1)
    ]
    history_df = read_table(
        spark,
        write_tables(tmp_path, historical_usage_logs=rows),
        "historical_usage_logs",
    )
    retention.append_history_load(
        store, 1, history_df.filter("month(billing_month) = 2")
    )

    input_row_counts = []
    original_member_years = cohorts.member_years

    def spy_member_years(df):
        input_row_counts.append(df.count())
        return original_member_years(df)

    monkeypatch.setattr(cohorts, "member_years", spy_member_years)
    retention.append_history_load(
        store, 2, history_df.filter("month(billing_month) = 1")
    )
    assert input_row_counts == [1, 1]
