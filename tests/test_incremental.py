"""Streaming and merge results are independent of batching, arrival order and restarts."""

import os
import random
from datetime import date, timedelta
from pathlib import Path

import pytest

from seatlens.catalog import get_query_sql
from seatlens.plans import merges
from seatlens.plans.tables import USAGE_HISTORY
from seatlens.queries import feeds, logins, streams
from seatlens.sources.store import Store
from seatlens.sources.tables import stream_table
from seatlens.streaming import usage
from tests.compare import assert_matches_sql, assert_same_rows
from tests.sessions import run_checks_concurrently
from tests.tables import add_file, generate_edge_case_tables, write_tables

FEEDS = ["login_events", "subscription_changes", "employee_changes", "usage_exports"]

JOBS = [
    feeds.merge_subscription_changes,
    feeds.upsert_usage_snapshot,
    feeds.employee_status_history,
    logins.close_billing_month,
    logins.usage_snapshot_from_logins,
    streams.stream_login_ingest,
    streams.stream_monthly_usage,
    streams.stream_rolling_usage,
    streams.stream_login_sessions,
    streams.stream_terminated_logins,
    streams.stream_inactivity_alerts,
    streams.stream_seat_activation,
    streams.stream_active_spend,
    streams.stream_waste_tiers,
]


def login(event_id, sub_id, login_time, outcome="success"):
    return event_id, sub_id, "E1", "chat", login_time, outcome, login_time


def shuffled_and_then_all_again(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=2)
    data_dir = tmp_path / "data"
    write_tables(
        data_dir, **{name: rows for name, rows in tables.items() if name not in FEEDS}
    )
    for batch_slice in (slice(0, None, 2), slice(1, None, 4), slice(None)):
        for name in FEEDS:
            add_file(data_dir, name, tables[name][batch_slice])
        result_df = job(spark, str(data_dir), store_dir=str(tmp_path / "store"))
        assert_matches_sql(result_df, str(data_dir), get_query_sql(job))


def in_time_order_and_then_a_few_late(spark, tmp_path, job):
    tables = generate_edge_case_tables(seed=3)
    data_dir = tmp_path / "data"
    events = sorted(set(tables["login_events"]), key=lambda event: (event[4], event[0]))
    late = random.Random(3).sample(events[300:700], 25)
    on_time = [event for event in events if event not in late]
    write_tables(data_dir, subscription_changes=tables["subscription_changes"])
    for batch in (on_time[:500], on_time[500:750], on_time[750:], late):
        add_file(data_dir, "login_events", batch)
        result_df = job(spark, str(data_dir), store_dir=str(tmp_path / "store"))
        assert_matches_sql(result_df, str(data_dir), get_query_sql(job))


CASES = [
    *((shuffled_and_then_all_again, job) for job in JOBS),
    (in_time_order_and_then_a_few_late, streams.stream_rolling_usage),
    (in_time_order_and_then_a_few_late, streams.stream_login_sessions),
    (in_time_order_and_then_a_few_late, streams.stream_inactivity_alerts),
    (in_time_order_and_then_a_few_late, streams.stream_seat_activation),
]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    def check(deliver, job):
        deliver(spark, tmp_path_factory.mktemp(job.__name__), job)

    return run_checks_concurrently(request, check)


@pytest.mark.parametrize(("deliver", "job"), CASES)
def test_output_matches_reference_sql_after_each_batch(outcomes, deliver, job):
    outcomes[deliver, job].result()


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_crash_recovery_is_exactly_once(
    spark, odd_dir, tmp_path, monkeypatch, published
):
    original_publish = Store._publish

    def simulate_crash(store, manifest):
        if published:
            original_publish(store, manifest)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setattr(Store, "_publish", simulate_crash)
        streams.stream_monthly_usage(spark, odd_dir, str(tmp_path))
    assert Store(spark, str(tmp_path)).has(usage.MONTHLY_USAGE) == published
    resumed_df = streams.stream_monthly_usage(spark, odd_dir, str(tmp_path))
    assert_matches_sql(resumed_df, odd_dir, streams.STREAM_MONTHLY_USAGE_SQL)


def test_backlog_is_split_into_micro_batches(spark, tmp_path, store):
    for event_id, time in enumerate(
        ["2025-07-01T23:40", "2025-07-02T00:40", "2025-07-02T00:10"]
    ):
        add_file(tmp_path, "login_events", [login(event_id, "S1", time)])
    events = stream_table(spark, str(tmp_path), "login_events", batch_bytes=1)
    query = usage.track_sessions(store, events)
    query.awaitTermination()
    assert query.lastProgress["batchId"] == 2
    (session,) = store.read(usage.SESSIONS).collect()
    assert (session.session_end - session.session_start, session.logins) == (
        timedelta(hours=1),
        3,
    )


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path, store):
    write_tables(tmp_path / "live")
    add_file(tmp_path / "staged", "login_events", [login(1, "S1", "2025-07-01T10:00")])
    events = stream_table(spark, str(tmp_path / "live"), "login_events")
    query = usage.track_monthly_usage(store, events, every="100 milliseconds")
    try:
        query.processAllAvailable()
        (file,) = (tmp_path / "staged" / "login_events.parquet").iterdir()
        file.rename(tmp_path / "live" / "login_events.parquet" / file.name)
        query.processAllAvailable()
    finally:
        query.stop()
    assert store.read(usage.MONTHLY_USAGE).collect() == [
        ("S1", "E1", "chat", date(2025, 7, 1), 1)
    ]


def test_new_file_with_old_mtime_is_ingested(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "live", login_events=[login(1, "S1", "2025-07-01")]
    )
    streams.stream_monthly_usage(spark, data_dir, str(tmp_path / "store"))
    add_file(tmp_path / "archive", "login_events", [login(2, "S1", "2025-07-02")])
    (file,) = (tmp_path / "archive" / "login_events.parquet").iterdir()
    os.utime(file, (1e9, 1e9))
    file.rename(Path(data_dir, "login_events.parquet", file.name))
    counts = streams.stream_monthly_usage(spark, data_dir, str(tmp_path / "store"))
    assert counts.first().login_count == 2


def test_late_login_retracts_inactivity_alert(spark, tmp_path):
    events = [login(1, "S1", "2025-05-01"), login(2, "S1", "2025-06-30")]
    data_dir = write_tables(tmp_path, login_events=events)
    store_dir = str(tmp_path / "store")
    assert streams.stream_inactivity_alerts(spark, data_dir, store_dir).count() == 1
    add_file(tmp_path, "login_events", [login(3, "S1", "2025-05-31")])
    assert streams.stream_inactivity_alerts(spark, data_dir, store_dir).isEmpty()


def test_stale_update_does_not_restore_deleted_seat(spark, tmp_path):
    seat = ("S1", "E1", "chat", 8, "Active", None)
    deletion = (2, "delete", "S1", *[None] * 5, "2025-07-09", "2025-07-09")
    data_dir = write_tables(
        tmp_path, subscriptions=[seat], subscription_changes=[deletion]
    )
    store = Store(spark, str(tmp_path / "store"))
    assert feeds.merge_subscription_changes(
        spark, data_dir, store_dir=str(store.root)
    ).isEmpty()
    late_dir = write_tables(
        tmp_path / "late",
        subscription_changes=[(1, "update", *seat, "2025-07-02", "2025-07-20")],
    )
    assert feeds.merge_subscription_changes(
        spark, late_dir, store_dir=str(store.root)
    ).isEmpty()


def test_invalid_rows_are_quarantined_once_with_reason(spark, tmp_path):
    exports = [
        (1, None, "E1", "chat", None, "3", "2025-07-01"),
        (2, "S1", "E1", "chat", None, "n/a", "2025-07-01"),
        (3, "S1", "E1", "chat", "never", "3", "2025-07-01"),
    ]
    events = [login(1, None, "2025-07-01"), login(2, "S1", "2025-07-01", outcome="OK")]
    data_dir = write_tables(
        tmp_path, usage_exports=exports * 2, login_events=events * 2
    )
    store_dir = str(tmp_path / "store")
    for _ in range(2):
        assert feeds.upsert_usage_snapshot(spark, data_dir, store_dir).isEmpty()
        streams.stream_login_ingest(spark, data_dir, store_dir)
    store = Store(spark, store_dir)
    assert_same_rows(
        store.read(merges.EXPORT_QUARANTINE)["export_id", "reason"],
        [(1, "missing_key"), (2, "unreadable_count"), (3, "unreadable_date")],
    )
    assert_same_rows(
        store.read(usage.LOGIN_QUARANTINE)["event_id", "reason"],
        [(1, "no sub_id"), (2, "unknown outcome")],
    )


def test_close_billing_month_rewrites_only_target_partition(spark, odd_dir, tmp_path):
    def close_month():
        logins.close_billing_month(spark, odd_dir, store_dir=str(tmp_path))
        return set(Store(spark, str(tmp_path)).read(USAGE_HISTORY).inputFiles())

    assert {Path(file).parent.name for file in close_month() ^ close_month()} == {
        "_part=2025-07-01"
    }


def test_usage_snapshot_requires_at_least_one_day(spark, odd_dir):
    with pytest.raises(ValueError, match="at least 1"):
        logins.usage_snapshot_from_logins(spark, odd_dir, days=0)
