"""Merge change feeds into stored tables.

Each batch writes only the keys it changes and commits atomically. Merges are idempotent, so an
interrupted job can safely be rerun.
"""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.operators.feeds import SEAT_FEED, USAGE_FEED, FeedSpec, split_exports
from seatlens.operators.personnel import build_status_periods
from seatlens.plans.tables import (
    SEAT_VERSIONS,
    SUBSCRIPTIONS,
    USAGE_LOGS,
    USAGE_VERSIONS,
)
from seatlens.sources.scratch import materialize, scratch_scope
from seatlens.sources.store import Store, Table, bucket_by

EXPORT_QUARANTINE = Table(
    "export_quarantine",
    "export_id bigint, sub_id string, emp_id string, tool_name string, last_login_date string, "
    "logins_last_30_days string, exported_at timestamp_ntz, reason string",
    "trunc(exported_at, 'month')",
)
EMPLOYEE_CHANGE_LOG = Table(
    "employee_changes",
    "change_id bigint, emp_id string, department string, status string, changed_at timestamp_ntz",
    bucket_by("emp_id"),
)
STATUS_HISTORY = Table(
    "employee_status_history",
    "emp_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, department string, "
    "status string, is_current boolean",
    bucket_by("emp_id"),
)


def split_by_arrival_time(changes: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of changes into `num_batches` equal `received_at` intervals, oldest first."""
    received_at = F.col("received_at")
    min_ts, max_ts = changes.agg(F.min(received_at), F.max(received_at)).first()
    if min_ts is None:
        return
    boundaries = sorted(
        {min_ts + (max_ts - min_ts) * i / num_batches for i in range(num_batches)}
    )
    conditions = [
        received_at >= F.lit(ts.isoformat()).cast("timestamp_ntz") for ts in boundaries
    ]
    for at_or_after_start, at_or_after_end in pairwise([*conditions, F.lit(False)]):
        yield changes.filter(at_or_after_start & ~at_or_after_end)


def append_latest_changes(
    store: Store, version_log: Table, feed: FeedSpec, changes: DataFrame
) -> DataFrame:
    """Append each key's latest change to `version_log` if it is newer than any already logged.

    Returns the appended changes, each with the row it supersedes as `previous`. Deletes are logged
    as tombstones, so a late-arriving older change cannot overwrite or restore a key.
    """
    columns = store.schema(version_log).names
    latest_logged = feed.winners(store.matching(version_log, changes.select(feed.key)))
    previous = latest_logged.select(feed.key, F.struct(columns).alias("previous"))
    is_newer = F.struct(*feed.order) > F.struct(
        *(f"previous.{name}" for name in feed.order)
    )
    candidates = feed.winners(changes).join(previous, feed.key, "left")
    latest_changes = materialize(candidates.filter(F.isnull("previous") | is_newer))
    store.append(version_log, latest_changes.select(columns))
    return latest_changes


def apply_feed(
    store: Store, table: Table, version_log: Table, feed: FeedSpec, changes: DataFrame
) -> None:
    """Merge one feed batch into a stored table, recording the applied changes in `version_log`."""
    with scratch_scope(), store.atomically():
        latest_changes = append_latest_changes(store, version_log, feed, changes)
        store.upsert(
            table,
            feed.rows(latest_changes),
            [feed.key],
            latest_changes.filter(~F.expr(feed.live)),
        )


def merge_seat_changes(store: Store, changes: DataFrame) -> None:
    """Apply a batch of the billing system's inserts, updates and deletes to the subscriptions."""
    apply_feed(store, SUBSCRIPTIONS, SEAT_VERSIONS, SEAT_FEED, changes)


def upsert_usage(store: Store, exports: DataFrame) -> None:
    """Upsert a batch of vendor exports into the usage snapshot, quarantining invalid records."""
    valid, invalid = split_exports(exports)
    with store.atomically():
        store.insert_new(EXPORT_QUARANTINE, invalid, key=USAGE_FEED.order)
        apply_feed(store, USAGE_LOGS, USAGE_VERSIONS, USAGE_FEED, valid)


def merge_employee_changes(store: Store, changes: DataFrame) -> None:
    """Merge a batch of employee changes into the SCD Type 2 status history.

    No-op changes are retained because a late-arriving change can make them significant. Periods
    are recomputed only for employees with new changes.
    """
    with store.atomically():
        new_changes = store.insert_new(
            EMPLOYEE_CHANGE_LOG, changes, key=["emp_id", "change_id"]
        )
        periods = build_status_periods(
            store.matching(EMPLOYEE_CHANGE_LOG, new_changes.select("emp_id"))
        )
        store.upsert(STATUS_HISTORY, periods, key=["emp_id"])
