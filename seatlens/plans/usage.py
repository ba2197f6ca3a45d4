"""Build stored usage tables from login events."""

from datetime import date

from pyspark.sql import DataFrame

from seatlens.operators.logins import build_monthly_history, build_usage_snapshot
from seatlens.operators.sketches import daily_user_sketches
from seatlens.plans.tables import USAGE_HISTORY
from seatlens.sources.scratch import materialize, scratch_scope
from seatlens.sources.store import Store, Table, bucket_by

LOGIN_SNAPSHOT = Table(
    "login_snapshot",
    "sub_id string, emp_id string, tool_name string, last_login_date date, "
    "logins_in_window bigint, tier string",
    bucket_by("sub_id"),
)
DAILY_USERS = Table(
    "daily_users",
    "tool_name string, day date, logins bigint, users binary",
    "trunc(day, 'month')",
)


def rebuild_snapshot(
    store: Store, events: DataFrame, subscriptions: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Rebuild and return the stored snapshot for a lookback window of `days` ending at `as_of`."""
    return store.replace(
        LOGIN_SNAPSHOT, build_usage_snapshot(events, subscriptions, as_of, days)
    )


def close_month(
    store: Store, events: DataFrame, subscriptions: DataFrame, month: date
) -> None:
    """Overwrite one monthly partition of the usage history. No other month is read or written."""
    month_df = build_monthly_history(events, subscriptions, month)
    with store.atomically():
        empty_df = store.read(USAGE_HISTORY, parts=[])
        aligned_df = empty_df.unionByName(month_df, allowMissingColumns=True)
        store.replace_parts(
            USAGE_HISTORY, aligned_df, [month.replace(day=1).isoformat()]
        )


def update_daily_sketches(store: Store, events: DataFrame) -> DataFrame:
    """Store the user sketches for the days in `events`, and return all stored sketches.

    `events` must be complete for each day it covers, because those days are overwritten.
    """
    with scratch_scope():
        sketches = materialize(daily_user_sketches(events))
        store.merge(DAILY_USERS, sketches, replacing=sketches.select("day"))
    return store.read(DAILY_USERS)
