"""Streaming alerts for login attempts by terminated employees and for unused seats."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatlens.functions.nulls import present
from seatlens.operators.logins import before, filter_successful_logins
from seatlens.operators.seats import active_seats
from seatlens.operators.skew import as_of_join, distinct_keys, flagged, salted_join
from seatlens.operators.totals import union_by_name
from seatlens.rules import DASHBOARD
from seatlens.sources.scratch import materialize
from seatlens.sources.store import Store, Table
from seatlens.streaming.runner import (
    BY_LOGIN_DAY,
    EVENT_KEY,
    advance_event_time,
    define_event_time_table,
    start,
)
from seatlens.streaming.usage import extend_sessions

TERMINATED_LOGIN_ALERTS = Table(
    "leaver_alerts",
    "event_id bigint, emp_id string, sub_id string, tool_name string, login_time timestamp_ntz, "
    "outcome string, seat_still_paid boolean",
    BY_LOGIN_DAY,
)
ACTIVITY_SESSIONS = Table(
    "spells_of_use",
    "sub_id string, session_start timestamp_ntz, session_end timestamp_ntz",
    "to_date(session_end)",
)
INACTIVITY_ALERTS = Table(
    "inactivity_alerts",
    "sub_id string, last_login timestamp_ntz, alert_at timestamp_ntz",
    "trunc(last_login, 'month')",
)
SEAT_LOGINS = Table(
    "seat_logins", "sub_id string, login_time timestamp_ntz", BY_LOGIN_DAY
)
ACTIVATIONS = Table(
    "seat_activations",
    "change_id bigint, sub_id string, tool_name string, granted_at timestamp_ntz, "
    "first_login timestamp_ntz, activation string",
    "to_date(granted_at)",
)


def monitor_terminated_logins(
    store: Store,
    events: DataFrame,
    employees: DataFrame,
    subscriptions: DataFrame,
    as_of: date,
    every: str | None = None,
) -> StreamingQuery:
    """Record terminated employees' login attempts, of any outcome, in `TERMINATED_LOGIN_ALERTS`.

    `employees` and `subscriptions` are snapshots at `as_of`, so only later attempts are checked.
    """
    terminated = employees.filter(DASHBOARD.is_terminated(F.col("status")))
    terminated_ids = materialize(terminated.select("emp_id").distinct())
    paid_seats = active_seats(subscriptions, DASHBOARD).select("sub_id")
    columns = ["event_id", "emp_id", "sub_id", "tool_name", "login_time", "outcome"]

    def process_batch(batch_df: DataFrame) -> None:
        attempts = materialize(
            salted_join(batch_df, terminated_ids, ["emp_id"], "left_semi").select(
                columns
            )
        )
        # Semi-join on the small set of attempted seats to avoid shuffling all paid seats.
        attempted_seats = distinct_keys(attempts.select("sub_id"))
        still_paid = paid_seats.join(attempted_seats, "sub_id", "left_semi")
        store.insert_new(
            TERMINATED_LOGIN_ALERTS,
            flagged(attempts, still_paid, "seat_still_paid"),
            EVENT_KEY,
        )

    recent_events = events.filter(~before(as_of + timedelta(days=1))).select(columns)
    return start(
        store, TERMINATED_LOGIN_ALERTS.name, recent_events, process_batch, every
    )


def monitor_inactivity(
    store: Store,
    events: DataFrame,
    timeout: timedelta = timedelta(days=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `INACTIVITY_ALERTS` for logins followed by more than `timeout` of inactivity.

    A seat's state is its activity sessions, built with `timeout` as the session gap. An alert
    is raised once event time passes a session's end by more than `timeout`. A late login that
    merges two sessions retracts the alert between them.
    """
    event_time_table = define_event_time_table(INACTIVITY_ALERTS.name)

    def process_batch(batch_df: DataFrame) -> None:
        replaced, sessions = extend_sessions(
            store, ACTIVITY_SESSIONS, batch_df, timeout
        )
        previous_time = store.read(event_time_table)
        event_time = advance_event_time(
            store, event_time_table, sessions.select("session_end")
        )

        def build_alerts(sessions_df: DataFrame) -> DataFrame:
            end = F.col("session_end")
            time_cols = end.alias("last_login"), (end + F.lit(timeout)).alias(
                "alert_at"
            )
            return sessions_df.select("sub_id", *time_cols).filter(
                F.col("alert_at") < event_time
            )

        # Unchanged sessions matter only if they have timed out since the previous event time.
        cutoffs = (F.col(name) - F.lit(timeout) for name in ("login_time", "now"))
        partitions = store.days_between(
            ACTIVITY_SESSIONS, previous_time.withColumn("now", event_time), *cutoffs
        )
        due_alerts = build_alerts(store.read(ACTIVITY_SESSIONS, partitions)).filter(
            F.col("alert_at") >= previous_time.scalar()
        )
        alerts = build_alerts(sessions).union(due_alerts).distinct()
        store.upsert(
            INACTIVITY_ALERTS, alerts, ["sub_id", "last_login"], build_alerts(replaced)
        )

    logins = filter_successful_logins(events, "sub_id").select("sub_id", "login_time")
    return start(store, INACTIVITY_ALERTS.name, logins, process_batch, every)


def monitor_activation(
    store: Store,
    changes: DataFrame,
    events: DataFrame,
    grace_period: timedelta = timedelta(days=14),
    every: str | None = None,
) -> StreamingQuery:
    """Track in `ACTIVATIONS` whether each seat had a login within `grace_period` of its grant.

    Logins are also stored, because a login may arrive before its grant. Only the earliest
    counts, so they do not need to be deduplicated.
    """
    event_time_table = define_event_time_table(ACTIVATIONS.name)
    grants = changes.filter(F.col("change_type") == "insert").select(
        "change_id", "sub_id", "tool_name", F.col("changed_at").alias("granted_at")
    )
    logins = filter_successful_logins(events).select("sub_id", "login_time")

    def get_affected_partitions(new_logins: DataFrame) -> list[str]:
        """Return the partitions whose grants may still be pending or may match a new login."""
        if not store.parts(event_time_table):
            return store.parts(ACTIVATIONS)
        ranges = union_by_name(
            [
                new_logins.withColumn("until", F.col("login_time")),
                store.read(event_time_table),
            ]
        )
        end_date = F.coalesce(F.to_date("until"), F.lit(date.max))
        return store.days_between(
            ACTIVATIONS, ranges, F.col("login_time") - F.lit(grace_period), end_date
        )

    def process_batch(batch_df: DataFrame) -> None:
        batch_grants = materialize(
            batch_df.filter(present("change_id")).select(grants.columns).distinct()
        )
        duplicates = store.matching(
            ACTIVATIONS, batch_grants.select("change_id", "granted_at")
        )
        grace_window = F.col("granted_at"), F.col("granted_at") + F.lit(grace_period)
        stored_logins = store.read(
            SEAT_LOGINS, store.days_between(SEAT_LOGINS, batch_grants, *grace_window)
        )
        new_logins = store.append(
            SEAT_LOGINS, batch_df.filter(present("login_time")).select(logins.columns)
        )
        partitions = get_affected_partitions(new_logins)
        event_time = advance_event_time(
            store, event_time_table, new_logins.select("login_time")
        )

        new_grants = batch_grants.join(duplicates, "change_id", "left_anti")
        affected_grants = union_by_name(
            [store.read(ACTIVATIONS, partitions), new_grants]
        )
        updated = _update_activation_status(
            affected_grants,
            stored_logins.unionByName(new_logins),
            grace_period,
            event_time,
        )
        store.replace_parts(ACTIVATIONS, updated, partitions)

    return start(
        store, ACTIVATIONS.name, union_by_name([grants, logins]), process_batch, every
    )


def _update_activation_status(
    grants: DataFrame, logins: DataFrame, grace_period: timedelta, event_time: Column
) -> DataFrame:
    """Update each grant's `first_login` and `activation` from the given logins."""
    granted_seats = grants.select("sub_id").distinct()
    candidates = salted_join(logins, granted_seats, ["sub_id"], "left_semi").distinct()
    deadline = F.col("granted_at") + F.lit(grace_period)
    qualifying_login = F.when(F.col("login_time") <= deadline, F.col("login_time"))
    status = F.when(present("first_login"), "activated").when(
        deadline < event_time, "unused"
    )
    return (
        as_of_join(
            grants, candidates, "sub_id", "granted_at", "login_time", forward=True
        )
        .withColumn("first_login", F.least("first_login", qualifying_login))
        .withColumn("activation", status.otherwise("pending"))
        .select(grants.columns)
    )
