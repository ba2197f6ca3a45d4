"""Usage tables updated incrementally from the login event stream."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatlens.functions.dates import first_of_month
from seatlens.operators.logins import (
    OUTCOMES,
    build_partial_sessions,
    merge_sessions,
    rolling_usage,
    filter_successful_logins,
)
from seatlens.operators.skew import aggregate_by_key
from seatlens.operators.totals import apply_deltas, union_by_name
from seatlens.plans.tables import USAGE_HISTORY
from seatlens.schemas import SEAT_KEY
from seatlens.sources.scratch import materialize
from seatlens.sources.store import Store, Table
from seatlens.streaming.runner import (
    BY_LOGIN_DAY,
    EVENT_KEY,
    define_seen_events_table,
    start,
)

EVENT_SCHEMA = (
    "event_id bigint, sub_id string, emp_id string, tool_name string, login_time timestamp_ntz, "
    "outcome string, received_at timestamp_ntz"
)
LOGINS = Table("login_events", EVENT_SCHEMA, BY_LOGIN_DAY)
LOGIN_QUARANTINE = Table(
    "login_quarantine", f"{EVENT_SCHEMA}, reason string", "trunc(login_time, 'month')"
)
MONTHLY_USAGE = Table("monthly_usage", USAGE_HISTORY.columns, "billing_month")
SEAT_DAYS = Table(
    "seat_days", "tool_name string, sub_id string, day date, logins bigint", "day"
)
ROLLING_USAGE = Table(
    "rolling_usage",
    "tool_name string, window_end date, logins bigint, active_seats bigint, low_usage_seats bigint",
)
# Sessions are partitioned by end date. The few that exceed a day go to the default partition, so
# a late login only needs to scan that partition and the neighboring days.
MAX_REGULAR_SESSION_DURATION = timedelta(days=1)
SESSIONS = Table(
    "login_sessions",
    "sub_id string, session_start timestamp_ntz, session_end timestamp_ntz, logins bigint",
    f"CASE WHEN session_end <= session_start + INTERVAL {MAX_REGULAR_SESSION_DURATION.days} DAY "
    "THEN to_date(session_end) END",
)
SESSION_KEY = ["sub_id", "session_start", "session_end"]


def ingest_logins(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Deduplicate events, writing valid ones to `LOGINS` and the rest to `LOGIN_QUARANTINE`."""
    reason = F.coalesce(
        *(F.when(F.isnull(name), f"no {name}") for name in (*SEAT_KEY, "outcome")),
        F.when(~F.col("outcome").isin(*OUTCOMES), "unknown outcome"),
    )

    def process_batch(batch_df: DataFrame) -> None:
        invalid_events = batch_df.filter(reason.isNotNull()).withColumn(
            "reason", reason
        )
        store.insert_new(LOGINS, batch_df.filter(reason.isNull()), EVENT_KEY)
        store.insert_new(LOGIN_QUARANTINE, invalid_events, EVENT_KEY)

    return start(store, LOGINS.name, events, process_batch, every)


def build_ingestion_report(
    store: Store, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count valid, quarantined and late-arriving valid events per login date."""
    is_valid = F.isnull("reason")
    is_late = F.col("received_at") > F.col("login_time") + F.lit(late_after)
    events = union_by_name([store.read(LOGINS), store.read(LOGIN_QUARANTINE)])
    return events.groupBy(F.to_date("login_time").alias("login_date")).agg(
        F.count_if(is_valid).alias("stored_events"),
        F.count_if(~is_valid).alias("quarantined_events"),
        F.count_if(is_valid & is_late).alias("late_events"),
    )


def track_monthly_usage(
    store: Store, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain monthly login counts per seat in `MONTHLY_USAGE`, including late logins."""
    seen_table = define_seen_events_table(MONTHLY_USAGE.name, *SEAT_KEY)
    key = [*SEAT_KEY, "billing_month"]

    def process_batch(batch_df: DataFrame) -> None:
        new_counts = materialize(
            store.insert_new(seen_table, batch_df, EVENT_KEY)
            .withColumn("billing_month", first_of_month(F.to_date("login_time")))
            .groupBy(key)
            .agg(F.count("*").alias("login_count"))
        )
        combined = store.matching(MONTHLY_USAGE, new_counts.select(key)).unionByName(
            new_counts
        )
        updated_counts = combined.groupBy(key).agg(
            F.sum("login_count").alias("login_count")
        )
        store.upsert(MONTHLY_USAGE, updated_counts, key)

    logins = filter_successful_logins(events, *SEAT_KEY).select(*EVENT_KEY, *SEAT_KEY)
    return start(store, MONTHLY_USAGE.name, logins, process_batch, every)


def track_rolling_usage(
    store: Store, events: DataFrame, window_days: int = 30, every: str | None = None
) -> StreamingQuery:
    """Maintain active and low-usage seat counts per tool and sliding window in `ROLLING_USAGE`.

    Each batch retracts its seats' previous contributions to affected windows and adds the new ones.
    """
    seat_key = ["tool_name", "sub_id"]
    seen_table = define_seen_events_table(ROLLING_USAGE.name, *seat_key)
    lower_bound = F.date_sub("day", window_days - 1)
    upper_bound = F.date_add("day", window_days - 1)

    def process_batch(batch_df: DataFrame) -> None:
        new_counts = materialize(
            store.insert_new(seen_table, batch_df, EVENT_KEY)
            .groupBy(*seat_key, F.to_date("login_time").alias("day"))
            .agg(F.count("*").alias("logins"))
        )
        partitions = store.days_between(SEAT_DAYS, new_counts, lower_bound, upper_bound)
        existing_counts = materialize(
            store.read(SEAT_DAYS, partitions)
            .join(
                _get_affected_time_ranges(
                    new_counts, seat_key, lower_bound, upper_bound
                ),
                seat_key,
            )
            .filter(F.col("day").between(F.col("since"), F.col("until")))
            .select(new_counts.columns)
        )
        store.append(SEAT_DAYS, new_counts)
        store.replace(
            ROLLING_USAGE,
            apply_deltas(
                store.read(ROLLING_USAGE),
                ["tool_name", "window_end"],
                plus=rolling_usage(
                    existing_counts.unionByName(new_counts), window_days
                ),
                minus=rolling_usage(existing_counts, window_days),
            ),
        )

    logins = filter_successful_logins(events, *seat_key).select(*EVENT_KEY, *seat_key)
    return start(store, ROLLING_USAGE.name, logins, process_batch, every)


def track_sessions(
    store: Store,
    events: DataFrame,
    gap: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Sessionize logins per seat into `SESSIONS`. A late login can extend or merge sessions."""
    seen_table = define_seen_events_table(SESSIONS.name, "sub_id")

    def process_batch(batch_df: DataFrame) -> None:
        new_logins = store.insert_new(seen_table, batch_df, EVENT_KEY)
        extend_sessions(
            store, SESSIONS, new_logins, gap, longest=MAX_REGULAR_SESSION_DURATION
        )

    logins = filter_successful_logins(events, "sub_id").select(*EVENT_KEY, "sub_id")
    return start(store, SESSIONS.name, logins, process_batch, every)


def extend_sessions(
    store: Store,
    table: Table,
    logins: DataFrame,
    gap: timedelta,
    longest: timedelta | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Merge logins into stored sessions, and return the replaced sessions and their replacements.

    The table is partitioned by end date; sessions exceeding `longest` use the default partition.
    """
    session_start = F.col("session_start")
    session_end = F.col("session_end")
    lower_bound = session_start - F.lit(gap)
    upper_bound = session_end + F.lit(gap)
    new_sessions = materialize(build_partial_sessions(logins, gap))
    latest_end = upper_bound + F.lit(longest) if longest else F.lit(date.max)
    affected = materialize(
        store.read(
            table, store.days_between(table, new_sessions, lower_bound, latest_end)
        )
        .join(
            _get_affected_time_ranges(
                new_sessions, ["sub_id"], lower_bound, upper_bound
            ),
            "sub_id",
        )
        .filter((session_end >= F.col("since")) & (session_start <= F.col("until")))
        .drop("since", "until")
    )
    merged = merge_sessions(union_by_name([affected, new_sessions]), gap).select(
        affected.columns
    )
    return affected, store.upsert(table, merged, SESSION_KEY, deleting=affected)


def _get_affected_time_ranges(
    df: DataFrame, keys: list[str], lower_bound: Column, upper_bound: Column
) -> DataFrame:
    """Return the time range (`since`, `until`) that each key's new rows can affect."""
    return aggregate_by_key(
        df, keys, F.min(lower_bound).alias("since"), F.max(upper_bound).alias("until")
    )
