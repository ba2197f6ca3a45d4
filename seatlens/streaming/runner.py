"""Shared streaming helpers for starting queries, deduplicating events and tracking event time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatlens.schemas import to_ddl
from seatlens.sources.scratch import scratch_scope
from seatlens.sources.store import Store, Table

# Duplicate events share a timestamp, so deduplication only needs to check that day's partition.
EVENT_KEY = ["event_id", "login_time"]
BY_LOGIN_DAY = "to_date(login_time)"


def start(
    store: Store,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on each micro-batch, resuming from its checkpoint.

    `every` is the trigger interval, such as '10 minutes'. Without it, the query processes all
    available data and stops. The checkpoint is kept under the store root, next to the tables.
    """

    def commit_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with scratch_scope(), store.atomically():
            process_batch(batch_df)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
    return writer.option(
        "checkpointLocation", f"{store.root}/_streams/{job_name}"
    ).start()


def define_seen_events_table(job_name: str, *string_columns: str) -> Table:
    """Define a job's deduplication table, holding the event key and the given string columns."""
    columns = {"event_id": "bigint", "login_time": "timestamp_ntz"}
    columns |= dict.fromkeys(string_columns, "string")
    return Table(f"{job_name}_events", to_ddl(columns), BY_LOGIN_DAY)


def define_event_time_table(job_name: str) -> Table:
    """Define a single-row table holding a job's event time: the maximum `login_time` seen."""
    return Table(f"{job_name}_clock", "login_time timestamp_ntz")


def advance_event_time(store: Store, table: Table, timestamps: DataFrame) -> Column:
    """Advance the stored event time to the maximum seen, and return it as a scalar subquery."""
    latest = (
        store.read(table).union(timestamps).agg(F.max("login_time").alias("login_time"))
    )
    return store.replace(table, latest.dropna()).scalar()
