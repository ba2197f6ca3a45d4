"""Usage metrics from the single sign-on (SSO) log.

A login is a successful event. The log may deliver exact duplicates of an event, so logins are
counted by distinct `event_id`. Spark shuffles these distinct counts by event id, which
distributes even the busiest seat across all tasks.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month, time_bucket
from seatlens.functions.nulls import null_as_zero, present
from seatlens.operators.seats import active_seats, get_paid_seats
from seatlens.operators.skew import SLOT, aggregate_by_key
from seatlens.rules import AUDIT
from seatlens.schemas import SEAT_KEY
from seatlens.sources.scratch import materialize

SUCCESS, DENIED = "success", "denied"
OUTCOMES = (SUCCESS, DENIED, "error")


def filter_successful_logins(events: DataFrame, *required_cols: str) -> DataFrame:
    """Return successful events with non-null values in all `required_cols`."""
    return events.filter((F.col("outcome") == SUCCESS) & present(*required_cols))


def before(cutoff_date: Column | date) -> Column:
    """Return a predicate for events before `cutoff_date` that is pushed down to the Parquet scan."""
    return F.col("login_time") < F.lit(cutoff_date).cast("timestamp_ntz")


def count_logins_in_month(events: DataFrame, month: date) -> DataFrame:
    """Return the `login_count` of each seat used in the calendar month containing `month`."""
    in_month = ~before(first_of_month(F.lit(month))) & before(
        first_of_month(F.lit(month), 1)
    )
    logins = filter_successful_logins(events, "sub_id").filter(in_month)
    return aggregate_by_key(
        logins, ["sub_id"], F.count_distinct("event_id").alias("login_count")
    )


def build_monthly_history(
    events: DataFrame, subscriptions: DataFrame, month: date
) -> DataFrame:
    """Build one usage history row per paid seat for a month, with 0 logins for unused seats."""
    return (
        get_paid_seats(subscriptions)
        .join(count_logins_in_month(events, month), "sub_id", "left")
        .select(
            *SEAT_KEY,
            F.lit(month.replace(day=1)).alias("billing_month"),
            null_as_zero("login_count").alias("login_count"),
        )
    )


def build_usage_snapshot(
    events: DataFrame, subscriptions: DataFrame, as_of: date, days: int
) -> DataFrame:
    """Return each paid seat's last login, login count in the `days` ending on `as_of`, and tier."""
    if days < 1:
        raise ValueError(f"days must be at least 1, not {days}")
    end_exclusive = as_of + timedelta(days=1)
    in_window = ~before(end_exclusive - timedelta(days=days))
    usage = aggregate_by_key(
        filter_successful_logins(events, "sub_id").filter(before(end_exclusive)),
        ["sub_id"],
        F.to_date(F.max("login_time")).alias("last_login_date"),
        F.count_distinct(F.when(in_window, F.col("event_id"))).alias("logins"),
    )
    return (
        get_paid_seats(subscriptions)
        .join(usage, "sub_id", "left")
        .select(
            *SEAT_KEY,
            "last_login_date",
            null_as_zero("logins").alias("logins_in_window"),
            AUDIT.usage_tier(null_as_zero("logins")).alias("tier"),
        )
    )


def reconcile_snapshot(
    usage_logs: DataFrame, events: DataFrame, month: date
) -> DataFrame:
    """Reconcile vendor-reported counts with SSO logins for a calendar month, per tool."""
    reported = F.col("logins_last_30_days")
    observed = null_as_zero("login_count")
    snapshot = usage_logs.select("sub_id", "tool_name", reported)
    return (
        snapshot.join(count_logins_in_month(events, month), "sub_id", "left")
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("snapshot_rows"),
            F.count_if(reported.isNull()).alias("unknown_rows"),
            F.count_if(reported == observed).alias("equal_rows"),
            F.count_if(reported < observed).alias("lower_rows"),
            F.count_if(reported > observed).alias("higher_rows"),
            F.count_if((reported == 0) & (observed > 0)).alias("false_zombies"),
        )
    )


def summarize_denied_logins(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return paid seats with denied attempts, flagged `locked_out` if no login followed the last."""
    is_denied = F.col("outcome") == DENIED
    login_time = F.col("login_time")
    seat_stats = aggregate_by_key(
        events.filter(F.col("outcome").isin(SUCCESS, DENIED)),
        ["sub_id"],
        F.count_distinct(F.when(is_denied, F.col("event_id"))).alias("denied_tries"),
        F.max(F.when(is_denied, login_time)).alias("last_denied"),
        F.max(F.when(~is_denied, login_time)).alias("last_login"),
    )
    is_locked_out = F.isnull("last_login") | (
        F.col("last_denied") > F.col("last_login")
    )
    denied_seats = seat_stats.filter(present("last_denied")).withColumn(
        "locked_out", is_locked_out
    )
    return get_paid_seats(subscriptions).join(denied_seats, "sub_id")


def detect_login_anomalies(events: DataFrame, score_threshold: int = 3) -> DataFrame:
    """Find days when a tool's login count is an outlier relative to its median for that weekday.

    The score assumes Poisson counts: (logins - median) / sqrt(median + 1). Days without logins
    are zero-filled, since an outage produces no rows.
    """
    login_date = F.col("login_date")
    daily_counts = materialize(
        filter_successful_logins(events, "tool_name")
        .groupBy("tool_name", F.to_date("login_time").alias("login_date"))
        .agg(F.count_distinct("event_id").alias("logins"))
    )
    date_range = daily_counts.agg(
        F.sequence(F.min(login_date), F.max(login_date))
    ).scalar()
    tools = daily_counts.select("tool_name").distinct().withColumn("days", date_range)
    date_spine = tools.select("tool_name", F.explode("days").alias("login_date"))
    weekday_window = Window.partitionBy("tool_name", F.weekday(login_date))
    deviation = F.col("logins") - F.col("expected")
    variance = F.col("expected") + 1
    return (
        date_spine.join(daily_counts, date_spine.columns, "left")
        .withColumn("logins", null_as_zero("logins"))
        .withColumn("expected", F.median("logins").over(weekday_window))
        .filter(deviation * deviation > score_threshold * score_threshold * variance)
        .withColumn("score", deviation / F.sqrt(variance))
    )


def peak_demand(
    events: DataFrame,
    subscriptions: DataFrame,
    idle_timeout: timedelta = timedelta(minutes=60),
) -> DataFrame:
    """Compute peak concurrent seats per tool, along with the total used and paid seats.

    A seat stays in use for `idle_timeout` after each login. The running count is computed in two
    stages, within short time buckets and then across them, so no task scans all of a tool's rows.
    """
    is_start = F.col("step") > 0
    deltas = (
        _build_usage_intervals(events, idle_timeout)
        .withColumn("step", F.explode(F.lit([1, -1])))
        .withColumn("at", F.when(is_start, F.col("start")).otherwise(F.col("end")))
        .groupBy("tool_name", "at")
        .agg(
            F.sum("step").alias("step"),
            F.count_if(is_start & F.col("is_first")).alias("new_seats"),
        )
    )
    bucket_window = Window.partitionBy("tool_name", "slot").orderBy("at")
    buckets = (
        deltas.withColumn("slot", time_bucket(F.col("at"), SLOT))
        .withColumn("level", F.sum("step").over(bucket_window))
        .groupBy("tool_name", "slot")
        .agg(F.sum("step").alias("step"), *_peak_aggregates())
    )
    bucket_offset = F.sum("step").over(
        Window.partitionBy("tool_name").orderBy("slot")
    ) - F.col("step")
    bucket_peaks = buckets.withColumn("level", bucket_offset + F.col("level"))
    tool_peaks = bucket_peaks.groupBy("tool_name").agg(*_peak_aggregates())
    paid_seat_counts = (
        active_seats(subscriptions)
        .groupBy("tool_name")
        .agg(F.count_distinct("sub_id").alias("paid_seats"))
    )
    return tool_peaks.join(paid_seat_counts, "tool_name", "left").select(
        "tool_name",
        F.col("level").alias("peak_seats"),
        F.col("at").alias("peak_at"),
        F.col("new_seats").alias("used_seats"),
        null_as_zero("paid_seats").alias("paid_seats"),
    )


def build_partial_sessions(logins: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate deduplicated logins into one partial session per seat and `gap`-sized time bucket.

    Logins in the same bucket always belong to the same session, so each seat has at most one row
    per bucket regardless of login volume.
    """
    return (
        logins.groupBy("sub_id", time_bucket(F.col("login_time"), gap).alias("slot"))
        .agg(
            F.min("login_time").alias("session_start"),
            F.max("login_time").alias("session_end"),
            F.count("*").alias("logins"),
        )
        .drop("slot")
    )


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each seat's partial and existing sessions that are at most `gap` apart.

    Each session is derived from the running totals at its last row, in one sorted pass. Most
    sessions are a single row, so grouping by session would also keep nearly all rows in hash tables.
    """
    seat_window = Window.partitionBy("sub_id").orderBy("session_start")
    cumulative_window = seat_window.rowsBetween(Window.unboundedPreceding, 0)
    running_totals = partial_sessions.withColumns(
        {
            "first_start": F.min("session_start").over(cumulative_window),
            "next_start": F.lead("session_start").over(seat_window),
            "reach": F.max("session_end").over(cumulative_window),
            "total": F.sum("logins").over(cumulative_window),
        }
    )
    is_session_end = F.isnull("next_start") | (
        F.col("next_start") > F.col("reach") + F.lit(gap)
    )
    return running_totals.filter(is_session_end).select(
        "sub_id",
        F.coalesce(F.lag("next_start").over(seat_window), "first_start").alias(
            "session_start"
        ),
        F.col("reach").alias("session_end"),
        (F.col("total") - null_as_zero(F.lag("total").over(seat_window))).alias(
            "logins"
        ),
    )


def rolling_usage(daily_logins: DataFrame, window_days: int) -> DataFrame:
    """Count logins, active seats and low-usage seats over `window_days`, per tool and `window_end`.

    `daily_logins` has `logins` per tool, seat and `day`. To avoid copying each row into every
    window, a day's count is added when it enters the window and subtracted when it leaves.
    """
    seat_deltas = (
        daily_logins.withColumn("sign", F.explode(F.lit([1, -1])))
        .withColumn(
            "day",
            F.date_add("day", F.when(F.col("sign") > 0, 0).otherwise(window_days)),
        )
        .groupBy("tool_name", "sub_id", "day")
        .agg(F.sum(F.col("sign") * F.col("logins")).alias("step"))
    )
    seat_window = Window.partitionBy("tool_name", "sub_id").orderBy("day")
    current_count = F.col("in_window")
    previous_count = F.col("in_window") - F.col("step")
    threshold = AUDIT.low_usage_threshold
    tool_deltas = (
        seat_deltas.withColumn("in_window", F.sum("step").over(seat_window))
        .groupBy("tool_name", "day")
        .agg(
            F.sum("step").alias("logins"),
            (F.count_if(current_count > 0) - F.count_if(previous_count > 0)).alias(
                "active_seats"
            ),
            (
                F.count_if(current_count.between(1, threshold))
                - F.count_if(previous_count.between(1, threshold))
            ).alias("low_usage_seats"),
        )
    )
    measures = tool_deltas.columns[2:]
    tool_window = Window.partitionBy("tool_name").orderBy("day")
    return (
        tool_deltas.withColumns(
            {name: F.sum(name).over(tool_window) for name in measures}
        )
        .withColumn("until", F.date_sub(F.lead("day").over(tool_window), 1))
        .filter(F.col("logins") > 0)
        .select(
            "tool_name",
            F.explode(F.sequence("day", "until")).alias("window_end"),
            *measures,
        )
    )


def _build_usage_intervals(events: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Build non-overlapping usage intervals from `start` to `end` for each seat.

    A seat's logins within one `idle_timeout`-sized bucket overlap, so they are combined before
    the shuffle. Each interval is then clipped to start no earlier than the previous one ends.
    """
    intervals = (
        filter_successful_logins(events, "sub_id", "tool_name")
        .groupBy(
            "tool_name",
            "sub_id",
            time_bucket(F.col("login_time"), idle_timeout).alias("slot"),
        )
        .agg(
            F.min("login_time").alias("start"),
            (F.max("login_time") + F.lit(idle_timeout)).alias("end"),
        )
    )
    previous_end = F.lag("end").over(
        Window.partitionBy("tool_name", "sub_id").orderBy("slot")
    )
    return intervals.select(
        "tool_name",
        F.greatest("start", previous_end).alias("start"),
        "end",
        previous_end.isNull().alias("is_first"),
    )


def _peak_aggregates() -> list[Column]:
    """Return aggregates for the peak `level`, its earliest timestamp, and the seats used."""
    return [
        F.max("level").alias("level"),
        F.min_by("at", F.struct(-F.col("level"), "at")).alias("at"),
        F.sum("new_seats").alias("new_seats"),
    ]
