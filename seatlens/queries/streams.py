"""Streaming jobs that process all available files in a data directory and then stop.

Each job returns its stored table. Rerunning a job with the same `store_dir` processes only the
files added since the previous run.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatlens.queries.common import AS_OF, LOGINS_CTE, normalize_text_sql, result
from seatlens.queries.feeds import MERGED_SEATS_CTE
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table, read_tables, stream_table
from seatlens.streaming import alerts, spend, usage


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "login_events")


def stream_login_ingest(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest deduplicated login events, quarantine incomplete ones and count both per day."""
    store = Store.at(spark, store_dir)
    usage.ingest_logins(store, _events(spark, data_dir)).awaitTermination()
    return usage.build_ingestion_report(store)


STREAM_LOGIN_INGEST_SQL = """
SELECT login_time::DATE AS login_date, count(*) FILTER (complete) AS stored_events,
       count(*) FILTER (NOT complete) AS quarantined_events,
       count(*) FILTER (complete AND received_at > login_time + INTERVAL 24 HOUR) AS late_events
FROM (
    SELECT DISTINCT *, sub_id IS NOT NULL AND emp_id IS NOT NULL AND tool_name IS NOT NULL
                       AND (outcome IN ('success', 'denied', 'error')) IS TRUE AS complete
    FROM login_events
) GROUP BY ALL
"""


def stream_monthly_usage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Incrementally update monthly login counts per seat, including the current partial month."""
    store = Store.at(spark, store_dir)
    usage.track_monthly_usage(store, _events(spark, data_dir)).awaitTermination()
    return store.read(usage.MONTHLY_USAGE)


STREAM_MONTHLY_USAGE_SQL = f"""
WITH {LOGINS_CTE}
SELECT sub_id, emp_id, tool_name, date_trunc('month', login_time)::DATE AS billing_month,
       count(*) AS login_count
FROM logins WHERE sub_id IS NOT NULL AND emp_id IS NOT NULL AND tool_name IS NOT NULL GROUP BY ALL
"""


def stream_rolling_usage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count active and low-usage seats per tool over a 30-day window that slides daily."""
    store = Store.at(spark, store_dir)
    usage.track_rolling_usage(store, _events(spark, data_dir)).awaitTermination()
    return store.read(usage.ROLLING_USAGE)


STREAM_ROLLING_USAGE_SQL = f"""
WITH {LOGINS_CTE},
seats AS (
    SELECT tool_name, sub_id, login_time::DATE + later::INT AS window_end, count(*) AS n
    FROM (SELECT *, unnest(range(30)) AS later FROM logins)
    WHERE sub_id IS NOT NULL AND tool_name IS NOT NULL GROUP BY ALL
)
SELECT tool_name, window_end, sum(n)::BIGINT AS logins, count(*) AS active_seats,
       count(*) FILTER (n <= 4) AS low_usage_seats
FROM seats GROUP BY ALL
"""


def stream_login_sessions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Sessionize login events so that repeated logins do not inflate usage."""
    store = Store.at(spark, store_dir)
    usage.track_sessions(store, _events(spark, data_dir)).awaitTermination()
    return store.read(usage.SESSIONS)


STREAM_LOGIN_SESSIONS_SQL = f"""
WITH {LOGINS_CTE},
marked AS (
    SELECT sub_id, login_time, login_time - INTERVAL 30 MINUTE
           > lag(login_time) OVER (PARTITION BY sub_id ORDER BY login_time) AS after_pause
    FROM logins WHERE sub_id IS NOT NULL
),
sessions AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY sub_id ORDER BY login_time) AS k
    FROM marked
)
SELECT sub_id, min(login_time) AS session_start, max(login_time) AS session_end, count(*) AS logins
FROM sessions GROUP BY sub_id, k
"""


def stream_terminated_logins(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    store_dir: str | None = None,
) -> DataFrame:
    """Emit an alert for each login attempt by a terminated employee after the as-of date."""
    store = Store.at(spark, store_dir)
    employees, seats = read_tables(spark, data_dir, "employees", "subscriptions")
    events = _events(spark, data_dir)
    alerts.monitor_terminated_logins(
        store, events, employees, seats, as_of
    ).awaitTermination()
    return store.read(alerts.TERMINATED_LOGIN_ALERTS)


STREAM_TERMINATED_LOGINS_SQL = f"""
SELECT DISTINCT event_id, emp_id, sub_id, tool_name, login_time, outcome,
       (sub_id IN (
           SELECT sub_id FROM subscriptions WHERE {normalize_text_sql("license_status")} = 'active'
       )) IS TRUE AS seat_still_paid
FROM login_events
WHERE login_time >= DATE '2025-07-01'
  AND emp_id IN (SELECT emp_id FROM employees WHERE {normalize_text_sql("status")} = 'terminated')
"""


def stream_inactivity_alerts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a seat is inactive for 30 days after a login."""
    store = Store.at(spark, store_dir)
    alerts.monitor_inactivity(store, _events(spark, data_dir)).awaitTermination()
    return store.read(alerts.INACTIVITY_ALERTS)


STREAM_INACTIVITY_ALERTS_SQL = f"""
WITH {LOGINS_CTE}
SELECT sub_id, login_time AS last_login, login_time + INTERVAL 30 DAY AS alert_at
FROM (SELECT DISTINCT sub_id, login_time FROM logins WHERE sub_id IS NOT NULL)
QUALIFY alert_at < coalesce(lead(login_time) OVER (PARTITION BY sub_id ORDER BY login_time),
                            max(login_time) OVER ())
"""


def stream_seat_activation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Match each newly granted seat to its first login and flag seats unused after 14 days."""
    store = Store.at(spark, store_dir)
    changes = stream_table(spark, data_dir, "subscription_changes")
    alerts.monitor_activation(
        store, changes, _events(spark, data_dir)
    ).awaitTermination()
    return store.read(alerts.ACTIVATIONS)


STREAM_SEAT_ACTIVATION_SQL = f"""
WITH {LOGINS_CTE},
grants AS (
    SELECT DISTINCT change_id, sub_id, tool_name, changed_at AS granted_at, (
        SELECT min(login_time) FROM logins
        WHERE sub_id = change.sub_id
          AND login_time BETWEEN changed_at AND changed_at + INTERVAL 14 DAY) AS first_login
    FROM subscription_changes change WHERE change_type = 'insert'
)
SELECT *,
       CASE WHEN first_login IS NOT NULL THEN 'activated'
            WHEN granted_at + INTERVAL 14 DAY < (SELECT max(login_time) FROM logins) THEN 'unused'
            ELSE 'pending' END AS activation
FROM grants
"""


def stream_active_spend(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update active seat counts and monthly spend per tool from the subscription change stream."""
    store = Store.at(spark, store_dir)
    changes = stream_table(spark, data_dir, "subscription_changes")
    seats = read_table(spark, data_dir, "subscriptions")
    spend.track_spend(store, changes, seats).awaitTermination()
    return result(store.read(spend.ACTIVE_SPEND))


STREAM_ACTIVE_SPEND_SQL = f"""
WITH {MERGED_SEATS_CTE},
both_ends AS (
    SELECT *, 1 AS side FROM merged_seats UNION ALL BY NAME SELECT *, -1 AS side FROM subscriptions
)
SELECT tool_name, count(*) FILTER (side = 1) AS active_seats,
       coalesce(sum(monthly_cost) FILTER (side = 1), 0)::DOUBLE AS monthly_spend,
       sum(side)::BIGINT AS seat_change,
       coalesce(sum(side * monthly_cost), 0)::DOUBLE AS spend_change
FROM both_ends WHERE license_status = 'Active' GROUP BY tool_name
"""


def stream_waste_tiers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Update the dashboard's waste totals per tool and tier from streamed vendor usage exports."""
    store = Store.at(spark, store_dir)
    employees, seats = read_tables(spark, data_dir, "employees", "subscriptions")
    exports = stream_table(spark, data_dir, "usage_exports")
    spend.track_waste(store, exports, employees, seats).awaitTermination()
    return result(spend.read_waste_summary(store))


STREAM_WASTE_TIERS_SQL = f"""
WITH counts AS (
    SELECT sub_id, TRY_CAST(logins_last_30_days AS BIGINT) AS n FROM usage_exports
    WHERE regexp_full_match(logins_last_30_days, ' *[0-9]{{1,18}} *')
    QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY exported_at DESC, export_id DESC) = 1
)
SELECT tool_name,
       CASE WHEN {normalize_text_sql("status")} = 'terminated' THEN 'Terminated Employee'
            WHEN n = 0 THEN 'Zombie License'
            WHEN n <= 4 THEN 'At-Risk License' END AS waste_category,
       count(*) AS unused_license_count, sum(monthly_cost)::DOUBLE AS total_monthly_waste
FROM subscriptions JOIN counts USING (sub_id) JOIN employees USING (emp_id)
WHERE {normalize_text_sql("license_status")} = 'active' AND waste_category IS NOT NULL GROUP BY ALL
"""
