"""Seat usage queries based on login events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month
from seatlens.functions.nulls import total
from seatlens.operators import logins
from seatlens.plans import usage
from seatlens.plans.tables import USAGE_HISTORY
from seatlens.queries.common import (
    AS_OF,
    FEED_MONTH,
    PAID_SEATS_CTE,
    LOGINS_CTE,
    result,
    read_usage_history,
)
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table, read_tables


def _read_events_and_seats(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "login_events", "subscriptions")


def usage_snapshot_from_logins(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    days: int = 45,
    store_dir: str | None = None,
) -> DataFrame:
    """Build and store a usage snapshot from raw logins in a lookback window, and tier each seat."""
    events, seats = _read_events_and_seats(spark, data_dir)
    return usage.rebuild_snapshot(
        Store.at(spark, store_dir), events, seats, as_of, days
    )


USAGE_SNAPSHOT_FROM_LOGINS_SQL = f"""
WITH {PAID_SEATS_CTE}, {LOGINS_CTE},
days AS (SELECT sub_id, login_time::DATE AS d FROM logins WHERE d <= DATE '2025-06-30')
SELECT sub_id, emp_id, tool_name, max(d) AS last_login_date,
       count(*) FILTER (d >= DATE '2025-05-17') AS logins_in_window,
       CASE WHEN logins_in_window = 0 THEN 'zombie' WHEN logins_in_window <= 4 THEN 'at_risk'
            ELSE 'healthy' END AS tier
FROM held LEFT JOIN days USING (sub_id) GROUP BY sub_id, emp_id, tool_name
"""


def close_billing_month(
    spark: SparkSession,
    data_dir: str,
    month: date = FEED_MONTH,
    store_dir: str | None = None,
) -> DataFrame:
    """Add a completed month to the stored usage history and return totals by tool and month."""
    store = Store.at(spark, store_dir)
    store.seed(USAGE_HISTORY, read_usage_history(spark, data_dir))
    usage.close_month(store, *_read_events_and_seats(spark, data_dir), month)
    billing_month = first_of_month(F.col("billing_month")).alias("billing_month")
    return (
        store.read(USAGE_HISTORY)
        .groupBy("tool_name", billing_month)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("login_count") == 0).alias("idle_rows"),
            total("login_count").alias("total_logins"),
        )
    )


CLOSE_BILLING_MONTH_SQL = f"""
WITH {PAID_SEATS_CTE}, {LOGINS_CTE},
history AS (
    SELECT tool_name, date_trunc('month', billing_month)::DATE AS m, login_count
    FROM historical_usage_logs WHERE m IS DISTINCT FROM DATE '2025-07-01'
    UNION ALL
    SELECT tool_name, DATE '2025-07-01', (
        SELECT count(*) FROM logins
        WHERE sub_id = held.sub_id AND date_trunc('month', login_time) = DATE '2025-07-01')
    FROM held
)
SELECT tool_name, m AS billing_month, count(*) AS row_count,
       count(*) FILTER (login_count = 0) AS idle_rows,
       coalesce(sum(login_count), 0)::BIGINT AS total_logins
FROM history GROUP BY ALL
"""


def snapshot_login_reconcile(
    spark: SparkSession, data_dir: str, month: date = AS_OF
) -> DataFrame:
    """Reconcile vendor counts with login events per tool and count false-positive zombie seats."""
    snapshot, events = read_tables(spark, data_dir, "usage_logs", "login_events")
    return logins.reconcile_snapshot(snapshot, events, month)


SNAPSHOT_LOGIN_RECONCILE_SQL = f"""
WITH {LOGINS_CTE},
compared AS (
    SELECT tool_name, logins_last_30_days AS said, (
        SELECT count(*) FROM logins
        WHERE sub_id = used.sub_id AND date_trunc('month', login_time) = DATE '2025-06-01') AS seen
    FROM usage_logs used
)
SELECT tool_name, count(*) AS snapshot_rows, count(*) FILTER (said IS NULL) AS unknown_rows,
       count(*) FILTER (said = seen) AS equal_rows, count(*) FILTER (said < seen) AS lower_rows,
       count(*) FILTER (said > seen) AS higher_rows,
       count(*) FILTER (said = 0 AND seen > 0) AS false_zombies
FROM compared GROUP BY tool_name
"""


def denied_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid seats with denied logins. Locked-out seats appear idle but are still needed."""
    return result(
        logins.summarize_denied_logins(*_read_events_and_seats(spark, data_dir))
    )


DENIED_SEATS_SQL = f"""
WITH {PAID_SEATS_CTE}, {LOGINS_CTE},
last_logins AS (SELECT sub_id, max(login_time) AS last_login FROM logins GROUP BY sub_id)
SELECT sub_id, held.emp_id, held.tool_name, cost::DOUBLE AS monthly_cost,
       count(DISTINCT event_id) AS denied_tries, max(login_time) AS last_denied, last_login,
       (last_denied > last_login) IS NOT FALSE AS locked_out
FROM held JOIN login_events USING (sub_id) LEFT JOIN last_logins USING (sub_id)
WHERE outcome = 'denied' GROUP BY sub_id, held.emp_id, held.tool_name, cost, last_login
"""


def login_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous daily login counts per tool, such as outages that make seats look idle."""
    return logins.detect_login_anomalies(read_table(spark, data_dir, "login_events"))


LOGIN_ANOMALIES_SQL = f"""
WITH {LOGINS_CTE},
days AS (SELECT event_id, tool_name, login_time::DATE AS d FROM logins WHERE tool_name IS NOT NULL),
calendar AS (
    SELECT tool_name,
           unnest((SELECT generate_series(min(d), max(d), INTERVAL 1 DAY) FROM days))::DATE AS d
    FROM (SELECT DISTINCT tool_name FROM days)
),
counts AS (
    SELECT tool_name, d AS login_date, count(event_id) AS logins,
           median(count(event_id)) OVER (PARTITION BY tool_name, isodow(d)) AS expected
    FROM calendar LEFT JOIN days USING (tool_name, d) GROUP BY tool_name, d
)
SELECT *, (logins - expected) / sqrt(expected + 1) AS score
FROM counts WHERE (logins - expected) ** 2 > 9 * (expected + 1)
"""


def peak_seat_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tool's paid seats with its peak concurrent usage, to size a shared pool."""
    return logins.peak_demand(*_read_events_and_seats(spark, data_dir))


PEAK_SEAT_DEMAND_SQL = f"""
WITH {LOGINS_CTE},
uses AS (FROM logins WHERE sub_id IS NOT NULL),
levels AS (
    SELECT tool_name, moment, count(DISTINCT sub_id) AS seats
    FROM (SELECT DISTINCT tool_name, login_time AS moment FROM uses) JOIN uses USING (tool_name)
    WHERE login_time <= moment AND moment < login_time + INTERVAL 60 MINUTE GROUP BY ALL
)
SELECT tool_name, seats AS peak_seats, moment AS peak_at,
       (SELECT count(DISTINCT sub_id) FROM uses WHERE tool_name = levels.tool_name) AS used_seats,
       (SELECT count(DISTINCT sub_id) FROM subscriptions
        WHERE tool_name = levels.tool_name AND license_status = 'Active') AS paid_seats
FROM levels QUALIFY row_number() OVER (PARTITION BY tool_name ORDER BY seats DESC, moment) = 1
"""
