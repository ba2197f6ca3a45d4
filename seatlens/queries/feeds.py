"""Queries that update the audit inputs from the billing, personnel and vendor feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.operators import feeds, waste
from seatlens.operators.waste import AuditInputs
from seatlens.operators.waste_reviews import compare_audits
from seatlens.plans import merges
from seatlens.plans.tables import SUBSCRIPTIONS, USAGE_LOGS
from seatlens.queries.common import (
    AS_OF,
    FEED_MONTH,
    read_audit_inputs,
    normalize_text_sql,
    iso_date_sql,
    result,
)
from seatlens.rules import AUDIT, WasteRules
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table, read_tables

MERGED_SEATS_CTE = """
merged_seats AS (
    SELECT sub_id, emp_id, tool_name, monthly_cost, license_status, start_date, change_id
    FROM subscription_changes
    QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND change_type <> 'delete'
    UNION ALL BY NAME
    FROM subscriptions ANTI JOIN subscription_changes USING (sub_id)
)"""

MERGED_USAGE_CTE = f"""
valid_exports AS (
    SELECT sub_id, emp_id, tool_name, d AS last_login_date,
           TRY_CAST(count_text AS BIGINT) AS logins_last_30_days, export_id
    FROM (
        SELECT *, trim(logins_last_30_days, ' ') AS count_text,
               nullif(trim(last_login_date, ' '), '') AS day_text, {iso_date_sql("day_text")} AS d
        FROM usage_exports
    )
    WHERE sub_id IS NOT NULL AND emp_id IS NOT NULL AND tool_name IS NOT NULL
      AND regexp_full_match(count_text, '[0-9]{{1,18}}') AND (day_text IS NULL OR d IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY sub_id ORDER BY exported_at DESC, export_id DESC) = 1
),
merged_usage AS (
    FROM valid_exports UNION ALL BY NAME FROM usage_logs ANTI JOIN valid_exports USING (sub_id)
)"""

MERGED_EMPLOYEES_CTE = """
merged_people AS (
    SELECT emp_id, status FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
    UNION ALL SELECT emp_id, status FROM employees ANTI JOIN employee_changes USING (emp_id)
)"""


def parse_usage_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse vendor count and date strings into typed columns, flagging malformed values."""
    return feeds.parse_exports(read_table(spark, data_dir, "usage_exports"))


PARSE_USAGE_EXPORTS_SQL = rf"""
SELECT export_id, sub_id,
       CASE WHEN digits = '' THEN 0
            WHEN digits <> '' THEN coalesce(
                TRY_CAST(digits AS BIGINT),
                if(digits LIKE '-%', -9223372036854775807 - 1, 9223372036854775807))
       END AS logins,
       regexp_full_match(logins_last_30_days, '-?[0-9]{{1,18}}') IS TRUE AS logins_clean,
       {iso_date_sql("last_login_date")} AS last_login,
       if(last_login IS NULL, NULL, last_login_date[:8] || '01') AS login_month,
       (last_login_date <> '' AND last_login IS NULL) IS TRUE AS date_rejected
FROM (
    SELECT DISTINCT *, regexp_extract(logins_last_30_days, '^[ \t-\r]*([+-]?[0-9]+)', 1) AS digits
    FROM usage_exports
)
"""


def merge_subscription_changes(
    spark: SparkSession,
    data_dir: str,
    batches: int = 3,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Merge the billing feed into the stored subscriptions in batches and return the result."""
    seats, changes = read_tables(
        spark, data_dir, "subscriptions", "subscription_changes"
    )
    store = Store.at(spark, store_dir, buckets)
    store.seed(SUBSCRIPTIONS, seats.withColumn("change_id", F.lit(None).cast("bigint")))
    for batch in merges.split_by_arrival_time(changes, batches):
        merges.merge_seat_changes(store, batch)
    return result(store.read(SUBSCRIPTIONS))


MERGE_SUBSCRIPTION_CHANGES_SQL = f"""
WITH {MERGED_SEATS_CTE} SELECT * REPLACE (monthly_cost::DOUBLE AS monthly_cost) FROM merged_seats
"""


def upsert_usage_snapshot(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert each seat's latest valid export into the stored usage snapshot and return it."""
    snapshot, exports = read_tables(spark, data_dir, "usage_logs", "usage_exports")
    store = Store.at(spark, store_dir, buckets)
    store.seed(USAGE_LOGS, snapshot)
    merges.upsert_usage(store, exports)
    return store.read(USAGE_LOGS)


UPSERT_USAGE_SNAPSHOT_SQL = f"WITH {MERGED_USAGE_CTE} FROM merged_usage"


def employee_status_history(
    spark: SparkSession,
    data_dir: str,
    batches: int = 3,
    store_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Maintain SCD Type 2 history of employee department and status for point-in-time audits."""
    store = Store.at(spark, store_dir, buckets)
    for batch in merges.split_by_arrival_time(
        read_table(spark, data_dir, "employee_changes"), batches
    ):
        merges.merge_employee_changes(store, batch)
    return store.read(merges.STATUS_HISTORY)


EMPLOYEE_STATUS_HISTORY_SQL = f"""
WITH steps AS (
    SELECT emp_id, changed_at, department, {normalize_text_sql("status")} AS status FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY emp_id, changed_at ORDER BY change_id DESC) = 1
),
starts AS (
    FROM steps WINDOW in_order AS (PARTITION BY emp_id ORDER BY changed_at)
    QUALIFY row_number() OVER in_order = 1 OR status IS DISTINCT FROM lag(status) OVER in_order
         OR department IS DISTINCT FROM lag(department) OVER in_order
)
SELECT emp_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY emp_id ORDER BY changed_at) AS valid_to,
       department, status, valid_to IS NULL AS is_current
FROM starts
"""


def _get_inputs_as_of(
    spark: SparkSession, data_dir: str, day: date = date.max
) -> AuditInputs:
    """Return the audit inputs with all three feeds applied through the end of `day`."""
    employee_changes, subscription_changes, exports = read_tables(
        spark, data_dir, "employee_changes", "subscription_changes", "usage_exports"
    )
    valid_exports, _ = feeds.split_exports(exports)
    updates = zip(
        (feeds.PERSONNEL_FEED, feeds.SEAT_FEED, feeds.USAGE_FEED),
        read_audit_inputs(spark, data_dir),
        (employee_changes, subscription_changes, valid_exports),
    )
    return AuditInputs(
        *(
            feed.apply(snapshot, feed.through(changes, day))
            for feed, snapshot, changes in updates
        )
    )


def audit_as_of(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2025, 7, 15),
    extracted_on: date = AS_OF,
    rules: WasteRules = AUDIT,
) -> DataFrame:
    """Return waste per tool as of the end of `day`, which must not precede `extracted_on`."""
    if day < extracted_on:
        raise ValueError(
            f"the inputs were extracted on {extracted_on} and cannot show {day}"
        )
    seat_counts = waste.tally(_get_inputs_as_of(spark, data_dir, day), rules)
    return result(waste.roll_up_waste(seat_counts, "tool_name"))


AUDIT_AS_OF_SQL = f"""
WITH subscription_changes AS (FROM main.subscription_changes WHERE changed_at < DATE '2025-07-16'),
employee_changes AS (FROM main.employee_changes WHERE changed_at < DATE '2025-07-16'),
usage_exports AS (FROM main.usage_exports WHERE exported_at < DATE '2025-07-16'),
{MERGED_SEATS_CTE}, {MERGED_USAGE_CTE}, {MERGED_EMPLOYEES_CTE}
SELECT tool_name, count(*) AS wasted_licenses,
       coalesce(sum(monthly_cost), 0)::DOUBLE AS monthly_waste,
       coalesce(12 * sum(monthly_cost), 0)::DOUBLE AS annual_waste
FROM merged_seats JOIN merged_usage USING (sub_id, emp_id, tool_name)
JOIN merged_people USING (emp_id)
WHERE license_status = 'Active' AND (status = 'Terminated' OR logins_last_30_days <= 4)
GROUP BY tool_name
"""


def audit_run_diff(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Rerun the audit with all three feeds applied and report resolved, ongoing and new waste."""
    before = read_audit_inputs(spark, data_dir)
    after = _get_inputs_as_of(spark, data_dir)
    return result(compare_audits(before, after, rules))


def _seat_tiers_sql(employees: str, subscriptions: str, usage_logs: str) -> str:
    return f"""
    SELECT sub_id, max(monthly_cost) AS cost,
           CASE WHEN bool_or(status = 'Terminated') THEN 'terminated'
                WHEN bool_or(logins_last_30_days = 0) THEN 'zombie'
                WHEN bool_or(logins_last_30_days <= 4) THEN 'at_risk' ELSE 'healthy' END AS tier
    FROM {subscriptions} JOIN {usage_logs} USING (sub_id, emp_id, tool_name)
    JOIN {employees} USING (emp_id) WHERE license_status = 'Active' GROUP BY sub_id
    """


AUDIT_RUN_DIFF_SQL = f"""
WITH {MERGED_SEATS_CTE}, {MERGED_USAGE_CTE}, {MERGED_EMPLOYEES_CTE},
was AS ({_seat_tiers_sql("employees", "subscriptions", "usage_logs")}),
now AS ({_seat_tiers_sql("merged_people", "merged_seats", "merged_usage")})
SELECT coalesce(was.tier, 'absent') AS tier_before, coalesce(now.tier, 'absent') AS tier_after,
       count(*) AS seats, coalesce(sum(was.cost), 0)::DOUBLE AS cost_before,
       coalesce(sum(now.cost), 0)::DOUBLE AS cost_after
FROM was FULL JOIN now USING (sub_id) GROUP BY ALL
"""


def prorated_spend(
    spark: SparkSession, data_dir: str, month: date = FEED_MONTH
) -> DataFrame:
    """Return each tool's monthly spend prorated by day, for reconciling vendor invoices."""
    seats, changes = read_tables(
        spark, data_dir, "subscriptions", "subscription_changes"
    )
    return feeds.prorated_spend(seats, changes, month)


PRORATED_SPEND_SQL = """
WITH versions AS (
    SELECT *, row_number() OVER () AS opening_row FROM subscriptions
    UNION ALL BY NAME SELECT DISTINCT * FROM subscription_changes
),
daily AS (SELECT *, DATE '2025-07-01' + unnest(range(31))::INT AS d FROM versions),
in_force AS (
    FROM daily WHERE opening_row IS NOT NULL OR changed_at::DATE <= d
    QUALIFY 1 = rank() OVER (
        PARTITION BY sub_id, d ORDER BY changed_at DESC NULLS LAST, change_id DESC)
)
SELECT tool_name, count(*) AS seat_days,
       coalesce(sum(monthly_cost), 0)::DOUBLE / 31 AS prorated_cost
FROM in_force WHERE license_status = 'Active' AND change_type IS DISTINCT FROM 'delete'
GROUP BY tool_name
"""
