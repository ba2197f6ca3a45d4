"""Employee-level waste queries: terminations, reporting hierarchy and identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import hierarchy, identity, personnel
from seatlens.queries.common import (
    AUDITED_CTE,
    LOGINS_CTE,
    SEAT_COSTS_CTE,
    read_audit_inputs,
    normalize_text_sql,
    result,
    read_usage_history,
)
from seatlens.rules import AUDIT, WasteRules
from seatlens.sources.tables import read_tables


def logins_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees who logged in to a tool while their effective status was terminated."""
    events, changes = read_tables(spark, data_dir, "login_events", "employee_changes")
    return result(personnel.logins_after_termination(events, changes))


LOGINS_AFTER_TERMINATION_SQL = f"""
WITH {LOGINS_CTE},
in_force AS (
    SELECT emp_id, tool_name, login_time, changed_at, status
    FROM logins JOIN employee_changes USING (emp_id) WHERE changed_at <= login_time
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT emp_id, changed_at AS terminated_at, tool_name, count(*) AS logins,
       min(login_time) AS first_login, max(login_time) AS last_login,
       last_login::DATE - changed_at::DATE AS days_after
FROM in_force WHERE {normalize_text_sql("status")} = 'terminated' GROUP BY emp_id, changed_at, tool_name
"""


def billing_after_termination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration and cost of post-termination seat billing by department."""
    changes, seats = read_tables(spark, data_dir, "employee_changes", "subscriptions")
    history = read_usage_history(spark, data_dir)
    return result(personnel.billing_after_termination(changes, seats, history))


BILLING_AFTER_TERMINATION_SQL = f"""
WITH {SEAT_COSTS_CTE},
leavers AS (
    FROM employee_changes
    QUALIFY row_number() OVER (PARTITION BY emp_id ORDER BY changed_at DESC, change_id DESC) = 1
        AND {normalize_text_sql("status")} = 'terminated'
),
late AS (
    SELECT DISTINCT emp_id, sub_id, date_diff('month', changed_at::DATE, billing_month) AS delay
    FROM leavers JOIN historical_usage_logs USING (emp_id) WHERE sub_id IS NOT NULL AND delay > 0
),
people AS (
    SELECT emp_id, department, count(delay) AS months, sum(cost) AS cost, max(delay) AS delay
    FROM leavers LEFT JOIN late USING (emp_id) LEFT JOIN seat_costs USING (sub_id) GROUP BY ALL
)
SELECT department, count(*) AS leavers, count(delay) AS billed_leavers,
       sum(months)::BIGINT AS late_months, coalesce(sum(cost), 0)::DOUBLE AS late_cost,
       median(delay) AS median_lag
FROM people GROUP BY department
"""


def department_chargeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate monthly seat costs by day and allocate them to the holder's department that day."""
    changes, seats = read_tables(spark, data_dir, "employee_changes", "subscriptions")
    return personnel.chargeback(changes, seats, read_usage_history(spark, data_dir))


DEPARTMENT_CHARGEBACK_SQL = f"""
WITH {SEAT_COSTS_CTE},
bills AS (
    SELECT sub_id, date_trunc('month', billing_month)::DATE AS m, min(emp_id) AS emp_id,
           max(login_count) <= 0 AS idle
    FROM historical_usage_logs WHERE sub_id IS NOT NULL AND billing_month IS NOT NULL GROUP BY ALL
),
days AS (
    SELECT *, m + unnest(range(day(last_day(m))))::INT AS d
    FROM bills LEFT JOIN seat_costs USING (sub_id)
),
charged AS (
    SELECT days.*, department, ({normalize_text_sql("status")} = 'terminated') IS TRUE AS gone
    FROM days LEFT JOIN employee_changes c ON c.emp_id = days.emp_id AND changed_at < d + 1
    QUALIFY row_number() OVER (PARTITION BY sub_id, d ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT m AS billing_month, department, count(*) AS seat_days,
       coalesce(sum(cost), 0)::DOUBLE / day(last_day(m)) AS charged_cost,
       coalesce(sum(cost) FILTER (gone), 0)::DOUBLE / day(last_day(m)) AS leaver_cost,
       coalesce(sum(cost) FILTER (idle AND NOT gone), 0)::DOUBLE / day(last_day(m)) AS idle_cost
FROM charged GROUP BY m, department
"""


def manager_waste_rollup(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Roll up waste through the reporting hierarchy to total each manager's organization."""
    return result(hierarchy.manager_waste(read_audit_inputs(spark, data_dir), rules))


MANAGER_WASTE_ROLLUP_SQL = f"""
WITH RECURSIVE {AUDITED_CTE},
lines AS (
    SELECT emp_id, min(manager_id) AS manager_id
    FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id
),
chains AS (
    SELECT emp_id AS member, emp_id, [emp_id] AS visited FROM lines
    UNION ALL
    SELECT member, manager_id, list_append(visited, manager_id)
    FROM chains JOIN lines USING (emp_id)
    WHERE manager_id IN (SELECT emp_id FROM lines) AND NOT list_contains(visited, manager_id)
),
own AS (
    SELECT emp_id AS member, count(*) AS licenses, sum(cost) AS cost
    FROM audited WHERE wasted GROUP BY ALL
)
SELECT emp_id, count(*) AS org_size, max(len(visited)) - 1 AS org_depth,
       coalesce(sum(licenses), 0)::BIGINT AS wasted_licenses,
       coalesce(sum(cost), 0)::DOUBLE AS monthly_waste
FROM chains LEFT JOIN own USING (member) GROUP BY emp_id
"""


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster employee ids by shared email and count each cluster's tools paid under 2+ ids."""
    return identity.resolve_identities(
        *read_tables(spark, data_dir, "employees", "subscriptions")
    )


IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE addresses AS (
    SELECT DISTINCT emp_id, nullif({normalize_text_sql("email")}, '') AS address
    FROM employees WHERE emp_id IS NOT NULL
),
reached AS (
    SELECT emp_id, emp_id AS other FROM addresses
    UNION
    SELECT reached.emp_id, b.emp_id
    FROM reached JOIN addresses a ON a.emp_id = other JOIN addresses b USING (address)
),
ids AS (SELECT emp_id, min(other) AS person_id, count(*) AS id_count FROM reached GROUP BY emp_id),
doubles AS (
    SELECT person_id, tool_name FROM ids JOIN subscriptions USING (emp_id)
    WHERE license_status = 'Active' GROUP BY ALL HAVING count(DISTINCT emp_id) > 1
)
SELECT emp_id, person_id, id_count, count(tool_name) AS double_paid_tools
FROM ids LEFT JOIN doubles USING (person_id) GROUP BY ALL
"""
