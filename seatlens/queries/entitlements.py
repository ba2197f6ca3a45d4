"""Queries for department entitlements, their cost and seat policy compliance."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import entitlements
from seatlens.plans.provisioning import UnpricedToolError, publish_seats
from seatlens.queries.common import PAID_SEATS_CTE, result
from seatlens.sources.scratch import new_scratch_path
from seatlens.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

# The tool granted to anyone whose department has no policy.
DEFAULT_TOOL = "Vorrel Chat"

STAFF_CTE = f"""
staff AS (
    SELECT emp_id, department, terminated, tools IS NOT NULL AS has_policy,
           coalesce([tool FOR tool IN tools IF tool IS NOT NULL], ['{DEFAULT_TOOL}']) AS granted
    FROM (
        SELECT emp_id, min(department) AS department,
               bool_or(status = 'Terminated') IS TRUE AS terminated
        FROM employees WHERE emp_id IS NOT NULL GROUP BY emp_id
    ) LEFT JOIN department_tools USING (department)
)"""


def _read_policy(
    spark: SparkSession, data_dir: str, default_tool: str
) -> entitlements.Policy:
    return entitlements.Policy(
        read_table(spark, data_dir, "department_tools"), default_tool
    )


def expand_entitlements(
    spark: SparkSession, data_dir: str, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Explode each employee's entitlements into one row per tool, with its list position."""
    policy = _read_policy(spark, data_dir, default_tool)
    employees = read_table(spark, data_dir, "employees")
    return result(entitlements.expand_entitlements(employees, policy))


EXPAND_ENTITLEMENTS_SQL = f"""
WITH {STAFF_CTE}
SELECT emp_id, unnest(range(len(granted))) AS position, unnest(granted) AS tool_name FROM staff
"""


def provision_seats(
    spark: SparkSession,
    data_dir: str,
    default_tool: str = DEFAULT_TOOL,
    output_dir: str | None = None,
) -> DataFrame:
    """Return the seats required by policy, with prices and IDs, and publish them as CSV.

    If a granted tool has no price, log an error and skip publishing. That tool's seats are
    still returned, with a null cost.
    """
    employees, prices = read_tables(spark, data_dir, "employees", "tool_prices")
    seats = entitlements.provision(
        employees, _read_policy(spark, data_dir, default_tool), prices
    )
    try:
        publish_seats(seats, output_dir or new_scratch_path(spark, "seats"))
    except UnpricedToolError as error:
        log.error("no seat list was published: %s", error)
    return result(seats)


PROVISION_SEATS_SQL = f"""
SELECT printf('S%04d', row_number() OVER (ORDER BY emp_id, position)) AS sub_id, emp_id, tool_name,
       monthly_cost::DOUBLE AS monthly_cost, 'Active' AS license_status
FROM ({EXPAND_ENTITLEMENTS_SQL}) LEFT JOIN tool_prices USING (tool_name)
"""


def off_policy_seats(
    spark: SparkSession, data_dir: str, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Return paid seats for tools that the employee's department is not entitled to."""
    seats, employees = read_tables(spark, data_dir, "subscriptions", "employees")
    return result(
        entitlements.find_off_policy_seats(
            seats, employees, _read_policy(spark, data_dir, default_tool)
        )
    )


OFF_POLICY_SEATS_SQL = f"""
WITH {PAID_SEATS_CTE}, {STAFF_CTE}
SELECT sub_id, emp_id, tool_name, department, cost::DOUBLE AS monthly_cost, has_policy
FROM held JOIN staff USING (emp_id) WHERE NOT list_contains(granted, tool_name)
"""


def entitlement_budget(
    spark: SparkSession, data_dir: str, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Return the list-price budget and seat shortfall for each department and granted tool."""
    seats, employees = read_tables(spark, data_dir, "subscriptions", "employees")
    prices = read_table(spark, data_dir, "tool_prices")
    policy = _read_policy(spark, data_dir, default_tool)
    return result(entitlements.compute_policy_budget(seats, employees, policy, prices))


ENTITLEMENT_BUDGET_SQL = f"""
WITH {STAFF_CTE},
claims AS (
    SELECT DISTINCT emp_id, department, unnest(granted) AS tool_name FROM staff WHERE NOT terminated
),
paid AS (
    SELECT DISTINCT emp_id, tool_name, true AS hit
    FROM subscriptions WHERE license_status = 'Active'
)
SELECT department, tool_name, count(*) AS entitled, count(hit) AS holders,
       entitled - holders AS lacking, (entitled * monthly_cost)::DOUBLE AS monthly_budget,
       (lacking * monthly_cost)::DOUBLE AS cost_to_fill
FROM claims LEFT JOIN paid USING (emp_id, tool_name) LEFT JOIN tool_prices USING (tool_name)
GROUP BY department, tool_name, monthly_cost
"""


def seat_reassignment(
    spark: SparkSession, data_dir: str, default_tool: str = DEFAULT_TOOL
) -> DataFrame:
    """Return a new assignee or a 'cancel' decision for each paid seat of a terminated employee."""
    seats, employees = read_tables(spark, data_dir, "subscriptions", "employees")
    return result(
        entitlements.reassign(
            seats, employees, _read_policy(spark, data_dir, default_tool)
        )
    )


SEAT_REASSIGNMENT_SQL = f"""
WITH {PAID_SEATS_CTE}, {STAFF_CTE},
freed AS (
    SELECT held.*, row_number() OVER (PARTITION BY tool_name ORDER BY cost, sub_id, emp_id) AS k
    FROM held JOIN staff USING (emp_id) WHERE terminated
),
waiting AS (
    SELECT tool_name, emp_id AS new_emp_id,
           row_number() OVER (PARTITION BY tool_name ORDER BY emp_id) AS k
    FROM (
        SELECT emp_id, unnest(granted) AS tool_name FROM staff WHERE NOT terminated
        EXCEPT SELECT emp_id, tool_name FROM held
    )
)
SELECT sub_id, emp_id, tool_name, cost::DOUBLE AS monthly_cost, new_emp_id,
       if(new_emp_id IS NULL, 'cancel', 'reassign') AS decision
FROM freed LEFT JOIN waiting USING (tool_name, k)
"""


def policy_review(
    spark: SparkSession,
    data_dir: str,
    default_tool: str = DEFAULT_TOOL,
    min_share: float = 0.25,
) -> DataFrame:
    """Recommend tools to add to or drop from each department's policy, based on usage share."""
    usage, employees = read_tables(spark, data_dir, "usage_logs", "employees")
    policy = _read_policy(spark, data_dir, default_tool)
    return entitlements.review_policy(usage, employees, policy, min_share)


POLICY_REVIEW_SQL = f"""
WITH {STAFF_CTE},
members AS (
    SELECT *, count(*) OVER (PARTITION BY department) AS employees, (
        SELECT list(tool_name) FROM usage_logs
        WHERE emp_id = staff.emp_id AND logins_last_30_days > 4) AS used
    FROM staff WHERE NOT terminated
),
tools AS (
    SELECT department, tool_name, employees, count(*) FILTER (tool_name IN used) AS users,
           bool_or(tool_name IN granted) AS is_granted
    FROM (SELECT *, unnest(list_distinct(list_concat(granted, used))) AS tool_name FROM members)
    GROUP BY ALL
)
SELECT * EXCLUDE (is_granted), users / employees AS use_share,
       if(is_granted, 'drop', 'add') AS advice
FROM tools WHERE is_granted = (use_share < 0.25)
"""
