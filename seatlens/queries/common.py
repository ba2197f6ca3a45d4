"""Defaults, result types and SQL fragments shared across queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType

from seatlens.operators.waste import AuditInputs
from seatlens.sources.tables import read_table, read_tables

# Extraction date of the audit inputs, and the following month covered by the feeds.
AS_OF = date(2025, 6, 30)
FEED_MONTH = date(2025, 7, 1)

RESULT_TYPES = {DecimalType: "double", IntegerType: "bigint"}


def read_audit_inputs(spark: SparkSession, data_dir: str) -> AuditInputs:
    """Read the employees, subscriptions and usage snapshot from a data directory."""
    return AuditInputs(*read_tables(spark, data_dir, *AuditInputs._fields))


def read_usage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the monthly usage history from a data directory."""
    return read_table(spark, data_dir, "historical_usage_logs")


def result(df: DataFrame) -> DataFrame:
    """Cast decimals to double and integers to bigint. Amounts stay exact until this final step."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast(RESULT_TYPES[type(field.dataType)])
            for field in df.schema
            if type(field.dataType) in RESULT_TYPES
        }
    )


def normalize_text_sql(column: str) -> str:
    """Build a SQL expression that trims spaces and lowercases ASCII letters."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return f"translate(trim({column}, ' '), '{letters}', '{letters.lower()}')"


def iso_date_sql(column: str) -> str:
    """Build a SQL expression that parses a strict YYYY-MM-DD date, or returns null if invalid."""
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"AND {column} >= '0001' THEN TRY_CAST({column} AS DATE) END"
    )


AUDITED_CTE = """
audited AS (
    SELECT sub_id, emp_id, tool_name, monthly_cost, license_status, name, email, department,
           status AS emp_status, last_login_date, logins_last_30_days,
           CASE WHEN status = 'Terminated' THEN 'terminated'
                WHEN logins_last_30_days = 0 THEN 'zombie'
                WHEN logins_last_30_days <= 4 THEN 'at_risk'
                ELSE 'healthy' END AS tier,
           tier <> 'healthy' AS wasted,
           CASE tier WHEN 'terminated' THEN 'Terminated Employee (Wasted License)'
                     WHEN 'zombie' THEN 'Zero Usage in 30 Days (Zombie License)'
                     WHEN 'at_risk' THEN 'Low Usage (At-Risk License)'
                     ELSE 'Active & Used' END AS waste_category,
           coalesce(monthly_cost, 0) AS cost
    FROM subscriptions
    JOIN usage_logs USING (sub_id, emp_id, tool_name)
    JOIN employees USING (emp_id)
    WHERE license_status = 'Active'
)"""

DASHBOARD_CTE = f"""
dashboard AS (
    SELECT seat.*, name, email, department, status, last_login_date, logins_last_30_days,
           used.emp_id = seat.emp_id AND used.tool_name = seat.tool_name AS usage_agrees,
           CASE WHEN {normalize_text_sql("status")} = 'terminated' THEN 'terminated'
                WHEN logins_last_30_days <= 0 THEN 'zombie'
                WHEN logins_last_30_days <= 4 THEN 'at_risk'
                ELSE 'healthy' END AS tier,
           CASE tier WHEN 'terminated' THEN 'Terminated Employee'
                     WHEN 'zombie' THEN 'Zombie License'
                     WHEN 'at_risk' THEN 'At-Risk License' END AS waste_category
    FROM subscriptions seat
    JOIN usage_logs used ON used.sub_id = seat.sub_id
    JOIN employees holder ON holder.emp_id = seat.emp_id
    WHERE {normalize_text_sql("license_status")} = 'active'
)"""

PAID_SEATS_CTE = """
held AS (
    SELECT sub_id, emp_id, tool_name, coalesce(max(monthly_cost), 0) AS cost
    FROM subscriptions
    WHERE license_status = 'Active'
      AND sub_id IS NOT NULL AND emp_id IS NOT NULL AND tool_name IS NOT NULL
    GROUP BY ALL
)"""

SEAT_COSTS_CTE = """
seat_costs AS (SELECT sub_id, max(monthly_cost) AS cost FROM subscriptions GROUP BY sub_id)"""

LOGINS_CTE = """
logins AS (SELECT DISTINCT * FROM login_events WHERE outcome = 'success')"""
