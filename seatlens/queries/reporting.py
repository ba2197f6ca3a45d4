"""Queries that publish audit results as CSV reports and dashboard views."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.plans import audit, views
from seatlens.queries.cohorts import COHORT_RETENTION_SQL
from seatlens.queries.common import read_audit_inputs, result
from seatlens.queries.waste import (
    AUDIT_TOTALS_SQL,
    DEPT_ROLLUP_SQL,
    EXECUTIVE_SUMMARY_SQL,
    TOOL_ROLLUP_SQL,
    WASTE_REPORT_SQL,
    WASTED_LICENSES_DETAIL_SQL,
)
from seatlens.rules import AUDIT, WasteRules
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources.scratch import new_scratch_path
from seatlens.sources.tables import find_store_with_table, get_sql_identifiers


def audit_stored_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: WasteRules = AUDIT,
) -> DataFrame:
    """Audit previously loaded tables, publish the reports and return the totals."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    totals = audit.audit(read_audit_inputs(spark, data_dir), output_dir, rules)
    return result(audit.with_formatted_totals(totals))


AUDIT_STORED_TABLES_SQL = f"""
SELECT *, printf('$%,d', round_even(monthly_waste, 0)::BIGINT) AS monthly_text,
       printf('$%,d', round_even(annual_waste, 0)::BIGINT) AS annual_text,
       printf('%.1f%%', round_even(pct_waste, 1)) AS pct_text
FROM ({AUDIT_TOTALS_SQL})
"""


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: WasteRules = AUDIT,
) -> DataFrame:
    """Write the waste report and both rollups as CSV; return each file's row count and totals."""
    output_dir = output_dir or new_scratch_path(spark, "reports")
    audit.publish_reports(read_audit_inputs(spark, data_dir), output_dir, rules)
    return result(audit.compute_report_totals(spark, output_dir))


PUBLISH_REPORTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{report}' AS report, count(*) AS row_count,
       coalesce(sum({monthly_column}::DECIMAL(38, 2)), 0)::DOUBLE AS monthly_total,
       coalesce(sum(annual_waste::DECIMAL(38, 2)), 0)::DOUBLE AS annual_total
FROM ({report_sql})"""
    for report, monthly_column, report_sql in [
        ("identified_waste_report", "monthly_cost", WASTE_REPORT_SQL),
        ("dept_rollup", "monthly_waste", DEPT_ROLLUP_SQL),
        ("tool_rollup", "monthly_waste", TOOL_ROLLUP_SQL),
    ]
)


def refresh_views(
    spark: SparkSession, data_dir: str, database: str | None = None
) -> DataFrame:
    """Define the three dashboard views and query each by name for its row count and total.

    The views are not materialized, so they reflect new data whenever a table is reloaded. Views
    over a loaded store are always persisted in the catalog; views over plain Parquet are persisted
    only if `database` is given.
    """
    if store := find_store_with_table(spark, data_dir, "employees"):
        views.define_store_views(store, database)
    else:
        views.define_views(
            spark, get_sql_identifiers(spark, data_dir, *REQUIRED_COLUMNS), database
        )
    return result(views.compute_view_totals(spark, database))


REFRESH_VIEWS_SQL = f"""
SELECT 'vw_wasted_licenses_detail' AS view_name,
       'emp_id,employee_name,department,employee_status,tool_name,monthly_cost,'
       || 'last_login_date,logins_last_30_days,waste_category' AS column_names,
       count(*) AS row_count, sum(monthly_cost::DECIMAL(38, 2))::DOUBLE AS measure_total
FROM ({WASTED_LICENSES_DETAIL_SQL})
UNION ALL
SELECT 'vw_executive_waste_summary',
       'tool_name,waste_category,unused_license_count,total_monthly_waste,total_annualized_waste',
       count(*), sum(total_monthly_waste::DECIMAL(38, 2))
FROM ({EXECUTIVE_SUMMARY_SQL})
UNION ALL
SELECT 'vw_cohort_retention',
       'cohort_month,tool_name,months_active,active_users,total_users,retention_percentage',
       count(*), sum(active_users)
FROM ({COHORT_RETENTION_SQL})
"""
