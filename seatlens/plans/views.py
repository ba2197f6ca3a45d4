"""Definitions of the three dashboard views.

They are defined in SQL because only SQL views can be persisted in the catalog and reflect the
current data after a reload.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.functions.dates import MONTHS_PER_YEAR
from seatlens.functions.text import quoted
from seatlens.operators.cohorts import HORIZON_MONTHS
from seatlens.operators.totals import union_by_name
from seatlens.plans.tables import INPUT_TABLES
from seatlens.rules import DASHBOARD
from seatlens.schemas import REQUIRED_COLUMNS, require_columns
from seatlens.session import apply_defaults
from seatlens.sources.store import Store

# View names that dashboards depend on.
DETAIL_VIEW = "vw_wasted_licenses_detail"
SUMMARY_VIEW = "vw_executive_waste_summary"
RETENTION_VIEW = "vw_cohort_retention"

# The column summed to compute each view's control total.
CONTROL_TOTAL_COLUMNS = {
    DETAIL_VIEW: "monthly_cost",
    SUMMARY_VIEW: "total_monthly_waste",
    RETENTION_VIEW: "active_users",
}


def define_views(
    spark: SparkSession, tables: Mapping[str, str], database: str | None = None
) -> None:
    """Create or replace all three views, or none if an input is missing or lacks a column.

    `tables` maps each of the four inputs to its SQL identifier. If `database` is set, the views
    are persisted in the catalog and visible to other sessions; otherwise they are temporary.
    """
    apply_defaults(spark)
    for name in REQUIRED_COLUMNS:
        require_columns(name, spark.sql(f"TABLE {tables[name]}").columns)
    view_type = "VIEW" if database else "TEMPORARY VIEW"
    for view, query in _build_view_definitions(
        tables, _database_prefix(database)
    ).items():
        spark.sql(f"CREATE OR REPLACE {view_type} {view} AS {query}")


def define_store_views(store: Store, database: str | None = None) -> None:
    """Create persistent views over a store's inputs, by default in the current database.

    The views are visible to all sessions sharing the catalog and are refreshed on each store write.
    """
    catalog = store.spark.catalog
    database = database or catalog.currentDatabase()
    if not catalog.databaseExists(quoted(database)):
        raise ValueError(f"there is no database {database} to hold the views")
    with store.atomically():
        store.require(*INPUT_TABLES)
        placeholders = {table.name: f"{{{table.name}}}" for table in INPUT_TABLES}
        store.keep_views(
            _build_view_definitions(placeholders, _database_prefix(database))
        )


def compute_view_totals(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Read each view by name and return its columns, row count and control total."""
    views = {
        name: spark.table(_database_prefix(database) + name)
        for name in CONTROL_TOTAL_COLUMNS
    }
    return union_by_name(
        view.agg(
            F.lit(name).alias("view_name"),
            F.lit(",".join(view.columns)).alias("column_names"),
            F.count("*").alias("row_count"),
            F.sum(CONTROL_TOTAL_COLUMNS[name]).alias("measure_total"),
        )
        for name, view in views.items()
    )


def _database_prefix(database: str | None) -> str:
    return f"{quoted(database)}." if database else ""


def _build_view_definitions(tables: Mapping[str, str], prefix: str) -> dict[str, str]:
    return {
        prefix + DETAIL_VIEW: _detail_sql(tables),
        prefix + SUMMARY_VIEW: _summary_sql(prefix + DETAIL_VIEW),
        prefix + RETENTION_VIEW: _retention_sql(tables["historical_usage_logs"]),
    }


def _detail_sql(tables: Mapping[str, str]) -> str:
    return f"""
        WITH paid AS (
            SELECT sub_id, emp_id, tool_name, monthly_cost FROM {tables["subscriptions"]}
            WHERE trim(license_status) ILIKE 'active'
        ),
        used AS (
            SELECT sub_id, last_login_date, logins_last_30_days,
                   CASE WHEN logins_last_30_days <= 0 THEN '{DASHBOARD.zombie_label}'
                        WHEN logins_last_30_days <= {DASHBOARD.low_usage_threshold}
                        THEN '{DASHBOARD.at_risk_label}' END AS usage_label
            FROM {tables["usage_logs"]}
        ),
        holders AS (
            SELECT emp_id, name AS employee_name, department, status AS employee_status,
                   if(trim(status) ILIKE 'terminated', '{DASHBOARD.terminated_label}', NULL)
                       AS holder_label
            FROM {tables["employees"]}
        )
        SELECT emp_id, employee_name, department, employee_status, tool_name, monthly_cost,
               last_login_date, logins_last_30_days,
               coalesce(holder_label, usage_label) AS waste_category
        FROM paid JOIN used USING (sub_id) JOIN holders USING (emp_id)
        WHERE coalesce(holder_label, usage_label) IS NOT NULL
    """


def _summary_sql(detail_view: str) -> str:
    return f"""
        SELECT tool_name, waste_category, count(*) AS unused_license_count,
               sum(monthly_cost) AS total_monthly_waste,
               {MONTHS_PER_YEAR} * sum(monthly_cost) AS total_annualized_waste
        FROM {detail_view} GROUP BY ALL
        ORDER BY total_monthly_waste DESC NULLS LAST, tool_name, waste_category
    """


def _retention_sql(history_table: str) -> str:
    """Build the retention query, pre-aggregating by member and date to bound the window size."""
    return f"""
        WITH member_dates AS (
            SELECT tool_name, billing_month, count_if(login_count > 0) AS active, count(*) AS filed,
                   min(billing_month) OVER (PARTITION BY emp_id, tool_name) AS cohort_month
            FROM {history_table}
            WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL AND billing_month IS NOT NULL
            GROUP BY emp_id, tool_name, billing_month
        ),
        aged AS (
            SELECT *, bigint(months_between(trunc(billing_month, 'MM'), trunc(cohort_month, 'MM')))
                      AS months_active
            FROM member_dates
        )
        SELECT cohort_month, tool_name, months_active, sum(active) AS active_users,
               sum(filed) AS total_users,
               round(sum(active) / sum(filed) * 100, 2) AS retention_percentage
        FROM aged WHERE months_active < {HORIZON_MONTHS} GROUP BY ALL ORDER BY 1, 2, 3
    """
