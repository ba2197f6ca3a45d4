"""License waste audit and dashboard queries."""

import logging

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import waste
from seatlens.queries.common import (
    AUDITED_CTE,
    DASHBOARD_CTE,
    read_audit_inputs,
    result,
)
from seatlens.rules import AUDIT, DASHBOARD, WasteRules

log = logging.getLogger(__name__)

# Rules that label each seat with a recommended action instead of a waste category.
ACTION_RULES = WasteRules(
    low_usage_threshold=9,
    inactivity_days=45,
    terminated_label="Reclaim",
    zombie_label="Reclaim",
    at_risk_label="Review",
)


def waste_report(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Return the tier and annual cost of each paid seat with a terminated holder or low usage."""
    return result(waste.build_waste_report(read_audit_inputs(spark, data_dir), rules))


WASTE_REPORT_SQL = f"""
WITH {AUDITED_CTE}
SELECT * EXCLUDE (tier, wasted, cost) REPLACE (monthly_cost::DOUBLE AS monthly_cost),
       (12 * monthly_cost::DECIMAL(38, 2))::DOUBLE AS annual_waste
FROM audited WHERE wasted
"""


def waste_report_configured(
    spark: SparkSession, data_dir: str, rules: WasteRules = ACTION_RULES
) -> DataFrame:
    """Return the waste report with a custom threshold and labels (action labels by default)."""
    log.info("auditing with %s", rules)
    return result(waste.build_waste_report(read_audit_inputs(spark, data_dir), rules))


WASTE_REPORT_CONFIGURED_SQL = f"""
WITH {AUDITED_CTE}
SELECT * EXCLUDE (tier, wasted, cost) REPLACE (
           monthly_cost::DOUBLE AS monthly_cost,
           if(tier IN ('terminated', 'zombie'), 'Reclaim', 'Review') AS waste_category),
       (12 * monthly_cost::DECIMAL(38, 2))::DOUBLE AS annual_waste
FROM audited WHERE wasted OR logins_last_30_days <= 9
"""


def _rollup_sql(group_key: str) -> str:
    return f"""
WITH {AUDITED_CTE}
SELECT {group_key}, count(*) AS wasted_licenses, sum(cost)::DOUBLE AS monthly_waste,
       (12 * sum(cost))::DOUBLE AS annual_waste
FROM audited WHERE wasted AND {group_key} IS NOT NULL
GROUP BY {group_key} ORDER BY monthly_waste DESC, {group_key}
"""


def dept_rollup(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Aggregate wasted seats and their monthly and annual cost by department, highest cost first."""
    return result(
        waste.roll_up_waste(
            waste.tally(read_audit_inputs(spark, data_dir), rules), "department"
        )
    )


DEPT_ROLLUP_SQL = _rollup_sql("department")


def tool_rollup(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Aggregate wasted seats and their monthly and annual cost by tool, highest cost first."""
    return result(
        waste.roll_up_waste(
            waste.tally(read_audit_inputs(spark, data_dir), rules), "tool_name"
        )
    )


TOOL_ROLLUP_SQL = _rollup_sql("tool_name")


def top_tools(
    spark: SparkSession, data_dir: str, limit: int = 5, rules: WasteRules = AUDIT
) -> DataFrame:
    """The tools that waste the most money each month."""
    return result(
        waste.top_tools(waste.tally(read_audit_inputs(spark, data_dir), rules), limit)
    )


TOP_TOOLS_SQL = f"""
SELECT * EXCLUDE (annual_waste) FROM ({TOOL_ROLLUP_SQL})
ORDER BY monthly_waste DESC, tool_name LIMIT 5
"""


def category_summary(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Summarize waste by category: terminated-employee, zombie and at-risk seats."""
    return result(
        waste.category_summary(waste.tally(read_audit_inputs(spark, data_dir), rules))
    )


CATEGORY_SUMMARY_SQL = f"""
WITH {AUDITED_CTE}
SELECT waste_category, count(*) AS "count", sum(cost)::DOUBLE AS monthly_waste
FROM audited WHERE wasted GROUP BY ALL ORDER BY waste_category
"""


def audit_totals(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Return audited and wasted seat counts, the wasted cost and its share of audited spend."""
    return result(
        waste.compute_audit_totals(
            waste.tally(read_audit_inputs(spark, data_dir), rules)
        )
    )


AUDIT_TOTALS_SQL = f"""
WITH {AUDITED_CTE}
SELECT count(*) AS licenses_audited, count(*) FILTER (wasted) AS wasted_licenses,
       coalesce(sum(cost) FILTER (wasted), 0)::DOUBLE AS monthly_waste,
       coalesce(12 * sum(cost) FILTER (wasted), 0)::DOUBLE AS annual_waste,
       sum(if(wasted, cost, 0)) * 10000 / nullif(sum(cost) * 100, 0) AS pct_waste
FROM audited
"""


def wasted_licenses_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's wasted seats, normalizing statuses and joining usage on `sub_id` only."""
    return result(waste.dashboard_detail(read_audit_inputs(spark, data_dir)))


WASTED_LICENSES_DETAIL_SQL = f"""
WITH {DASHBOARD_CTE}
SELECT emp_id, name AS employee_name, department, status AS employee_status, tool_name,
       monthly_cost::DOUBLE AS monthly_cost, last_login_date, logins_last_30_days, waste_category
FROM dashboard WHERE tier <> 'healthy'
"""


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the dashboard's wasted seats and their monthly and annual cost by tool and tier."""
    return result(
        waste.dashboard_summary(
            waste.tally(read_audit_inputs(spark, data_dir), DASHBOARD)
        )
    )


EXECUTIVE_SUMMARY_SQL = f"""
WITH {DASHBOARD_CTE}
SELECT tool_name, waste_category, count(*) AS unused_license_count,
       sum(monthly_cost)::DOUBLE AS total_monthly_waste,
       (12 * sum(monthly_cost))::DOUBLE AS total_annualized_waste
FROM dashboard WHERE tier <> 'healthy'
GROUP BY ALL ORDER BY total_monthly_waste DESC NULLS LAST, tool_name NULLS FIRST, waste_category
"""


def waste_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cube of the dashboard's waste by department, tool and tier, for drill-down."""
    return result(
        waste.dashboard_cube(waste.tally(read_audit_inputs(spark, data_dir), DASHBOARD))
    )


WASTE_CUBE_SQL = f"""
WITH {DASHBOARD_CTE}
SELECT grouping(department, tool_name, waste_category)::BIGINT AS rolled_up,
       department, tool_name, waste_category, count(*) AS wasted_licenses,
       count(DISTINCT emp_id) AS employees_affected, sum(monthly_cost)::DOUBLE AS monthly_waste
FROM dashboard WHERE tier <> 'healthy'
GROUP BY CUBE (department, tool_name, waste_category) HAVING count(*) > 0
"""
