"""Queries for validating, tuning and explaining the waste audit."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import waste, waste_reviews
from seatlens.queries.common import (
    AS_OF,
    AUDITED_CTE,
    DASHBOARD_CTE,
    read_audit_inputs,
    result,
)
from seatlens.rules import AUDIT, WasteRules


def threshold_sweep(
    spark: SparkSession, data_dir: str, max_threshold: int = 30
) -> DataFrame:
    """Compute audit totals at each low-usage threshold to support threshold tuning."""
    return result(
        waste_reviews.threshold_sweep(read_audit_inputs(spark, data_dir), max_threshold)
    )


THRESHOLD_SWEEP_SQL = f"""
WITH {AUDITED_CTE}
SELECT threshold, count(cost) AS wasted_licenses, coalesce(sum(cost), 0)::DOUBLE AS monthly_waste,
       monthly_waste / (SELECT nullif(sum(cost), 0) FROM audited) * 100 AS pct_waste
FROM range(31) AS thresholds (threshold)
LEFT JOIN audited ON if(tier = 'terminated', 0, logins_last_30_days) <= threshold
GROUP BY threshold
"""


def inactivity_audit(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Summarize inactive seats and their cost per tool at 30, 60 and 90 days since last login."""
    return result(
        waste_reviews.summarize_inactivity(read_audit_inputs(spark, data_dir), as_of)
    )


INACTIVITY_AUDIT_SQL = f"""
WITH {AUDITED_CTE},
periods AS (SELECT *, unnest([30, 60, 90]) AS period FROM audited),
cutoffs AS (SELECT *, DATE '2025-06-30' - period AS cutoff_date FROM periods)
SELECT tool_name, period::BIGINT AS inactivity_days, cutoff_date, count(*) AS licenses_audited,
       count(*) FILTER (last_login_date <= cutoff_date) AS inactive_licenses,
       sum(if(last_login_date <= cutoff_date, cost, 0))::DOUBLE AS inactive_cost,
       count(*) FILTER (last_login_date IS NULL) AS undated_licenses,
       sum(if(last_login_date IS NULL, cost, 0))::DOUBLE AS undated_cost
FROM cutoffs GROUP BY ALL
"""


def department_cut_list(
    spark: SparkSession, data_dir: str, top_n: int = 10, rules: WasteRules = AUDIT
) -> DataFrame:
    """Return the `top_n` employees in each department by wasted seat cost."""
    tallied_seats = waste.tally(read_audit_inputs(spark, data_dir), rules)
    return result(waste_reviews.rank_employees_by_waste(tallied_seats, top_n))


DEPARTMENT_CUT_LIST_SQL = f"""
WITH {AUDITED_CTE}
SELECT department,
       row_number() OVER (PARTITION BY department ORDER BY sum(cost) DESC, emp_id) AS rank_no,
       emp_id, count(*) AS wasted_licenses, sum(cost)::DOUBLE AS monthly_waste,
       string_agg(DISTINCT tool_name, '|' ORDER BY tool_name) AS tools,
       monthly_waste / nullif(sum(sum(cost)) OVER (PARTITION BY department), 0) AS department_share
FROM audited WHERE wasted AND department IS NOT NULL
GROUP BY department, emp_id QUALIFY rank_no <= 10
"""


def deduplicated_audit(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Compute how much duplicate input rows overstate the reported waste for each tool."""
    return result(
        waste_reviews.compute_waste_overstatement(
            read_audit_inputs(spark, data_dir), rules
        )
    )


DEDUPLICATED_AUDIT_SQL = f"""
WITH {AUDITED_CTE},
ranked AS (
    SELECT *, wasted AND 1 = row_number() OVER (
        PARTITION BY sub_id
        ORDER BY last_login_date DESC NULLS LAST, logins_last_30_days DESC NULLS LAST,
                 tier = 'terminated' DESC, monthly_cost DESC NULLS LAST, tool_name) AS kept
    FROM audited
)
SELECT tool_name, count(*) FILTER (wasted) AS reported_licenses,
       sum(if(wasted, cost, 0))::DOUBLE AS reported_waste, count(*) FILTER (kept) AS wasted_seats,
       sum(if(kept, cost, 0))::DOUBLE AS monthly_waste,
       sum(if(wasted AND NOT kept, cost, 0))::DOUBLE AS overstated
FROM ranked GROUP BY tool_name
"""


def unaudited_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find paid seats excluded from the audit by a missing or mismatched employee or usage row."""
    return result(
        waste_reviews.find_unaudited_seats(read_audit_inputs(spark, data_dir))
    )


UNAUDITED_SEATS_SQL = """
SELECT * FROM (
    SELECT sub_id, emp_id, tool_name, monthly_cost::DOUBLE AS monthly_cost,
           CASE WHEN NOT EXISTS (FROM employees WHERE emp_id = seat.emp_id) THEN 'no_employee'
                WHEN NOT EXISTS (FROM usage_logs WHERE sub_id = seat.sub_id) THEN 'no_usage'
                WHEN NOT EXISTS (
                    FROM usage_logs
                    WHERE sub_id = seat.sub_id AND emp_id = seat.emp_id
                      AND tool_name = seat.tool_name
                ) THEN 'usage_mismatch' END AS reason,
           EXISTS (FROM employees WHERE emp_id = seat.emp_id AND status = 'Terminated')
               AS holder_terminated
    FROM subscriptions seat WHERE license_status = 'Active'
) WHERE reason IS NOT NULL
"""


def audit_bi_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the seats that cause discrepancies between the audit and dashboard totals."""
    return result(
        waste_reviews.dashboard_disagreements(read_audit_inputs(spark, data_dir))
    )


AUDIT_BI_DISAGREEMENTS_SQL = f"""
WITH {DASHBOARD_CTE}
SELECT sub_id, emp_id, tool_name, monthly_cost::DOUBLE AS monthly_cost,
       CASE WHEN (license_status = 'Active' AND usage_agrees) IS NOT TRUE THEN 'absent'
            WHEN status = 'Terminated' THEN 'terminated'
            WHEN logins_last_30_days = 0 THEN 'zombie'
            WHEN logins_last_30_days <= 4 THEN 'at_risk'
            ELSE 'healthy' END AS audit_tier,
       tier AS bi_tier
FROM dashboard WHERE audit_tier <> bi_tier AND (audit_tier, bi_tier) <> ('absent', 'healthy')
"""
