"""Intermediate steps of the audit and retention queries, for tracing how a metric is derived."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import cohorts, seats, segments, waste
from seatlens.queries.cohorts import (
    ACTIVITY_CTE,
    RETENTION_CELLS_CTE,
    JANUARY_SEATS_CTE,
)
from seatlens.queries.common import (
    AS_OF,
    AUDITED_CTE,
    DASHBOARD_CTE,
    read_audit_inputs,
    normalize_text_sql,
    result,
    read_usage_history,
)
from seatlens.queries.waste import ACTION_RULES
from seatlens.rules import AUDIT, DASHBOARD, HEALTHY_LABEL, WasteRules
from seatlens.schemas import SEAT_KEY
from seatlens.sources.tables import read_table

AS_DOUBLE = "REPLACE (monthly_cost::DOUBLE AS monthly_cost)"


def active_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions considered active under the audit rules."""
    return result(seats.active_seats(read_table(spark, data_dir, "subscriptions")))


ACTIVE_SEATS_SQL = (
    f"SELECT * {AS_DOUBLE} FROM subscriptions WHERE license_status = 'Active'"
)


def active_seats_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscriptions considered active under the dashboard rules."""
    return result(
        seats.active_seats(read_table(spark, data_dir, "subscriptions"), DASHBOARD)
    )


ACTIVE_SEATS_BI_SQL = f"""
SELECT * {AS_DOUBLE} FROM subscriptions WHERE {normalize_text_sql("license_status")} = 'active'
"""


def seat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join active seats to their employee and usage rows under the audit rules."""
    return result(waste.audited_rows(read_audit_inputs(spark, data_dir)))


SEAT_JOIN_SQL = f"""
WITH {AUDITED_CTE} SELECT * EXCLUDE (tier, wasted, waste_category, cost) {AS_DOUBLE} FROM audited
"""


def seat_join_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's joined seat rows, using only `sub_id` as the usage join key."""
    return result(waste.audited_rows(read_audit_inputs(spark, data_dir), DASHBOARD))


def classify_seats(
    spark: SparkSession, data_dir: str, rules: WasteRules = AUDIT
) -> DataFrame:
    """Assign a waste category to every audited row, including healthy seats."""
    return waste.classify(seat_join(spark, data_dir), rules)


CLASSIFY_SEATS_SQL = f"""
WITH {AUDITED_CTE} SELECT * EXCLUDE (tier, wasted, cost) {AS_DOUBLE} FROM audited
"""


def classify_seats_configured(
    spark: SparkSession, data_dir: str, rules: WasteRules = ACTION_RULES
) -> DataFrame:
    """Assign a waste category to every audited row using a custom threshold and labels."""
    return result(
        waste.classify(
            waste.audited_rows(read_audit_inputs(spark, data_dir), rules), rules
        )
    )


CLASSIFY_SEATS_CONFIGURED_SQL = f"""
SELECT *, CASE WHEN emp_status = 'Terminated' OR logins_last_30_days = 0 THEN 'Reclaim'
               WHEN logins_last_30_days <= 9 THEN 'Review'
               ELSE 'Active & Used' END AS waste_category
FROM ({SEAT_JOIN_SQL})
"""


def classify_seats_bi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a waste category to every dashboard row, using null for healthy seats."""
    classified_seats = waste.classify(seat_join_bi(spark, data_dir), DASHBOARD)
    return classified_seats.replace(HEALTHY_LABEL, None, subset="waste_category")


CLASSIFY_SEATS_BI_SQL = f"""
WITH {DASHBOARD_CTE}
SELECT sub_id, emp_id, tool_name, monthly_cost::DOUBLE AS monthly_cost, license_status, name, email,
       department, status AS emp_status, last_login_date, logins_last_30_days, waste_category
FROM dashboard
"""

SEAT_JOIN_BI_SQL = f"SELECT * EXCLUDE (waste_category) FROM ({CLASSIFY_SEATS_BI_SQL})"


def flag_segment(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Return all usage history rows, flagging seats in the January-start segment."""
    january_seats = segments.starters(
        read_table(spark, data_dir, "subscriptions"), as_of
    )
    return cohorts.flag_segment(read_usage_history(spark, data_dir), january_seats)


FLAG_SEGMENT_SQL = f"""
WITH {JANUARY_SEATS_CTE}
SELECT *, (sub_id IN (SELECT sub_id FROM starters)) IS TRUE AS in_segment FROM historical_usage_logs
"""


def retention_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter usage history to the retention horizon (each cohort member's first year)."""
    activity = cohorts.filter_within_horizon(
        cohorts.cohort_activity(read_usage_history(spark, data_dir))
    )
    return activity.select(*SEAT_KEY, *activity.drop(*SEAT_KEY).columns)


RETENTION_HORIZON_SQL = f"WITH {ACTIVITY_CTE} FROM activity"


def retention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts used to compute each retention percentage, in no particular order."""
    return cohorts.retention_counts(read_usage_history(spark, data_dir))


RETENTION_COUNTS_SQL = f"""
WITH {RETENTION_CELLS_CTE} SELECT * EXCLUDE (unrounded, retention_percentage) FROM cells
"""
