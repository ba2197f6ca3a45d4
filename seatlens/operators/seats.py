"""Seat and employee definitions shared by the other operators.

The input tables have no constraints: an id can be duplicated, with identical or conflicting values.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present
from seatlens.operators.skew import aggregate_by_key
from seatlens.rules import AUDIT, WasteRules
from seatlens.schemas import SEAT_KEY


def active_seats(subscriptions: DataFrame, rules: WasteRules = AUDIT) -> DataFrame:
    """Return the subscription rows with an active (paid) license."""
    return subscriptions.filter(rules.is_active(F.col("license_status")))


def get_paid_seats(subscriptions: DataFrame) -> DataFrame:
    """Return one row per active seat with a complete key, at its max `monthly_cost` (0 if null)."""
    return (
        active_seats(subscriptions)
        .filter(present(*SEAT_KEY))
        .groupBy(SEAT_KEY)
        .agg(null_as_zero(F.max("monthly_cost")).alias("monthly_cost"))
    )


def seat_costs(subscriptions: DataFrame) -> DataFrame:
    """Return the maximum `monthly_cost` per `sub_id`, regardless of license status."""
    return aggregate_by_key(
        subscriptions, ["sub_id"], F.max("monthly_cost").alias("monthly_cost")
    )


def staff(employees: DataFrame) -> DataFrame:
    """Deduplicate employees, taking the minimum `department` and `terminated` if any row is."""
    return aggregate_by_key(
        employees.filter(present("emp_id")),
        ["emp_id"],
        F.min("department").alias("department"),
        F.bool_or(AUDIT.is_terminated(F.col("status"))).alias("terminated"),
    )
