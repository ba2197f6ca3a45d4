"""The waste audit: classify paid seats into tiers and aggregate the cost of wasted seats.

An audited row joins an active subscription row to one employee row and one usage row, so
duplicate input rows cause join fan-out. Seat-level reports have to list every combination.
Totals avoid the fan-out by using `tally`, which pre-aggregates each input to one row per key
and multiplies the counts.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions.money import annualize, percentage
from seatlens.functions.nulls import present, total
from seatlens.operators.seats import active_seats
from seatlens.operators.skew import aggregate_by_key
from seatlens.rules import (
    AUDIT,
    DASHBOARD,
    HEALTHY_LABEL,
    TERMINATED,
    USAGE_TIERS,
    WasteRules,
)
from seatlens.schemas import SEAT_KEY

SEAT_COLUMNS = [*SEAT_KEY, "monthly_cost", "license_status"]
HOLDER_COLUMNS = ["name", "email", "department", "emp_status"]
USAGE_COLUMNS = ["last_login_date", "logins_last_30_days"]


class AuditInputs(NamedTuple):
    """The three input tables of an audit."""

    employees: DataFrame
    subscriptions: DataFrame
    usage_logs: DataFrame


def audited_rows(inputs: AuditInputs, rules: WasteRules = AUDIT) -> DataFrame:
    """Join active seats to their employee and usage rows. Seats missing either are excluded."""
    seats = active_seats(inputs.subscriptions, rules).select(SEAT_COLUMNS)
    usage = inputs.usage_logs.select(*rules.usage_key, *USAGE_COLUMNS)
    employees = inputs.employees.withColumn("emp_status", F.col("status"))
    # Join employees last so that their long text columns are shuffled only once.
    return (
        seats.join(usage, rules.usage_key)
        .join(employees.select("emp_id", *HOLDER_COLUMNS), "emp_id")
        .select(*SEAT_COLUMNS, *HOLDER_COLUMNS, *USAGE_COLUMNS)
    )


def classify(audited: DataFrame, rules: WasteRules = AUDIT) -> DataFrame:
    """Add each audited row's `waste_category`."""
    tier = rules.tier(F.col("emp_status"), F.col("logins_last_30_days"))
    return audited.withColumn("waste_category", rules.label(tier))


def is_wasted() -> Column:
    """Return a predicate matching wasted rows in the output of `classify` or `tally`."""
    return F.col("waste_category") != HEALTHY_LABEL


def build_waste_report(inputs: AuditInputs, rules: WasteRules = AUDIT) -> DataFrame:
    """Return every wasted row with its tier. Low-usage seats count as waste at full cost."""
    wasted = classify(audited_rows(inputs, rules), rules).filter(is_wasted())
    return wasted.withColumn("annual_waste", annualize(F.col("monthly_cost")))


def summarize_usage(
    usage_logs: DataFrame, rules: WasteRules, *agg_exprs: Column
) -> DataFrame:
    """Aggregate usage logs to one row per usage key, for use in `join_seats_with_usage`."""
    if rules.usage_key == SEAT_KEY:
        # Seats are grouped by the same key, so the join is one-to-one and needs no extra shuffle.
        return usage_logs.groupBy(SEAT_KEY).agg(*agg_exprs)
    return aggregate_by_key(usage_logs, rules.usage_key, *agg_exprs)


def join_seats_with_usage(
    employees: DataFrame,
    subscriptions: DataFrame,
    usage: DataFrame | None = None,
    rules: WasteRules = AUDIT,
) -> DataFrame:
    """Join active seats to employees and an optional usage summary, avoiding join fan-out.

    The result has the seat key, the employee's `department` and `terminated`, and the columns of
    `usage`. `weight` is the number of audited rows per usage row of the seat. `weighted_cost` is
    their total cost, `priced_weight` counts their non-null costs, and `top_cost` is the maximum.
    """
    seats = (
        active_seats(subscriptions, rules)
        .groupBy(SEAT_KEY)
        .agg(
            F.count("*").alias("weight"),
            F.count("monthly_cost").alias("priced_weight"),
            F.sum("monthly_cost").alias("weighted_cost"),
            F.max("monthly_cost").alias("top_cost"),
        )
    )
    if usage is not None:
        seats = seats.join(usage, rules.usage_key)
    employee_counts = employees.groupBy(
        "emp_id", "department", rules.is_terminated(F.col("status")).alias("terminated")
    ).agg(F.count("*").alias("holder_rows"))
    weighted_cols = {
        name: F.col(name) * F.col("holder_rows")
        for name in ("weight", "priced_weight", "weighted_cost")
    }
    return (
        seats.join(employee_counts, "emp_id")
        .withColumns(weighted_cols)
        .drop("holder_rows")
    )


def tally(inputs: AuditInputs, rules: WasteRules = AUDIT) -> DataFrame:
    """Compute the count and cost of audited rows for each seat, department and tier.

    `licenses` is the row count, `cost` the total cost and `top_cost` the maximum. Both cost
    columns are null if no row has a cost.
    """
    usage_tier = rules.usage_tier(F.col("logins_last_30_days"))
    usage = summarize_usage(
        inputs.usage_logs,
        rules,
        *(F.count_if(usage_tier == t).alias(t) for t in USAGE_TIERS),
    )
    seats = join_seats_with_usage(inputs.employees, inputs.subscriptions, usage, rules)
    id_cols = [name for name in seats.columns if name not in USAGE_TIERS]
    usage_rows = F.col("usage_rows")
    return (
        seats.unpivot(id_cols, list(USAGE_TIERS), "tier", "usage_rows")
        .filter(usage_rows > 0)
        .withColumn(
            "tier", F.when(F.col("terminated"), TERMINATED).otherwise(F.col("tier"))
        )
        .select(
            *SEAT_KEY,
            "department",
            "tier",
            rules.label(F.col("tier")).alias("waste_category"),
            (F.col("weight") * usage_rows).alias("licenses"),
            (F.col("weighted_cost") * usage_rows).alias("cost"),
            "top_cost",
        )
    )


def compact_tally(tally_df: DataFrame) -> DataFrame:
    """Aggregate `tally` output by department, tool and category, a grain that serves all rollups."""
    return tally_df.groupBy("department", "tool_name", "waste_category").agg(
        F.sum("licenses").alias("licenses"), F.sum("cost").alias("cost")
    )


def aggregate_waste_by(tally_df: DataFrame, key: str) -> DataFrame:
    """Return `wasted_licenses` and `monthly_waste` for each non-null value of `key`."""
    return (
        tally_df.filter(is_wasted() & present(key))
        .groupBy(key)
        .agg(
            F.sum("licenses").alias("wasted_licenses"),
            total("cost").alias("monthly_waste"),
        )
    )


def roll_up_waste(tally_df: DataFrame, key: str) -> DataFrame:
    """Return monthly and annual waste per department or tool, sorted by waste descending."""
    return (
        aggregate_waste_by(tally_df, key)
        .withColumn("annual_waste", annualize(F.col("monthly_waste")))
        .orderBy(F.desc("monthly_waste"), key)
    )


def top_tools(tally_df: DataFrame, limit: int = 5) -> DataFrame:
    """The tools that waste the most each month. Ties go to the lesser name."""
    return (
        aggregate_waste_by(tally_df, "tool_name")
        .orderBy(F.desc("monthly_waste"), "tool_name")
        .limit(limit)
    )


def category_summary(tally_df: DataFrame) -> DataFrame:
    """Return the count and monthly cost of wasted rows per waste category."""
    summary = aggregate_waste_by(tally_df, "waste_category").withColumnRenamed(
        "wasted_licenses", "count"
    )
    return summary.orderBy("waste_category")


def compute_audit_totals(tally_df: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the audit's summary metrics. `pct_waste` is a share of audited spend, not of seats."""
    monthly_waste = total("cost", where=is_wasted())
    return tally_df.groupBy(*group_cols).agg(
        total("licenses").alias("licenses_audited"),
        total("licenses", where=is_wasted()).alias("wasted_licenses"),
        monthly_waste.alias("monthly_waste"),
        annualize(monthly_waste).alias("annual_waste"),
        percentage(monthly_waste, total("cost")).alias("pct_waste"),
    )


def dashboard_detail(inputs: AuditInputs) -> DataFrame:
    """Return the wasted seats for the dashboard, using its lenient rules."""
    return build_waste_report(inputs, DASHBOARD).select(
        "emp_id",
        F.col("name").alias("employee_name"),
        "department",
        F.col("emp_status").alias("employee_status"),
        "tool_name",
        "monthly_cost",
        "last_login_date",
        F.col("logins_last_30_days").cast("bigint"),
        "waste_category",
    )


def dashboard_summary(tally_df: DataFrame) -> DataFrame:
    """Aggregate waste by tool and tier. Unlike `roll_up_waste`, keep null tools and null sums."""
    return (
        tally_df.filter(is_wasted())
        .groupBy("tool_name", "waste_category")
        .agg(
            F.sum("licenses").alias("unused_license_count"),
            F.sum("cost").alias("total_monthly_waste"),
            annualize(F.sum("cost")).alias("total_annualized_waste"),
        )
        .orderBy(
            F.desc_nulls_last("total_monthly_waste"), "tool_name", "waste_category"
        )
    )


def dashboard_cube(tally_df: DataFrame) -> DataFrame:
    """Compute waste subtotals for every combination of department, tool and tier.

    `rolled_up` is the grouping id: it adds 4, 2 and 1 respectively for each dimension that is
    aggregated over. This distinguishes a subtotal from a group whose value is actually null.
    """
    dimensions = ["department", "tool_name", "waste_category"]
    return (
        tally_df.filter(is_wasted())
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            F.sum("licenses").alias("wasted_licenses"),
            F.count_distinct("emp_id").alias("employees_affected"),
            F.sum("cost").alias("monthly_waste"),
        )
        .select(
            "rolled_up",
            *dimensions,
            "wasted_licenses",
            "employees_affected",
            "monthly_waste",
        )
    )
