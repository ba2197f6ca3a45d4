"""Follow-up audit analyses: threshold sensitivity, rankings, coverage gaps and comparisons."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.money import percentage, share
from seatlens.functions.nulls import present, total
from seatlens.functions.text import format_sorted_list
from seatlens.operators.seats import active_seats, staff
from seatlens.operators.skew import flagged
from seatlens.operators.waste import (
    SEAT_COLUMNS,
    USAGE_COLUMNS,
    AuditInputs,
    is_wasted,
    summarize_usage,
    tally,
    join_seats_with_usage,
)
from seatlens.rules import (
    ABSENT,
    AUDIT,
    DASHBOARD,
    HEALTHY,
    HEALTHY_LABEL,
    TIERS_WORST_FIRST,
    WasteRules,
)
from seatlens.schemas import SEAT_KEY
from seatlens.sources.scratch import materialize


def threshold_sweep(inputs: AuditInputs, max_threshold: int = 30) -> DataFrame:
    """Compute audit totals for each low-usage threshold from 0 to `max_threshold` in one pass."""
    logins = F.col("logins_last_30_days")
    wasted_from = F.when(logins <= max_threshold, F.greatest(logins, F.lit(0))).alias(
        "wasted_from"
    )
    usage = inputs.usage_logs.groupBy(*SEAT_KEY, wasted_from).agg(
        F.count("*").alias("rows")
    )
    histogram = (
        join_seats_with_usage(inputs.employees, inputs.subscriptions, usage)
        .withColumn(
            "wasted_from",
            F.when(F.col("terminated"), 0).otherwise(F.col("wasted_from")),
        )
        .groupBy("wasted_from")
        .agg(
            F.sum(F.col("weight") * F.col("rows")).alias("licenses"),
            F.sum(F.col("weighted_cost") * F.col("rows")).alias("cost"),
        )
    )
    # An empty histogram bin keeps every threshold in the result even when nothing was audited.
    empty_bin = usage.sparkSession.range(1).select(F.lit(0).alias("licenses"))
    wasted = F.col("wasted_from") <= F.col("threshold")
    return (
        histogram.unionByName(empty_bin, allowMissingColumns=True)
        .withColumn("threshold", F.explode(F.sequence(F.lit(0), F.lit(max_threshold))))
        .groupBy("threshold")
        .agg(
            total("licenses", where=wasted).alias("wasted_licenses"),
            total("cost", where=wasted).alias("monthly_waste"),
            percentage(total("cost", where=wasted), total("cost")).alias("pct_waste"),
        )
    )


def summarize_inactivity(
    inputs: AuditInputs, as_of: date, days: Sequence[int] = (30, 60, 90)
) -> DataFrame:
    """Summarize, per tool, the audited seats inactive for at least each period in `days`.

    Seats with a null last login date are counted separately because their idle time is unknown.
    """
    last_login = F.col("last_login_date")
    cutoffs = {period: as_of - timedelta(days=period) for period in days}
    filters = {"audited": F.lit(True), "undated": last_login.isNull()}
    filters |= {
        f"idle_{period}": last_login <= F.lit(cutoff)
        for period, cutoff in cutoffs.items()
    }
    usage = summarize_usage(
        inputs.usage_logs,
        AUDIT,
        *(F.count_if(cond).alias(name) for name, cond in filters.items()),
    )
    tool_totals = (
        join_seats_with_usage(inputs.employees, inputs.subscriptions, usage)
        .groupBy("tool_name")
        .agg(
            *(
                total(F.col("weight") * F.col(name)).alias(f"{name}_licenses")
                for name in filters
            ),
            *(
                total(F.col("weighted_cost") * F.col(name)).alias(f"{name}_cost")
                for name in filters
            ),
        )
    )
    periods = [
        F.struct(
            F.lit(period).alias("inactivity_days"),
            F.lit(cutoff).alias("cutoff_date"),
            F.col("audited_licenses").alias("licenses_audited"),
            F.col(f"idle_{period}_licenses").alias("inactive_licenses"),
            F.col(f"idle_{period}_cost").alias("inactive_cost"),
        )
        for period, cutoff in cutoffs.items()
    ]
    return tool_totals.select(
        "tool_name", F.inline(F.array(periods)), "undated_licenses", "undated_cost"
    )


def rank_employees_by_waste(tally_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` employees by monthly waste in each department, given an audit tally."""
    employee_waste = materialize(
        tally_df.filter(is_wasted() & present("department"))
        .groupBy("department", "emp_id")
        .agg(
            F.sum("licenses").alias("wasted_licenses"),
            total("cost").alias("monthly_waste"),
            # The set is bounded by the number of tool names, not by the employee's seat count.
            format_sorted_list(F.collect_set("tool_name")).alias("tools"),
        )
    )
    dept_waste = employee_waste.groupBy("department").agg(
        F.sum("monthly_waste").alias("all_waste")
    )
    # Spark applies the rank limit in each task before the shuffle, so department skew is safe.
    rank_window = Window.partitionBy("department").orderBy(
        F.desc("monthly_waste"), "emp_id"
    )
    return (
        employee_waste.withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .join(dept_waste, "department")
        .select(
            "department",
            "rank_no",
            "emp_id",
            "wasted_licenses",
            "monthly_waste",
            "tools",
            share(F.col("monthly_waste"), F.col("all_waste")).alias("department_share"),
        )
    )


def compute_waste_overstatement(
    inputs: AuditInputs, rules: WasteRules = AUDIT
) -> DataFrame:
    """Compare each tool's reported waste with its waste after deduplicating by seat id.

    Deduplication keeps the row with the latest login. Ties are broken by most logins, then
    terminated holder, then highest cost, then tool name in ascending order.
    """
    low_usage = (
        rules.label(rules.usage_tier(F.col("logins_last_30_days"))) != HEALTHY_LABEL
    )
    usage = summarize_usage(
        inputs.usage_logs,
        AUDIT,
        F.count("*").alias("usage_rows"),
        F.count_if(low_usage).alias("low_rows"),
        F.max(F.struct(*USAGE_COLUMNS, low_usage.alias("low"))).alias("freshest"),
    )
    terminated_is_waste = rules.terminated_label != HEALTHY_LABEL
    terminated_rows = F.col("usage_rows") if terminated_is_waste else F.lit(0)
    wasted_rows = F.when(F.col("terminated"), terminated_rows).otherwise(
        F.col("low_rows")
    )
    seats = join_seats_with_usage(inputs.employees, inputs.subscriptions, usage)
    candidates = seats.groupBy("sub_id", "tool_name").agg(
        F.sum(F.col("weight") * wasted_rows).alias("licenses"),
        F.sum(F.col("weighted_cost") * wasted_rows).alias("cost"),
        F.max(F.struct("freshest", "terminated", "top_cost")).alias("best"),
    )
    # Each seat id now has one row per tool name, so window partitions stay small.
    dedup_window = Window.partitionBy("sub_id").orderBy(F.desc("best"), "tool_name")
    is_top_ranked = F.row_number().over(dedup_window) == 1
    wasted = F.when(F.col("best.terminated"), terminated_is_waste).otherwise(
        F.col("best.freshest.low")
    )
    return (
        candidates.withColumn("counts", is_top_ranked & wasted)
        .groupBy("tool_name")
        .agg(
            total("licenses").alias("reported_licenses"),
            total("cost").alias("reported_waste"),
            F.count_if("counts").alias("wasted_seats"),
            total("best.top_cost", where=F.col("counts")).alias("monthly_waste"),
        )
        .withColumn("overstated", F.col("reported_waste") - F.col("monthly_waste"))
    )


def find_unaudited_seats(inputs: AuditInputs) -> DataFrame:
    """Return paid seats excluded from the audit, each with the first applicable reason."""
    holders = staff(inputs.employees).select("emp_id", "terminated")
    seats = (
        active_seats(inputs.subscriptions)
        .select(SEAT_COLUMNS)
        .join(holders, "emp_id", "left")
    )
    # This filter is highly selective, which keeps the final lookup small.
    unaudited = flagged(
        seats, inputs.usage_logs.select(SEAT_KEY), "usage_matches"
    ).filter(F.col("terminated").isNull() | ~F.col("usage_matches"))
    reason = (
        F.when(F.col("terminated").isNull(), "no_employee")
        .when(F.col("has_usage"), "usage_mismatch")
        .otherwise("no_usage")
    )
    return flagged(unaudited, inputs.usage_logs.select("sub_id"), "has_usage").select(
        *SEAT_KEY,
        "monthly_cost",
        reason.alias("reason"),
        F.col("terminated").eqNullSafe(True).alias("holder_terminated"),
    )


def dashboard_disagreements(inputs: AuditInputs) -> DataFrame:
    """Return seats that the audit and the dashboard assign to different tiers.

    Seats that the audit skips and the dashboard classifies as healthy are excluded, since they
    appear in neither report.
    """
    status = F.col("status")
    logins = F.col("logins_last_30_days")
    usage = inputs.usage_logs.select(
        "sub_id",
        F.col("emp_id").alias("user"),
        F.col("tool_name").alias("used_tool"),
        logins,
    )
    is_audited = (
        AUDIT.is_active(F.col("license_status"))
        & (F.col("user") == F.col("emp_id"))
        & (F.col("used_tool") == F.col("tool_name"))
    )
    audit_tier = F.when(is_audited, AUDIT.tier(status, logins))
    dashboard_tier = DASHBOARD.tier(status, logins)
    return (
        active_seats(inputs.subscriptions, DASHBOARD)
        .select(SEAT_COLUMNS)
        .join(usage, "sub_id")
        .join(inputs.employees.select("emp_id", status), "emp_id")
        .filter(F.coalesce(audit_tier, F.lit(HEALTHY)) != dashboard_tier)
        .select(
            *SEAT_KEY,
            "monthly_cost",
            F.coalesce(audit_tier, F.lit(ABSENT)).alias("audit_tier"),
            dashboard_tier.alias("bi_tier"),
        )
    )


def compare_audits(
    before: AuditInputs, after: AuditInputs, rules: WasteRules = AUDIT
) -> DataFrame:
    """Return the seat count and costs for each tier transition between two audits.

    Each seat id is assigned the worst tier and the highest cost among its audited rows.
    """
    runs = ("before", "after")
    tallies = (
        tally(before, rules)
        .withColumn("run", F.lit("before"))
        .unionByName(tally(after, rules).withColumn("run", F.lit("after")))
    )
    measures = []
    for run in runs:
        in_run = F.col("run") == run
        matched_tiers = [
            F.when(F.bool_or(in_run & (F.col("tier") == t)), t)
            for t in TIERS_WORST_FIRST
        ]
        measures += [
            F.coalesce(*matched_tiers, F.lit(ABSENT)).alias(f"tier_{run}"),
            F.max(F.when(in_run, F.col("top_cost"))).alias(f"cost_{run}"),
        ]
    costs = [total(f"cost_{run}").alias(f"cost_{run}") for run in runs]
    seats = tallies.groupBy("sub_id").agg(*measures)
    return seats.groupBy("tier_before", "tier_after").agg(
        F.count("*").alias("seats"), *costs
    )
