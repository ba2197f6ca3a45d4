"""Employee status history, post-termination activity and chargeback from the personnel feed."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month, month_number
from seatlens.functions.nulls import present, total
from seatlens.functions.text import fold
from seatlens.operators.logins import filter_successful_logins
from seatlens.operators.seats import seat_costs
from seatlens.operators.skew import as_of_join, latest, salted_join, with_adjacent_value
from seatlens.rules import DASHBOARD
from seatlens.schemas import CHANGE_ORDER


def get_effective_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes by employee and timestamp, keeping the latest correction (highest id)."""
    state = F.max_by(F.struct("department", "status"), "change_id").alias("state")
    key_cols = ["emp_id", "changed_at"]
    return changes.groupBy(key_cols).agg(state).select(*key_cols, "state.*")


def build_status_periods(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of employee department and status; `valid_to` is exclusive."""
    state = F.struct("department", "status")
    effective_changes = get_effective_changes(changes).withColumn(
        "status", fold(F.col("status"))
    )
    effective_changes = with_adjacent_value(
        effective_changes, "emp_id", "changed_at", state, "previous"
    )
    period_starts = effective_changes.filter(~state.eqNullSafe(F.col("previous"))).drop(
        "previous"
    )
    periods = with_adjacent_value(
        period_starts,
        "emp_id",
        "changed_at",
        F.col("changed_at"),
        "valid_to",
        following=True,
    )
    return periods.select(
        "emp_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
        "department",
        "status",
        F.isnull("valid_to").alias("is_current"),
    )


def logins_after_termination(events: DataFrame, changes: DataFrame) -> DataFrame:
    """Summarize logins made while terminated, per employee, termination and tool."""
    is_terminated = DASHBOARD.is_terminated(F.col("status"))
    first_terminations = (
        changes.filter(is_terminated)
        .groupBy("emp_id")
        .agg(F.min("changed_at").alias("exit"))
    )
    # This pre-filter removes nearly all logins before the more expensive as-of join.
    candidate_logins = (
        salted_join(
            filter_successful_logins(events, "emp_id"), first_terminations, ["emp_id"]
        )
        .filter(F.col("login_time") >= F.col("exit"))
        .groupBy("emp_id", "tool_name", "login_time")
        .agg(F.count_distinct("event_id").alias("logins"))
    )
    statuses = get_effective_changes(changes).drop("department")
    return (
        as_of_join(candidate_logins, statuses, "emp_id", "login_time", "changed_at")
        .filter(is_terminated)
        .groupBy("emp_id", F.col("changed_at").alias("terminated_at"), "tool_name")
        .agg(
            F.sum("logins").alias("logins"),
            F.min("login_time").alias("first_login"),
            F.max("login_time").alias("last_login"),
        )
        .withColumn(
            "days_after",
            F.datediff(F.to_date("last_login"), F.to_date("terminated_at")),
        )
    )


def billing_after_termination(
    changes: DataFrame, subscriptions: DataFrame, history: DataFrame
) -> DataFrame:
    """Summarize the duration and cost of billing after the termination month, per department."""
    terminated_employees = (
        latest(changes, "emp_id", CHANGE_ORDER)
        .filter(DASHBOARD.is_terminated(F.col("status")))
        .select(
            "emp_id", "department", month_number(F.col("changed_at")).alias("left_in")
        )
    )
    # The collected set holds one entry per month, so it stays small however many rows a seat has.
    billed_months = (
        history.filter(present("sub_id"))
        .groupBy("emp_id", "sub_id")
        .agg(F.collect_set(month_number(F.col("billing_month"))).alias("billed"))
    )
    months_after_termination = F.filter(
        "billed", lambda month: month > F.col("left_in")
    )
    charges = (
        billed_months.join(terminated_employees, "emp_id")
        .withColumns(
            {
                "months": F.size(months_after_termination),
                "lag": F.array_max("billed") - F.col("left_in"),
            }
        )
        .filter(F.col("lag") > 0)
        .join(seat_costs(subscriptions), "sub_id", "left")
        .groupBy("emp_id")
        .agg(
            F.sum("months").alias("months"),
            F.sum(F.col("months") * F.col("monthly_cost")).alias("cost"),
            F.max("lag").alias("lag"),
        )
    )
    return (
        terminated_employees.join(charges, "emp_id", "left")
        .groupBy("department")
        .agg(
            F.count("*").alias("leavers"),
            F.count("lag").alias("billed_leavers"),
            total("months").alias("late_months"),
            total("cost").alias("late_cost"),
            # An exact median keeps one counter per distinct value, and `lag` has low cardinality.
            F.median("lag").alias("median_lag"),
        )
    )


def chargeback(
    changes: DataFrame, subscriptions: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute seat days and total, terminated-employee and idle costs per month and department.

    Each billed day is allocated to the seat holder's department at the end of that day. To avoid
    exploding bills into daily rows, they are summed per holder and month, then prorated across the
    holder's status intervals. Both sides of that join have at most one row per holder and date.
    """
    month = F.col("billing_month")
    monthly_holder_costs = (
        history.filter(present("sub_id", "billing_month"))
        .groupBy("sub_id", first_of_month(month).alias("billing_month"))
        .agg(F.min("emp_id").alias("holder"), (F.max("login_count") <= 0).alias("idle"))
        .join(seat_costs(subscriptions), "sub_id", "left")
        .groupBy("holder", "billing_month")
        .agg(
            F.count("*").alias("seats"),
            total("monthly_cost").alias("cost"),
            total("monthly_cost", where=F.col("idle")).alias("idle_cost"),
        )
    )
    # Null interval bounds are open-ended, so a holder with no status history gets the whole month.
    overlap_days = F.datediff(
        F.least("until", first_of_month(month, 1)), F.greatest("since", month)
    )
    join_condition = (F.col("holder") == F.col("emp_id")) & (overlap_days > 0)
    is_terminated = DASHBOARD.is_terminated(F.col("status"))

    def sum_prorated(cost_col: str, where: Column | None = None) -> Column:
        return total(F.col(cost_col) * overlap_days, where).cast("double") / F.day(
            F.last_day(month)
        )

    allocations = monthly_holder_costs.join(
        _build_daily_status_intervals(changes), join_condition, "left"
    )
    return allocations.groupBy("billing_month", "department").agg(
        F.sum(F.col("seats") * overlap_days).alias("seat_days"),
        sum_prorated("cost").alias("charged_cost"),
        sum_prorated("cost", where=is_terminated).alias("leaver_cost"),
        sum_prorated("idle_cost", where=~is_terminated).alias("idle_cost"),
    )


def _build_daily_status_intervals(changes: DataFrame) -> DataFrame:
    """Build intervals of each employee's end-of-day state, from `since` to `until` (exclusive).

    The first interval covers the time before any change and has a null start and state.
    """
    state = F.when(present("since"), F.struct("department", "status"))
    return (
        changes.withColumn(
            "since", F.explode(F.array(F.to_date("changed_at"), F.lit(None)))
        )
        .groupBy("emp_id", "since")
        .agg(F.max_by(state, F.struct(*CHANGE_ORDER)).alias("state"))
        .withColumn(
            "until", F.lead("since").over(Window.partitionBy("emp_id").orderBy("since"))
        )
        .select("emp_id", "since", "until", "state.*")
    )
