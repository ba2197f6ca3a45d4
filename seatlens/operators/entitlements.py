"""Department entitlement policy: compare the seats employees are entitled to with those they hold."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.money import share
from seatlens.functions.nulls import present
from seatlens.functions.text import format_id
from seatlens.operators.pricing import with_list_cost
from seatlens.operators.seats import active_seats, get_paid_seats, staff
from seatlens.operators.skew import with_row_numbers
from seatlens.operators.totals import union_by_name
from seatlens.rules import AUDIT
from seatlens.schemas import SEAT_KEY
from seatlens.sources.scratch import materialize

# New seat ids look like S0001.
SEAT_ID_PREFIX, SEAT_ID_DIGITS = "S", 4


class Policy(NamedTuple):
    """The `tools` granted to each listed department, and the default tool for all other employees."""

    department_tools: DataFrame
    default_tool: str


def with_policy(employees: DataFrame, policy: Policy) -> DataFrame:
    """Return one row per employee with their `granted` tools and a `has_policy` flag."""
    granted_tools = F.coalesce(
        F.array_compact("tools"), F.array(F.lit(policy.default_tool))
    )
    return (
        staff(employees)
        .join(policy.department_tools, "department", "left")
        .select(
            "emp_id",
            "department",
            "terminated",
            granted_tools.alias("granted"),
            F.isnotnull("tools").alias("has_policy"),
        )
    )


def expand_entitlements(employees: DataFrame, policy: Policy) -> DataFrame:
    """Explode each employee's granted tools with their `position`, including terminated employees."""
    exploded_tools = F.posexplode("granted").alias("position", "tool_name")
    return with_policy(employees, policy).select("emp_id", exploded_tools)


def provision(employees: DataFrame, policy: Policy, prices: DataFrame) -> DataFrame:
    """Generate the subscription rows the policy requires, with consecutive ids and list prices.

    Ids are ordered by employee, then by position in the tool list. Unpriced tools get a null cost.
    """
    seats = with_row_numbers(
        expand_entitlements(employees, policy), order=["emp_id", "position"]
    )
    return with_list_cost(seats, prices).select(
        format_id(SEAT_ID_PREFIX, F.col("row_no"), SEAT_ID_DIGITS).alias("sub_id"),
        "emp_id",
        "tool_name",
        F.col("list_cost").alias("monthly_cost"),
        F.lit("Active").alias("license_status"),
    )


def find_off_policy_seats(
    subscriptions: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Return paid seats for tools that the policy does not grant to the seat holder."""
    return (
        get_paid_seats(subscriptions)
        .join(with_policy(employees, policy), "emp_id")
        .filter(~F.array_contains("granted", F.col("tool_name")))
        .select(*SEAT_KEY, "department", "monthly_cost", "has_policy")
    )


def compute_policy_budget(
    subscriptions: DataFrame, employees: DataFrame, policy: Policy, prices: DataFrame
) -> DataFrame:
    """Compute the list-price budget and cost of missing seats per department and granted tool."""
    counts = (
        _match_entitlements_to_seats(subscriptions, employees, policy)
        .groupBy("department", "tool_name")
        .agg(
            F.count("*").alias("entitled"),
            F.count_if("has_seat").alias("holders"),
            F.count_if(~F.col("has_seat")).alias("lacking"),
        )
    )
    return with_list_cost(counts, prices).select(
        *counts.columns,
        (F.col("entitled") * F.col("list_cost")).alias("monthly_budget"),
        (F.col("lacking") * F.col("list_cost")).alias("cost_to_fill"),
    )


def reassign(
    subscriptions: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Reassign terminated employees' seats to entitled employees without one, and cancel the rest.

    The cheapest seats are reassigned first, so the most expensive are cancelled. Seats and
    candidates are joined on their row number within each tool to avoid a many-to-many join.
    """
    terminated_employees = staff(employees).filter("terminated")
    reclaimable_seats = get_paid_seats(subscriptions).join(
        terminated_employees, "emp_id", "left_semi"
    )
    candidates = (
        _match_entitlements_to_seats(
            subscriptions.filter(present("sub_id")), employees, policy
        )
        .filter(~F.col("has_seat"))
        .select("tool_name", F.col("emp_id").alias("new_emp_id"))
    )
    ranked_seats = with_row_numbers(
        reclaimable_seats, order=["monthly_cost", "sub_id", "emp_id"], by=["tool_name"]
    )
    ranked_candidates = with_row_numbers(
        candidates, order=["new_emp_id"], by=["tool_name"]
    )
    decision = F.when(F.isnull("new_emp_id"), "cancel").otherwise("reassign")
    return ranked_seats.join(ranked_candidates, ["tool_name", "row_no"], "left").select(
        *SEAT_KEY, "monthly_cost", "new_emp_id", decision.alias("decision")
    )


def review_policy(
    usage_logs: DataFrame,
    employees: DataFrame,
    policy: Policy,
    min_usage_share: float = 0.25,
) -> DataFrame:
    """Recommend policy changes based on usage among each department's current employees.

    The advice is to 'drop' a granted tool if less than `min_usage_share` of employees use it above
    the low-usage threshold, and to 'add' any other tool that reaches that share.
    """
    current_employees = materialize(
        with_policy(employees, policy).filter(~F.col("terminated"))
    )
    above_threshold = F.col("logins_last_30_days") > AUDIT.low_usage_threshold
    tool_users = (
        usage_logs.filter(above_threshold & present("tool_name"))
        .select("emp_id", "tool_name")
        .distinct()
    )
    usage_and_grants = union_by_name(
        [
            tool_users.join(current_employees, "emp_id").select(
                "department", "tool_name", "emp_id"
            ),
            current_employees.select(
                "department", F.explode("granted").alias("tool_name")
            ),
        ]
    )
    tool_stats = usage_and_grants.groupBy("department", "tool_name").agg(
        F.count("emp_id").alias("users"),
        F.bool_or(F.isnull("emp_id")).alias("is_granted"),
    )
    headcounts = current_employees.groupBy(F.col("department").alias("of")).agg(
        F.count("*").alias("employees")
    )
    usage_share = share(F.col("users"), F.col("employees"))
    return (
        tool_stats.join(headcounts, F.col("department").eqNullSafe(F.col("of")))
        .filter(F.col("is_granted") != (usage_share >= min_usage_share))
        .select(
            "department",
            "tool_name",
            "employees",
            "users",
            usage_share.alias("use_share"),
            F.when(F.col("is_granted"), "drop").otherwise("add").alias("advice"),
        )
    )


def _match_entitlements_to_seats(
    subscriptions: DataFrame, employees: DataFrame, policy: Policy
) -> DataFrame:
    """Return each current employee's distinct granted tools with a `has_seat` flag."""
    entitlements = (
        with_policy(employees, policy)
        .filter(~F.col("terminated"))
        .select(
            "emp_id",
            "department",
            F.explode(F.array_distinct("granted")).alias("tool_name"),
        )
    )
    seat_counts = active_seats(subscriptions).groupBy("emp_id", "tool_name").count()
    return entitlements.join(seat_counts, ["emp_id", "tool_name"], "left").select(
        *entitlements.columns, F.isnotnull("count").alias("has_seat")
    )
