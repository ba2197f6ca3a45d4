"""Cohort retention: how many employees who started on a tool together keep logging in.

A cohort member is an (employee, tool) pair, so resubscribing does not start a new cohort.
A member starts in its first billed month, regardless of usage. Never filter the history by month
before applying these operators, as that would shift the cohort start dates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import MONTHS_PER_YEAR, month_number, months_elapsed
from seatlens.functions.money import percentage
from seatlens.functions.nulls import present
from seatlens.operators.seats import staff
from seatlens.operators.skew import salted_join, with_key_aggregates

MEMBER_KEY = ["emp_id", "tool_name"]
COHORT_KEY = ["cohort_month", "tool_name"]
CELL_KEY = [*COHORT_KEY, "months_active"]

# Retention is tracked for a member's first year.
HORIZON_MONTHS = 12

# Fitted values this close to zero are floating-point noise.
NOISE_FLOOR = 1e-9


def filter_retention_rows(history: DataFrame) -> DataFrame:
    """Keep rows with a non-null member key and billing month; only these count toward retention."""
    return history.filter(present(*MEMBER_KEY, "billing_month"))


def cohort_starts(history: DataFrame) -> DataFrame:
    """Return each member's earliest billing date.

    The date is not truncated to the month, so a mid-month start forms a separate cohort.
    """
    return history.groupBy(MEMBER_KEY).agg(_cohort_month())


def cohort_activity(history: DataFrame) -> DataFrame:
    """Add `cohort_month` and `months_active` to each member's history rows."""
    with_cohort = with_key_aggregates(
        history.filter(present(*MEMBER_KEY)), MEMBER_KEY, _cohort_month()
    )
    offset = months_elapsed(F.col("cohort_month"), F.col("billing_month"))
    return with_cohort.withColumn("months_active", offset)


def filter_within_horizon(activity: DataFrame) -> DataFrame:
    """Keep rows whose `months_active` falls within a member's first year."""
    return activity.filter(F.col("months_active").between(0, HORIZON_MONTHS - 1))


def member_years(history: DataFrame, *by: str) -> DataFrame:
    """Aggregate history to one row per member and calendar `year`, with its `first_billed` date.

    `months` holds the active and total row counts for January to December. Pivoting months into
    columns lets partial aggregation shrink the data before the shuffle, and leaves only one row
    per year even for a heavily skewed member.
    """
    month = F.col("month")
    monthly_counts = [
        F.struct(
            F.count_if((month == month_of_year) & (F.col("login_count") > 0)).alias(
                "active"
            ),
            F.count_if(month == month_of_year).alias("present"),
        )
        for month_of_year in range(1, MONTHS_PER_YEAR + 1)
    ]
    return (
        filter_retention_rows(history)
        .withColumns(
            {"year": F.year("billing_month"), "month": F.month("billing_month")}
        )
        .groupBy(*MEMBER_KEY, *by, "year")
        .agg(
            F.min("billing_month").alias("first_billed"),
            F.array(monthly_counts).alias("months"),
        )
    )


def count_users(yearly_activity: DataFrame, *keys: str) -> DataFrame:
    """Sum active and total users by `keys`, which may include `months_active`.

    Expects `member_years` output with a `cohort_month` column. Both sums count history rows, so
    duplicates count twice and missing months are not counted.
    """
    year_start = F.make_date("year", F.lit(1), F.lit(1))
    monthly_activity = (
        yearly_activity.withColumn(
            "to_january", months_elapsed(F.col("cohort_month"), year_start)
        )
        .select("*", F.posexplode("months").alias("place", "rows"))
        .withColumn("months_active", F.col("to_january") + F.col("place"))
        .filter(F.col("rows.present") > 0)
    )
    return (
        filter_within_horizon(monthly_activity)
        .groupBy(*keys)
        .agg(
            F.sum("rows.active").alias("active_users"),
            F.sum("rows.present").alias("total_users"),
        )
    )


def retention_counts(history: DataFrame) -> DataFrame:
    """Count `active_users` and `total_users` per cohort, tool and month since the cohort start."""
    return count_users(_with_cohort(member_years(history)), *CELL_KEY)


def retention(history: DataFrame) -> DataFrame:
    """Return the retention table sorted by cohort, with percentages rounded to two decimals."""
    return (
        retention_counts(history)
        .select("*", _retention_percentage(places=2))
        .orderBy(CELL_KEY)
    )


def build_retention_heatmap(history: DataFrame) -> DataFrame:
    """Pivot retention into columns m0 to m11, with one row per cohort and tool."""
    offset = F.col("months_active")
    return (
        retention_counts(history)
        .groupBy(COHORT_KEY)
        .agg(
            F.max(F.when(offset == 0, F.col("total_users"))).alias("starting_users"),
            *(
                F.max(F.when(offset == month, _retention_percentage(places=2))).alias(
                    f"m{month}"
                )
                for month in range(HORIZON_MONTHS)
            ),
        )
    )


def find_retention_drops(
    history: DataFrame, min_drop: int = 20, min_users: int = 5
) -> DataFrame:
    """Find months in which a cohort's retention fell by at least `min_drop` percentage points.

    Both that month and the previous month must have at least `min_users` rows.
    """
    prev_month_window = (
        Window.partitionBy(COHORT_KEY).orderBy("months_active").rangeBetween(-1, -1)
    )
    counts = (
        retention_counts(history)
        .filter(F.col("total_users") >= min_users)
        .withColumns(
            {
                "active_before": F.max("active_users").over(prev_month_window),
                "total_before": F.max("total_users").over(prev_month_window),
            }
        )
    )
    # Cross-multiply integers so that rounding cannot exclude a drop exactly at the threshold.
    active, users, prev_active, prev_users = (
        F.col(name).cast("decimal(18,0)")
        for name in ("active_users", "total_users", "active_before", "total_before")
    )
    scaled_drop = 100 * (prev_active * users - active * prev_users)
    prev_percentage = percentage(prev_active, prev_users)
    return counts.filter(scaled_drop >= min_drop * users * prev_users).select(
        *CELL_KEY,
        "total_users",
        prev_percentage.alias("previous_percentage"),
        _retention_percentage(),
        (prev_percentage - _retention_percentage()).alias("drop_points"),
    )


def flag_segment(df: DataFrame, segment: DataFrame) -> DataFrame:
    """Add `in_segment`, true for rows whose `sub_id` occurs in `segment`."""
    segment_seats = (
        segment.select("sub_id").distinct().withColumn("in_segment", F.lit(True))
    )
    joined = salted_join(df, segment_seats, ["sub_id"], "left")
    return joined.select(*df.columns, F.isnotnull("in_segment").alias("in_segment"))


def segment_retention(history: DataFrame, segment: DataFrame) -> DataFrame:
    """Compute each tool's retention separately for seats inside and outside `segment`."""
    yearly_activity = _with_cohort(
        member_years(
            flag_segment(filter_retention_rows(history), segment), "in_segment"
        )
    )
    return count_users(
        yearly_activity, "tool_name", "in_segment", "months_active"
    ).select("*", _retention_percentage())


def department_retention(history: DataFrame, employees: DataFrame) -> DataFrame:
    """Compute retention per department and tool.

    The denominator is all members who started early enough to reach each month offset. Unlike in
    `retention`, a member whose seat is no longer billed counts as churned.
    """
    activity = filter_retention_rows(history).withColumn(
        "month", month_number(F.col("billing_month"))
    )
    # The set of distinct months is bounded by the date range, however many rows a member has.
    members = activity.groupBy(MEMBER_KEY).agg(
        F.min("month").alias("start"),
        F.collect_set(F.when(F.col("login_count") > 0, F.col("month"))).alias("used"),
    )
    month = F.col("start") + F.col("months_active")
    return (
        members.join(staff(employees), "emp_id", "left")
        .withColumn("months_active", F.explode(F.lit(list(range(HORIZON_MONTHS)))))
        .filter(month <= activity.agg(F.max("month")).scalar())
        .groupBy("department", "tool_name", "months_active")
        .agg(
            F.count("*").alias("members"),
            F.count_if(F.array_contains("used", month)).alias("retained"),
        )
        .withColumn(
            "retention_percentage", percentage(F.col("retained"), F.col("members"))
        )
    )


def usage_decay(history: DataFrame) -> DataFrame:
    """Fit a per-tool linear regression of log(1 + logins) over each member's first year."""
    x = F.col("months_active")
    y = F.log1p(F.greatest("login_count", F.lit(0)))
    points = filter_within_horizon(
        cohort_activity(filter_retention_rows(history))
    ).filter(present("login_count"))
    fits = points.groupBy("tool_name").agg(
        F.count("*").alias("points"),
        _denoise(F.regr_slope(y, x)).alias("slope"),
        _denoise(F.regr_intercept(y, x)).alias("intercept"),
        _denoise(F.when(F.min(y) < F.max(y), F.regr_r2(y, x))).alias("r_squared"),
        (F.min(x) < F.max(x)).alias("spans_months"),
    )
    return fits.filter("spans_months").drop("spans_months")


def _cohort_month() -> Column:
    return F.min("billing_month").alias("cohort_month")


def _with_cohort(yearly_activity: DataFrame) -> DataFrame:
    cohort_start = F.min("first_billed").over(Window.partitionBy(MEMBER_KEY))
    return yearly_activity.withColumn("cohort_month", cohort_start)


def _retention_percentage(places: int | None = None) -> Column:
    value = percentage(F.col("active_users"), F.col("total_users"), places)
    return value.alias("retention_percentage")


def _denoise(value: Column) -> Column:
    return F.when(F.abs(value) < NOISE_FLOOR, 0.0).otherwise(value)
