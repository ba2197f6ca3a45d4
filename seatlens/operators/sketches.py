"""Approximate aggregations using bounded-size sketches, for metrics that need not be exact."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month
from seatlens.functions.nulls import present
from seatlens.operators.logins import filter_successful_logins
from seatlens.operators.skew import with_row_numbers
from seatlens.sources.scratch import materialize

# Theta sketches are exact up to 2**13 distinct users, and beyond that have a relative standard
# error of about 1.1%. Unlike HyperLogLog, their estimate never depends on row order.
SKETCH_LG_K = 13

# Sketches from the scan tasks are first merged in this many groups, to avoid a single-task merge.
NUM_TASK_GROUPS = 512


def daily_user_sketches(events: DataFrame) -> DataFrame:
    """Return the exact `logins` count and a mergeable `users` sketch per tool and `day`."""
    logins = filter_successful_logins(events, "emp_id", "tool_name").select(
        "event_id",
        "tool_name",
        F.to_date("login_time").alias("day"),
        # Hash the id because the sketch ignores empty strings.
        F.xxhash64("emp_id").alias("user"),
    )
    return (
        logins.distinct()
        .groupBy("tool_name", "day")
        .agg(
            F.count("*").alias("logins"),
            F.theta_sketch_agg("user", SKETCH_LG_K).alias("users"),
        )
    )


def active_users(daily_sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches to each tool's logins and estimated users by day, month and overall."""
    day = F.col("day")
    periods = F.create_map(
        F.lit("day"),
        day,
        F.lit("month"),
        first_of_month(day),
        F.lit("all"),
        F.lit(None),
    )
    return (
        daily_sketches.select("*", F.explode(periods).alias("grain", "period_start"))
        .groupBy("tool_name", "grain", "period_start")
        .agg(
            F.sum("logins").alias("logins"),
            F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_LG_K)).alias(
                "active_users"
            ),
        )
    )


def login_quantiles(
    history: DataFrame, percentiles: tuple[int, ...] = (10, 25, 50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of monthly login counts per tool, within 0.1% of the true rank."""
    quantiles = F.percentile_approx(
        "login_count", [p / 100 for p in percentiles], accuracy=1000
    )
    return (
        history.filter(present("tool_name", "login_count"))
        .groupBy("tool_name")
        .agg(F.count("*").alias("row_count"), quantiles.alias("quantiles"))
        .select(
            "tool_name",
            "row_count",
            *(F.col("quantiles")[i].alias(f"p{p}") for i, p in enumerate(percentiles)),
        )
    )


def find_heavy_hitter_seats(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find seats with at least `min_share` of all event rows, in one pass without shuffling them.

    Every such seat is reported, and none with less than half that share. Each task group builds
    a frequent-items sketch, and the top-k counts are summed across groups. Sketch error and
    top-k truncation can each shift an estimate by up to a tenth of `min_share`.
    """
    top_k = math.ceil(10 / min_share)
    max_items_tracked = math.ceil(35 / min_share)
    group_summaries = materialize(
        events.filter(present("sub_id"))
        .withColumn("task_group", _task_group())
        .groupBy("task_group")
        .agg(
            F.expr(f"approx_top_k(sub_id, {top_k}, {max_items_tracked})").alias(
                "leaders"
            ),
            F.count("*").alias("deliveries"),
        )
    )
    return (
        group_summaries.select(F.inline("leaders").alias("sub_id", "seen"))
        .groupBy("sub_id")
        .agg(F.sum("seen").alias("estimated_rows"))
        .withColumn("total_rows", group_summaries.agg(F.sum("deliveries")).scalar())
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("total_rows"))
    )


def estimate_tool_overlap(history: DataFrame, prices: DataFrame) -> DataFrame:
    """Estimate the intersection and union of users for each pair of tools in the price list.

    Each tool is reduced to one theta sketch and only the sketches are compared. This avoids a
    user-level self-join, so the pairwise step is bounded by the size of the price list.
    """
    sketches = (
        history.filter(present("emp_id") & (F.col("login_count") > 0))
        .withColumn("task_group", _task_group())
        .groupBy("tool_name", "task_group")
        .agg(F.theta_sketch_agg(F.xxhash64("emp_id"), SKETCH_LG_K).alias("users"))
        .groupBy("tool_name")
        .agg(F.theta_union_agg("users", SKETCH_LG_K).alias("users"))
        .join(prices.select("tool_name", "tool_category"), "tool_name")
    )
    tools = with_row_numbers(sketches, order=["tool_name"])
    preceding_row_no = F.explode(F.sequence(F.lit(1), F.col("row_no") - 1)).alias(
        "row_no"
    )
    tool_struct = F.struct(sketches.columns)
    right_tools = tools.filter(F.col("row_no") > 1).select(
        tool_struct.alias("b"), preceding_row_no
    )
    pairs = tools.select(tool_struct.alias("a"), "row_no").join(right_tools, "row_no")
    union_size = F.theta_sketch_estimate(
        F.theta_union("a.users", "b.users", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("a.users", "b.users")
    )
    same_category = F.col("a.tool_category") == F.col("b.tool_category")
    return pairs.select(
        F.col("a.tool_name").alias("tool_a"),
        F.col("b.tool_name").alias("tool_b"),
        same_category.eqNullSafe(True).alias("same_category"),
        F.least(intersection_size, union_size).alias("shared_users"),
        union_size.alias("either_users"),
    )


def _task_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(NUM_TASK_GROUPS))
