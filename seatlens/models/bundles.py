"""Frequent itemset mining for tools that are used together."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.money import share
from seatlens.functions.nulls import present
from seatlens.functions.text import format_sorted_list
from seatlens.operators.skew import aggregate_by_key
from seatlens.rules import AUDIT
from seatlens.sources.scratch import materialize


def find_frequent_bundles(
    usage_logs: DataFrame, min_support: float = 0.005, min_users: int = 3
) -> DataFrame:
    """Return the sets of two or more tools that meet both `min_support` and `min_users`.

    Only usage above the low-usage threshold is counted.
    """
    is_active = F.col("logins_last_30_days") > AUDIT.low_usage_threshold
    user_tools = materialize(
        usage_logs.filter(is_active & present("emp_id", "tool_name"))
        .select("emp_id", "tool_name")
        .distinct()
    )
    n_users = user_tools.select("emp_id").distinct().count()
    min_count = max(min_users, math.ceil(Fraction(str(min_support)) * n_users))

    # Infrequent tools can't be in a bundle. Pruning them bounds baskets, even for service accounts.
    tool_counts = aggregate_by_key(
        user_tools, ["tool_name"], F.count("*").alias("users")
    )
    frequent_tools = tool_counts.filter(F.col("users") >= min_count)
    baskets = materialize(
        user_tools.join(frequent_tools, "tool_name", "left_semi")
        .groupBy("emp_id")
        .agg(F.collect_list("tool_name").alias("items"))
    )
    # FP-growth converts support back to a count by rounding up; subtract 0.5 to absorb float error.
    support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    itemsets = FPGrowth(minSupport=support).fit(baskets).freqItemsets
    return itemsets.filter(F.size("items") > 1).select(
        format_sorted_list(F.col("items")).alias("bundle"),
        F.size("items").alias("tool_count"),
        F.col("freq").alias("users"),
        share(F.col("freq"), F.lit(n_users)).alias("support"),
    )
