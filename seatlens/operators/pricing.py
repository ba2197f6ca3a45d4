"""Compare seats with the price list to find overcharges, misspelt names and overlapping tools."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present, total
from seatlens.functions.text import fold, format_sorted_list
from seatlens.operators.seats import get_paid_seats
from seatlens.sources.scratch import materialize


def with_list_cost(df: DataFrame, prices: DataFrame) -> DataFrame:
    """Add the `list_cost` of each row's tool; null if the tool is not listed."""
    list_prices = prices.select("tool_name", F.col("monthly_cost").alias("list_cost"))
    return df.join(list_prices, "tool_name", "left").select(*df.columns, "list_cost")


def compare_to_list_prices(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Return every subscription row with the difference between its billed cost and list price."""
    overcharge = F.col("monthly_cost") - F.col("list_cost")
    price_state = (
        F.when(F.isnull("list_cost"), "unpriced")
        .when(F.isnull("monthly_cost"), "no_cost")
        .when(overcharge > 0, "above")
        .when(overcharge < 0, "below")
        .otherwise("at_list")
    )
    seats = with_list_cost(
        subscriptions.select("sub_id", "tool_name", "monthly_cost"), prices
    )
    return seats.withColumns({"overcharge": overcharge, "price_state": price_state})


def match_tool_names(
    subscriptions: DataFrame, prices: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Return each unlisted tool name with its spend and best fuzzy match within `max_edits`.

    Matching ignores case and surrounding spaces. Each distinct name is compared only with listed
    names of similar length. This blocking loses no matches, as an edit changes length by at most one.
    """
    unlisted_tools = (
        subscriptions.filter(present("tool_name"))
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("seat_rows"),
            total("monthly_cost").alias("monthly_spend"),
        )
        .join(prices, "tool_name", "left_anti")
    )
    name = fold(F.col("tool_name"))
    listed_name = fold(F.col("matched_tool"))
    candidate_lengths = F.sequence(
        F.length(name) - max_edits, F.length(name) + max_edits
    )
    candidates = prices.select(
        F.col("tool_name").alias("matched_tool"),
        F.explode(candidate_lengths).alias("fits"),
    )
    distance = F.levenshtein(name, listed_name)
    return (
        unlisted_tools.join(
            candidates,
            (F.length(name) == F.col("fits")) & (distance <= max_edits),
            "left",
        )
        .groupBy(unlisted_tools.columns)
        .agg(F.min(F.struct(distance.alias("distance"), "matched_tool")).alias("best"))
        .select(
            "tool_name",
            "best.matched_tool",
            "best.distance",
            "seat_rows",
            "monthly_spend",
        )
    )


def find_overlapping_seats(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Find employees with multiple paid seats in a category; savings keep only the most expensive."""
    return (
        _categorize_seats(subscriptions, prices)
        .groupBy("emp_id", "tool_category")
        .agg(
            F.count("*").alias("seats"),
            # The set size is bounded by the price list, however many seats the employee holds.
            format_sorted_list(F.collect_set("tool_name")).alias("tools"),
            F.sum("monthly_cost").alias("monthly_spend"),
            (F.sum("monthly_cost") - F.max("monthly_cost")).alias("monthly_saving"),
        )
        .filter(F.col("seats") > 1)
    )


def consolidation_options(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute the cost and savings of migrating all users in a category to each listed tool."""
    grouped_totals = materialize(
        _categorize_seats(subscriptions, prices)
        .groupingSets([["tool_category"], ["tool_name"]], "tool_category", "tool_name")
        .agg(
            F.count_distinct("emp_id").alias("users"),
            F.sum("monthly_cost").alias("current_cost"),
        )
    )
    category_totals = grouped_totals.drop("tool_name").withColumnRenamed(
        "users", "category_users"
    )
    new_cost = F.col("category_users") * F.col("monthly_cost")
    return (
        prices.join(category_totals, "tool_category")
        .join(grouped_totals.select("tool_name", "users"), "tool_name", "left")
        .select(
            "tool_name",
            "tool_category",
            "category_users",
            (F.col("category_users") - null_as_zero("users")).alias("users_to_move"),
            "current_cost",
            new_cost.alias("new_cost"),
            (F.col("current_cost") - new_cost).alias("monthly_saving"),
        )
    )


def _categorize_seats(subscriptions: DataFrame, prices: DataFrame) -> DataFrame:
    categories = prices.filter(present("tool_category")).select(
        "tool_name", "tool_category"
    )
    return get_paid_seats(subscriptions).join(categories, "tool_name")
