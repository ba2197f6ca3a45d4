"""Queries that identify savings by comparing seats with the price list."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import pricing
from seatlens.queries.common import PAID_SEATS_CTE, result
from seatlens.sources.tables import read_tables

CATEGORIZED_CTE = f"""{PAID_SEATS_CTE},
categorized AS (
    SELECT held.*, tool_category FROM held JOIN tool_prices USING (tool_name)
    WHERE tool_category IS NOT NULL
)"""


def _read_seats_and_prices(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "subscriptions", "tool_prices")


def price_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seat with its list price and whether it is billed above, below or at list."""
    return result(
        pricing.compare_to_list_prices(*_read_seats_and_prices(spark, data_dir))
    )


PRICE_SEATS_SQL = """
SELECT sub_id, tool_name, seat.monthly_cost::DOUBLE AS monthly_cost,
       listed.monthly_cost::DOUBLE AS list_cost,
       (seat.monthly_cost - listed.monthly_cost)::DOUBLE AS overcharge,
       CASE WHEN list_cost IS NULL THEN 'unpriced' WHEN overcharge IS NULL THEN 'no_cost'
            WHEN overcharge > 0 THEN 'above' WHEN overcharge < 0 THEN 'below'
            ELSE 'at_list' END AS price_state
FROM subscriptions seat LEFT JOIN tool_prices listed USING (tool_name)
"""


def tool_name_matching(
    spark: SparkSession, data_dir: str, max_edits: int = 2
) -> DataFrame:
    """Fuzzy-match unlisted tool names to the price list and report the spend for each name."""
    return result(
        pricing.match_tool_names(*_read_seats_and_prices(spark, data_dir), max_edits)
    )


def overlapping_tools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employees with multiple paid seats in a category and the savings from keeping one."""
    return result(
        pricing.find_overlapping_seats(*_read_seats_and_prices(spark, data_dir))
    )


OVERLAPPING_TOOLS_SQL = f"""
WITH {CATEGORIZED_CTE}
SELECT emp_id, tool_category, count(*) AS seats,
       string_agg(DISTINCT tool_name, '|' ORDER BY tool_name) AS tools,
       sum(cost)::DOUBLE AS monthly_spend, (sum(cost) - max(cost))::DOUBLE AS monthly_saving
FROM categorized GROUP BY ALL HAVING count(*) > 1
"""


def tool_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each tool, estimate the cost of migrating all users in its category to it."""
    return result(
        pricing.consolidation_options(*_read_seats_and_prices(spark, data_dir))
    )


TOOL_CONSOLIDATION_SQL = f"""
WITH {CATEGORIZED_CTE}
SELECT listed.tool_name, tool_category, count(DISTINCT emp_id) AS category_users,
       category_users - count(DISTINCT emp_id) FILTER (seat.tool_name = listed.tool_name)
           AS users_to_move,
       sum(cost)::DOUBLE AS current_cost, (category_users * monthly_cost)::DOUBLE AS new_cost,
       (sum(cost) - category_users * monthly_cost)::DOUBLE AS monthly_saving
FROM tool_prices listed JOIN categorized seat USING (tool_category)
GROUP BY listed.tool_name, tool_category, monthly_cost
"""
