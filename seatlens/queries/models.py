"""Model scoring and forecasting queries. Most include holdout actuals for comparison."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.models import (
    bundles,
    demand,
    idle_risk,
    next_tools,
    profiles,
    renewals,
    reviewed_seats,
    shared_seats,
)
from seatlens.operators.totals import union_by_name
from seatlens.queries.common import result, read_usage_history
from seatlens.sources.tables import read_table, read_tables


def zombie_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest idle risk predictions for used seats, with the latest month as the holdout."""
    return idle_risk.backtest(read_usage_history(spark, data_dir))


def zombie_risk_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict next month's idle risk and cost at risk for each seat currently in use."""
    seats = read_table(spark, data_dir, "subscriptions")
    return idle_risk.predict_idle_risk(read_usage_history(spark, data_dir), seats)


def seat_demand_forecast(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Backtest each tool's seat demand forecast against actuals for the last `horizon` months."""
    return demand.backtest(read_usage_history(spark, data_dir), horizon)


def seat_demand_outlook(
    spark: SparkSession, data_dir: str, horizon: int = 3
) -> DataFrame:
    """Forecast each tool's seat demand for `horizon` months after the usage history ends."""
    return demand.forecast(read_usage_history(spark, data_dir), horizon)


def renewal_plan(
    spark: SparkSession, data_dir: str, term_months: int = 12, headroom: float = 0.1
) -> DataFrame:
    """Return the seats to renew per tool to cover a full term's forecast, and the savings."""
    history = read_usage_history(spark, data_dir)
    seats = read_table(spark, data_dir, "subscriptions")
    return result(renewals.build_renewal_plan(history, seats, term_months, headroom))


def contract_renewals(
    spark: SparkSession, data_dir: str, headroom: float = 0.1
) -> DataFrame:
    """Find each contract's cheapest renewal order, given its minimum commitment and price tiers."""
    seats, contracts = read_tables(spark, data_dir, "subscriptions", "vendor_contracts")
    history = read_usage_history(spark, data_dir)
    return result(renewals.plan_contract_renewals(history, seats, contracts, headroom))


def usage_segments(spark: SparkSession, data_dir: str, count: int = 4) -> DataFrame:
    """Segment employees by usage intensity and consistency, to target reviews."""
    return result(
        profiles.assign_usage_segments(read_usage_history(spark, data_dir), count)
    )


def tool_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of tools that are actively used together, to inform policy."""
    return result(
        bundles.find_frequent_bundles(read_table(spark, data_dir, "usage_logs"))
    )


TOOL_BUNDLES_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT emp_id, tool_name FROM usage_logs
    WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL AND logins_last_30_days > 4
),
people AS (SELECT count(DISTINCT emp_id) FROM uses),
subsets AS (
    SELECT emp_id, [tool_name] AS tools FROM uses
    UNION ALL
    SELECT emp_id, list_append(tools, tool_name) FROM subsets JOIN uses USING (emp_id)
    WHERE tool_name > tools[-1]
    QUALIFY count(*) OVER (PARTITION BY tools, tool_name) >= greatest(3, (FROM people) / 200)
)
SELECT array_to_string(tools, '|') AS bundle, len(tools) AS tool_count, count(*) AS users,
       count(*) / (FROM people) AS support
FROM subsets WHERE len(tools) > 1 GROUP BY tools
"""


def tool_recommendations(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Recommend additional tools each employee is likely to use, to guide seat reassignment."""
    prices = read_table(spark, data_dir, "tool_prices")
    return result(
        next_tools.backtest(read_usage_history(spark, data_dir), prices, count)
    )


def shared_seat_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score used seats and flag likely shared or scripted use, which can mask an inactive owner."""
    events, seats = read_tables(spark, data_dir, "login_events", "subscriptions")
    return result(shared_seats.score_seats(events, seats))


def seat_sharing_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each used seat as personal, shared or scripted, using reviews as training labels."""
    events = union_by_name(
        read_tables(spark, data_dir, "login_events", "regional_logins")
    )
    time_zones, reviews = read_tables(
        spark, data_dir, "employee_time_zones", "seat_reviews"
    )
    return result(reviewed_seats.classify_seats(events, time_zones, reviews))
