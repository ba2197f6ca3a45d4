"""Sketch-based approximate queries for tables too large to aggregate exactly on every run."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import sketches
from seatlens.plans.usage import update_daily_sketches
from seatlens.queries.common import read_usage_history
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table


def approx_active_users(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate daily, monthly and overall distinct active users per tool from stored sketches."""
    events = read_table(spark, data_dir, "login_events")
    return sketches.active_users(
        update_daily_sketches(Store.at(spark, store_dir), events)
    )


def approx_login_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly login quantiles per tool, for setting per-tool low-usage thresholds."""
    return sketches.login_quantiles(read_usage_history(spark, data_dir))


def approx_heavy_seats(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find heavy-hitter seats by share of login traffic, typically service or shared accounts."""
    return sketches.find_heavy_hitter_seats(
        read_table(spark, data_dir, "login_events"), min_share
    )


def approx_tool_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate user overlap for each pair of listed tools, to find tools with the same users."""
    prices = read_table(spark, data_dir, "tool_prices")
    return sketches.estimate_tool_overlap(read_usage_history(spark, data_dir), prices)
