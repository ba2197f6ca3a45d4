"""Monthly seat history queries: billing month spines, idle streaks, trends and projections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import seat_history
from seatlens.queries.common import AS_OF, SEAT_COSTS_CTE, result, read_usage_history
from seatlens.sources.tables import read_table

SEAT_MONTHS_CTE = """
seat_months AS (
    SELECT *, CASE WHEN n = 0 THEN 'zombie' WHEN n <= 4 THEN 'at_risk' ELSE 'healthy' END AS tier,
           m = max(m) OVER () AS is_latest
    FROM (
        SELECT sub_id, tool_name, date_trunc('month', billing_month)::DATE AS m,
               greatest(max(login_count), 0) AS n
        FROM historical_usage_logs
        WHERE sub_id IS NOT NULL AND tool_name IS NOT NULL AND billing_month IS NOT NULL
          AND login_count IS NOT NULL
        GROUP BY ALL
    )
)"""

TRANSITIONS_CTE = f"""{SEAT_MONTHS_CTE},
moves AS (
    SELECT a.tool_name, a.tier AS from_tier, coalesce(b.tier, 'unbilled') AS to_tier,
           count(*) AS moves
    FROM seat_months a LEFT JOIN seat_months b
      ON b.sub_id = a.sub_id AND b.tool_name = a.tool_name AND b.m = a.m + INTERVAL 1 MONTH
    WHERE NOT a.is_latest GROUP BY ALL
)"""


def billing_month_spine(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF, horizon: int = 12
) -> DataFrame:
    """Build a date spine of each seat's first `horizon` billing months, up to the as-of date."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return result(seat_history.build_month_spine(subscriptions, as_of, horizon))


BILLING_MONTH_SPINE_SQL = """
SELECT sub_id, emp_id, tool_name,
       (date_trunc('month', start_date) + to_months(months_active::INT))::DATE AS billing_month,
       months_active
FROM (SELECT *, unnest(range(12)) AS months_active FROM subscriptions)
WHERE billing_month <= DATE '2025-06-30'
"""


def billing_gaps(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Find gaps in the monthly history of active seats, which silently distort retention."""
    subscriptions = read_table(spark, data_dir, "subscriptions")
    return result(
        seat_history.find_billing_gaps(
            subscriptions, read_usage_history(spark, data_dir), as_of
        )
    )


BILLING_GAPS_SQL = """
WITH expected AS (
    SELECT sub_id, unnest(generate_series(
        date_trunc('month', min(start_date)), TIMESTAMP '2025-06-01', INTERVAL 1 MONTH))::DATE AS m
    FROM subscriptions WHERE license_status = 'Active' AND sub_id IS NOT NULL GROUP BY sub_id
),
missing AS (
    FROM expected
    EXCEPT SELECT sub_id, date_trunc('month', billing_month)::DATE FROM historical_usage_logs
),
runs AS (
    SELECT *, m - to_months((row_number() OVER (PARTITION BY sub_id ORDER BY m))::INT) AS run
    FROM missing
)
SELECT sub_id, min(m) AS first_missing, max(m) AS last_missing, count(*) AS missing_months
FROM runs GROUP BY sub_id, run
"""


def idle_streaks(
    spark: SparkSession, data_dir: str, least_months: int = 3
) -> DataFrame:
    """Find each seat's streaks of at least `least_months` idle billed months, with their cost."""
    history = read_usage_history(spark, data_dir)
    seats = read_table(spark, data_dir, "subscriptions")
    return result(seat_history.find_idle_streaks(history, seats, least_months))


IDLE_STREAKS_SQL = f"""
WITH {SEAT_MONTHS_CTE}, {SEAT_COSTS_CTE},
runs AS (
    SELECT *, m - to_months((row_number() OVER in_order)::INT) AS run
    FROM seat_months WHERE n = 0 WINDOW in_order AS (PARTITION BY sub_id, tool_name ORDER BY m)
)
SELECT sub_id, tool_name, min(m) AS first_month, max(m) AS last_month, count(*) AS idle_months,
       sum(cost)::DOUBLE AS idle_cost, bool_or(is_latest) AS ongoing
FROM runs LEFT JOIN seat_costs USING (sub_id) GROUP BY sub_id, tool_name, run HAVING count(*) >= 3
"""


def monthly_waste_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend on idle and low-usage seats per tool, its change and running total."""
    history = read_usage_history(spark, data_dir)
    seats = read_table(spark, data_dir, "subscriptions")
    return result(seat_history.waste_trend(history, seats))


MONTHLY_WASTE_TREND_SQL = f"""
WITH {SEAT_MONTHS_CTE}, {SEAT_COSTS_CTE},
months AS (
    SELECT tool_name, m AS billing_month, count(*) AS billed_seats,
           count(*) FILTER (tier = 'zombie') AS zombie_seats,
           count(*) FILTER (tier = 'at_risk') AS at_risk_seats,
           coalesce(sum(cost), 0)::DOUBLE AS monthly_spend,
           coalesce(sum(cost) FILTER (n <= 4), 0) AS waste
    FROM seat_months LEFT JOIN seat_costs USING (sub_id) GROUP BY ALL
)
SELECT now.* EXCLUDE (waste), now.waste::DOUBLE AS monthly_waste,
       (now.waste - was.waste)::DOUBLE AS waste_change,
       (sum(now.waste) OVER (PARTITION BY now.tool_name ORDER BY now.billing_month))::DOUBLE
           AS cumulative_waste
FROM months now LEFT JOIN months was
  ON was.tool_name = now.tool_name AND was.billing_month + INTERVAL 1 MONTH = now.billing_month
"""


def seat_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate Kaplan-Meier survival per tool, from a seat's first use to its first idle month."""
    return result(seat_history.survival(read_usage_history(spark, data_dir)))


SEAT_SURVIVAL_SQL = f"""
WITH {SEAT_MONTHS_CTE},
started AS (
    SELECT *, min(m) FILTER (n > 0) OVER (PARTITION BY sub_id, tool_name) AS first_use
    FROM seat_months QUALIFY m >= first_use
),
seats AS (
    SELECT tool_name, bool_or(n = 0) AS lapses,
           date_diff('month', min(m), coalesce(min(m) FILTER (n = 0), max(m))) AS duration_months
    FROM started GROUP BY sub_id, tool_name
),
endings AS (
    SELECT tool_name, duration_months,
           (sum(count(*)) OVER (PARTITION BY tool_name ORDER BY duration_months DESC))::BIGINT
               AS seats_at_risk,
           count(*) FILTER (lapses) AS lapsed, count(*) FILTER (NOT lapses) AS censored
    FROM seats GROUP BY tool_name, duration_months
)
SELECT *, product(1 - lapsed / seats_at_risk)
          OVER (PARTITION BY tool_name ORDER BY duration_months) AS survival
FROM endings
"""


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month tier transition counts and rates, including zombie reactivation."""
    return seat_history.tier_transitions(read_usage_history(spark, data_dir))


TIER_TRANSITIONS_SQL = f"""
WITH {TRANSITIONS_CTE}
SELECT *, moves / sum(moves) OVER (PARTITION BY tool_name, from_tier) AS move_share FROM moves
"""


def tier_projection(spark: SparkSession, data_dir: str, months: int = 12) -> DataFrame:
    """Project monthly seat counts by tool and tier, assuming no grants or cancellations."""
    return result(
        seat_history.tier_projection(read_usage_history(spark, data_dir), months)
    )


TIER_PROJECTION_SQL = f"""
WITH RECURSIVE {TRANSITIONS_CTE},
states AS (
    SELECT DISTINCT tool_name, unnest(['zombie', 'at_risk', 'healthy']) AS tier
    FROM seat_months WHERE is_latest
),
chances AS (
    SELECT tool_name, from_tier, to_tier,
           coalesce(coalesce(moves, 0) / sum(moves) OVER (PARTITION BY tool_name, from_tier),
                    (from_tier = to_tier)::INT) AS chance
    FROM states a (tool_name, from_tier) JOIN states b (tool_name, to_tier) USING (tool_name)
    LEFT JOIN moves USING (tool_name, from_tier, to_tier)
),
projection AS (
    SELECT tool_name, 0::BIGINT AS months_ahead, tier,
           (count(*) FILTER (is_latest))::DOUBLE AS expected_seats
    FROM states LEFT JOIN seat_months USING (tool_name, tier) GROUP BY tool_name, tier
    UNION ALL
    SELECT tool_name, months_ahead + 1, to_tier, sum(expected_seats * chance)
    FROM projection JOIN chances USING (tool_name)
    WHERE from_tier = tier AND months_ahead < 12 GROUP BY ALL
)
FROM projection
"""
