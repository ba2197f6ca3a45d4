"""Cohort retention and seat segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatlens.operators import cohorts, segments
from seatlens.operators.totals import union_by_name
from seatlens.plans.retention import RETENTION, append_history_load
from seatlens.queries.common import AS_OF, result, read_usage_history
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table

# Default tool for the January cohort segment.
WATCHED_TOOL = "Druvel CRM"

DATED_CTE = """
dated AS (
    SELECT * FROM historical_usage_logs
    WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL AND billing_month IS NOT NULL
)"""

ACTIVITY_CTE = f"""{DATED_CTE},
activity AS (
    SELECT *, min(billing_month) OVER (PARTITION BY emp_id, tool_name) AS cohort_month,
           date_diff('month', cohort_month, billing_month) AS months_active
    FROM dated QUALIFY months_active < 12
)"""

RETENTION_CELLS_CTE = f"""{ACTIVITY_CTE},
cells AS (
    SELECT cohort_month, tool_name, months_active,
           count(*) FILTER (login_count > 0) AS active_users, count(*) AS total_users,
           active_users / total_users * 100 AS unrounded,
           round(unrounded::VARCHAR::DECIMAL(38, 30), 2)::DOUBLE AS retention_percentage
    FROM activity GROUP BY cohort_month, tool_name, months_active
)"""

JANUARY_SEATS_CTE = """
starters AS (
    SELECT * FROM subscriptions
    WHERE sub_id IS NOT NULL AND month(start_date) = 1 AND year(start_date) IN (2024, 2025)
)"""


def cohort_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first billing date for each employee and tool."""
    return cohorts.cohort_starts(read_usage_history(spark, data_dir))


COHORT_START_SQL = """
SELECT DISTINCT ON (emp_id, tool_name) emp_id, tool_name, billing_month AS cohort_month
FROM historical_usage_logs ORDER BY billing_month NULLS LAST
"""


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usage history rows with their cohort month and month offset, for drill-downs."""
    return cohorts.cohort_activity(read_usage_history(spark, data_dir)).select(
        "emp_id",
        "tool_name",
        "cohort_month",
        "billing_month",
        "months_active",
        "login_count",
    )


COHORT_ACTIVITY_SQL = """
SELECT emp_id, tool_name, min(billing_month) OVER (PARTITION BY emp_id, tool_name) AS cohort_month,
       billing_month, date_diff('month', cohort_month, billing_month) AS months_active, login_count
FROM historical_usage_logs WHERE emp_id IS NOT NULL AND tool_name IS NOT NULL
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of users who log in at month offsets 0 to 11, per tool and cohort."""
    return cohorts.retention(read_usage_history(spark, data_dir))


COHORT_RETENTION_SQL = (
    f"WITH {RETENTION_CELLS_CTE} SELECT * EXCLUDE (unrounded) FROM cells ORDER BY ALL"
)


def retention_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot cohort retention to one column per month offset."""
    return cohorts.build_retention_heatmap(read_usage_history(spark, data_dir))


RETENTION_HEATMAP_SQL = f"""
WITH {RETENTION_CELLS_CTE}
SELECT cohort_month, tool_name, arg_min(total_users, months_active) AS starting_users,
{", ".join(f"max(retention_percentage) FILTER (months_active = {m}) AS m{m}" for m in range(12))}
FROM cells GROUP BY ALL
"""


def retention_cliffs(
    spark: SparkSession, data_dir: str, min_drop_points: int = 20, min_users: int = 5
) -> DataFrame:
    """Find months where a cohort's retention drops sharply, indicating stalled adoption."""
    return cohorts.find_retention_drops(
        read_usage_history(spark, data_dir), min_drop_points, min_users
    )


RETENTION_CLIFFS_SQL = f"""
WITH {RETENTION_CELLS_CTE}
SELECT cohort_month, tool_name, now.months_active, now.total_users,
       was.unrounded AS previous_percentage, now.unrounded AS retention_percentage,
       was.unrounded - now.unrounded AS drop_points
FROM cells now JOIN cells was USING (cohort_month, tool_name)
WHERE now.months_active = was.months_active + 1 AND least(now.total_users, was.total_users) >= 5
  AND 5 * (was.active_users * now.total_users - now.active_users * was.total_users)
      >= now.total_users * was.total_users
"""


def department_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by department and tool, counting cancelled seats as churned."""
    employees = read_table(spark, data_dir, "employees")
    return result(
        cohorts.department_retention(read_usage_history(spark, data_dir), employees)
    )


DEPARTMENT_RETENTION_SQL = f"""
WITH {ACTIVITY_CTE},
observed AS (
    SELECT emp_id, tool_name, unnest(range(least(
        12, 1 + date_diff('month', min(billing_month), (SELECT max(billing_month) FROM dated))
    ))) AS months_active
    FROM dated GROUP BY emp_id, tool_name
),
used AS (
    SELECT DISTINCT emp_id, tool_name, months_active, true AS hit
    FROM activity WHERE login_count > 0
),
homes AS (SELECT emp_id, min(department) AS department FROM employees GROUP BY emp_id)
SELECT department, tool_name, months_active, count(*) AS members, count(hit) AS retained,
       retained / members * 100 AS retention_percentage
FROM observed LEFT JOIN used USING (emp_id, tool_name, months_active) LEFT JOIN homes USING (emp_id)
GROUP BY department, tool_name, months_active
"""


def usage_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the decay rate of each tool's monthly logins over a user's first year."""
    return cohorts.usage_decay(read_usage_history(spark, data_dir))


USAGE_DECAY_FIT_SQL = f"""
WITH {ACTIVITY_CTE},
fits AS (
    SELECT tool_name, count(*) AS points, regr_slope(y, x) AS slope,
           regr_intercept(y, x) AS intercept,
           if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM (
        SELECT tool_name, months_active AS x, ln(1 + greatest(login_count, 0)::DOUBLE) AS y
        FROM activity WHERE login_count IS NOT NULL
    ) GROUP BY tool_name HAVING count(DISTINCT x) > 1
)
SELECT tool_name, points, if(abs(slope) < 1e-9, 0, slope) AS slope,
       if(abs(intercept) < 1e-9, 0, intercept) AS intercept,
       if(r_squared < 1e-9, 0, r_squared) AS r_squared
FROM fits
"""


def cohort_segment(
    spark: SparkSession, data_dir: str, tool: str = WATCHED_TOOL, as_of: date = AS_OF
) -> DataFrame:
    """Return a tool's seats that started in January of the as-of year or the previous year."""
    seats = segments.starters(read_table(spark, data_dir, "subscriptions"), as_of)
    return segments.tool_segment(seats, tool)


COHORT_SEGMENT_SQL = f"""
WITH {JANUARY_SEATS_CTE}
SELECT sub_id, make_date(year(min(start_date)), 1, 1) AS cohort_month
FROM starters WHERE tool_name = '{WATCHED_TOOL}' GROUP BY sub_id
"""


def sample_segment(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.4,
    seed: int = 42,
    as_of: date = AS_OF,
) -> DataFrame:
    """Deterministically sample an exact fraction of January cohort seats, stratified by tool."""
    seats = segments.starters(read_table(spark, data_dir, "subscriptions"), as_of)
    return segments.sample_per_tool(seats, fraction, seed)


def segment_retention(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare retention between each tool's January cohort seats and its other seats."""
    seats = segments.starters(read_table(spark, data_dir, "subscriptions"), as_of)
    return cohorts.segment_retention(read_usage_history(spark, data_dir), seats)


SEGMENT_RETENTION_SQL = f"""
WITH {ACTIVITY_CTE}, {JANUARY_SEATS_CTE}
SELECT tool_name, in_segment, months_active, count(*) FILTER (login_count > 0) AS active_users,
       count(*) AS total_users, active_users / total_users * 100 AS retention_percentage
FROM (SELECT *, (sub_id IN (SELECT sub_id FROM starters)) IS TRUE AS in_segment FROM activity)
GROUP BY tool_name, in_segment, months_active
"""


def incremental_retention(
    spark: SparkSession,
    data_dir: str,
    first_year: int = 2024,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the stored retention table in three incremental loads and return a snapshot after each.

    One full year is loaded first so that the dashboard is useful early. Later years are appended
    next, and earlier years are backfilled last.
    """
    history = read_usage_history(spark, data_dir)
    store = Store.at(spark, store_dir)
    is_earlier = F.col("billing_month") < date(first_year, 1, 1)
    is_later = F.col("billing_month") > date(first_year, 12, 31)
    snapshots = []
    for load_no, load_filter in enumerate(
        [~is_earlier & ~is_later, is_later, is_earlier], start=1
    ):
        append_history_load(store, load_no, history.filter(load_filter))
        snapshots.append(
            store.read(RETENTION).select(F.lit(load_no).alias("load_no"), "*")
        )
    return result(union_by_name(snapshots))


INCREMENTAL_RETENTION_SQL = f"""
WITH {DATED_CTE},
loaded AS (
    SELECT *, unnest(range(CASE sign(year(billing_month) - 2024) WHEN 0 THEN 1 WHEN 1 THEN 2
                           ELSE 3 END, 4)) AS load_no
    FROM dated
),
activity AS (
    SELECT *, min(billing_month) OVER (PARTITION BY load_no, emp_id, tool_name) AS cohort_month,
           date_diff('month', cohort_month, billing_month) AS months_active
    FROM loaded QUALIFY months_active < 12
)
SELECT load_no, cohort_month, tool_name, months_active,
       count(*) FILTER (login_count > 0) AS active_users, count(*) AS total_users
FROM activity GROUP BY ALL
"""
