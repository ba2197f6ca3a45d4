"""Data quality checks for the input tables."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators import quality
from seatlens.queries.common import normalize_text_sql, result
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources.tables import read_tables_by_name, read_tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each of the four input tables."""
    return quality.row_counts(read_tables_by_name(spark, data_dir, *REQUIRED_COLUMNS))


TABLE_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS row_count FROM {table}"
    for table in REQUIRED_COLUMNS
)


def orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seat ids that have usage rows but no subscription."""
    usage, subscriptions = read_tables(spark, data_dir, "usage_logs", "subscriptions")
    orphans = quality.orphan_keys(usage, subscriptions, "sub_id")
    return orphans.withColumnRenamed("child_rows", "usage_rows")


ORPHAN_KEYS_SQL = """
SELECT sub_id, count(*) AS usage_rows FROM usage_logs used
WHERE NOT EXISTS (FROM subscriptions WHERE sub_id IS NOT DISTINCT FROM used.sub_id)
GROUP BY sub_id
"""


def orphan_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count seat ids that have usage rows but no subscription, and list up to five examples."""
    usage, subscriptions = read_tables(spark, data_dir, "usage_logs", "subscriptions")
    return quality.summarize_orphan_keys(usage, subscriptions, "sub_id")


ORPHAN_SUMMARY_SQL = f"""
SELECT count(*) AS orphan_keys, coalesce(array_to_string(
           list_sort(list(coalesce(sub_id, '<null>')))[:5], '|'), '') AS examples
FROM ({ORPHAN_KEYS_SQL})
"""


def relationship_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity by counting null and orphan rows for each foreign key."""
    return quality.check_foreign_keys(
        read_tables_by_name(spark, data_dir, *REQUIRED_COLUMNS, "tool_prices")
    )


RELATIONSHIP_CHECKS_SQL = " UNION ALL ".join(f"""
SELECT '{child}' AS child_table, '{key}' AS key_column, count(*) AS child_rows,
       count(*) - count({key}) AS null_rows, count(orphan) AS orphan_rows,
       count(DISTINCT orphan) AS orphan_keys,
       array_to_string(list_sort(list(DISTINCT orphan) FILTER (orphan IS NOT NULL))[:5], '|')
           AS examples
FROM (
    SELECT {key}, if(EXISTS (FROM {parent} WHERE {key} = child.{key}), NULL, {key}) AS orphan
    FROM {child} child
)""" for child, key, parent in quality.INPUT_FOREIGN_KEYS)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each input, distinguishing exact duplicates from conflicting rows."""
    return quality.find_duplicate_keys(
        read_tables_by_name(spark, data_dir, *REQUIRED_COLUMNS)
    )


DUPLICATE_KEYS_SQL = """
WITH keyed (table_name, key_id, billing_month, content) AS (
    SELECT 'employees', emp_id, NULL, to_json(t) FROM employees t
    UNION ALL SELECT 'subscriptions', sub_id, NULL, to_json(t) FROM subscriptions t
    UNION ALL SELECT 'usage_logs', sub_id, NULL, to_json(t) FROM usage_logs t
    UNION ALL SELECT 'historical_usage_logs', sub_id, billing_month, to_json(t)
    FROM historical_usage_logs t WHERE billing_month IS NOT NULL
)
SELECT table_name, key_id, billing_month, count(*) AS row_count,
       count(DISTINCT content) AS distinct_rows
FROM keyed WHERE key_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""


def status_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List status variants and flag those that the dashboard matches but the audit misses."""
    return quality.find_status_variants(
        *read_tables(spark, data_dir, "employees", "subscriptions")
    )


STATUS_SPELLINGS_SQL = f"""
WITH statuses (source_table, raw_value, wanted) AS (
    SELECT 'employees', status, 'Terminated' FROM employees
    UNION ALL SELECT 'subscriptions', license_status, 'Active' FROM subscriptions
)
SELECT source_table, raw_value, {normalize_text_sql("raw_value")} AS normalized, count(*) AS row_count,
       (normalized = lower(wanted) AND raw_value <> wanted) IS TRUE AS missed_by_audit
FROM statuses GROUP BY source_table, raw_value, wanted
"""


def feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's arrival delay distribution in days, to help schedule month-end close."""
    return result(
        quality.arrival_delays(
            read_tables_by_name(spark, data_dir, *quality.TIMESTAMPED_FEEDS)
        )
    )


FEED_DELAYS_SQL = """
WITH arrivals (feed, id, effect, arrival) AS (
    SELECT 'login_events', event_id, login_time, received_at FROM login_events
    UNION ALL SELECT 'employee_changes', change_id, changed_at, received_at FROM employee_changes
    UNION ALL
    SELECT 'subscription_changes', change_id, changed_at, received_at FROM subscription_changes
),
delays AS (
    SELECT feed, arrival::DATE - effect::DATE AS days_late, count(DISTINCT id) AS row_count,
           count(*) - count(DISTINCT id) AS extra_copies
    FROM arrivals GROUP BY ALL
)
SELECT *, sum(row_count) OVER (PARTITION BY feed ORDER BY days_late)
          / sum(row_count) OVER (PARTITION BY feed) AS arrived_share
FROM delays
"""
