"""Data quality checks: row counts, orphan keys, duplicate keys, status variants and late data."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.money import share
from seatlens.functions.nulls import present, total
from seatlens.functions.text import fold, format_sorted_list
from seatlens.operators.totals import union_by_name
from seatlens.rules import AUDIT, DASHBOARD, WasteRules
from seatlens.sources.scratch import materialize


class ForeignKey(NamedTuple):
    """A column of `child` whose values should all occur in the same column of `parent`."""

    child: str
    column: str
    parent: str


INPUT_FOREIGN_KEYS = (
    ForeignKey("subscriptions", "emp_id", "employees"),
    ForeignKey("subscriptions", "tool_name", "tool_prices"),
    ForeignKey("usage_logs", "emp_id", "employees"),
    ForeignKey("usage_logs", "sub_id", "subscriptions"),
    ForeignKey("historical_usage_logs", "emp_id", "employees"),
    ForeignKey("historical_usage_logs", "sub_id", "subscriptions"),
)

# The columns expected to uniquely identify a row in each input table.
LOGICAL_KEYS = {
    "employees": ["emp_id"],
    "subscriptions": ["sub_id"],
    "usage_logs": ["sub_id"],
    "historical_usage_logs": ["sub_id", "billing_month"],
}

# The (id column, event time column) of each feed that records an arrival time.
TIMESTAMPED_FEEDS = {
    "login_events": ("event_id", "login_time"),
    "subscription_changes": ("change_id", "changed_at"),
    "employee_changes": ("change_id", "changed_at"),
}

# Maximum number of example orphan keys in a summary.
MAX_EXAMPLES = 5


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `row_count` of each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_key_references(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return `child_rows` and `has_parent` for each distinct child key, including null.

    Both tables are counted in a single aggregation, so hot keys on either side cause no skew.
    """
    combined = union_by_name(
        [
            child.select(column, F.lit(False).alias("is_parent")),
            parent.select(column, F.lit(True).alias("is_parent")),
        ]
    )
    key_counts = combined.groupBy(column).agg(
        F.count_if(~F.col("is_parent")).alias("child_rows"),
        F.bool_or("is_parent").alias("has_parent"),
    )
    return key_counts.filter(F.col("child_rows") > 0)


def orphan_keys(child: DataFrame, parent: DataFrame, column: str) -> DataFrame:
    """Return child keys missing from the parent, with `child_rows`. Matching is null-safe."""
    return (
        count_key_references(child, parent, column)
        .filter(~F.col("has_parent"))
        .drop("has_parent")
    )


def summarize_orphan_keys(
    child: DataFrame, parent: DataFrame, column: str
) -> DataFrame:
    """Return one row with the `orphan_keys` count and the first few sorted keys as `examples`."""
    orphans = materialize(orphan_keys(child, parent, column))
    labels = orphans.select(F.coalesce(column, F.lit("<null>")).alias("key"))
    examples = (
        labels.orderBy("key")
        .limit(MAX_EXAMPLES)
        .agg(format_sorted_list(F.collect_list("key")))
        .scalar()
    )
    return orphans.agg(F.count("*").alias("orphan_keys")).withColumn(
        "examples", examples
    )


def check_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Sequence[ForeignKey] = INPUT_FOREIGN_KEYS,
) -> DataFrame:
    """Return total, null and orphan row counts per foreign key, with example orphan keys."""
    group_cols = ["child_table", "key_column"]
    key_counts = materialize(
        union_by_name(_count_foreign_key_violations(tables, fk) for fk in foreign_keys)
    )
    orphan_window = Window.partitionBy(group_cols).orderBy("orphan")
    examples = (
        key_counts.filter(present("orphan"))
        .withColumn("place", F.row_number().over(orphan_window))
        .filter(F.col("place") <= MAX_EXAMPLES)
        .groupBy(group_cols)
        .agg(format_sorted_list(F.collect_list("orphan")).alias("examples"))
    )
    counts = key_counts.groupBy(group_cols).agg(
        total("child_rows").alias("child_rows"),
        total("child_rows", where=F.col("is_null")).alias("null_rows"),
        total("child_rows", where=present("orphan")).alias("orphan_rows"),
        F.count("orphan").alias("orphan_keys"),
    )
    return counts.join(examples, group_cols, "left")


def find_duplicate_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate logical keys. `distinct_rows` is 1 for exact copies, higher for conflicts."""

    def find_table_duplicates(name: str, df: DataFrame) -> DataFrame:
        id_col, *other_key_cols = LOGICAL_KEYS[name]
        variants = df.filter(present(id_col, *other_key_cols)).groupBy(df.columns)
        return (
            variants.agg(F.count("*").alias("_copies"))
            .groupBy(
                F.lit(name).alias("table_name"),
                F.col(id_col).alias("key_id"),
                *other_key_cols
            )
            .agg(
                F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
            )
            .filter(F.col("row_count") > 1)
        )

    duplicates = union_by_name(
        find_table_duplicates(name, df) for name, df in tables.items()
    )
    count_cols = ["row_count", "distinct_rows"]
    return duplicates.select(*duplicates.drop(*count_cols).columns, *count_cols)


def find_status_variants(employees: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Count raw status values and flag those that only the lenient dashboard rules recognize."""
    raw_value = F.col("raw_value")
    status_checks = [
        ("employees", employees, "status", WasteRules.is_terminated),
        ("subscriptions", subscriptions, "license_status", WasteRules.is_active),
    ]
    return union_by_name(
        df.groupBy(F.col(column).alias("raw_value"))
        .count()
        .select(
            F.lit(name).alias("source_table"),
            raw_value,
            fold(raw_value).alias("normalized"),
            F.col("count").alias("row_count"),
            (predicate(DASHBOARD, raw_value) & ~predicate(AUDIT, raw_value)).alias(
                "missed_by_audit"
            ),
        )
        for name, df, column, predicate in status_checks
    )


def arrival_delays(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return row counts, duplicate counts and cumulative share by feed and calendar days late."""

    def count_by_delay(name: str, df: DataFrame) -> DataFrame:
        id_col, time_col = TIMESTAMPED_FEEDS[name]
        days_late = F.datediff(F.to_date("received_at"), F.to_date(time_col)).alias(
            "days_late"
        )
        return df.groupBy(F.lit(name).alias("feed"), days_late).agg(
            F.count_distinct(id_col).alias("row_count"),
            (F.count("*") - F.count_distinct(id_col)).alias("extra_copies"),
        )

    feed_window = Window.partitionBy("feed")
    row_total = F.sum("row_count")
    cumulative_share = share(
        row_total.over(feed_window.orderBy("days_late")), row_total.over(feed_window)
    )
    return union_by_name(count_by_delay(*item) for item in feeds.items()).withColumn(
        "arrived_share", cumulative_share
    )


def _count_foreign_key_violations(
    tables: Mapping[str, DataFrame], fk: ForeignKey
) -> DataFrame:
    """Count child rows per orphan key, with one row for all valid keys and one for nulls."""
    key = F.col(fk.column)
    key_counts = count_key_references(tables[fk.child], tables[fk.parent], fk.column)
    counts = key_counts.groupBy(
        F.when(~F.col("has_parent"), key).alias("orphan"), key.isNull().alias("is_null")
    ).agg(F.sum("child_rows").alias("child_rows"))
    # A zero-count row keeps the foreign key in the report when the child table is empty.
    zero_row = key_counts.sparkSession.range(1).select(F.lit(0).alias("child_rows"))
    label_cols = {"child_table": F.lit(fk.child), "key_column": F.lit(fk.column)}
    return union_by_name([counts, zero_row]).withColumns(label_cols)
