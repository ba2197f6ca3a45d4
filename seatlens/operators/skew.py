"""Skew-resistant joins, row numbering and window operations for data with hot keys."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import time_bucket
from seatlens.sources.scratch import materialize

# Window operations split each key's rows into time buckets of this length. A window partition
# then holds either one bucket or one or two rows per bucket, rather than all rows of the key.
SLOT = timedelta(minutes=10)

# Keys with more than HOT_ROWS rows are salted. Outside the top 1,000, no key has more than 0.1%
# of the rows, and splitting those is left to adaptive query execution (AQE).
HOT_ROWS, MOST_SALTED_KEYS = 50_000, 1000
SAMPLE_SHARE = 0.001

# Salts hash to arbitrary partitions, so an even distribution needs several per partition.
SALTS_PER_PARTITION = 16


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Aggregate to one row per key, for joining to a DataFrame that may be skewed.

    AQE splits a skewed join only if both sides come directly from a shuffle. A plain
    `groupBy(keys)` would propagate its partitioning to the join and prevent that. Grouping by
    a struct of the keys avoids this, at the cost of one extra shuffle of the small side.
    """
    grouped = df.groupBy(F.struct(*keys).alias("_key")).agg(*agg_exprs)
    return grouped.select("_key.*", *grouped.columns[1:])


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join a large, unaggregated table to a lookup with one row per key, salting the hot keys.

    Rows with a hot key are salted by input partition id, and the lookup row is replicated for
    every salt. Hot keys are identified from the `_rows` column of `sizes` if given, or estimated
    from a sample. This affects only performance: the result is the same either way.
    """
    if sizes is None:
        sampled = df.select(*keys).sample(SAMPLE_SHARE, seed=0)
        sizes = sampled.groupBy(*keys).agg((F.count("*") / SAMPLE_SHARE).alias("_rows"))
    hot_keys = sizes.filter(F.col("_rows") > HOT_ROWS).orderBy(F.desc("_rows"))
    key_hash = F.xxhash64(*keys)
    is_hot = key_hash.isin(
        [value for (value,) in hot_keys.select(key_hash).take(MOST_SALTED_KEYS)]
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(is_hot, num_partitions).otherwise(1)
    salted = df.withColumn("_salt", F.pmod(F.spark_partition_id(), num_salts))
    # Materialize so that Spark bases its broadcast decision on the replicated lookup's size.
    salted_lookup = materialize(
        lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def uniform_salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], by: str, how: str = "inner"
) -> DataFrame:
    """Join to a lookup, salting every key to distribute rows evenly across tasks.

    Each row is salted by a hash of its `by` column. The lookup is first joined to only the
    distinct salted keys, so there is no need to know which or how many keys are hot.
    """
    num_salts = SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(num_salts)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_key_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add per-key aggregates to each row. Rows with a null key are dropped.

    Unlike a window, this does not require all rows of a key to be in one task.
    """
    totals = materialize(df.groupBy(*keys).agg(*agg_exprs, F.count("*").alias("_rows")))
    return salted_join(df, totals.drop("_rows"), keys, sizes=totals)


def distinct_keys(keys_df: DataFrame) -> DataFrame:
    """Deduplicate keys for a semi or anti join, grouping by a struct as in `aggregate_by_key`."""
    return keys_df.select(F.struct("*").alias("_key")).distinct().select("_key.*")


def flagged(df: DataFrame, keys_df: DataFrame, name: str) -> DataFrame:
    """Add a boolean column marking rows that have a match in `keys_df`. Nulls never match."""
    key_flags = distinct_keys(keys_df).withColumn(name, F.lit(True))
    joined = df.join(key_flags, keys_df.columns, "left")
    return joined.select(*df.columns, F.col(name).isNotNull().alias(name))


def latest(df: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Return the latest row per key by `order`, using partial aggregation before the shuffle."""
    values = F.struct(*(name for name in df.columns if name != key))
    latest_rows = aggregate_by_key(
        df, [key], F.max_by(values, F.struct(*order)).alias("_row")
    )
    return latest_rows.select(key, "_row.*")


def with_row_numbers(
    df: DataFrame, order: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a consecutive, 1-based `row_no` and the `group_size` within each `by` group.

    A window would sort a whole group in one task. Instead the rows are range partitioned and
    numbered locally, then offset by a running total of the partition counts. `order` must be
    unique within a group, and `by` must have no nulls.
    """
    sorted_df = df.repartitionByRange(*by, *order).sortWithinPartitions(*by, *order)
    return with_presorted_row_numbers(sorted_df, F.spark_partition_id(), by)


def with_presorted_row_numbers(
    df: DataFrame, chunk_id: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Number already sorted rows like `with_row_numbers`, skipping the sort.

    `chunk_id` identifies, in ascending order, each contiguous chunk of a group read by one task.
    """
    indexed = materialize(
        df.withColumns(
            {"_stretch": chunk_id, "_place": F.monotonically_increasing_id()}
        )
    )
    chunk_stats = indexed.groupBy("_stretch", *by).agg(
        F.max("_place").alias("_last"), F.count("*").alias("_rows")
    )
    # This window runs over one row per chunk, not the full dataset.
    group_window = Window.partitionBy(*by)
    offsets = chunk_stats.select(
        "_stretch",
        *by,
        (F.sum("_rows").over(group_window.orderBy("_stretch")) - F.col("_last")).alias(
            "_shift"
        ),
        F.sum("_rows").over(group_window).alias("group_size"),
    )
    return indexed.join(materialize(offsets), ["_stretch", *by]).select(
        *df.columns, (F.col("_place") + F.col("_shift")).alias("row_no"), "group_size"
    )


def with_adjacent_value(
    df: DataFrame,
    key: str,
    time: str,
    value: Column,
    name: str,
    following: bool = False,
) -> DataFrame:
    """Add the `lag` of `value` per key in time order, or its `lead` if `following` is set.

    Adjacent rows are first resolved within each time bucket. Only the first and last rows of
    each bucket are then windowed across buckets. Timestamps must be unique within a key.
    """
    order = F.desc(time) if following else F.asc(time)
    bucket_window = Window.partitionBy(key, "_slot").orderBy(order)
    bucketed = df.withColumn("_slot", time_bucket(F.col(time), SLOT)).withColumns(
        {
            "_neighbour": F.lag(value).over(bucket_window),
            "_opens": F.lag(time).over(bucket_window).isNull(),
            "_closes": F.lead(time).over(bucket_window).isNull(),
        }
    )
    interior_bucket = F.when(~F.col("_opens") & ~F.col("_closes"), F.col("_slot"))
    boundary_window = Window.partitionBy(key, interior_bucket).orderBy(order)
    adjacent = F.when(F.col("_opens"), F.lag(value).over(boundary_window)).otherwise(
        F.col("_neighbour")
    )
    return bucketed.select(*df.columns, adjacent.alias(name))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    time: str,
    right_time: str,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to its key's last right row at or before `time`; null if there is none.

    With `forward`, the first right row at or after that time is used instead. The cost scales
    with the sum of the input sizes, not their product: both sides are sorted together within
    time buckets, and one row per bucket carries the current match over to subsequent buckets.
    """
    right_cols = [name for name in right.columns if name != key]
    packed_right = right.select(
        key, F.col(right_time).alias("_time"), F.struct(*right_cols).alias("_mark")
    )
    timeline = (
        left.withColumn("_time", F.col(time))
        .unionByName(packed_right.filter(F.isnotnull(key)), allowMissingColumns=True)
        .withColumn("_slot", time_bucket(F.col("_time"), SLOT))
    )
    is_left_row = F.col("_mark").isNull()
    order = F.desc("_time") if forward else F.asc("_time")
    bucket_window = Window.partitionBy(key, "_slot")
    ordered_window = bucket_window.orderBy(order, is_left_row)
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    prior_buckets_window = (
        Window.partitionBy(key, F.when(~F.col("_closes"), F.col("_slot")))
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_match = F.when(
        F.col("_closes"), F.last("_near", ignorenulls=True).over(prior_buckets_window)
    )
    return (
        timeline.withColumns(
            {
                "_near": F.last("_mark", ignorenulls=True).over(running_window),
                "_closes": F.lead("_time").over(ordered_window).isNull(),
            }
        )
        .withColumn("_far", prior_match)
        .withColumn(
            "_found",
            F.coalesce("_near", F.first("_far", ignorenulls=True).over(bucket_window)),
        )
        .filter(is_left_row)
        .select(*left.columns, "_found.*")
    )
