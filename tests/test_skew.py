"""Tests that skew-aware operators return the same results as standard windows and joins."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seatlens.operators import skew
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def generate_skewed_events(seed, count):
    """Generate distinct (key, timestamp) rows, with dense time buckets only for the hot key."""
    rng = random.Random(seed)
    return sorted(
        {
            (
                rng.choice("aaaaaabcd"),
                datetime(2025, 1, 1) + timedelta(minutes=rng.randrange(400)),
            )
            for _ in range(count)
        }
    )


@pytest.mark.parametrize("by", [[], ["team"]])
def test_with_row_numbers_matches_row_number_window(spark, by):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, id % 50, 7) AS team", "xxhash64(id) AS lot"
    )
    window = Window.partitionBy(*by)
    expected = df.select(
        "*", F.row_number().over(window.orderBy("lot")), F.count("*").over(window)
    )
    assert_same_rows(skew.with_row_numbers(df, ["lot"], by), expected.collect())


@pytest.mark.parametrize("following", [False, True])
def test_with_adjacent_value_matches_lag_and_lead(spark, following):
    df = spark.createDataFrame(
        generate_skewed_events(1, 400), "key string, at timestamp_ntz"
    )
    adjacent = (F.lead if following else F.lag)("at").over(
        Window.partitionBy("key").orderBy("at")
    )
    actual = skew.with_adjacent_value(df, "key", "at", F.col("at"), "other", following)
    assert_same_rows(actual, df.select("*", adjacent).collect())


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_matches_brute_force_search(spark, forward):
    left_rows = generate_skewed_events(2, 400) * 2 + [(None, datetime(2025, 1, 1, 3))]
    right_rows = generate_skewed_events(3, 40)

    def find_match(key, left_ts):
        timestamps = [ts for right_key, ts in right_rows if right_key == key]
        if forward:
            return min((ts for ts in timestamps if ts >= left_ts), default=None)
        return max((ts for ts in timestamps if ts <= left_ts), default=None)

    actual = skew.as_of_join(
        spark.createDataFrame(left_rows, "key string, at timestamp_ntz"),
        spark.createDataFrame(
            [*right_rows, left_rows[-1]], "key string, marked timestamp_ntz"
        ),
        "key",
        "at",
        "marked",
        forward,
    )
    assert_same_rows(actual, [(key, ts, find_match(key, ts)) for key, ts in left_rows])


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame of 300,000 rows in 16 partitions, a third sharing one hot key."""
    df = spark.range(0, 300_000, numPartitions=16)
    return df.selectExpr(
        "string(if(id % 3 = 0, 0, id DIV 12)) AS key", "xxhash64(id) AS value"
    )


def max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_with_key_aggregates_matches_window_and_avoids_skew(lopsided, settings):
    settings(
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    )
    actual = skew.with_key_aggregates(lopsided, ["key"], F.min("value").alias("least"))
    expected = lopsided.withColumn(
        "least", F.min("value").over(Window.partitionBy("key"))
    )
    assert actual.count() == 300_000 and actual.exceptAll(expected).isEmpty()
    assert max_partition_fraction(actual) < 0.1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_matches_standard_join_and_avoids_skew(
    spark, lopsided, settings, how
):
    settings(
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"}
    )
    lookup = spark.range(20_000).selectExpr("string(id) AS key", "id AS number")
    actual = skew.salted_join(lopsided, lookup, ["key"], how)
    expected = lopsided.join(lookup, "key", how)
    assert actual.count() == expected.count() and actual.exceptAll(expected).isEmpty()
    assert max_partition_fraction(actual) < 0.1


def test_aggregate_by_key_allows_aqe_skew_join_splitting(lopsided, settings):
    settings(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    joined_df = lopsided.join(
        skew.aggregate_by_key(lopsided, ["key"], F.min("value").alias("least")), "key"
    )
    assert max_partition_fraction(joined_df.filter("least <= value")) < 0.1
