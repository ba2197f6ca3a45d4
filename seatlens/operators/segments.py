"""Seat segmentation and sampling for analysis, follow-ups and experiments."""

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month
from seatlens.functions.nulls import present
from seatlens.operators.skew import with_row_numbers

JANUARY = 1


def starters(subscriptions: DataFrame, as_of: date, month: int = JANUARY) -> DataFrame:
    """Return subscription rows that started in `month` of the as-of year or the previous year."""
    start_date = F.col("start_date")
    in_month = [
        (start_date >= month_start) & (start_date < first_of_month(month_start, 1))
        for month_start in (
            F.lit(date(year, month, 1)) for year in (as_of.year - 1, as_of.year)
        )
    ]
    return subscriptions.filter(present("sub_id") & (in_month[0] | in_month[1]))


def tool_segment(seats: DataFrame, tool: str) -> DataFrame:
    """Return one tool's distinct seats, each with its earliest start month as `cohort_month`."""
    tool_seats = seats.filter(F.col("tool_name") == tool)
    return tool_seats.groupBy("sub_id").agg(
        first_of_month(F.min("start_date")).alias("cohort_month")
    )


def sample_per_tool(
    seats: DataFrame, fraction: float = 0.4, seed: int = 42
) -> DataFrame:
    """Sample exactly `fraction` of each tool's distinct seats, rounded down but at least one.

    Seats are ranked by a seeded hash, so the stratified sample is deterministic for a given
    seed, regardless of row order or partitioning.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"fraction must be above 0 and at most 1, not {fraction}")
    distinct_seats = (
        seats.filter(present("tool_name", "sub_id"))
        .select("tool_name", "sub_id")
        .distinct()
    )
    hashed_seats = distinct_seats.withColumn(
        "lot", F.xxhash64(F.lit(seed), "tool_name", "sub_id")
    )
    sample_size = F.greatest(
        F.floor(F.col("group_size") * Decimal(str(fraction))), F.lit(1)
    )
    return (
        with_row_numbers(hashed_seats, order=["lot", "sub_id"], by=["tool_name"])
        .filter(F.col("row_no") <= sample_size)
        .select(
            "tool_name",
            F.col("row_no").alias("draw_no"),
            "sub_id",
            F.col("group_size").alias("segment_size"),
        )
    )
