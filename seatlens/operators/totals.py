"""Helpers for unioning DataFrames and updating totals incrementally."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def apply_deltas(
    totals: DataFrame, keys: Sequence[str], plus: DataFrame, minus: DataFrame
) -> DataFrame:
    """Update `totals` by adding the `plus` rows and subtracting the `minus` rows.

    Every column not in `keys` is summed. Rows whose sums are all zero are dropped.
    """
    sum_fields = [field for field in totals.schema if field.name not in keys]
    negated = minus.withColumns(
        {field.name: -F.col(field.name) for field in sum_fields}
    )
    return (
        totals.unionByName(plus)
        .unionByName(negated)
        .groupBy(*keys)
        .agg(
            *(
                F.sum(field.name).cast(field.dataType).alias(field.name)
                for field in sum_fields
            )
        )
        .filter(
            F.array_contains(
                F.array(*(F.col(field.name) != 0 for field in sum_fields)), True
            )
        )
    )
