"""Null-handling helpers."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def present(*col_names: str) -> Column:
    """Check that all named columns are non-null. Unlike `dropna`, this pushes down to Parquet."""
    return reduce(
        operator.and_, (F.col(name).isNotNull() for name in col_names), F.lit(True)
    )


def null_as_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return F.coalesce(value, F.lit(0))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum a column, optionally filtered by `where`. Return 0 if there are no non-null values."""
    value = F.col(value) if isinstance(value, str) else value
    return null_as_zero(F.sum(value if where is None else F.when(where, value)))
