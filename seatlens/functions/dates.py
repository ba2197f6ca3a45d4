"""Date arithmetic that is independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_YEAR = 12
EPOCH_MONTH = date(1970, 1, 1)


def month_number(date_col: Column) -> Column:
    """Convert a date to months since the epoch, so adjacent months differ by 1."""
    return (
        (F.year(date_col) - EPOCH_MONTH.year) * MONTHS_PER_YEAR + F.month(date_col) - 1
    )


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given `month_number`."""
    return F.add_months(F.lit(EPOCH_MONTH), month_index)


def months_elapsed(start: Column, end: Column) -> Column:
    """Count calendar months between two dates, ignoring days: January 31 to February 1 is 1."""
    return (month_number(end) - month_number(start)).cast("bigint")


def first_of_month(date_col: Column, month_offset: Column | int = 0) -> Column:
    """Truncate a date to its month, then add `month_offset` months, which may be negative."""
    return F.add_months(F.trunc(date_col, "month"), month_offset)


def consecutive_month_ranges(months: Column) -> Column:
    """Group a set of month numbers into consecutive ranges: array<(first, last)>."""
    starts = F.array_except(months, F.transform(months, lambda month: month + 1))
    ends = F.array_except(months, F.transform(months, lambda month: month - 1))
    return F.arrays_zip(
        F.sort_array(starts).alias("first"), F.sort_array(ends).alias("last")
    )


def time_bucket(timestamp: Column, interval: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing a `timestamp_ntz` value."""
    seconds = (timestamp - F.lit("0001-01-01").cast("timestamp_ntz")).cast("bigint")
    return F.floor(seconds / interval.total_seconds())
