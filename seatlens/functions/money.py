"""Totals, ratios and display formatting for dollar amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatlens.functions.dates import MONTHS_PER_YEAR


def annualize(monthly_amount: Column) -> Column:
    """Convert a monthly amount to an annual amount, without proration."""
    return monthly_amount * MONTHS_PER_YEAR


def share(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double, or null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def percentage(
    numerator: Column, denominator: Column, decimals: int | None = None
) -> Column:
    """Return `numerator` as a percentage of `denominator`, or null if the denominator is zero.

    If `decimals` is given, the ratio is scaled and then rounded half up to match the dashboard.
    """
    if decimals is not None:
        return F.round(share(numerator, denominator) * 100, decimals)
    # Convert both to whole cents and divide only once, so that a result like 28.75 stays exact.
    return share(numerator * 100 * 100, denominator * 100)


def format_dollars(amount: Column, truncate: bool = False) -> Column:
    """Format as whole dollars like '$1,234', rounding half to even (toward zero if `truncate`)."""
    dollars = amount - amount % 1 if truncate else F.bround(amount, 0)
    return F.concat(F.lit("$"), F.format_number(dollars, 0))


def format_percent(value: Column) -> Column:
    """Format a percentage like '55.0%', rounding half to even."""
    return F.when(value.isNotNull(), F.format_string("%.1f%%", F.bround(value, 1)))
