"""Parse strings into typed values without failing the job on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seatlens.functions.text import matches
from seatlens.schemas import MONEY_TYPE

LEAST_BIGINT = -(2**63)
GREATEST_BIGINT = 2**63 - 1

# The only formats accepted for each type. Spark's built-in casts would also accept padding,
# exponents, times of day and the year 0.
TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    MONEY_TYPE: r"-?[0-9]+(\.[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_strict(text: Column, data_type: str) -> Column:
    """Parse an integer, money amount or ISO date. Return null on malformed input or overflow."""
    if data_type == "string":
        return text
    return F.when(matches(text, TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def parse_int_lenient(text: Column) -> Column:
    """Parse the leading integer of a string: '3.7' is 3, '12 logins' is 12, 'n/a' is 0.

    Nulls are preserved, and out-of-range values are clamped to the 64-bit limits.
    """
    digits = F.regexp_extract(text, r"\A\s*([+-]?[0-9]+)", 1)
    limit = F.when(digits.startswith("-"), LEAST_BIGINT).otherwise(GREATEST_BIGINT)
    return F.when(digits == "", 0).when(
        digits != "", F.coalesce(digits.try_cast("bigint"), limit)
    )
