"""String normalization, matching and formatting helpers."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(text: Column) -> Column:
    """Trim spaces and lowercase ASCII letters. Tabs and non-ASCII letters are unchanged."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string, including any trailing newline, matches a regex."""
    return text.rlike(rf"\A(?:{pattern})\z")


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def format_id(prefix: str, number: Column, width: int) -> Column:
    """Build a prefixed, zero-padded id such as S0042. Longer numbers are not truncated."""
    return F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))


def format_sorted_list(values: Column) -> Column:
    """Sort an array of strings in ascending order and join them with '|'."""
    return F.array_join(F.sort_array(values), "|")


def quoted(name: str) -> str:
    """Quote a name or path as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
