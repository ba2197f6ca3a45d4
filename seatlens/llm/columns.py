"""Column helpers shared by the corpus operators."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions.text import quoted

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]*"


def sanitize_text(text: str | Column) -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.make_valid_utf8(column.cast("string")), F.lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once even if `body` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing columns with the same names."""
    temp_col = f"result_{uuid4().hex}"
    struct_df = df.withColumn(temp_col, struct_col)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.drop(*field_names).select("*", f"{temp_col}.*").drop(temp_col)


def tie_break_hash(df: DataFrame, text_col: str) -> Column:
    """Hash all columns to break ties deterministically between rows with the same key."""
    other_cols = (F.col(quoted(name)) for name in df.columns if name != text_col)
    return F.xxhash64(text_col, F.to_json(F.struct(*other_cols)))


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero. Exact for all 64-bit values."""
    return F.call_function("div", dividend, F.lit(divisor))


def index_range(count: Column) -> Column:
    """Return the array [0, 1, ..., count - 1], or null if `count` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))
