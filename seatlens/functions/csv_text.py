"""Parse CSV text without a known schema, which `from_csv` would require."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4180. All repetition quantifiers are possessive to avoid a stack overflow on long fields.
QUOTED_VALUE = r'"(?:[^"]++|"")*+"'
FIELD = rf"(?:{QUOTED_VALUE})?+(?:[^,\r\n]++|\r(?!\n))*+"
BYTE_ORDER_MARK = r"\A\x{FEFF}"
RECORD = rf"(?!{BYTE_ORDER_MARK}|\r?\n|\z){FIELD}(?:,{FIELD})*+"
CLOSED_FIELD = rf'(?:{QUOTED_VALUE}|(?!"))[^,]*+'
COMPLETE_RECORD = rf"\A{CLOSED_FIELD}(?:,{CLOSED_FIELD})*+\z"


def records(text: Column) -> Column:
    """Split a file into records, including the header but not blank lines or a byte-order mark."""
    return F.regexp_extract_all(text, F.lit(RECORD), 0)


def header(text: Column) -> Column:
    """Extract the column names from a file's first record."""
    return fields(F.regexp_extract(text, RECORD, 0))


def fields(record: Column) -> Column:
    """Split a record into unquoted field values."""
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({FIELD}),"), 1
    )
    # Fast path: most records contain no quotes and only need a plain split.
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def has_unclosed_quote(line: Column) -> Column:
    """Check whether a line ends inside a quoted value, indicating a multiline record."""
    return line.contains('"') & ~line.rlike(COMPLETE_RECORD)


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.like('"%"'), unquoted).otherwise(field)
