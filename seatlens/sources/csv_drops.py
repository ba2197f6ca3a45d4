"""Parse CSV files that arrive as table rows, each with its own header.

Spark's CSV reader applies one header to all files, so these are parsed with regular
expressions instead, still inside the JVM. Each row has `file_id`, `drop_id` (the delivery
the file belongs to), `target_table` and `csv_text`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions import csv_text
from seatlens.functions.parsing import parse_strict
from seatlens.functions.text import empty_as_null
from seatlens.schemas import COLUMN_TYPES, REQUIRED_COLUMNS

FILE_KEY = ["file_id", "drop_id", "target_table"]


def check_headers(files_df: DataFrame) -> DataFrame:
    """Add array columns for each file's `header` and its `missing` required columns."""
    header = csv_text.header(F.col("csv_text"))
    missing = F.array_except(_required_column_names(), "header")
    return files_df.withColumn("header", header).withColumn("missing", missing)


def missing_columns(files_df: DataFrame) -> DataFrame:
    """Return one row for each required column missing from each file's header."""
    return check_headers(files_df).select(
        *FILE_KEY, F.explode("missing").alias("missing_column")
    )


def parse_records(files_df: DataFrame, spread: bool = False) -> DataFrame:
    """Parse the records of files that have all required columns, casting fields by column name.

    Columns that belong only to other tables are null. `reason` and `record` hold the validation
    error and raw text of an invalid record, and are null for a valid one. With `spread`, records
    are repartitioned before parsing so that a large file does not cause a straggler task.
    """
    raw_df = _extract_raw_records(files_df)
    records_df = (
        (raw_df.repartition("file_id", "record_no") if spread else raw_df)
        .withColumn("fields", csv_text.fields(F.col("record")))
        .withColumn(
            "texts",
            F.transform("places", lambda index: empty_as_null(F.get("fields", index))),
        )
        .withColumns(
            {
                name: parse_strict(_get_raw_value(name), dtype)
                for name, dtype in COLUMN_TYPES.items()
            }
        )
    )
    reason = F.coalesce(
        F.when(F.size("fields") != F.col("width"), "wrong number of fields"),
        *(
            F.when(
                F.isnull(name) & _get_raw_value(name).isNotNull(), f"malformed {name}"
            )
            for name, dtype in COLUMN_TYPES.items()
            if dtype != "string"
        ),
    )
    invalid_record = F.when(F.isnotnull("reason"), F.col("record")).alias("record")
    return records_df.withColumn("reason", reason).select(
        *FILE_KEY, "record_no", *COLUMN_TYPES, "reason", invalid_record
    )


def get_valid_records(records_df: DataFrame, table: str | None = None) -> DataFrame:
    """Return the valid parsed records, optionally filtered to one target table."""
    valid_df = records_df.filter(F.isnull("reason"))
    return (
        valid_df if table is None else valid_df.filter(F.col("target_table") == table)
    )


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the file key, record number, error reason and raw text of each invalid record."""
    return records_df.filter(F.isnotnull("reason")).select(
        *FILE_KEY, "record_no", "reason", "record"
    )


def _extract_raw_records(files_df: DataFrame) -> DataFrame:
    """Explode valid files into records, with header `width` and required column indices (`places`)."""
    column_indices = F.transform(
        _required_column_names(), lambda name: F.array_position("header", name) - 1
    )
    records = F.posexplode(csv_text.records(F.col("csv_text"))).alias(
        "record_no", "record"
    )
    return (
        check_headers(files_df.filter(F.col("target_table").isin(*REQUIRED_COLUMNS)))
        .filter(F.size("missing") == 0)
        .withColumns({"places": column_indices, "width": F.size("header")})
        .select(*FILE_KEY, "places", "width", records)
        .filter(F.col("record_no") > 0)
    )


def _required_column_names() -> Column:
    """Return the required column names for a file's target table, in schema order."""
    table_cases = (
        F.when(F.col("target_table") == table, F.lit(list(columns)))
        for table, columns in REQUIRED_COLUMNS.items()
    )
    return F.coalesce(*table_cases, F.array())


def _get_raw_value(name: str) -> Column:
    """Return a required column's raw value from `texts`, or null if the table has no such column."""
    return F.coalesce(
        *(
            F.when(
                F.col("target_table") == table,
                F.get("texts", list(columns).index(name)),
            )
            for table, columns in REQUIRED_COLUMNS.items()
            if name in columns
        )
    )
