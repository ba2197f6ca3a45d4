"""Read and write tables as CSV files with headers, resolving columns by name."""

import re
from collections.abc import Collection, Mapping
from itertools import count

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatlens.functions import csv_text
from seatlens.functions.parsing import parse_int_lenient, parse_strict
from seatlens.functions.text import empty_as_null, matches
from seatlens.schemas import OPTIONAL_COLUMNS, REQUIRED_COLUMNS, to_ddl, require_columns
from seatlens.session import run_concurrently
from seatlens.sources.files import Location

# RFC 4180: quotes are escaped by doubling, and whitespace around a value is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Without lineSep, Spark infers it from the first line alone and alters line breaks inside values.
MULTILINE_OPTIONS = {"multiLine": True, "lineSep": "\n"}
SINGLE_LINE_OPTIONS = {"multiLine": False, "columnPruning": False}


def write_csv_tables(tables: Mapping[str, DataFrame]) -> None:
    """Write each table to its path as a new directory of CSV files with headers. Never overwrites."""

    def write_table(path: str) -> None:
        tables[path].write.options(**CSV_OPTIONS).csv(path)

    run_concurrently(SparkSession.active(), write_table, tables)


def read_csv(
    spark: SparkSession,
    path: str,
    known_columns: Collection[str] = (),
    one_line_records: bool = False,
) -> DataFrame:
    """Read a CSV file or directory as string columns named by its header. Empty fields are null.

    Records may end in any mix of LF and CRLF, and quoted values may contain both. The job fails if
    a record has the wrong number of fields or headers differ between files. Empty or duplicate
    (case-insensitive) column names get a numeric suffix; names in `known_columns` take precedence.

    Each file is read by one task, since record boundaries can only be found by scanning from the
    start. With `one_line_records`, large files are split across tasks instead. This returns the
    same rows, but raises ValueError if any value contains a line break.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no CSV input at {path}")
    header = _read_header(spark, path)
    has_quoted_cr = _check_lines(spark, path, header, one_line_records)
    if not header:
        return spark.range(0).select()
    positional_names = [f"c{index}" for index in range(len(header))]
    first_col = F.col(positional_names[0])
    last_col = F.col(positional_names[-1])
    corrupt_record = F.col("unfit")

    def parse(**options: bool) -> DataFrame:
        reader = spark.read.options(
            **CSV_OPTIONS
            | (SINGLE_LINE_OPTIONS if one_line_records else MULTILINE_OPTIONS)
        )
        schema = to_ddl(dict.fromkeys([*positional_names, "unfit"], "string"))
        return reader.csv(path, schema, columnNameOfCorruptRecord="unfit", **options)

    # With CRLF line endings, the parser leaves a trailing CR on unquoted last fields and blank lines.
    raw_df = parse()
    has_line_ending_cr = last_col.endswith("\r")
    if has_quoted_cr:
        # Trimming skips quoted values, so a second parse identifies the CRs that are part of the data.
        row_id = F.monotonically_increasing_id().alias("number")
        trimmed_df = parse(ignoreTrailingWhiteSpace=True).select(
            row_id, has_line_ending_cr.alias("quoted")
        )
        raw_df = raw_df.select("*", row_id).join(
            trimmed_df.filter("quoted"), "number", "left"
        )
        has_line_ending_cr &= F.isnull("quoted")
    is_blank = (first_col == "\r") & (
        has_line_ending_cr if len(header) == 1 else matches(corrupt_record, r"\r?\n?")
    )
    error_message = F.concat(
        F.lit(f"MALFORMED record in {path}: "), F.left(corrupt_record, F.lit(200))
    )
    is_record = F.when(is_blank, False).when(corrupt_record.isNull(), True)
    records_df = raw_df.filter(is_record.otherwise(F.raise_error(error_message)))
    last_value = F.when(
        has_line_ending_cr, empty_as_null(F.left(last_col, F.length(last_col) - 1))
    ).otherwise(last_col)
    return records_df.select(*positional_names[:-1], last_value).toDF(
        *_deduplicate_column_names(header, known_columns)
    )


class CsvInput:
    """A CSV audit input whose header is validated on initialization.

    With `lenient_counts`, login counts such as '3.7' or 'n/a' are parsed by `parse_int_lenient`
    instead of being flagged as malformed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table: str,
        lenient_counts: bool = False,
        one_line_records: bool = False,
    ):
        column_types = REQUIRED_COLUMNS[table] | OPTIONAL_COLUMNS.get(table, {})
        self.text = read_csv(spark, path, column_types, one_line_records)
        require_columns(table, self.text.columns)
        self._table, self._seen = table, Observation()
        self._parsed = {
            name: _parse_column(F.col(name), dtype, lenient_counts)
            for name, dtype in column_types.items()
            if name in self.text.columns
        }

    def rows(self) -> DataFrame:
        """Return all records typed, keeping extra columns as strings. Malformed values are null.

        Total and malformed counts are observed during the write, so files are parsed only once.
        """
        row, errors, self._seen = F.struct("*"), [], Observation()
        for name, value in self._parsed.items():
            row = row.withField(name, value)
            errors.append(
                F.when(value.isNull(), F.concat(F.lit(f"{name} = "), F.col(name)))
            )
        return (
            self.text.select(row.alias("row"), F.coalesce(*errors).alias("fault"))
            .observe(
                self._seen,
                F.count("*").alias("records"),
                F.count("fault").alias("malformed"),
                F.min("fault").alias("example"),
            )
            .select("row.*")
        )

    def checked_count(self) -> int:
        """Return the record count after `rows()` is written. Raises ValueError on malformed records."""
        metrics = self._seen.get
        if metrics["malformed"]:
            raise ValueError(
                f"{self._table} has {metrics['malformed']} malformed records, as {metrics['example']}"
            )
        return metrics["records"]


def _parse_column(raw_value: Column, dtype: str, lenient_counts: bool) -> Column:
    if dtype != "bigint":
        return parse_strict(raw_value, dtype)
    if lenient_counts:
        return parse_int_lenient(raw_value)
    # Many tools export integers as floats (e.g. 12.0) when the column contains nulls.
    return parse_strict(F.regexp_replace(raw_value, r"\.0\z", ""), dtype)


def _read_header(spark: SparkSession, path: str) -> list[str]:
    first_row = (
        spark.read.options(**CSV_OPTIONS, **MULTILINE_OPTIONS)
        .csv(path, header=False)
        .first()
    )
    names = [name or "" for name in first_row or ()]
    names[-1:] = (name.removesuffix("\r") for name in names[-1:])
    if any(re.search(r"\r(?!\n)", name) for name in names):
        raise ValueError(f"the lines of {path} must end in LF or CRLF, not in CR alone")
    return names


def _check_lines(
    spark: SparkSession, path: str, header: list[str], one_line_records: bool
) -> bool:
    """Scan raw lines for header mismatches and unsplittable files, which Spark's parser misses.

    Returns whether any record may end in a quoted value with a trailing CR.
    """
    line = F.col("value")
    header_line = ",".join(header).partition("\n")[0].replace('"', "").replace("\r", "")
    is_header_candidate = line.contains(re.match(r"\w*", "".join(header[:1]))[0])
    is_header = is_header_candidate & (F.translate(line, '"\r', "") == header_line)
    has_line_break = csv_text.has_unclosed_quote(line) | F.left(
        line, F.length(line) - 1
    ).contains("\r")
    file_checks_df = (
        spark.read.text(path, lineSep="\n")
        .groupBy("_metadata.file_path")
        .agg(
            (F.bool_or(is_header) | F.bool_and(line == "")).alias("headed"),
            F.bool_or(F.lit(one_line_records) & has_line_break).alias("broken"),
            F.bool_or(line.endswith('\r"') | line.endswith('\r"\r')).alias(
                "quoted_return"
            ),
        )
    )
    mismatched_file, multiline_file, has_quoted_cr = file_checks_df.agg(
        F.min(F.when(~F.col("headed"), F.col("file_path"))),
        F.min(F.when(F.col("broken"), F.col("file_path"))),
        F.bool_or("quoted_return"),
    ).first()
    if mismatched_file:
        raise ValueError(
            f"CSV header does not conform to that of the other files: {mismatched_file}"
        )
    if multiline_file:
        raise ValueError(
            f"{multiline_file} cannot be split, since a value in it holds a line break"
        )
    return bool(has_quoted_cr)


def _deduplicate_column_names(
    header: list[str], known_columns: Collection[str]
) -> list[str]:
    names, used_names = list(header), {""}
    original_names = {name.lower() for name in header}
    for index in sorted(
        range(len(header)), key=lambda index: header[index] not in known_columns
    ):
        if header[index].lower() in used_names:
            candidates = (
                f"{header[index] or 'column'}_{suffix}" for suffix in count(index + 1)
            )
            names[index] = next(
                name
                for name in candidates
                if name.lower() not in original_names | used_names
            )
        used_names.add(names[index].lower())
    return names
