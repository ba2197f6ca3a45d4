"""Load and export jobs for the four input tables, with row count reconciliation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seatlens.operators.quality import row_counts
from seatlens.plans import ingest
from seatlens.queries.quality import TABLE_ROW_COUNTS_SQL
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources.csv_tables import read_csv
from seatlens.sources.scratch import new_scratch_path
from seatlens.sources.store import Store
from seatlens.sources.tables import read_tables_by_name


def table_overwrite(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Atomically overwrite a store's four input tables from Parquet and reconcile row counts."""
    tables = read_tables_by_name(spark, data_dir, *REQUIRED_COLUMNS)
    return _reconcile_copies(
        tables, ingest.store_inputs(Store.at(spark, store_dir), tables)
    )


def csv_export(
    spark: SparkSession, data_dir: str, csv_dir: str | None = None
) -> DataFrame:
    """Export the four input tables as CSV with headers and reconcile the files' row counts."""
    tables = read_tables_by_name(spark, data_dir, *REQUIRED_COLUMNS)
    csv_dir = csv_dir or new_scratch_path(spark, "csv")
    ingest.export_inputs(tables, csv_dir)
    return _reconcile_copies(
        tables, {name: read_csv(spark, f"{csv_dir}/{name}.csv") for name in tables}
    )


def _reconcile_copies(
    sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> DataFrame:
    source_counts = row_counts(sources).withColumnRenamed("row_count", "source_rows")
    return ingest.reconcile_row_counts(source_counts, targets)


TABLE_OVERWRITE_SQL = CSV_EXPORT_SQL = f"""
SELECT table_name, row_count AS source_rows, row_count AS stored_rows, true AS counts_match
FROM ({TABLE_ROW_COUNTS_SQL})
"""
