"""Queries that validate, ingest and audit raw CSV drops from branch offices."""

from pyspark.sql import DataFrame, SparkSession

from seatlens.plans import drops
from seatlens.queries.common import result
from seatlens.rules import AUDIT, WasteRules
from seatlens.sources import csv_drops
from seatlens.sources.store import Store
from seatlens.sources.tables import read_table


def csv_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required columns missing from each CSV file's header."""
    return csv_drops.missing_columns(read_table(spark, data_dir, "csv_files"))


def csv_scan(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the CSV files, casting fields by column name and quarantining malformed records."""
    files = read_table(spark, data_dir, "csv_files")
    return result(drops.scan_files(Store.at(spark, store_dir), files))


def ingest_csv_drops(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Ingest each branch's drop if all four inputs are valid, and report every drop's status."""
    files = read_table(spark, data_dir, "csv_files")
    return drops.ingest_drops(Store.at(spark, store_dir), files).drop(
        "fingerprint", "source_rows"
    )


def audit_csv_drops(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    rules: WasteRules = AUDIT,
) -> DataFrame:
    """Return audit totals for each branch with an accepted drop, and store the rejections."""
    files = read_table(spark, data_dir, "csv_files")
    return result(drops.audit_drops(Store.at(spark, store_dir), files, rules))


def rejected_csv_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected drop with its validation errors, to report back to the branch."""
    return drops.find_rejected_drops(read_table(spark, data_dir, "csv_files"))
