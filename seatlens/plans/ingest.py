"""Load the four audit inputs from CSV into stored tables."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.operators.quality import summarize_orphan_keys, row_counts
from seatlens.plans.tables import (
    INPUT_TABLES,
    SEAT_VERSIONS,
    SUBSCRIPTIONS,
    USAGE_LOGS,
    USAGE_VERSIONS,
)
from seatlens.plans.views import define_store_views
from seatlens.session import run_concurrently
from seatlens.sources.csv_tables import CsvInput, write_csv_tables
from seatlens.sources.store import Store
from seatlens.sources.tables import create_literal_df

log = logging.getLogger(__name__)

RECONCILIATION_SCHEMA = (
    "table_name string, source_rows bigint, stored_rows bigint, counts_match boolean, "
    "orphan_keys bigint"
)


def export_inputs(tables: Mapping[str, DataFrame], csv_dir: str) -> None:
    """Write each table to `csv_dir` as NAME.csv, the layout that `load_inputs` expects."""
    write_csv_tables({f"{csv_dir}/{name}.csv": df for name, df in tables.items()})


def store_inputs(store: Store, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Atomically overwrite the rows and schemas of all four stored inputs, and return them.

    Also clears the feed version logs so that previously applied changes can be replayed.
    """
    with store.atomically():
        for version_log in filter(store.has, (SEAT_VERSIONS, USAGE_VERSIONS)):
            store.replace(version_log, store.read(version_log, parts=[]))
        stored = store.replace_all(
            {table: tables[table.name] for table in INPUT_TABLES}
        )
    return {table.name: df for table, df in stored.items()}


def reconcile_row_counts(
    source_counts: DataFrame, stored: Mapping[str, DataFrame]
) -> DataFrame:
    """Compare each table's `source_rows` with its stored row count."""
    return source_counts.join(row_counts(stored), "table_name").select(
        "table_name",
        "source_rows",
        F.col("row_count").alias("stored_rows"),
        (F.col("source_rows") == F.col("row_count")).alias("counts_match"),
    )


def load_inputs(
    store: Store,
    csv_dir: str,
    lenient_counts: bool = False,
    one_line_records: bool = False,
    database: str | None = None,
) -> DataFrame:
    """Load the inputs from `csv_dir`, create the views in `database`, and return per-table checks.

    All four headers are validated first. Records are validated as they are written to staging
    directories, so a missing file, missing column or malformed value leaves all tables and views
    unchanged. Orphan usage rows and row count mismatches log a warning but do not fail the load.
    """

    def open_input(name: str) -> CsvInput:
        path = f"{csv_dir}/{name}.csv"
        return CsvInput(store.spark, path, name, lenient_counts, one_line_records)

    inputs = run_concurrently(
        store.spark, open_input, [table.name for table in INPUT_TABLES]
    )
    with store.atomically():
        stored = store_inputs(
            store, {name: source.rows() for name, source in inputs.items()}
        )
        # Spark reports no counts for an empty write.
        observed_counts = {
            table.name: inputs[table.name].checked_count() if store.parts(table) else 0
            for table in INPUT_TABLES
        }
        define_store_views(store, database)

    orphans = summarize_orphan_keys(
        stored[USAGE_LOGS.name], stored[SUBSCRIPTIONS.name], "sub_id"
    ).first()
    if orphans.orphan_keys:
        log.warning("%d usage seat ids have no subscription, such as %s", *orphans)
    checks = []
    for name, stored_rows in row_counts(stored).collect():
        # Recount on a mismatch: a task retried after executor loss double-counts its records.
        source_rows = (
            stored_rows
            if observed_counts[name] == stored_rows
            else inputs[name].text.count()
        )
        level = logging.INFO if source_rows == stored_rows else logging.WARNING
        log.log(
            level, "%s: %d records read, %d rows stored", name, source_rows, stored_rows
        )
        orphan_keys = orphans.orphan_keys if name == USAGE_LOGS.name else None
        checks.append(
            (name, source_rows, stored_rows, source_rows == stored_rows, orphan_keys)
        )
    return create_literal_df(store.spark, checks, RECONCILIATION_SCHEMA)
