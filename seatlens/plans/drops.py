"""Ingest and audit CSV drops. A drop is one branch office's four inputs, with branch-local ids."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present, total
from seatlens.operators import waste
from seatlens.operators.quality import orphan_keys
from seatlens.operators.totals import union_by_name
from seatlens.rules import AUDIT, WasteRules
from seatlens.schemas import COLUMN_TYPES, REQUIRED_COLUMNS, to_ddl
from seatlens.sources import csv_drops
from seatlens.sources.csv_drops import FILE_KEY
from seatlens.sources.scratch import materialize, scratch_scope
from seatlens.sources.store import Store, Table, bucket_by

log = logging.getLogger(__name__)

# Above this size, distributing a file's records across tasks is worth the shuffle.
HUGE_FILE_BYTES = 16 * 2**20

QUARANTINE_SCHEMA = (
    "file_id bigint, drop_id bigint, target_table string, record_no int, reason string, "
    "record string"
)
SCAN_QUARANTINE = Table("scan_quarantine", QUARANTINE_SCHEMA)
DROP_QUARANTINE = Table("drop_quarantine", QUARANTINE_SCHEMA, bucket_by("drop_id"))
AUDIT_REJECTIONS = Table(
    "audit_rejections",
    "file_id bigint, drop_id bigint, target_table string, reason string",
)
DROP_TABLES = {
    name: Table(
        f"drop_{name}", f"drop_id bigint, {to_ddl(columns)}", bucket_by("drop_id")
    )
    for name, columns in REQUIRED_COLUMNS.items()
}
DROP_LOG = Table(
    "drop_log",
    "drop_id bigint, accepted boolean, missing_tables bigint, faulty_files bigint, "
    "fingerprint bigint, source_rows bigint, stored_rows bigint, bad_rows bigint, "
    "orphan_keys bigint",
    bucket_by("drop_id"),
)


def scan_files(store: Store, files: DataFrame) -> DataFrame:
    """Return valid records, quarantining invalid records and files that lack required columns."""
    metadata = _get_file_metadata(files)
    records = _parse_files(files, metadata)
    errors = union_by_name(
        [csv_drops.get_invalid_records(records), _find_invalid_files(metadata)]
    )
    counts = (
        store.replace(SCAN_QUARANTINE, errors)
        .agg(F.count_if(F.isnull("record_no")), F.count("record_no"))
        .first()
    )
    if any(counts):
        log.warning(
            "quarantined %d files that lack required columns and %d bad records",
            *counts,
        )
    return csv_drops.get_valid_records(records).select(
        "file_id", "target_table", *COLUMN_TYPES
    )


def ingest_drops(store: Store, files: DataFrame) -> DataFrame:
    """Store every drop whose four inputs all pass validation, and return the log of all drops.

    `files` must contain every file of each drop. Drops already logged with the same files are
    skipped; drops whose files have changed are revalidated and replace their stored rows.
    """
    with scratch_scope(), store.atomically():
        metadata = _get_file_metadata(files)
        pending = materialize(
            _validate_drops(metadata).join(
                store.read(DROP_LOG), ["drop_id", "fingerprint"], "left_anti"
            )
        )
        stale_drop_ids = store.matching(DROP_LOG, pending.select("drop_id")).select(
            "drop_id"
        )
        records = _parse_files(_filter_accepted_files(files, pending), metadata)

        def merge_into(table: Table, df: DataFrame) -> DataFrame:
            return store.merge(table, df, replacing=stale_drop_ids)

        stored = {
            name: merge_into(
                table,
                csv_drops.get_valid_records(records, name).to(store.schema(table)),
            )
            for name, table in DROP_TABLES.items()
        }
        errors = union_by_name(
            [
                csv_drops.get_invalid_records(records),
                _get_rejection_reasons(metadata, pending),
            ]
        )
        counts = _count_rows(records, stored, merge_into(DROP_QUARANTINE, errors))
        log_entries = (
            pending.join(counts, "drop_id", "left")
            .drop("absent")
            .withColumns(
                {
                    name: F.when(F.col("accepted"), null_as_zero(name))
                    for name in counts.columns[1:]
                }
            )
        )
        counts_differ = F.col("source_rows") != F.col("stored_rows") + F.col("bad_rows")
        if mismatch := merge_into(DROP_LOG, log_entries).filter(counts_differ).first():
            raise RuntimeError(
                f"records were neither stored nor quarantined: {mismatch}"
            )
    return store.read(DROP_LOG)


def audit_drops(store: Store, files: DataFrame, rules: WasteRules = AUDIT) -> DataFrame:
    """Audit all accepted drops in one pass and return the totals per drop.

    All rejection reasons are stored in `AUDIT_REJECTIONS`.
    """
    metadata = _get_file_metadata(files)
    drop_statuses = materialize(_validate_drops(metadata))
    reasons = store.replace(
        AUDIT_REJECTIONS, _get_rejection_reasons(metadata, drop_statuses)
    )
    if rejected_count := reasons.select("drop_id").distinct().count():
        path = store.root / AUDIT_REJECTIONS.name
        log.warning(
            "%d drops are rejected and left out of the audit; see %s",
            rejected_count,
            path,
        )

    records = _with_global_ids(
        _parse_files(_filter_accepted_files(files, drop_statuses), metadata)
    )
    inputs = waste.AuditInputs(
        *(
            csv_drops.get_valid_records(records, name)
            for name in waste.AuditInputs._fields
        )
    )
    tally_df = waste.tally(inputs, rules).withColumn("drop_id", F.col("sub_id.drop_id"))
    # A placeholder row per accepted drop keeps drops with no audited seats in the result.
    return waste.compute_audit_totals(
        union_by_name([tally_df, drop_statuses.filter("accepted").select("drop_id")]),
        "drop_id",
    )


def find_rejected_drops(files: DataFrame) -> DataFrame:
    """Return every rejection reason per drop, with the invalid file where applicable."""
    metadata = _get_file_metadata(files)
    return _get_rejection_reasons(metadata, _validate_drops(metadata))


def _get_file_metadata(files: DataFrame) -> DataFrame:
    digest = F.xxhash64("file_id", "target_table", "csv_text").alias("digest")
    size = F.octet_length("csv_text").alias("bytes")
    return materialize(
        csv_drops.check_headers(files).select(*FILE_KEY, "missing", digest, size)
    )


def _validate_drops(metadata: DataFrame) -> DataFrame:
    """Return each drop's `accepted` flag, validation failures and a `fingerprint` of its files."""
    missing_tables = F.array_compact(
        F.array(
            *(
                F.when(~F.bool_or(F.col("target_table") == name), name)
                for name in REQUIRED_COLUMNS
            )
        )
    )
    invalid_file_count = F.count_if(F.size("missing") > 0)
    return metadata.groupBy("drop_id").agg(
        (F.size(missing_tables) + invalid_file_count == 0).alias("accepted"),
        F.size(missing_tables).cast("bigint").alias("missing_tables"),
        invalid_file_count.alias("faulty_files"),
        F.bit_xor("digest").alias("fingerprint"),
        missing_tables.alias("absent"),
    )


def _filter_accepted_files(files: DataFrame, drop_statuses: DataFrame) -> DataFrame:
    return files.join(drop_statuses.filter("accepted"), "drop_id", "left_semi")


def _parse_files(files: DataFrame, metadata: DataFrame) -> DataFrame:
    if metadata.filter(F.col("bytes") > HUGE_FILE_BYTES).isEmpty():
        return materialize(csv_drops.parse_records(files))
    is_huge = F.octet_length("csv_text") > HUGE_FILE_BYTES
    huge_file_records = csv_drops.parse_records(files.filter(is_huge), spread=True)
    return materialize(
        csv_drops.parse_records(files.filter(~is_huge)).union(huge_file_records)
    )


def _find_invalid_files(metadata: DataFrame) -> DataFrame:
    reason = F.concat(F.lit("lacks columns "), F.array_join("missing", ", "))
    return metadata.filter(F.size("missing") > 0).select(
        *FILE_KEY, reason.alias("reason")
    )


def _get_rejection_reasons(metadata: DataFrame, drop_statuses: DataFrame) -> DataFrame:
    """Return one row per rejection reason for the drops in `drop_statuses`."""
    return union_by_name(
        [
            _find_invalid_files(metadata).join(drop_statuses, "drop_id", "left_semi"),
            drop_statuses.select(
                "drop_id",
                F.explode("absent").alias("target_table"),
                F.lit("no file").alias("reason"),
            ),
        ]
    )


def _with_global_ids(df: DataFrame) -> DataFrame:
    """Qualify each id with its `drop_id` so that join keys never match across drops."""
    return df.withColumns(
        {
            name: F.when(present(name), F.struct("drop_id", name))
            for name in ("sub_id", "emp_id")
        }
    )


def _count_rows(
    records: DataFrame, stored: dict[str, DataFrame], errors: DataFrame
) -> DataFrame:
    """Count source rows, stored rows, quarantined rows and orphan keys per drop."""
    usage, seats = (
        _with_global_ids(stored[name]) for name in ("usage_logs", "subscriptions")
    )
    metric_dfs = [
        ("source_rows", records),
        *(("stored_rows", df) for df in stored.values()),
        ("bad_rows", errors.filter(present("record_no"))),
        ("orphan_keys", orphan_keys(usage, seats, "sub_id").select("sub_id.drop_id")),
    ]
    flags = union_by_name(
        df.select("drop_id", F.lit(1).alias(name)) for name, df in metric_dfs
    )
    return flags.groupBy("drop_id").agg(
        *(total(name).alias(name) for name in flags.columns[1:])
    )
