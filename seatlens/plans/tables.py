"""Table definitions for the four audit inputs, each partitioned to match its update pattern."""

from seatlens.operators.waste import AuditInputs
from seatlens.schemas import REQUIRED_COLUMNS, to_ddl
from seatlens.sources.store import Store, Table, bucket_by


def _define_input_table(name: str, partition_expr: str) -> Table:
    return Table(name, to_ddl(REQUIRED_COLUMNS[name]), partition_expr)


EMPLOYEES = _define_input_table("employees", bucket_by("emp_id"))
SUBSCRIPTIONS = _define_input_table("subscriptions", bucket_by("sub_id"))
USAGE_LOGS = _define_input_table("usage_logs", bucket_by("sub_id"))
USAGE_HISTORY = _define_input_table(
    "historical_usage_logs", "trunc(billing_month, 'month')"
)

AUDITED_TABLES = (EMPLOYEES, SUBSCRIPTIONS, USAGE_LOGS)
INPUT_TABLES = (*AUDITED_TABLES, USAGE_HISTORY)

# Version logs of the feed changes applied to an input since its last full load.
SEAT_VERSIONS = Table(
    "seat_versions",
    "sub_id string, changed_at timestamp_ntz, change_id bigint",
    bucket_by("sub_id"),
)
USAGE_VERSIONS = Table(
    "usage_versions",
    "sub_id string, exported_at timestamp_ntz, export_id bigint",
    bucket_by("sub_id"),
)


def read_stored_inputs(store: Store) -> AuditInputs:
    """Read the audit's input tables. Raises FileNotFoundError if one was never loaded."""
    store.require(*AUDITED_TABLES)
    return AuditInputs(*map(store.read, AUDITED_TABLES))
