"""Keys and schemas of the audit input tables."""

MONEY_TYPE = "decimal(18,2)"

SEAT_KEY = ["sub_id", "emp_id", "tool_name"]

# Sort keys for each feed: a timestamp, then an ID as the tiebreaker.
CHANGE_ORDER = ("changed_at", "change_id")
EXPORT_ORDER = ("exported_at", "export_id")

# Required columns per input table. Names are case-sensitive and may appear in any order.
REQUIRED_COLUMNS = {
    "employees": {
        "emp_id": "string",
        "name": "string",
        "email": "string",
        "department": "string",
        "status": "string",
    },
    "subscriptions": {
        "sub_id": "string",
        "emp_id": "string",
        "tool_name": "string",
        "monthly_cost": MONEY_TYPE,
        "license_status": "string",
    },
    "usage_logs": {
        "sub_id": "string",
        "emp_id": "string",
        "tool_name": "string",
        "last_login_date": "date",
        "logins_last_30_days": "bigint",
    },
    "historical_usage_logs": {
        "sub_id": "string",
        "emp_id": "string",
        "tool_name": "string",
        "billing_month": "date",
        "login_count": "bigint",
    },
}

# Data types of the required columns across all input tables.
COLUMN_TYPES = {
    name: dtype
    for columns in REQUIRED_COLUMNS.values()
    for name, dtype in columns.items()
}

# Optional columns that are cast when present. Any other extra column is kept as a string.
OPTIONAL_COLUMNS = {"subscriptions": {"start_date": "date"}}


def to_ddl(columns: dict[str, str]) -> str:
    """Convert a name-to-type mapping to a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def missing_columns(table: str, columns: list[str]) -> list[str]:
    """Return the required columns of `table` that are missing from `columns`."""
    return [name for name in REQUIRED_COLUMNS.get(table, ()) if name not in columns]


def require_columns(table: str, columns: list[str]) -> None:
    """Raise ValueError with the table and column names if any required columns are missing."""
    if missing := missing_columns(table, columns):
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
