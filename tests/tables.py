"""Build small Parquet datasets for tests. All people, addresses and tools are fictional."""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq

ARROW_TYPES = {
    "text": pa.string(),
    "texts": pa.list_(pa.string()),
    "count": pa.int64(),
    "money": pa.decimal128(18, 2),
    "steps": pa.list_(
        pa.struct({"from_seats": pa.int64(), "seat_cost": pa.decimal128(18, 2)})
    ),
    "date": pa.date32(),
    "time": pa.timestamp("us"),
}

# Space-separated `name[:type]` column specs for each table. The type defaults to text.
TABLE_SCHEMAS = {
    "employees": "emp_id name email department status manager_id",
    "subscriptions": "sub_id emp_id tool_name monthly_cost:money license_status start_date:date",
    "usage_logs": "sub_id emp_id tool_name last_login_date:date logins_last_30_days:count",
    "historical_usage_logs": "sub_id emp_id tool_name billing_month:date login_count:count",
    "tool_prices": "tool_name monthly_cost:money tool_category",
    "department_tools": "department tools:texts",
    "login_events": (
        "event_id:count sub_id emp_id tool_name login_time:time outcome received_at:time"
    ),
    "subscription_changes": (
        "change_id:count change_type sub_id emp_id tool_name monthly_cost:money license_status "
        "start_date:date changed_at:time received_at:time"
    ),
    "employee_changes": "change_id:count emp_id department status changed_at:time received_at:time",
    "usage_exports": (
        "export_id:count sub_id emp_id tool_name last_login_date logins_last_30_days "
        "exported_at:time"
    ),
    "csv_files": "file_id:count drop_id:count target_table csv_text received_at:time",
    "vendor_contracts": (
        "contract_id:count tool_name renewal_date:date term_months:count min_seats:count "
        "base_cost:money price_steps:steps"
    ),
    "employee_time_zones": "emp_id utc_offset_minutes:count",
    "seat_reviews": "review_id:count sub_id verdict reviewed_on:date",
}
TABLE_SCHEMAS["regional_logins"] = TABLE_SCHEMAS["login_events"]

STRING_PARSERS = {
    "money": Decimal,
    "date": date.fromisoformat,
    "time": datetime.fromisoformat,
}


def add_file(data_dir: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Append a Parquet file to a table. Dates and money may be text; short rows are null-padded."""
    columns = {}
    for index, column_spec in enumerate(TABLE_SCHEMAS[table_name].split()):
        column_name, _, dtype = column_spec.partition(":")
        values = [row[index] if index < len(row) else None for row in rows]
        if dtype in STRING_PARSERS:
            values = [
                STRING_PARSERS[dtype](v) if isinstance(v, str | int) else v
                for v in values
            ]
        columns[column_name] = pa.array(values, ARROW_TYPES[dtype or "text"])
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), table_dir / f"{uuid4().hex}.parquet")


def write_tables(data_dir: Path, **tables: Sequence[tuple]) -> str:
    """Write the given tables to `data_dir` and create all other tables empty."""
    for table_name in TABLE_SCHEMAS:
        add_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random low-cardinality tables in which ties, duplicates and nulls often coincide.

    The first employee and the first seat are hot keys. Timestamps fall on, just before and just
    after the boundaries that the queries use.
    """
    rng = random.Random(seed)
    pick = rng.choice

    def value_or_null(value: object, keep_probability: float = 0.92) -> object:
        return value if rng.random() < keep_probability else None

    def pick_skewed(values: list) -> object:
        return values[0] if rng.random() < 0.3 else pick(values)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        all_rows = rows + rng.choices(rows, k=len(rows) // 6)
        return rng.sample(all_rows, len(all_rows))

    def make_timestamp(start_date: str, num_days: int) -> datetime:
        return datetime.fromisoformat(start_date) + timedelta(
            days=pick([rng.randrange(num_days), pick([0, 14, 30, num_days - 1])]),
            minutes=pick([0, 0, 1, 2, 3, 30, 60, 90, 150, 1410]),
            microseconds=pick([0, 0, 0, 1, -1]),
        )

    def make_arrival_time(event_time: datetime) -> datetime:
        return event_time + timedelta(*pick([(0, 0), (-1, 0), (1, 0), (1, 1), (40, 0)]))

    emp_ids = [f"E{n}" for n in range(24)] + ["", "e1", "E1 ", "É", "～", "😀"]
    names = ["Ada", ' "Bo", Jr. ', "Cy\nDee", "Eli\r\nFay", "back\\slash\\", "NA", ""]
    known_tools = [
        "chat",
        "Chat",
        "Druvel CRM",
        "wiki",
        'code, "pro"',
        "Ísland",
        "mail",
    ]
    tools = [
        *known_tools,
        *known_tools,
        " chat",
        "cht",
        "ísland",
        "wi😀i",
        "unheard of",
        "",
    ]
    departments = ["Sales", "sales", "R&D, East", "Empty", "Unlisted", ""]
    statuses = (
        ["Active"] * 6
        + ["Terminated"] * 2
        + [" terminated ", "Terminated\t", "On Leave"]
    )
    licenses = ["Active"] * 8 + ["ACTIVE ", "Active\t", "Cancelled", "ACTİVE"]
    costs = ["0", "-5.50", "0.50", "8.01", "45", "45", "1234.99"]
    counts = [-1, 0, 0, 0, 1, 4, 5, 9, 10, 30, 31, 10**12]
    dates = [
        "2023-12-31",
        "2024-01-01",
        "2024-01-31",
        "2025-01-15",
        "2025-02-01",
        "2025-04-01",
        "2025-05-01",
        "2025-05-31",
        "2025-06-01",
        "2025-06-30",
        "2025-07-01",
    ]
    seats = [(f"S{n}", pick_skewed(emp_ids), pick(tools)) for n in range(90)]

    def make_seat_key(seat: tuple) -> tuple:
        sub_id, emp_id, tool = seat
        bad_keys = [
            (sub_id, pick(emp_ids), tool),
            (sub_id, emp_id, pick(tools)),
            ("X", "nobody", tool),
        ]
        return tuple(
            value_or_null(part, 0.97)
            for part in (seat if rng.random() < 0.85 else pick(bad_keys))
        )

    def make_usage_history(seat: tuple) -> list[tuple]:
        rows, is_idle = [], False
        for month_offset in range(pick([0, 0, 4, 15]), pick([6, 21, 22])):
            is_idle = not is_idle if rng.random() < 0.25 else is_idle
            year, month = divmod(2023 * 12 + 9 + month_offset, 12)
            billing_month = value_or_null(
                date(year, month + 1, pick([1] * 12 + [28])), 0.98
            )
            for _ in range(pick([0] + [1] * 8 + [2])):
                rows.append(
                    (
                        *make_seat_key(seat),
                        billing_month,
                        value_or_null(0 if is_idle else pick(counts), 0.97),
                    )
                )
        return rows

    def make_subscription_change(change_id: int) -> tuple:
        sub_id, *emp_and_tool = make_seat_key(pick_skewed(seats))
        event_time = make_timestamp("2025-06-29", 36)
        change_type = pick(["insert", "insert", "update", "delete", "Delete"])
        values = (
            value_or_null(pick(costs)),
            value_or_null(pick(licenses)),
            value_or_null(pick(dates)),
        )
        return (
            change_id,
            change_type,
            sub_id or "new",
            *emp_and_tool,
            *values,
            event_time,
            make_arrival_time(event_time),
        )

    raw_counts = [
        "0",
        "0",
        "3",
        "4",
        "5",
        "17",
        " 7 ",
        "007",
        "-1",
        "+5",
        "3.7",
        "\t2",
        "4\n",
        "",
        "n/a",
        "７",
        "9" * 18,
        "9" * 19,
        "-" + "9" * 25,
        "0" * 30 + "1",
    ]
    raw_dates = ["2025-07-01"] * 6 + [
        " 2024-02-29 ",
        "2025-02-29",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "2025-7-1",
        "2025-07-01\n",
        "",
        " ",
    ]
    tables = {
        "employees": [
            (
                value_or_null(emp_id, 0.96),
                value_or_null(pick(names)),
                value_or_null(
                    pick(
                        [
                            "",
                            " ",
                            f"p{rng.randrange(25)}@example.org",
                            " P1@example.org",
                        ]
                    )
                ),
                value_or_null(pick(departments)),
                value_or_null(pick(statuses)),
                value_or_null(pick([*emp_ids, "nobody"])),
            )
            for emp_id in emp_ids + rng.choices(emp_ids, k=12)
        ],
        "subscriptions": [
            (
                *make_seat_key(seat),
                value_or_null(pick(costs), 0.8),
                value_or_null(pick(licenses)),
                value_or_null(pick(dates)),
            )
            for seat in seats + [pick_skewed(seats) for _ in range(30)]
        ],
        "usage_logs": [
            (
                *make_seat_key(seat),
                value_or_null(pick(dates)),
                value_or_null(pick(counts)),
            )
            for seat in seats[:80] + [pick_skewed(seats) for _ in range(40)]
        ],
        "historical_usage_logs": [
            row for seat in seats for row in make_usage_history(seat)
        ],
        "login_events": [
            (
                event_id,
                *make_seat_key(pick_skewed(seats)),
                event_time := (
                    make_timestamp("2025-03-09", 150)
                    if event_id % 3
                    else make_timestamp("2025-06-29", 36)
                ),
                pick(["success"] * 9 + ["denied", "error", "Success", None]),
                make_arrival_time(event_time),
            )
            for event_id in range(900)
        ],
        "subscription_changes": [
            make_subscription_change(change_id) for change_id in range(120)
        ],
        "employee_changes": [
            (
                change_id,
                pick_skewed([*emp_ids, "new hire"]),
                value_or_null(pick(departments[:2])),
                value_or_null(pick(statuses[4:])),
                event_time := make_timestamp("2025-03-09", pick([31, 150])),
                make_arrival_time(event_time),
            )
            for change_id in range(160)
        ],
        "usage_exports": [
            (
                export_id,
                *make_seat_key(pick_skewed(seats)),
                value_or_null(pick(raw_dates)),
                value_or_null(pick(raw_counts)),
                make_timestamp("2025-07-01", 31),
            )
            for export_id in range(250)
        ],
    }
    return {name: add_duplicates(rows) for name, rows in tables.items()} | {
        "tool_prices": [
            (tool, pick(costs), pick(["talk", "talk", "work", None]))
            for tool in [*known_tools, "unused"]
        ],
        "department_tools": [
            ("Sales", ["Druvel CRM", None, "chat", "Druvel CRM"]),
            ("sales", ["mail", "wiki"]),
            ("R&D, East", ['code, "pro"', "Ísland", "chat"]),
            ("Empty", []),
        ],
    }
