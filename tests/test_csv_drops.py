"""Compare ingestion of branch CSV drops with a reference built on Python's CSV reader."""

import csv
import io
import random
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from seatlens.plans.drops import (
    AUDIT_REJECTIONS,
    DROP_QUARANTINE,
    DROP_TABLES,
    SCAN_QUARANTINE,
)
from seatlens.queries import drops
from seatlens.schemas import COLUMN_TYPES, MONEY_TYPE, REQUIRED_COLUMNS, SEAT_KEY
from seatlens.sources.store import Store
from tests.compare import assert_same_rows, run_sql
from tests.tables import add_file, write_tables

# Synthetic field values, some deliberately malformed.
SAMPLE_VALUES_BY_COLUMN = {
    "sub_id": ["S1", "S1", "S2", "S3", ""],
    "emp_id": ["E1"] * 5 + ["E2", ""],
    "tool_name": ['crm, "pro"'] * 5 + ["chat"],
    "status": ["Active", "Terminated", ""],
    "license_status": ["Active"] * 4 + ["active"],
    "string": [
        "NA",
        " padded ",
        '"',
        '""',
        "two\r\n\r\nlines\n",
        "a\rb",
        "\\",
        "😀,",
        "",
    ],
    MONEY_TYPE: ["8", "8", "8", "-1.5", "0.25", "", "1.234", "$8", "1" * 17],
    "bigint": ["0", "0", "4", "5", "-1", "", " 3", "1.0", "9" * 19],
    "date": ["2024-02-29"] * 5 + ["", "2025-02-29", "0000-01-01"],
}


def generate_edge_case_files(seed):
    rng = random.Random(seed)

    def generate_field(name):
        return rng.choice(
            SAMPLE_VALUES_BY_COLUMN.get(name)
            or SAMPLE_VALUES_BY_COLUMN[COLUMN_TYPES.get(name, "string")]
        )

    def generate_csv_text(table):
        header = [
            *REQUIRED_COLUMNS.get(table, ["x"]),
            *rng.choices(["note", "emp_id", ""], k=2),
        ]
        header = rng.sample(header, len(header) - (rng.random() < 0.05))
        line_ending = rng.choice(["\n", "\r\n"])
        quote_probability = rng.choice([0, 0.3, 1])
        row_layouts = rng.choices(
            [header, header[1:], [*header, "x"]], [10, 1, 1], k=rng.randrange(9)
        )
        rows = [
            header,
            *([generate_field(name) for name in names] for names in row_layouts),
        ]
        lines = [
            ",".join(
                (
                    '"' + field.replace('"', '""') + '"'
                    if rng.random() < quote_probability or re.search('[",\r\n]', field)
                    else field
                )
                for field in row
            )
            + line_ending * rng.choice([1, 1, 1, 2])
            for row in rows
        ]
        prefix = rng.choice(["", "", "\N{BYTE ORDER MARK}"]) + rng.choice(
            ["", "", line_ending]
        )
        text = prefix + "".join(lines)
        return rng.choices([text, text.removesuffix(line_ending), ""], [20, 20, 1])[0]

    targets = [
        (drop_id, table)
        for drop_id in range(60)
        for table in [*REQUIRED_COLUMNS, "invoices"]
        for _ in range(rng.choices([0, 1, 2], [1, 20, 4])[0])
    ]
    return [
        (n, drop_id, table, generate_csv_text(table))
        for n, (drop_id, table) in enumerate(targets)
    ]


def parse_value(text, dtype):
    if not text or dtype == "string":
        return text or None
    if dtype == "date" and re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII):
        return date.fromisoformat(text)
    if (
        dtype == "bigint"
        and re.fullmatch("-?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    ):
        return int(text)
    if dtype == MONEY_TYPE and re.fullmatch(r"-?0*\d{1,16}(\.\d\d?)?", text, re.ASCII):
        return Decimal(text)
    raise ValueError(text)


class ParsedFile:
    """A delivered file parsed with Python's CSV reader."""

    def __init__(self, file_id, drop_id, table, text):
        self.file_id = file_id
        self.drop_id = drop_id
        self.table = table
        lines = io.StringIO(text.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        header, *rows = [row for row in csv.reader(lines) if row] or [[]]
        columns = REQUIRED_COLUMNS.get(table, {})
        self.missing = [name for name in columns if name not in header]
        rows = rows if columns and not self.missing else []
        self.good = []
        for row in filter(lambda fields: len(fields) == len(header), rows):
            try:
                values = [
                    parse_value(row[header.index(name)], dtype)
                    for name, dtype in columns.items()
                ]
            except ValueError:
                continue
            self.good.append(dict(zip(columns, values)))
        self.bad = len(rows) - len(self.good)


class ParsedDrop:
    """Validation results for one drop, with its valid records grouped by table."""

    def __init__(self, files):
        self.missing_tables = len(
            REQUIRED_COLUMNS.keys() - {file.table for file in files}
        )
        self.faulty_files = sum(bool(file.missing) for file in files)
        self.accepted = not self.missing_tables and not self.faulty_files
        self.bad = sum(file.bad for file in files)
        self.rows = defaultdict(list)
        for file in files:
            self.rows[file.table] += file.good


@pytest.fixture(scope="module", params=["sample", "odd"])
def delivery(request, sample_dir, tmp_path_factory):
    data_dir = sample_dir
    if request.param == "odd":
        data_dir = write_tables(
            tmp_path_factory.mktemp("drops"), csv_files=generate_edge_case_files(seed=1)
        )
    sql = "SELECT file_id, drop_id, target_table, csv_text FROM csv_files"
    files = [ParsedFile(*row) for row in run_sql(data_dir, sql)]
    drop_ids = {file.drop_id for file in files}
    return (
        data_dir,
        files,
        {n: ParsedDrop([f for f in files if f.drop_id == n]) for n in drop_ids},
    )


def test_reports_missing_columns(spark, delivery):
    data_dir, files, _ = delivery
    expected = [
        (f.file_id, f.drop_id, f.table, name) for f in files for name in f.missing
    ]
    assert_same_rows(drops.csv_required_columns(spark, data_dir), expected)


def test_scan_keeps_valid_and_quarantines_invalid_records(spark, delivery, tmp_path):
    data_dir, files, _ = delivery
    assert_same_rows(
        drops.csv_scan(spark, data_dir, str(tmp_path)),
        [
            (f.file_id, f.table, *map(row.get, COLUMN_TYPES))
            for f in files
            for row in f.good
        ],
    )
    assert_same_rows(
        Store(spark, str(tmp_path)).read(SCAN_QUARANTINE).groupBy("file_id").count(),
        [(file.file_id, file.bad or 1) for file in files if file.bad or file.missing],
    )


def test_ingest_log_matches_reference(spark, delivery):
    data_dir, _, parsed_drops = delivery

    def compute_counts(drop):
        usage_ids = {row["sub_id"] for row in drop.rows["usage_logs"]}
        subscription_ids = {row["sub_id"] for row in drop.rows["subscriptions"]}
        counts = (
            sum(map(len, drop.rows.values())),
            drop.bad,
            len(usage_ids - subscription_ids - {None}),
        )
        return counts if drop.accepted else (None, None, None)

    assert_same_rows(
        drops.ingest_csv_drops(spark, data_dir),
        [
            (
                drop_id,
                drop.accepted,
                drop.missing_tables,
                drop.faulty_files,
                *compute_counts(drop),
            )
            for drop_id, drop in parsed_drops.items()
        ],
    )


def test_audit_totals_match_reference(spark, delivery):
    data_dir, _, parsed_drops = delivery

    def compute_totals(rows):
        audited_seats = [
            (
                seat["monthly_cost"] or 0,
                employee["status"],
                usage["logins_last_30_days"],
            )
            for seat in rows["subscriptions"]
            for employee in rows["employees"]
            for usage in rows["usage_logs"]
            if seat["license_status"] == "Active"
            and seat["emp_id"] == employee["emp_id"]
            if all(seat[key] and seat[key] == usage[key] for key in SEAT_KEY)
        ]
        wasted_costs = [
            cost
            for cost, status, logins in audited_seats
            if status == "Terminated" or (logins is not None and logins <= 4)
        ]
        spend = sum(cost for cost, _, _ in audited_seats)
        waste = sum(wasted_costs)
        return (
            len(audited_seats),
            len(wasted_costs),
            waste,
            12 * waste,
            100 * waste / spend if spend else None,
        )

    expected = [
        (drop_id, *compute_totals(drop.rows))
        for drop_id, drop in parsed_drops.items()
        if drop.accepted
    ]
    assert_same_rows(drops.audit_csv_drops(spark, data_dir), expected)


def test_all_rejected_drops_are_stored_with_reasons(spark, tmp_path):
    headers = {name: ",".join(columns) for name, columns in REQUIRED_COLUMNS.items()}
    del headers["usage_logs"]
    csv_by_table = headers | {"employees": "emp_id,name,email"}
    deliveries = [
        (drop_id, *file) for drop_id in range(12) for file in csv_by_table.items()
    ]
    data_dir = write_tables(
        tmp_path, csv_files=[(n, *file) for n, file in enumerate(deliveries)]
    )
    assert drops.audit_csv_drops(spark, data_dir, str(tmp_path / "store")).isEmpty()
    errors = [
        ("usage_logs", "no file"),
        ("employees", "lacks columns department, status"),
    ]
    for rejections_df in (
        Store(spark, str(tmp_path / "store")).read(AUDIT_REJECTIONS),
        drops.rejected_csv_drops(spark, data_dir),
    ):
        expected = [(drop_id, *error) for drop_id in range(12) for error in errors]
        assert_same_rows(rejections_df["drop_id", "target_table", "reason"], expected)


def test_ingest_is_idempotent_and_loads_late_files(spark, tmp_path):
    headers = {name: ",".join(columns) for name, columns in REQUIRED_COLUMNS.items()}
    csv_by_table = headers | {
        "employees": headers["employees"] + "\nE1,,,,\nshort record"
    }
    deliveries = [
        (drop_id, *file) for drop_id in (1, 2, 3) for file in csv_by_table.items()
    ]
    files = [(file_id, *file) for file_id, file in enumerate(deliveries)]
    data_dir = write_tables(tmp_path, csv_files=files[:-1])
    store_dir = str(tmp_path / "store")

    def ingest():
        log_df = drops.ingest_csv_drops(spark, data_dir, store_dir).select(
            "drop_id", "stored_rows"
        )
        store = Store(spark, store_dir)
        stored_counts_df = (
            store.read(DROP_TABLES["employees"]).groupBy("drop_id").count()
        )
        assert_same_rows(stored_counts_df, log_df.dropna().collect())
        quarantine_df = store.read(DROP_QUARANTINE).select("drop_id", "reason")
        return dict(log_df.collect()), sorted(quarantine_df.collect())

    reason = "wrong number of fields"
    for _repeat in range(2):
        assert ingest() == (
            {1: 1, 2: 1, 3: None},
            [(1, reason), (2, reason), (3, "no file")],
        )
    late_employee_file = (99, 1, "employees", headers["employees"] + "\nE2,,,,")
    add_file(tmp_path, "csv_files", [files[-1], late_employee_file])
    assert ingest() == ({1: 2, 2: 1, 3: 1}, [(1, reason), (2, reason), (3, reason)])


def test_splitting_large_files_across_tasks_preserves_records(
    spark, delivery, monkeypatch
):
    data_dir, _, _ = delivery
    expected = drops.csv_scan(spark, data_dir).collect()
    monkeypatch.setattr("seatlens.plans.drops.HUGE_FILE_BYTES", 100)
    assert_same_rows(drops.csv_scan(spark, data_dir), expected)


def test_long_fields_and_unbalanced_quotes_preserve_adjacent_records(spark, tmp_path):
    long_name = 'a,"\n' * 200_000
    escaped = long_name.replace('"', '""')
    names = {"E1": long_name, "E2": '5" disk', "E3": '"open', "E4": "x"}
    lines = [
        f"{emp_id},{field},,,"
        for emp_id, field in (names | {"E1": f'"{escaped}"'}).items()
    ]
    text = "\n".join(["emp_id,name,email,department,status", *lines])
    parsed_df = drops.csv_scan(
        spark, write_tables(tmp_path, csv_files=[(1, 1, "employees", text)])
    )
    assert dict(parsed_df["emp_id", "name"].collect()) == names
