"""Tests for ingesting CSV inputs into stored tables."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from seatlens.plans import audit, views
from seatlens.plans.ingest import export_inputs, load_inputs
from seatlens.plans.tables import EMPLOYEES, INPUT_TABLES, SUBSCRIPTIONS, USAGE_LOGS
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources import csv_tables
from seatlens.sources.store import Store
from seatlens.sources.tables import read_tables_by_name
from tests.compare import assert_same_rows

# Synthetic inputs with a BOM, CRLF line endings, and reordered, extra and unnamed columns.
FILES = {
    "employees": (
        "\N{BYTE ORDER MARK}status,emp_id,name,email,department,desk no.\r\n"
        'Active,E1,"Ada, ""A""",,NA,007\r\n'
    ),
    "subscriptions": ",sub_id,emp_id,tool_name,monthly_cost,license_status\n0,S1,E1,crm,4.5,Active",
    "usage_logs": (
        "logins_last_30_days,sub_id,emp_id,tool_name,last_login_date\n"
        "0,S1,E1,crm,2025-01-02\n3,S9,E1,crm,\n3.0,S9,E1,crm,\n,,,,\n"
    ),
    "historical_usage_logs": "sub_id,emp_id,tool_name,billing_month,login_count\n",
}


def write_csv_inputs(csv_dir, **overrides):
    csv_dir.mkdir()
    for name, text in (FILES | overrides).items():
        if text is not None:
            (csv_dir / f"{name}.csv").write_bytes(text.encode())
    return str(csv_dir)


def test_csv_round_trip_and_reload_preserve_tables(spark, odd_dir, store, tmp_path):
    tables = read_tables_by_name(spark, odd_dir, *REQUIRED_COLUMNS)
    export_inputs(
        {name: df.repartition(3) for name, df in tables.items()}, str(tmp_path)
    )
    for _ in range(2):
        load_inputs(store, str(tmp_path))
    for table in INPUT_TABLES:
        assert store.read(table).dtypes == tables[table.name].dtypes
        assert_same_rows(
            store.read(table), tables[table.name].replace("", None).collect()
        )


def test_columns_are_read_by_name_and_orphans_only_warn(store, tmp_path, caplog):
    checks = load_inputs(store, write_csv_inputs(tmp_path / "in"))
    assert_same_rows(
        checks,
        [
            ("employees", 1, 1, True, None),
            ("subscriptions", 1, 1, True, None),
            ("usage_logs", 4, 4, True, 2),
            ("historical_usage_logs", 0, 0, True, None),
        ],
    )
    assert store.read(EMPLOYEES).first().asDict() == {
        "emp_id": "E1",
        "name": 'Ada, "A"',
        "email": None,
        "department": "NA",
        "status": "Active",
        "desk no.": "007",
    }
    assert store.spark.table(views.DETAIL_VIEW).first()[4:] == (
        "crm",
        Decimal("4.50"),
        date(2025, 1, 2),
        0,
        "Zombie License",
    )
    assert "2 usage seat ids have no subscription, such as <null>|S9" in caplog.text


@pytest.fixture(scope="module")
def loaded_dir(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("loaded")
    spark.sql("CREATE DATABASE IF NOT EXISTS loaded")
    load_inputs(
        Store(spark, str(root)), write_csv_inputs(root / "good"), database="loaded"
    )
    return root


@pytest.mark.parametrize(
    ("history", "complaint"),
    [
        (None, "no CSV input at .*historical_usage_logs.csv"),
        ("", "historical_usage_logs lacks required columns: sub_id, emp_id"),
        (
            FILES["historical_usage_logs"].replace("login_count", "LOGIN_COUNT"),
            "columns: login_count",
        ),
        (
            FILES["historical_usage_logs"].strip()
            + ",note\rS1,E1,crm,2025-02-01,1,x\r",
            "CR alone",
        ),
        (
            FILES["historical_usage_logs"] + "S1,E1,crm,2025-02-30,1\n",
            "billing_month = 2025-02-30",
        ),
        (
            FILES["historical_usage_logs"] + "S1,E1,crm,2025-02-01,1,surplus\n",
            "MALFORMED",
        ),
    ],
)
def test_invalid_input_leaves_tables_unchanged(
    spark, loaded_dir, tmp_path, history, complaint
):
    store = Store(spark, str(loaded_dir))
    files_before = set(loaded_dir.rglob("*"))
    invalid_dir = write_csv_inputs(
        tmp_path / "faulty",
        subscriptions=FILES["subscriptions"].replace("4.5", "99"),
        historical_usage_logs=history,
    )
    with pytest.raises(Exception, match=complaint):
        load_inputs(store, invalid_dir, database="loaded")
    store.refresh()
    assert store.read(SUBSCRIPTIONS).first().monthly_cost == Decimal("4.5")
    view_df = spark.newSession().table(f"loaded.{views.DETAIL_VIEW}")
    assert view_df.first().monthly_cost == Decimal("4.5")
    assert set(loaded_dir.rglob("*")) == files_before


def test_counts_can_be_parsed_leniently(store, tmp_path):
    csv_dir = write_csv_inputs(
        tmp_path / "in", usage_logs=FILES["usage_logs"].replace("3,", "3.7,")
    )
    load_inputs(store, csv_dir, lenient_counts=True)
    assert store.read(USAGE_LOGS).agg(F.sum("logins_last_30_days")).first()[0] == 6


def test_duplicate_and_unnamed_columns_get_unique_names(store, tmp_path):
    header = "Status,emp_id,name,email,department,status,status,Status_1,,"
    employees = f"{header}\na,E1,,,,Active,b,c,d,e\n"
    load_inputs(store, write_csv_inputs(tmp_path / "in", employees=employees))
    assert store.read(EMPLOYEES).drop(
        "name", "email", "department"
    ).first().asDict() == {
        "Status_2": "a",
        "emp_id": "E1",
        "status": "Active",
        "status_7": "b",
        "Status_1": "c",
        "column_9": "d",
        "column_10": "e",
    }


def test_audit_detects_waste_with_mixed_line_endings(store, tmp_path):
    csv_dir = write_csv_inputs(
        tmp_path / "in",
        employees="emp_id,name,email,department,status\nE1,,,,Terminated\r\n",
        subscriptions=",".join(REQUIRED_COLUMNS["subscriptions"])
        + "\nS1,E1,crm,50,Active\r\n",
    )
    assert (
        audit.run(store, str(tmp_path / "reports"), csv_dir).first().monthly_text
        == "$50"
    )


def assert_matches_csv_reader(df, text):
    header, *records = filter(None, csv.reader(io.StringIO(text, newline="")))
    assert df.columns == header
    assert_same_rows(df, [[value or None for value in record] for record in records])


@pytest.mark.parametrize(
    "text",
    [
        "id,v\n1,Active\r\n2,Terminated\r\n",
        "id,v\r\n1,Active\n2,Terminated\n",
        'id,v\r\n1,"a\r\nb"\r\n2,x\r\n',
        'id,v\n1,27" screen\n2,b\n3,24" screen\n4,d\n',
        'v\r\n"\r"\r\n\r\nx\r\n"x\r"\n',
        '"i\r\nd",v\r\n1,\r\n\r\n',
        'id,"v"\r\n\r\n#1,"a\r"\n\n2,""\r\n 3 ,"\r\n"',
    ],
)
def test_line_endings_and_unescaped_quotes(spark, tmp_path, text):
    (tmp_path / "a.csv").write_bytes(text.encode())
    assert_matches_csv_reader(csv_tables.read_csv(spark, str(tmp_path)), text)


@pytest.mark.parametrize("one_line_records", [False, True])
def test_random_records_with_mixed_line_endings(
    spark, tmp_path, settings, one_line_records
):
    settings({"spark.sql.files.maxPartitionBytes": "100000"})
    alphabet = 'ab é,"\\' + ("" if one_line_records else "\r\n")
    rng = random.Random(1)
    lengths = [*range(8), 2500]
    buffer = io.StringIO(newline="")
    buffer.write("id,note\n")
    for _ in range(40_000):
        values = [
            "".join(rng.choices(alphabet, k=k))
            for k in rng.choices(lengths, [99] * 8 + [1], k=2)
        ]
        csv.writer(buffer, lineterminator=rng.choice(["\n", "\r\n"])).writerow(values)
    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode("utf-8-sig"))
    df = csv_tables.read_csv(spark, str(tmp_path), one_line_records=one_line_records)
    assert (df.rdd.getNumPartitions() > 2) == one_line_records
    assert_matches_csv_reader(df, buffer.getvalue())


@pytest.mark.parametrize("record", ['1,"a\n2,b"', '1,"a""\r\n2,b"', '1,"a\rb"'])
def test_one_line_records_rejects_multiline_values(spark, tmp_path, record):
    (tmp_path / "a.csv").write_bytes(b'id,note\n0,27" screen\n')
    assert csv_tables.read_csv(spark, str(tmp_path), one_line_records=True).count() == 1
    (tmp_path / "b.csv").write_bytes(f"id,note\n{record}\n".encode())
    with pytest.raises(ValueError, match="holds a line break"):
        csv_tables.read_csv(spark, str(tmp_path), one_line_records=True)


@pytest.mark.parametrize("one_line_records", [False, True])
@pytest.mark.parametrize(
    ("header", "faulty", "complaint"),
    [
        ("id,note", "note,id\n", "header does not conform"),
        ("id,ID", "ID,id\n", "header does not conform"),
        ("id,note", "id,note\n1,2,3\n", "MALFORMED"),
    ],
)
def test_rejects_schema_mismatch_in_any_file(
    spark, tmp_path, header, faulty, complaint, one_line_records
):
    (tmp_path / "a.csv").write_text(f"{header}\n" + "1,a\n" * 200)
    (tmp_path / "b c.csv").write_text(faulty)
    with pytest.raises(Exception, match=complaint):
        csv_tables.read_csv(
            spark, str(tmp_path), one_line_records=one_line_records
        ).collect()


def test_rejects_part_files_with_different_column_order(store, tmp_path):
    csv_dir = write_csv_inputs(tmp_path / "in", subscriptions=None)
    parts_dir = tmp_path / "in" / "subscriptions.csv"
    parts_dir.mkdir()
    (parts_dir / "a.csv").write_text(FILES["subscriptions"])
    (parts_dir / "b.csv").write_text(
        FILES["subscriptions"].replace("sub_id,emp_id", "emp_id,sub_id")
    )
    with pytest.raises(Exception, match="header does not conform"):
        load_inputs(store, csv_dir)
