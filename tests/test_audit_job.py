"""End-to-end tests for the audit job, report publishing and the CLI."""

import csv
import logging
from pathlib import Path

import pytest

from seatlens import cli
from seatlens.plans import audit, merges
from seatlens.plans.ingest import export_inputs, load_inputs
from seatlens.queries import reporting, waste
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources import editions
from seatlens.sources.files import Location
from seatlens.sources.store import Store
from seatlens.sources.tables import read_tables_by_name, read_table
from tests import worked_example
from tests.tables import write_tables


@pytest.fixture(scope="module")
def csv_dir(spark, example_dir, tmp_path_factory):
    export_dir = str(tmp_path_factory.mktemp("csv"))
    export_inputs(
        read_tables_by_name(spark, example_dir, *REQUIRED_COLUMNS), export_dir
    )
    return export_dir


def records(output_dir, report_name):
    """Read a report from the stable `current` path using Python's CSV reader."""
    rows = []
    for path in sorted(Path(output_dir, "current", report_name).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def test_rerun_from_stored_tables_matches_full_run(
    spark, csv_dir, store, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "seatlens")
    reports_dir = str(tmp_path / "new" / "reports")
    expected_summary = [(7, 122, 1464, "$122", "$1,464")]
    assert audit.run(store, reports_dir, csv_dir).collect() == expected_summary
    published_rows = records(reports_dir, audit.TOOL_REPORT)
    for text in (
        "step load finished",
        "7 of 10 licenses",
        "55.0%",
        "top tool crm",
        "threshold=4",
    ):
        assert text in caplog.text

    assert (
        audit.run(Store(spark, str(store.root)), reports_dir).collect()
        == expected_summary
    )
    assert records(reports_dir, audit.TOOL_REPORT) == published_rows


def test_feeds_update_loaded_tables_and_reapply_after_reload(
    spark, csv_dir, store, tmp_path
):
    cancellation = (
        1,
        "update",
        "S01",
        "E1",
        "crm",
        45,
        "Cancelled",
        None,
        "2025-07-01",
        "2025-07-01",
    )
    usage_update = (1, "S02", "E1", "chat", "2025-07-02", "30", "2025-07-03")
    feed_dir = write_tables(
        tmp_path, subscription_changes=[cancellation], usage_exports=[usage_update]
    )
    for _reload in range(2):
        load_inputs(store, csv_dir)
        merges.merge_seat_changes(
            store, read_table(spark, feed_dir, "subscription_changes")
        )
        merges.upsert_usage(store, read_table(spark, feed_dir, "usage_exports"))
        assert audit.run(store, str(tmp_path / "reports")).first()[:2] == (
            5,
            122 - 45 - 8,
        )


def test_analysis_only_run_fails_without_loaded_tables(store, tmp_path, caplog):
    with pytest.raises(FileNotFoundError, match="not loaded"):
        audit.run(store, str(tmp_path / "reports"))
    assert "step audit failed" in caplog.text
    assert not (tmp_path / "reports").exists()


def test_csv_reports_preserve_text_and_order(spark, example_dir, tmp_path):
    reporting.publish_reports(spark, example_dir, str(tmp_path))
    seats_by_id = {row["sub_id"]: row for row in records(tmp_path, audit.SEAT_REPORT)}
    assert list(seats_by_id["S09"]) == waste.waste_report(spark, example_dir).columns
    assert seats_by_id["S09"]["name"] == worked_example.EMPLOYEES[4][1]
    assert [
        list(row.values()) for row in records(tmp_path, audit.DEPARTMENT_REPORT)
    ] == [
        ["Sales", "5", "106.00", "1272.00"],
        ["HR", "1", "8.00", "96.00"],
    ]


def test_failed_publish_keeps_previous_edition(spark, tmp_path):
    editions.publish(
        spark, str(tmp_path), {"first": spark.range(1), "second": spark.range(1)}
    )
    files_before = set(tmp_path.rglob("*"))
    failing_df = spark.range(9).filter("assert_true(id < 8, 'disk full') IS NULL")
    with pytest.raises(Exception, match="disk full"):
        editions.publish(
            spark, str(tmp_path), {"first": spark.range(5), "second": failing_df}
        )
    assert set(tmp_path.rglob("*")) == files_before
    assert records(tmp_path, "first") == [{"id": "0"}]


def test_publish_replaces_current_and_archives_previous_edition(spark, tmp_path):
    for report_df in (spark.range(5), spark.range(7, 8)):
        editions.publish(spark, str(tmp_path), {"report": report_df})
    assert records(tmp_path, "report") == [{"id": "7"}]
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "current",
        "edition-000001",
    ]


def test_failed_commit_rolls_back_to_previous_edition(spark, tmp_path, monkeypatch):
    editions.publish(spark, str(tmp_path), {"report": spark.range(1)})
    files_before = set(tmp_path.rglob("*"))

    def raise_disk_full(*_args):
        raise OSError("disk full")

    monkeypatch.setattr(Location, "write_text", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        editions.publish(spark, str(tmp_path), {"report": spark.range(5)})
    assert set(tmp_path.rglob("*")) == files_before


def test_incomplete_edition_is_ignored(spark, tmp_path):
    current_path = editions.publish(spark, str(tmp_path), {"report": spark.range(1)})
    (tmp_path / "current").rename(tmp_path / "edition-000001")
    (tmp_path / "current").mkdir()
    assert editions.get_latest_edition_path(spark, str(tmp_path)).endswith(
        "edition-000001"
    )
    editions.publish(spark, str(tmp_path), {"report": spark.range(1)})
    assert editions.get_latest_edition_path(spark, str(tmp_path)) == current_path


def test_queries_run_on_loaded_tables_with_rule_overrides(
    spark, csv_dir, tmp_path, monkeypatch, caplog
):
    store_dir = str(tmp_path / "store")
    cli.main(["load", "--store", store_dir, "--csv", csv_dir, "--buckets", "2"])
    files_before = set(tmp_path.rglob("*"))
    assert reporting.audit_stored_tables(spark, store_dir).first()[:3] == (10, 7, 122)

    monkeypatch.setenv("LOW_USAGE_THRESHOLD", "5")
    monkeypatch.setenv("WASTE_LABEL_AT_RISK", "Review")
    cli.main(["query", "cohort_retention", store_dir])
    assert (
        "cohort_retention does not use LOW_USAGE_THRESHOLD, WASTE_LABEL_AT_RISK"
        in caplog.text
    )
    assert set(tmp_path.rglob("*")) == files_before

    cli.main(
        ["query", "category_summary", store_dir, "--output", str(tmp_path / "summary")]
    )
    assert ("Review", 4, 39) in spark.read.parquet(str(tmp_path / "summary")).collect()
    assert "low_usage_threshold=5" in caplog.text


def test_audit_command_reads_rules_from_environment(
    csv_dir, tmp_path, monkeypatch, capsys
):
    path_args = [
        "--store",
        str(tmp_path / "store"),
        "--reports",
        str(tmp_path / "reports"),
    ]
    cli.main(["audit", *path_args, "--csv", csv_dir])
    assert "$1,464" in capsys.readouterr().out
    monkeypatch.setenv("LOW_USAGE_THRESHOLD", "5")
    cli.main(["audit", *path_args, "--analysis-only"])
    assert "$1,644" in capsys.readouterr().out


def test_query_command_forwards_options(spark, example_dir, tmp_path):
    cli.main(
        [
            "query",
            "top_tools",
            example_dir,
            "count=1",
            "--output",
            str(tmp_path / "top"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "top")).collect() == [("crm", 2, 90)]


def test_query_command_lists_valid_options_on_unknown_option(example_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "top_tools", example_dir, "size=1"])
    assert "top_tools takes: count" in capsys.readouterr().err


def test_list_command_describes_queries(capsys):
    cli.main(["list"])
    assert (
        "top_tools [count=]\n    The tools that waste the most"
        in capsys.readouterr().out
    )
