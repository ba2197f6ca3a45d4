"""Tests for the audit and dashboard waste rules against hand-calculated results."""

import pytest
from pyspark.sql import functions as F

from seatlens.operators import waste as operators
from seatlens.queries import reviews, steps, waste
from seatlens.queries.common import read_audit_inputs
from seatlens.rules import AUDIT, DASHBOARD, HEALTHY_LABEL, WasteRules
from tests.compare import assert_same_rows
from tests.tables import write_tables


def group_seats_by_label(df):
    seats_by_label = {}
    for row in df.orderBy("sub_id").collect():
        seats_by_label.setdefault(row.waste_category, []).append(row.sub_id)
    return seats_by_label


def test_audit_tiers(spark, example_dir):
    assert group_seats_by_label(steps.classify_seats(spark, example_dir)) == {
        AUDIT.terminated_label: ["S04", "S05"],
        AUDIT.zombie_label: ["S01", "S14"],
        AUDIT.at_risk_label: ["S02", "S07", "S09"],
        HEALTHY_LABEL: ["S03", "S06", "S13"],
    }


def test_dashboard_tiers(spark, example_dir):
    assert group_seats_by_label(steps.classify_seats_bi(spark, example_dir)) == {
        DASHBOARD.terminated_label: ["S04", "S05", "S06"],
        DASHBOARD.zombie_label: ["S01", "S08", "S09", "S10", "S14"],
        DASHBOARD.at_risk_label: ["S02", "S07"],
        None: ["S03", "S13"],
    }


def test_only_dashboard_rules_truncate_fractional_counts(spark):
    counts = spark.sql("SELECT explode(array(0.5D, 4.9D)) AS logins")
    tiers = counts.select(
        AUDIT.usage_tier(counts.logins), DASHBOARD.usage_tier(counts.logins)
    )
    assert tiers.collect() == [("at_risk", "zombie"), ("healthy", "at_risk")]


def test_waste_percentage_is_based_on_spend(spark, example_dir):
    assert_same_rows(
        waste.audit_totals(spark, example_dir), [(10, 7, 122, 1464, 122 / 222 * 100)]
    )


def test_rollups_are_sorted_and_dept_rollup_excludes_null_department(
    spark, example_dir
):
    assert waste.dept_rollup(spark, example_dir).collect() == [
        ("Sales", 5, 106, 1272),
        ("HR", 1, 8, 96),
    ]
    assert waste.tool_rollup(spark, example_dir).collect() == [
        ("crm", 2, 90, 1080),
        ("chat", 4, 32, 384),
        ("wiki", 1, 0, 0),
    ]
    assert waste.category_summary(spark, example_dir).collect() == [
        (AUDIT.at_risk_label, 3, 24),
        (AUDIT.terminated_label, 2, 53),
        (AUDIT.zombie_label, 2, 45),
    ]


def test_dashboard_summary_preserves_null_cost_and_sorts_it_last(spark, example_dir):
    terminated = DASHBOARD.terminated_label
    zombie = DASHBOARD.zombie_label
    assert waste.executive_summary(spark, example_dir).collect() == [
        ("charts", terminated, 1, 70, 840),
        ("charts", zombie, 1, 70, 840),
        ("crm", terminated, 1, 45, 540),
        ("crm", zombie, 1, 45, 540),
        ("chat", DASHBOARD.at_risk_label, 2, 16, 192),
        ("video", zombie, 1, 15, 180),
        ("chat", terminated, 1, 8, 96),
        ("chat", zombie, 1, 8, 96),
        ("wiki", zombie, 1, None, None),
    ]


def test_top_tools_breaks_ties_by_name_ascending(spark, tmp_path):
    costs = {"a": 1, "B": 1, "c": 5, "d": 4, "e": 3, "f": 2}
    data_dir = write_tables(
        tmp_path,
        employees=[("E1",)],
        subscriptions=[
            (tool, "E1", tool, cost, "Active") for tool, cost in costs.items()
        ],
        usage_logs=[(tool, "E1", tool, None, 0) for tool in costs],
    )
    assert [
        row.tool_name for row in waste.top_tools(spark, data_dir).collect()
    ] == list("cdefB")


def test_identical_labels_merge_tiers_and_healthy_label_excludes_tier(
    spark, example_dir
):
    rules = WasteRules(
        terminated_label="Cut", zombie_label="Cut", at_risk_label=HEALTHY_LABEL
    )
    seat_counts = operators.tally(read_audit_inputs(spark, example_dir), rules)
    assert operators.category_summary(seat_counts).collect() == [("Cut", 4, 98)]
    assert group_seats_by_label(
        waste.waste_report_configured(spark, example_dir, rules)
    ) == {"Cut": ["S01", "S04", "S05", "S14"]}


@pytest.mark.parametrize("threshold", [0, 4, 9, 30])
def test_sweep_matches_audit_at_same_threshold(spark, odd_dir, threshold):
    sweep_row = (
        reviews.threshold_sweep(spark, odd_dir)
        .filter(F.col("threshold") == threshold)
        .first()
    )
    rules = WasteRules(low_usage_threshold=threshold)
    report = waste.waste_report_configured(spark, odd_dir, rules)
    assert sweep_row.wasted_licenses == report.count()


def test_totals_count_duplicates_without_join_explosion(spark):
    num_duplicates = 200_000
    df = spark.range(num_duplicates).selectExpr(
        "'S1' AS sub_id",
        "'E1' AS emp_id",
        "'chat' AS tool_name",
        "0.01BD AS monthly_cost",
        "'Active' AS license_status",
        "'HR' AS department",
        "'Active' AS status",
        "0L AS logins_last_30_days",
    )
    totals = operators.compute_audit_totals(
        operators.tally(operators.AuditInputs(df, df, df))
    ).first()
    assert totals.wasted_licenses == num_duplicates**3 == totals.monthly_waste * 100


def test_rules_are_read_from_settings():
    settings = {"LOW_USAGE_THRESHOLD": "7", "WASTE_LABEL_ZOMBIE": "Idle", "HOME": "/"}
    assert WasteRules.from_settings(settings) == WasteRules(7, zombie_label="Idle")
    assert WasteRules.from_settings({}) == AUDIT


def test_inactivity_days_below_one_are_rejected():
    with pytest.raises(ValueError, match="inactivity_days"):
        WasteRules.from_settings({"INACTIVITY_THRESHOLD_DAYS": "0"})


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="employees"):
        waste.waste_report(spark, str(tmp_path))
