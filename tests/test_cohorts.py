"""Tests for cohort retention, incremental retention updates and segment sampling."""

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from seatlens.operators import cohorts as operators
from seatlens.operators.segments import sample_per_tool
from seatlens.plans.retention import RETENTION, append_history_load
from seatlens.queries import cohorts
from seatlens.queries.common import read_usage_history
from tests.compare import assert_same_rows, run_sql
from tests.tables import write_tables


def make_cohort_history(tool, cohort_size, *active_per_month):
    """Build a cohort's usage history from monthly active user counts. None skips a month."""
    return [
        (f"S{n}", f"E{n}", tool, date(2024, month, 1), int(n < active_count))
        for month, active_count in enumerate(active_per_month, start=1)
        if active_count is not None
        for n in range(cohort_size)
    ]


def test_retention_matches_worked_example(spark, example_dir):
    november = date(2023, 11, 1)
    late_january = date(2024, 1, 31)
    assert cohorts.cohort_retention(spark, example_dir).collect() == [
        (november, "crm", 0, 2, 3, 66.67),
        (november, "crm", 1, 1, 2, 50.0),
        (november, "crm", 2, 1, 3, 33.33),
        (november, "crm", 11, 1, 1, 100.0),
        (late_january, "chat", 0, 1, 1, 100.0),
        (late_january, "chat", 1, 2, 2, 100.0),
    ]


def test_percentage_divides_before_scaling(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, historical_usage_logs=make_cohort_history("crm", 160, 23, 1)
    )
    assert cohorts.retention_heatmap(spark, data_dir).first()[2:6] == (
        160,
        14.37,
        0.63,
        None,
    )


def test_retention_cliffs_use_exact_threshold_and_consecutive_months(spark, tmp_path):
    history = [
        *make_cohort_history("exactly twenty", 15, 4, 1),
        *make_cohort_history("just under", 101, 101, 81),
        *make_cohort_history("too few", 4, 4, 0),
        *make_cohort_history("gap", 10, 10, None, 0),
    ]
    cliffs_df = cohorts.retention_cliffs(
        spark, write_tables(tmp_path, historical_usage_logs=history)
    )
    assert cliffs_df["tool_name", "months_active"].collect() == [("exactly twenty", 1)]


def test_decay_fit_has_null_r_squared_for_constant_usage(spark, tmp_path):
    history = make_cohort_history("flat", 3, 0, 0, 0) + make_cohort_history(
        "one month", 3, 2
    )
    fits_df = cohorts.usage_decay_fit(
        spark, write_tables(tmp_path, historical_usage_logs=history)
    )
    assert fits_df.collect() == [("flat", 9, 0.0, 0.0, None)]


def test_incremental_retention_matches_full_recompute_after_each_load(
    spark, odd_dir, store
):
    history_df = read_usage_history(spark, odd_dir)
    load_id_col = F.pmod(F.xxhash64(*history_df.columns), F.lit(3))
    for load_id in range(3):
        for _repeat in range(2):
            append_history_load(
                store, load_id, history_df.filter(load_id_col == load_id)
            )
        expected_df = operators.retention_counts(
            history_df.filter(load_id_col <= load_id)
        )
        assert_same_rows(store.read(RETENTION), expected_df.collect())


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_sample_draws_exactly_two_fifths_of_each_segment(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    segments = dict(
        run_sql(
            data_dir,
            f"""
        WITH {cohorts.JANUARY_SEATS_CTE}
        SELECT tool_name, list(DISTINCT sub_id) FROM starters WHERE tool_name IS NOT NULL GROUP BY 1
    """,
        )
    )
    rows = cohorts.sample_segment(spark, data_dir).collect()
    assert sorted(
        (row.tool_name, row.draw_no, row.segment_size) for row in rows
    ) == sorted(
        (tool, draw + 1, len(members))
        for tool, members in segments.items()
        for draw in range(max(1, len(members) * 2 // 5))
    )
    assert all(row.sub_id in segments[row.tool_name] for row in rows)
    assert len({(row.tool_name, row.sub_id) for row in rows}) == len(rows)


def test_sample_depends_only_on_seed(spark, request):
    seats_df = spark.range(200).selectExpr(
        "'crm' AS tool_name", "concat('S', id) AS sub_id"
    )
    sampled_rows = sample_per_tool(seats_df).collect()
    assert set(sample_per_tool(seats_df, seed=7).collect()) != set(sampled_rows)
    request.getfixturevalue("many_partitions")
    assert_same_rows(
        sample_per_tool(seats_df.union(seats_df).repartition(5)), sampled_rows
    )


def test_sample_is_uniform(spark):
    seats_df = spark.sql(
        "SELECT string(id DIV 5) tool_name, string(id % 5) sub_id FROM range(10000)"
    )
    draw_counts = Counter(row.sub_id for row in sample_per_tool(seats_df).collect())
    assert len(draw_counts) == 5 and all(
        abs(count - 800) < 90 for count in draw_counts.values()
    )
