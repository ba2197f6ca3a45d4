"""Partial sessions merge correctly, using no more memory than sorting them does."""

import random
from datetime import datetime, timedelta

import pytest

from seatlens.operators.logins import merge_sessions
from seatlens.streaming.usage import SESSIONS
from tests.compare import assert_same_rows

SESSION_GAP = timedelta(minutes=30)


def get_peak_execution_memory(df):
    """Execute `df` and return the summed peak memory of its sorts and hash tables, in bytes."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()

    def sum_peak_memory(node):
        metric = node.metrics().get("peakMemory")
        children = node.children()
        node_bytes = metric.get().value() if metric.isDefined() else 0
        return node_bytes + sum(
            sum_peak_memory(children.apply(i)) for i in range(children.size())
        )

    return sum_peak_memory(execution.executedPlan())


def test_merging_uses_no_more_memory_than_sorting(spark, settings):
    settings(
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"}
    )
    sessions_df = spark.range(200_000).selectExpr(
        "string(id % 2000) AS sub_id",
        "TIMESTAMP_NTZ '2025-07-01' + (id DIV 2000) * INTERVAL 1 HOUR AS session_start",
        "session_start AS session_end",
        "1L AS logins",
    )
    sorted_df = sessions_df.repartition("sub_id").sortWithinPartitions(
        "sub_id", "session_start"
    )
    merged_df = merge_sessions(sessions_df, SESSION_GAP)
    assert merged_df.count() == 200_000
    assert (
        0 < get_peak_execution_memory(merged_df) <= get_peak_execution_memory(sorted_df)
    )


@pytest.mark.usefixtures("many_partitions")
def test_merge_matches_reference_for_nested_tied_and_gap_boundary_sessions(spark):
    rng, sessions = random.Random(1), []
    for _ in range(1500):
        start = datetime(
            2025, 7, 1, second=rng.randrange(2)
        ) + SESSION_GAP * rng.randrange(150)
        end = start + SESSION_GAP * rng.choice([0, 0, 0, 1, 7])
        sessions.append((f"S{rng.randrange(30)}", start, end, rng.randint(1, 9)))
    sessions += [*sessions[:50], ("lone", *sessions[0][1:])]

    expected = []
    for sub_id, start, end, logins in sorted(sessions):
        if (
            expected
            and expected[-1][0] == sub_id
            and start <= expected[-1][2] + SESSION_GAP
        ):
            _, start, prev_end, prev_logins = expected.pop()
            end = max(end, prev_end)
            logins = logins + prev_logins
        expected.append((sub_id, start, end, logins))
    merged_df = merge_sessions(
        spark.createDataFrame(sessions, SESSIONS.columns), SESSION_GAP
    )
    assert_same_rows(merged_df, expected)
