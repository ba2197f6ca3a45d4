"""Approximate queries stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from seatlens.operators import sketches
from seatlens.queries import estimates
from seatlens.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql
from tests.tables import add_file

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    """Write enough distinct employees and seats to force the sketches into estimation mode."""
    output_dir = tmp_path_factory.mktemp("crowded")
    df = spark.range(0, 600_000, numPartitions=3).selectExpr(
        "id AS event_id",
        "string(if(id % 3 = 0, int(pow(pmod(hash(id), 1000) / 1000, 3) * 300), -id)) AS sub_id",
        "string(pmod(xxhash64(id), 300000)) AS emp_id",
        "string(int(log2(1 + id % 7))) AS tool_name",
        "make_timestamp_ntz(2025, 5 + id % 2, 1 + id % 5, 0, 0, 0) AS login_time",
        "'success' AS outcome",
        "trunc(login_time, 'month') AS billing_month",
        "bigint(pmod(hash(id), 50000)) AS login_count",
    )
    for name in ("login_events", "historical_usage_logs"):
        df.write.parquet(f"{output_dir}/{name}.parquet")
    add_file(output_dir, "tool_prices", [(str(tool), 1, "work") for tool in range(4)])
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    exact = {
        row[:3]: row[3:]
        for row in run_sql(
            data_dir,
            """
        SELECT tool_name, CASE grouping(d, m) WHEN 1 THEN 'day' WHEN 2 THEN 'month' ELSE 'all' END,
               coalesce(d, m), count(DISTINCT event_id), count(DISTINCT emp_id)
        FROM (SELECT *, login_time::DATE AS d, date_trunc('month', d)::DATE AS m FROM login_events)
        WHERE outcome = 'success' AND emp_id IS NOT NULL AND tool_name IS NOT NULL
        GROUP BY GROUPING SETS ((tool_name, d), (tool_name, m), (tool_name))
    """,
        )
    }
    rows = estimates.approx_active_users(spark, data_dir).collect()
    assert_same_rows(
        [row[:4] for row in rows], [(*key, n) for key, (n, _) in exact.items()]
    )
    for row in rows:
        assert row.active_users == pytest.approx(exact[row[:3]][1], rel=0.05, abs=2)


def test_active_users_ignore_duplicates_and_partitioning(spark, crowded_dir, settings):
    events = read_table(spark, crowded_dir, "login_events")
    expected = sketches.active_users(sketches.daily_user_sketches(events)).collect()
    settings({"spark.sql.shuffle.partitions": "1"})
    with_duplicates = sketches.daily_user_sketches(
        events.filter("event_id < 9000").union(events)
    )
    assert_same_rows(sketches.active_users(with_duplicates), expected)


def test_active_users_rerun_is_idempotent(spark, odd_dir, tmp_path):
    first_run = estimates.approx_active_users(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(
        estimates.approx_active_users(spark, odd_dir, str(tmp_path)), first_run
    )


def test_login_quantiles(spark, data_dir):
    counts = dict(
        run_sql(
            data_dir,
            """
        SELECT tool_name, list(login_count ORDER BY login_count) FROM historical_usage_logs
        WHERE tool_name IS NOT NULL AND login_count IS NOT NULL GROUP BY tool_name
    """,
        )
    )
    rows = estimates.approx_login_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:2] for row in rows], [(tool, len(ns)) for tool, ns in counts.items()]
    )
    for tool, size, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.25, 0.5, 0.9, 0.99), quantiles):
            first = bisect_left(counts[tool], value) + 1
            last = bisect_right(counts[tool], value)
            tolerance = 0.005 * size + 1
            assert (
                first <= last
                and first - tolerance <= probability * size <= last + tolerance
            )


def test_heavy_seats(spark, data_dir):
    sql = "SELECT sub_id, count(*) FROM login_events WHERE sub_id IS NOT NULL GROUP BY sub_id"
    exact = dict(run_sql(data_dir, sql))
    total = sum(exact.values())
    rows = estimates.approx_heavy_seats(spark, data_dir).collect()
    assert {seat for seat, n in exact.items() if n >= 0.001 * total} <= {
        row.sub_id for row in rows
    }
    for seat, estimate, total_rows in rows:
        assert total_rows == total
        assert abs(estimate - exact[seat]) <= 0.0005 * total <= exact[seat]


def test_tool_overlap(spark, data_dir):
    tools = run_sql(
        data_dir,
        """
        SELECT tool_name, tool_category, list(DISTINCT emp_id)
        FROM historical_usage_logs JOIN tool_prices USING (tool_name)
        WHERE emp_id IS NOT NULL AND login_count > 0 GROUP BY ALL ORDER BY tool_name
    """,
    )
    rows = sorted(estimates.approx_tool_overlap(spark, data_dir).collect())
    pairs = combinations(tools, 2)
    for row, ((a, category_a, users_a), (b, category_b, users_b)) in zip(
        rows, pairs, strict=True
    ):
        assert row[:3] == (a, b, category_a is not None and category_a == category_b)
        overlap = len(set(users_a) & set(users_b))
        union = len(set(users_a) | set(users_b))
        assert row[3:] == pytest.approx((overlap, union), abs=max(0.05 * union, 1))
        assert 0 <= row.shared_users <= row.either_users
