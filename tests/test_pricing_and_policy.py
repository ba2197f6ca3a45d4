"""Tests for fuzzy tool name matching and policy-based seat provisioning."""

import string
from functools import cache

import pytest

from seatlens.queries import entitlements, pricing
from seatlens.queries.common import result
from seatlens.sources.csv_tables import CsvInput
from seatlens.sources.editions import get_latest_edition_path
from tests.compare import assert_same_rows, run_sql
from tests.tables import write_tables

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@cache
def edits(a, b):
    if not a or not b:
        return len(a + b)
    return min(
        edits(a[1:], b) + 1, edits(a, b[1:]) + 1, edits(a[1:], b[1:]) + (a[0] != b[0])
    )


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_name_matching_agrees_with_brute_force_search(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    listed_tools = [
        tool for (tool,) in run_sql(data_dir, "SELECT tool_name FROM tool_prices")
    ]
    unlisted = run_sql(
        data_dir,
        """
        SELECT tool_name, count(*), coalesce(sum(monthly_cost), 0) FROM subscriptions
        WHERE tool_name NOT IN (SELECT tool_name FROM tool_prices) GROUP BY tool_name
    """,
    )

    def find_best_match(name):
        distance, tool = min(
            (
                edits(
                    name.strip(" ").translate(ASCII_LOWERCASE_MAP),
                    tool.strip(" ").translate(ASCII_LOWERCASE_MAP),
                ),
                tool,
            )
            for tool in listed_tools
        )
        return (tool, distance) if distance <= 2 else (None, None)

    expected = [
        (name, *find_best_match(name), seats, spend) for name, seats, spend in unlisted
    ]
    assert_same_rows(pricing.tool_name_matching(spark, data_dir), expected)


def test_provisioned_seats_can_be_loaded_as_subscriptions(spark, odd_dir, tmp_path):
    seats = entitlements.provision_seats(spark, odd_dir, "chat", str(tmp_path))
    path = f"{get_latest_edition_path(spark, str(tmp_path))}/subscriptions.csv"
    loaded_df = result(CsvInput(spark, path, "subscriptions").rows())
    assert_same_rows(loaded_df, seats.replace("", None).collect())


def test_unpriced_tool_blocks_publishing(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, employees=[("E1",)])
    seats = entitlements.provision_seats(
        spark, data_dir, "fax", str(tmp_path / "seats")
    )
    assert seats.collect() == [("S0001", "E1", "fax", None, "Active")]
    assert "1 granted tools have no price, as ['fax']" in caplog.text
    assert not (tmp_path / "seats").exists()
