"""Tests that dashboard views return the expected rows and reflect changes to their base tables."""

import pytest

from seatlens.plans import views
from seatlens.plans.ingest import store_inputs
from seatlens.plans.tables import EMPLOYEES, SUBSCRIPTIONS
from seatlens.queries import cohorts, reporting, waste
from seatlens.queries.common import result
from seatlens.schemas import REQUIRED_COLUMNS
from seatlens.sources.store import Store
from seatlens.sources.tables import read_tables_by_name, read_table
from tests import worked_example
from tests.compare import assert_same_rows
from tests.tables import add_file, write_tables


def wasted_seats(spark, prefix=""):
    return (
        spark.table(prefix + views.SUMMARY_VIEW)
        .groupBy()
        .sum("unused_license_count")
        .first()[0]
    )


@pytest.mark.parametrize(
    ("view", "query"),
    [
        (views.DETAIL_VIEW, waste.wasted_licenses_detail),
        (views.SUMMARY_VIEW, waste.executive_summary),
        (views.RETENTION_VIEW, cohorts.cohort_retention),
    ],
)
def test_view_matches_query(spark, odd_dir, view, query):
    reporting.refresh_views(spark, odd_dir)
    actual = result(spark.table(view))
    expected = query(spark, odd_dir)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected.collect())


def test_directory_views_reflect_overwritten_table_across_sessions(
    spark, example_dir, tmp_path
):
    data_dir = write_tables(tmp_path, **worked_example.TABLES)
    spark.sql("CREATE DATABASE IF NOT EXISTS dashboards")
    reporting.refresh_views(spark, data_dir)
    reporting.refresh_views(spark, data_dir, database="dashboards")
    assert wasted_seats(spark) == wasted_seats(spark.newSession(), "dashboards.") == 10

    chat_seats = read_table(spark, example_dir, "subscriptions").filter(
        "tool_name = 'chat'"
    )
    chat_seats.write.parquet(f"{data_dir}/subscriptions.parquet", mode="overwrite")
    assert wasted_seats(spark) == wasted_seats(spark.newSession(), "dashboards.") == 4


def test_store_views_reflect_every_write_across_sessions(spark, example_dir, store):
    tables = read_tables_by_name(spark, example_dir, *REQUIRED_COLUMNS)
    reader_session = spark.newSession()
    store_inputs(store, tables)
    reporting.refresh_views(spark, str(store.root))
    assert wasted_seats(spark) == wasted_seats(reader_session) == 10

    store.replace(SUBSCRIPTIONS, tables["subscriptions"].filter("tool_name = 'chat'"))
    assert wasted_seats(reader_session) == 4

    writer_session = spark.newSession()
    writer_store = Store(writer_session, str(store.root))
    seats = read_table(writer_session, example_dir, "subscriptions")
    writer_store.upsert(
        SUBSCRIPTIONS,
        seats.filter("tool_name = 'crm'"),
        ["sub_id"],
        seats.filter("sub_id = 'S02'"),
    )
    assert wasted_seats(reader_session) == 5
    writer_store.compact()
    assert wasted_seats(reader_session) == 5
    writer_store.replace(EMPLOYEES, writer_store.read(EMPLOYEES).limit(0))
    assert wasted_seats(reader_session) is None


def test_store_does_not_refresh_views_redefined_by_another_store(
    spark, example_dir, tmp_path
):
    tables = read_tables_by_name(spark, example_dir, *REQUIRED_COLUMNS)
    stores = [
        Store(spark, str(tmp_path / name), buckets=1) for name in ("old", "it's new")
    ]
    for store in stores:
        store_inputs(store, tables)
        views.define_store_views(store)
    for store, expected in zip(stores, [10, 2]):
        store.replace(EMPLOYEES, tables["employees"].filter("emp_id = 'E2'"))
        assert wasted_seats(spark) == expected


def test_no_views_are_created_when_tables_are_missing(spark, tmp_path):
    session = spark.newSession()
    missing_tables = "subscriptions, usage_logs, historical_usage_logs"
    session.sql("CREATE DATABASE IF NOT EXISTS untouched")
    session.catalog.setCurrentDatabase("untouched")
    add_file(tmp_path, "employees", worked_example.EMPLOYEES)
    store = Store(session, str(tmp_path / "store"))
    store.replace(EMPLOYEES, read_table(session, str(tmp_path), "employees"))
    with pytest.raises(FileNotFoundError, match=missing_tables):
        reporting.refresh_views(session, str(tmp_path))
    with pytest.raises(FileNotFoundError, match=missing_tables):
        views.define_store_views(store)
    assert not session.catalog.listTables()
