"""Tests that each query with reference SQL returns the same columns, types and rows as that SQL."""

import pytest

from seatlens.catalog import get_all_queries, get_query_sql
from tests.compare import assert_matches_sql
from tests.sessions import LARGE_TABLE_CONF, run_checks_concurrently

WITH_SQL = [query for query in get_all_queries().values() if get_query_sql(query)]
WITHOUT_SQL = [
    query for query in get_all_queries().values() if not get_query_sql(query)
]

# Physical plan nodes that indicate a cross join, a forced broadcast or a Python UDF.
FORBIDDEN_PLAN_NODES = ["CartesianProduct", "Broadcast", "EvalPython", "InPandas"]


@pytest.fixture(scope="module")
def outcomes(request, spark, sample_dir, odd_dir, empty_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir, "empty": empty_dir}

    def check_query(tables, query):
        session = spark.newSession()
        simulate_large_tables = tables == "odd"
        for key, value in LARGE_TABLE_CONF.items() if simulate_large_tables else ():
            session.conf.set(key, value)
        df = query(session, data_dirs[tables])
        assert_matches_sql(df, data_dirs[tables], get_query_sql(query))
        if simulate_large_tables:
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]

    return run_checks_concurrently(request, check_query)


@pytest.mark.parametrize("query", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_query_matches_reference_sql(outcomes, tables, query):
    outcomes[tables, query].result()


@pytest.mark.parametrize("query", WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
