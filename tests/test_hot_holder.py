"""AQE can split skewed joins on the seat holder when one account holds a third of all seats."""

import re

import pytest

from seatlens.operators import entitlements, waste, waste_reviews
from seatlens.sources.scratch import materialize
from seatlens.sources.tables import create_literal_df

NUM_SEATS = 60_000


@pytest.fixture(scope="module")
def inputs(spark):
    seats = spark.range(NUM_SEATS, numPartitions=8).selectExpr(
        "md5(string(id)) AS sub_id",
        "string(if(id % 3 = 0, 0, id DIV 4)) AS emp_id",
        "'chat' AS tool_name",
        "id % 90 AS monthly_cost",
        "'Active' AS license_status",
        "DATE '2025-06-01' AS last_login_date",
        "id % 7 - 1 AS logins_last_30_days",
    )
    employees = spark.range(NUM_SEATS // 4).selectExpr(
        "string(id) AS emp_id",
        "'' AS name",
        "'' AS email",
        "'IT' AS department",
        "'Active' AS status",
    )
    return waste.AuditInputs(*map(materialize, (employees, seats, seats)))


def off_policy(inputs):
    spark = inputs.employees.sparkSession
    allowlists = create_literal_df(
        spark, [("IT", ["wiki"])], "department string, tools array<string>"
    )
    policy = entitlements.Policy(allowlists, "wiki")
    return entitlements.find_off_policy_seats(
        inputs.subscriptions, inputs.employees, policy
    )


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize(
    "operator",
    [
        waste.audited_rows,
        waste.tally,
        waste_reviews.dashboard_disagreements,
        off_policy,
    ],
)
def test_skew_join_splits_hot_key_partition(inputs, settings, operator):
    settings(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        }
    )
    result_df = operator(inputs).selectExpr("*", "spark_partition_id() AS task")
    partition_ids = [row.task for row in result_df.collect()]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Join\(skew=true\) \[(emp_id|_key)", plan)
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 10
