"""Tests for hierarchy rollups and identity resolution on deep, wide and cyclic graphs."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from seatlens.operators.hierarchy import jump_pointers, roll_up
from seatlens.operators.identity import _large_star, connected_components
from seatlens.queries import people
from tests.compare import assert_matches_sql, assert_same_rows
from tests.tables import write_tables


def reference_hierarchy_stats(managers):
    """Return (id, subtree depth, subtree size) per employee by traversing every manager chain."""
    distances = {emp_id: [] for emp_id in managers}
    for start_id in managers:
        visited, emp_id = [], start_id
        while emp_id in managers and emp_id not in visited:
            distances[emp_id].append(len(visited))
            visited.append(emp_id)
            emp_id = managers[emp_id]
    return [(emp_id, max(hops), len(hops)) for emp_id, hops in distances.items()]


def generate_cyclic_hierarchy(seed):
    rng = random.Random(seed)
    managers = {}
    for length in (1, 2, 3, 4, 8, 21):
        cycle = rng.sample(range(length * 100, length * 100 + 99), length)
        managers |= dict(zip(cycle, cycle[1:] + cycle[:1]))
    for emp_id in range(10_000, 10_150):
        managers[emp_id] = rng.choice([*managers, None, -1])
    return managers


@pytest.mark.parametrize(
    "managers",
    [
        pytest.param({n: n - 1 for n in range(130)}, id="one deep chain"),
        pytest.param({n: None for n in range(3)}, id="no managers"),
        pytest.param(
            {n: max(n - 1, 0) for n in range(17)}, id="chain under a self-manager"
        ),
        pytest.param(generate_cyclic_hierarchy(seed=1), id="loops with branches"),
    ],
)
def test_roll_up_matches_reference_implementation(spark, managers):
    edges = spark.createDataFrame(managers.items(), "emp_id long, manager_id long")
    assert_same_rows(
        roll_up(edges.withColumn("size", F.lit(1)), ["size"]),
        reference_hierarchy_stats(managers),
    )


@pytest.mark.usefixtures("many_partitions")
def test_jump_pointers_avoids_partition_skew_on_wide_tree(spark, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    # Simulate a late iteration, where pointers converge on three direct children of the root.
    pointers = spark.range(1, 60_000).selectExpr(
        "id AS emp_id", "if(id > 3, id % 3 + 1, 0) AS target"
    )
    result_df = jump_pointers(pointers).withColumn("task", F.spark_partition_id())
    partition_sizes = [
        count for _, count in result_df.groupBy("task").count().collect()
    ]
    assert (
        sum(partition_sizes) == 59_996
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


@pytest.mark.usefixtures("many_partitions")
def test_large_star_avoids_partition_skew(spark, settings):
    settings({"spark.sql.shuffle.partitions": "32"})
    # Three star graphs centred on nodes 0, 1 and 2. Node 2 also has a neighbour with a lower ID.
    edges = spark.range(2, 60_002).selectExpr(
        "id AS high", "if(id > 2, id % 3, 0) AS low"
    )
    new_edges = _large_star(edges).withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row.low for row in new_edges) == {0: 40_000, 1: 20_000}
    assert max(Counter(row.task for row in new_edges).values()) < len(new_edges) / 10


def test_intermediate_checkpoints_are_cleaned_up(spark):
    def list_checkpoint_dirs():
        return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rows-*"))

    before = list_checkpoint_dirs()
    roll_up(spark.range(40).selectExpr("id AS emp_id", "id - 1 AS manager_id"), [])
    connected_components(spark.range(1, 40).selectExpr("id AS high", "id - 1 AS low"))
    assert len(list_checkpoint_dirs() - before) == 3


def test_long_shuffled_chain_forms_one_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])]
    components = connected_components(
        spark.createDataFrame(edges, "high long, low long")
    )
    assert_same_rows(components, [(node, 0) for node in range(1, 300)])


def test_identities_link_transitively_by_email(spark, tmp_path):
    rng = random.Random(2)
    # Synthetic email addresses, skewed so that about a third of the rows share the first one.
    email_ids = [0 if rng.random() < 0.33 else rng.randrange(120) for _ in range(150)]
    emails = [f"p{email_id}@example.org" for email_id in email_ids]
    data_dir = write_tables(
        tmp_path,
        employees=[(f"E{rng.randrange(120)}", None, email) for email in emails],
        subscriptions=[
            (
                None,
                f"E{rng.randrange(120)}",
                rng.choice(["chat", "crm", None]),
                1,
                "Active",
            )
            for _ in range(200)
        ],
    )
    clusters = people.identity_clusters(spark, data_dir)
    assert_matches_sql(clusters, data_dir, people.IDENTITY_CLUSTERS_SQL)
