"""Identity resolution: link employee ids that belong to the same person."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present
from seatlens.functions.text import fold
from seatlens.operators.seats import active_seats
from seatlens.operators.skew import aggregate_by_key, uniform_salted_join
from seatlens.sources.scratch import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Link each node to the minimum node of its component, given edges with `high` > `low`.

    The minimum node never appears as `high`. This is the alternating large-star and small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    The iteration count is logarithmic in component size, and the edge count never increases.
    Edges at a star's centre are distributed across all tasks, so components may be of any size.
    """
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        previous_edges = edges
        edges = materialize(_small_star(_large_star(edges).distinct()))
        release(previous_edges)
    return edges


def resolve_identities(employees: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Map each id to a person by transitively matching emails, and count double-paid tools."""
    valid_employees = employees.filter(present("emp_id"))
    emails = valid_employees.withColumn("email", fold(F.col("email"))).filter(
        F.col("email") != ""
    )
    # Link each id only to the minimum id for its email to avoid generating all pairs.
    shared_emails = aggregate_by_key(
        emails,
        ["email"],
        F.min("emp_id").alias("low"),
        F.max("emp_id").alias("greatest"),
    ).filter(F.col("low") < F.col("greatest"))
    email_owners = emails.select("email", F.col("emp_id").alias("high")).distinct()
    edges = uniform_salted_join(
        email_owners, shared_emails, ["email"], by="high"
    ).select("high", "low")
    components = connected_components(edges.filter(F.col("high") > F.col("low")))

    id_mapping = aggregate_by_key(
        components.select(F.explode(F.array("high", "low")).alias("emp_id"), "low"),
        ["emp_id"],
        F.min("low").alias("person_id"),
    )
    person_tools = (
        active_seats(subscriptions)
        .filter(present("tool_name"))
        .select("emp_id", "tool_name")
        .distinct()
        .join(id_mapping, "emp_id")
        .groupBy("person_id", "tool_name")
        .agg((F.min("emp_id") < F.max("emp_id")).alias("is_double"))
    )
    person_stats = aggregate_by_key(
        id_mapping.unionByName(person_tools, allowMissingColumns=True),
        ["person_id"],
        F.count("emp_id").alias("id_count"),
        F.count_if("is_double").alias("double_paid_tools"),
    )
    linked_ids = uniform_salted_join(
        id_mapping, person_stats, ["person_id"], by="emp_id"
    )
    return (
        valid_employees.select("emp_id")
        .distinct()
        .join(linked_ids, "emp_id", "left")
        .select(
            "emp_id",
            F.coalesce("person_id", "emp_id").alias("person_id"),
            F.coalesce("id_count", F.lit(1)).alias("id_count"),
            null_as_zero("double_paid_tools").alias("double_paid_tools"),
        )
    )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return aggregate_by_key(edges, ["high"], F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    joined = uniform_salted_join(edges, min_neighbours, ["low"], by="high", how="left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = edges.join(_find_min_neighbours(edges), "high")
    return joined.select(
        source_node.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that appears as `high` has exactly one edge."""
    endpoints = edges.select("high", F.explode(F.array("high", "low")).alias("node"))
    has_extra_edges = F.bool_or(F.col("node") == F.col("high")) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
