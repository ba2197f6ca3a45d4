"""Rollups over the reporting hierarchy, which may have any depth and may contain cycles.

The transitive closure is never built, since its size is quadratic for a deep chain. Instead,
pointer jumping keeps one ancestor pointer per employee and doubles its distance each iteration.
A hierarchy of depth d takes about log2(d) iterations, each over the unresolved employees only.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present
from seatlens.operators.skew import aggregate_by_key, uniform_salted_join
from seatlens.operators.totals import union_by_name
from seatlens.operators.waste import AuditInputs, tally, aggregate_waste_by
from seatlens.rules import AUDIT, WasteRules
from seatlens.sources.scratch import materialize, release


def manager_waste(inputs: AuditInputs, rules: WasteRules = AUDIT) -> DataFrame:
    """Compute the size, depth and license waste of the organization headed by each employee."""
    reporting_lines = (
        inputs.employees.filter(present("emp_id"))
        .groupBy("emp_id")
        .agg(F.min("manager_id").alias("manager_id"))
    )
    employee_waste = reporting_lines.join(
        aggregate_waste_by(tally(inputs, rules), "emp_id"), "emp_id", "left"
    ).withColumns(
        {
            "org_size": F.lit(1),
            "wasted_licenses": null_as_zero("wasted_licenses"),
            "monthly_waste": null_as_zero("monthly_waste"),
        }
    )
    org_totals = roll_up(
        employee_waste, ["org_size", "wasted_licenses", "monthly_waste"]
    )
    return org_totals.select(
        "emp_id", "org_size", "org_depth", "wasted_licenses", "monthly_waste"
    )


def roll_up(employees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum `measures` over each employee and all their direct and indirect reports.

    `employees` has one row per `emp_id` with a `manager_id`, which may be null or unknown.
    `org_depth` is the maximum shortest-path distance from any report to the employee.
    """
    employees = materialize(employees.select("emp_id", "manager_id", *measures))
    propagated, has_cycles = _propagate_totals(employees, measures)
    resolved = propagated.filter(~F.col("receiving")).select(
        "emp_id", "org_depth", *measures
    )
    if not has_cycles:
        return resolved

    # Totals propagated around a cycle are overcounted. Recompute each cycle member from its own
    # values and the final totals of its direct reports outside the cycle.
    cycle_members = employees.join(
        propagated.filter("receiving"), "emp_id", "left_semi"
    )
    report_totals = (
        resolved.join(employees.select("emp_id", "manager_id"), "emp_id")
        .withColumns(
            {"emp_id": F.col("manager_id"), "org_depth": F.col("org_depth") + 1}
        )
        .drop("manager_id")
    )
    subtrees = (
        cycle_members.withColumn("org_depth", F.lit(0))
        .unionByName(report_totals, allowMissingColumns=True)
        .groupBy("emp_id")
        .agg(F.max("manager_id").alias("target"), *_rollup_aggregates(measures))
        .filter(present("target"))
    )
    return resolved.unionByName(_resolve_cycles(materialize(subtrees), measures))


def jump_pointers(pointers: DataFrame) -> DataFrame:
    """Advance each `emp_id` to its target's `target`, omitting rows that have none.

    The join is salted by `emp_id` because a few targets near the root become hot keys.
    """
    pointers = pointers.select("emp_id", "target").filter(present("target"))
    joined = uniform_salted_join(
        pointers, pointers.toDF("target", "next"), ["target"], by="emp_id"
    )
    return joined.select("emp_id", F.col("next").alias("target"))


def _rollup_aggregates(measures: Sequence[str]) -> list[Column]:
    return [
        F.max("org_depth").alias("org_depth"),
        *(F.sum(name).alias(name) for name in measures),
    ]


def _propagate_totals(
    employees: DataFrame, measures: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Propagate totals to ancestors until only cycle members are still `receiving` updates.

    Before each iteration, a row covers the reports fewer than `hops` levels below it, and its
    `target` is the ancestor `hops` levels above. Returns the rows and whether a cycle exists.
    """
    state = employees.select(
        "emp_id",
        F.col("manager_id").alias("target"),
        F.lit(0).alias("org_depth"),
        *measures
    )
    hops = 1
    receiver_count = None
    iteration_results = []
    resolved_batches = []
    while True:
        contributions = state.filter(present("target")).withColumns(
            {"emp_id": F.col("target"), "org_depth": F.col("org_depth") + hops}
        )
        observation = Observation()
        is_own_row = F.col("own")
        iteration_results.append(
            materialize(
                union_by_name(
                    [
                        state.withColumn("own", F.lit(True)),
                        contributions.withColumn("own", F.lit(False)),
                    ]
                )
                .groupBy("emp_id")
                .agg(
                    F.max(is_own_row).alias("exists"),
                    F.max(~is_own_row).alias("receiving"),
                    *_rollup_aggregates(measures)
                )
                .filter(F.col("exists"))
                .join(jump_pointers(state), "emp_id", "left")
                .observe(observation, F.count_if("receiving").alias("receivers"))
            )
        )
        previous_count = receiver_count
        receiver_count = observation.get["receivers"]
        # The receiver count never increases, and converges once only cycle members remain.
        if receiver_count in (0, previous_count):
            propagated = materialize(
                union_by_name([*resolved_batches, iteration_results[-1]])
            )
            release(*iteration_results)
            return propagated, receiver_count > 0
        is_unresolved = F.col("receiving") | present("target")
        resolved_batches.append(iteration_results[-1].filter(~is_unresolved))
        state = iteration_results[-1].filter(is_unresolved)
        hops = hops * 2


def _resolve_cycles(subtrees: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Assign each cycle member the totals of all subtrees rooted on its cycle.

    In a cycle of length L, the subtree j hops ahead of a member needs L - j more hops to reach
    that member, so the member's depth is L + max(subtree depth - j). Traversing more than L hops
    changes neither that maximum nor the minimum id, which identifies the cycle.
    """
    successors = subtrees.select(
        F.col("emp_id").alias("target"), F.col("org_depth").alias("its_depth")
    )
    state = materialize(
        subtrees.join(successors, "target").select(
            "emp_id",
            "target",
            F.col("target").alias("loop"),
            (F.col("its_depth") - 1).alias("lead"),
        )
    )
    hops, labels_changed = 1, True
    while labels_changed:
        successors = state.select(
            F.col("emp_id").alias("target"), F.struct("*").alias("ahead")
        )
        previous_state = state
        state = materialize(
            state.join(successors, "target").select(
                "emp_id",
                "ahead.target",
                F.least("loop", "ahead.loop").alias("loop"),
                F.greatest("lead", F.col("ahead.lead") - hops).alias("lead"),
                (F.col("ahead.loop") < F.col("loop")).alias("renamed"),
            )
        )
        release(previous_state)
        hops = hops * 2
        labels_changed = not state.filter("renamed").isEmpty()

    cycle_members = subtrees.join(state.select("emp_id", "loop", "lead"), "emp_id")
    sum_exprs = (F.sum(name).alias(name) for name in measures)
    cycle_totals = aggregate_by_key(
        cycle_members, ["loop"], F.count("*").alias("length"), *sum_exprs
    )
    depth = (F.col("length") + F.col("lead")).alias("org_depth")
    return state.join(cycle_totals, "loop").select("emp_id", depth, *measures)
