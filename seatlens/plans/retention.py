"""Incrementally maintain the stored cohort retention table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seatlens.operators import cohorts
from seatlens.operators.cohorts import CELL_KEY, MEMBER_KEY
from seatlens.operators.skew import salted_join
from seatlens.operators.totals import apply_deltas
from seatlens.plans.tables import USAGE_HISTORY
from seatlens.sources.scratch import materialize, scratch_scope
from seatlens.sources.store import Store, Table, bucket_by

HISTORY_LOADS = Table(
    "history_loads",
    f"{USAGE_HISTORY.columns}, load_no bigint",
    "load_no",
    rebalance=False,
)
COHORT_STARTS = Table(
    "cohort_starts",
    "emp_id string, tool_name string, cohort_month date",
    bucket_by(*MEMBER_KEY),
)
RETENTION = Table(
    "retention",
    "cohort_month date, tool_name string, months_active bigint, active_users bigint, "
    "total_users bigint",
)


def append_history_load(store: Store, load_no: int, history: DataFrame) -> None:
    """Append a load of usage history and update the retention table. Idempotent per `load_no`.

    Previous loads are read only if this one backfills a month before a member's cohort start.
    Those members' rows are then subtracted from their old cohort and added to the new one.
    """
    with scratch_scope(), store.atomically():
        if str(load_no) in store.parts(HISTORY_LOADS):
            return
        previous_loads = store.read(HISTORY_LOADS)
        store.append(
            HISTORY_LOADS, history.withColumn("load_no", F.lit(load_no).cast("bigint"))
        )

        start = F.col("cohort_month")
        old_start = F.col("old_start")
        stored_starts = store.read(
            COHORT_STARTS, store.parts_touched(COHORT_STARTS, history)
        )
        first_month_in_load = F.min("first_billed").over(Window.partitionBy(MEMBER_KEY))
        member_years = materialize(
            cohorts.member_years(history)
            .join(
                stored_starts.withColumnRenamed("cohort_month", "old_start"),
                MEMBER_KEY,
                "left",
            )
            .withColumn("cohort_month", F.least(first_month_in_load, old_start))
        )
        is_new_start = (F.col("first_billed") == start) & ~start.eqNullSafe(old_start)
        new_starts = member_years.filter(is_new_start).select(
            *MEMBER_KEY, start, old_start
        )
        moved_members = new_starts.filter(old_start.isNotNull())

        moved_years = member_years.limit(0)
        if not moved_members.isEmpty():
            moved_history = salted_join(
                previous_loads,
                moved_members.select(MEMBER_KEY),
                MEMBER_KEY,
                "left_semi",
            )
            moved_years = materialize(
                cohorts.member_years(moved_history).join(moved_members, MEMBER_KEY)
            )
        store.replace(
            RETENTION,
            apply_deltas(
                store.read(RETENTION),
                CELL_KEY,
                plus=cohorts.count_users(
                    member_years.unionByName(moved_years), *CELL_KEY
                ),
                minus=cohorts.count_users(
                    moved_years.withColumn("cohort_month", old_start), *CELL_KEY
                ),
            ),
        )
        store.upsert(COHORT_STARTS, new_starts.drop("old_start"), MEMBER_KEY)
