"""Spend and waste per tool, updated incrementally from the billing stream and vendor exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatlens.functions.nulls import present, total
from seatlens.operators.feeds import SEAT_FEED, USAGE_FEED, exported_count
from seatlens.operators.seats import active_seats
from seatlens.operators.totals import apply_deltas, union_by_name
from seatlens.operators.waste import is_wasted, join_seats_with_usage
from seatlens.plans.merges import append_latest_changes
from seatlens.rules import DASHBOARD, TERMINATED
from seatlens.sources.store import Store, Table, bucket_by
from seatlens.streaming.runner import start

INITIAL_SEATS = Table(
    "opening_seats",
    "sub_id string, tool_name string, monthly_cost decimal(18,2), license_status string",
    bucket_by("sub_id"),
)
APPLIED_CHANGES = Table(
    "applied_changes",
    f"{INITIAL_SEATS.columns}, change_type string, changed_at timestamp_ntz, change_id bigint",
    bucket_by("sub_id"),
)
ACTIVE_SPEND = Table(
    "active_spend",
    "tool_name string, active_seats bigint, monthly_spend decimal(38,2), seat_change bigint, "
    "spend_change decimal(38,2)",
)
APPLIED_EXPORTS = Table(
    "applied_exports",
    "sub_id string, exported_at timestamp_ntz, export_id bigint, logins bigint",
    bucket_by("sub_id"),
)
# Each paid seat's contribution to the totals of its usage tier; see `join_seats_with_usage`.
SEAT_WEIGHTS = Table(
    "seat_weights",
    "sub_id string, tool_name string, terminated boolean, weight bigint, priced_weight bigint, "
    "weighted_cost decimal(38,2)",
    bucket_by("sub_id"),
)
WASTE_TIERS = Table(
    "waste_tiers",
    "tool_name string, waste_category string, licenses bigint, priced bigint, cost decimal(38,2)",
)
TIER_KEY = ["tool_name", "waste_category"]


def track_spend(
    store: Store, changes: DataFrame, subscriptions: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain paid seats and spend per tool, and their change from baseline, in `ACTIVE_SPEND`.

    `subscriptions` is the baseline snapshot, read only on the first run. Each batch retracts the
    previous values of changed seats and adds their new values, without rewriting seat data.
    """
    with store.atomically():
        store.seed(
            INITIAL_SEATS, active_seats(subscriptions).to(store.schema(INITIAL_SEATS))
        )
        zero_changes = {"seat_change": F.lit(0), "spend_change": F.lit(0)}
        initial_spend = _compute_spend_deltas(store.read(INITIAL_SEATS)).withColumns(
            zero_changes
        )
        store.seed(ACTIVE_SPEND, initial_spend.to(store.schema(ACTIVE_SPEND)))

    def process_batch(batch_df: DataFrame) -> None:
        latest_changes = append_latest_changes(
            store, APPLIED_CHANGES, SEAT_FEED, batch_df
        )
        previous_seats = union_by_name(
            [
                store.matching(
                    INITIAL_SEATS,
                    latest_changes.filter(F.isnull("previous")).select("sub_id"),
                ),
                latest_changes.select("previous.*").filter(SEAT_FEED.live),
            ]
        )
        store.replace(
            ACTIVE_SPEND,
            apply_deltas(
                store.read(ACTIVE_SPEND),
                ["tool_name"],
                plus=_compute_spend_deltas(latest_changes.filter(SEAT_FEED.live)),
                minus=_compute_spend_deltas(previous_seats),
            ),
        )

    return start(store, ACTIVE_SPEND.name, changes, process_batch, every)


def track_waste(
    store: Store,
    exports: DataFrame,
    employees: DataFrame,
    subscriptions: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the dashboard's waste per tool and tier in `WASTE_TIERS` as usage exports arrive.

    A seat with a newer valid export is retracted from its previous tier and added to its new
    one. `employees` and `subscriptions` are reloaded each time the job starts.
    """
    with store.atomically():
        weights = join_seats_with_usage(employees, subscriptions, rules=DASHBOARD)
        weights = store.replace(SEAT_WEIGHTS, weights.to(store.schema(SEAT_WEIGHTS)))
        store.replace(
            WASTE_TIERS,
            _compute_waste_deltas(
                weights, USAGE_FEED.winners(store.read(APPLIED_EXPORTS))
            ),
        )

    def process_batch(batch_df: DataFrame) -> None:
        latest_exports = append_latest_changes(
            store, APPLIED_EXPORTS, USAGE_FEED, batch_df
        )
        candidate_weights = store.read(
            SEAT_WEIGHTS, store.parts_touched(SEAT_WEIGHTS, latest_exports)
        )
        store.replace(
            WASTE_TIERS,
            apply_deltas(
                store.read(WASTE_TIERS),
                TIER_KEY,
                plus=_compute_waste_deltas(candidate_weights, latest_exports),
                minus=_compute_waste_deltas(
                    candidate_weights, latest_exports.select("previous.*")
                ),
            ),
        )

    login_counts = exports.select(
        "sub_id", *USAGE_FEED.order, exported_count().alias("logins")
    )
    return start(
        store,
        WASTE_TIERS.name,
        login_counts.filter(present("sub_id", "logins")),
        process_batch,
        every,
    )


def read_waste_summary(store: Store) -> DataFrame:
    """Read the waste tiers in dashboard format. Total waste is null where no seat has a cost."""
    return store.read(WASTE_TIERS).select(
        *TIER_KEY,
        F.col("licenses").alias("unused_license_count"),
        F.when(F.col("priced") > 0, F.col("cost")).alias("total_monthly_waste"),
    )


def _compute_spend_deltas(subscriptions: DataFrame) -> DataFrame:
    """Aggregate active seats and spend per tool, as deltas to both the total and change columns."""
    seat_count = F.count("*")
    spend = total("monthly_cost")
    return (
        active_seats(subscriptions)
        .groupBy("tool_name")
        .agg(
            seat_count.alias("active_seats"),
            spend.alias("monthly_spend"),
            seat_count.alias("seat_change"),
            spend.alias("spend_change"),
        )
    )


def _compute_waste_deltas(weights: DataFrame, exports: DataFrame) -> DataFrame:
    """Aggregate wasted licenses and cost per tool and tier for the seats in `exports`."""
    tier = F.when(F.col("terminated"), TERMINATED).otherwise(
        DASHBOARD.usage_tier(F.col("logins"))
    )
    return (
        weights.join(exports, "sub_id")
        .withColumn("waste_category", DASHBOARD.label(tier))
        .filter(is_wasted())
        .groupBy(TIER_KEY)
        .agg(
            total("weight").alias("licenses"),
            total("priced_weight").alias("priced"),
            total("weighted_cost").alias("cost"),
        )
    )
