"""Change data capture (CDC) feeds: billing seat changes, personnel changes and vendor exports.

Each feed row contains the full state of one key. Only the latest row per key is applied, so
duplicates and out-of-order delivery do not affect the result.
"""

import calendar
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import first_of_month
from seatlens.functions.nulls import present, total
from seatlens.functions.parsing import parse_int_lenient, parse_strict
from seatlens.functions.text import matches
from seatlens.operators.seats import active_seats
from seatlens.operators.skew import distinct_keys, latest, aggregate_by_key
from seatlens.schemas import CHANGE_ORDER, EXPORT_ORDER, SEAT_KEY

# Any number of up to 18 digits fits in a bigint.
SAFE_DIGITS = "[0-9]{1,18}"


@dataclass(frozen=True)
class FeedSpec:
    """Specification for merging a change feed into a table.

    `order` names the timestamp and id columns, `values` names the columns to upsert, and `live`
    is a SQL predicate that is false for delete records.
    """

    key: str
    order: tuple[str, str]
    values: tuple[str, ...]
    live: str = "true"

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, including deletes."""
        return latest(changes, self.key, self.order)

    def rows(self, latest_changes: DataFrame) -> DataFrame:
        """Convert the latest changes to table rows with their change ids, excluding deletes."""
        return latest_changes.filter(self.live).select(
            self.key, *self.values, self.order[1]
        )

    def through(self, changes: DataFrame, as_of: date) -> DataFrame:
        """Return the changes that took effect on or before `as_of`."""
        return changes.filter(F.to_date(self.order[0]) <= as_of)

    def apply(self, table: DataFrame, changes: DataFrame) -> DataFrame:
        """Apply upserts and deletes to a table, preserving other keys' rows, including duplicates."""
        unchanged = table.join(
            distinct_keys(changes.select(self.key)), self.key, "left_anti"
        )
        return unchanged.unionByName(
            self.rows(self.winners(changes)), allowMissingColumns=True
        )


SEAT_FEED = FeedSpec(
    "sub_id",
    CHANGE_ORDER,
    ("emp_id", "tool_name", "monthly_cost", "license_status", "start_date"),
    live="change_type <> 'delete'",
)
PERSONNEL_FEED = FeedSpec("emp_id", CHANGE_ORDER, ("department", "status"))
USAGE_FEED = FeedSpec(
    "sub_id",
    EXPORT_ORDER,
    ("emp_id", "tool_name", "last_login_date", "logins_last_30_days"),
)


def parse_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports, parse their counts and dates leniently, and add data quality flags."""
    raw_count = F.col("logins_last_30_days")
    raw_date = F.col("last_login_date")
    last_login = F.col("last_login")
    return (
        exports.select("export_id", "sub_id", raw_count, raw_date)
        .distinct()
        .withColumn("last_login", parse_strict(raw_date, "date"))
        .select(
            "export_id",
            "sub_id",
            parse_int_lenient(raw_count).alias("logins"),
            matches(raw_count, f"-?{SAFE_DIGITS}")
            .eqNullSafe(True)
            .alias("logins_clean"),
            last_login,
            first_of_month(last_login).cast("string").alias("login_month"),
            (raw_date.isNotNull() & (raw_date != "") & last_login.isNull()).alias(
                "date_rejected"
            ),
        )
    )


def exported_count() -> Column:
    """Parse an export's login count, returning null unless the trimmed value is all digits.

    Lenient parsing would turn a vendor's error message into 0 and wrongly flag the seat as unused.
    """
    count_text = F.trim("logins_last_30_days")
    return F.when(matches(count_text, SAFE_DIGITS), count_text.try_cast("bigint"))


def split_exports(exports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split exports into valid rows with typed values and raw rejected rows with a `reason`."""
    date_text = F.trim("last_login_date")
    parsed_date = parse_strict(date_text, "date")
    reject_reason = (
        F.when(~present(*SEAT_KEY), "missing_key")
        .when(exported_count().isNull(), "unreadable_count")
        .when((date_text != "") & parsed_date.isNull(), "unreadable_date")
    )
    typed_cols = {
        "last_login_date": parsed_date,
        "logins_last_30_days": exported_count(),
    }
    valid_exports = exports.filter(reject_reason.isNull()).withColumns(typed_cols)
    return valid_exports, exports.withColumn("reason", reject_reason).filter(
        present("reason")
    )


def prorated_spend(
    subscriptions: DataFrame, changes: DataFrame, month: date
) -> DataFrame:
    """Compute each tool's prorated cost for a calendar month, based on end-of-day active seats.

    Each seat state is weighted by its duration in days to avoid exploding seats into daily rows.
    """
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    day_offset = F.greatest(
        F.datediff(F.to_date("changed_at"), F.lit(month.replace(day=1))), F.lit(0)
    )
    dated_changes = changes.withColumn("day", day_offset).filter(
        F.col("day") < days_in_month
    )

    first_changes = aggregate_by_key(
        dated_changes, ["sub_id"], F.min("day").alias("day")
    )
    initial_periods = (
        active_seats(subscriptions)
        .select("sub_id", "tool_name", "monthly_cost")
        .join(first_changes, "sub_id", "left")
        .select(
            "tool_name",
            "monthly_cost",
            F.coalesce("day", F.lit(days_in_month)).alias("days"),
        )
    )

    # Only the last change of each day matters, so each seat has at most one row per day.
    state = F.struct("change_type", "tool_name", "monthly_cost", "license_status")
    next_change_day = F.lead("day", default=days_in_month).over(
        Window.partitionBy("sub_id").orderBy("day")
    )
    seat_states = (
        dated_changes.groupBy("sub_id", "day")
        .agg(F.max_by(state, F.struct(*SEAT_FEED.order)).alias("state"))
        .select("state.*", (next_change_day - F.col("day")).alias("days"))
    )
    changed_periods = active_seats(seat_states.filter(SEAT_FEED.live)).select(
        initial_periods.columns
    )

    weighted_cost = total(F.col("monthly_cost") * F.col("days"))
    return (
        initial_periods.unionByName(changed_periods)
        .filter(F.col("days") > 0)
        .groupBy("tool_name")
        .agg(
            F.sum("days").alias("seat_days"),
            (weighted_cost.cast("double") / days_in_month).alias("prorated_cost"),
        )
    )
