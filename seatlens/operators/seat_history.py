"""Month-over-month analysis of seat usage and billing.

A seat here is a (sub_id, tool_name) pair in the usage history. When a seat has multiple
records for a month, the maximum login count is used.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import (
    first_of_month,
    month_number,
    consecutive_month_ranges,
    month_start,
)
from seatlens.functions.money import share
from seatlens.functions.nulls import present, total
from seatlens.operators.cohorts import HORIZON_MONTHS
from seatlens.operators.seats import active_seats, seat_costs
from seatlens.rules import AT_RISK, AUDIT, HEALTHY, USAGE_TIERS, ZOMBIE
from seatlens.schemas import SEAT_KEY
from seatlens.sources.scratch import materialize

BILLED_SEAT_KEY = ["sub_id", "tool_name"]

# The tier a seat transitions to when it has no record for the next month.
UNBILLED = "unbilled"


def normalize_history(history: DataFrame) -> DataFrame:
    """Drop incomplete rows and return the seat key, `month` number and `logins` floored at 0."""
    return history.filter(
        present(*BILLED_SEAT_KEY, "billing_month", "login_count")
    ).select(
        *BILLED_SEAT_KEY,
        month_number(F.col("billing_month")).alias("month"),
        F.greatest("login_count", F.lit(0)).alias("logins"),
    )


def seat_months(history: DataFrame) -> DataFrame:
    """Deduplicate the history to one row per seat and month, keeping the maximum `logins`."""
    return (
        normalize_history(history)
        .groupBy(*BILLED_SEAT_KEY, "month")
        .agg(F.max("logins").alias("logins"))
    )


def build_seat_calendars(history: DataFrame) -> DataFrame:
    """Return one row per seat with its sets of `billed`, `used` and `well_used` months.

    Set size is bounded by the number of months rather than rows, and the sets are partially
    aggregated before the shuffle. Analyzing a seat's month sequence then needs no further shuffle.
    """
    month, logins = F.col("month"), F.col("logins")
    return (
        normalize_history(history)
        .groupBy(BILLED_SEAT_KEY)
        .agg(
            F.collect_set(month).alias("billed"),
            F.collect_set(F.when(logins > 0, month)).alias("used"),
            F.collect_set(F.when(logins > AUDIT.low_usage_threshold, month)).alias(
                "well_used"
            ),
        )
    )


def build_month_spine(
    subscriptions: DataFrame, as_of: date, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Expand each subscription row into its first `horizon` billing months, up to `as_of`."""
    if horizon < 1:
        raise ValueError(f"horizon must be at least 1, not {horizon}")
    billing_month = first_of_month(F.col("start_date"), F.col("months_active"))
    return (
        subscriptions.filter(present("start_date"))
        .withColumn("months_active", F.explode(F.lit(list(range(horizon)))))
        .select(*SEAT_KEY, billing_month.alias("billing_month"), "months_active")
        .filter(F.col("billing_month") <= F.lit(as_of))
    )


def find_billing_gaps(
    subscriptions: DataFrame, history: DataFrame, as_of: date
) -> DataFrame:
    """Find month ranges with no history between each active seat's start and the as-of date."""
    last_month = month_number(F.lit(as_of))
    start_months = (
        active_seats(subscriptions)
        .filter(present("sub_id", "start_date"))
        .groupBy("sub_id")
        .agg(month_number(F.min("start_date")).alias("start"))
        .filter(F.col("start") <= last_month)
    )
    recorded_months = history.groupBy("sub_id").agg(
        F.collect_set(month_number(F.col("billing_month"))).alias("filed")
    )
    missing_months = F.array_except(
        F.sequence("start", last_month), F.coalesce("filed", F.array())
    )
    return (
        start_months.join(recorded_months, "sub_id", "left")
        .select("sub_id", missing_months.alias("missing"))
        .select("sub_id", F.inline(consecutive_month_ranges(F.col("missing"))))
        .select(
            "sub_id",
            month_start(F.col("first")).alias("first_missing"),
            month_start(F.col("last")).alias("last_missing"),
            _run_length().alias("missing_months"),
        )
    )


def find_idle_streaks(
    history: DataFrame, subscriptions: DataFrame, min_months: int = 3
) -> DataFrame:
    """Find streaks of consecutive billed months without a login, and the cost of each."""
    latest_month = normalize_history(history).agg(F.max("month")).scalar()
    return (
        build_seat_calendars(history)
        .select(*BILLED_SEAT_KEY, F.array_except("billed", "used").alias("idle"))
        .filter(F.size("idle") >= min_months)
        .select(*BILLED_SEAT_KEY, F.inline(consecutive_month_ranges(F.col("idle"))))
        .filter(_run_length() >= min_months)
        .join(seat_costs(subscriptions), "sub_id", "left")
        .select(
            *BILLED_SEAT_KEY,
            month_start(F.col("first")).alias("first_month"),
            month_start(F.col("last")).alias("last_month"),
            _run_length().alias("idle_months"),
            (_run_length() * F.col("monthly_cost")).alias("idle_cost"),
            (F.col("last") == latest_month).alias("ongoing"),
        )
    )


def waste_trend(history: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return monthly spend and waste per tool, with the change in waste and its running total."""
    tier = _tier_for_month(F.col("month"))
    waste = F.col("monthly_waste")
    monthly_totals = (
        build_seat_calendars(history)
        .join(seat_costs(subscriptions), "sub_id", "left")
        .withColumn("month", F.explode("billed"))
        .groupBy("tool_name", "month")
        .agg(
            F.count("*").alias("billed_seats"),
            F.count_if(tier == ZOMBIE).alias("zombie_seats"),
            F.count_if(tier == AT_RISK).alias("at_risk_seats"),
            total("monthly_cost").alias("monthly_spend"),
            total("monthly_cost", where=tier != HEALTHY).alias("monthly_waste"),
        )
    )
    month_window = Window.partitionBy("tool_name").orderBy("month")
    return monthly_totals.select(
        "tool_name",
        month_start(F.col("month")).alias("billing_month"),
        *monthly_totals.columns[2:],
        (waste - F.max(waste).over(month_window.rangeBetween(-1, -1))).alias(
            "waste_change"
        ),
        F.sum(waste).over(month_window).alias("cumulative_waste"),
    )


def survival(history: DataFrame) -> DataFrame:
    """Compute each tool's Kaplan-Meier curve for months from first use to the first idle month.

    A seat that has not been idle yet is censored at its last billed month.
    """
    seats = (
        build_seat_calendars(history)
        .withColumn("start", F.array_min("used"))
        .filter(present("start"))
    )
    first_idle_month = F.array_min(
        F.filter(F.array_except("billed", "used"), lambda m: m > F.col("start"))
    )
    duration = F.coalesce("lapse", F.array_max("billed")) - F.col("start")
    outcome_counts = (
        seats.withColumn("lapse", first_idle_month)
        .groupBy("tool_name", duration.alias("duration_months"))
        .agg(
            F.count("lapse").alias("lapsed"),
            F.count_if(F.isnull("lapse")).alias("censored"),
        )
    )
    tool_window = Window.partitionBy("tool_name")
    at_risk_window = tool_window.orderBy(F.desc("duration_months"))
    at_risk = F.sum(F.col("lapsed") + F.col("censored")).over(at_risk_window)
    conditional_survival = 1 - share(F.col("lapsed"), F.col("seats_at_risk"))
    return outcome_counts.withColumn("seats_at_risk", at_risk).select(
        "tool_name",
        "duration_months",
        "seats_at_risk",
        "lapsed",
        "censored",
        F.product(conditional_survival)
        .over(tool_window.orderBy("duration_months"))
        .alias("survival"),
    )


def tier_transitions(history: DataFrame) -> DataFrame:
    """Return each tool's monthly tier transition counts and rates, including to unbilled."""
    transitions = (
        _count_monthly_transitions(history)
        .filter(~F.col("in_latest_month"))
        .groupBy("tool_name", "from_tier", "to_tier")
        .agg(F.sum("moves").alias("moves"))
    )
    source_total = F.sum("moves").over(Window.partitionBy("tool_name", "from_tier"))
    return transitions.withColumn("move_share", share(F.col("moves"), source_total))


def tier_projection(history: DataFrame, months: int = 12) -> DataFrame:
    """Project each tool's expected seats per tier with a Markov chain of its past transitions.

    The initial state is the latest month's seat counts. A tier with no observed transitions to
    a billed tier is treated as an absorbing state.
    """

    def estimate_transition_probability(source: str, target: str) -> Column:
        is_from_source = (F.col("from_tier") == source) & (F.col("to_tier") != UNBILLED)
        is_source_to_target = is_from_source & (F.col("to_tier") == target)
        observed_rate = share(
            total("moves", where=is_source_to_target),
            total("moves", where=is_from_source),
        )
        return F.coalesce(observed_rate, F.lit(float(source == target))).alias(
            f"{source}_to_{target}"
        )

    def count_current_seats(tier: str) -> Column:
        in_tier = F.col("in_latest_month") & (F.col("from_tier") == tier)
        return total("moves", where=in_tier).cast("double").alias(tier)

    def append_next_state(states: Column, _month: Column) -> Column:
        current_state = F.element_at(states, -1)
        next_state = F.struct(
            *(
                sum(
                    current_state[source] * F.col(f"{source}_to_{tier}")
                    for source in USAGE_TIERS
                ).alias(tier)
                for tier in USAGE_TIERS
            )
        )
        return F.concat(states, F.array(next_state))

    chains = (
        _count_monthly_transitions(history)
        .groupBy("tool_name")
        .agg(
            F.bool_or("in_latest_month").alias("still_billed"),
            F.struct(*map(count_current_seats, USAGE_TIERS)).alias("start"),
            *(
                estimate_transition_probability(source, target)
                for source in USAGE_TIERS
                for target in USAGE_TIERS
            ),
        )
    )
    states = F.aggregate(
        F.array_repeat(F.lit(0), months), F.array("start"), append_next_state
    )
    return (
        chains.filter("still_billed")
        .select("tool_name", F.posexplode(states).alias("months_ahead", "seats"))
        .select("tool_name", "months_ahead", "seats.*")
        .unpivot(
            ["tool_name", "months_ahead"], list(USAGE_TIERS), "tier", "expected_seats"
        )
    )


def _count_monthly_transitions(history: DataFrame) -> DataFrame:
    """Count seats by tool, month, tier and next month's tier. The result stays small."""
    month = F.col("month")
    tiers = _tier_for_month(month).alias("from_tier"), _tier_for_month(month + 1).alias(
        "to_tier"
    )
    transitions = materialize(
        build_seat_calendars(history)
        .withColumn("month", F.explode("billed"))
        .groupBy("tool_name", month, *tiers)
        .agg(F.count("*").alias("moves"))
    )
    return transitions.withColumn(
        "in_latest_month", month == transitions.agg(F.max(month)).scalar()
    )


def _tier_for_month(month: Column) -> Column:
    return (
        F.when(F.array_contains("well_used", month), HEALTHY)
        .when(F.array_contains("used", month), AT_RISK)
        .when(F.array_contains("billed", month), ZOMBIE)
        .otherwise(UNBILLED)
    )


def _run_length() -> Column:
    return F.col("last") - F.col("first") + 1
