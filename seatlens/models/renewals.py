"""Seat renewal planning. Seat counts and savings are calculated over the same months."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions.dates import month_number
from seatlens.models.demand import forecast
from seatlens.operators.seat_history import normalize_history
from seatlens.operators.seats import get_paid_seats


def build_renewal_plan(
    history: DataFrame, subscriptions: DataFrame, term_months: int, headroom: float
) -> DataFrame:
    """Compute the seats to renew per paid tool, for a term that starts when the history ends.

    The count covers the term's peak forecast plus `headroom`, capped at the current paid seats.
    Dropped seats are valued at the tool's average cost over the term. A tool without history
    keeps all its seats.
    """
    if term_months < 1:
        raise ValueError(f"term_months must be at least 1, not {term_months}")
    peaks = forecast(history, term_months).groupBy("tool_name").agg(_peak_forecast())
    seats_to_renew = F.least("paid_seats", _required_seats(headroom))
    return (
        _summarize_paid_seats(subscriptions)
        .join(peaks, "tool_name", "left")
        .select(
            "tool_name",
            "paid_seats",
            "peak_forecast",
            seats_to_renew.alias("seats_to_renew"),
            (
                (F.col("paid_seats") - seats_to_renew)
                * F.col("average_cost")
                * term_months
            ).alias("term_saving"),
        )
    )


def plan_contract_renewals(
    history: DataFrame, subscriptions: DataFrame, contracts: DataFrame, headroom: float
) -> DataFrame:
    """Find the cheapest order that covers the peak forecast for each vendor contract's next term.

    The order respects `min_seats` and rounds up to a price tier if that lowers the total cost.
    Without a forecast for the term, it covers the current paid seats. `term_saving` is relative
    to current spend, and is negative if demand or the contract requires spending more.
    """
    first_month = month_number(F.col("renewal_date"))
    term_end = F.date_sub(
        F.add_months("renewal_date", F.col("term_months").cast("int")), 1
    )
    terms = contracts.withColumn("last_month", month_number(term_end))
    history_end = normalize_history(history).agg(F.max("month")).scalar()
    horizon = terms.agg(F.max("last_month").alias("end")).select(
        F.col("end") - history_end
    )
    peaks = (
        terms.join(forecast(history, max(horizon.first()[0] or 0, 1)), "tool_name")
        .filter(
            month_number(F.col("billing_month")).between(
                first_month, F.col("last_month")
            )
        )
        .groupBy("contract_id")
        .agg(_peak_forecast())
    )
    min_order_size = F.greatest(
        F.coalesce(_required_seats(headroom), "paid_seats"), "min_seats", F.lit(0)
    )
    return (
        terms.join(peaks, "contract_id", "left")
        .join(_summarize_paid_seats(subscriptions), "tool_name", "left")
        .fillna(0, ["paid_seats", "monthly_spend"])
        .withColumn("least_order", min_order_size)
        .withColumn("order", _cheapest_order(F.col("least_order")))
        .select(
            "contract_id",
            "tool_name",
            "renewal_date",
            "term_months",
            "paid_seats",
            "peak_forecast",
            "order.seats_to_renew",
            "order.seat_cost",
            (F.col("order.cost") * F.col("term_months")).alias("term_cost"),
            (
                (F.col("monthly_spend") - F.col("order.cost")) * F.col("term_months")
            ).alias("term_saving"),
        )
    )


def _summarize_paid_seats(subscriptions: DataFrame) -> DataFrame:
    return (
        get_paid_seats(subscriptions)
        .groupBy("tool_name")
        .agg(
            F.count("*").alias("paid_seats"),
            F.sum("monthly_cost").alias("monthly_spend"),
            F.avg("monthly_cost").alias("average_cost"),
        )
    )


def _peak_forecast() -> Column:
    return F.max("forecast_seats").alias("peak_forecast")


def _required_seats(headroom: float) -> Column:
    return F.ceil(F.round(F.col("peak_forecast") * (1 + headroom), 6))


def _cheapest_order(min_order_size: Column) -> Column:
    """Return the cheapest order of at least `min_order_size` seats.

    The result is a struct of monthly `cost`, `seats_to_renew` and `seat_cost`. Price tiers with a
    null field are ignored. If two tiers have the same `from_seats`, the cheaper one applies.
    """
    tiers = F.filter(
        F.coalesce("price_steps", F.array()),
        lambda tier: tier["from_seats"].isNotNull() & tier["seat_cost"].isNotNull(),
    )

    def build_order(seats: Column) -> Column:
        eligible_tiers = F.transform(
            F.filter(tiers, lambda tier: tier["from_seats"] <= seats),
            lambda tier: F.struct(
                -tier["from_seats"], tier["seat_cost"].alias("price")
            ),
        )
        price = F.coalesce(F.array_min(eligible_tiers)["price"], "base_cost")
        return F.struct(
            (seats * price).alias("cost"),
            seats.alias("seats_to_renew"),
            price.alias("seat_cost"),
        )

    order_sizes = F.array_append(
        F.filter(tiers["from_seats"], lambda seats: seats > min_order_size),
        min_order_size,
    )
    return F.array_min(F.transform(order_sizes, build_order))
