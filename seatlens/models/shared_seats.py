"""Detect seats whose login patterns are inconsistent with a single human user.

Baselines are estimated from the login events themselves, in ways that keep a high-volume service
account from dominating them. Each seat's logins are then tested against three alternative
hypotheses. Each test returns the natural log of a likelihood ratio:

- `around_the_clock`: uniform over the week, rather than following the hourly baseline.
- `on_a_timer`: aligned to a five-minute cycle, as hourly and quarter-hourly schedules are.
- `used_by_others`: made by someone other than the holder at more than the baseline rate.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present, total
from seatlens.operators.logins import filter_successful_logins
from seatlens.operators.skew import flagged
from seatlens.rules import AUDIT
from seatlens.sources.scratch import materialize

TESTS = ["around_the_clock", "on_a_timer", "used_by_others"]

# Share of the week in each hourly bucket: 24 weekday buckets, then 24 weekend buckets.
UNIFORM_HOURLY_SHARES = [5 / 168] * 24 + [2 / 168] * 24

TIMER_SECONDS = 300

# Flag a seat when its logins are a million times as likely under an alternative as the baseline.
MIN_LOG_LIKELIHOOD_RATIO = math.log(1e6)

# Lower bound on baseline shares, so that a single unusual login cannot flag a seat.
MIN_BASELINE_SHARE = 1e-3

# Minimum effect size: on a busy seat, even a slight excess of non-holder logins is significant.
MIN_OTHER_USERS_SHARE = 0.2


def compute_hourly_baseline(events: DataFrame) -> list[float]:
    """Return the activity share of each weekday and weekend hour, counting a seat once per hour."""
    seat_day = F.xxhash64("sub_id", F.to_date("login_time"))
    counts = (
        filter_successful_logins(events, "sub_id")
        .groupBy(_hour_index())
        .agg(F.approx_count_distinct(seat_day))
    )
    counts_by_hour = dict(counts.collect())
    return [
        counts_by_hour.get(hour, 0) / max(sum(counts_by_hour.values()), 1)
        for hour in range(len(UNIFORM_HOURLY_SHARES))
    ]


def score_seats(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the test scores, `flagged` status and `reasons` for every seat with a login."""
    seats = materialize(_build_seat_profiles(events, subscriptions))
    logins = F.col("logins")
    other_logins = F.col("other_logins")
    # If the holder is unknown, no login counts as a non-holder login.
    attributed_logins = F.when(present("emp_id"), F.col("holder_logins") + other_logins)
    baseline_other_share, baseline_cos, baseline_sin = seats.agg(
        F.avg(F.try_divide(other_logins, attributed_logins)),
        F.avg(F.col("cos") / logins),
        F.avg(F.col("sin") / logins),
    ).first()

    # Rayleigh test, centered on the baseline phase in case the source truncates timestamps.
    resultant_length = F.hypot(
        F.col("cos") - logins * baseline_cos, F.col("sin") - logins * baseline_sin
    )
    failed_tests = [
        F.when(F.col(test) >= MIN_LOG_LIKELIHOOD_RATIO, test) for test in TESTS
    ]
    return seats.withColumns(
        {
            "on_a_timer": resultant_length**2 / logins,
            "used_by_others": _excess_log_likelihood_ratio(
                other_logins, attributed_logins, baseline_other_share or 0.0
            ),
        }
    ).select(
        "sub_id",
        "emp_id",
        "monthly_cost",
        "logins",
        "holder_logins",
        "users",
        *(F.round(test, 3).alias(test) for test in TESTS),
        F.coalesce(*failed_tests).isNotNull().alias("flagged"),
        F.concat_ws("|", *failed_tests).alias("reasons"),
    )


def _hour_index() -> Column:
    """Return a login's index into `UNIFORM_HOURLY_SHARES`."""
    return F.hour("login_time") + F.when(F.weekday("login_time") >= 5, 24).otherwise(0)


def _build_seat_profiles(events: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return each used seat's holder, cost and the login aggregates that the tests need."""
    hourly_log_ratios = [
        math.log(uniform / max(baseline, MIN_BASELINE_SHARE))
        for uniform, baseline in zip(
            UNIFORM_HOURLY_SHARES, compute_hourly_baseline(events)
        )
    ]
    phase = (F.minute("login_time") * 60 + F.second("login_time")) * (
        math.tau / TIMER_SECONDS
    )
    terms = {
        "logins": F.lit(1),
        "around_the_clock": F.get(F.lit(hourly_log_ratios), _hour_index()),
        "cos": F.cos(phase),
        "sin": F.sin(phase),
    }
    user_totals = (
        filter_successful_logins(events, "sub_id")
        .select("event_id", "sub_id", "emp_id", "login_time")
        .distinct()
        .groupBy("sub_id", "emp_id")
        .agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    )
    seat_totals = (
        flagged(user_totals, subscriptions.select("sub_id", "emp_id"), "holds")
        .groupBy("sub_id")
        .agg(
            *(F.sum(name).alias(name) for name in terms),
            F.count("emp_id").alias("users"),
            total("logins", where=F.col("holds")).alias("holder_logins"),
            total("logins", where=present("emp_id") & ~F.col("holds")).alias(
                "other_logins"
            ),
        )
    )
    paid_cost = F.when(AUDIT.is_active(F.col("license_status")), F.col("monthly_cost"))
    holders = subscriptions.groupBy("sub_id").agg(
        F.min("emp_id").alias("emp_id"), F.max(paid_cost).alias("monthly_cost")
    )
    return seat_totals.join(holders, "sub_id", "left")


def _excess_log_likelihood_ratio(
    successes: Column, trials: Column, baseline: float
) -> Column:
    """Return the binomial log-likelihood ratio of observed to baseline rate, or 0 if no excess."""
    observed = F.try_divide(successes, trials)
    baseline = max(baseline, MIN_BASELINE_SHARE)
    failure_term = null_as_zero(
        (trials - successes) * (F.log(1 - observed) - F.log(F.lit(1 - baseline)))
    )
    has_excess = (observed > baseline) & (observed >= MIN_OTHER_USERS_SHARE)
    return F.when(
        has_excess, successes * F.log(observed / baseline) + failure_term
    ).otherwise(0.0)
