"""Predict the probability that a seat in use will have no logins next month."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present
from seatlens.operators.seat_history import (
    BILLED_SEAT_KEY,
    normalize_history,
    seat_months,
)
from seatlens.operators.seats import active_seats, seat_costs
from seatlens.sources.scratch import materialize

log = logging.getLogger(__name__)

# Round fitted coefficients, since their last digits vary between runs.
DECIMAL_PLACES = 4


def examples(history: DataFrame) -> DataFrame:
    """Build one example per seat and month with logins.

    The features in `signals` only use data up to that month. `went_idle` is the label, and is
    null if the following month is missing.
    """
    logins = F.col("logins")
    seat_window = Window.partitionBy(BILLED_SEAT_KEY).orderBy("month")
    rolling_mean = F.avg(logins).over(seat_window.rangeBetween(-2, 0))
    features = F.array(
        F.log(logins),
        F.try_divide(F.lit(1), logins),
        F.log1p(rolling_mean),
        # Poisson probability of zero logins, with the rolling mean as the rate.
        F.exp(-rolling_mean),
        F.log1p(F.avg(logins).over(seat_window)),
        F.avg((logins == 0).cast("int")).over(seat_window),
        F.log(F.count("*").over(seat_window)),
    )
    next_logins = F.max(logins).over(seat_window.rangeBetween(1, 1))
    all_examples = seat_months(history).withColumns(
        {"signals": features, "went_idle": next_logins == 0}
    )
    return all_examples.filter(logins > 0)


def fit_risk_model(training: DataFrame) -> Column:
    """Fit a logistic regression to `examples` and return `risk` as an expression over `signals`.

    Falls back to the smoothed base rate if either class is missing from the training data.
    """
    total_count, idle_count = training.agg(
        F.count("*"), F.count_if("went_idle")
    ).first()
    if idle_count in (0, total_count):
        return F.lit((idle_count + 1) / (total_count + 2)).alias("risk")

    features = array_to_vector(F.col("signals")).alias("features")
    labelled = training.select(
        features, F.col("went_idle").cast("double").alias("label")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-5).fit(labelled)
    intercept, *weights = (
        round(float(w), DECIMAL_PLACES) for w in (model.intercept, *model.coefficients)
    )
    log_odds = intercept + sum(
        F.col("signals")[i] * weight for i, weight in enumerate(weights)
    )
    return (1 / (1 + F.exp(-log_odds))).alias("risk")


def backtest(history: DataFrame) -> DataFrame:
    """Score idle risk for the latest month, holding that month out of training."""
    latest_month = normalize_history(history).agg(F.max("month")).first()[0]
    labelled = materialize(examples(history).filter(present("went_idle")))
    is_holdout = F.col("month") + 1 == F.lit(latest_month)
    risk = fit_risk_model(labelled.filter(~is_holdout))
    scored = labelled.filter(is_holdout).select(
        *BILLED_SEAT_KEY, F.col("logins").alias("previous_logins"), "went_idle", risk
    )
    log.info("quality on the held-back month: %s", quality(scored))
    return scored


def predict_idle_risk(history: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the idle risk and monthly cost at risk for each seat used in the latest month.

    Unpaid seats have zero cost at risk.
    """
    all_examples = materialize(examples(history))
    current = all_examples.filter(
        F.col("month") == normalize_history(history).agg(F.max("month")).scalar()
    )
    scored = current.select(
        "*", fit_risk_model(all_examples.filter(present("went_idle")))
    )
    cost_at_risk = (F.col("risk") * null_as_zero("monthly_cost")).alias("cost_at_risk")
    with_costs = scored.join(seat_costs(active_seats(subscriptions)), "sub_id", "left")
    return with_costs.select(*BILLED_SEAT_KEY, "logins", "risk", cost_at_risk)


def quality(scored: DataFrame) -> dict[str, float | None]:
    """Return the scored and idle seat counts, mean squared error and area under the ROC curve."""
    predictions = scored.select(
        F.col("went_idle").cast("double").alias("label"), "risk"
    )
    metrics = predictions.agg(
        F.count("*").alias("seats"),
        F.count_if(F.col("label") == 1).alias("idle"),
        F.avg((F.col("risk") - F.col("label")) ** 2).alias("squared_error"),
    ).first()
    has_both_classes = 0 < metrics.idle < metrics.seats
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk")
    return {
        **metrics.asDict(),
        "area_under_roc": evaluator.evaluate(predictions) if has_both_classes else None,
    }
