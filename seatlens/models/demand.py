"""Seat demand forecasting per tool.

The model extrapolates each tool's level with a damped drift. The drift is a weighted average of
the tool's median monthly change and its share of the company's, which stabilizes small tools;
medians keep a yearly hiring spike from being mistaken for a trend. The weight and damping factor
are chosen by grid search to minimize forecast error on the training months.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.dates import month_start
from seatlens.functions.money import share
from seatlens.functions.nulls import null_as_zero
from seatlens.operators.seat_history import build_seat_calendars
from seatlens.sources.scratch import materialize

DRIFT_MONTHS = 12
TOOL_DRIFT_WEIGHTS = [0.0, 0.25, 0.5, 0.75, 1.0]
DAMPING_FACTORS = [0.0, 0.5, 0.8, 0.9, 0.98]


def monthly_demand(history: DataFrame) -> DataFrame:
    """Count used `seats` per tool and `month`, zero-filling gaps after the tool's first month.

    `months_ago` is relative to the latest month of the whole history.
    """
    month = F.col("month")
    seat_counts = materialize(
        build_seat_calendars(history)
        .withColumn("month", F.explode("billed"))
        .groupBy("tool_name", "month")
        .agg(F.count_if(F.array_contains("used", month)).alias("seats"))
    )
    return (
        seat_counts.groupBy("tool_name")
        .agg(F.min(month).alias("first"))
        .withColumn("latest", seat_counts.agg(F.max(month)).scalar())
        .withColumn("month", F.explode(F.sequence("first", "latest")))
        .join(seat_counts, ["tool_name", "month"], "left")
        .select(
            "tool_name",
            "month",
            null_as_zero("seats").alias("seats"),
            (F.col("latest") - month).alias("months_ago"),
        )
    )


def backtest(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Hold out the latest `horizon` months and return their forecasts alongside the actuals."""
    examples = materialize(_build_training_examples(monthly_demand(history), horizon))
    training = examples.filter(F.col("months_ago") - F.col("ahead") >= horizon)
    return examples.filter(F.col("months_ago") == horizon).select(
        "tool_name",
        month_start(F.col("month") + F.col("ahead")).alias("billing_month"),
        F.col("actual").alias("actual_seats"),
        F.col("seats").alias("baseline_seats"),
        _best_forecast(training).alias("forecast_seats"),
    )


def forecast(history: DataFrame, horizon: int = 3) -> DataFrame:
    """Forecast `horizon` months past the end of the history, alongside the latest used seats."""
    examples = materialize(_build_training_examples(monthly_demand(history), horizon))
    return examples.filter(F.col("months_ago") == 0).select(
        "tool_name",
        month_start(F.col("month") + F.col("ahead")).alias("billing_month"),
        F.col("seats").alias("used_seats"),
        _best_forecast(examples.filter(F.isnotnull("actual"))).alias("forecast_seats"),
    )


def _build_training_examples(demand: DataFrame, horizon: int) -> DataFrame:
    """Return the point-in-time drifts and `actual` outcome per tool, month and step `ahead`."""
    tool_window = Window.partitionBy("tool_name").orderBy("month")
    drift_window = tool_window.rowsBetween(1 - DRIFT_MONTHS, 0)
    month_window = Window.partitionBy("month")
    outcomes = F.array(
        *(F.lead("seats", step).over(tool_window) for step in range(1, horizon + 1))
    )

    def rolling_median(col_name: str) -> Column:
        return F.percentile(col_name, 0.5).over(drift_window)

    return (
        demand.withColumn("change", F.col("seats") - F.lag("seats").over(tool_window))
        .withColumns(
            {
                "company_change": F.sum("change").over(month_window),
                "tool_share": share(F.col("seats"), F.sum("seats").over(month_window)),
            }
        )
        .withColumns(
            {
                "own_drift": null_as_zero(rolling_median("change")),
                "common_drift": null_as_zero(
                    rolling_median("company_change") * F.col("tool_share")
                ),
                "outcomes": outcomes,
            }
        )
        .select("*", F.posexplode("outcomes").alias("ahead", "actual"))
        .withColumn("ahead", F.col("ahead") + 1)
    )


def _damped_trend_forecast(tool_weight: Column, damping: Column) -> Column:
    drift = tool_weight * F.col("own_drift") + (1 - tool_weight) * F.col("common_drift")
    damped_steps = damping * (1 - damping ** F.col("ahead")) / (1 - damping)
    return F.greatest(F.col("seats") + drift * damped_steps, F.lit(0.0))


def _best_forecast(training: DataFrame) -> Column:
    """Return the forecast with the lowest absolute error, or a flat one if `training` is empty."""
    error = F.abs(
        _damped_trend_forecast(F.col("own_weight"), F.col("damping")) - F.col("actual")
    )
    tool_weight, damping, _ = (
        training.withColumn("own_weight", F.explode(F.lit(TOOL_DRIFT_WEIGHTS)))
        .withColumn("damping", F.explode(F.lit(DAMPING_FACTORS)))
        .groupBy("own_weight", "damping")
        .agg(F.round(F.sum(error), 6).alias("error"))
        .orderBy("error", "damping", "own_weight")
        .first()
    ) or (0.0, 0.0, None)
    return _damped_trend_forecast(F.lit(tool_weight), F.lit(damping))
