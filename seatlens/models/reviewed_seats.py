"""Classify seats as personal, shared or scripted, using reviewed seats as training data.

Fixed tests miss people who share one account, and mistake night shifts or a change of holder for
sharing. This model instead trains a random forest on many features of a seat's login pattern.
"""

import math

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seatlens.functions.nulls import null_as_zero, present
from seatlens.operators.logins import filter_successful_logins
from seatlens.operators.skew import latest, salted_join
from seatlens.sources.scratch import materialize, new_scratch_path

CLASS_LABELS = ["personal", "shared", "scripted"]

MINUTE, HOUR, DAY = 60, 3600, 86_400
# Periods, in seconds, at which logins may recur: timer intervals, then working-day cycles.
CYCLE_PERIODS = [5 * MINUTE, 15 * MINUTE, HOUR, DAY // 3, DAY // 2, DAY]
# Times are offsets from this date, which is a Monday.
REFERENCE_DATE = "2001-01-01"

# Seats are hashed into this many folds, one of which is held out for evaluation.
NUM_FOLDS = 4
DECIMAL_PLACES = 4


def build_login_features(events: DataFrame, time_zones: DataFrame) -> DataFrame:
    """Compute `active_minutes`, `users` and the feature array `traits` for each used seat.

    Logins are first aggregated to one row per seat and minute. This removes duplicates and bounds
    each window partition by the time range, even for the busiest seat.
    """
    time, gap = F.col("time"), F.col("gap")
    seconds = (F.col("login_time") - F.lit(REFERENCE_DATE).cast("timestamp_ntz")).cast(
        "bigint"
    )
    seat_minutes = materialize(
        filter_successful_logins(events, "sub_id")
        .groupBy("sub_id", F.floor(seconds / MINUTE).alias("minute"))
        .agg(F.min(seconds).alias("time"), F.min("emp_id").alias("emp_id"))
    )
    seat_window = Window.partitionBy("sub_id").orderBy("time")
    local_time = time + null_as_zero("utc_offset_minutes") * MINUTE
    enriched_logins = (
        salted_join(seat_minutes, time_zones, ["emp_id"], "left")
        .withColumns(
            {
                "day": F.floor(local_time / DAY),
                "hour": F.pmod(local_time, F.lit(DAY)) / HOUR,
                "gap": time - F.lag(time).over(seat_window),
                "switched": F.col("emp_id") != F.lag("emp_id").over(seat_window),
            }
        )
        .withColumn("steady", F.abs(gap - F.lag(gap).over(seat_window)) <= 0.02 * gap)
    )
    num_minutes = F.count("*")
    num_days = F.size(F.collect_set("day"))
    num_users = F.size(F.collect_set("emp_id"))
    features = [
        num_minutes,
        num_minutes / num_days,
        num_days / (F.max("day") - F.min("day") + 1),
        num_users,
        F.count_if("switched"),
        _share(F.col("switched")),
        _share(F.col("steady")),
        _share(gap < 10 * MINUTE),
        _share(gap.between(10 * HOUR, 14 * HOUR)),
        _share(~F.col("hour").between(7, 20)),
        _share(F.pmod("day", F.lit(7)) >= 5),
        # Travel or a new holder shifts the time of day once; sharing shifts it repeatedly.
        F.avg(F.when(gap > HOUR, F.cos(gap * math.tau / DAY))),
        *(_phase_concentration(time, period) for period in CYCLE_PERIODS),
    ]
    return enriched_logins.groupBy("sub_id").agg(
        num_minutes.alias("active_minutes"),
        num_users.alias("users"),
        F.array(
            *(
                F.round(null_as_zero(col).cast("double"), DECIMAL_PLACES)
                for col in features
            )
        ).alias("traits"),
    )


def classify_seats(
    events: DataFrame, time_zones: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each used seat's `predicted` class, `chance_not_personal` and review `verdict`.

    A seat's label is its latest verdict in `CLASS_LABELS`. Seats marked `held_out` are excluded
    from training. Predictions are null if there is no training data.
    """
    valid_reviews = reviews.filter(F.col("verdict").isin(CLASS_LABELS))
    verdicts = latest(valid_reviews, "sub_id", ["reviewed_on", "review_id"]).select(
        "sub_id", "verdict"
    )
    seats = materialize(
        build_login_features(events, time_zones)
        .join(verdicts, "sub_id", "left")
        .withColumn("held_out", F.crc32("sub_id") % NUM_FOLDS == 0)
    ).withColumn("features", array_to_vector(F.col("traits")))

    label = F.array_position(F.lit(CLASS_LABELS), F.col("verdict")) - 1
    training = seats.filter(present("verdict") & ~F.col("held_out")).withColumn(
        "label", label
    )
    if training.isEmpty():
        scored = seats.withColumn("chances", F.lit(None).cast("array<double>"))
    else:
        probabilities = vector_to_array(F.col("probability"))
        scored = _fit(training).transform(seats).withColumn("chances", probabilities)
    argmax_position = F.array_position("chances", F.array_max("chances")).cast("int")
    return scored.select(
        "sub_id",
        "active_minutes",
        "users",
        "verdict",
        "held_out",
        F.element_at(F.lit(CLASS_LABELS), argmax_position).alias("predicted"),
        F.round(1 - F.col("chances")[0], DECIMAL_PLACES).alias("chance_not_personal"),
    )


def _fit(training: DataFrame) -> RandomForestClassificationModel:
    # Save and reload to drop the training summary, whose SparkSession can break task serialization.
    path = new_scratch_path(training.sparkSession, "forest")
    RandomForestClassifier(numTrees=100, maxDepth=8, seed=0).fit(training).save(path)
    return RandomForestClassificationModel.load(path)


def _share(condition: Column) -> Column:
    return F.avg(condition.cast("int"))


def _phase_concentration(time: Column, period: int) -> Column:
    """Return the mean resultant length: 1 if all times share a phase, near 0 if spread evenly."""
    phase = time % period * (math.tau / period)
    return F.hypot(F.avg(F.cos(phase)), F.avg(F.sin(phase)))
