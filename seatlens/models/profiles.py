"""Cluster employees by the intensity and consistency of their seat usage.

Uses k-means initialized from equal-sized intensity buckets. Unlike MLlib's random initialization,
this does not depend on partitioning, so segments are reproducible across runs. No iteration
increases the sum of squared distances, so the result is never worse than the initial buckets.
"""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from seatlens.functions.nulls import present
from seatlens.operators.skew import with_row_numbers
from seatlens.rules import AUDIT
from seatlens.sources.scratch import materialize

FEATURE_COLUMNS = ["intensity", "idle_share", "low_share"]

# Stop iterating when less than this fraction of employees would change segment.
CONVERGENCE_THRESHOLD = 0.005

# Round floating-point sums, since their last digits vary between runs.
DECIMAL_PLACES = 9


def build_usage_features(history: DataFrame) -> DataFrame:
    """Compute each employee's mean log(1 + logins) and shares of idle and low-usage rows."""
    logins = F.greatest("login_count", F.lit(0))
    return (
        history.filter(present("emp_id", "login_count"))
        .groupBy("emp_id")
        .agg(
            F.avg(F.log1p(logins)).alias("intensity"),
            F.avg((logins == 0).cast("int")).alias("idle_share"),
            F.avg(logins.between(1, AUDIT.low_usage_threshold).cast("int")).alias(
                "low_share"
            ),
        )
    )


def assign_usage_segments(history: DataFrame, k: int = 4) -> DataFrame:
    """Return each employee's features and `segment`, numbered from 0 by ascending mean intensity."""
    features = materialize(build_usage_features(history))
    stddevs = features.agg(
        *(F.round(F.stddev_pop(name), DECIMAL_PLACES) for name in FEATURE_COLUMNS)
    ).first()
    scales = {name: stddev for name, stddev in zip(FEATURE_COLUMNS, stddevs) if stddev}
    if not scales:
        return features.withColumn("segment", F.lit(0))

    ranked = with_row_numbers(
        features.withColumn("level", F.round("intensity", DECIMAL_PLACES)),
        ["level", "emp_id"],
    )
    bucket = F.floor((F.col("row_no") - 1) * k / F.col("group_size"))
    return features.withColumn(
        "segment", _run_kmeans(features, _compute_centroids(ranked, bucket), scales, k)
    )


def _run_kmeans(
    features: DataFrame, centroids: list[Row], scales: dict[str, float], k: int
) -> Column:
    """Run k-means to convergence and return an expression for each employee's segment.

    Each iteration is one aggregation with a row per segment. It reduces the sum of squared
    distances, so no assignment repeats and the loop terminates.
    """
    prev_segment = segment = F.lit(-1)
    while True:
        nearest = _nearest_centroid(centroids, scales)["segment"]
        new_centroids = _compute_centroids(
            features, nearest, moved=nearest != prev_segment
        )
        if sum(c.moved for c in new_centroids) < CONVERGENCE_THRESHOLD * sum(
            c.size for c in new_centroids
        ):
            break
        segment = (
            F.array_position(F.lit([c.segment for c in new_centroids]), nearest) - 1
        )
        centroids, prev_segment = new_centroids, segment
        if len(new_centroids) < k and (
            outlier := _find_farthest_point(
                features, _nearest_centroid(new_centroids, scales)
            )
        ):
            centroids = [*new_centroids, outlier]
            prev_segment = F.lit(-1)
    return segment


def _compute_centroids(
    features: DataFrame, segment: Column, moved: Column | bool = False
) -> list[Row]:
    """Return each segment's centroid, `size` and `moved` count, sorted by ascending intensity."""
    centroids = features.groupBy(segment.alias("segment")).agg(
        *(F.round(F.avg(name), DECIMAL_PLACES).alias(name) for name in FEATURE_COLUMNS),
        F.count("*").alias("size"),
        F.count_if(F.lit(moved)).alias("moved"),
    )
    return sorted(centroids.collect(), key=lambda c: (c.intensity, c.segment))


def _nearest_centroid(centroids: list[Row], scales: dict[str, float]) -> Column:
    """Return a struct of the nearest centroid's squared `distance` and index (`segment`)."""

    def squared_distance_sql(centroid: Row) -> str:
        diffs = (
            f"(({name} - {centroid[name]!r}D) / {scale!r}D)"
            for name, scale in scales.items()
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return F.array_min(
        F.array(
            *(
                F.expr(
                    f"struct({squared_distance_sql(centroid)} AS distance, {index} AS segment)"
                )
                for index, centroid in enumerate(centroids)
            )
        )
    )


def _find_farthest_point(features: DataFrame, nearest: Column) -> Row | None:
    """Return the point farthest from its nearest centroid, used to reseed an empty cluster."""
    distance = F.round(nearest["distance"], DECIMAL_PLACES)
    return features.filter(distance > 0).orderBy(distance.desc(), "emp_id").first()
