"""SparkSession helpers and the configuration that the library's query plans rely on."""

import logging
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Outcome = TypeVar("Outcome")

# By default, Spark skips skew join optimization if it would add a shuffle downstream.
# One service account can own a large share of a table, so that shuffle is always worth it.
FORCE_SKEW_JOIN_CONF = "spark.sql.adaptive.forceOptimizeSkewedJoin"

# Above 2,000 shuffle partitions, Spark reports only average block sizes, which hides hot keys
# from AQE. This setting preserves accurate sizes for skewed blocks. It is read at startup.
SKEWED_BLOCK_FACTOR_CONF = "spark.shuffle.accurateBlockSkewedFactor"

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    SKEWED_BLOCK_FACTOR_CONF: "5",
    # Capturing the Python call site of every expression takes longer than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The default codegen cache is too small to retain one feed batch's classes for the next.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def apply_defaults(spark: SparkSession) -> SparkSession:
    """Force skew join optimization unless the session already sets it explicitly."""
    if spark.conf.get(FORCE_SKEW_JOIN_CONF, None) is None:
        spark.conf.set(FORCE_SKEW_JOIN_CONF, "true")
        if (
            not is_local(spark)
            and spark.conf.get(SKEWED_BLOCK_FACTOR_CONF, None) is None
        ):
            log.warning(
                "start Spark with %s=5, or it may miss hot keys",
                SKEWED_BLOCK_FACTOR_CONF,
            )
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("seatlens")
    if master:
        builder = builder.master(master)
    return apply_defaults(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Outcome], items: Collection[Item]
) -> dict[Item, Outcome]:
    """Run independent Spark jobs in one thread each. Errors are raised only after all finish."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return {item: future.result() for item, future in zip(items, futures)}
