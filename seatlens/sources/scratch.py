"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from seatlens.session import is_local
from seatlens.sources.files import OwnedPath, Location

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_application_dirs: dict[tuple[str, str], OwnedPath] = {}
_materialized_dirs: WeakKeyDictionary[DataFrame, OwnedPath] = WeakKeyDictionary()
_scoped_paths: ContextVar[list[OwnedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path on shared storage that is deleted when the application exits."""
    return str(OwnedPath(_get_application_dir(spark), prefix))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and read it back.

    This truncates the lineage of a result that is reused. Unlike a cache, it survives executor
    loss, and the actual file size tells Spark whether a broadcast is safe.
    """
    spark = rows.sparkSession
    scratch_dir = OwnedPath(_get_application_dir(spark), "rows")
    if (tracked_dirs := _scoped_paths.get()) is not None:
        tracked_dirs.append(scratch_dir)
    rows.write.parquet(str(scratch_dir))
    materialized_df = spark.read.schema(rows.schema).parquet(str(scratch_dir))
    _materialized_dirs[materialized_df] = scratch_dir
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results, which must not be read again."""
    for df in dfs:
        _materialized_dirs.pop(df).discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's `materialize` output on exit. Required for long-running jobs."""
    tracked_dirs: list[OwnedPath] = []
    token = _scoped_paths.set(tracked_dirs)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for scratch_dir in tracked_dirs:
            scratch_dir.discard()


def _get_application_dir(spark: SparkSession) -> OwnedPath:
    """Get or create this application's scratch directory under the checkpoint directory."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    if cache_key not in _application_dirs:
        app_dir = OwnedPath(Location(spark, checkpoint_dir), "seatlens")
        app_dir.discard_at_exit()
        _application_dirs[cache_key] = app_dir
    return _application_dirs[cache_key]
