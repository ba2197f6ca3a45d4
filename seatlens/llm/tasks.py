"""Helpers for applying Python functions to column values inside Spark tasks."""

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Maximum number of rows from an Arrow batch converted to Python objects at a time.
BATCH_SIZE = 128


def apply_struct_udf(
    column: Column, schema_ddl: str, func: Callable[[Any], tuple]
) -> Column:
    """Apply `func` to each value without a shuffle, returning a struct matching `schema_ddl`."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_type = to_arrow_type(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), BATCH_SIZE):
                chunk = batch.slice(start, BATCH_SIZE).to_pylist()
                yield pa.array([func(value) for value in chunk], arrow_type)

    return F.arrow_udf(process_batches, schema)(column)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and caches it."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    """Wrapper that unpickles to the wrapped object, including its class definition.

    A plain broadcast would pickle the class by reference only.
    """

    def __init__(self, value: Any):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)
