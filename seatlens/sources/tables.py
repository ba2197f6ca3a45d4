"""Read tables from a data directory: a store, or one NAME.parquet file or directory per table."""

import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from seatlens.functions.text import quoted
from seatlens.schemas import REQUIRED_COLUMNS, to_ddl, require_columns
from seatlens.session import apply_defaults
from seatlens.sources.files import Location
from seatlens.sources.store import MANIFESTS_DIR, Store, Table

# Approximate micro-batch input size per core when processing a backlog.
BATCH_BYTES_PER_CORE = 256 * 2**20


def locate_tables(spark: SparkSession, data_dir: str, *names: str) -> list[Location]:
    """Return the table locations, or raise FileNotFoundError listing any missing tables."""
    locations = [Location(spark, f"{data_dir}/{name}.parquet") for name in names]
    if missing := [
        name for name, location in zip(names, locations) if not location.exists()
    ]:
        raise FileNotFoundError(f"not stored in {data_dir}: {', '.join(missing)}")
    return locations


def get_sql_identifiers(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, str]:
    """Map each table name to a Spark SQL identifier that reads its files at query time."""
    locations = locate_tables(spark, data_dir, *names)
    return {
        name: f"parquet.{quoted(str(location))}"
        for name, location in zip(names, locations)
    }


def find_store_with_table(
    spark: SparkSession, data_dir: str, name: str
) -> Store | None:
    """Return the store at `data_dir` if it contains the named audit input, otherwise None."""
    if (
        name not in REQUIRED_COLUMNS
        or not Location(spark, f"{data_dir}/{MANIFESTS_DIR}").exists()
    ):
        return None
    store = Store(spark, data_dir)
    return store if store.has(_define_input_table(name)) else None


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table. Raises if it is missing, or is an audit input without a required column."""
    if store := find_store_with_table(spark, data_dir, name):
        return store.read(_define_input_table(name))
    (location,) = locate_tables(spark, data_dir, name)
    df = apply_defaults(spark).read.parquet(str(location))
    require_columns(name, df.columns)
    return df


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and return them in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by table name."""
    return {name: read_table(spark, data_dir, name) for name in names}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's existing and newly arriving files, oldest first."""
    batch_bytes = (
        batch_bytes or BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    (location,) = locate_tables(spark, data_dir, name)
    # The file source rejects a single-file path but accepts a glob that matches it.
    path = str(location) if location.is_folder() else f"{data_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(read_table(spark, data_dir, name).schema)
    # The default maxFileAge would skip new files whose modification time is over a week old.
    return reader.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d").parquet(
        path
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], ddl: str
) -> DataFrame:
    """Build a small DataFrame of literals. Unlike `createDataFrame`, it needs no Python worker."""
    schema = StructType.fromDDL(ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    rows_array = F.from_json(F.lit(rows_json), ArrayType(schema), {"mode": "FAILFAST"})
    return spark.range(1, numPartitions=1).select(F.inline(rows_array))


def _define_input_table(name: str) -> Table:
    return Table(name, to_ddl(REQUIRED_COLUMNS[name]))
