"""Catalog views maintained by a single store. The view comment identifies the owning store."""

from pyspark.sql import SparkSession


def alter_view_if_owned(spark: SparkSession, view: str, query: str, owner: str) -> bool:
    """Atomically update a view's query if the view exists and still belongs to `owner`."""
    is_owned = (
        spark.catalog.tableExists(view)
        and spark.catalog.getTable(view).description == owner
    )
    if is_owned:
        spark.sql(f"ALTER VIEW {view} AS {query}")
    return is_owned


def create_or_replace_view(
    spark: SparkSession, view: str, query: str, owner: str
) -> None:
    """Create or replace a view, take ownership, and drop any temporary view that shadows it."""
    if not alter_view_if_owned(spark, view, query, owner):
        comment = owner.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE OR REPLACE VIEW {view} COMMENT '{comment}' AS {query}")
    spark.catalog.dropTempView(view.rpartition(".")[2])
