"""Publish the seats provisioned by department policy."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatlens.operators.quality import MAX_EXAMPLES
from seatlens.sources import editions


class UnpricedToolError(ValueError):
    """Raised when a policy grants a tool that is missing from the price list."""


def publish_seats(seats: DataFrame, output_dir: str) -> str:
    """Publish provisioned seats as subscriptions.csv, and return the path of the edition.

    If any seat has no price, raises UnpricedToolError and writes nothing.
    """
    unpriced = seats.filter(F.isnull("monthly_cost")).select("tool_name").distinct()
    if examples := [
        tool for (tool,) in unpriced.orderBy("tool_name").take(MAX_EXAMPLES)
    ]:
        raise UnpricedToolError(
            f"{unpriced.count()} granted tools have no price, as {examples}"
        )
    return editions.publish(
        seats.sparkSession, output_dir, {"subscriptions.csv": seats}
    )
