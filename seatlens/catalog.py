"""Discover the built-in queries and run them by name."""

import inspect
import logging
import pkgutil
from collections.abc import Callable, Mapping
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from seatlens import queries
from seatlens.rules import CONFIG_FIELDS

log = logging.getLogger(__name__)


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions in `seatlens.queries`, keyed by name and ordered by topic."""
    topics = {info.name for info in pkgutil.iter_modules(queries.__path__)} - {"common"}
    modules = (import_module(f"{queries.__name__}.{topic}") for topic in sorted(topics))
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    settings: Mapping[str, str],
    **options: object,
) -> DataFrame:
    """Run a query on a data directory or a loaded store, using the same settings as the audit.

    Queries with fixed rules, such as the dashboard queries, ignore the settings with a warning.
    """
    query = get_all_queries()[name]
    if rules_param := inspect.signature(query).parameters.get("rules"):
        options["rules"] = rules_param.default.with_settings(settings)
        log.info("running %s with %s", name, options["rules"])
    elif ignored_keys := sorted(CONFIG_FIELDS.keys() & settings.keys()):
        log.warning("%s does not use %s", name, ", ".join(ignored_keys))
    return query(spark, data_dir, **options)


def get_query_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the equivalent DuckDB SQL for a query with default arguments, or None if undefined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
