"""Discovery of named queries and their reference SQL."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    "ingestion",
    "catalogue",
    "harmonization",
    "quality",
    "trends",
    "maps",
    "models",
)


def discover_queries(*topics: str) -> dict[str, Query]:
    """Return the public functions defined in the given topic modules (all by default), keyed by name."""
    modules = [import_module(f"hazegrid.plans.{topic}") for topic in topics or TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it has no exact expected result."""
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )
