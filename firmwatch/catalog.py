"""All queries by name. Each reads a source folder, and most can read a warehouse instead."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from firmwatch.insights import queries as insights
from firmwatch.jobs import queries as jobs
from firmwatch.jobs.published import PublishedSource
from firmwatch.models import queries as models
from firmwatch.plans import queries as plans
from firmwatch.quality import queries as quality
from firmwatch.storage.warehouse import Warehouse

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (jobs, plans, quality, insights, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Queries that depend only on the ten source tables and the tables derived from them.
WAREHOUSE_QUERIES = sorted(
    name
    for name, query in QUERIES.items()
    if "origin" in inspect.signature(query).parameters
)


def run_warehouse_query(
    name: str, warehouse: Warehouse, run_ts: datetime | None = None
) -> DataFrame:
    """Run a query against the latest published warehouse tables, or as of ``run_ts`` if given."""
    if name not in WAREHOUSE_QUERIES:
        raise ValueError(f"{name} needs a source folder")
    return QUERIES[name](warehouse.spark, PublishedSource(warehouse.published(run_ts)))
