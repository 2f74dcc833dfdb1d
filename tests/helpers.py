"""Test helpers for DataFrame assertions and session configuration."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

SECOND = timedelta(seconds=1)


def bag(frame: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, ignoring order but preserving duplicates."""
    return Counter(map(tuple, frame.select(*columns or "*").collect()))


def executed_plan(frame: DataFrame) -> str:
    """Run the query and return its physical plan after adaptive query execution (AQE)."""
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)
