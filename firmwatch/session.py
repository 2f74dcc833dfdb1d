"""Spark session setup and performance tuning for the jobs."""

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# These settings only affect performance, never results.
RECOMMENDED_SETTINGS = {
    # Optimize skewed joins even if that adds a shuffle before the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when AQE finds all partitions of one side small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # A monthly run has several hundred codegen stages, most of which recur in the next run.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Spark re-renders the plan after every AQE step, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_TASK_INPUT = "8m"

_REPORT_SETTINGS = {
    # Registers and form lists compress well, so they are many times larger in memory than on disk.
    "spark.sql.sources.fileCompressionFactor": "8",
    # Aggregations reuse the join's partitioning, and reshuffle only after a skew split.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A task that both joins and aggregates needs many times its input size in memory.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": _TASK_INPUT,
    "spark.sql.files.maxPartitionBytes": _TASK_INPUT,
    # Partitions of that size should still pack many small files each.
    "spark.sql.files.openCostInBytes": "256k",
    # Data already partitioned by firm can be joined on firm and date without a shuffle.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}

_RUN_SETTINGS = _REPORT_SETTINGS | {"spark.sql.parquet.compression.codec": "zstd"}

# Reference count and original value of each active override, keyed by session and setting.
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str | None] = {}
_settings_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    The master, memory and ``spark.checkpoint.dir`` are left to the cluster's configuration.
    """
    merged = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("firmwatch").config(map=merged).getOrCreate()


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override each session setting until the last context using it exits, in any thread."""
    with _settings_lock:
        for name, value in settings.items():
            if not _setting_ref_counts[spark, name]:
                _original_settings[spark, name] = spark.conf.get(name, None)
                spark.conf.set(name, value)
            _setting_ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                _setting_ref_counts[spark, name] -= 1
                if not _setting_ref_counts[spark, name]:
                    del _setting_ref_counts[spark, name]
                    if (value := _original_settings.pop((spark, name))) is None:
                        spark.conf.unset(name)
                    else:
                        spark.conf.set(name, value)


def report_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for building, writing, exporting or summarizing the report."""
    return _override_settings(spark, _REPORT_SETTINGS)


def run_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply settings for a step of a monthly run."""
    return _override_settings(spark, _RUN_SETTINGS)


def small_task_settings(
    spark: SparkSession, partition_size: str = _TASK_INPUT
) -> AbstractContextManager[None]:
    """Temporarily target ``partition_size`` per task, for steps that buffer all their input rows.

    Narrow rows take a few bytes in a file or shuffle, but over a hundred when sorted or grouped.
    """
    num_partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 200)
    settings = {
        "spark.sql.files.maxPartitionBytes": partition_size,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": partition_size,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(
            num_partitions
        ),
    }
    return _override_settings(spark, settings)
