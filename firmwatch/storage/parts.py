"""Partitioning schemes and partition names for stored tables."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

UNDATED_PARTITION = "undated"


def load_partition_name(load_ts: datetime) -> str:
    """Return the partition name for a load timestamp, such as ``20230116T164207``."""
    return load_ts.isoformat(timespec="seconds").replace("-", "").replace(":", "")


def load_ts_partition(column: str = "load_ts") -> Column:
    """Return the column equivalent of ``load_partition_name`` for whole-second timestamps."""
    return expr(f"translate(CAST(`{column}` AS STRING), ' -:', 'T')")


def month_partition_sql(column: str) -> str:
    """Return the ``month_partition`` expression as a SQL string."""
    return f"coalesce(substring_index(string(date(`{column}`)), '-', 2), '{UNDATED_PARTITION}')"


def month_partition(column: str) -> Column:
    """Return the month partition name, such as ``2022-01``, or ``UNDATED_PARTITION`` for null."""
    return expr(month_partition_sql(column))


def hash_partition(column: str, num_partitions: int) -> Column:
    """Hash the column deterministically to one of ``num_partitions`` partition names."""
    return expr(f"CAST(pmod(xxhash64(`{column}`), {num_partitions}) AS STRING)")
