"""Watermark tracking. The metadata table holds one watermark per stored table."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from firmwatch.functions.times import timestamp
from firmwatch.storage.warehouse import Draft, Edition

METADATA_TABLE = "metadata"


def compute_watermark(
    df: DataFrame, column: str, lower_bound: datetime | None = None
) -> DataFrame:
    """Return one row whose ``mark`` is the maximum of ``column``, but at least ``lower_bound``."""
    return df.agg(greatest(F.max(column), timestamp(lower_bound)).alias("mark"))


def advance_watermarks(draft: Draft, watermarks: Mapping[str, DataFrame]) -> None:
    """Upsert each named table's ``compute_watermark`` result. Watermarks never move backwards."""
    dfs = [
        watermark.select(lit(name).alias("name"), "mark")
        for name, watermark in watermarks.items()
    ]
    if METADATA_TABLE in draft.tables:
        dfs.append(draft.read(METADATA_TABLE))
    latest = (
        reduce(DataFrame.unionByName, dfs)
        .groupBy("name")
        .agg(F.max("mark").alias("mark"))
    )
    draft.replace(METADATA_TABLE, latest)


def read_watermark(edition: Edition, table: str) -> datetime | None:
    """Return a table's watermark, or ``None`` if it has none yet."""
    if METADATA_TABLE not in edition.tables:
        return None
    row = edition.read(METADATA_TABLE).filter(col("name") == table).first()
    return row.mark if row else None


def filter_since_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return the rows at or after ``watermark``, or all rows if it is ``None``.

    The filter supports predicate pushdown.
    """
    return df if watermark is None else df.filter(col(column) >= timestamp(watermark))
