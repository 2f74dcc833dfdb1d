"""Incremental extracts of an append-only table that add new loads without rewriting old ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from firmwatch.functions.numbers import AMOUNT_SUM
from firmwatch.functions.times import timestamp
from firmwatch.jobs.marks import (
    advance_watermarks,
    compute_watermark,
    read_watermark,
    filter_since_watermark,
)
from firmwatch.session import small_task_settings
from firmwatch.sources.source import filter_loaded_at
from firmwatch.storage.parts import load_ts_partition, month_partition
from firmwatch.storage.warehouse import Edition, Warehouse


def extract_incremental(
    warehouse: Warehouse, table: str, source_df: DataFrame
) -> DataFrame:
    """Incrementally update the stored copy of ``source_df`` and return the extracted rows.

    The load at the watermark may have been incomplete when it was copied, so it is re-extracted
    and its partition overwritten; ``is_new`` is false for its rows. The watermark is published
    together with the data, so it never gets ahead of it.
    """
    draft = warehouse.draft()
    watermark = read_watermark(draft, table)
    extract = filter_since_watermark(source_df, "load_ts", watermark).withColumn(
        "load", load_ts_partition()
    )
    # Each task sorts its rows by load before it writes them.
    with small_task_settings(source_df.sparkSession):
        written = draft.read(table, draft.put_by(table, "load", extract))
    advance_watermarks(draft, {table: compute_watermark(written, "load_ts")})
    draft.publish()
    return written.withColumn(
        "is_new", ~col("load_ts").eqNullSafe(timestamp(watermark))
    )


def append_to_month_partitions(
    warehouse: Warehouse, table: str, source_df: DataFrame, load_ts: datetime
) -> None:
    """Append one load to its reporting-month partitions, skipping it if already stored.

    Months without new rows are not touched. Rebalancing writes an old month's few late-arriving
    rows to a single file, and splits the month holding most of the load across many tasks.
    """
    draft = warehouse.draft()
    if load_ts in draft.noted_times(table):
        return
    load_df = filter_loaded_at(source_df, load_ts).withColumn(
        "month", month_partition("dates")
    )
    draft.add_by(table, "month", load_df.hint("rebalance", "month"))
    draft.note_times(table, [load_ts])
    draft.publish()


def summarize_month_partitions(edition: Edition, table: str) -> DataFrame:
    """Return the row count, value total, load count and latest load of each month partition."""
    return (
        edition.read(table, with_part=True)
        .groupBy("month")
        .agg(
            expr("count(*) AS row_count"),
            expr(f"sum(CAST(value AS {AMOUNT_SUM})) AS value_sum"),
            expr("count(DISTINCT load_ts) AS loads"),
            expr("max(load_ts) AS last_load_ts"),
        )
        .withColumn("month", expr("try_cast(month AS DATE)"))
    )
