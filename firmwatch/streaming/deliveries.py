"""Streaming jobs for full snapshots and complete deliveries, which arrive in load order."""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from firmwatch.jobs.histories import update_history_watermarks, merge_snapshots
from firmwatch.jobs.monthly import FixesByRun, catch_up
from firmwatch.plans.registers import History
from firmwatch.rules import STANDARD_RULES, Rules
from firmwatch.sources.schemas import TIME
from firmwatch.sources.source import LoadLog, collect_load_times
from firmwatch.storage.folder import Folder
from firmwatch.storage.parts import load_partition_name
from firmwatch.storage.warehouse import Draft, Warehouse
from firmwatch.streaming.commits import start_foreach_batch, start_publishing

_ANNOUNCEMENTS = "deliveries"


def keep_history(
    snapshots: DataFrame,
    history: History,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a register's history table from a stream of full snapshots.

    A batch may contain several snapshots, each producing its own row versions. A snapshot must not
    be split across batches, so its files have to appear atomically.
    """

    def apply_batch(draft: Draft, batch_df: DataFrame) -> None:
        merge_snapshots(draft, history, batch_df, collect_load_times(batch_df))
        update_history_watermarks(draft, [history])

    return start_publishing(snapshots, warehouse, history.name, apply_batch, every)


def announce_delivery(spark: SparkSession, source_dir: str, load_ts: datetime) -> None:
    """Declare that all ten tables of a source folder are complete up to ``load_ts``."""
    marker_path = f"{_ANNOUNCEMENTS}/{load_partition_name(load_ts)}.json"
    Folder(spark, source_dir).create_text(
        marker_path, json.dumps({"load_ts": load_ts.isoformat()})
    )


def start_delivery_stream(
    source_dir: str,
    warehouse: Warehouse,
    rules: Rules = STANDARD_RULES,
    every: str | None = None,
    fixes: FixesByRun | None = None,
) -> StreamingQuery:
    """Trigger a monthly run for each delivery to a ``LoadLog`` folder once it is marked complete.

    The ten tables cannot be loaded atomically, and a run on a partial delivery would treat missing
    rows as deleted, so the stream reads the marker files instead of the tables. Replaying a batch
    is idempotent because the warehouse tracks completed runs and resumes an incomplete one.
    Pending deliveries are computed in a single pass, and each gets its own edition.
    """
    spark = warehouse.spark

    def process_deliveries(batch_df: DataFrame, batch_id: int) -> None:
        max_load_ts = batch_df.agg(F.max("load_ts")).first()[0]
        catch_up(LoadLog(spark, source_dir), warehouse, max_load_ts, rules, fixes)

    reader = spark.readStream.schema(f"load_ts {TIME}").option("mode", "FAILFAST")
    markers_df = reader.json(Folder(spark, source_dir).create_folder(_ANNOUNCEMENTS))
    return start_foreach_batch(
        markers_df, warehouse, "monthly_runs", process_deliveries, every
    )
