"""Exactly-once micro-batch commits to a warehouse.

Rows may be years late or dated in the future, so a watermark could never safely evict state.
State is therefore stored in warehouse tables rather than in Spark's state store.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from firmwatch.operators.membership import null_safe_join
from firmwatch.sources.schemas import Table
from firmwatch.sources.source import normalize
from firmwatch.storage.parts import hash_partition, month_partition
from firmwatch.storage.scratch import materialize, scratch_scope
from firmwatch.storage.warehouse import Draft, Edition, Warehouse, empty_table

PARTITION_COLUMN = "part"

# A batch rewrites about one bucket per updated key.
DEFAULT_BUCKETS = 512


def read_stream(
    spark: SparkSession, path: str, table: Table, **options: str
) -> DataFrame:
    """Read a folder of Parquet files as a stream and normalize the rows.

    ``options``, such as ``maxBytesPerTrigger``, are passed to Spark's file source.
    """
    reader = spark.readStream.schema(table.loaded_schema).options(**options)
    return normalize(reader.parquet(path), table)


def start_foreach_batch(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the warehouse under ``name``.

    ``trigger_interval`` is a processing-time interval such as ``"5 minutes"``. Without one, the
    query processes all available data and stops, which suits scheduled jobs.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", f"{warehouse.root}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_publishing(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    apply_batch: Callable[[Draft, DataFrame], None],
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a stream that publishes one edition per micro-batch.

    The batch ID is committed with the tables, so a batch replayed after a restart is skipped. If
    the tables were rolled back or the checkpoint was lost, the stream fails rather than lose or
    duplicate rows. Scratch tables are deleted at the end of each batch.
    """
    metadata_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        draft = warehouse.draft()
        last_batch_id = draft.notes.get(metadata_key, -1)
        if batch_id == last_batch_id:
            return
        if batch_id != last_batch_id + 1:
            raise RuntimeError(
                f"{name} is at batch {batch_id} but its tables are at {last_batch_id}"
            )
        with scratch_scope(warehouse.spark):
            apply_batch(draft, batch_df)
        draft.notes[metadata_key] = batch_id
        draft.publish()

    return start_foreach_batch(
        stream_df, warehouse, name, commit_batch, trigger_interval
    )


@dataclass(frozen=True)
class PartedTable:
    """A partitioned warehouse table in which a batch reads and rewrites only affected partitions.

    Rows are partitioned by hash bucket of the ``key`` column, and by month of ``dates`` if
    ``monthly`` is set.
    """

    name: str
    schema: str
    key: str
    monthly: bool = True
    buckets: int = DEFAULT_BUCKETS

    @property
    def _buckets_note(self) -> str:
        return f"buckets/{self.name}"

    def within(self, warehouse: Warehouse, buckets: int | None) -> "PartedTable":
        """Return a copy with the stored bucket count, or with ``buckets`` if the table is new."""
        stored_buckets = warehouse.published().notes.get(self._buckets_note)
        if stored_buckets and buckets and stored_buckets != buckets:
            raise ValueError(
                f"{self.name} is stored in {stored_buckets} buckets, not {buckets}"
            )
        return replace(self, buckets=stored_buckets or buckets or self.buckets)

    def read(
        self, edition: Edition, partitions: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, or all by default. Empty before the first batch."""
        if self.name in edition.tables:
            return edition.read(self.name, partitions)
        return empty_table(edition.spark, StructType.fromDDL(self.schema))

    def with_part(self, df: DataFrame) -> DataFrame:
        """Add the partition column to ``df``."""
        month = [month_partition("dates")] if self.monthly else []
        return df.withColumn(
            PARTITION_COLUMN,
            concat_ws("_", *month, hash_partition(self.key, self.buckets)),
        )

    def lookup(self, edition: Edition, keys: DataFrame) -> DataFrame:
        """Return the stored rows that match ``keys``, using a null-safe join.

        ``keys`` must be distinct and include the partition column.
        """
        existing_df = self.with_part(self.read(edition, collect_partition_names(keys)))
        return null_safe_join(existing_df, keys, keys.columns, "left_semi").drop(
            PARTITION_COLUMN
        )

    def add_new(self, draft: Draft, df: DataFrame) -> DataFrame:
        """Append and return the rows not already in the table. ``df`` must be deduplicated."""
        df = materialize(df, self.name)
        existing_df = self.read(draft, collect_partition_names(self.with_part(df)))
        new_df = materialize(
            null_safe_join(df, existing_df, df.columns, "left_anti"), self.name
        )
        self._write(draft, new_df, ())
        return new_df

    def upsert(
        self, draft: Draft, keys: DataFrame, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Replace the rows that match ``keys`` with the result of applying ``merge_fn`` to them.

        Only partitions with matching rows are rewritten; the others are appended to.
        """
        matched_df = materialize(self.lookup(draft, keys), self.name)
        matched_keys = self.with_part(matched_df).select(*keys.columns)
        matched_partitions = collect_partition_names(matched_keys)
        existing_df = self.with_part(self.read(draft, matched_partitions))
        unchanged_df = null_safe_join(
            existing_df, matched_keys.distinct(), keys.columns, "left_anti"
        ).drop(PARTITION_COLUMN)
        self._write(
            draft,
            unchanged_df.unionByName(
                merge_fn(matched_df).select(*unchanged_df.columns)
            ),
            matched_partitions,
        )

    def put(self, draft: Draft, keys: DataFrame, df: DataFrame) -> None:
        """Replace the rows that match ``keys`` with ``df``, deleting keys absent from ``df``."""
        self.upsert(draft, keys, lambda matched_df: df)

    def _write(self, draft: Draft, df: DataFrame, replaced: Sequence[str]) -> None:
        conformed_df = df.to(StructType.fromDDL(self.schema))
        rebalanced_df = self.with_part(conformed_df).hint("rebalance", PARTITION_COLUMN)
        draft.add_by(self.name, PARTITION_COLUMN, rebalanced_df, replaced)
        draft.notes[self._buckets_note] = self.buckets


def collect_partition_names(df: DataFrame) -> list[str]:
    """Collect the distinct partition names in ``df``: at most one per month and bucket."""
    return [
        row[PARTITION_COLUMN]
        for row in df.select(PARTITION_COLUMN).distinct().collect()
    ]
