"""SCD Type 2 history tables in the warehouse.

A history's ``closed`` partition is append-only. The latest version of each key is in ``open``,
which for a register is about the size of one snapshot and is rewritten by every merge. The report
gains keys every month, so it has one open partition per month, and a merge rewrites only those
that changed. Rejected rows are appended to ``quarantine/<history>`` with their counts.
"""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, greatest, lit
from pyspark.sql.types import StructType

from firmwatch.concurrency import run_in_parallel
from firmwatch.functions.times import OPEN_END, timestamp, timestamp_sql
from firmwatch.jobs.marks import METADATA_TABLE, advance_watermarks, compute_watermark
from firmwatch.operators.history import (
    DeleteScope,
    is_open,
    known_at_sql,
    next_versions,
    reconstruct_snapshot_rows,
    rejected_rows,
    rollback_history,
    scd2_apply,
    sightings,
)
from firmwatch.operators.skew import compute_with_hot_key_isolation
from firmwatch.plans.registers import History
from firmwatch.plans.runs import Runs
from firmwatch.sources.schemas import Field
from firmwatch.sources.source import filter_loaded_at
from firmwatch.storage.parts import month_partition_sql
from firmwatch.storage.scratch import materialize
from firmwatch.storage.warehouse import Draft, Edition, empty_table

OPEN, CLOSED = "open", "closed"
_PARTITION_COLUMN = "part"


def quarantine_table_name(history: History) -> str:
    """Return the name of the table that holds a history's rejected rows."""
    return f"quarantine/{history.name}"


def get_merged_loads(edition: Edition, history: History) -> list[datetime]:
    """Return the timestamps of the loads merged into a history, in order."""
    return edition.noted_times(history.name)


def read_history(
    edition: Edition, history: History, parts: Collection[str] | None = None
) -> DataFrame:
    """Read the stored versions, or return an empty DataFrame if the history does not exist yet."""
    if history.name in edition.tables:
        return edition.read(history.name, parts)
    return empty_table(edition.spark, StructType.fromDDL(history.schema))


def _list_open_partitions(edition: Edition, history: History) -> list[str]:
    return [
        partition for partition in edition.parts(history.name) if partition != CLOSED
    ]


def open_versions(edition: Edition, history: History) -> DataFrame:
    """Read the latest stored version of each key."""
    return read_history(edition, history, _list_open_partitions(edition, history))


def _partition_sql(history: History, end_sql: str = "effective_to") -> str:
    month_suffix = (
        f" || '-' || {month_partition_sql(history.month_of)}"
        if history.month_of
        else ""
    )
    return (
        f"IF({end_sql} = {timestamp_sql(OPEN_END)}, '{OPEN}'{month_suffix}, '{CLOSED}')"
    )


def _with_partition_column(versions: DataFrame, history: History) -> DataFrame:
    return versions.withColumn(_PARTITION_COLUMN, expr(_partition_sql(history)))


def replace_history(draft: Draft, history: History, versions: DataFrame) -> None:
    """Overwrite the entire history with ``versions``."""
    all_partitions = [CLOSED, *_list_open_partitions(draft, history)]
    draft.add_by(
        history.name,
        _PARTITION_COLUMN,
        _with_partition_column(versions, history),
        all_partitions,
    )


def restrict_history_as_of(draft: Draft, history: History, until: datetime) -> None:
    """Restrict a history and its quarantine table to their state as of load time ``until``."""
    if max(get_merged_loads(draft, history), default=until) > until:
        filter_sql, end_sql = known_at_sql(until)
        draft.narrow(
            history.name,
            filter_sql,
            {
                "effective_to": end_sql,
                _PARTITION_COLUMN: _partition_sql(history, end_sql),
            },
        )
        draft.narrow(quarantine_table_name(history), filter_sql)
        draft.forget_times(history.name, after=until)


def _get_unmerged_loads(
    edition: Edition, history: History, loads: Sequence[datetime]
) -> list[datetime]:
    """Return the unmerged loads, raising ``ValueError`` if any predates the latest merged load."""
    merged_loads = get_merged_loads(edition, history)
    new_loads = sorted(set(loads) - set(merged_loads))
    if merged_loads and new_loads and new_loads[0] < merged_loads[-1]:
        raise ValueError(
            f"{history.name} is already at {merged_loads[-1]}; merge {new_loads[0]} as a late snapshot"
        )
    return new_loads


def _store_versions(
    draft: Draft,
    history: History,
    versions: DataFrame,
    replaced_partitions: Collection[str],
    source_df: DataFrame,
    loads: Sequence[datetime],
) -> None:
    partitioned = _with_partition_column(versions, history)
    if history.month_of:
        # Without rebalancing, every task would write a small file for every month.
        partitioned = partitioned.hint("rebalance", _PARTITION_COLUMN)
    _write(
        draft,
        history,
        partitioned,
        replaced_partitions,
        rejected_rows(source_df, history.tracking),
        loads,
    )


def _write(
    draft: Draft,
    history: History,
    partitioned: DataFrame,
    replaced_partitions: Collection[str],
    rejected: DataFrame,
    loads: Sequence[datetime],
) -> None:
    run_in_parallel(
        draft.spark,
        partial(
            draft.add_by,
            history.name,
            _PARTITION_COLUMN,
            partitioned,
            replaced_partitions,
        ),
        partial(draft.append, quarantine_table_name(history), rejected),
    )
    draft.note_times(history.name, loads)


def _find_changed_partitions(
    history: History, versions: DataFrame, loads: Sequence[datetime]
) -> tuple[DataFrame, list[str]]:
    """Return the versions to write and the names of the open partitions changed by ``loads``."""
    # Materializing the unchanged versions too costs far fewer bytes than recovering them by a join.
    merged = _with_partition_column(materialize(versions, "versions"), history)
    newly_opened = merged.filter(is_open() & (col("load_ts") >= timestamp(loads[0])))
    partitions = [
        partition
        for (partition,) in newly_opened.select(_PARTITION_COLUMN).distinct().collect()
    ]
    return (
        merged.filter(col(_PARTITION_COLUMN).isin(CLOSED, *partitions)).drop(
            _PARTITION_COLUMN
        ),
        partitions,
    )


def merge_observations(
    draft: Draft,
    history: History,
    observations: DataFrame,
    source_df: DataFrame,
    loads: Sequence[datetime],
) -> None:
    """Merge observations from new ``loads`` and quarantine the rejected rows of ``source_df``."""
    existing = (
        open_versions(draft, history) if get_merged_loads(draft, history) else None
    )
    versions = next_versions(existing, observations, loads, history.tracking)
    replaced_partitions = [OPEN]
    if history.month_of and existing is not None:
        versions, replaced_partitions = _find_changed_partitions(
            history, versions, loads
        )
    _store_versions(draft, history, versions, replaced_partitions, source_df, loads)


def merge_runs(
    draft: Draft, history: History, source_df: DataFrame, runs: Runs
) -> None:
    """Merge stored rows tagged with their runs, treating each of the new ``runs`` as a snapshot.

    Only keys that may change are shuffled. Versions of all other keys are copied between files.
    """
    tracking, loads = history.tracking, runs.times
    existing = (
        open_versions(draft, history) if get_merged_loads(draft, history) else None
    )
    may_change = runs.may_vary(source_df, existing, tracking)
    observations, duplicates = runs.sightings(
        materialize(source_df.filter(may_change), "rows"), tracking
    )
    if existing is None:
        versions = next_versions(None, observations, loads, tracking)
        replaced_partitions = [OPEN]
        unchanged = runs.first_versions(source_df.filter(~may_change), tracking)
    else:
        merged = next_versions(
            existing.filter(may_change), observations, loads, tracking
        )
        versions, replaced_partitions = _find_changed_partitions(history, merged, loads)
        unchanged = read_history(draft, history, replaced_partitions).filter(
            ~may_change
        )
    partitioned = _with_partition_column(versions.unionByName(unchanged), history)
    rejected = compute_with_hot_key_isolation(
        duplicates, tracking.key, partial(rejected_rows, tracking=tracking)
    )
    _write(draft, history, partitioned, replaced_partitions, rejected, loads)


def merge_snapshots(
    draft: Draft,
    history: History,
    snapshots: DataFrame,
    loads: Sequence[datetime],
    delete_scope: DeleteScope = "open",
) -> None:
    """Merge the full snapshots of ``loads`` in a single pass, skipping those already merged.

    With the legacy ``all_versions`` delete scope, each load rewrites the entire history instead.
    """
    loads = _get_unmerged_loads(draft, history, loads)
    if delete_scope != "open":
        if not get_merged_loads(draft, history):
            merge_snapshots(draft, history, snapshots, loads[:1])
        for load_ts in _get_unmerged_loads(draft, history, loads):
            snapshot = filter_loaded_at(snapshots, load_ts)
            existing = read_history(draft, history)
            versions = scd2_apply(
                existing, snapshot, load_ts, history.tracking, delete_scope
            )
            all_partitions = [CLOSED, *_list_open_partitions(draft, history)]
            _store_versions(
                draft, history, versions, all_partitions, snapshot, [load_ts]
            )
    elif loads:
        snapshots = snapshots.filter(col("load_ts").isin(*map(timestamp, loads)))
        merge_observations(
            draft, history, sightings(snapshots, history.tracking), snapshots, loads
        )


def merge_delta(
    draft: Draft, history: History, delta: DataFrame, keys: DataFrame, load_ts: datetime
) -> None:
    """Merge an incremental load of changed rows plus a full key list, and advance the watermark.

    Keys missing from ``keys`` are marked deleted. Listed keys absent from ``delta`` are unchanged.
    """
    if not _get_unmerged_loads(draft, history, [load_ts]):
        return
    tracking = history.tracking
    delta = delta.withColumn("load_ts", timestamp(load_ts))
    active_keys = keys.select(tracking.key).dropna().distinct()
    observations = active_keys.join(sightings(delta, tracking), tracking.key, "left")
    observations = observations.withColumn("load_ts", timestamp(load_ts))
    merge_observations(draft, history, observations, delta, [load_ts])
    update_history_watermarks(draft, [history])


def merge_late_snapshot(
    draft: Draft, history: History, snapshot: DataFrame, load_ts: datetime
) -> None:
    """Merge a late-arriving snapshot as if it had arrived in order.

    The history is rolled back to before the snapshot. Later loads are reconstructed from the
    history and its quarantine table and replayed, so their original snapshots are not needed.
    """
    merged_loads = get_merged_loads(draft, history)
    tracking = history.tracking
    snapshot = snapshot.withColumn("load_ts", timestamp(load_ts))
    later_loads = [load for load in merged_loads if load > load_ts]
    if load_ts in merged_loads or not later_loads:
        merge_snapshots(draft, history, snapshot, [load_ts])
        return
    existing = read_history(draft, history)
    rejected = draft.read(quarantine_table_name(history))
    observations = sightings(snapshot, tracking).unionByName(
        reconstruct_snapshot_rows(existing, rejected, later_loads, tracking)
    )
    rolled_back = rollback_history(existing, load_ts)
    initial_versions = (
        rolled_back.filter(is_open()) if merged_loads[0] < load_ts else None
    )
    replayed = next_versions(
        initial_versions, observations, [load_ts, *later_loads], tracking
    )
    versions = replayed.unionByName(rolled_back.filter(~is_open()))
    _store_versions(
        draft,
        history,
        versions,
        [CLOSED, *_list_open_partitions(draft, history)],
        snapshot,
        [load_ts],
    )


def add_field(draft: Draft, history: History, field: Field) -> None:
    """Add a tracked field to a stored history's schema. It reads as null in existing versions."""
    for table in {history.name, quarantine_table_name(history)}.intersection(
        draft.tables
    ):
        draft.add_column(table, field.name, field.data_type)


def update_history_watermarks(draft: Draft, histories: Sequence[History]) -> None:
    """Advance each history's watermark to its maximum ``effective_from``.

    Versions from the initial load are backdated, so that load's timestamp is the lower bound.
    """

    def compute_history_watermark(history: History) -> DataFrame:
        first_load = min(get_merged_loads(draft, history), default=None)
        return compute_watermark(
            open_versions(draft, history), "effective_from", first_load
        )

    advance_watermarks(
        draft,
        {history.name: compute_history_watermark(history) for history in histories},
    )


def compute_watermarks_per_run(
    draft: Draft, histories: Sequence[History], runs: Runs, lower_bound: datetime
) -> DataFrame:
    """Return the state of the metadata table after each of the ``runs``, keyed by ``run_no``."""
    read_versions = open_versions if runs.is_single else read_history
    watermark = greatest("effective_from", timestamp(lower_bound)).alias("mark")
    version_watermarks = [
        read_versions(draft, history).select(
            lit(history.name).alias("name"), watermark, "load_ts"
        )
        for history in histories
    ]
    names = explode(lit([history.name for history in histories])).alias("name")
    baseline = draft.spark.range(1, numPartitions=1).select(
        names, timestamp(lower_bound).alias("mark")
    )
    if METADATA_TABLE in draft.tables:
        baseline = baseline.unionByName(draft.read(METADATA_TABLE))
    candidates = reduce(
        DataFrame.union,
        version_watermarks,
        baseline.withColumn("load_ts", timestamp(lower_bound)),
    )
    per_run = runs.copy_per_run(runs.of_growing(candidates))
    return per_run.groupBy("run_no", "name").agg(F.max("mark").alias("mark"))


def summarize_histories(edition: Edition, histories: Sequence[History]) -> DataFrame:
    """Count each history's versions, open live versions and open tombstones, with its watermark."""
    counts = reduce(
        DataFrame.unionByName,
        (
            read_history(edition, history).agg(
                lit(history.name).alias("history"),
                expr("count(*) AS versions"),
                count_if(is_open() & expr("is_deleted = 0")).alias("open_live"),
                count_if(is_open() & expr("is_deleted = 1")).alias("open_tombstones"),
            )
            for history in histories
        ),
    )
    if METADATA_TABLE not in edition.tables:
        return counts.withColumn("mark", timestamp(None))
    watermarks = edition.read(METADATA_TABLE).withColumnRenamed("name", "history")
    return counts.join(watermarks, "history", "left")
