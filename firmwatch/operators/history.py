"""Slowly changing dimension (SCD Type 2) history built from a series of full snapshots.

A history has one row per version of a key: its fields, ``effective_from``, ``effective_to`` (both
inclusive), ``is_deleted`` and the ``load_ts`` of the snapshot that opened it.

* A new, changed or reappearing key opens a live version.
* A live key missing from a snapshot opens one tombstone, which keeps its last field values.
* A version ends one second before the key's next one; the last one ends at ``OPEN_END``.
* Rows with a null key are rejected and identical rows are deduplicated. A key with differing rows
  in one snapshot is in conflict, and that snapshot neither updates nor deletes it.

Any number of snapshots is merged in one pass. Each is first reduced to one observation per key
(see ``sightings``) using map-side partial aggregation, so a key's window holds at most one row per
load, however many rows the key had.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    get,
    inline,
    isnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from firmwatch.functions.times import (
    OPEN_END,
    seconds_interval,
    timestamp,
    timestamp_sql,
    timestamp_array,
)
from firmwatch.operators.skew import allow_skew_split

VALIDITY_COLUMNS = ("effective_from", "effective_to", "is_deleted")

# Which versions of a key are closed when it is missing from a snapshot; see ``scd2_apply``.
DeleteScope = Literal["open", "all_versions"]


@dataclass(frozen=True)
class TrackingConfig:
    """The key and tracked fields of an SCD2 history.

    ``first_start`` backdates the versions of the first load, so that older facts join to them.
    """

    key: str
    fields: tuple[str, ...]
    first_start: datetime | None = None

    @property
    def columns(self) -> list[str]:
        """The version columns exposed to readers."""
        return [self.key, *self.fields, *VALIDITY_COLUMNS]

    @property
    def state(self) -> Column:
        """All tracked fields as a single struct."""
        return expr(f"struct({', '.join(f'`{field}`' for field in self.fields)})")


def row_differs(left: Column, right: Column) -> Column:
    """Return whether two states differ in any field, using null-safe comparison."""
    return ~left.eqNullSafe(right)


def is_open() -> Column:
    """Return whether a version is the latest for its key, including tombstones."""
    return col("effective_to") == timestamp(OPEN_END)


def as_of(versions: DataFrame, as_of_ts: datetime | Column) -> DataFrame:
    """Return the live versions, or plain intervals, that are effective at ``as_of_ts``."""
    as_of_col = as_of_ts if isinstance(as_of_ts, Column) else timestamp(as_of_ts)
    is_effective = as_of_col.between(col("effective_from"), col("effective_to"))
    return live(versions).filter(is_effective)


def live(versions: DataFrame) -> DataFrame:
    """Filter out tombstones, or return all rows if there is no ``is_deleted`` column."""
    return (
        versions.filter("is_deleted = 0")
        if "is_deleted" in versions.columns
        else versions
    )


def sightings(snapshots: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Deduplicate to one row per key and ``load_ts``; ``state`` is null if the rows conflict."""
    return (
        snapshots.filter(f"`{tracking.key}` IS NOT NULL")
        .select(tracking.key, "load_ts", tracking.state.alias("state"))
        .groupBy(tracking.key, "load_ts")
        .agg(expr("IF(min(state) <=> max(state), min(state), NULL) AS state"))
    )


def rejected_rows(snapshots: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Return the distinct null-key and conflicting rows, with ``row_count`` and ``problem``.

    Duplicate keys are rare, so only their rows are compared: a distinct row is in conflict if it
    does not account for all rows of its key.
    """
    df = snapshots.select(tracking.key, *tracking.fields, "load_ts")
    group_keys = [tracking.key, "load_ts"]
    row_count = expr("count(*) AS row_count")
    key_counts = df.groupBy(*group_keys).agg(expr("count(*) AS _rows_of_key"))
    conflicts = (
        allow_skew_split(
            df.join(allow_skew_split(key_counts.filter("_rows_of_key > 1")), group_keys)
        )
        .groupBy(*df.columns, "_rows_of_key")
        .agg(row_count)
        .filter("row_count < _rows_of_key")
        .select(*df.columns, "row_count", lit("conflict").alias("problem"))
    )
    null_key_rows = df.filter(isnull(tracking.key)).groupBy(*df.columns).agg(row_count)
    return conflicts.unionByName(null_key_rows.withColumn("problem", lit("null_key")))


def next_versions(
    open_versions: DataFrame | None,
    observations: DataFrame,
    load_times: Sequence[datetime],
    tracking: TrackingConfig,
) -> DataFrame:
    """Merge new loads into the open versions, returning those versions and all new ones.

    ``observations`` is the output of ``sightings`` for the loads; a null state means that the key
    was present but is left unchanged. ``load_times`` must be sorted and later than all previously
    merged loads. They are passed separately because an empty snapshot produces no rows.
    ``open_versions`` is ``None`` for the initial load.
    """
    key = tracking.key
    load_window = Window.partitionBy(key).orderBy("load_ts")
    events = _add_deletion_events(
        _prepend_stored_versions(observations, open_versions, tracking), load_times, key
    ).withColumns(
        {
            "last_state": lag("state").over(load_window),
            "was_live": lag("is_deleted").over(load_window).eqNullSafe(0),
        }
    )
    opens_version = when(col("is_deleted") == 1, col("was_live")).otherwise(
        ~col("was_live") | row_differs(col("state"), col("last_state"))
    )
    start = col("load_ts")
    if open_versions is None and load_times and tracking.first_start is not None:
        is_first_load = start == timestamp(load_times[0])
        start = when(is_first_load, timestamp(tracking.first_start)).otherwise(start)
    end = coalesce(
        lead("effective_from").over(load_window) - seconds_interval(1),
        timestamp(OPEN_END),
    )
    return (
        events.filter(col("stored_from").isNotNull() | opens_version)
        .withColumns(
            {
                "state": coalesce("state", "last_state"),
                "effective_from": coalesce("stored_from", start),
            }
        )
        .withColumn("effective_to", end)
        .select(key, "state.*", *VALIDITY_COLUMNS, "load_ts")
    )


def _prepend_stored_versions(
    observations: DataFrame, stored: DataFrame | None, tracking: TrackingConfig
) -> DataFrame:
    """Union the observations with each key's stored version, its only row with ``stored_from``."""
    events = observations.withColumns(
        {"is_deleted": lit(0), "stored_from": timestamp(None)}
    )
    if stored is None:
        return events
    stored_events = stored.withColumns(
        {"state": tracking.state, "stored_from": col("effective_from")}
    )
    return events.unionByName(stored_events.select(*events.columns))


def _add_deletion_events(
    events: DataFrame, load_times: Sequence[datetime], key: str
) -> DataFrame:
    """Add a deletion at each load where a key goes missing, then drop null-state observations."""
    load_array = timestamp_array(load_times)
    # A stored version's load is not in the array, so its position is 0 and the first load is next.
    next_load = get(load_array, array_position(load_array, col("load_ts")).cast("int"))
    next_seen = lead("load_ts").over(Window.partitionBy(key).orderBy("load_ts"))
    return (
        events.withColumns({"next_load": next_load, "next_seen": next_seen})
        .selectExpr(
            "*",
            "explode(IF(next_seen <=> next_load, array(false), array(false, true))) AS absent",
        )
        .filter("absent OR state IS NOT NULL")
        .selectExpr(
            f"`{key}`",
            "IF(absent, next_load, load_ts) AS load_ts",
            "IF(absent, NULL, state) AS state",
            "IF(absent, 1, is_deleted) AS is_deleted",
            "IF(absent, NULL, stored_from) AS stored_from",
        )
    )


def scd2_init(
    snapshots: DataFrame, load_times: Sequence[datetime], tracking: TrackingConfig
) -> DataFrame:
    """Build the initial history from snapshots identified by ``load_ts``."""
    return next_versions(None, sightings(snapshots, tracking), load_times, tracking)


def scd2_apply(
    history: DataFrame,
    snapshot: DataFrame,
    load_ts: datetime,
    tracking: TrackingConfig,
    delete_scope: DeleteScope = "open",
) -> DataFrame:
    """Merge one snapshot and return the full history. Closed versions are not shuffled.

    ``delete_scope="all_versions"`` matches warehouses that close *every* version of a missing key
    just before the load and copy each as a tombstone, which makes its intervals overlap.
    """
    observations = sightings(
        snapshot.withColumn("load_ts", timestamp(load_ts)), tracking
    )

    def merge_snapshot(versions: DataFrame) -> DataFrame:
        updated = next_versions(
            versions.filter(is_open()), observations, [load_ts], tracking
        )
        return versions.filter(~is_open()).unionByName(updated)

    if delete_scope == "open":
        return merge_snapshot(history)
    if delete_scope != "all_versions":
        raise ValueError(f"unknown delete_scope {delete_scope!r}")
    missing = history.join(observations, tracking.key, "left_anti")
    closed = missing.withColumn(
        "effective_to", timestamp(load_ts) - seconds_interval(1)
    )
    tombstones = missing.withColumns(
        {
            "effective_from": timestamp(load_ts),
            "effective_to": timestamp(OPEN_END),
            "is_deleted": lit(1),
            "load_ts": timestamp(load_ts),
        }
    )
    present = history.join(observations, tracking.key, "left_semi")
    return merge_snapshot(present).unionByName(closed).unionByName(tombstones)


def scd2_classify(
    history: DataFrame, snapshot: DataFrame, tracking: TrackingConfig
) -> DataFrame:
    """Classify each key by the ``change`` that applying the snapshot would make.

    Keys in the snapshot are ``conflict``, ``new``, ``returned``, ``changed`` or ``same``. The
    others are ``gone``, or ``absent`` if they already have a tombstone.
    """
    key = tracking.key
    stored = history.filter(is_open()).select(
        key, tracking.state.alias("stored"), "is_deleted"
    )
    in_snapshot = col("load_ts").isNotNull()
    was_deleted = col("is_deleted") == 1
    change_type = (
        when(~in_snapshot, when(was_deleted, "absent").otherwise("gone"))
        .when(col("state").isNull(), "conflict")
        .when(was_deleted.isNull(), "new")
        .when(was_deleted, "returned")
        .when(row_differs(col("state"), col("stored")), "changed")
        .otherwise("same")
    )
    joined = sightings(snapshot, tracking).join(stored, key, "full")
    return joined.select(key, change_type.alias("change"))


def known_at_sql(as_of_ts: datetime) -> tuple[str, str]:
    """Return SQL for a filter on versions loaded by ``as_of_ts`` and for their end at that time."""
    cutoff = timestamp_sql(as_of_ts)
    open_end = timestamp_sql(OPEN_END)
    return (
        f"load_ts <= {cutoff}",
        f"IF(effective_to >= {cutoff}, {open_end}, effective_to)",
    )


def rollback_history(history: DataFrame, load_ts: datetime) -> DataFrame:
    """Return the history with the load at ``load_ts`` and all later loads rolled back."""
    filter_sql, end_sql = known_at_sql(load_ts - timedelta(seconds=1))
    return history.filter(filter_sql).withColumn("effective_to", expr(end_sql))


def reconstruct_snapshot_rows(
    history: DataFrame,
    rejected: DataFrame,
    load_times: Sequence[datetime],
    tracking: TrackingConfig,
) -> DataFrame:
    """Reconstruct the observations of merged loads from the history and its ``rejected_rows``.

    A non-conflicting key was in a snapshot if and only if a live version covers its load time.
    """
    key = tracking.key
    load_array = timestamp_array(load_times)
    conflicts = (
        rejected.filter(array_contains(load_array, col("load_ts")))
        .filter("problem = 'conflict'")
        .select(key, "load_ts")
        .distinct()
    )
    covered_loads = F.filter(
        load_array, lambda ts: ts.between(col("load_ts"), col("effective_to"))
    )
    observations = live(history).select(
        key, explode(covered_loads).alias("load_ts"), tracking.state.alias("state")
    )
    return observations.join(conflicts, [key, "load_ts"], "left_anti").unionByName(
        conflicts, allowMissingColumns=True
    )


def with_previous_version(
    history: DataFrame, key: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Add the change type as ``step`` and the preceding version's ``fields`` as ``previous``.

    The change type is ``new``, ``changed``, ``gone`` or ``returned``.
    """
    version_window = Window.partitionBy(key).orderBy("effective_from")
    change_type = """CASE WHEN previous IS NULL THEN 'new'
                   WHEN is_deleted = 1 THEN 'gone'
                   WHEN previous.is_deleted = 1 THEN 'returned'
                   ELSE 'changed' END AS step"""
    previous = lag(struct("is_deleted", *fields)).over(version_window)
    return history.withColumn("previous", previous).selectExpr("*", change_type)


def field_changes(history: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Return one row per field that changed between consecutive live versions.

    A tombstone carries the last live values forward, so the preceding version always has them.
    """
    field_diffs = [
        struct(
            lit(field).alias("field"),
            col("previous")[field].cast("string").alias("old_value"),
            col(field).cast("string").alias("new_value"),
        )
        for field in tracking.fields
    ]
    return (
        with_previous_version(history, tracking.key, tracking.fields)
        .filter("step IN ('changed', 'returned')")
        .select(
            tracking.key,
            expr("effective_from AS changed_at"),
            inline(array(*field_diffs)),
            expr("step = 'returned' AS after_absence"),
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )
