"""Repair a history table written with the legacy delete rule, using only its own rows.

That rule extends every version of a missing key to the load in which it disappeared, and copies
each as a tombstone. Start timestamps are unaffected, so the correct ends can be derived from them.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lag, lead, when

from firmwatch.functions.times import OPEN_END, seconds_interval, timestamp
from firmwatch.jobs.histories import read_history, replace_history
from firmwatch.operators.history import TrackingConfig
from firmwatch.operators.intervals import audit_intervals
from firmwatch.plans.registers import History
from firmwatch.storage.warehouse import Edition, Warehouse


def repair_log_table_name(history: History) -> str:
    """Return the name of the table that logs each version retained by the latest repair."""
    return f"repairs/{history.name}"


def dropped_rows_table_name(history: History) -> str:
    """Return the name of the table that archives rows removed from a history by repairs."""
    return f"dropped/{history.name}"


def repair_versions(versions_df: DataFrame, tracking: TrackingConfig) -> DataFrame:
    """Keep live versions and at most one tombstone after each, ending every version at the next.

    ``old_effective_to`` is a version's original end, and ``dropped_rows`` counts the other original
    rows that start within it. Duplicates are aggregated first, so each window partition holds
    about one row per load.
    """
    key = tracking.key
    version_window = Window.partitionBy(key).orderBy(
        "effective_from", desc("is_deleted")
    )
    live_state = when(col("is_deleted") == 0, tracking.state).alias("state")
    remaining_rows_window = version_window.rowsBetween(0, Window.unboundedFollowing)
    effective_to = coalesce(
        lead("effective_from").over(version_window) - seconds_interval(1),
        timestamp(OPEN_END),
    )
    dropped_count = (
        col("rows_left") - lead("rows_left", default=0).over(version_window) - 1
    )
    return (
        versions_df.groupBy(key, "effective_from", "is_deleted", live_state)
        .agg(
            expr("count(*) AS copies"),
            expr("max(effective_to) AS old_effective_to"),
            expr("min(load_ts) AS load_ts"),
        )
        .withColumn("state", coalesce("state", lag("state").over(version_window)))
        .withColumn("rows_left", F.sum("copies").over(remaining_rows_window))
        .filter("state IS NOT NULL")
        .withColumns({"effective_to": effective_to, "dropped_rows": dropped_count})
        .select("*", "state.*")
        .select(*tracking.columns, "load_ts", "old_effective_to", "dropped_rows")
    )


def repair_history(warehouse: Warehouse, history: History) -> Edition:
    """Repair and publish a history table so that further loads can be merged into it.

    Nothing is published unless every key has valid, non-overlapping intervals and exactly one
    open version.
    """
    draft = warehouse.draft()
    tracking = history.tracking
    original_df = read_history(draft, history)
    draft.replace(
        repair_log_table_name(history), repair_versions(original_df, tracking)
    )
    repaired_df = draft.read(repair_log_table_name(history))
    audit_df = audit_intervals(repaired_df, [tracking.key])
    if violation := audit_df.filter(
        "open_versions != 1 OR inverted > 0 OR overlapping_pairs > 0"
    ).first():
        raise ValueError(f"{history.name} cannot be repaired: {violation}")
    retained_originals_df = repaired_df.withColumn(
        "effective_to", col("old_effective_to")
    )
    draft.append(
        dropped_rows_table_name(history),
        original_df.exceptAll(retained_originals_df.select(*original_df.columns)),
    )
    replace_history(draft, history, repaired_df.select(*original_df.columns))
    return draft.publish()
