"""Validity intervals: ``effective_from`` to ``effective_to`` inclusive, at second precision."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from firmwatch.functions.times import (
    OPEN_END,
    day_number,
    seconds_interval,
    timestamp,
    timestamp_array,
)
from firmwatch.operators.history import is_open
from firmwatch.operators.skew import (
    GREATEST,
    LEAST,
    TOTAL,
    TiledOrdering,
    compute_with_hot_key_isolation,
    prevent_broadcast,
    with_running_aggregate,
    allow_skew_split,
)
from firmwatch.storage.scratch import materialize

INTERVAL_COLUMNS = ("effective_from", "effective_to")


def time_ordering(keys: Sequence[str], at: str) -> TiledOrdering:
    """Return an ordering tiled by day, for rows that are unique per key and second."""
    return TiledOrdering(keys, at, day_number(at))


def explode_at_timestamps(
    intervals: DataFrame, timestamps: Sequence[datetime], output_col: str
) -> DataFrame:
    """Explode each interval into one row per timestamp it contains, stored in ``output_col``."""
    exploded = intervals.withColumn(output_col, explode(timestamp_array(timestamps)))
    return exploded.filter(f"`{output_col}` BETWEEN effective_from AND effective_to")


def build_effective_intervals(
    events: DataFrame, keys: Sequence[str], at: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Return the interval in which each event is the latest for its key, with its ``tiebreakers``.

    Of the events with the same key and timestamp, only the greatest by ``tiebreakers`` takes
    effect, so the others are dropped. Events with a null key or timestamp are skipped.
    """
    deduplicated = (
        events.dropna(subset=[*keys, at])
        .groupBy(*keys, col(at).alias("effective_from"))
        .agg(F.max(struct(*tiebreakers)).alias("winner"))
    )
    # Most daily tiles hold a single event, so there are about as many tiles to join as events.
    deduplicated = prevent_broadcast(deduplicated)
    ordering = time_ordering(keys, "effective_from")
    with_next = with_running_aggregate(
        deduplicated, ordering, "next", LEAST, col("effective_from"), backwards=True
    )
    end = coalesce(col("next") - seconds_interval(1), timestamp(OPEN_END))
    return with_next.select(
        *keys, "winner.*", "effective_from", end.alias("effective_to")
    )


def intervals_from_snapshots(
    events: DataFrame, keys: Sequence[str], at: str, tiebreakers: Sequence[str]
) -> DataFrame:
    """Convert every event, including duplicates, to an interval lasting until the key's next event.

    An event superseded at its own timestamp ends one second before it starts. Rows are joined to
    their interval by row ID, so even a heavily duplicated event is spread across all tasks.
    """
    numbered = events.dropna(subset=[*keys, at]).withColumn(
        "_row", monotonically_increasing_id()
    )
    join_keys = [keys[-1], "_row"]
    superseded_end = col("effective_from") - seconds_interval(1)

    def add_interval_bounds(df: DataFrame) -> DataFrame:
        starts = df.withColumnRenamed(at, "effective_from")
        ends = build_effective_intervals(df, keys, at, [*tiebreakers, "_row"])
        return (
            starts.join(
                allow_skew_split(ends.select(*join_keys, "effective_to")),
                join_keys,
                "left",
            )
            .withColumn("effective_to", coalesce("effective_to", superseded_end))
            .select(*starts.drop("_row").columns, "effective_to")
        )

    return compute_with_hot_key_isolation(
        materialize(numbered, "events"), keys[-1], add_interval_bounds
    )


def merge_intervals(
    intervals: DataFrame, keys: Sequence[str], earliest: Sequence[str] = ()
) -> DataFrame:
    """Merge each key's overlapping or adjacent intervals into maximal contiguous periods.

    A period keeps the minimum of each column in ``earliest``. This is intended for intervals that
    start at load times: those with the same start are pre-aggregated, so the window holds at most
    one row per load.
    """
    min_aggs = [F.min(column).alias(column) for column in earliest]
    deduplicated = intervals.groupBy(*keys, "effective_from").agg(
        expr("max(effective_to) AS effective_to"), *min_aggs
    )
    window = Window.partitionBy(*keys).orderBy("effective_from")
    max_prior_end = F.max("effective_to").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    after_gap = col("effective_from") > max_prior_end + seconds_interval(1)
    return (
        deduplicated.withColumn("_after_gap", after_gap)
        .withColumn("_period", count_if("_after_gap").over(window))
        .groupBy(*keys, "_period")
        .agg(
            expr("min(effective_from) AS effective_from"),
            expr("max(effective_to) AS effective_to"),
            *min_aggs,
        )
        .drop("_period")
    )


def compact_intervals(
    intervals: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Compact each key's contiguous intervals into maximal runs with the same ``value``.

    Each run has a 1-based ``spell_no``, the ``previous`` value and its number of ``intervals``.
    """
    ordering = time_ordering(keys, "effective_from")
    with_previous = with_running_aggregate(
        intervals, ordering, "last", GREATEST, struct("effective_from", value)
    )
    flagged = with_previous.withColumn(
        "starts", expr(f"last IS NULL OR last.`{value}` IS DISTINCT FROM `{value}`")
    )
    start_flag = col("starts").cast("int")
    numbered = with_running_aggregate(
        flagged, ordering, "spell_no", TOTAL, start_flag, with_current=True
    )
    return numbered.groupBy(
        *keys, expr("CAST(spell_no AS INT) AS spell_no"), value
    ).agg(
        expr(f"max(IF(starts, last.`{value}`, NULL)) AS previous"),
        expr("min(effective_from) AS effective_from"),
        expr("max(effective_to) AS effective_to"),
        expr("count(*) AS intervals"),
    )


def audit_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``versions``, ``open_versions``, ``inverted`` and ``overlapping_pairs`` per key.

    Pairs are never enumerated. Two intervals are disjoint if and only if one ends before the other
    starts, so the overlap count is all pairs minus, for each start, the ends that precede it.
    """
    counts = intervals.groupBy(*keys).agg(
        expr("count(*) AS versions"),
        count_if(is_open()).alias("open_versions"),
        expr("count_if(effective_to < effective_from) AS inverted"),
    )
    endpoints = (
        intervals.filter("effective_from <= effective_to")
        .selectExpr(
            *keys, "stack(2, effective_from, 1, effective_to, 0) AS (moment, is_start)"
        )
        .groupBy(*keys, "moment")
        .agg(expr("sum(is_start) AS starts"), expr("sum(1 - is_start) AS ends"))
    )
    disjoint_counts = (
        with_running_aggregate(
            endpoints, time_ordering(keys, "moment"), "ended", TOTAL, col("ends")
        )
        .groupBy(*keys)
        .agg(expr("sum(CAST(starts AS DECIMAL(19)) * ended) AS apart"))
    )
    total_pairs = (
        "CAST(versions - inverted AS DECIMAL(19)) * (versions - inverted - 1) / 2"
    )
    return (
        counts.join(disjoint_counts, list(keys), "left")
        .selectExpr(
            "*",
            f"CAST({total_pairs} - coalesce(apart, 0) AS BIGINT) AS overlapping_pairs",
        )
        .drop("apart")
    )
