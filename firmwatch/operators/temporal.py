"""Temporal joins. Each has an equi-join key, so Spark never falls back to a nested loop join."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, floor, sequence, struct

from firmwatch.functions.times import day_number, days_interval
from firmwatch.operators.history import live
from firmwatch.operators.intervals import INTERVAL_COLUMNS, time_ordering
from firmwatch.operators.skew import (
    GREATEST,
    with_running_aggregate,
    allow_skew_split,
    skew_safe_join,
)

# Up to this many intervals per key, testing each of them is cheaper than sorting the facts.
MAX_INTERVALS_TO_SCAN = 256

SLOT = "_slot"


def _equi_join_condition(keys: Sequence[str], left: str, right: str) -> Column:
    return expr(" AND ".join(f"{left}.`{key}` = {right}.`{key}`" for key in keys))


def valid_time_join(
    facts: DataFrame,
    versions: DataFrame,
    on: Sequence[str],
    at: str,
    take: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each fact to the live version valid at its time ``at``, adding the ``take`` columns.

    A fact is tested against all versions of its key, and a history has at most one per load.
    If the number of intervals per key is unbounded, use ``IntervalLookup``.
    """
    is_valid = expr(
        f"fact.`{at}` BETWEEN version.effective_from AND version.effective_to"
    )
    join_condition = _equi_join_condition(on, "fact", "version") & is_valid
    joined = facts.alias("fact").join(
        live(versions).alias("version"), join_condition, how
    )
    return joined.selectExpr("fact.*", *(f"version.`{column}`" for column in take))


def sorted_interval_join(
    facts: DataFrame,
    intervals: DataFrame,
    on: Sequence[str],
    at: str,
    take: Sequence[str],
) -> DataFrame:
    """Compute a left ``valid_time_join`` without comparing each fact to every interval of its key.

    The distinct fact timestamps are sorted together with the interval starts, and each timestamp
    is matched to the most recently started interval. The intervals must not overlap.
    """
    fact_times = facts.select(*on, at)
    interval_starts = intervals.select(
        *on,
        col("effective_from").alias(at),
        struct(*INTERVAL_COLUMNS, *take).alias("_started"),
    )
    timeline = (
        fact_times.unionByName(interval_starts, allowMissingColumns=True)
        .dropna(subset=[*on, at])
        .groupBy(*on, at)
        .agg(expr("max(_started) AS _started"), expr("any(_started IS NULL) AS _asked"))
    )
    matches = (
        with_running_aggregate(
            timeline,
            time_ordering(on, at),
            "_last",
            GREATEST,
            col("_started"),
            with_current=True,
        )
        .filter(f"_asked AND `{at}` <= _last.effective_to")
        .select(*on, at, *(f"_last.{column}" for column in take))
    )
    return facts.join(allow_skew_split(matches), [*on, at], "left").select(
        *facts.columns, *take
    )


class IntervalLookup:
    """A point-in-time lookup over materialized, non-overlapping intervals, any number per key."""

    def __init__(self, intervals: DataFrame, on: Sequence[str]) -> None:
        self.intervals = intervals
        self.on = on
        skewed_keys = (
            intervals.groupBy(*on).count().filter(col("count") > MAX_INTERVALS_TO_SCAN)
        )
        self.has_crowded_key = not skewed_keys.isEmpty()

    def attach(self, facts: DataFrame, at: str, take: Sequence[str]) -> DataFrame:
        """Add the ``take`` columns of the interval containing each fact's time, or null if none."""
        if self.has_crowded_key:
            return sorted_interval_join(facts, self.intervals, self.on, at, take)
        return valid_time_join(facts, self.intervals, self.on, at, take, "left")


def overlap_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    take: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Intersect each left interval with each overlapping right interval of the same key.

    In a left join, an unmatched interval keeps its original bounds.
    """
    overlaps = expr(
        "a.effective_from <= b.effective_to AND b.effective_from <= a.effective_to"
    )
    joined = left.alias("a").join(
        right.alias("b"), _equi_join_condition(on, "a", "b") & overlaps, how
    )
    return joined.selectExpr(
        *(f"a.`{column}`" for column in left.columns if column not in INTERVAL_COLUMNS),
        *(f"b.`{column}`" for column in take),
        "greatest(a.effective_from, b.effective_from) AS effective_from",
        "least(a.effective_to, b.effective_to) AS effective_to",
    )


def prior_period_join(
    current: DataFrame,
    prior: DataFrame,
    on: Sequence[str],
    at: str,
    take: Mapping[str, str],
    gap_days: tuple[int, int],
    *,
    repeats_matter: bool = True,
    with_slot: bool = False,
) -> DataFrame:
    """Left join each current row to the rows with the same key from one period earlier.

    The gap must be strictly between the two ``gap_days``, including time of day. ``take`` maps
    columns of the prior row to their output names; they are null for unmatched rows. Rows are
    joined on the key and a time bucket of a few weeks, which avoids a full self-join of a long
    series, and skewed buckets are salted by ``skew_safe_join``. Unless ``repeats_matter`` is set,
    prior rows are deduplicated on their key, time and ``take`` columns. ``with_slot`` keeps the
    time bucket column ``SLOT``: grouping by it and the key needs no further shuffle.
    """
    min_gap, max_gap = gap_days
    bucket_days = 4 * (max_gap - min_gap)

    def time_bucket(offset_days: int) -> Column:
        return floor((day_number(at) + offset_days) / bucket_days)

    bucketed_prior = prior.select(
        *on,
        *(col(column).alias(name) for column, name in take.items()),
        col(at).alias("_then"),
        explode(sequence(time_bucket(min_gap), time_bucket(max_gap))).alias(SLOT),
    )
    current_ts, prior_ts = col(at), col("_then")
    is_gap_in_range = (current_ts > prior_ts + days_interval(min_gap)) & (
        current_ts < prior_ts + days_interval(max_gap)
    )

    def join_prior_rows(
        left: DataFrame, right: DataFrame, keys: list[str]
    ) -> DataFrame:
        candidates = right if repeats_matter else allow_skew_split(right.distinct())
        join_condition = _equi_join_condition(keys, "now", "before") & is_gap_in_range
        joined = left.alias("now").join(
            candidates.alias("before"), join_condition, "left"
        )
        return joined.selectExpr("now.*", *take.values(), "_then")

    bucketed_current = current.withColumn(SLOT, time_bucket(0))
    pairs = skew_safe_join(
        bucketed_current, bucketed_prior, [*on, SLOT], join_prior_rows, "_then"
    ).drop("_then")
    return pairs if with_slot else pairs.drop(SLOT)
