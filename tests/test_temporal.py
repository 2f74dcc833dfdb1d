"""Interval operators and temporal joins match brute-force reference results."""

from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby, pairwise
from random import Random

import pytest

from firmwatch.functions.times import OPEN_END
from firmwatch.operators.intervals import (
    audit_intervals,
    intervals_from_snapshots,
    merge_intervals,
    compact_intervals,
)
from firmwatch.operators.temporal import (
    MAX_INTERVALS_TO_SCAN,
    IntervalLookup,
    prior_period_join,
)
from tests.helpers import SECOND, bag

START = datetime(2022, 1, 1)
INTERVAL_SCHEMA = "k int, effective_from timestamp_ntz, effective_to timestamp_ntz"


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def test_each_interval_ends_just_before_next_event(spark):
    randrange = Random(1).randrange
    events = [
        (randrange(3), hours_after_start(randrange(90)), randrange(2))
        for _ in range(300)
    ]
    expected = Counter()
    for key, key_events in groupby(sorted(events), lambda event: event[0]):
        for (_, start, value), next_event in pairwise([*key_events, None]):
            expected[
                key, start, value, next_event[1] - SECOND if next_event else OPEN_END
            ] += 1

    invalid_events = [(None, START, 0), (1, None, 0)]
    df = spark.createDataFrame(events + invalid_events, "k int, t timestamp_ntz, v int")
    intervals = intervals_from_snapshots(df, ["k"], "t", ["v"])
    assert bag(intervals, "k", "effective_from", "v", "effective_to") == expected


def test_intervals_merge_when_one_second_apart_but_not_two(spark):
    bounds = [(0, 9), (2, 3), (10, 12), (14, 15)]
    rows = [(1, START + start * SECOND, START + end * SECOND) for start, end in bounds]
    merged = merge_intervals(spark.createDataFrame(rows * 2, INTERVAL_SCHEMA), ["k"])
    assert bag(merged) == Counter([(1, START, START + 12 * SECOND), rows[-1]])


def test_compact_intervals_spans_days_and_treats_null_as_value(spark):
    values = [None, None, "a", "a", "a", None, "b"]
    rows = [
        (1, hours_after_start(15 * n), hours_after_start(15 * n + 15) - SECOND, v)
        for n, v in enumerate(values)
    ]
    compacted = compact_intervals(
        spark.createDataFrame(rows, f"{INTERVAL_SCHEMA}, v string"), ["k"], "v"
    )
    assert sorted(
        bag(compacted, "spell_no", "v", "previous", "intervals", "effective_from")
    ) == [
        (1, None, None, 2, hours_after_start(0)),
        (2, "a", None, 3, hours_after_start(30)),
        (3, None, "a", 1, hours_after_start(75)),
        (4, "b", None, 1, hours_after_start(90)),
    ]


def test_audit_intervals_counts_overlapping_pairs(spark):
    rng = Random(2)
    starts = rng.choices(range(100), k=200)
    bounds = [
        (hours_after_start(start), hours_after_start(start + rng.randrange(-2, 30)))
        for start in starts
    ]
    overlap_count = sum(
        max(a[0], b[0]) <= min(a[1], b[1]) for a, b in combinations(bounds, 2)
    )
    inverted_count = sum(end < start for start, end in bounds)

    intervals = spark.createDataFrame(
        [(1, *interval) for interval in bounds], INTERVAL_SCHEMA
    )
    assert bag(audit_intervals(intervals, ["k"])) == {
        (1, 200, 0, inverted_count, overlap_count): 1
    }


@pytest.mark.parametrize("count", [5, 2 * MAX_INTERVALS_TO_SCAN])
def test_interval_lookup_is_correct_below_and_above_scan_limit(spark, count):
    intervals = [
        (1, hours_after_start(3 * n), hours_after_start(3 * n + 1), n)
        for n in range(count)
    ]
    intervals.append((2, hours_after_start(1), OPEN_END, -1))
    facts = [
        (key, hours_after_start(n / 2))
        for key in (1, 1, 2, 3, None)
        for n in range(-2, 120)
    ]
    facts.append((1, None))
    expected = Counter(
        (
            key,
            ts,
            next(
                (
                    v
                    for k, start, end, v in intervals
                    if k == key and ts and start <= ts <= end
                ),
                None,
            ),
        )
        for key, ts in facts
    )

    lookup = IntervalLookup(
        spark.createDataFrame(intervals, f"{INTERVAL_SCHEMA}, v int"), ["k"]
    )
    result = lookup.attach(
        spark.createDataFrame(facts, "k int, t timestamp_ntz"), "t", ["v"]
    )
    assert lookup.has_crowded_key == (count > MAX_INTERVALS_TO_SCAN)
    assert bag(result) == expected


@pytest.mark.parametrize("crowd", [0, 90])
def test_prior_period_join_uses_exclusive_gap_bounds(spark, crowd):
    rows = [
        (key, hours_after_start(12 * n), n) for key in (1, None) for n in range(150)
    ]
    rows += [
        (2, START, 0),
        (2, hours_after_start(27 * 24) + SECOND, 1),
        (2, hours_after_start(32 * 24) - SECOND, 2),
    ]
    rows += [
        (3, hours_after_start(30 * 24 * month), n % 70)
        for month in (0, 1)
        for n in range(crowd)
    ]
    expected = Counter()
    for key, ts, value in rows:
        candidates = (
            (ts - prior_ts, prior_value)
            for k, prior_ts, prior_value in rows
            if key is not None and k == key
        )
        matches = [
            prior_value
            for gap, prior_value in candidates
            if timedelta(27) < gap < timedelta(32)
        ]
        expected.update(
            (key, ts, value, prior_value) for prior_value in matches or [None]
        )

    df = spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")
    assert (
        bag(prior_period_join(df, df, ["k"], "t", {"v": "was"}, (27, 32))) == expected
    )
