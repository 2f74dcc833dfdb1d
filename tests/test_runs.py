"""Rows tagged with a run bitmask behave like a separate copy for each run."""

from collections import Counter
from datetime import datetime
from itertools import product

from firmwatch.functions.times import OPEN_END
from firmwatch.operators.history import (
    TrackingConfig,
    next_versions,
    rejected_rows,
    scd2_init,
)
from firmwatch.operators.temporal import valid_time_join
from firmwatch.plans.runs import (
    RUN_TS_COLUMN,
    Runs,
    as_right_side,
    exclude_members_per_run,
)
from firmwatch.plans.supervision import report_history
from firmwatch.sources.source import LoadLog
from firmwatch.sql_specs import sql_spec
from tests.helpers import SECOND, bag
from tests.parity import assert_matches_sql


def day(day_of_month: int) -> datetime:
    return datetime(2022, 1, day_of_month)


FIRST = day(10)
SECOND_RUN = day(15)
THIRD = day(20)
THREE_RUNS = Runs((FIRST, SECOND_RUN, THIRD))


def test_fact_joins_history_as_of_its_run(spark):
    versions = spark.createDataFrame(
        [
            (1, "old", day(1), SECOND_RUN - SECOND, 0, FIRST),
            (1, "new", SECOND_RUN, THIRD - SECOND, 0, SECOND_RUN),
            (1, "new", THIRD, OPEN_END, 1, THIRD),
        ],
        "k int, v string, effective_from timestamp_ntz, effective_to timestamp_ntz, "
        "is_deleted int, load_ts timestamp_ntz",
    )
    expected = {
        (5, 9): None,
        (5, 10): "old",
        (17, 14): "old",
        (25, 15): "new",
        (25, 20): None,
    }
    facts = [(1, day(event_day), day(run_day)) for event_day, run_day in expected]
    runs = Runs(tuple(run_ts for *_, run_ts in facts))

    history_per_run = runs.copy_per_run(runs.of_history(versions))
    facts_df = spark.createDataFrame(
        facts, f"k int, t timestamp_ntz, {RUN_TS_COLUMN} timestamp_ntz"
    )
    joined = valid_time_join(
        facts_df, history_per_run, ["k", RUN_TS_COLUMN], "t", ["v"], "left"
    )
    assert bag(joined) == Counter(
        (*fact, value) for fact, value in zip(facts, expected.values())
    )


def test_distinct_sum_deduplicates_values_per_run(spark):
    rows = [(1, 5, 0b111), (1, 5, 0b110), (1, 7, 0b110), (1, -7, 0b100), (2, 0, 0b100)]
    df = spark.createDataFrame(rows, "k int, v int, runs bigint")
    totals = THREE_RUNS.distinct_sum(df, ["k"], "v")
    assert bag(totals) == Counter([(1, 5, 0b101), (1, 12, 0b010), (2, 0, 0b100)])


def test_left_join_yields_nulls_in_unmatched_runs(spark):
    left = spark.createDataFrame(
        [(1, 0b111), (2, 0b011), (3, 0b001)], "k int, runs bigint"
    )
    right_rows = [(1, "a", 0b010), (1, "b", 0b110), (3, "c", 0b100)]
    right = as_right_side(
        spark.createDataFrame(right_rows, "k int, v string, runs bigint")
    )
    result = THREE_RUNS.paired_or_alone(left.join(right, "k", "left"), ["v"])
    unmatched_rows = [(1, None, 0b001), (2, None, 0b011), (3, None, 0b001)]
    assert set(bag(result, "k", "v", "runs")) == {*right_rows[:2], *unmatched_rows}


def test_null_key_is_excluded_in_runs_with_any_member(spark):
    df = spark.createDataFrame(
        [(1, 0b111), (2, 0b001), (None, 0b111)], "k int, runs bigint"
    )
    members = spark.createDataFrame([(1, 0b010), (2, 0b001)], df.schema)
    assert bag(exclude_members_per_run(df, "k", members)) == Counter(
        [(1, 0b101), (None, 0b100)]
    )


def test_history_from_run_masks_matches_scd2_from_full_snapshots(spark):
    tracking = TrackingConfig("k", ("v",))
    run_times = THREE_RUNS.times
    keyed_masks = enumerate(product(range(8), repeat=3))
    rows = [
        (key, state, mask)
        for key, masks in keyed_masks
        for state, mask in zip("aab", masks)
        if mask
    ]
    df = spark.createDataFrame(rows, "k int, v string, runs bigint")
    snapshots = THREE_RUNS.copy_per_run(df).withColumnRenamed(RUN_TS_COLUMN, "load_ts")

    observations, duplicate_keys_df = THREE_RUNS.sightings(df, tracking)
    history = next_versions(None, observations, run_times, tracking)
    assert bag(history) == bag(scd2_init(snapshots, run_times, tracking))
    assert bag(rejected_rows(duplicate_keys_df, tracking)) == bag(
        rejected_rows(snapshots, tracking)
    )


def test_history_is_independent_of_runs_per_pass(spark, messy_dir, monkeypatch):
    monkeypatch.setattr("firmwatch.plans.runs.RUNS_PER_PASS", 3)
    history = report_history(LoadLog(spark, messy_dir)).drop("load_ts")
    assert_matches_sql(history, sql_spec("trigger_history"), messy_dir)
