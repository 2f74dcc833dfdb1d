"""Test SCD2 histories against a load-by-load reference model for all key lifecycles over four loads."""

from collections import Counter
from datetime import datetime
from itertools import pairwise, product

import pytest

from firmwatch.functions.times import FIRST_LOAD_START, OPEN_END
from firmwatch.jobs import histories
from firmwatch.jobs.marks import read_watermark
from firmwatch.operators.history import (
    as_of,
    rollback_history,
    scd2_apply,
    scd2_classify,
    scd2_init,
)
from firmwatch.plans.registers import History
from firmwatch.sources.schemas import NUMBER, TEXT, Field, Table
from firmwatch.sources.source import filter_loaded_at
from tests.helpers import SECOND, bag

TABLE = Table(
    "things", (Field("k", NUMBER), Field("a", TEXT), Field("b", TEXT)), is_snapshot=True
)
HISTORY = History("thing_history", TABLE)
TRACKING = HISTORY.tracking
LOADS = [datetime(2022, month, 1) for month in (1, 2, 3, 4)]

# Possible states of a key in a snapshot: absent, one row, the same row with the null in the other
# column, duplicate all-null rows, and conflicting rows.
KEY_STATES = (
    [],
    [("x", None)],
    [(None, "x")],
    [(None, None)] * 2,
    [("x", None), ("x", "y")],
)
KEY_LIFECYCLES = list(product(KEY_STATES, repeat=len(LOADS)))


def expected_versions(loads) -> Counter:
    versions = []
    for key, lifecycle in enumerate(KEY_LIFECYCLES):
        key_versions = []
        for load_ts in loads:
            states = set(lifecycle[LOADS.index(load_ts)])
            start = FIRST_LOAD_START if load_ts == loads[0] else load_ts
            current_state = (
                key_versions[-1][0]
                if key_versions and not key_versions[-1][2]
                else None
            )
            if len(states) == 1 and states != {current_state}:
                key_versions.append((states.pop(), start, 0))
            elif not states and current_state:
                key_versions.append((current_state, start, 1))
        ends = [start - SECOND for _, start, _ in key_versions[1:]] + [OPEN_END]
        for (state, start, is_deleted), end in zip(key_versions, ends):
            versions.append((key, *state, start, end, is_deleted))
    return Counter(versions)


def collect_versions(history) -> Counter:
    return bag(history, *TRACKING.columns)


@pytest.fixture(scope="module")
def snapshots(spark):
    rows = [
        (key, *state, load_ts)
        for key, lifecycle in enumerate(KEY_LIFECYCLES)
        for load_ts, states in zip(LOADS, lifecycle)
        for state in states
    ]
    null_key_rows = [(None, "x", None, load_ts) for load_ts in LOADS] * 2
    return spark.createDataFrame(rows + null_key_rows, TABLE.loaded_schema).cache()


@pytest.fixture(scope="module")
def history(snapshots):
    return scd2_init(snapshots, LOADS, TRACKING).cache()


def test_scd2_init_builds_history_from_all_snapshots(history):
    assert collect_versions(history) == expected_versions(LOADS)


def test_rollback_and_reapply_restores_history(snapshots, history):
    rolled_back_df = rollback_history(history, LOADS[-1])
    assert collect_versions(rolled_back_df) == expected_versions(LOADS[:-1])
    reapplied_df = scd2_apply(
        rolled_back_df, filter_loaded_at(snapshots, LOADS[-1]), LOADS[-1], TRACKING
    )
    assert bag(reapplied_df) == bag(history)


def test_scd2_apply_is_idempotent(snapshots, history):
    reapplied_df = scd2_apply(
        history, filter_loaded_at(snapshots, LOADS[-1]), datetime(2023, 1, 1), TRACKING
    )
    assert bag(reapplied_df) == bag(history)


def test_empty_snapshot_soft_deletes_all_keys(snapshots, history):
    delete_ts = datetime(2023, 1, 1)
    result_df = scd2_apply(history, snapshots.limit(0), delete_ts, TRACKING)
    assert as_of(result_df, delete_ts).isEmpty()
    assert bag(as_of(result_df, delete_ts - SECOND), "k") == bag(
        as_of(history, delete_ts), "k"
    )


def test_scd2_classify_identifies_keys_with_new_versions(snapshots, history):
    classified_df = scd2_classify(
        rollback_history(history, LOADS[-1]),
        filter_loaded_at(snapshots, LOADS[-1]),
        TRACKING,
    )
    changed_df = classified_df.filter(
        "change IN ('new', 'returned', 'changed', 'gone')"
    )
    assert bag(changed_df, "k") == bag(filter_loaded_at(history, LOADS[-1]), "k")


def test_merge_skips_processed_loads_and_does_not_rewrite_closed_versions(
    snapshots, warehouse
):
    draft = warehouse.draft()
    histories.merge_snapshots(draft, HISTORY, snapshots, LOADS[:2])
    (first_closed_part,) = draft.parts(HISTORY.name)[histories.CLOSED]
    histories.merge_snapshots(draft, HISTORY, snapshots, LOADS)

    assert collect_versions(draft.read(HISTORY.name)) == expected_versions(LOADS)
    assert first_closed_part in draft.parts(HISTORY.name)[histories.CLOSED]
    conflict_count = sum(
        lifecycle.count(KEY_STATES[-1]) for lifecycle in KEY_LIFECYCLES
    )
    assert bag(
        draft.read(histories.quarantine_table_name(HISTORY)), "problem", "row_count"
    ) == {
        ("conflict", 1): 2 * conflict_count,
        ("null_key", 2): len(LOADS),
    }


def test_watermark_starts_at_first_load_and_advances_on_change(snapshots, warehouse):
    draft = warehouse.draft()
    for load_ts in LOADS[:2]:
        histories.merge_snapshots(draft, HISTORY, snapshots, [load_ts])
        histories.update_history_watermarks(draft, [HISTORY])
        assert read_watermark(draft, HISTORY.name) == load_ts


@pytest.mark.parametrize("late", LOADS, ids=str)
def test_late_snapshot_merge_matches_in_order_merge(snapshots, warehouse, late):
    draft = warehouse.draft()
    histories.merge_snapshots(
        draft, HISTORY, snapshots, [load_ts for load_ts in LOADS if load_ts != late]
    )
    histories.merge_late_snapshot(
        draft, HISTORY, filter_loaded_at(snapshots, late), late
    )
    assert collect_versions(draft.read(HISTORY.name)) == expected_versions(LOADS)


def test_regular_merge_rejects_late_snapshot(snapshots, warehouse):
    draft = warehouse.draft()
    histories.merge_snapshots(draft, HISTORY, snapshots, LOADS[-1:])
    with pytest.raises(ValueError, match="late snapshot"):
        histories.merge_snapshots(draft, HISTORY, snapshots, LOADS[:1])


def test_delta_merge_with_key_lists_matches_snapshot_merge(spark, snapshots, warehouse):
    deltas = [
        (key, *state, load_ts)
        for key, lifecycle in enumerate(KEY_LIFECYCLES)
        for load_ts, (previous, current) in zip(LOADS, pairwise([[], *lifecycle]))
        if previous != current
        for state in current
    ]
    deltas = spark.createDataFrame(deltas, TABLE.loaded_schema)
    draft = warehouse.draft()
    for load_ts in LOADS:
        keys_df = filter_loaded_at(snapshots, load_ts).select("k")
        histories.merge_delta(
            draft, HISTORY, filter_loaded_at(deltas, load_ts), keys_df, load_ts
        )
    assert collect_versions(draft.read(HISTORY.name)) == expected_versions(LOADS)
