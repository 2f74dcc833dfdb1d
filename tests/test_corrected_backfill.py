"""Test a batched backfill that includes a corrected run against sequential runs."""

from datetime import datetime
from fractions import Fraction
from functools import partial

import pytest

from firmwatch.concurrency import run_in_parallel
from firmwatch.jobs import monthly
from firmwatch.plans.supervision import Supervision
from firmwatch.sources.fixes import CorrectedSource
from firmwatch.sources.source import LoadLog
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.warehouse import Warehouse
from tests.helpers import bag
from tests.parity import assert_matches_sql
from tests.sample_sources import write_source
from tests.test_backfill import collect_contents
from tests.test_monthly import (
    APRIL,
    BROKERAGE_ACTIVITY,
    FEBRUARY,
    FEBRUARY_END,
    JANUARY_END,
    MARCH,
)

RUN_TIMES = FEBRUARY, MARCH, APRIL

# One synthetic broker with duplicate rows and missing values. The fixes delete all curator rows.
TABLES = {
    "company_snapshots": [(1, 10, "Фирма", None, None, run_ts) for run_ts in RUN_TIMES],
    "license_snapshots": [(5, 1, "PT_BR", run_ts) for run_ts in RUN_TIMES],
    "curator_snapshots": [(10, "Первый", "", None, run_ts) for run_ts in RUN_TIMES * 2],
    "credit_org_snapshots": [(10, MARCH), (10, MARCH), (None, MARCH), (None, APRIL)],
    "client_counts": [
        *[(10, BROKERAGE_ACTIVITY, 20, JANUARY_END, FEBRUARY)] * 2,
        (10, BROKERAGE_ACTIVITY, 21, FEBRUARY_END, MARCH),
        (10, BROKERAGE_ACTIVITY, None, FEBRUARY_END, MARCH),
        (10, BROKERAGE_ACTIVITY, 99, FEBRUARY_END, APRIL),
        (None, BROKERAGE_ACTIVITY, 1, FEBRUARY_END, MARCH),
        (10, "", 1, None, MARCH),
    ],
    "staging_fixes": [
        (
            1,
            "client_counts",
            "update",
            10,
            BROKERAGE_ACTIVITY,
            FEBRUARY_END,
            None,
            99,
            MARCH,
        ),
        (
            2,
            "client_counts",
            "delete",
            10,
            BROKERAGE_ACTIVITY,
            JANUARY_END,
            None,
            None,
            MARCH,
        ),
        (
            3,
            "client_counts",
            "delete",
            None,
            BROKERAGE_ACTIVITY,
            FEBRUARY_END,
            None,
            None,
            MARCH,
        ),
        (4, "curator_snapshots", "delete", 10, None, None, None, None, MARCH),
    ],
}


def test_corrected_run_is_batched_with_preceding_runs(
    spark, warehouse, tmp_path, monkeypatch
):
    batches, original_report = [], Supervision.report

    def spy_report(supervision):
        batches.append(supervision.runs.times)
        return original_report(supervision)

    monkeypatch.setattr(Supervision, "report", spy_report)
    # The corrected run has no curator snapshot and must not modify the previous run's snapshot.
    source_dir = write_source(
        tmp_path, TABLES | {"curator_snapshots": TABLES["curator_snapshots"][:1]}
    )
    corrected = CorrectedSource.over(spark, source_dir)
    edition = monthly.catch_up(
        corrected.source, warehouse, fixes={MARCH: corrected.fixes}
    )

    assert bag(edition.read("curator_history"), "curator", "is_deleted") == {
        ("Первый", 0): 1
    }
    history_df = edition.read("trigger_history").drop("load_ts")
    assert assert_matches_sql(history_df, sql_spec("catch_up_with_fixes"), source_dir)
    assert batches == [RUN_TIMES[:2], RUN_TIMES[2:]]


def test_resumed_or_rolled_back_batch_matches_sequential_runs(
    spark, warehouse, tmp_path
):
    corrected = CorrectedSource.over(spark, write_source(tmp_path, TABLES))
    expected_editions = {}
    source = corrected.source
    fixes = {MARCH: corrected.fixes}

    def run_sequentially():
        sequential_warehouse = Warehouse.scratch(spark)
        for run_ts in RUN_TIMES:
            expected_editions[run_ts] = monthly.run_month(
                source, sequential_warehouse, run_ts, fixes=fixes.get(run_ts)
            )

    def run_batched():
        run = partial(
            monthly.run_month, run_ts=MARCH, fixes=fixes[MARCH], together_with=RUN_TIMES
        )
        assert not run(source, warehouse, stop_after=monthly.Step.STAGING).runs
        resumed = run(LoadLog(spark, str(tmp_path / "nowhere")), warehouse)
        warehouse.roll_back(MARCH)
        return [*map(resumed.of_run, RUN_TIMES), monthly.catch_up(source, warehouse)]

    for edition in run_in_parallel(spark, run_batched, run_sequentially)[0]:
        assert collect_contents(edition) == collect_contents(
            expected_editions[edition.runs[-1]]
        )


def test_each_corrected_run_ends_a_batch():
    run_times = [datetime(2022, month, 15) for month in range(1, 7)]
    batches = monthly._split_into_batches(
        run_times, dict.fromkeys([run_times[1], run_times[3], run_times[4]])
    )
    assert [[run_ts.month for run_ts in batch.times] for batch in batches] == [
        [1, 2],
        [3, 4],
        [5],
        [6],
    ]
    assert monthly._split_into_batches([], {}) == []


def test_quality_gate_requires_single_delivery(spark, warehouse, tmp_path):
    source = LoadLog(spark, str(tmp_path))
    with pytest.raises(ValueError, match="one delivery"):
        monthly.run_month(
            source, warehouse, MARCH, gate=Fraction(1, 5), together_with=RUN_TIMES
        )
