"""Test that querying a batch of runs matches querying each run individually."""

from collections import Counter
from datetime import date
from functools import partial

import pytest

from firmwatch import rules
from firmwatch.concurrency import run_in_parallel
from firmwatch.insights.queries import (
    report_as_known,
    trigger_rollup,
    warehouse_queries,
)
from firmwatch.jobs import monthly
from firmwatch.jobs.published import PublishedSource, get_run_batches
from firmwatch.plans.runs import Runs
from firmwatch.quality.queries import funds_reconciliation
from firmwatch.sources.schemas import OWN_FUNDS
from firmwatch.sources.source import LoadLog
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.warehouse import Warehouse
from tests.helpers import bag
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, write_source
from tests.test_monthly import APRIL, FEBRUARY, MARCH, MARCH_END


@pytest.fixture(scope="module")
def fourth_run(spark, messy_dir):
    """Return the warehouse as of the fourth run, whose files also contain the fifth run's data."""
    published = monthly.catch_up(LoadLog(spark, messy_dir), Warehouse.scratch(spark))
    return published.of_run(LOADS[3])


@pytest.mark.parametrize(
    "query", [funds_reconciliation, trigger_rollup, report_as_known]
)
def test_batched_query_matches_per_run_queries(spark, fourth_run, query):
    (runs,), source = get_run_batches(fourth_run), PublishedSource(fourth_run)
    takes_timestamps = query is report_as_known

    def query_single_run(run_ts):
        args = (
            (source, run_ts)
            if takes_timestamps
            else (PublishedSource(fourth_run.of_run(run_ts)),)
        )
        return Counter((run_ts, *row) for row in query(spark, *args).collect())

    per_run_results = run_in_parallel(
        spark, *(partial(query_single_run, run_ts) for run_ts in LOADS[:4])
    )
    batch_result = bag(
        query(spark, source, *(runs.times if takes_timestamps else [runs]))
    )
    assert batch_result and batch_result == sum(per_run_results, Counter())


def test_stored_reports_reject_runs_that_do_not_match_a_batch(spark, fourth_run):
    with pytest.raises(ValueError, match="not one pass"):
        trigger_rollup(spark, PublishedSource(fourth_run), Runs(LOADS[1:3]))


def test_form_lines_are_read_once_per_batch(spark, tmp_path, monkeypatch):
    tables_read = []
    original_raw = PublishedSource.raw

    def spy_raw(source, table):
        tables_read.append(table)
        return original_raw(source, table)

    monkeypatch.setattr(PublishedSource, "raw", spy_raw)
    monkeypatch.setattr("firmwatch.plans.runs.RUNS_PER_PASS", 2)
    # A synthetic firm that is renamed in every load and submits a future-dated total twice.
    runs = (FEBRUARY, MARCH, APRIL)
    total_row = (1, 1, 100, 500, MARCH_END, FEBRUARY)
    tables = {
        "company_snapshots": [
            (1, 10, f"Фирма {run.month}", None, None, run) for run in runs
        ],
        "license_snapshots": [(5, 1, "PT_BR", run) for run in runs],
        "line_snapshots": [(100, rules.TOTAL_LINE, FEBRUARY)],
        "form_snapshots": [(1, int(run == MARCH), run) for run in runs],
        "own_funds": [total_row, total_row, (None, None, None, None, None, MARCH)],
    }
    source_dir = write_source(tmp_path, tables)
    overviews_df = warehouse_queries(spark, source_dir)

    assert_matches_sql(overviews_df, sql_spec("warehouse_queries"), source_dir)
    assert set(bag(overviews_df, "run_ts", "month", "form_lines", "kept_lines")) == {
        *(
            (run, date(2022, 3, 1), 2, retained_count)
            for run, retained_count in zip(runs, (2, 0, 2))
        ),
        *((run, None, 1, 0) for run in runs[1:]),
    }
    assert tables_read.count(OWN_FUNDS) == 2
