"""Test a single-pass backfill against sequential monthly runs, and queries over the result."""

from functools import partial

import pytest

from firmwatch.catalog import QUERIES, WAREHOUSE_QUERIES, run_warehouse_query
from firmwatch.concurrency import run_in_parallel
from firmwatch.jobs import monthly
from firmwatch.plans import supervision
from firmwatch.sources.source import LoadLog
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.warehouse import Warehouse
from tests.helpers import bag
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, generate_messy_tables, write_source


def collect_contents(edition):
    read_tasks = (partial(bag, edition.read(table)) for table in edition.tables)
    tables = zip(edition.tables, run_in_parallel(edition.spark, *read_tasks))
    active_alerts = bag(monthly.standing_alerts(edition))
    return edition.runs, active_alerts, {name: rows for name, rows in tables if rows}


@pytest.fixture(scope="module")
def source(spark, messy_dir):
    return LoadLog(spark, messy_dir)


@pytest.fixture(scope="module")
def warehouses(spark, source):
    sequential = Warehouse.scratch(spark)
    backfilled = Warehouse.scratch(spark)
    run_in_parallel(
        spark,
        lambda: [monthly.run_month(source, sequential, run_ts) for run_ts in LOADS],
        partial(monthly.catch_up, source, backfilled),
    )
    return sequential, backfilled


@pytest.mark.parametrize("run_ts", LOADS, ids=str)
def test_backfill_matches_sequential_runs(warehouses, run_ts):
    expected, actual = (
        collect_contents(warehouse.published(run_ts)) for warehouse in warehouses
    )
    assert actual == expected


@pytest.mark.parametrize(
    "name",
    [
        "report_as_known",
        "trigger_rollup",
        "funds_reconciliation",
        "missing_filings",
        "snapshot_key_violations",
        "company_field_changes",
    ],
)
def test_warehouse_query_matches_source_without_rebuilding_history(
    warehouses, tmp_path, monkeypatch, name
):
    tables_as_of_run = {
        table: [row for row in rows if row[-1] <= LOADS[3]]
        for table, rows in generate_messy_tables(seed=1).items()
        if table not in ("sheet_rows", "lineitem")
    }
    monkeypatch.delattr(supervision, "scd2_init")
    monkeypatch.delattr(supervision, "next_versions")
    result_df = run_warehouse_query(name, warehouses[1], LOADS[3])
    assert assert_matches_sql(
        result_df, sql_spec(name), write_source(tmp_path, tables_as_of_run)
    )
    assert warehouses[1].published().number == len(LOADS)


def test_source_only_queries_reject_warehouse(warehouses):
    assert "staging_load" in set(QUERIES) - set(WAREHOUSE_QUERIES)
    with pytest.raises(ValueError, match="source folder"):
        run_warehouse_query("staging_load", warehouses[1])


def test_backfill_resumes_after_rollback_to_intermediate_run(source, warehouses):
    sequential, backfilled = warehouses
    assert collect_contents(backfilled.roll_back(LOADS[1])) == collect_contents(
        sequential.published(LOADS[1])
    )
    monthly.catch_up(source, backfilled)
    for run_ts in LOADS[3:]:
        assert collect_contents(backfilled.published(run_ts)) == collect_contents(
            sequential.published(run_ts)
        )
