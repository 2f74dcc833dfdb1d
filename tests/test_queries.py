"""Test every query that has an exact result against its reference SQL."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from firmwatch.catalog import QUERIES
from firmwatch.sql_specs import has_sql_spec, sql_spec
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, generate_messy_tables, write_source

QUERIES_WITH_SQL_SPEC = sorted(filter(has_sql_spec, QUERIES))
SAMPLE_SOURCE_QUERIES = (
    "trigger_report",
    "report_restatements",
    "funds_reconciliation",
    "staging_load",
)
MINIMAL_SOURCE_QUERIES = (
    "company_change_classes",
    "funds_monthly_folders",
    "funds_since_mark",
    "history_add_field",
    "history_close_all_versions",
    "history_late_snapshot",
    "history_rollback",
    "legacy_history_repair",
    "monthly_run_restart",
    "report_export",
)
CASES = [
    *((name, "messy") for name in QUERIES_WITH_SQL_SPEC),
    *((name, "sample") for name in SAMPLE_SOURCE_QUERIES),
    *(
        (name, "empty")
        for name in ("catch_up_with_fixes", "delivery_gate", "warehouse_queries")
    ),
    *(
        (name, source)
        for name in MINIMAL_SOURCE_QUERIES
        for source in ("one_load", "empty")
    ),
]


@pytest.fixture(scope="module")
def sources(messy_dir, tmp_path_factory):
    single_load_tables = {
        name: [row for row in rows if row[-1] == LOADS[3]]
        for name, rows in generate_messy_tables(2).items()
    }
    return {
        "messy": messy_dir,
        "sample": f"{os.environ.get('TEST_DATA_DIR')}/sf0.01",
        "one_load": write_source(
            tmp_path_factory.mktemp("one_load"), single_load_tables
        ),
        "empty": write_source(tmp_path_factory.mktemp("empty"), {}),
    }


@pytest.fixture(scope="module")
def comparisons(request, spark, sources):
    """Run the selected cases concurrently, since one small query leaves most cores idle."""

    def compare_with_sql(name, source):
        source_dir = sources[source]
        return assert_matches_sql(
            QUERIES[name](spark, source_dir), sql_spec(name), source_dir
        )

    items = (item for item in request.session.items if item.module is request.module)
    selected_cases = [item.callspec.params["case"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(compare_with_sql, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_sql_spec(case, comparisons, request):
    if case[1] == "sample":
        request.getfixturevalue("data_dir")
    row_count = comparisons[case].result()
    assert row_count > 0 or case[1] in ("one_load", "empty")
