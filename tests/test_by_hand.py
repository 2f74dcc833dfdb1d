"""Test every quality check and summary against hand-computed results for three synthetic firms.

* Firm 1 (tax number 10) has own funds that decline slowly, fall below the minimum in March and
  double in April. It reports client counts twice in February, and gets a new address and curator
  in the last load.
* Firm 2 (20) files February late, then stops filing; its license lapses for one load. It has
  brokerage clients without a broker's license.
* Firm 3 (30) is a credit organisation that becomes a dealer. It reports a null value for January
  and later refiles February, which raises its own funds above the minimum.
"""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from firmwatch import rules
from firmwatch.catalog import QUERIES
from firmwatch.functions.times import FIRST_LOAD_START, OPEN_END
from firmwatch.plans.runs import with_single_run
from firmwatch.quality.rule_effects import classify_zero_base_causes
from tests.helpers import SECOND, bag
from tests.sample_sources import write_source

LOADS = FIRST, MIDDLE, LAST = [datetime(2022, month, 15) for month in (3, 4, 5)]
DEC = datetime(2021, 12, 31)
JAN = datetime(2022, 1, 31)
FEB = datetime(2022, 2, 28)
MAR = datetime(2022, 3, 31)
APR = datetime(2022, 4, 30)
FEB_27 = datetime(2022, 2, 27)
JANUARY, FEBRUARY, MARCH, APRIL = (date(2022, month, 1) for month in (1, 2, 3, 4))
RATED = datetime(2021, 1, 1)
PROMOTED = datetime(2022, 4, 1)
FUNDS = rules.FUNDS.name
MINIMUM = rules.BELOW_MINIMUM.name
BROKERAGE = rules.BROKERAGE.name
BROKERAGE_ACTIVITY = next(iter(rules.ACTIVITIES))
HEAD = rules.HEAD_OFFICE
SMALL = rules.SMALL
LARGE = rules.LARGE


def rows_per_load(*rows):
    """Return one row per load; ``None`` skips a load, and a single row is repeated for all loads."""
    return [(*row, load_ts) for row, load_ts in zip(rows * 3, LOADS) if row]


TABLES = {
    "company_snapshots": [
        *rows_per_load(*[(1, 10, "Альфа", address, None) for address in "ааб"]),
        *rows_per_load((2, 20, "Бета", None, None)),
        *rows_per_load((3, 30, "Гамма", None, None)),
    ],
    "license_snapshots": [
        *rows_per_load((101, 1, "PT_BR")),
        *rows_per_load((102, 2, "PT_DP"), None, (102, 2, "PT_DP")),
        *rows_per_load((103, 3, "PT_BR"), (103, 3, "PT_DL"), (103, 3, "PT_DL")),
        *rows_per_load((104, 4, "other"), (104, 5, "other"), (104, 3, "other")),
        *rows_per_load((105, 1, "other"), (105, 1, "another"), None),
    ],
    "curator_snapshots": [
        *rows_per_load(
            *[(10, name, "Север", None) for name in ("Иванов", "Иванов", "Петров")]
        ),
        *rows_per_load(
            *[(20, name, HEAD, None) for name in ("Сидоров", "Сидоров", " сидоров ")]
        ),
        *rows_per_load(None, None, (30, "Петров", None, None)),
        *rows_per_load(
            (10, "Иванов", "Север", None), (None, "Никто", None, None), None
        ),
    ],
    "line_snapshots": [
        (1, rules.TOTAL_LINE, FIRST),
        (2, "Деньги", FIRST),
        (3, "Б" * 3001, FIRST),
    ],
    "form_snapshots": [
        *(
            (form_id, 0, load_ts)
            for form_id in (11, 12, 13, 14, 15, 21, 22, 31, 33)
            for load_ts in LOADS
        ),
        *rows_per_load((32, 0), (32, 0), (32, 1)),
    ],
    "credit_org_snapshots": [*rows_per_load((30,)), (None, MIDDLE)],
    "own_funds": [
        (1, 11, 1, 1000, DEC, FIRST),
        (1, 12, 1, 800, JAN, FIRST),
        (1, 13, 1, 650, FEB, FIRST),
        *(
            (1, 14, line_id, value, MAR, MIDDLE)
            for line_id, value in {1: 550, 2: 500, 3: 50}.items()
        ),
        *(
            (1, 15, line_id, value, APR, LAST)
            for line_id, value in {1: 1100, 2: 1070, 3: 30}.items()
        ),
        (2, 21, 1, 100, JAN, FIRST),
        (2, 22, 1, 200, FEB, MIDDLE),
        (3, 31, 1, None, JAN, FIRST),
        (3, 32, 1, 50, FEB, FIRST),
        (3, 33, 1, 60, FEB, LAST),
        (9, 11, 1, 5, JAN, FIRST),
    ],
    "required_funds": [(1, 14, 1, 600, MAR, MIDDLE), (3, 32, 1, 55, FEB, FIRST)],
    "form_replacements": [(33, 32, LAST)],
    "client_counts": [
        *[(10, BROKERAGE_ACTIVITY, 30, JAN, FIRST)] * 2,
        (10, BROKERAGE_ACTIVITY, 33, FEB_27, FIRST),
        (10, BROKERAGE_ACTIVITY, 33, FEB, FIRST),
        (20, BROKERAGE_ACTIVITY, 6, JAN, FIRST),
    ],
    "categorization": [
        (10, SMALL, RATED, FIRST),
        (10, SMALL, datetime(2021, 7, 1), FIRST),
        (10, LARGE, PROMOTED, MIDDLE),
    ],
    "staging_fixes": [
        (1, "client_counts", "update", 10, BROKERAGE_ACTIVITY, FEB, None, 90, LAST)
    ],
    "lineitem": [(7, 100.0, JAN), (7, 100.0, JAN), (7, 260.0, FEB_27), (7, 10.0, APR)],
}

# Per query: the columns to compare, an optional filter after "|", and the expected rows.
EXPECTED = {
    "trigger_rollup": (
        "month checks trigger_count firms firms_triggered | level >= 2",
        (JANUARY, 5, 4, 3, 3),
        (FEBRUARY, 4, 3, 3, 3),
        (MARCH, 2, 1, 1, 1),
        (APRIL, 1, 1, 1, 1),
        (None, 12, 9, 3, 3),
    ),
    "curator_workload": (
        "month curator trigger_count referred place year_to_date",
        (JANUARY, "Иванов", 1, 0, 1, 1),
        (FEBRUARY, "Иванов", 1, 0, 1, 2),
        (MARCH, "Иванов", 1, 1, 1, 3),
        (APRIL, "Иванов", 1, 0, 1, 4),
        (JANUARY, "Сидоров", 2, 0, 1, 2),
        (FEBRUARY, "Сидоров", 1, 0, 1, 3),
        (JANUARY, "-", 1, 0, 2, 1),
        (FEBRUARY, "-", 1, 0, 1, 2),
    ),
    "trigger_handovers": ("*", ("Иванов", "Петров", 1, 4, APR)),
    "trigger_streaks": (
        "*",
        (10, BROKERAGE, JANUARY, FEBRUARY, 2, 33, False),
        (20, FUNDS, JANUARY, FEBRUARY, 2, 100, False),
        (30, FUNDS, JANUARY, FEBRUARY, 2, 60, False),
    ),
    "top_movers": (
        "*",
        (FEBRUARY, FUNDS, "up", 1, 20, 100),
        (MARCH, MINIMUM, "down", 1, 10, -50),
        (APRIL, FUNDS, "up", 1, 10, 550),
    ),
    "firm_month_scorecard": (
        "month below_minimum funds brokerage raised raised_3m | inn = 10",
        (JANUARY, None, 0, 1, 1, 1),
        (FEBRUARY, None, 0, 1, 1, 2),
        (MARCH, 1, 0, None, 1, 3),
        (APRIL, None, 1, None, 1, 3),
    ),
    "report_as_known": (
        "trg_num status",
        ("ТР_10_2022_1_КБО", "unchanged"),
        ("ТР_20_2022_1_КБО", "unchanged"),
        ("ТР_20_2022_1_РСС", "unchanged"),
        ("ТР_30_2022_1_РСС", "unchanged"),
        ("ТР_30_2022_2_РСС", "restated"),
        ("ТР_30_2022_2_МРСС", "withdrawn"),
    ),
    "report_restatements": (
        "run_ts trg_name added restated withdrawn figures_changed",
        (FIRST, FUNDS, 5, 0, 0, 0),
        (FIRST, BROKERAGE, 2, 0, 0, 0),
        (FIRST, MINIMUM, 1, 0, 0, 0),
        (MIDDLE, FUNDS, 2, 0, 0, 0),
        (MIDDLE, MINIMUM, 1, 0, 0, 0),
        (LAST, FUNDS, 1, 1, 0, 1),
        (LAST, MINIMUM, 0, 0, 1, 0),
    ),
    "warehouse_queries": (
        "* | month(month) = 2",
        (FIRST, FEBRUARY, 2, 2, 4, 3, 2, 2),
        (MIDDLE, FEBRUARY, 3, 3, 5, 4, 3, 3),
        (LAST, FEBRUARY, 4, 3, 4, 3, 3, 2),
    ),
    "threshold_what_if": (
        "trg_num amendment new_trig",
        ("ТР_20_2022_1_КБО", "zero_base", 0),
    ),
    "report_after_fixes": (
        "side dates trg_nowvalue trig",
        ("before", FEB, 33, 0),
        ("after", FEB, 90, 1),
    ),
    "trigger_line_drivers": (
        "*",
        (10, APRIL, 1, 2, 500, 1070, 570),
        (10, APRIL, 2, 3, 50, 30, -20),
    ),
    "quarter_drift_alerts": (
        "*",
        (10, MAR, DEC, 1000, 550, Decimal("-0.45"), Decimal("0.4")),
    ),
    "refiled_totals": ("*", (3, 33, 32, FEB, 50, 60, 10, 55, "lifted")),
    "market_concentration": (
        "*",
        (BROKERAGE, JANUARY, 2, 36, (30**2 + 6**2) / 36**2, 1),
        (BROKERAGE, FEBRUARY, 1, 33, 1, 1),
    ),
    "supplier_month_flags": (
        "month_end was_value now_value trig",
        (JAN.date(), 0, 200, 1),
        (FEB.date(), 200, 260, 0),
        (APR.date(), 0, 10, 1),
    ),
    "company_field_changes": ("*", (1, LAST, "address", "а", "б", False)),
    "non_credit_firms": ("load_ts id", (FIRST, 1), (FIRST, 2), (LAST, 1), (LAST, 2)),
    "category_spells": (
        "spell_no category previous_category effective_from effective_to ratings",
        (1, SMALL, None, RATED, PROMOTED - SECOND, 2),
        (2, LARGE, SMALL, PROMOTED, OPEN_END, 1),
    ),
    "firm_timeline": (
        "valid_from valid_to curator category | id = 1",
        (FIRST_LOAD_START, RATED - SECOND, "Иванов", None),
        (RATED, PROMOTED - SECOND, "Иванов", SMALL),
        (PROMOTED, LAST - SECOND, "Иванов", LARGE),
        (LAST, OPEN_END, "Петров", LARGE),
    ),
    "license_coverage": (
        "*",
        (1, FIRST_LOAD_START, OPEN_END, 1, None),
        (2, FIRST_LOAD_START, MIDDLE - SECOND, 1, None),
        (2, LAST, OPEN_END, 1, 30 * 86_400),
        (3, FIRST_LOAD_START, OPEN_END, 1, None),
    ),
    "firm_identity_groups": (
        "*",
        (1, 1, 1),
        (2, 2, 1),
        (3, 3, 3),
        (4, 3, 3),
        (5, 3, 3),
    ),
    "license_succession": ("*", (4, 5, 3, 2), (5, 3, 3, 1)),
    "snapshot_key_violations": (
        "*",
        ("curator_snapshots", FIRST, 10, "repeat", 2, 1),
        ("curator_snapshots", MIDDLE, None, "null_key", 1, 1),
    ),
    "text_length_violations": (
        "*",
        ("line_snapshots", "line_name", 3, 3000, 1, 3001, FIRST),
    ),
    "orphan_references": (
        "*",
        ("license_snapshots", "id", 4, 1, FIRST),
        ("license_snapshots", "id", 5, 1, MIDDLE),
        ("own_funds", "id", 9, 1, FIRST),
    ),
    "history_interval_audit": ("*", ("history_close_all_versions", 105, 4, 2, 0, 2)),
    "trigger_key_conflicts": ("*", ("ТР_10_2022_2_КБО", 2, 2, 1, 2, 1, True)),
    "funds_reconciliation": (
        "month outcome row_count value_sum | month(month) < 4",
        (JANUARY, "kept", 3, 900),
        (JANUARY, "no_firm", 1, 5),
        (FEBRUARY, "kept", 3, 910),
        (FEBRUARY, "form_not_in_force", 1, 50),
        (MARCH, "kept", 1, 550),
        (MARCH, "other_line", 2, 550),
    ),
    "client_sum_loss": ("*", (10, BROKERAGE_ACTIVITY, JAN, 2, 60, 30, 30)),
    "unlicensed_activity": ("*", (20, BROKERAGE, 1, JAN, JAN, 6)),
    "zero_base_causes": (
        "inn trg_name dates cause last_dates",
        (10, BROKERAGE, JAN, "first_reading", None),
        (10, BROKERAGE, FEB_27, "shifted_date", JAN),
        (20, BROKERAGE, JAN, "first_reading", None),
        (20, FUNDS, JAN, "first_reading", None),
        (30, FUNDS, JAN, "first_reading", None),
        (30, FUNDS, FEB, "blank_reported", JAN),
    ),
    "missing_filings": (
        "id due_date last_filed",
        (2, MAR.date(), FEB.date()),
        (3, MAR.date(), FEB.date()),
        (3, APR.date(), FEB.date()),
    ),
    "filing_delays": (
        "*",
        (1, 5, 0, 0, 0),
        (2, 2, 1, 1, 1),
        (3, 3, 1, 2, 2),
        (9, 1, 0, 0, 0),
    ),
    "exclusion_at_date": ("*", (30, APR.date(), True, False)),
}
ARGUMENTS = {"report_as_known": {"moment": PROMOTED}}


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Run the selected queries in a thread pool and yield their futures, keyed by query name."""
    source_dir = write_source(tmp_path_factory.mktemp("three_firms"), TABLES)

    def run_query(name):
        columns, _, condition = EXPECTED[name][0].partition("|")
        result_df = QUERIES[name](spark, source_dir, **ARGUMENTS.get(name, {}))
        return bag(result_df.filter(condition or "true"), *columns.split())

    items = (item for item in request.session.items if "answers" in item.fixturenames)
    query_names = [item.callspec.params["name"] for item in items]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(answers, name):
    assert answers[name].result() == Counter(EXPECTED[name][1:])


def test_every_check_and_summary_is_covered():
    modules = "firmwatch.insights.queries", "firmwatch.quality.queries"
    assert {name for name, query in QUERIES.items() if query.__module__ in modules} == {
        *EXPECTED
    }


def test_classifies_remaining_zero_base_causes(spark):
    rows = [
        *((1, FUNDS, DEC, 0), (1, FUNDS, JAN, 5)),
        *((2, FUNDS, DEC, 5), (2, FUNDS, FEB, 5)),
        *((3, FUNDS, DEC, -5), (3, FUNDS, JAN, -5), (3, MINIMUM, JAN, None)),
        (None, FUNDS, JAN, 5),
    ]
    readings_df = spark.createDataFrame(
        rows, "inn long, trg_name string, dates timestamp_ntz, v int"
    )
    readings_df = readings_df.selectExpr(
        "*", "'Фирма' AS name", "CAST(v AS DECIMAL(24, 6)) AS value"
    )
    causes_df = classify_zero_base_causes(
        with_single_run(readings_df.drop("v")), rules.STANDARD_RULES
    )
    assert set(bag(causes_df, "inn", "trg_name", "cause")) == {
        (1, FUNDS, "zero_reported"),
        (2, FUNDS, "missed_month"),
        (3, MINIMUM, "blank_reported"),
        (None, FUNDS, "no_tax_number"),
    }
