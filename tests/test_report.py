"""Test the trigger rules against manually calculated results."""

from datetime import datetime
from decimal import Decimal

import pytest

from firmwatch.functions.numbers import AMOUNT
from firmwatch.plans.report import flag_changes, compute_changes
from firmwatch.plans.runs import Runs, with_single_run
from firmwatch.plans.supervision import Supervision
from firmwatch.rules import (
    BELOW_MINIMUM,
    BROKERAGE,
    DEPOSITORS,
    FUNDS,
    STANDARD_RULES,
    TRUST,
    Rules,
)
from firmwatch.sources.source import LoadLog
from tests.helpers import bag
from tests.sample_sources import LOADS, write_source

# Indicator, previous value and current value, then the expected relative change, range and flag.
CASES = [
    (BELOW_MINIMUM, "100", "99.99", "-0.0001", "-", 1),
    (BELOW_MINIMUM, "100", "99.995", "-0.0001", "-", 0),
    (FUNDS, "0", "0", "0", "0", 1),
    (FUNDS, "0.004", "1", "249", "0", 1),
    (FUNDS, "8000000000", "6400000000", "-0.2", "(-.2;.2)", 1),
    (FUNDS, "7000000000", "5600000000", "-0.2", "(-.25;.25)", 0),
    (FUNDS, "500000000", "340000000", "-0.32", "(-.4;.4)", 0),
    (FUNDS, "200000000", "140000000", "-0.3", "(-.3;.3)", 1),
    (FUNDS, "100000000", "65000000", "-0.35", "(-.35;.35)", 1),
    (FUNDS, "-10", "-5", "-0.5", "(-.4;.4)", 1),
    (BROKERAGE, "200000", "190000", "-0.05", "(-.05;.05)", 1),
    (BROKERAGE, "10", "0", "-1", "(-1;1)", 1),
    (BROKERAGE, "10", "9", "-0.1", "(-1;1)", 0),
    (BROKERAGE, "2", "8", "3", "(-3;3)", 1),
    (BROKERAGE, "0", "2", "0", "(-10;10)", 0),
    (BROKERAGE, "0", "3", "0", "(-10;10)", 1),
    (TRUST, "30", "20", "-0.3333", "(-.35;.35)", 0),
    (TRUST, "2000", "2300", "0.15", "(-.15;.15)", 1),
    (DEPOSITORS, "50", "28", "-0.44", "(-.45;.45)", 0),
    (DEPOSITORS, "51", "30", "-0.4118", "(-.4;.4)", 1),
]


def collect_flag_results(spark, rules):
    rows = [
        (
            datetime(2022, 1, 31),
            case_id,
            None,
            indicator.name,
            Decimal(previous),
            Decimal(current),
        )
        for case_id, (indicator, previous, current, *_) in enumerate(CASES)
    ]
    base_schema = "dates timestamp_ntz, inn bigint, name string, trg_name string"
    df = spark.createDataFrame(
        rows, f"{base_schema}, was_value {AMOUNT}, now_value {AMOUNT}"
    )
    flags_df = flag_changes(compute_changes(with_single_run(df)), rules).orderBy("inn")
    return [(row.otn_ch, row.diapazon, row.trig) for row in flags_df.collect()]


def test_standard_rules(spark):
    expected = [(Decimal(change), label, flag) for *_, change, label, flag in CASES]
    assert collect_flag_results(spark, STANDARD_RULES) == expected


def test_rules_from_json_override_only_specified_settings(spark):
    rules = Rules.from_json(
        '{"bands": {"Клиенты ДУ": {"above": {"100": 0.5}, "otherwise": 0.3}},'
        ' "zero_base_clients": 10, "cut_off": "2020-12-31"}'
    )
    result_pairs = zip(
        collect_flag_results(spark, STANDARD_RULES), collect_flag_results(spark, rules)
    )
    changed = [new[1:] for old, new in result_pairs if old != new]
    assert changed == [("(-10;10)", 0), ("(-.3;.3)", 1), ("(-.5;.5)", 0)]
    assert rules.cut_off == datetime(2020, 12, 31)


def test_rules_reject_bands_for_unknown_indicator():
    with pytest.raises(ValueError, match="unknown"):
        Rules.from_json('{"bands": {"Прибыль": {"above": {}, "otherwise": 1}}}')


def test_dealer_only_is_empty_when_a_broker_has_null_tax_id(spark, tmp_path):
    first_load, second_load = LOADS[:2]
    firms = [(1, 10), (2, 20), (3, 20), (4, None)]
    licenses = [(1, 1, "PT_DL"), (2, 2, "PT_DL"), (3, 3, "PT_SC")]
    tables = {
        "company_snapshots": [(*firm, "", "", "", first_load) for firm in firms],
        "license_snapshots": [
            *((*row, first_load) for row in licenses),
            (4, 4, "PT_BR", second_load),
        ],
        "credit_org_snapshots": [(inn, first_load) for inn in (10, 10, 20, None)],
    }
    source = LoadLog(spark, write_source(tmp_path, tables))
    runs = Runs((first_load, second_load))
    dealer_only_df = runs.copy_per_run(Supervision(source, runs=runs).dealer_only())
    assert bag(dealer_only_df, "run_ts", "inn") == {(first_load, 10): 1}
