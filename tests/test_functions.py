"""Test edge cases of the column expressions."""

from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from firmwatch.functions.bands import Bands, band_threshold
from firmwatch.functions.cells import parse_cell
from firmwatch.functions.numbers import AMOUNT, relative_change
from firmwatch.functions.text import business_key, format_compact_number, recode
from firmwatch.functions.times import whole_seconds

millionths = st.integers(-(10**24) + 1, 10**24 - 1)


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def exact_change(previous: int, current: int) -> Fraction:
    ratio = Fraction(current - previous, previous) if previous else Fraction()
    rounded = Fraction(int(abs(ratio) * 10_000 + Fraction(1, 2)), 10_000)
    return rounded if ratio > 0 else -rounded


def assert_exact_changes(spark, pairs):
    rows = [
        (Decimal(f"{previous}E-6"), Decimal(f"{current}E-6"))
        for previous, current in pairs
    ]
    change = relative_change(col("was"), col("now"))
    actual = evaluate(spark, f"was {AMOUNT}, now {AMOUNT}", rows, change)
    assert list(map(Fraction, actual)) == [exact_change(*pair) for pair in pairs]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(st.lists(st.tuples(millionths, millionths), min_size=100, max_size=100))
def test_relative_change_is_exact_for_any_amounts(spark, pairs):
    assert_exact_changes(spark, pairs)


def test_relative_change_avoids_double_rounding_near_midpoint(spark):
    base = 2 * 10**22
    pairs = [
        (sign * base, sign * (base + direction * base // 20_000 + offset))
        for sign in (1, -1)
        for direction in (1, -1)
        for offset in (-1, 0, 1)
    ]
    assert_exact_changes(spark, [*pairs, (1, 10**24 - 1), (-1, 10**24 - 1), (0, 5)])


def test_timestamps_are_truncated_without_timezone_shift(spark):
    timestamps = [
        datetime(2022, 3, 13, 2, 30, 0, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(1, 1, 1, 0, 0, 0, 5),
        datetime(2022, 1, 31),
    ]
    truncated = evaluate(
        spark, "t timestamp_ntz", [*zip(timestamps), (None,)], whole_seconds("t")
    )
    assert truncated == [*(ts.replace(microsecond=0) for ts in timestamps), None]


def test_compact_number_format_strips_leading_and_trailing_zeros(spark):
    cases = {"0.05": ".05", "0.2": ".2", "3": "3", "10": "10", "1.5": "1.5", "0": "0"}
    rows = [(Decimal(number),) for number in cases]
    assert evaluate(spark, "n decimal(4,2)", rows, format_compact_number(col("n"))) == [
        *cases.values()
    ]


def test_business_key_omits_null_entity(spark):
    rows = [(7800000001, datetime(2022, 1, 31)), (None, datetime(2022, 12, 1))]
    key = business_key("ТР", "inn", "dates", lit("РСС"))
    keys = evaluate(spark, "inn bigint, dates timestamp_ntz", rows, key)
    assert keys == ["ТР_7800000001_2022_1_РСС", "ТР__2022_12_РСС"]


def test_recode_matches_exactly_and_falls_back_to_default(spark):
    recoded = recode("s", {"a": "first"}, "other")
    values = evaluate(spark, "s string", [("a",), ("A",), (None,)], recoded)
    assert values == ["first", "other", "other"]


def test_boundary_value_falls_in_lower_band(spark):
    bands = Bands({10: 0.7, 100: 0.3}, otherwise=3, otherwise_falling=1)
    rows = [(101, 1), (100, 1), (11, -1), (10, 0), (10, -1)]
    actual = evaluate(
        spark, "size int, change int", rows, band_threshold(bands, "size", "change")
    )
    assert actual == [Decimal("0.3"), Decimal("0.7"), Decimal("0.7"), 3, 1]


@pytest.mark.parametrize("threshold", [0.125, -0.1, 100])
def test_bands_reject_threshold_outside_report_range_or_scale(threshold):
    with pytest.raises(ValueError, match="threshold"):
        Bands({10: threshold}, otherwise=1)


@pytest.mark.parametrize(
    ("data_type", "values"),
    [
        (
            "bigint",
            {"999999999999999999.0": 10**18 - 1, "1e3": None, "7\n": None, "nan": None},
        ),
        (AMOUNT, {"-0.0000005": Decimal("-0.000001"), "0.00000049": 0, "1,5": None}),
        (
            "timestamp_ntz",
            {"2022-01-31 00:00:00.9": datetime(2022, 1, 31), "2022-01-31": None},
        ),
        ("string", {" x ": " x ", "": None, "NaT": None, "NaN": "NaN"}),
    ],
)
def test_cells_are_parsed_strictly(spark, data_type, values):
    parsed = evaluate(
        spark, "cell string", [*zip(values)], parse_cell(col("cell"), data_type)
    )
    assert parsed == [*values.values()]
