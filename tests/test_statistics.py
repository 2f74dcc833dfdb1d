"""Approximate statistics match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from firmwatch.models import queries
from firmwatch.models.clipping import compute_sigma_clipped_limits
from firmwatch.operators.quantiles import approx_quantiles, approx_rank
from firmwatch.sql_specs import sql_spec
from tests.helpers import bag
from tests.parity import run_sql


def quantile_rank_error(sorted_values, value, probability):
    """Return the rank distance from `value`, which must be in `sorted_values`, to the exact quantile."""
    min_rank = bisect_left(sorted_values, value) + 1
    max_rank = bisect_right(sorted_values, value)
    assert min_rank <= max_rank
    return max(
        min_rank - probability * len(sorted_values),
        probability * len(sorted_values) - max_rank,
        0,
    )


def test_approx_quantiles_preserves_large_decimal_precision(spark):
    expected_medians = {
        None: Decimal("123456789012345678.654321"),
        1: Decimal("-0.000001"),
    }
    rows = [
        (key, value * factor)
        for key, value in expected_medians.items()
        for factor in (0, 1, 2)
    ]
    df = spark.createDataFrame([*rows, (2, None)], "k int, v decimal(24,6)")
    medians = approx_quantiles(df, ["k"], "v", {"median": 0.5})
    assert set(bag(medians)) == {*expected_medians.items(), (2, None)}


def test_approx_rank_is_monotonic_and_within_tolerance_for_large_group(spark):
    df = spark.range(0, 50_000, numPartitions=8).selectExpr(
        "1 AS k", "hash(id) % 9000 AS v"
    )
    ranked = sorted(bag(approx_rank(df, ["k"], "v"), "v", "rank").elements())
    values, ranks = zip(*ranked)
    assert list(ranks) == sorted(ranks)
    assert (
        max(abs(rank - bisect_right(values, v) / len(values)) for v, rank in ranked)
        < 0.005
    )


def test_change_quantiles(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    query = f"""SELECT trg_name, threshold, list_sort(list(abs(otn_ch))) AS sizes
                FROM ({sql_spec("judged_changes")})
                WHERE trg_wasvalue <> 0 AND kind <> 'minimum' GROUP BY ALL"""
    groups = {
        (g["trg_name"], g["threshold"]): g for g in run_sql(query, source).to_pylist()
    }
    for row in queries.approx_change_quantiles(spark, source).collect():
        abs_changes = groups.pop((row.trg_name, row.threshold))["sizes"]
        assert row.observations == len(abs_changes)
        for value, probability in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert (
                quantile_rank_error(abs_changes, value, probability)
                <= 0.002 * len(abs_changes) + 1
            )
    assert not groups


def test_line_profile(spark, data_dir):
    source = f"{data_dir}/sf0.1"
    query = """SELECT line_id, date_trunc('month', dates)::DATE AS month, count(*) AS row_count,
                      count(DISTINCT id) AS firms, count(DISTINCT form_id) AS forms,
                      list(value ORDER BY value) FILTER (value IS NOT NULL) AS amounts
               FROM own_funds GROUP BY ALL"""
    groups = {(g["line_id"], g["month"]): g for g in run_sql(query, source).to_pylist()}
    for row in queries.approx_line_profile(spark, source).collect():
        expected = groups.pop((row.line_id, row.month))
        assert row.row_count == expected["row_count"]
        assert row.firms == pytest.approx(expected["firms"], rel=0.05, abs=2)
        assert row.forms == pytest.approx(expected["forms"], rel=0.05, abs=2)
        if amounts := expected["amounts"]:
            assert (
                quantile_rank_error(amounts, row.median_value, 0.5)
                <= 0.01 * len(amounts) + 1
            )
        else:
            assert row.median_value is None
    assert not groups


def test_peer_rank(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    query = f"""SELECT *, count(*) OVER peers AS peers, cume_dist() OVER (peers ORDER BY otn_ch)
                FROM (SELECT DISTINCT trg_name, dates, inn, otn_ch, category
                      FROM ({sql_spec("trigger_report")})
                      WHERE inn IS NOT NULL AND trg_wasvalue <> 0 AND diapazon <> '-')
                WINDOW peers AS (PARTITION BY trg_name, category, last_day(dates))"""
    rows = (tuple(row.values()) for row in run_sql(query, source).to_pylist())
    exact_ranks = {row[:-1]: row[-1] for row in rows}
    approx_ranks = {
        row[:-1]: row[-1] for row in bag(queries.approx_peer_rank(spark, source))
    }
    assert approx_ranks == pytest.approx(exact_ranks, abs=0.005)


def test_sigma_clipping_is_exact_at_boundary_and_with_extreme_outliers(spark):
    groups = {
        "on the limit": ["0.1"] * 17 + ["0.4", "-0.2"],
        "just beyond": ["0.1"] * 18 + ["0.4", "-0.2"],
        "huge": ["0.0001"] * 20 + ["9" * 24, "-1" + "0" * 12],
        None: ["7"],
    }
    rows = [
        (name, Decimal(value)) for name, values in groups.items() for value in values
    ]
    limits = compute_sigma_clipped_limits(
        spark.createDataFrame(rows, "k string, v decimal(30,4)"), ["k"], "v"
    )
    assert {row[0]: row[1:] for row in bag(limits)} == {
        "on the limit": pytest.approx((19, 19, 0, -0.2, 0.4)),
        "just beyond": pytest.approx((20, 18, 1, 0.1, 0.1)),
        "huge": pytest.approx((22, 20, 2, 0.0001, 0.0001)),
        None: (1, 1, 0, None, None),
    }
