"""Test physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, xxhash64

from firmwatch.insights.firms import build_firm_timeline
from firmwatch.operators.membership import (
    exclude_members,
    with_membership_flag,
    null_safe_join,
)
from firmwatch.operators.rankings import top_per_group
from firmwatch.operators.skew import skew_safe_join
from firmwatch.operators.temporal import prior_period_join
from firmwatch.plans.indicators import indicator_clients
from firmwatch.plans.runs import with_single_run
from firmwatch.plans.supervision import Supervision
from firmwatch.storage.warehouse import empty_table
from tests.helpers import bag, configured, executed_plan

# Simulate large data: disable automatic broadcast joins and lower the AQE skew threshold to a few KB.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.maxMetadataStringLength": "1000",
}

DAY_ONE = "TIMESTAMP_NTZ '2022-01-01'"
NTH_DAY = f"{DAY_ONE} + make_dt_interval(id)"
ALWAYS_VALID_BOUNDS = (
    f"{DAY_ONE} AS effective_from",
    "TIMESTAMP_NTZ '2999-12-31' AS effective_to",
)
SKEWED_INN = "id DIV 1000 AS inn"


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with configured(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture
def hot_rows(spark):
    """Return a skewed DataFrame in which a third of the rows share one key."""
    return spark.range(0, 60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "xxhash64(id) AS v"
    )


def test_report_plan_has_no_broadcast_nested_loop_or_python_udf(spark, messy_dir):
    supervision = Supervision.over(spark, messy_dir)
    for df in (supervision.own_funds(), supervision.clients(), supervision.report()):
        assert not re.search("Broadcast|Cartesian|NestedLoop|Python", executed_plan(df))


def test_cutoff_and_latest_load_filters_are_pushed_down(spark, messy_dir):
    supervision = Supervision.over(spark, messy_dir)
    plan = executed_plan(supervision.own_funds(supervision.horizon))
    assert re.search(
        r"own_funds\.parquet.*PushedFilters.*GreaterThan\(dates,2021-11-29", plan
    )
    assert re.search(
        r"form_snapshots\.parquet.*PushedFilters.*EqualTo\(load_ts,2022-11-30", plan
    )


def test_exclude_members_does_not_broadcast(spark, hot_rows):
    members_df = spark.range(100).selectExpr("id AS k")
    assert "Broadcast" not in executed_plan(exclude_members(hot_rows, "k", members_df))


def test_join_with_empty_table_is_optimized_away(spark, hot_rows):
    empty_df = empty_table(spark, hot_rows.schema)
    assert "Join" not in executed_plan(
        null_safe_join(empty_df, hot_rows, ["k"], "left_semi")
    )
    assert "Join" not in executed_plan(
        null_safe_join(hot_rows, empty_df, ["k"], "left_anti")
    )


def test_aqe_splits_hot_key_in_join_with_aggregated_table(hot_rows):
    assert "skew=true" in executed_plan(
        with_membership_flag(hot_rows, hot_rows, ["k"], "listed")
    )


def test_top_per_group_applies_limit_before_shuffle(hot_rows):
    plan = executed_plan(top_per_group(hot_rows, ["k"], ["v"], 3))
    assert re.search("WindowGroupLimit.*Partial", plan)


def rows_per_task(df):
    """Return the row count per task in the final stage, forcing evaluation of every column."""
    task_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(xxhash64("*"))
    )
    return [row_count for _, row_count, _ in bag(task_stats_df)]


def left_join(left, right, keys):
    return left.join(right, keys, "left")


def assert_balanced_tasks(df, expected_count):
    row_counts = rows_per_task(df)
    assert sum(row_counts) == expected_count
    assert max(row_counts) < expected_count / 3


def test_many_to_many_join_on_small_skewed_input_is_balanced(spark):
    df = spark.range(400).selectExpr("int(id > 1000) AS k", "id")
    assert_balanced_tasks(
        skew_safe_join(df, df.toDF("k", "other"), ["k"], left_join), 400 * 400
    )


@pytest.mark.parametrize("hot_key", ["NULL", "-2"])
def test_high_fanout_key_does_not_prevent_splitting_other_hot_keys(spark, hot_key):
    high_fanout_df = spark.range(100).selectExpr("id DIV 1000 - 1 AS k", "id AS v")
    base_df = spark.range(0, 90_000, numPartitions=8)
    left = base_df.selectExpr(
        f"IF(id % 2 = 0, {hot_key}, id) AS k", "xxhash64(id) AS v"
    ).union(high_fanout_df)
    right = base_df.selectExpr("id AS k", "id AS other").union(high_fanout_df)
    assert_balanced_tasks(skew_safe_join(left, right, ["k"], left_join), 100_000)


@pytest.mark.parametrize("repeats_matter", [True, False])
def test_high_fanout_key_does_not_change_results_for_other_keys(spark, repeats_matter):
    def collect_first_key_rows(skew_size):
        df = spark.range(6 + 2 * skew_size).selectExpr(
            "int(id >= 6) AS k",
            f"{DAY_ONE} + make_dt_interval(id % 2 * 30) AS t",
            "1 AS v",
        )
        column_aliases, gap_days = {"v": "was"}, (27, 32)
        joined_df = prior_period_join(
            df, df, ["k"], "t", column_aliases, gap_days, repeats_matter=repeats_matter
        )
        return bag(joined_df.filter("k = 0"), "was")

    expected = {(None,): 3, (1,): 9 if repeats_matter else 3}
    assert (
        collect_first_key_rows(skew_size=0)
        == collect_first_key_rows(skew_size=100)
        == expected
    )


def test_join_of_single_row_with_many_matches_is_balanced(spark):
    current_df = spark.range(1).selectExpr(
        "id AS k", f"{DAY_ONE} + INTERVAL '30' DAY AS t"
    )
    prior_df = spark.range(1_500_000).selectExpr(
        "bigint(id < 0) AS k", f"{DAY_ONE} AS t", "id AS v"
    )
    assert_balanced_tasks(
        prior_period_join(current_df, prior_df, ["k"], "t", {"v": "was"}, (27, 32)),
        1_500_000,
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_splitting_right_side_preserves_join_result(spark, monkeypatch, how):
    def join_on_greater(left_df, right_df, keys):
        key_conditions = [left_df[key] == right_df[key] for key in keys]
        return left_df.join(
            right_df, [*key_conditions, right_df.other > left_df.v], how
        ).select(left_df["*"], "other", "blank")

    monkeypatch.setattr("firmwatch.operators.skew.PARTNERS_PER_CUT", 80)
    values = [None, None, 0, 149, 149, 298, 299, 299, 500]
    base_rows = [(key, value) for key in (None, 0, 1, 2, 3, 4) for value in values]
    left = spark.createDataFrame(
        base_rows + [(1, value) for value in range(250, 350)], "k int, v int"
    )
    group_sizes = {None: 200, 0: 300, 1: 300, 2: 70, 3: 5}
    right_rows = [
        (key, other, None)
        for key, size in group_sizes.items()
        for other in [*range(size), 1]
    ]
    right = spark.createDataFrame(right_rows, "k int, other int, blank int")
    joined_df = skew_safe_join(left, right, ["k"], join_on_greater, found="other")
    assert bag(joined_df) == bag(join_on_greater(left, right, ["k"]))


def test_indicator_clients_balances_tasks_for_skewed_tax_id(spark):
    counts_df = spark.range(400).selectExpr(
        f"{NTH_DAY} dates", SKEWED_INN, "'x' trg_name", "id value"
    )
    names_df = spark.range(400).selectExpr(
        SKEWED_INN, "string(id) AS name", *ALWAYS_VALID_BOUNDS
    )
    assert_balanced_tasks(
        indicator_clients(with_single_run(counts_df), with_single_run(names_df)),
        400 * 400,
    )


def test_firm_timeline_balances_tasks_for_skewed_tax_id(spark):
    firms_df = spark.range(400).selectExpr(
        "id", SKEWED_INN, "'x' AS name", *ALWAYS_VALID_BOUNDS, "0 AS is_deleted"
    )
    curators_df = firms_df.limit(0).selectExpr(
        "*", "name AS curator", "name AS department"
    )
    ratings_df = spark.range(400).selectExpr(
        SKEWED_INN,
        "string(id) AS category",
        f"{NTH_DAY} AS effective_from",
        f"{NTH_DAY} + INTERVAL '86399' SECOND AS effective_to",
    )
    assert_balanced_tasks(
        build_firm_timeline(firms_df, curators_df, ratings_df), 400 * 400
    )
