"""A monthly run shuffles non-skewed firms' rows once and never shuffles unchanged report rows."""

from datetime import datetime
from itertools import product

import pytest
from pyspark.sql.functions import expr, spark_partition_id, xxhash64

from firmwatch import rules
from firmwatch.jobs import histories, monthly
from firmwatch.operators import membership, skew
from firmwatch.operators.history import next_versions, rejected_rows, scd2_init
from firmwatch.plans.indicators import join_prior_readings
from firmwatch.plans.registers import TRIGGER_HISTORY, History
from firmwatch.plans.runs import RUN_TS_COLUMN, Runs, restrict_to_runs
from firmwatch.session import report_settings, run_settings
from firmwatch.sources.schemas import RATINGS
from firmwatch.sources.source import LoadLog
from firmwatch.sql_specs import sql_spec
from tests.helpers import bag, configured
from tests.parity import assert_matches_sql
from tests.sample_sources import LOADS, write_source
from tests.test_footprint import (
    ALL_RUNS,
    FORCED_SKEW_JOIN_SETTINGS,
    final_plan,
    make_readings,
)


def test_run_merges_only_potentially_changed_report_rows(
    spark, warehouse, tmp_path, monkeypatch
):
    # Synthetic brokers, one of which corrects its client count in the second run.
    first_run = datetime(2022, 2, 15)
    second_run = datetime(2022, 3, 15)
    report_date = datetime(2022, 1, 31)
    firm_runs = list(product(range(200), (first_run, second_run)))
    activity = next(iter(rules.ACTIVITIES))
    counts = [(inn, activity, 20, report_date, first_run) for inn in range(200)]
    tables = {
        "company_snapshots": [
            (inn, inn, "Фирма", None, None, run) for inn, run in firm_runs
        ],
        "license_snapshots": [(inn, inn, "PT_BR", run) for inn, run in firm_runs],
        "client_counts": [*counts, (7, activity, 1, report_date, second_run)],
    }
    source = LoadLog(spark, write_source(tmp_path / "source", tables))
    merged_row_counts = []

    def spy_next_versions(stored, seen, loads, tracking):
        if tracking == TRIGGER_HISTORY.tracking:
            merged_row_counts.append(
                seen.count() + (0 if stored is None else stored.count())
            )
        return next_versions(stored, seen, loads, tracking)

    monkeypatch.setattr(histories, "next_versions", spy_next_versions)
    for run_ts in (first_run, second_run):
        edition = monthly.run_month(source, warehouse, run_ts)
    versions = bag(edition.read(TRIGGER_HISTORY.name), "effective_from", "trg_nowvalue")
    assert versions == {(first_run, 20): 200, (second_run, 21): 1}
    assert merged_row_counts[0] == 0 and 2 <= merged_row_counts[1] < 40


@pytest.mark.parametrize("cut", [1, 2])
def test_merge_runs_matches_scd2_from_full_snapshots(spark, warehouse, cut):
    history = History("ratings", RATINGS, month_of="dates")
    run_times = tuple(LOADS[:3])
    rows = [
        (inn, category, datetime(2022, inn % 3 + 1, 1), run_mask)
        for inn, run_masks in enumerate(product(range(8), repeat=3))
        for category, run_mask in zip(("a", "a", None), run_masks)
        if run_mask
    ]
    df = spark.createDataFrame(
        [*rows, (None, "a", None, 7)], f"{RATINGS.schema}, runs bigint"
    )
    draft = warehouse.draft()
    passes = {run_times[:cut]: f"% {1 << cut}", run_times[cut:]: f">> {cut}"}
    with run_settings(spark):
        for pass_times, mask_op in passes.items():
            histories.merge_runs(
                draft,
                history,
                restrict_to_runs(df, expr(f"runs {mask_op}")),
                Runs(pass_times),
            )

    snapshots = (
        Runs(run_times).copy_per_run(df).withColumnRenamed(RUN_TS_COLUMN, "load_ts")
    )
    assert bag(draft.read(history.name)) == bag(
        scd2_init(snapshots, run_times, history.tracking)
    )
    quarantined = draft.read(histories.quarantine_table_name(history))
    assert bag(quarantined) == bag(rejected_rows(snapshots, history.tracking))


def test_membership_filter_has_no_false_negatives_when_saturated(spark, monkeypatch):
    def collect_matching_ids():
        hashes = spark.range(1000).select(xxhash64("id").alias("hash"))
        return {
            row.id
            for row in spark.range(9000)
            .filter(membership.sieve(hashes, "id"))
            .collect()
        }

    unsaturated_matches = collect_matching_ids()
    monkeypatch.setattr(membership, "MOST_SIEVE_WORDS", 8)
    assert (
        set(range(1000)) <= unsaturated_matches & collect_matching_ids()
        and len(unsaturated_matches) < 1400
    )


def compared(rows):
    return join_prior_readings(rows.filter("value % 3 != 0"), rows, runs=ALL_RUNS)


def test_non_skewed_keys_are_shuffled_once(spark):
    readings = make_readings(spark, "id DIV 4")
    with configured(spark, FORCED_SKEW_JOIN_SETTINGS), report_settings(spark):
        pairs = skew.compute_with_hot_key_isolation(readings, "inn", compared)
        assert bag(pairs) == bag(compared(readings))
        assert final_plan(pairs).count("- Exchange") == 1


def test_hot_and_null_keys_span_multiple_partitions(spark):
    def add_partition_id(rows):
        return rows.withColumn("task", spark_partition_id())

    readings = make_readings(
        spark, "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN NULL ELSE id % 100 END"
    )
    with report_settings(spark):
        result = skew.compute_with_hot_key_isolation(readings, "inn", add_partition_id)
        assert bag(result.drop("task")) == bag(readings)
        firms = [inn for inn, _ in bag(result, "inn", "task")]
    assert {inn for inn in firms if firms.count(inn) > 1} == {0, None}


@pytest.mark.parametrize(
    ("inn", "times_read"),
    [
        ("id DIV 4", 2),
        ("IF(id % 2 = 0, 0, id)", 3),
        ("IF(id = 7, NULL, id)", 3),
        ("CASE WHEN id = 7 THEN NULL WHEN id < 9000 THEN id % 3 ELSE id END", 4),
    ],
    ids=["ordinary", "hot", "null", "hot_and_null"],
)
def test_input_is_rescanned_only_for_key_categories_present(spark, inn, times_read):
    readings = make_readings(spark, inn).select("runs", "inn")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with report_settings(spark):
        result = skew.compute_with_hot_key_isolation(
            readings.mapInArrow(count_rows, readings.schema), "inn", lambda df: df
        )
        assert bag(result) == bag(readings)
    assert rows_read.value == times_read * readings.count()


def test_hot_key_isolation_handles_empty_input_and_all_null_keys(spark):
    null_keys_df = make_readings(spark, "bigint(NULL)")
    with report_settings(spark):
        for readings in (null_keys_df, null_keys_df.filter("value < 0")):
            assert bag(
                skew.compute_with_hot_key_isolation(readings, "inn", lambda df: df)
            ) == bag(readings)


def test_history_is_independent_of_hot_key_threshold(
    spark, warehouse, messy_dir, monkeypatch
):
    monkeypatch.setattr(skew, "MOST_ROWS_TOGETHER", 12)
    edition = monthly.catch_up(LoadLog(spark, messy_dir), warehouse)
    history = edition.read(TRIGGER_HISTORY.name).drop("load_ts")
    assert_matches_sql(history, sql_spec("trigger_history"), messy_dir)
