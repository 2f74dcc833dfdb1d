"""Test the resource usage of jobs: broadcasts, shuffles and partition sizes."""

import pytest
from pyspark.sql.functions import col, expr

from firmwatch.concurrency import run_in_parallel
from firmwatch.insights import queries as insights
from firmwatch.jobs import exports, monthly
from firmwatch.jobs.extracts import extract_incremental
from firmwatch.jobs.histories import merge_snapshots
from firmwatch.models import anomalies
from firmwatch.plans.indicators import join_prior_readings
from firmwatch.plans.registers import History, ratings_in_force
from firmwatch.plans.report import enrich_changes
from firmwatch.plans.runs import RUN_TS_COLUMN, Runs
from firmwatch.plans.supervision import Supervision
from firmwatch.quality.deliveries import find_key_violations
from firmwatch.session import report_settings
from firmwatch.sources.schemas import FORMS, OWN_FUNDS, RATINGS
from firmwatch.sources.source import LoadLog
from firmwatch.sources.text_files import load_snapshot, write_text_file
from firmwatch.storage.scratch import materialize
from firmwatch.storage.warehouse import Draft
from firmwatch.streaming import deliveries, facts
from firmwatch.streaming.commits import read_stream
from tests.helpers import bag, configured, executed_plan
from tests.sample_sources import LOADS, write_source, write_table
from tests.test_plans import LARGE_DATA_SETTINGS, DAY_ONE

ALL_RUNS = Runs(tuple(LOADS))
FORCED_SKEW_JOIN_SETTINGS = LARGE_DATA_SETTINGS | {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true"
}


def final_plan(df):
    return executed_plan(df).partition("== Initial Plan ==")[0]


def make_readings(spark, inn_expr="id"):
    key_exprs = (
        f"{inn_expr} AS inn",
        f"{DAY_ONE} + make_dt_interval(id % 2 * 30) AS dates",
    )
    other_exprs = (
        "string(id) AS name",
        "string(id DIV 99999) AS trg_name",
        "id % 7 + 1 AS runs",
    )
    return spark.range(0, 20_000, numPartitions=4).selectExpr(
        *key_exprs, *other_exprs, "id AS value"
    )


@pytest.fixture
def full_tasks(spark):
    """Fill input partitions to their size limit regardless of core count, as with large inputs."""
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    yield
    spark.conf.unset("spark.sql.files.minPartitionNum")


@pytest.fixture
def trusts_file_size(spark, tmp_path):
    """Yield a check for whether Spark broadcasts a table that fits the threshold only on disk."""
    path = str(tmp_path / "repetitive")
    spark.range(0, 100_000, numPartitions=1).selectExpr(
        "id % 20000 AS id"
    ).write.parquet(path)

    def is_broadcast():
        joined_df = spark.range(10**9).join(spark.read.parquet(path), "id", "left")
        return "Broadcast" in joined_df._jdf.queryExecution().executedPlan().toString()

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "512k"}):
        yield is_broadcast


def test_multi_run_ratings_are_not_broadcast(spark, messy_dir):
    ratings_df = ALL_RUNS.copy_per_run(
        ALL_RUNS.of_growing(LoadLog(spark, messy_dir).rows(RATINGS))
    )
    assert "Broadcast" not in executed_plan(
        ratings_in_force(ratings_df, [RUN_TS_COLUMN])
    )


def test_multi_run_registers_are_not_broadcast(spark, messy_dir):
    supervision = Supervision(LoadLog(spark, messy_dir), runs=ALL_RUNS)
    assert "Broadcast" not in executed_plan(supervision.reported_firms())


def test_monthly_run_broadcasts_account_for_compression(
    spark, warehouse, tmp_path, monkeypatch, trusts_file_size
):
    broadcast_flags = []
    original_report = Supervision.report

    def spy_report(supervision):
        broadcast_flags.append(trusts_file_size())
        return original_report(supervision)

    monkeypatch.setattr(Supervision, "report", spy_report)
    source = LoadLog(spark, write_source(tmp_path / "source", {}))
    monthly.run_month(source, warehouse, LOADS[0], stop_after=monthly.Step.REPORT)
    assert broadcast_flags == [False]
    assert trusts_file_size()


def test_overlapping_runs_restore_session_config(spark):
    original_conf = spark.conf.getAll
    contexts = [report_settings(spark) for _ in range(2)]
    for context in contexts:
        context.__enter__()
    for context in contexts:
        assert spark.conf.getAll != original_conf
        context.__exit__(None, None, None)
    assert spark.conf.getAll == original_conf


def test_run_overview_broadcasts_account_for_compression(
    spark, tmp_path, monkeypatch, trusts_file_size
):
    def fake_month_overview(*args):
        return spark.createDataFrame([(trusts_file_size(),)], "trusted boolean")

    monkeypatch.setattr(insights.summaries, "month_overview", fake_month_overview)
    monkeypatch.setattr(insights, "_OVERVIEW", "run_ts timestamp_ntz, trusted boolean")
    tables = {"company_snapshots": [(1, 10, "Фирма", None, None, LOADS[0])]}
    overviews_df = insights.warehouse_queries(
        spark, write_source(tmp_path / "source", tables)
    )
    assert overviews_df.collect() == [(LOADS[0], False)]


def test_pending_deliveries_are_batched_but_published_as_separate_editions(
    spark, warehouse, tmp_path, monkeypatch
):
    load_times = tuple(LOADS[:3])
    batches = []
    original_report = Supervision.report

    def spy_report(supervision):
        batches.append(supervision.runs.times)
        return original_report(supervision)

    monkeypatch.setattr(Supervision, "report", spy_report)
    firms = [
        (1, 10, f"Фирма {index}", None, None, load_ts)
        for index, load_ts in enumerate(load_times)
    ]
    source_dir = write_source(tmp_path / "source", {"company_snapshots": firms})
    for load_ts in load_times:
        deliveries.announce_delivery(spark, source_dir, load_ts)
    deliveries.start_delivery_stream(source_dir, warehouse).awaitTermination()

    assert batches == [load_times]
    for run_ts in load_times:
        versions = bag(warehouse.published(run_ts).read("company_history"), "load_ts")
        assert versions == {
            (load_ts,): 1 for load_ts in load_times if load_ts <= run_ts
        }


def test_month_rewrite_preserves_unchanged_versions_without_join(
    spark, warehouse, monkeypatch
):
    plans, original_add_by = [], Draft.add_by

    def spy_add_by(draft, table, by, rows, replaced):
        plans.append(executed_plan(rows))
        original_add_by(draft, table, by, rows, replaced)

    monkeypatch.setattr(Draft, "add_by", spy_add_by)
    first_ts, second_ts = LOADS[:2]
    ratings = [
        (1, "а", first_ts),
        (2, "а", first_ts),
        (1, "б", second_ts),
        (2, "а", second_ts),
    ]
    rows = [(inn, category, first_ts, load_ts) for inn, category, load_ts in ratings]
    history = History("ratings", RATINGS, None, month_of="dates")
    draft = warehouse.draft()
    for load_ts in (first_ts, second_ts):
        merge_snapshots(
            draft,
            history,
            spark.createDataFrame(rows, RATINGS.loaded_schema),
            [load_ts],
        )
    assert bag(draft.read("ratings"), "inn", "category", "load_ts") == dict.fromkeys(
        ratings[:3], 1
    )
    assert "Join" not in plans[1]


def test_prior_readings_join_avoids_extra_shuffle_unless_skewed(spark):
    def get_join_plan(current_df):
        return final_plan(
            join_prior_readings(current_df, make_readings(spark), runs=ALL_RUNS)
        )

    with configured(spark, FORCED_SKEW_JOIN_SETTINGS):
        assert get_join_plan(make_readings(spark)).count("Exchange") == 2
        assert "skew=true" in get_join_plan(
            make_readings(spark, "IF(id % 2 = 0, 0, id)")
        )


def test_compressed_delivery_is_smaller_and_round_trips(spark, tmp_path):
    texts = ['a "b", \\c', " два\nряда ", None]
    ratings = [(inn, texts[inn % 3], LOADS[0]) for inn in range(3000)] + [
        (None, None, None)
    ]
    ratings_df = spark.createDataFrame(ratings, RATINGS.schema).coalesce(1)
    sizes = {}
    for compressed in (False, True):
        output_dir = tmp_path / str(compressed)
        write_text_file(ratings_df, str(output_dir), RATINGS, compressed)
        assert bag(
            load_snapshot(spark, f"{output_dir}/{RATINGS.name}.csv", RATINGS)
        ) == bag(ratings_df)
        sizes[compressed] = sum(
            file.stat().st_size for file in output_dir.rglob("part-*")
        )
    assert sizes[True] < sizes[False] / 4


@pytest.mark.parametrize("is_hot", [False, True])
def test_changes_are_shuffled_once_unless_skewed(spark, is_hot):
    value_exprs = (
        "explode(array(-1.000001, -1.000001, -1.0)) AS was_value",
        "value * 1.0 AS now_value",
    )
    inn_expr = "IF(id % 2 = 0, 0, id)" if is_hot else "id"
    comparisons_df = make_readings(spark, inn_expr).selectExpr("*", *value_exprs)
    text_exprs = (
        f"name AS {name}" for name in ("category", "curator", "department", "other_dep")
    )
    matched_df = make_readings(spark).filter("inn % 5 != 4")
    lookup_df = matched_df.selectExpr(
        "inn", "dates", "5L AS runs", "inn > 9 AS is_credit_org", *text_exprs
    )

    with configured(spark, LARGE_DATA_SETTINGS):
        expected = bag(enrich_changes(comparisons_df, lookup_df))
        columns = enrich_changes(comparisons_df, lookup_df).columns
    with configured(spark, FORCED_SKEW_JOIN_SETTINGS):
        changes_df = enrich_changes(comparisons_df, lookup_df)
        assert bag(changes_df, *columns) == expected
        plan = final_plan(changes_df)
    assert ("skew=true" in plan, plan.count("Exchange")) == (is_hot, 3 if is_hot else 2)


def test_export_rows_are_numbered_without_shuffle(spark, tmp_path):
    export_dir = str(tmp_path)
    null_exprs = (
        f"CAST(NULL AS {field.data_type}) AS {field.name}"
        for field in exports.EXPORT_TABLE.fields
    )
    overrides = {"inn": col("id"), "name": expr("md5(string(id))")}
    exports.export_report(
        spark.range(20_000).selectExpr("id", *null_exprs).withColumns(overrides),
        export_dir,
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        exported_df = exports.read_export(spark, export_dir)
        assert "hashpartitioning" not in executed_plan(exported_df)
    assert bag(exported_df, "row_no", "inn") == {
        (inn + 1, inn): 1 for inn in range(20_000)
    }


def test_large_extract_is_not_sorted_in_single_task(
    spark, warehouse, tmp_path, full_tasks
):
    df = spark.range(0, 900_000, numPartitions=6)
    hash_exprs = (f"xxhash64(id, {seed}) AS v{seed}" for seed in range(3))
    df.selectExpr(*hash_exprs, f"{DAY_ONE} AS load_ts").write.parquet(
        str(tmp_path / "rows")
    )
    extract_df = extract_incremental(
        warehouse, "copy", spark.read.parquet(str(tmp_path / "rows"))
    )
    row_counts = [spark.read.parquet(file).count() for file in extract_df.inputFiles()]
    assert sum(row_counts) == 900_000 and max(row_counts) <= 300_000


def test_anomaly_scoring_scans_form_lines_once(spark, monkeypatch):
    plans = {}

    def spy_materialize(df, label):
        plans[label] = final_plan(df)
        return materialize(df, label)

    monkeypatch.setattr(anomalies, "materialize", spy_materialize)
    # The two line IDs fall on different pages.
    form_lines = [
        (1, 1, 9.0),
        (1, 10**9, 1.0),
        (2, 1, 1.0),
        (2, 10**9, 9.0),
        (None, 1, 5.0),
    ]
    lines_df = spark.createDataFrame(
        [(7, *line, LOADS[0]) for line in form_lines],
        "id bigint, form_id bigint, line_id bigint, value double, dates timestamp_ntz",
    )
    scores_df = anomalies.anomaly_scores(lines_df, lines_df, lines_df.select("form_id"))
    assert [row.firm_distance for row in scores_df.collect()] == pytest.approx(
        [0.4**0.5] * 2
    )
    assert plans["mixes"].count("Exchange") == 2


def test_key_validation_is_parallelized_across_files(
    spark, tmp_path, monkeypatch, full_tasks
):
    for index in range(30):
        write_table(
            tmp_path / "forms" / f"{index}.parquet", FORMS.name, [(1, index, LOADS[0])]
        )
    forms_df = spark.read.schema(FORMS.loaded_schema).parquet(str(tmp_path / "forms"))
    source = LoadLog(spark, write_source(tmp_path / "source", {}))
    original_raw = source.raw
    monkeypatch.setattr(
        source, "raw", lambda table: forms_df if table == FORMS else original_raw(table)
    )

    def check_keys():
        spark.sparkContext.setJobGroup("keys", "")
        return bag(find_key_violations(source), "problem", "row_count", "variants")

    assert run_in_parallel(spark, check_keys) == [{("conflict", 30, 30): 1}]
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("keys"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) >= 15


def test_form_line_stream_does_not_leak_partition_size_config(
    spark, warehouse, tmp_path, monkeypatch
):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    partition_sizes = []

    def spy_materialize(df, label):
        partition_sizes.append(df.sparkSession.conf.get(config_key))
        return materialize(df, label)

    monkeypatch.setattr(facts, "materialize", spy_materialize)
    write_table(
        tmp_path / "lines" / "0.parquet",
        OWN_FUNDS.name,
        [(1, 2, 3, None, *LOADS[:2])] * 2,
    )
    original_size = spark.conf.get(config_key)
    lines_df = read_stream(spark, str(tmp_path / "lines"), OWN_FUNDS)
    query = facts.ingest_form_lines(lines_df, warehouse)
    assert spark.conf.get(config_key) == original_size
    query.awaitTermination()
    assert partition_sizes == ["8m"]
    assert bag(facts.FORM_LINES.read(warehouse.published()), "copies") == {(2,): 1}
