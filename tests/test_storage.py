"""Tests for warehouse publishing, rollback and scratch storage."""

from datetime import datetime
from pathlib import Path

import pytest

from firmwatch.concurrency import run_in_parallel
from firmwatch.jobs.extracts import extract_incremental, append_to_month_partitions
from firmwatch.jobs.marks import read_watermark
from firmwatch.storage.scratch import materialize, scratch_location, scratch_scope
from firmwatch.storage.warehouse import Warehouse
from tests.helpers import bag

JUNE, JULY, AUGUST = (datetime(2022, month, 15) for month in (6, 7, 8))


def publish_numbers(warehouse, num_rows, run_ts):
    draft = warehouse.draft()
    draft.replace("numbers", warehouse.spark.range(num_rows))
    return draft.publish(run_ts)


def test_draft_changes_are_invisible_to_readers(spark, warehouse):
    publish_numbers(warehouse, 1, JUNE)
    draft = warehouse.draft("job")
    draft.append("numbers", spark.range(5))
    draft.save_progress("job")

    assert warehouse.published().read("numbers").count() == 1
    assert warehouse.draft().read("numbers").count() == 1
    assert warehouse.draft("job").read("numbers").count() == 6


def test_concurrent_publish_invalidates_saved_progress(spark, warehouse):
    stale_draft = warehouse.draft("job")
    stale_draft.replace("other", spark.range(1))
    stale_draft.save_progress("job")
    publish_numbers(warehouse, 1, JUNE)

    assert warehouse.draft("job").tables == ["numbers"]
    with pytest.raises(FileExistsError):
        stale_draft.publish()


def test_rollback_reverts_later_runs_without_deleting_files(warehouse):
    publish_numbers(warehouse, 1, JUNE)
    july_edition = publish_numbers(warehouse, 2, JULY)
    assert warehouse.published(JUNE).read("numbers").count() == 1

    assert warehouse.roll_back(JUNE).runs == [JUNE]
    assert warehouse.published().read("numbers").count() == 1
    assert july_edition.read("numbers").count() == 2
    with pytest.raises(KeyError):
        warehouse.published(JULY)
    (unused_dir,) = warehouse.unused_folders(editions_kept=1)
    assert warehouse.spark.read.parquet(unused_dir).count() == 2
    assert warehouse.unused_folders(editions_kept=2) == []


def test_warehouse_path_supports_unicode_and_spaces(spark, tmp_path):
    draft = Warehouse(spark, f"{tmp_path}/склад 1/").draft()
    draft.add_by(
        "numbers", "parity", spark.range(5).selectExpr("id", "string(id % 2) AS parity")
    )
    assert set(bag(draft.publish().read("numbers", ["1"]))) == {(1,), (3,)}


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {"spark.checkpoint.dir": str(tmp_path)}.get)
    materialized_df = materialize(spark.range(3), "numbers")
    assert all(
        path.startswith(f"file://{tmp_path}/") for path in materialized_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).exists()

    outer_df = materialize(spark.range(1), "before")
    with scratch_scope(spark):
        (inner_df,) = run_in_parallel(spark, lambda: materialize(outer_df, "inner"))
        result_df = materialize(inner_df, "result", outlive_scope=True)
    assert [exists(df) for df in (outer_df, inner_df, result_df)] == [True, False, True]


def test_view_does_not_apply_to_rows_appended_later(spark, warehouse):
    draft = warehouse.draft()
    draft.replace("numbers", spark.range(4).selectExpr("id", "id AS run", "0 AS spare"))
    draft.narrow("numbers", "run < 2", {"id": "id + 10"}, hidden=["run"])
    draft.drop_column("numbers", "spare")
    draft.append("numbers", spark.range(7, 8))
    assert sorted(bag(draft.publish().read("numbers"))) == [(7,), (10,), (11,)]


def test_scratch_location_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", {}.get)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_location(spark, "numbers")


def test_incremental_extract_completes_load_at_watermark_idempotently(spark, warehouse):
    rows = [(1, JUNE), (2, JULY), (2, JULY), (3, JULY), (None, AUGUST)]
    full_df = spark.createDataFrame(rows, "v int, load_ts timestamp_ntz")
    extract_incremental(
        warehouse, "copy", spark.createDataFrame(rows[:2], full_df.schema)
    )

    extracted_df = extract_incremental(warehouse, "copy", full_df)
    assert bag(extracted_df, "v", "is_new") == {
        (2, False): 2,
        (3, False): 1,
        (None, True): 1,
    }
    extract_incremental(warehouse, "copy", full_df)
    assert bag(warehouse.published().read("copy")) == bag(full_df)
    assert read_watermark(warehouse.published(), "copy") == AUGUST


def test_load_writes_only_to_affected_month_partitions(spark, warehouse):
    april = datetime(2022, 4, 30)
    may = datetime(2022, 5, 31)
    rows = [(april, JUNE), (may, JUNE), (may, JULY), (None, JULY)]
    df = spark.createDataFrame(rows, "dates timestamp_ntz, load_ts timestamp_ntz")
    for load_ts in (JUNE, JULY, JULY):
        append_to_month_partitions(warehouse, "lines", df, load_ts)

    partition_dirs = Path(warehouse.root, "lines").glob("month=*")
    write_counts = {path.name: len(list(path.iterdir())) for path in partition_dirs}
    assert write_counts == {"month=2022-04": 1, "month=2022-05": 2, "month=undated": 1}
    assert bag(warehouse.published().read("lines")) == bag(df)
