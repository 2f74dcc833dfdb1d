"""Tests that corpus operators restore session settings and clean up scratch tables."""

from contextvars import copy_context
from pathlib import Path

from firmwatch.llm.execution import stored_steps
from firmwatch.llm.repeated_passages import remove_repeated_passages
from firmwatch.storage.scratch import application_folder
from tests.llm.corpus import make_documents

CODEC = "spark.sql.parquet.compression.codec"


def test_overlapping_jobs_restore_session_settings(spark):
    original_codec = spark.conf.get(CODEC)
    jobs = [(copy_context(), stored_steps(spark)) for _ in range(2)]
    for context, steps in jobs:
        context.run(steps.__enter__)
    for context, steps in jobs:
        assert spark.conf.get(CODEC) == "zstd"
        context.run(steps.__exit__, None, None, None)
    assert spark.conf.get(CODEC) == original_codec


def test_retains_only_scratch_table_backing_the_result(spark):
    scratch_dir = Path(application_folder(spark))
    initial_paths = set(scratch_dir.iterdir())
    remove_repeated_passages(
        make_documents(spark, [(1, "a b"), (2, "a b")]), min_words=2
    )
    remaining_tables = [
        path.name.split("-")[0]
        for path in set(scratch_dir.iterdir()) - initial_paths
        if path.is_dir()
    ]
    assert remaining_tables == ["repeats"]
