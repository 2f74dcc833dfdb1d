"""Intermediate tables, written to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from firmwatch.storage.folder import Folder

# Stack of folders for the active ``scratch_scope`` contexts, innermost last.
_SCOPES: ContextVar[tuple[str, ...]] = ContextVar("scratch_scopes", default=())

# On a locally mounted path, Hadoop writes a checksum file next to each file and may spawn a chmod
# process for both. Parquet pages have their own checksums. Other file systems are not affected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()


@cache
def _application_folder(application_id: str, shared: str) -> str:
    spark = SparkSession.active()
    return Folder(spark, shared).create_temporary_folder(f"firmwatch-{application_id}")


def application_folder(spark: SparkSession) -> str:
    """A folder under ``spark.checkpoint.dir`` that lasts as long as the application."""
    return _application_folder(spark.sparkContext.applicationId, _shared_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store scratch tables created in this context in a new folder, and delete it on exit."""
    with Folder(spark, application_folder(spark)).temporary_folder("scope") as folder:
        token = _SCOPES.set((*_SCOPES.get(), folder))
        try:
            yield
        finally:
            _SCOPES.reset(token)


def scratch_location(
    spark: SparkSession, label: str, *, outlive_scope: bool = False
) -> str:
    """Return a unique path in the current scope, or in its parent if ``outlive_scope`` is set.

    The path is deleted when that scope exits. The outermost scope is the application.
    """
    scopes = _SCOPES.get()[:-1] if outlive_scope else _SCOPES.get()
    return (
        f"{scopes[-1] if scopes else application_folder(spark)}/{label}-{uuid4().hex}"
    )


def materialize(
    frame: DataFrame, label: str, *, outlive_scope: bool = False
) -> DataFrame:
    """Write ``frame`` to a scratch table and read it back, so that it is computed only once.

    This truncates the lineage and gives the optimizer accurate size statistics: Spark then
    broadcasts the table only if it is below the broadcast threshold, and shuffles it otherwise.
    """
    spark = frame.sparkSession
    path = scratch_location(spark, label, outlive_scope=outlive_scope)
    frame.write.options(**_NO_CHECKSUM_OPTIONS).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
