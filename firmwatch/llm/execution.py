"""Execution helpers for corpus operators: size-bounded Arrow batches and shuffle file cleanup."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    isnull,
    lit,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from firmwatch.operators.skew import TOTAL, TiledOrdering, with_running_aggregate
from firmwatch.storage.folder import Folder
from firmwatch.storage.scratch import application_folder, scratch_scope

MEGABYTE = 2**20

_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


@cache
def _ship_package_once(application_id: str) -> None:
    spark = SparkSession.active()
    package_dir = Path(__file__).parents[1]
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    folder = Folder(spark, application_folder(spark))
    filename = f"firmwatch-{uuid4().hex}.zip"
    folder.create_file(filename, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{folder.location}/{filename}")


def ship_package() -> None:
    """Distribute this package so executors can import it without having it installed."""
    _ship_package_once(SparkSession.active().sparkContext.applicationId)


class _StepSettings:
    """Reference-counted context that applies ``_STEP_SETTINGS`` until the last thread exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._conf = spark.conf
        self._lock = threading.Lock()
        self._users = 0
        self._other = dict(_STEP_SETTINGS)

    def _count(self, delta: int) -> None:
        with self._lock:
            if 0 in (self._users, self._users + delta):
                for key, value in self._other.items():
                    self._other[key] = self._conf.get(key)
                    self._conf.set(key, value)
            self._users += delta

    def __enter__(self) -> None:
        self._count(+1)

    def __exit__(self, *exc_info: object) -> None:
        self._count(-1)


_SETTINGS_BY_SESSION: dict[SparkSession, _StepSettings] = {}


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Open a scope for steps that each materialize a scratch table, deleted on exit.

    A step's shuffle files are removed as soon as its table is written, since recovery starts from
    the table. Peak shuffle disk usage is thus the job's largest shuffle rather than their sum.
    """
    ship_package()
    with _SETTINGS_BY_SESSION.setdefault(spark, _StepSettings(spark)), scratch_scope(
        spark
    ):
        yield


def _iter_slices(column: pa.Array, size: int) -> Iterator[slice]:
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_fn(column).fill_null(0).to_numpy(), dtype=np.int64) // size
    )
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(column)]
    return map(slice, bounds, bounds[1:])


def map_batches(
    batch_fn: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = MEGABYTE,
) -> Column:
    """Apply ``batch_fn`` to Arrow arrays of ``columns`` and return the result as a column.

    Each call receives whole rows totalling about ``size`` bytes or list elements of the first
    column. The UDF is marked nondeterministic only to stop the optimizer from inlining it into a
    filter or another function, which would evaluate it twice.
    """

    @arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(arrays[0], size):
                yield batch_fn(*(array[row_slice] for array in arrays))

    ship_package()
    return apply_in_slices.asNondeterministic()(*columns)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def document_key() -> Column:
    """Return a composite document key that sorts by ``doc_id`` (nulls last), then by text hash.

    Rows with the same ID and text are treated as the same document.
    """
    return struct(
        isnull("doc_id").alias("unnamed"),
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def wrap_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest all columns of ``df`` in a ``row`` struct to avoid name clashes, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *aliased_cols)


def unwrap_row(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_cols)


def search_sorted_right(value: Column, sorted_array: Column, length: int) -> Column:
    """Count elements <= ``value`` in an ascending array of size ``length`` by binary search."""

    def advance(position: Column, step: Column) -> Column:
        can_advance = try_element_at(sorted_array, position + step) <= value
        return when(can_advance, position + step).otherwise(position)

    steps = lit([2**bit for bit in range(length.bit_length(), -1, -1)])
    return aggregate(steps, lit(0), advance)


def assign_random_ranks(
    df: DataFrame, group_col: str, id_col: str, rank_col: str, seed: int
) -> DataFrame:
    """Add ``rank_col``, a zero-based row number in random order within each ``group_col`` value.

    ``id_col`` must be a unique long column, and ``df`` should be materialized. Every group is
    distributed across all tasks, regardless of its size.
    """
    tile_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    hashed = df.withColumn("draw", xxhash64(lit(seed), id_col))
    ordering = TiledOrdering([group_col], "draw", shiftright("draw", 64 - tile_bits))
    return with_running_aggregate(hashed, ordering, rank_col, TOTAL, lit(1)).drop(
        "draw"
    )
