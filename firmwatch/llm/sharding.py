"""Uniform random shuffle into shards with exact row counts.

In a uniform shuffle, the row counts sent from each partition to each shard follow a multivariate
hypergeometric distribution (Gustedt, "Efficient Sampling of Random Permutations", 2008). This
communication matrix is sampled first. Each partition then permutes its rows and splits them into
runs of the sampled lengths, the runs are exchanged, and each shard permutes the rows it receives.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    rand,
    shiftright,
)

from firmwatch.llm.execution import (
    search_sorted_right,
    assign_random_ranks,
    stored_steps,
    unwrap_row,
    wrap_row,
)
from firmwatch.storage.scratch import materialize

# monotonically_increasing_id stores the row number in these low bits and the partition id above.
_ROW_BITS = 33
_PARTITIONS_PER_BAND = 1024
_MAX_BROADCAST_CELLS = 8_000_000


def draw_without_replacement(
    rng: np.random.Generator, counts: np.ndarray, n: int
) -> np.ndarray:
    """Sample ``n`` items without replacement from ``counts`` and return the count per category.

    NumPy's own sampler is limited to a billion items. This one selects each item with equal
    probability, then repeats on the selected items if there are too many, or on the rest if too few.
    """
    sampled = np.zeros_like(counts)
    while n:
        selected = rng.binomial(counts, n / counts.sum())
        if selected.sum() > n:
            counts = selected
        else:
            sampled = sampled + selected
            counts = counts - selected
            n = n - selected.sum()
    return sampled


def sample_communication_matrix(
    rng: np.random.Generator, send_counts: np.ndarray, receive_counts: np.ndarray
) -> np.ndarray:
    """Sample the row count from each sender to each receiver, given the totals for both."""
    matrix = np.zeros((len(send_counts), len(receive_counts)), np.int64)
    for sender, count in enumerate(send_counts):
        matrix[sender] = draw_without_replacement(rng, receive_counts, count)
        receive_counts = receive_counts - matrix[sender]
    return matrix


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(list(matrix), pa.list_(pa.int64()))


def _compute_shard_boundaries(
    partition_sizes: DataFrame, num_shards: int, seed: int
) -> DataFrame:
    """Compute the end offset of each shard's run in each ``partition``, given its row ``count``.

    The matrix is first sampled for bands of partitions. A task then splits each band's row in the
    same way, so no process holds the full matrix. Remainder rows go to the first shards.
    """
    banded = partition_sizes.withColumn(
        "band", expr(f"partition DIV {_PARTITIONS_PER_BAND}")
    )
    bands = (
        banded.groupBy("band")
        .agg(F.sum("count").alias("sent"))
        .toArrow()
        .sort_by("band")
    )
    band_sizes = bands["sent"].to_numpy()
    base_size, remainder = divmod(int(band_sizes.sum()), num_shards)
    shard_sizes = base_size + (np.arange(num_shards) < remainder)
    band_matrix = sample_communication_matrix(
        np.random.default_rng(seed), band_sizes, shard_sizes
    )
    quotas = partition_sizes.sparkSession.createDataFrame(
        bands.append_column("quota", _to_list_array(band_matrix))
    )

    def split_band(partitions: pa.Table, quota: pa.Table) -> pa.Table:
        partitions, (band,) = partitions.sort_by("partition"), quota.to_pylist()
        rng = np.random.default_rng([seed, band["band"] + 1])
        partition_matrix = sample_communication_matrix(
            rng, partitions["count"].to_numpy(), np.array(band["quota"])
        )
        run_ends = _to_list_array(partition_matrix.cumsum(axis=1))
        return pa.table({"partition": partitions["partition"], "run_ends": run_ends})

    cogrouped = banded.groupBy("band").cogroup(quotas.groupBy("band"))
    return cogrouped.applyInArrow(split_band, "partition long, run_ends array<long>")


def shuffle_into_shards(df: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add or replace ``shard`` and ``slot``, the row's position in its shard; both are zero-based.

    Shard sizes differ by at most one, and every such assignment is equally likely. Column values
    are never inspected, so nulls, duplicates and hot keys need no special handling. The result is
    deterministic for the same files, input splits and seed. Rows are materialised once and shuffled
    once, or twice if the matrix is too large to broadcast.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    spark = df.sparkSession
    with stored_steps(spark):
        sorted_df = wrap_row(df, draw=rand(seed)).sortWithinPartitions("draw")
        indexed = sorted_df.select("row", monotonically_increasing_id().alias("place"))
        permuted = materialize(indexed, "permuted", outlive_scope=True)
        permuted = permuted.withColumn("partition", shiftright("place", _ROW_BITS))
        partition_sizes = materialize(permuted.groupBy("partition").count(), "sizes")
        boundaries = materialize(
            _compute_shard_boundaries(partition_sizes, num_shards, seed),
            "runs",
            outlive_scope=True,
        )
        if partition_sizes.count() * num_shards <= _MAX_BROADCAST_CELLS:
            boundaries = broadcast(boundaries)

    shard = search_sorted_right(
        col("place") % 2**_ROW_BITS, col("run_ends"), num_shards
    )
    sharded = permuted.join(boundaries, "partition").select(
        "row", "place", shard.alias("shard")
    )
    return unwrap_row(
        assign_random_ranks(sharded, "shard", "place", "slot", seed), "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, partitioned by ``shard`` with files sorted by ``slot``."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
