"""Exact top-k inner product search using distributed histogram selection.

Queries and rows are partitioned into blocks, and each task scores a query block against a row block.
The full score matrix is never stored or sorted. Each pass builds a per-query histogram over the range
known to contain the kth score, then narrows the range to one bin. A final pass selects the rows that
score at or above the kth score.

Only the first pass scores all pairs. Later passes prune blocks whose maximum score is below the
query's range. Barring ties, about k blocks remain per query, regardless of the total block count.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    floor,
    lit,
    pmod,
    row_number,
    transform,
    xxhash64,
)

from firmwatch.llm.arrays import Ragged, concat_ranges
from firmwatch.llm.execution import stored_steps
from firmwatch.storage.scratch import materialize

_BIN_BITS = 10
_SCORE_BATCH_SIZE = 2**19
_LONG = np.iinfo(np.int64)
_EXACT_DOUBLE_LIMIT = 2.0**52
_HISTOGRAM_SCHEMA = "serial long, row_block long, needed long, lowest long, count long"
_CANDIDATE_SCHEMA = "serial long, query_id long, vec_id long, score long"


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(scale * x).

    Drops rows with a null id, a null embedding, or any null or non-finite component.
    """
    is_valid = (
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(x) < double('Infinity'))"
    )
    vector = transform("embedding", lambda x: floor(x.cast("double") * scale))
    return embeddings.filter(is_valid).select("vec_id", vector.alias("vector"))


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    vectors = Ragged.from_lists(table["vector"].combine_chunks())
    matrix = np.zeros((len(table), width), np.int64)
    matrix[vectors.owners, concat_ranges(0, vectors.lengths)] = vectors.values
    return matrix


def _score_in_batches(
    queries: pa.Table, rows: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each query batch, its scores against all rows, and a mask excluding self-matches."""
    width = max(table["width"].to_numpy().max(initial=0) for table in (queries, rows))
    right = _to_matrix(rows, width).T
    right_doubles = right.astype(float)
    max_abs = np.abs(right_doubles).max(initial=0)
    batch_size = max(1, _SCORE_BATCH_SIZE // max(len(rows), 2**_BIN_BITS))
    for offset in range(0, max(len(queries), 1), batch_size):
        batch = queries.slice(offset, batch_size)
        left = _to_matrix(batch, width)
        float_scores = left.astype(float) @ right_doubles
        if (
            np.abs(left.astype(float)).sum(axis=1).max(initial=0) * max_abs
            < _EXACT_DOUBLE_LIMIT
        ):
            scores = float_scores.astype(np.int64)
        else:
            out_of_range = [float_scores >= _LONG.max, float_scores <= _LONG.min]
            scores = np.select(out_of_range, [_LONG.max, _LONG.min], left @ right)
        yield batch, scores, batch["vec_id"].to_numpy()[:, None] != rows[
            "vec_id"
        ].to_numpy()


def _append_bin_columns(
    probes: pa.Table, lower_bounds: np.ndarray, counts: np.ndarray
) -> pa.Table:
    return probes.append_column("lowest", pa.array(lower_bounds)).append_column(
        "count", pa.array(counts)
    )


def _compute_histograms(
    shift: int, bins: int, queries: pa.Table, rows: pa.Table
) -> Iterator[pa.Table]:
    """Yield per-query score histograms: ``bins`` bins of width ``2**shift``, starting at ``lowest``.

    A bin is omitted if higher bins already hold the ``needed`` scores, as it cannot contain the kth.
    An extra sentinel row with ``count`` 0 stores the query's maximum score in this block in ``lowest``.
    """
    for batch, scores, eligible in _score_in_batches(queries, rows):
        first_bin = batch["lowest"].to_numpy()[:, None] >> shift
        score_bins = scores >> shift
        in_range = (
            eligible
            & (score_bins >= first_bin)
            & (score_bins <= first_bin + (bins - 1))
        )
        flat_indices = (score_bins - first_bin + bins * np.arange(len(batch))[:, None])[
            in_range
        ]
        counts = np.bincount(flat_indices, minlength=len(batch) * bins).reshape(
            -1, bins
        )
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        query_idx, bin_idx = np.nonzero(
            (counts > 0) & (counts_above < batch["needed"].to_numpy()[:, None])
        )
        probes = batch.select(["serial", "row_block", "needed"])
        yield _append_bin_columns(
            probes.take(query_idx),
            first_bin[query_idx, 0] + bin_idx << shift,
            counts[query_idx, bin_idx],
        )
        max_scores = scores.max(axis=1, where=eligible, initial=_LONG.min)
        yield _append_bin_columns(probes, max_scores, np.zeros_like(max_scores))


def _select_candidates(queries: pa.Table, rows: pa.Table) -> Iterator[pa.Table]:
    """Yield rows above each query's kth score, plus the ``needed`` ties with the smallest ids."""
    rows = rows.sort_by("vec_id")
    for batch, scores, eligible in _score_in_batches(queries, rows):
        kth, needed = (batch[name].to_numpy()[:, None] for name in ("lowest", "needed"))
        tied = eligible & (scores == kth)
        query_idx, row_idx = np.nonzero(
            eligible & (scores > kth) | tied & (tied.cumsum(axis=1) <= needed)
        )
        yield pa.table(
            {
                "serial": batch["serial"].take(query_idx),
                "query_id": batch["vec_id"].take(query_idx),
                "vec_id": rows["vec_id"].take(row_idx),
                "score": scores[query_idx, row_idx],
            }
        )


class _VectorSet:
    """Materialized query or corpus vectors, with their count and maximum L2 norm."""

    def __init__(self, vectors: DataFrame, label: str) -> None:
        prepared = vectors.dropna(subset=["vec_id", "vector"]).selectExpr(
            "monotonically_increasing_id() AS serial",
            "bigint(vec_id)",
            "CAST(vector AS array<long>)",
            "size(vector) AS width",
        )
        self.table = materialize(prepared, label)
        squared_norm = "aggregate(vector, 0D, (sum, x) -> sum + pow(coalesce(x, 0), 2))"
        self.count, max_norm = self.table.selectExpr(
            "count(*)", f"sqrt(max({squared_norm}))"
        ).first()
        self.longest = max_norm or 0


def _hash_to_block(num_blocks: str | int) -> Column:
    return pmod(xxhash64("serial"), num_blocks)


class _ScoringPass(NamedTuple):
    """Inputs to one pass: the corpus rows, and a copy of each query per ``row_block`` it probes.

    On both sides, ``query_blocks`` is the number of query blocks for that ``row_block``.
    """

    visits: DataFrame
    rows: DataFrame

    def over_tiles(self, func: Callable, schema: str) -> DataFrame:
        """Apply ``func`` to each tile: a row block paired with one of its query blocks."""

        def process_tile(query_block: pa.Table, row_block: pa.Table) -> pa.Table:
            return pa.concat_tables(func(query_block, row_block))

        tile_keys = "query_block", "row_block"
        probes = self.visits.withColumn("query_block", _hash_to_block("query_blocks"))
        replicated = self.rows.selectExpr(
            "*", "explode(sequence(0L, query_blocks - 1)) AS query_block"
        )
        query_groups, row_groups = (
            df.drop("query_blocks").groupBy(*tile_keys) for df in (probes, replicated)
        )
        return query_groups.cogroup(row_groups).applyInArrow(process_tile, schema)


def _select_kth_bins(histograms: DataFrame) -> DataFrame:
    """Return the bin containing each query's kth score and the number of scores needed from it."""
    window = Window.partitionBy("serial").orderBy(desc("lowest"))
    return (
        histograms.groupBy("serial", "needed", "lowest")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "needed", col("needed") + col("count") - F.sum("count").over(window)
        )
        .filter("needed > 0")
        .groupBy("serial")
        .agg(F.min("lowest").alias("lowest"), F.min("needed").alias("needed"))
    )


def _plan_next_pass(
    histograms: DataFrame, queries: DataFrame, rows: DataFrame, block_rows: int
) -> _ScoringPass:
    """Narrow each query's score range and prune the row blocks whose maximum score is below it."""
    max_scores = histograms.filter("count = 0").selectExpr(
        "serial", "row_block", "lowest AS best"
    )
    ranges = _select_kth_bins(histograms.filter("count > 0"))
    probes = materialize(
        max_scores.join(ranges, "serial").filter("best >= lowest"), "visits"
    )
    query_blocks = ceil(count("*") / block_rows).alias("query_blocks")
    block_counts = materialize(probes.groupBy("row_block").agg(query_blocks), "loads")
    routed_queries = queries.join(probes.join(block_counts, "row_block"), "serial")
    return _ScoringPass(routed_queries, rows.join(block_counts, "row_block"))


def top_k(
    queries: DataFrame, rows: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return the top ``k`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; rows with a null in either are dropped.
    Missing and null components are treated as zero. Rows with the query's own id are excluded, and
    ties are broken by ascending id. Neither input is deduplicated. Scores that overflow are clamped
    to the int64 range. Other columns are ignored. Each task holds two blocks of ``block_rows`` rows.
    """
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with stored_steps(spark):
        query_set = _VectorSet(queries, "queries")
        corpus = _VectorSet(rows, "rows")
        query_blocks = max(1, math.ceil(query_set.count / block_rows))
        row_blocks = math.ceil(
            max(corpus.count / block_rows, num_partitions / query_blocks)
        )
        blocked_corpus = corpus.table.withColumn(
            "row_block", _hash_to_block(row_blocks)
        )

        # By the Cauchy-Schwarz inequality, all scores lie in a range of width 2**bits around zero.
        bits = min(
            64,
            math.ceil(query_set.longest * corpus.longest * 1.001 + 1).bit_length() + 1,
        )
        initial_state = {
            "lowest": -(2 ** (bits - 1)),
            "needed": k,
            "query_blocks": query_blocks,
        }
        all_probes = query_set.table.withColumns(
            {name: lit(value).cast("long") for name, value in initial_state.items()}
        ).selectExpr("*", f"explode(sequence(0L, {row_blocks - 1})) AS row_block")
        current_pass = _ScoringPass(
            all_probes, blocked_corpus.withColumn("query_blocks", lit(query_blocks))
        )
        while bits:
            shift = max(0, bits - _BIN_BITS)
            histogram_func = partial(_compute_histograms, shift, 2 ** (bits - shift))
            histograms = materialize(
                current_pass.over_tiles(histogram_func, _HISTOGRAM_SCHEMA), "histograms"
            )
            current_pass, bits = (
                _plan_next_pass(
                    histograms, query_set.table, blocked_corpus, block_rows
                ),
                shift,
            )

        rank_window = Window.partitionBy("serial").orderBy(desc("score"), "vec_id")
        ranked = current_pass.over_tiles(_select_candidates, _CANDIDATE_SCHEMA).select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        return materialize(
            ranked.filter(col("rank") <= k), "neighbours", outlive_scope=True
        )
