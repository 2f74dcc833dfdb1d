"""Pack documents into training sequences using minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so bins are planned from the length histogram. It has
at most ``capacity`` entries regardless of corpus size, and one plan covers the whole corpus. Spark
then ranks the pieces within each length and joins them to their planned placements.
"""

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    inline,
    make_valid_utf8,
    monotonically_increasing_id,
    when,
)

from firmwatch.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from firmwatch.llm.byte_pairs import load_encoder, read_tokenizer
from firmwatch.llm.execution import (
    MEGABYTE,
    map_batches,
    assign_random_ranks,
    stored_steps,
    unwrap_row,
    text_or_empty,
    wrap_row,
)
from firmwatch.storage.scratch import materialize

_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_bin",
    "first_bin",
    "first_offset",
)
_MAX_BROADCAST_PLACEMENTS = 1_000_000


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32) per
    piece. Each text is tokenized in full and ``eos_id`` is appended; null text is treated as empty.
    Only documents longer than ``capacity`` are split, and only their first piece may be partial.
    Each row is a separate document, even if its ID is null or duplicated. Other columns are ignored.
    """
    definition = read_tokenizer(tokenizer_path)

    def tokenize_batch(texts: pa.Array) -> pa.Array:
        ids = load_encoder(definition).encode(texts).append(eos_id)
        piece_counts = -(-ids.lengths // capacity)
        pieces = Ragged(
            concat_ranges(0, piece_counts), lengths_to_offsets(piece_counts)
        )
        ends = ids.lengths[pieces.owners] - capacity * (
            piece_counts[pieces.owners] - 1 - pieces.values
        )
        lengths = np.minimum(ends, capacity)
        piece_structs = make_struct_array(
            piece=pieces.values.astype(np.int32),
            start=ends - lengths,
            length=lengths,
            ids=Ragged(ids.values, lengths_to_offsets(lengths))
            .to_binary()
            .cast(pa.binary()),
        )
        return pa.ListArray.from_arrays(
            pa.array(pieces.offsets, pa.int32()), piece_structs
        )

    schema = "array<struct<piece int, start long, length long, ids binary>>"
    pieces_col = map_batches(
        tokenize_batch, schema, make_valid_utf8(text_or_empty()), size=12 * MEGABYTE
    )
    return docs.select("doc_id", inline(pieces_col))


def solve_subset_sum(histogram: Mapping[int, int], capacity: int) -> Counter:
    """Select the lengths with the largest sum that does not exceed ``capacity``.

    ``histogram`` maps lengths to available counts, longest first. Bit s of ``reachable`` is set if
    some combination sums to s. The search stops at the first exact fit, which saves short pieces
    for later bins that need them.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in histogram.items():
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= reachable << length & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining_sum = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> remaining_sum & 1:
            selected[length] += 1
            remaining_sum -= length
    return selected


def plan_bins(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Yield each packing pattern (counts by length) and the number of consecutive bins using it.

    A bin starts with the longest remaining piece and is filled as fully as possible. The pattern
    stays optimal while enough pieces remain, so all of its bins are allocated at once.
    """
    remaining = dict(sorted(histogram.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        pattern = solve_subset_sum(
            {**remaining, longest: remaining[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del remaining[length]
        yield pattern, num_bins


def _plan_placements(histogram: Mapping[int, int], capacity: int) -> pa.Table:
    """Build a table mapping each piece length and rank range to its bins and offsets."""
    rows, next_rank, first_bin = [], Counter(), 0
    for pattern, num_bins in plan_bins(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            end_rank = next_rank[length] + num_bins * count
            rows.append((length, next_rank[length], end_rank, count, first_bin, offset))
            next_rank[length], offset = end_rank, offset + length * count
        first_bin += num_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_PLACEMENT_COLUMNS)).T
    return pa.table(dict(zip(_PLACEMENT_COLUMNS, columns)))


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Bin-pack rows by ``length``, adding or replacing zero-based ``sequence_id`` and ``offset``.

    Each sequence is contiguous, with a total length of at most ``capacity``. Pieces of equal length
    are assigned randomly, so adjacent documents are not packed together. Duplicate rows count as
    separate pieces. Both columns are null if ``length`` is null or outside 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    with stored_steps(spark):
        length = when(col("length").between(1, capacity), col("length")).otherwise(0)
        with_row_ids = wrap_row(
            pieces, length=length, serial=monotonically_increasing_id()
        )
        materialized = materialize(with_row_ids, "pieces", outlive_scope=True)
    plan = _plan_placements(
        dict(materialized.filter("length > 0").groupBy("length").count().collect()),
        capacity,
    )
    placements = spark.createDataFrame(plan).withColumnRenamed("length", "planned")
    if len(plan) <= _MAX_BROADCAST_PLACEMENTS:
        placements = broadcast(placements)
    join_condition = expr("length = planned AND rank >= first_rank AND rank < end_rank")
    packed = (
        assign_random_ranks(materialized, "length", "serial", "rank", seed)
        .join(placements, join_condition, "left")
        .selectExpr(
            "row",
            "first_bin + (rank - first_rank) DIV per_bin AS sequence_id",
            "first_offset + (rank - first_rank) % per_bin * length AS offset",
        )
    )
    return unwrap_row(packed, "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id`` and list the pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
