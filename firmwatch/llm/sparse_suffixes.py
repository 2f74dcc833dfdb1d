"""Vectorised suffix selection and comparison for a word-level sparse suffix array.

A *window* is a sequence of ``min_words`` words. Its *anchor* is the position of its minimiser: the
n-gram of ``seed_words`` words with the smallest hash, the *seed*. Identical windows have anchors at
the same offset, so only suffixes at anchors need sorting, about one in sixteen. Consecutive windows
usually share an anchor; a set of an anchor's windows is stored as a bitmask, the earliest in bit 0.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from firmwatch.llm.arrays import (
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    make_struct_array,
)
from firmwatch.llm.words import Words

ANCHORS_TYPE = "array<struct<start int, windows int, lead int, seed long>>"

_MAX_WINDOWS_PER_ANCHOR = 32
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _word_matrix(
    texts: pa.ChunkedArray, width: int, *, backwards: bool = False
) -> np.ndarray:
    """Dictionary-encode words into a matrix with one row per text, padded with -1."""
    words = Words(texts.combine_chunks())
    word_ids = Ragged(
        words.spellings().dictionary_encode().indices.to_numpy(), words.offsets
    )
    rows = word_ids.owners
    columns = concat_ranges(0, words.counts)
    matrix = np.full((len(texts), width), -1, np.int32)
    matrix[rows, words.counts[rows] - 1 - columns if backwards else columns] = (
        word_ids.values
    )
    return matrix


def _common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    prefix_matches = np.logical_and.accumulate(matrix[1:] == matrix[:-1], axis=1)
    return np.append(0, prefix_matches.sum(axis=1))


def _rebatch_by_seed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch input sorted by seed so that no seed is split across batches."""
    buffered: list[pa.Table] = []
    for batch in batches:
        table = pa.concat_tables([*buffered, pa.table(batch)])
        seeds = table["seed"].to_numpy()
        last_seed_start = int(np.searchsorted(seeds, seeds[-1]))
        buffered = [table.slice(last_seed_start)]
        if last_seed_start:
            yield table.slice(0, last_seed_start)
    yield from buffered


@dataclass(frozen=True)
class SparseSuffixes:
    """Finds the first occurrence of every window of ``min_words`` words."""

    min_words: int

    @property
    def offsets(self) -> int:
        """The number of candidate anchor positions in a window."""
        return min(_MAX_WINDOWS_PER_ANCHOR, max(1, 2 * self.min_words // 3))

    @property
    def seed_words(self) -> int:
        """The length of a minimiser, in words."""
        return self.min_words - self.offsets + 1

    def anchors(self, texts: pa.Array) -> pa.Array:
        """Compute each text's anchors, each covering ``windows`` windows from word ``start``.

        The anchor is ``lead`` words after ``start``. Its ``seed`` is null if identical windows
        occur earlier in the same text, which keeps periodic texts out of the sort.
        """
        words = Words(texts)
        counts = np.maximum(words.counts - self.min_words + 1, 0)
        windows = Ragged(
            concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)
        )
        positions = np.arange(max(len(words.starts) - self.seed_words + 1, 0))
        seeds = words.run_hashes(positions, self.seed_words)
        minima = _sliding_minimum(
            seeds & ~_LOW_32_BITS_MASK | positions.view(np.uint64), self.offsets
        )
        window_anchors = (minima[windows.values] & _LOW_32_BITS_MASK).view(np.int64)

        is_new_anchor = np.diff(window_anchors, prepend=-1) != 0
        starts = windows.filter(is_new_anchor)
        anchors = window_anchors[is_new_anchor]
        windows_per_anchor = np.diff(
            np.flatnonzero(is_new_anchor), append=len(is_new_anchor)
        )
        span_hashes = words.run_hashes(
            starts.values, windows_per_anchor + self.min_words - 1
        )
        is_duplicate = np.ones(len(anchors), bool)
        _, first_indices = np.unique(
            span_hashes + mix64(starts.owners.view(np.uint64)), return_index=True
        )
        is_duplicate[first_indices] = False
        anchor_structs = make_struct_array(
            start=(starts.values - words.offsets[starts.owners]).astype(np.int32),
            windows=windows_per_anchor.astype(np.int32),
            lead=(anchors - starts.values).astype(np.int32),
            seed=pa.array(seeds[anchors].view(np.int64), mask=is_duplicate),
        )
        return pa.ListArray.from_arrays(
            pa.array(starts.offsets, pa.int32()), anchor_structs
        )

    def first_windows(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each anchor's ``firsts`` bitmask of first-occurrence windows from sorted suffixes.

        Comparing adjacent ``suffix`` values extends matches to the right. Sorting the reversed
        ``before`` words and comparing those extends matches to the left. Two windows are identical
        if they fall in the same run of sufficiently long matches in both sort orders.
        """
        for table in _rebatch_by_seed(batches):
            right_lcp = _common_prefix_lengths(
                _word_matrix(table["suffix"], self.min_words)
            )
            before = _word_matrix(table["before"], self.offsets, backwards=True)
            left_order = before.view(f"V{before.strides[0]}").ravel().argsort()
            left_lcp = _common_prefix_lengths(before[left_order])
            left_rank = left_order.argsort()

            key = table["key"].combine_chunks().flatten()
            sort_keys = [
                *(field.cast(pa.int64()).fill_null(0) for field in key),
                table["start"],
            ]
            corpus_order = np.lexsort(
                [column.to_numpy() for column in reversed(sort_keys)]
            )
            lead, windows = (
                table[name].to_numpy().astype(int) for name in ("lead", "windows")
            )
            first_masks = np.zeros(len(table), np.int64)
            for offset in range(self.offsets):
                window = lead - offset
                rows = corpus_order[((window >= 0) & (window < windows))[corpus_order]]
                right_run = np.cumsum(right_lcp < self.min_words - offset)[rows]
                left_run = np.cumsum(left_lcp < offset)[left_rank[rows]]
                first_rows = rows[
                    np.unique(right_run << 32 | left_run, return_index=True)[1]
                ]
                first_masks[first_rows] |= 1 << window[first_rows]
            result = table.select(["key", "start"]).append_column(
                "firsts", pa.array(first_masks)
            )
            yield from result.filter(first_masks != 0).to_batches()

    def cut(self, texts: pa.Array, starts: pa.Array, masks: pa.Array) -> pa.Array:
        """Remove the masked windows, returning the remaining ``text`` and the merged ``spans``.

        Each span's trailing whitespace is also removed, or its leading whitespace if it ends a text.
        """
        words = Words(texts)
        anchors = Ragged.from_lists(starts)
        bits = Ragged.from_lists(masks).values[:, None] >> np.arange(self.offsets) & 1
        anchor, window = np.nonzero(bits)
        # Leave a gap of one word index between texts so that their spans never merge.
        padded_offsets = words.offsets + np.arange(len(words.offsets))
        windows = np.sort(
            (padded_offsets[anchors.owners] + anchors.values)[anchor] + window
        )
        is_new_span = np.diff(windows, prepend=-2 * self.min_words) > self.min_words
        spans = Ragged(
            windows[is_new_span], np.searchsorted(windows[is_new_span], padded_offsets)
        )
        rows = spans.owners
        start = spans.values - rows
        end = windows[np.roll(is_new_span, -1)] + self.min_words - rows

        at_start = start == words.offsets[rows]
        at_end = end == words.offsets[rows + 1]
        start_byte = np.where(
            at_end & ~at_start, words.ends[start - 1], words.starts[start]
        )
        end_byte = np.where(at_end, words.ends[end - 1], words.starts[end - at_end])
        coverage_deltas = np.zeros(len(words.data.values) + 1, np.int8)
        coverage_deltas[start_byte] += 1
        coverage_deltas[end_byte] -= 1
        remaining = words.data.filter(
            np.cumsum(coverage_deltas[:-1], dtype=np.int8) == 0
        )
        span_structs = make_struct_array(
            first_word=start - words.offsets[rows], n_words=end - start
        )
        return make_struct_array(
            text=remaining.to_binary().cast(pa.string(), safe=False),
            spans=pa.ListArray.from_arrays(
                pa.array(spans.offsets, pa.int32()), span_structs
            ),
        )
