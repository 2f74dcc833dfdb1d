"""Flat NumPy views of Arrow batches, for vectorized processing of all rows in a task."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    result = np.repeat(starts - offsets[:-1], lengths)
    result += np.arange(offsets[-1])
    return result


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow struct array from the given fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class Ragged(NamedTuple):
    """A ragged array of variable-length rows: row i is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_texts(cls, texts: pa.Array) -> Self:
        """Build a ragged array of UTF-8 bytes from Arrow strings, which must be non-null."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_lists(cls, lists: pa.Array, null: float = 0) -> Self:
        """Convert numeric Arrow lists. Null lists become empty; ``null`` fills null elements."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().fill_null(null).to_numpy(), lengths_to_offsets(lengths)
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        offsets = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        lengths = self.lengths[row_indices]
        return Ragged(
            self.values[concat_ranges(self.offsets[row_indices], lengths)],
            lengths_to_offsets(lengths),
        )

    def filter(self, mask: np.ndarray) -> "Ragged":
        """Keep only the values where ``mask`` is true, preserving all rows."""
        selected_indices = np.flatnonzero(mask)
        return Ragged(
            self.values[selected_indices],
            np.searchsorted(selected_indices, self.offsets),
        )

    def regroup(self, group_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each pair of adjacent ``group_offsets`` into one row."""
        return Ragged(self.values, self.offsets[group_offsets])

    def reduce(self, operation: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with ``operation``, returning zero for empty rows."""
        is_nonempty = self.lengths > 0
        result = np.zeros(len(is_nonempty), self.values.dtype)
        result[is_nonempty] = operation.reduceat(
            self.values, self.offsets[:-1][is_nonempty]
        )
        return result

    def tally(self) -> tuple["Ragged", np.ndarray]:
        """Return each row's distinct values in ascending order, with their counts in that row."""
        sorted_rows = Ragged(self.values.copy(), self.offsets)
        for row in sorted_rows.rows():
            row.sort()
        is_first_occurrence = np.ones(len(self.values) + 1, bool)
        is_first_occurrence[1:-1] = sorted_rows.values[1:] != sorted_rows.values[:-1]
        is_first_occurrence[self.offsets] = True
        return sorted_rows.filter(is_first_occurrence[:-1]), np.diff(
            np.flatnonzero(is_first_occurrence)
        )

    def append(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert the bytes of each row to an Arrow binary value."""
        buffers = (
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, list(buffers)
        )


class Segments(NamedTuple):
    """Text segments, such as words, dictionary-encoded so each distinct one is processed once.

    ``distinct`` is in order of first appearance, and ``numbers`` holds each text's indices into it.
    """

    distinct: Ragged
    numbers: Ragged

    @classmethod
    def cut(cls, texts: Ragged, split_mask: np.ndarray) -> Self:
        """Split at text boundaries and before each byte where ``split_mask`` is true."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = Ragged(texts.values, boundaries).to_binary().dictionary_encode()
        segment_ids = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, texts.offsets)
        )
        return cls(Ragged.from_texts(encoded.dictionary), segment_ids)

    def spell(self, segment_results: Ragged) -> Ragged:
        """Given one result per distinct segment, concatenate the results for each text."""
        return segment_results.take(self.numbers.values).regroup(self.numbers.offsets)
