"""Vectorized word tokenization and 64-bit hashing of word n-grams."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from firmwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

# Word byte lookup tables: anything but ASCII whitespace, or ASCII alphanumerics plus non-ASCII.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

SHINGLE_WORDS = 5

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_BASE = int(GOLDEN_GAMMA)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    Word i is ``data.values[starts[i] : ends[i]]``, and text t spans the words from ``offsets[t]`` up
    to ``offsets[t + 1]``. ``lower`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, alphabet: bytes = NOT_SPACE, lower: bool = False
    ) -> None:
        values, text_offsets = Ragged.from_texts(texts)
        content = values.tobytes().lower() if lower else values.tobytes()
        is_word_byte = np.frombuffer(content.translate(alphabet), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
        continues_word[text_offsets] = False
        self._inside = is_word_byte
        self.data = Ragged(np.frombuffer(content, np.uint8), text_offsets)
        self.starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        self.ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, text_offsets)
        self.counts = np.diff(self.offsets)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word as an Arrow binary array."""
        word_bytes = self.data.values[self._inside]
        return Ragged(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        ).to_binary()

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each full word, computed in 8-byte blocks."""
        padded = np.append(self.data.values, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_blocks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
            content = (
                uint64_view[positions] & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
            )
            return mix64(content + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

        lengths = self.ends - self.starts
        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        byte_offsets = 8 * concat_ranges(1, extra_blocks)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] += Ragged(
            tail_hashes, lengths_to_offsets(extra_blocks)
        ).reduce()
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(self.hashes * _powers(_BASE, num_words), out=prefix_sums[1:])
        return prefix_sums, _powers(pow(_BASE, -1, 2**64), num_words)

    def run_hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return position-independent hashes of the n-grams starting at the given word indices."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[starts + lengths] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    def shingles(self, size: int = SHINGLE_WORDS) -> Ragged:
        """Hash each text's ``size``-word shingles. A shorter, non-empty text yields one shingle."""
        widths = np.minimum(self.counts, size)
        counts = np.where(self.counts > 0, self.counts - widths + 1, 0)
        hashes = self.run_hashes(
            concat_ranges(self.offsets[:-1], counts), np.repeat(widths, counts)
        )
        return Ragged(hashes, lengths_to_offsets(counts))


def shingle_sets(texts: pa.Array, size: int = SHINGLE_WORDS) -> Ragged:
    """Return the distinct hashes of each text's lowercased word shingles, in ascending order."""
    return Words(texts, lower=True).shingles(size).tally()[0]
