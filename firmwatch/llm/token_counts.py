"""Exact SentencePiece token counts from a finite-state transducer, without materializing tokens.

A state is the text read since the last token boundary that further input cannot change. Each
transition emits the number of tokens it finalizes. Texts are split into chunks, which run through
the transducer as one vectorized batch. This maps each chunk's entry states to exit states and
counts, and a prefix scan composes the maps. One long text is as fast as many short ones.
"""

from functools import cache, lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from firmwatch.llm.arrays import GOLDEN_GAMMA, Ragged, lengths_to_offsets
from firmwatch.llm.execution import MEGABYTE, map_batches, text_or_empty
from firmwatch.llm.piece_vocabulary import (
    PieceVocabulary,
    load_vocabulary,
    normalize_texts,
    read_model,
)

# Prime, so that chunk boundaries in a periodic text quickly cover every phase of the period.
CHUNK_LETTERS = 251
_LOOK_BACK = 12

_START = 0
# Reserved input letters: end of text, and any character that appears in no merge.
_END, _LONER = 0, 1
_LETTER_BITS, _COUNT_BITS = 16, 8
_TABLE_BITS = 22
_EMPTY = -1
_STATES_KEPT = 500_000


class CountingTransducer:
    """A deterministic transducer that compiles transitions lazily on first use.

    The full transition table would be far too large, and a corpus uses little of it. Transitions
    are cached in a fixed-size hash table that is cleared when half full.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        merged_pieces = [text for text in vocabulary.ids if len(text) > 1]
        self._unfinished = {
            text[:end] for text in merged_pieces for end in range(len(text))
        }
        self._lengths = {piece: len(text) for text, piece in vocabulary.ids.items()}
        self._characters = dict(
            enumerate(sorted(set("".join(merged_pieces))), start=_LONER + 1)
        )
        self._letters = np.full(vocabulary.size, _LONER, np.uint16)
        for letter, character in self._characters.items():
            self._letters[vocabulary.ids[character]] = letter
        self._boundaries = lru_cache(2**18)(self._find_boundaries)
        self._forget_states()

    def _forget_states(self) -> None:
        self._pending, self._states = [""], {"": _START}
        self._forget_transitions()

    def _forget_transitions(self) -> None:
        self._keys = np.full(2**_TABLE_BITS, _EMPTY, np.int64)
        self._targets = np.zeros(2**_TABLE_BITS, np.uint32)
        self._compiled = 0

    def _find_boundaries(self, text: str) -> int:
        """Return a bitmask of the token end positions in ``text``."""
        pieces = self._vocabulary.merge(
            [self._vocabulary.ids[character] for character in text]
        )
        return sum(
            1 << end for end in accumulate(self._lengths[piece] for piece in pieces)
        )

    def _settle(self, pending: str, letter: int) -> tuple[str, int]:
        """Consume one letter and return the new pending text and the number of finalized tokens.

        A prefix ending at a token boundary tokenizes the same way on its own as in the full text.
        The text after the last boundary so far must be a prefix of a vocabulary piece. A boundary
        is therefore final if it appears for every possible position of that last boundary.
        """
        if letter in (_END, _LONER):
            return "", self._boundaries(pending).bit_count() + (letter == _LONER)
        text = pending + self._characters[letter]
        final_mask = -1
        for split in range(len(text) + 1):
            if final_mask and text[split:] in self._unfinished:
                final_mask &= self._boundaries(text[:split])
        return text[max(final_mask.bit_length() - 1, 0) :], final_mask.bit_count()

    def _compile(self, key: int, slot: int) -> int:
        state, letter = divmod(key, 2**_LETTER_BITS)
        pending, count = self._settle(self._pending[state], letter)
        if count >= 2**_COUNT_BITS:
            raise ValueError("this vocabulary looks too far ahead for a transducer")
        if pending not in self._states:
            self._states[pending] = len(self._pending)
            self._pending.append(pending)
        if 2 * self._compiled >= len(self._keys):
            self._forget_transitions()
        while self._keys[slot] != _EMPTY:
            slot -= 1
        target = self._states[pending] << _COUNT_BITS | count
        self._keys[slot], self._targets[slot] = key, target
        self._compiled += 1
        return target

    def _step(self, states: np.ndarray, letters: np.ndarray) -> np.ndarray:
        """Look up one transition per chunk. Linear probing descends and wraps via negative indices."""
        keys = states << _LETTER_BITS | letters
        home_slots = (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - _TABLE_BITS).view(
            np.int64
        )
        targets = self._targets[home_slots].astype(np.int64)
        misses = np.flatnonzero(self._keys[home_slots] != keys)
        slots, uncached = home_slots[misses], []
        while len(misses):
            probed_keys = self._keys[slots]
            targets[misses] = self._targets[slots]
            uncached.extend(misses[probed_keys == _EMPTY].tolist())
            is_collision = (probed_keys != keys[misses]) & (probed_keys != _EMPTY)
            misses = misses[is_collision]
            slots = slots[is_collision] - 1
        if uncached:
            uncached_keys = keys[uncached].tolist()
            slot_by_key = dict(zip(uncached_keys, home_slots[uncached].tolist()))
            compiled = {
                key: self._compile(key, slot) for key, slot in slot_by_key.items()
            }
            targets[uncached] = [compiled[key] for key in uncached_keys]
        return targets

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each chunk's exit state and token count, given its entry state."""
        counts = np.zeros(len(states), np.int64)
        for letters in np.ascontiguousarray(chunks.T):
            targets = self._step(states, letters)
            states = targets >> _COUNT_BITS
            counts += targets & 2**_COUNT_BITS - 1
        return states, counts

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if len(self._pending) > _STATES_KEPT:
            self._forget_states()
        symbols = self._vocabulary.symbols(normalize_texts(texts))
        chunk_offsets = lengths_to_offsets(symbols.lengths // CHUNK_LETTERS + 1)
        stream = np.full(chunk_offsets[-1] * CHUNK_LETTERS, _END, np.uint16)
        letters = Ragged(self._letters[symbols.values], symbols.offsets)
        for start, row in zip(chunk_offsets * CHUNK_LETTERS, letters.rows()):
            stream[start : start + len(row)] = row
        running_totals = prefix_scan(
            *compute_state_maps(self, stream.reshape(-1, CHUNK_LETTERS))
        )
        return np.diff(np.append(0, running_totals)[chunk_offsets])


def compute_state_maps(
    transducer: CountingTransducer, chunks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each (chunk, entry index) pair to the next chunk's entry index and a token count.

    Entry 0 is a speculative state computed from the last few letters of the previous chunk, and is
    nearly always correct. Any other exit state of the previous chunk is added as a new entry, until
    every exit state has a matching entry.
    """
    rows = np.arange(len(chunks))
    speculative_states, _ = transducer.run(
        np.full(len(rows) - 1, _START), chunks[:-1, -_LOOK_BACK:]
    )
    entries = np.concatenate([[_START], speculative_states, [_START]])[:, None]
    successors, counts = np.zeros_like(entries), np.zeros_like(entries)
    columns = np.zeros_like(rows)
    while len(rows):
        exits, counts[rows, columns] = transducer.run(
            entries[rows, columns], chunks[rows]
        )
        if (entries[rows + 1, -1] != _EMPTY).any():
            entries = np.pad(entries, ((0, 0), (0, 1)), constant_values=_EMPTY)
            successors, counts = (
                np.pad(table, ((0, 0), (0, 1))) for table in (successors, counts)
            )
        next_entries = entries[rows + 1]
        next_columns = (
            (next_entries == exits[:, None]) | (next_entries == _EMPTY)
        ).argmax(axis=1)
        successors[rows, columns] = next_columns
        is_new = entries[rows + 1, next_columns] == _EMPTY
        rows = rows[is_new] + 1
        columns = next_columns[is_new]
        entries[rows, columns] = exits[is_new]
    return successors[:-1], counts[:-1]


def prefix_scan(successors: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, starting from entry 0 of the first.

    Each pass composes every map with the one ``stride`` chunks before it (Hillis and Steele, 1986).
    """
    successors = successors.copy()
    counts = counts.copy()
    stride = 1
    while stride < len(successors):
        indices = successors[:-stride]
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], indices, axis=1
        )
        successors[stride:] = np.take_along_axis(successors[stride:], indices, axis=1)
        stride *= 2
    return counts[:, 0]


@cache
def _load_transducer(model: bytes) -> CountingTransducer:
    return CountingTransducer(load_vocabulary(model))


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text``, excluding BOS and EOS.

    Null and empty texts have zero tokens, and strings such as ``<s>`` are treated as plain text.
    All rows are preserved, including duplicates. Does not trigger a shuffle.
    """
    model = read_model(model_path)

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_load_transducer(model).count(texts))

    text = make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "n_tokens", map_batches(count_batch_tokens, "long", text, size=2 * MEGABYTE)
    )
