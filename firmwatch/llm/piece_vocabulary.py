"""A SentencePiece BPE vocabulary and encoder.

Encoding starts from single characters. Every adjacent pair that concatenates to a vocabulary piece
is a merge candidate; the highest-scoring candidate is merged first, with ties going to the leftmost.
"""

import heapq
from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from firmwatch.llm.arrays import Ragged, Segments, lengths_to_offsets

SPACE_MARK = "▁"

_NO_PIECE = -1
_MAX_VECTORIZED_WIDTH = 48


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def normalize_texts(texts: pa.Array) -> Ragged:
    """Convert texts to bytes, replacing space marks and prepending a space to non-empty texts."""
    data = Ragged.from_texts(pc.replace_substring(texts, SPACE_MARK, " "))
    non_empty = data.lengths > 0
    values = np.insert(data.values, data.offsets[:-1][non_empty], ord(" "))
    return Ragged(values, lengths_to_offsets(data.lengths + non_empty))


class PieceVocabulary:
    """Lookup tables for a BPE model with byte fallback and no normalisation rules."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARK, " "): piece_id
            for piece_id in range(self.size)
            if not any(is_special(piece_id) for is_special in checks)
        }
        self.merges = {
            self.ids[text[:split]] * self.size + self.ids[text[split:]]: piece_id
            for text, piece_id in self.ids.items()
            for split in range(1, len(text))
            if text[:split] in self.ids and text[split:] in self.ids
        }
        # Each array ends with a sentinel entry for _NO_PIECE, the result of a failed lookup.
        scores = [*map(processor.get_score, range(self.size)), -np.inf]
        self._ranks = np.unique(np.negative(scores), return_inverse=True)[1].astype(
            np.int32
        )
        self._rank_list = self._ranks.tolist()
        self._pairs = pd.Index(list(self.merges))
        self._merged = np.array([*self.merges.values(), _NO_PIECE], np.int32)

        byte_pieces = [f"<0x{byte:02X}>" for byte in range(256)]
        self._byte_ids = np.array(processor.piece_to_id(byte_pieces), np.int32)
        self._character_ids = np.full(0x110000, _NO_PIECE, np.int32)
        self._never_joined = np.tile(_is_utf8_start_byte(np.arange(256)), (256, 1))
        for text, piece_id in self.ids.items():
            if len(text) == 1:
                self._character_ids[ord(text)] = piece_id
        utf8_pieces = [text.encode() for text in self.ids]
        for pair in {pair for piece in utf8_pieces for pair in zip(piece, piece[1:])}:
            self._never_joined[pair] = False

    def symbols(self, texts: Ragged) -> Ragged:
        """Map each character to its piece id, falling back to byte pieces, which never merge."""
        is_start = _is_utf8_start_byte(texts.values)
        code_points = np.frombuffer(
            texts.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        pieces = self._character_ids[code_points][
            np.cumsum(is_start, dtype=np.int32) - 1
        ]
        is_unknown = pieces == _NO_PIECE
        pieces[is_unknown] = self._byte_ids[texts.values[is_unknown]]
        return Ragged(pieces, texts.offsets).filter(is_start | is_unknown)

    def merge(self, symbols: Sequence[int]) -> list[int]:
        """Apply BPE merges to one sequence in O(n log n) using a priority queue."""
        pieces, end = [*symbols, _NO_PIECE], len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 2))
        heap: list[tuple[int, int, int]] = []

        def lookup_merge(left: int) -> int | None:
            first = pieces[left]
            second = pieces[next_pos[left]]
            return (
                None
                if second == _NO_PIECE
                else self.merges.get(first * self.size + second)
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (piece_id := lookup_merge(left)) is not None:
                heapq.heappush(heap, (self._rank_list[piece_id], left, piece_id))

        for position in range(end - 1):
            push_candidate(position)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                pieces[left], pieces[right] = piece_id, _NO_PIECE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [piece_id for piece_id in pieces if piece_id != _NO_PIECE]

    def _spelled(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        return self._merged[self._pairs.get_indexer(keys.ravel())].reshape(keys.shape)

    def _merge_at(
        self, pieces: np.ndarray, candidates: np.ndarray, best: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the best pair in each row and recompute the two adjacent merge candidates."""
        rows = np.arange(len(best))
        left_of_best = np.arange(candidates.shape[1]) < best[:, None]
        pieces = np.where(left_of_best, pieces[:, :-1], pieces[:, 1:])
        pieces[rows, best] = candidates[rows, best]
        candidates = np.where(
            left_of_best[:, :-1], candidates[:, :-1], candidates[:, 1:]
        )
        for pair_pos in (best - 1, best):
            row = np.flatnonzero((pair_pos >= 0) & (pair_pos < candidates.shape[1]))
            col = pair_pos[row]
            candidates[row, col] = self._spelled(pieces[row, col], pieces[row, col + 1])
        return pieces, candidates

    def merge_all(self, sequences: Ragged) -> Ragged:
        """Apply BPE merges to a batch of sequences.

        Short sequences of equal length are stacked into a matrix and merge their best pairs in one
        vectorised step. The merged rows are one piece shorter and carry over to the next matrix.
        """
        lengths = sequences.lengths
        result = np.where(np.repeat(lengths == 1, lengths), sequences.values, _NO_PIECE)
        for row in np.flatnonzero(lengths > _MAX_VECTORIZED_WIDTH):
            start, end = sequences.offsets[row : row + 2]
            merged = self.merge(sequences.values[start:end].tolist())
            result[start : start + len(merged)] = merged

        pending = []
        for width in range(_MAX_VECTORIZED_WIDTH, 1, -1):
            starts = sequences.offsets[:-1][lengths == width]
            pieces = sequences.values[starts[:, None] + np.arange(width)]
            new_rows = starts, pieces, self._spelled(pieces[:, :-1], pieces[:, 1:])
            starts, pieces, candidates = map(np.concatenate, zip(new_rows, *pending))
            best = self._ranks[candidates].argmin(axis=1)
            active = candidates[np.arange(len(best)), best] != _NO_PIECE
            result[starts[~active, None] + np.arange(width)] = pieces[~active]
            pending = [
                (
                    starts[active],
                    *self._merge_at(pieces[active], candidates[active], best[active]),
                )
            ]
        starts, pieces, _ = pending[0]
        result[starts] = pieces[:, 0]
        return Ragged(result, sequences.offsets).filter(result != _NO_PIECE)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as piece ids.

        A merge cannot span two bytes that are never adjacent in any piece. Texts are split at
        those boundaries, and each distinct segment is merged only once.
        """
        data = normalize_texts(texts)
        byte_pairs = np.roll(data.values, 1).astype(np.uint16) << 8 | data.values
        segments = Segments.cut(data, self._never_joined.ravel()[byte_pairs])
        return segments.spell(self.merge_all(self.symbols(segments.distinct)))


@cache
def load_vocabulary(model: bytes) -> PieceVocabulary:
    """Build the vocabulary from a serialised model, cached per process."""
    return PieceVocabulary(model)


def read_model(path: str) -> bytes:
    """Read a model file as bytes to ship with tasks, raising ValueError if it is unsupported."""
    with open(path, "rb") as file:
        model = file.read()
    vocabulary = load_vocabulary(model)
    probe = "  Ａ\t\U0010fffd " + "".join(vocabulary.ids)
    if vocabulary.encode(
        pa.array([probe])
    ).values.tolist() != vocabulary.library.encode(probe):
        raise ValueError(
            f"{path} is not a merge-type model with byte fallback and no normaliser"
        )
    return model
