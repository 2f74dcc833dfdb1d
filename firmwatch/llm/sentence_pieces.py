"""SentencePiece encoding and decoding of columns, verified per batch against the library.

Both are map-only: there is no shuffle, and a task holds a few megabytes of text at a time.
"""

import codecs
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from firmwatch.llm.arrays import Ragged
from firmwatch.llm.execution import MEGABYTE, map_batches, text_or_empty
from firmwatch.llm.piece_vocabulary import PieceVocabulary, load_vocabulary, read_model

_DECODE_ERROR_HANDLER = "firmwatch.replace_each_byte"
codecs.register_error(_DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1))


class LibraryMismatchError(RuntimeError):
    """Raised when a result differs from the sentencepiece library's output."""


class PieceDecoder:
    """Decodes piece ids to text."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.library = processor = vocabulary.library
        all_ids = range(vocabulary.size)
        self._is_byte = np.array([processor.is_byte(piece_id) for piece_id in all_ids])
        self._has_leading_space = np.zeros(vocabulary.size, bool)
        surfaces = [b""] * vocabulary.size
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        for piece_id in np.flatnonzero(self._is_byte).tolist():
            surfaces[piece_id] = bytes(
                [int(processor.id_to_piece(piece_id).strip("<>"), 16)]
            )
        for text, piece_id in vocabulary.ids.items():
            surfaces[piece_id] = text.encode()
            self._has_leading_space[piece_id] = text.startswith(" ")
        self._surfaces = Ragged.from_texts(pa.array(surfaces))
        self._is_control = self._surfaces.lengths == 0

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row, stripping the leading space added during encoding.

        Control pieces produce no text, but they terminate a run of byte pieces.
        """
        bounds = np.union1d(ids.offsets, np.flatnonzero(self._is_control[ids.values]))
        runs = self._surfaces.take(ids.values).regroup(bounds).rows()
        parts = [run.tobytes().decode(errors=_DECODE_ERROR_HANDLER) for run in runs]
        part_offsets = np.searchsorted(bounds, ids.offsets)
        non_control_ids = ids.filter(~self._is_control[ids.values]).rows()
        return [
            "".join(parts[start:end])[self._has_leading_space[row[:1]].sum() :]
            for start, end, row in zip(part_offsets, part_offsets[1:], non_control_ids)
        ]


@cache
def _load_decoder(model: bytes) -> PieceDecoder:
    return PieceDecoder(load_vocabulary(model))


def encode_pieces(
    docs: DataFrame, model_path: str, *, add_end: bool = True, verify: bool = True
) -> DataFrame:
    """Add or replace ``ids``: the piece ids of the full ``text``, plus the EOS id if ``add_end``.

    Null text is treated as empty and has no pieces; invalid UTF-8 bytes become U+FFFD. All rows are
    preserved, including duplicates. With ``verify``, each text is also encoded by the library and
    any mismatch fails the job; this accounts for about two thirds of the runtime.
    """
    model = read_model(model_path)

    def encode_batch(texts: pa.Array) -> pa.Array:
        vocabulary = load_vocabulary(model)
        ids = vocabulary.encode(texts)
        if verify:
            for text, row in zip(texts.to_pylist(), ids.rows()):
                if row.tolist() != vocabulary.library.encode(text):
                    raise LibraryMismatchError(
                        f"in encoding the text that starts {text[:80]!r}"
                    )
        return (ids.append(vocabulary.library.eos_id()) if add_end else ids).to_lists()

    text = make_valid_utf8(text_or_empty())
    return docs.withColumn(
        "ids", map_batches(encode_batch, "array<int>", text, size=4 * MEGABYTE)
    )


def decode_pieces(
    encoded: DataFrame, model_path: str, *, verify: bool = True
) -> DataFrame:
    """Add or replace ``decoded``: the text decoded from ``ids``.

    A null array decodes to an empty string. Null or out-of-range ids map to the unknown piece, and
    each byte piece that is invalid UTF-8 becomes U+FFFD. ``verify`` works as in ``encode_pieces``.
    """
    model = read_model(model_path)

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        decoder = _load_decoder(model)
        processor = decoder.library
        raw_ids = Ragged.from_lists(id_lists, null=-1)
        is_valid = (raw_ids.values >= 0) & (raw_ids.values < processor.get_piece_size())
        ids = Ragged(
            np.where(is_valid, raw_ids.values, processor.unk_id()), raw_ids.offsets
        )
        texts = decoder.decode(ids)
        if verify:
            for text, row in zip(texts, ids.rows()):
                if len(row) and text != processor.decode(row.tolist()):
                    raise LibraryMismatchError(
                        f"in decoding the ids that start {row[:20]}"
                    )
        return pa.array(texts, pa.string())

    return encoded.withColumn(
        "decoded", map_batches(decode_batch, "string", col("ids"))
    )
