"""Batch tokenization with a byte-level BPE tokenizer from the ``tokenizers`` library."""

import json
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from firmwatch.llm.arrays import Ragged, Segments, lengths_to_offsets

# Leading bytes of characters that are never whitespace: ASCII alphanumerics and U+00C0 to U+07FF.
_STARTS_WORD = np.array(
    [bytes([byte]).isalnum() or 0xC3 <= byte <= 0xDF for byte in range(256)]
)


class BytePairEncoder:
    """Encodes batches of texts, tokenizing each distinct word only once per batch.

    The tokenizer always splits before a space that precedes a word and encodes each segment
    independently, so segments can be deduplicated across the batch without changing the result.
    """

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        vocabulary = self._library.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]

    def _ids(self, text_bytes: np.ndarray) -> list[int]:
        texts = [text_bytes.tobytes().decode()]
        return self._library.encode_batch_fast(texts, add_special_tokens=False)[0].ids

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token IDs of each text, without adding special tokens."""
        text_bytes = Ragged.from_texts(texts)
        split_mask = text_bytes.values == ord(" ")
        split_mask[:-1] &= _STARTS_WORD[text_bytes.values[1:]]
        split_mask[text_bytes.offsets[1:][text_bytes.lengths > 0] - 1] = False
        segments = Segments.cut(text_bytes, split_mask)

        segment_ids = Ragged(segments.numbers.values + 1, segments.numbers.offsets)
        cumulative_distinct = np.maximum.accumulate(segment_ids.reduce(np.maximum))
        new_segments = segments.distinct.regroup(np.append(0, cumulative_distinct))
        ids = np.fromiter(
            chain.from_iterable(map(self._ids, new_segments.rows())), "<u4"
        )
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), segments.distinct.offsets
        )
        return segments.spell(Ragged(ids, token_offsets))


@cache
def load_encoder(definition: str) -> BytePairEncoder:
    """Return the encoder for a JSON tokenizer definition, cached per process."""
    return BytePairEncoder(definition)


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer file, returning its JSON to be serialized with tasks.

    Raises ``ValueError`` unless the file defines a plain byte-level tokenizer.
    """
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = [token["content"] for token in config["added_tokens"]]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(config[step] for step in ("normalizer", "truncation", "padding"))
        or any(token["lstrip"] or token["rstrip"] for token in config["added_tokens"])
        or any(
            " " in token or not token.isascii() or token[0].isalnum()
            for token in added_tokens
        )
    ):
        raise ValueError(f"{path} is not a plain byte-level tokenizer")
    return definition
