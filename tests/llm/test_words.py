"""Test vectorized word splitting and shingling against a pure Python reference."""

import pyarrow as pa
from hypothesis import given, settings

from firmwatch.llm.words import Words, shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    edge_case_text_lists,
    shingle_set,
)


@settings(deadline=None)
@given(edge_case_text_lists)
def test_words_and_hashes_match_reference_split(texts):
    words = Words(pa.array(["skipped", *texts])[1:])
    expected = [word for text in texts for word in ascii_words(text)]
    assert words.spellings().to_pylist() == expected
    assert words.counts.tolist() == [len(ascii_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(set(words.hashes))
    )


def test_long_words_are_hashed_without_truncation():
    variants = ["x" * position + "y" + "x" * (99 - position) for position in range(100)]
    assert len(set(Words(pa.array(variants)).hashes)) == 100


def test_shingles_ignore_whitespace_and_ascii_case():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "A b  C d e\nf",
        "a B c d e f",
        "É",
        "é",
    ]
    doc_shingles = [row.tolist() for row in shingle_sets(pa.array(texts)).rows()]
    assert [len(row) for row in doc_shingles] == [
        len(shingle_set(text)) for text in texts
    ]
    assert doc_shingles[-4] == doc_shingles[-3] and doc_shingles[-2] != doc_shingles[-1]
