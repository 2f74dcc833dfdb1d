"""Test transducer token counts against the sentencepiece library."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings

from firmwatch.llm import queries, token_counts
from firmwatch.llm.piece_vocabulary import load_vocabulary, read_model
from firmwatch.llm.token_counts import (
    CHUNK_LETTERS,
    CountingTransducer,
    count_tokens,
    prefix_scan,
)
from tests.helpers import bag
from tests.llm.corpus import (
    edge_case_text_lists,
    make_documents,
    edge_case_rows,
    generate_words,
)


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return load_vocabulary(read_model(piece_model))


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return CountingTransducer(vocabulary)


def library_counts(vocabulary, texts):
    return [len(vocabulary.library.encode(text or "")) for text in texts]


@settings(deadline=None)
@given(texts=edge_case_text_lists)
def test_counts_match_sentencepiece(vocabulary, transducer, texts):
    texts += [text * 40 for text in texts]
    assert transducer.count(pa.array(texts)).tolist() == library_counts(
        vocabulary, texts
    )


def test_periodic_text_counts_are_correct_across_chunk_boundaries(
    vocabulary, transducer
):
    texts = [
        prefix + pattern * repeats + "x"
        for prefix in ("", "b", "th")
        for pattern in ("a", " ", "=", "ab", "-")
        for repeats in (
            CHUNK_LETTERS - 2,
            CHUNK_LETTERS - 1,
            CHUNK_LETTERS,
            40 * CHUNK_LETTERS + 3,
        )
    ]
    assert transducer.count(pa.array(texts)).tolist() == library_counts(
        vocabulary, texts
    )


def test_counts_are_correct_after_cache_resets(vocabulary, monkeypatch):
    monkeypatch.setattr(token_counts, "_TABLE_BITS", 8)
    monkeypatch.setattr(token_counts, "_STATES_KEPT", 50)
    small_cache_transducer = CountingTransducer(vocabulary)
    for seed in range(3):
        texts = [" ".join(generate_words(seed, 2000))]
        assert small_cache_transducer.count(pa.array(texts)).tolist() == library_counts(
            vocabulary, texts
        )


def test_prefix_scan_matches_sequential_state_transitions():
    rng = np.random.default_rng(0)
    transitions = rng.integers(0, 4, (37, 4))
    counts = rng.integers(0, 9, (37, 4))
    state, totals = 0, [0]
    for chunk in range(37):
        totals.append(totals[-1] + counts[chunk, state])
        state = transitions[chunk, state]
    assert prefix_scan(transitions, counts).tolist() == totals[1:]


def test_handles_edge_case_rows_and_empty_input(spark, piece_model, vocabulary):
    doc_ids, texts = zip(*edge_case_rows())
    counts_df = count_tokens(make_documents(spark, edge_case_rows()), piece_model)
    expected = Counter(zip(doc_ids, library_counts(vocabulary, texts)))
    assert bag(counts_df, "doc_id", "n_tokens") == expected
    assert not count_tokens(make_documents(spark, []), piece_model).collect()


def test_counts_match_sentencepiece_on_sample_data(spark, data_dir, vocabulary):
    table = pq.read_table(f"{data_dir}/sf0.01/documents.parquet").to_pydict()
    counts = library_counts(vocabulary, table["text"])
    expected = Counter(
        (doc_id, len(text.encode()), count, count > 4096)
        for doc_id, text, count in zip(table["doc_id"], table["text"], counts)
    )
    assert bag(queries.token_counts(spark, f"{data_dir}/sf0.01")) == expected
