"""Test sparse suffix array deduplication against a brute-force sliding-window reference."""

import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmwatch.llm.queries import repeated_passages
from firmwatch.llm.repeated_passages import remove_repeated_passages
from firmwatch.llm.sparse_suffixes import SparseSuffixes
from tests.helpers import bag
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents,
    generate_words,
)


def brute_force_passage_removal(rows, window_size):
    """Return the retained words, removed spans and removed word count for each document ID."""
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        words = ascii_words(text)
        repeated_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                repeated_mask[start : start + window_size] = [True] * window_size
            seen.add(window)
        runs = [
            list(run)
            for is_repeated, run in groupby(
                range(len(words)), repeated_mask.__getitem__
            )
            if is_repeated
        ]
        retained_words = [
            word for word, is_repeated in zip(words, repeated_mask) if not is_repeated
        ]
        expected[doc_id] = (
            retained_words,
            [(run[0], len(run)) for run in runs],
            sum(repeated_mask),
        )
    return expected


def collect_results(result_df):
    rows = result_df.select(
        "doc_id", "text", "removed_spans", "n_removed_words"
    ).collect()
    return {
        doc_id: (ascii_words(text), list(map(tuple, spans)), num_removed)
        for doc_id, text, spans, num_removed in rows
    }


@pytest.mark.parametrize(
    ("size", "crowd"), [(1, 256), (8, 10**6), (8, 12), (8, 1), (12, 256)]
)
def test_spans_match_brute_force_with_small_vocabulary(spark, size, crowd):
    rng = random.Random(size)
    vocabulary = ["a", "a\x01", "é"][: 3 if size < 10 else 2]
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randint(0, 60))))
        for doc_id in range(80)
    ]
    result_df = remove_repeated_passages(make_documents(spark, rows), size, crowd)
    assert collect_results(result_df) == brute_force_passage_removal(rows, size)


@pytest.mark.parametrize("crowd", [4, 256])
def test_spans_match_brute_force_with_overlapping_excerpts(spark, crowd):
    rng = random.Random(1)
    source_words = generate_words(1, 700)
    texts = list(EDGE_CASE_TEXTS)
    for i in range(60):
        start = rng.randrange(600)
        excerpt = source_words[start : start + rng.choice([49, 50, 51, 70, 100])]
        words = (
            generate_words(100 + i, rng.randint(0, 30))
            + excerpt
            + generate_words(200 + i, i % 3)
        )
        texts.append(rng.choice([" ", "\n", "  "]).join(words))
    rows = list(
        enumerate([*texts, "word " * 5000, " ".join(generate_words(9, 60) * 3)])
    )
    assert collect_results(
        remove_repeated_passages(make_documents(spark, rows), crowd=crowd)
    ) == brute_force_passage_removal(rows, 50)


def test_handles_whitespace_nulls_and_duplicate_rows(spark):
    cases = {
        (1, " p q  r "): " p q  r ",
        (2, "Before.\np\tq r After\n\nthat"): "Before.\nAfter\n\nthat",
        (3, "End: p q r\n"): "End:\n",
        (4, "p q r"): "",
        (5, None): None,
        (6, "P Q R"): "P Q R",
        (None, "p q r z"): "z",
    }
    result_df = remove_repeated_passages(
        make_documents(spark, [*cases, *cases]), min_words=3
    )
    expected = Counter(
        {(doc_id, text, "extra"): 2 for (doc_id, _), text in cases.items()}
    )
    assert bag(result_df, "doc_id", "text", "key") == expected


def test_keeps_one_copy_of_passage_when_texts_share_doc_id(spark):
    result_df = remove_repeated_passages(
        make_documents(spark, [(1, "p q r x"), (1, "p q r y")]), 3
    )
    assert bag(result_df, "n_removed_words") == Counter([(0,), (3,)])


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(make_documents(spark, [])).collect()


def test_suffix_sampling_stays_sparse_even_for_periodic_text():
    texts = pa.array([" ".join(generate_words(0, 10_000)), "again " * 10_000])
    aperiodic_anchors, periodic_anchors = SparseSuffixes(50).anchors(texts).to_pylist()
    assert sum(anchor["windows"] for anchor in aperiodic_anchors) == 10_000 - 49
    assert len(aperiodic_anchors) < 700
    assert sum(anchor["seed"] is not None for anchor in periodic_anchors) == 1


def test_spans_match_brute_force_on_sample_data(spark, data_dir):
    table = pq.read_table(f"{data_dir}/sf0.001/documents.parquet").to_pydict()
    expected = brute_force_passage_removal(zip(table["doc_id"], table["text"]), 50)
    assert collect_results(repeated_passages(spark, f"{data_dir}/sf0.001")) == expected
