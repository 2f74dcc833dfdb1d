"""Tests comparing bottom-k sketch estimates with exact results from the full shingle sets."""

import pytest
from pyspark.sql.functions import col

from firmwatch.llm.fingerprints import BottomK, compare_texts, fingerprint_documents
from tests.helpers import executed_plan
from tests.llm.corpus import make_documents, edge_case_rows, generate_words, shingle_set


def compare_pairs(spark, pairs, k):
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    return compare_texts(pairs_df, "other", sketches=BottomK(k)).collect()


@pytest.mark.parametrize(("size", "error"), [(100, 1e-12), (20_000, 0.1)])
def test_estimates_are_exact_for_small_sets_and_close_for_large(spark, size, error):
    words = generate_words(3, 2 * size)
    variants = [
        words[start : start + size] for start in (0, size // 10, size // 2, size)
    ] + [words]
    for row in compare_pairs(
        spark,
        [(" ".join(words[:size]), " ".join(variant)) for variant in variants],
        512,
    ):
        left = shingle_set(row.text)
        right = shingle_set(row.other)
        assert row.near_other == pytest.approx(
            len(left & right) / len(left | right), abs=error
        )
        assert row.within_other == pytest.approx(
            len(left & right) / len(left), abs=error
        )
        assert row.n_shingles == pytest.approx(len(left), rel=error)


def test_scores_for_empty_identical_and_undersampled_sets(spark):
    long_text = " ".join(generate_words(1, 5000))
    pairs = [
        (None, ""),
        ("", "word"),
        ("word", None),
        (long_text, long_text),
        ("word", long_text),
    ]
    results = [
        (row.near_other, row.within_other) for row in compare_pairs(spark, pairs, 4)
    ]
    assert results == [(1, 1), (0, 1), (0, 0), (1, 1), (0, None)]


def test_merged_chunk_sketches_equal_full_text_sketch(spark):
    bottom_k = BottomK(32)
    words = generate_words(2, 3000)
    chunks = [
        (1, " ".join(words[start : start + 104])) for start in range(0, 3000, 100)
    ]
    rows = [*chunks, *chunks, (None, " ".join(words)), (2, None)]
    merged_df = bottom_k.merge_by(
        fingerprint_documents(make_documents(spark, rows), bottom_k), "doc_id"
    )
    sketch_by_id = dict(merged_df.collect())
    assert (
        sketch_by_id[1] == sketch_by_id[None]
        and len(sketch_by_id[1]) == 32
        and sketch_by_id[2] == []
    )

    halves_df = spark.createDataFrame(
        [(" ".join(words[:1504]), " ".join(words[1500:]))], ["a", "b"]
    )
    merged_sketch = bottom_k.merge(bottom_k.sketch(col("a")), bottom_k.sketch(col("b")))
    assert halves_df.select(merged_sketch).first()[0] == sketch_by_id[1]


def test_edge_case_rows_are_fingerprinted_without_a_shuffle(spark):
    result = compare_texts(make_documents(spark, edge_case_rows()))
    rows = result.collect()
    assert len(rows) == len(edge_case_rows()) and "Exchange" not in executed_plan(
        result
    )
    assert all(
        len(row.fingerprint) == 16 * min(len(shingle_set(row.text)), 128)
        for row in rows
    )
    assert len({row.fingerprint for row in rows}) == len(
        {shingle_set(row.text) for row in rows}
    )
    assert not fingerprint_documents(make_documents(spark, [])).collect()
