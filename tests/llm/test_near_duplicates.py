"""Test SuperMinHash against a reference implementation and grouping against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import array, lit

from firmwatch.llm import near_duplicates
from firmwatch.llm.arrays import GOLDEN_GAMMA, Ragged, mix64, lengths_to_offsets
from firmwatch.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from firmwatch.llm.queries import near_duplicate_groups
from firmwatch.llm.superminhash import compute_signatures
from firmwatch.llm.union_find import find_roots
from firmwatch.sql_specs import sql_spec
from tests.helpers import bag, configured
from tests.llm.corpus import make_documents, edge_case_rows, generate_words, shingle_set
from tests.parity import assert_matches_sql


def random_hashes(seed, count):
    return np.random.default_rng(seed).integers(0, 2**64, count, np.uint64)


def reference_signature(elements, num_slots):
    signature = [2**64 - 1] * num_slots
    for element in elements:
        permutation = list(range(num_slots))
        draws = mix64(
            element + np.arange(1, num_slots + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).tolist()
        for rank, draw in enumerate(draws):
            swap_idx = rank + (draw % 2**32 * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_idx] = (
                permutation[swap_idx],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 56 | draw >> 8
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    lengths = np.array([0, 1, 2, 5, 0, 30, 400])
    hash_sets = Ragged(random_hashes(0, lengths.sum()), lengths_to_offsets(lengths))
    expected = [reference_signature(row, 24) for row in hash_sets.rows()]
    assert compute_signatures(hash_sets, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    trials, num_slots = 2000, 64
    hashes = random_hashes(1, trials * 40).reshape(trials, 40)
    offsets = np.arange(trials + 1) * 30
    left_signatures, right_signatures = (
        compute_signatures(Ragged(subset.ravel(), offsets), num_slots)
        for subset in (hashes[:, :30], hashes[:, 10:])
    )
    estimates = (left_signatures == right_signatures).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / num_slots


def test_union_find_merges_chain_across_partitions(spark):
    chain = random.Random(0).sample(range(300), 300)
    edges = [*zip(chain, chain[1:]), (500, 501), (501, 500), (600, 600)]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        roots_df = find_roots(spark.createDataFrame(edges, "a long, b long"))
    assert bag(roots_df) == Counter(
        [*((node, 0) for node in range(1, 300)), (501, 500)]
    )


def brute_force_groups(rows):
    doc_shingles = [shingle_set(text) for _, text in rows]
    groups = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if doc_shingles[i] and 100 * len(doc_shingles[i] & doc_shingles[j]) >= 75 * len(
            doc_shingles[i] | doc_shingles[j]
        ):
            groups = [groups[i] if group == groups[j] else group for group in groups]
    expected = Counter()
    for (doc_id, _), shingles, group in zip(rows, doc_shingles, groups):
        member_ids = [
            row[0]
            for row, row_group in zip(rows, groups)
            if row_group == group and row[0] is not None
        ]
        min_doc_id = min(member_ids, default=None)
        expected[doc_id, len(shingles), min_doc_id, doc_id == min_doc_id] += 1
    return expected


def make_near_duplicate_corpus():
    """Build document rows for near-duplicate tests.

    Includes variants on both sides of the similarity threshold, a chain of overlapping
    documents, and many documents that share one passage.
    """
    rng, word_lists = random.Random(5), []
    for variant in range(120):
        words = generate_words(variant % 2, 120)
        for position in rng.sample(range(0, 120, 6), rng.randint(0, 7)):
            words[position] = rng.choice(["CHANGED", f"own{variant}"])
        word_lists.append(words)
    word_lists += [
        generate_words(2, 600)[start : start + 100] for start in range(0, 400, 12)
    ]
    word_lists += [
        generate_words(3, 80) + generate_words(10 + i, rng.randint(8, 40))
        for i in range(60)
    ]
    word_lists += [
        generate_words(4, 104),
        generate_words(4, 79),
        generate_words(5, 104),
        generate_words(5, 78),
    ]
    rng.shuffle(word_lists)
    return [(100 + i, " ".join(words)) for i, words in enumerate(word_lists)]


def test_groups_match_brute_force(spark):
    rows = (
        make_near_duplicate_corpus()
        + edge_case_rows()
        + [(None, "ONE"), (-3, "Two\nSpaces")]
    )
    assert bag(
        group_near_duplicates(make_documents(spark, rows))
    ) == brute_force_groups(rows)


def test_groups_match_brute_force_when_all_documents_share_one_bucket(
    spark, monkeypatch
):
    original_followers = near_duplicates._followers
    monkeypatch.setattr(
        near_duplicates,
        "_followers",
        lambda nodes_df: original_followers(
            nodes_df.withColumn("buckets", array(lit(0)))
        ),
    )
    rows = make_near_duplicate_corpus()
    assert bag(
        group_near_duplicates(make_documents(spark, rows))
    ) == brute_force_groups(rows)


def test_deduplication_keeps_one_full_row_per_group(spark):
    text = " ".join(generate_words(1, 200))
    rows = [(2, text), (2, text), (2, text + " more"), (1, None), (7, "")]
    rows += [(None, text), (None, "x")]
    docs_df = make_documents(
        spark, rows + [(doc_id, text) for doc_id in range(10, 400)]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert bag(deduplicated_df, "doc_id", "key") == Counter(
        (doc_id, "extra") for doc_id in (1, 2, 7, None)
    )


def test_empty_input_returns_no_rows(spark):
    assert not group_near_duplicates(make_documents(spark, [])).collect()


def test_groups_match_sql_spec_on_sample_data(spark, data_dir):
    source_dir = f"{data_dir}/sf0.01"
    result_df = near_duplicate_groups(spark, source_dir)
    assert assert_matches_sql(result_df, sql_spec("near_duplicate_groups"), source_dir)
