"""Test histogram-based top-k selection against a full sort of all scores."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from firmwatch.llm.queries import nearest_vectors
from firmwatch.llm.top_k import quantize, top_k
from firmwatch.sql_specs import sql_spec
from firmwatch.storage.scratch import materialize
from tests.helpers import bag
from tests.parity import assert_matches_sql


def make_vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        {name: lit("extra") for name in ("serial", "score", "lowest")}
    )


def brute_force_top_k(queries, rows, k):
    def clamped_dot_product(left, right):
        return min(max(sum(x * y for x, y in zip(left, right)), -(2**63)), 2**63 - 1)

    expected = Counter()
    for query_id, query in queries:
        ranked = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        for rank, (negated_score, vec_id) in enumerate(ranked[:k], start=1):
            expected[query_id, rank, vec_id, -negated_score] += 1
    return expected


@pytest.mark.parametrize("largest", [1, 300, 3_000_000_000])
def test_top_k_matches_brute_force(spark, largest):
    rng = random.Random(largest)
    rows = [
        (
            vec_id,
            [
                rng.randint(-largest, largest)
                for _ in range(rng.choice([0, 2, 3, 3, 3]))
            ],
        )
        for vec_id in rng.sample(range(-200, 200), 150)
    ]
    rows += [(vec_id, [largest] * 3) for vec_id in range(300, 380)] + rows[:5]
    queries = rows[::9] + rows[:1]
    result_df = top_k(
        make_vectors(spark, queries), make_vectors(spark, rows), 5, block_rows=16
    )
    assert bag(result_df) == brute_force_top_k(queries, rows, 5)


def test_final_pass_scans_only_blocks_containing_top_k_results(spark, monkeypatch):
    visit_counts = []

    def materialize_spy(df, label, **kwargs):
        materialized_df = materialize(df, label, **kwargs)
        if label == "visits":
            visit_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr("firmwatch.llm.top_k.materialize", materialize_spy)
    rows = [(vec_id, [vec_id, 1]) for vec_id in range(1, 801)]
    queries = rows[::100]
    result_df = top_k(
        make_vectors(spark, queries), make_vectors(spark, rows), 3, block_rows=16
    )
    assert bag(result_df) == brute_force_top_k(queries, rows, 3)
    assert len(queries) <= visit_counts[-1] <= 3 * len(queries)


def test_handles_fewer_than_k_rows_and_empty_input(spark):
    rows = [(1, [-3]), (2, [5]), (3, [0])]
    vectors_df = make_vectors(spark, [*rows, (None, [9]), (4, None)])
    assert bag(top_k(vectors_df, vectors_df, 5)) == brute_force_top_k(rows, rows, 5)
    assert not top_k(vectors_df, make_vectors(spark, []), 5).collect()
    assert not top_k(make_vectors(spark, []), vectors_df, 5).collect()


def test_quantize_drops_invalid_embeddings(spark):
    nan, infinity = float("nan"), float("inf")
    rows = [
        (1, [0.5, -0.001]),
        (2, None),
        (3, [None]),
        (4, [nan]),
        (5, [-infinity]),
        (None, [1.0]),
    ]
    embeddings_df = spark.createDataFrame(
        [*rows, (6, [])], "vec_id long, embedding array<float>"
    )
    assert sorted(map(tuple, quantize(embeddings_df).collect())) == [
        (1, [128, -1]),
        (6, []),
    ]


def test_nearest_vectors_match_sql_spec_on_sample_data(spark, data_dir):
    source_dir = f"{data_dir}/sf0.1"
    assert assert_matches_sql(
        nearest_vectors(spark, source_dir), sql_spec("nearest_vectors"), source_dir
    )
