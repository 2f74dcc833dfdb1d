"""Test that shard sizes are exact and the shuffle is uniformly random."""

from collections import Counter
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, spark_partition_id

from firmwatch.llm import sharding
from firmwatch.llm.sharding import (
    sample_communication_matrix,
    draw_without_replacement,
    shuffle_into_shards,
    write_shards,
)
from tests.helpers import bag, configured
from tests.llm.corpus import make_documents, edge_case_rows


def test_draws_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    population_counts = np.array([2, 3, 0, 4])
    trials = 6000
    observed = Counter(
        tuple(draw_without_replacement(rng, population_counts, 4))
        for _ in range(trials)
    )
    for outcome, count in observed.items():
        probability = np.prod(
            [comb(*pair) for pair in zip(population_counts, outcome)]
        ) / comb(9, 4)
        assert count / trials == pytest.approx(probability, abs=0.02)


def test_communication_matrix_has_exact_marginals_above_a_billion_rows():
    source_counts = np.array([0, 7, 30_000_000_000, 5_999_999_993])
    target_counts = np.full(3, 12_000_000_000)
    matrix = sample_communication_matrix(
        np.random.default_rng(0), source_counts, target_counts
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == source_counts).all() and (
        matrix.sum(axis=0) == target_counts
    ).all()


@pytest.mark.parametrize("shards", [1, 5, 40])
def test_edge_case_rows_are_assigned_contiguous_slots(spark, shards):
    rows = edge_case_rows()
    sharded_df = shuffle_into_shards(make_documents(spark, rows), shards)
    assert bag(sharded_df, "doc_id", "text", "place") == Counter(
        (*row, "extra") for row in rows
    )
    expected_assignments = Counter((i % shards, i // shards) for i in range(len(rows)))
    assert bag(sharded_df, "shard", "slot") == expected_assignments


def test_empty_input_returns_no_rows(spark):
    assert not shuffle_into_shards(make_documents(spark, []), 8).collect()


def test_assignments_are_reproducible_and_uncorrelated_with_input_order(
    spark, monkeypatch
):
    monkeypatch.setattr(sharding, "_PARTITIONS_PER_BAND", 2)
    input_df = spark.range(0, 8000, numPartitions=5)
    baseline, same_seed_run, other_seed_run = (
        shuffle_into_shards(input_df, 4, seed).toPandas().sort_values("id").to_numpy()
        for seed in (1, 1, 2)
    )
    assert np.bincount(baseline[:, 1]).tolist() == [2000] * 4
    assert np.abs(np.corrcoef(baseline.T)[0, 1:]).max() < 0.04
    assert (baseline[1:, 1] == baseline[:-1, 1]).mean() == pytest.approx(0.25, abs=0.02)
    assert (baseline == same_seed_run).all()
    assert (baseline[:, 1] == other_seed_run[:, 1]).mean() == pytest.approx(
        0.25, abs=0.02
    )


def test_single_shard_of_identical_rows_does_not_cause_partition_skew(spark):
    duplicates_df = spark.range(9000).select(lit(7).alias("doc_id"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts_df = (
            shuffle_into_shards(duplicates_df, 1)
            .groupBy(spark_partition_id())
            .agg(F.count("slot"))
        )
        assert max(count for _, count in partition_counts_df.collect()) <= 3000


def test_shards_round_trip_through_parquet(spark, tmp_path):
    sharded_df = shuffle_into_shards(spark.range(50), 3)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert bag(
        spark.read.parquet(str(tmp_path / "shards")), *sharded_df.columns
    ) == bag(sharded_df)
