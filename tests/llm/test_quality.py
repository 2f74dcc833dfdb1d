"""Test the factorization machine against pairwise sums and the classifier on held-out labels."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr

from firmwatch.llm.arrays import Ragged
from firmwatch.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
)
from firmwatch.llm.quality import fit_quality_model
from firmwatch.llm.queries import quality_scores, read_table, train_quality_model
from tests.helpers import bag
from tests.llm.corpus import make_documents, edge_case_rows, generate_words


def to_sparse_rows(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(Ragged(columns, offsets), matrix[rows, columns])


def test_linear_time_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 9))
    features = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.7)
    weights, factors = parameters[0], parameters[1:].T
    pairs = list(combinations(range(9), 2))
    expected = [
        weights @ x + sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs)
        for x in features
    ]
    assert FactorizationMachine(parameters).logits(
        to_sparse_rows(features)
    ) == pytest.approx(expected)


def test_interaction_terms_learn_nonlinear_decision_boundary():
    features = np.random.default_rng(1).normal(size=(1500, 3))
    labels = (features[:, 0] * features[:, 1] > 0).astype(float)

    def held_out_accuracy(factors):
        model = fit_factorization_machine(
            lambda indices: to_sparse_rows(features[indices]),
            labels[:1000],
            np.zeros(3),
            factors=factors,
        )
        return (
            (model.logits(to_sparse_rows(features[1000:])) > 0) == labels[1000:]
        ).mean()

    assert held_out_accuracy(factors=4) > 0.95
    assert held_out_accuracy(factors=0) < 0.6


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_training_and_scoring_handle_edge_case_rows(spark):
    # Synthetic text with exclamation marks simulates low-quality documents.
    texts = [
        (" " if seed % 2 else "!!! ").join(generate_words(seed, 60))
        for seed in range(60)
    ]
    rows = [*enumerate(texts, start=100), *edge_case_rows()]
    size_col = expr(
        "CASE doc_id % 3 WHEN 0 THEN double('NaN') WHEN 1 THEN length(text) END"
    )
    docs_df = make_documents(spark, rows).withColumn("size", size_col)
    labels = [(100 + n, n % 2) for n in range(40)] + [
        (0, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (None, 1),
    ]
    model = fit_quality_model(docs_df, make_labels(spark, labels), ["size"])

    scored_rows = model.score(docs_df).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert (
        len({row.score for row in scored_rows if (row.doc_id, row.text) == (4, "one")})
        == 1
    )
    accepted_df = model.accept(docs_df.filter("doc_id >= 140"))
    assert set(bag(accepted_df, "doc_id", "score")) == {
        (n, "extra") for n in range(141, 160, 2)
    }
    assert not model.score(docs_df.limit(0)).collect()


@pytest.mark.parametrize("rows", [[], [(1, "some text"), (2, None)]])
def test_scores_default_to_one_half_without_labels(spark, rows):
    docs_df = make_documents(spark, rows)
    scored_df = fit_quality_model(docs_df, make_labels(spark, [])).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [0.5] * len(rows)


def test_held_out_accuracy_on_sample_data(spark, data_dir):
    source_dir = f"{data_dir}/sf0.1"
    held_out_df = quality_scores(spark, source_dir).filter("held_out")
    held_out_df = held_out_df.join(read_table(spark, source_dir, "labels"), "doc_id")
    class_accuracies = (
        held_out_df.groupBy("quality")
        .agg(expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert (
        len(class_accuracies) == 2
        and min(accuracy for _, accuracy in class_accuracies) > 0.95
    )


def test_accepts_high_quality_text_with_missing_metadata_or_extreme_length(
    spark, data_dir
):
    source_dir = f"{data_dir}/sf0.01"
    high_quality_df = read_table(spark, source_dir, "documents").join(
        read_table(spark, source_dir, "labels").filter("quality = 1"), "doc_id"
    )
    texts = sorted({row.text for row in high_quality_df.collect()})
    rows = [*((text, None) for text in texts), ("\n".join(texts), sum(map(len, texts)))]
    docs_df = spark.createDataFrame(rows, "text string, n_chars long")
    assert train_quality_model(spark, source_dir).accept(docs_df).count() == len(rows)


def test_held_out_labels_and_provenance_columns_do_not_affect_scores(
    spark, data_dir, tmp_path
):
    source_dir = f"{data_dir}/sf0.001"
    flipped_label = expr("IF(crc32(string(doc_id)) % 3 = 1, 1 - quality, quality)")
    labels_df = read_table(spark, source_dir, "labels").withColumn(
        "quality", flipped_label
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = (
        read_table(spark, source_dir, "documents").drop("lang", "source").repartition(3)
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert bag(quality_scores(spark, str(tmp_path))) == bag(
        quality_scores(spark, source_dir)
    )
