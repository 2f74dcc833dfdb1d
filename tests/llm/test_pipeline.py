"""Test that the packed sequences reflect every stage of the corpus pipeline."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from firmwatch.storage.scratch import materialize
from tests.helpers import bag
from tests.llm.corpus import make_documents, edge_case_rows, generate_words


def text(*word_lists):
    return " ".join(word for words in word_lists for word in words)


def make_documents_with_length(spark, rows):
    return make_documents(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )


CLEAN_DOCS = {doc_id: text(generate_words(doc_id, 200)) for doc_id in range(20)}
# Synthetic uppercase text with exclamation marks simulates low-quality documents.
JUNK_DOCS = {
    doc_id: "!!! ".join(generate_words(doc_id, 200)).upper() for doc_id in range(20, 40)
}
DUPLICATED_DOCS = {
    40: CLEAN_DOCS[0],
    41: CLEAN_DOCS[1] + " and more",
    42: text(generate_words(42, 150), generate_words(2, 60), generate_words(43, 20)),
    43: text(generate_words(3, 90), generate_words(4, 90)),
}


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory, tokenizer_dir):
    source_dir = tmp_path_factory.mktemp("corpus")
    make_documents_with_length(
        spark, (CLEAN_DOCS | JUNK_DOCS | DUPLICATED_DOCS).items()
    ).write.parquet(f"{source_dir}/documents.parquet")
    labels_df = spark.range(40).selectExpr("id AS doc_id", "int(id < 20) AS quality")
    labels_df.write.parquet(f"{source_dir}/labels.parquet")
    return str(source_dir)


def test_packs_only_deduplicated_high_quality_text(spark, source, byte_tokenizer):
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    decoded_texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in corpus_pipeline.run(spark, source).collect()
    }
    assert decoded_texts == CLEAN_DOCS | {
        42: text(generate_words(42, 150), generate_words(43, 20))
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, source, name, stage):
    docs_df = make_documents_with_length(
        spark, [*edge_case_rows(), (100, CLEAN_DOCS[2]), (101, DUPLICATED_DOCS[42])]
    )
    result_df = materialize(stage(spark, docs_df, source), name)
    assert {(100,), (101,)} <= set(bag(result_df, "doc_id"))
    if stage is not corpus_pipeline.pack_into_sequences:
        assert result_df.dtypes == docs_df.dtypes
        assert result_df.filter(
            "n_chars IS DISTINCT FROM length(text) OR score != 'extra'"
        ).isEmpty()
    assert bag(stage(spark, docs_df.limit(0), source)) == Counter()
