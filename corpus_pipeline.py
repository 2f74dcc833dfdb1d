"""Corpus pipeline: quality filtering, document and passage deduplication, and sequence packing.

Each stage takes the Spark session, the previous stage's output, and the source directory.
All stages except the last preserve the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from firmwatch.llm.execution import unwrap_row, wrap_row
from firmwatch.llm.near_duplicates import drop_near_duplicates
from firmwatch.llm.packing import pack_pieces
from firmwatch.llm.queries import (
    SEQUENCE_TOKENS,
    split_documents,
    read_table,
    train_quality_model,
)
from firmwatch.llm.repeated_passages import remove_repeated_passages
from firmwatch.storage.scratch import materialize, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the source labels and drop documents scoring below 0.5.

    Null text is scored as an empty string. If the source has no labels, all rows are kept.
    """
    return train_quality_model(spark, sf_dir).accept(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest id (nulls last).

    Texts with no words never match as near duplicates and are only deduplicated by id and text.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 50+ words, keeping the first occurrence, and update ``n_chars``.

    Documents with all their words removed are dropped. Documents with no words removed pass
    through unchanged, even if their text is null.
    """
    deduped = remove_repeated_passages(
        wrap_row(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = col("n_removed_words") == 0
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length)
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return unwrap_row(
        deduped.filter(is_unchanged | col("text").rlike(r"\S")).select(row.alias("row"))
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ``ids`` and position in a packed sequence.

    Each input row is a separate document. Null or empty text yields only the end-of-document token.
    """
    return pack_pieces(split_documents(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the source documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = materialize(stage(spark, docs, sf_dir), name, outlive_scope=True)
    return docs
