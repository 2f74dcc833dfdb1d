"""Each corpus operator with its production settings, over the tables of a source folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, lit, octet_length

from firmwatch.llm.execution import text_or_empty
from firmwatch.llm.licenses import scan_licenses
from firmwatch.llm.near_duplicates import group_near_duplicates
from firmwatch.llm.packing import tokenize_and_split, pack_pieces
from firmwatch.llm.quality import QualityModel, fit_quality_model
from firmwatch.llm.repeated_passages import remove_repeated_passages
from firmwatch.llm.sentence_pieces import decode_pieces, encode_pieces
from firmwatch.llm.sharding import shuffle_into_shards
from firmwatch.llm.token_counts import count_tokens
from firmwatch.llm.top_k import quantize, top_k

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 4096
SHARDS = 8
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
NEIGHBOURS = 5
QUERY_STRIDE = 50


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One Parquet table of a source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _read_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "documents").select("doc_id", "text")


def piece_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and of the text they decode to."""
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    return decode_pieces(
        encode_pieces(_read_texts(spark, source_dir), model_path), model_path
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the context limit."""
    return count_tokens(
        _read_texts(spark, source_dir), resolve_tokenizer_path(PIECE_MODEL)
    ).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shuffle documents uniformly into shards of equal row counts and return the manifest.

    ``law`` names the quantity balanced across shards. A shuffle gives no stability guarantee when
    a shard is added, so ``grown_shard`` is null.
    """
    return shuffle_into_shards(_read_texts(spark, source_dir), SHARDS).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map each document to the first document in its near-duplicate group."""
    return group_near_duplicates(_read_texts(spark, source_dir))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    return remove_repeated_passages(_read_texts(spark, source_dir))


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_quality_model(spark: SparkSession, source_dir: str) -> QualityModel:
    """Train the quality classifier on the source's labels, holding out a third of them."""
    labels = read_table(spark, source_dir, "labels").filter(~_is_held_out())
    return fit_quality_model(
        read_table(spark, source_dir, "documents"), labels, ["n_chars"]
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = read_table(spark, source_dir, "documents")
    scored = train_quality_model(spark, source_dir).score(docs)
    predicted = expr("int(score >= 0.5) AS predicted")
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def split_documents(docs: DataFrame) -> DataFrame:
    """Split documents into token id chunks that fit a training sequence, each with a checksum."""
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a manifest mapping each document chunk to its position in a training sequence."""
    return pack_pieces(
        split_documents(_read_texts(spark, source_dir)).drop("ids"), SEQUENCE_TOKENS
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five neighbours of every 50th embedding by integer inner product."""
    vectors = quantize(read_table(spark, source_dir, "embeddings"))
    return top_k(vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS)


def license_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect the licenses that each document names or quotes."""
    return scan_licenses(_read_texts(spark, source_dir))
