"""A quality classifier: a factorisation machine over hashed words, text structure and metadata.

Training uses a bounded sample of labelled documents. Scoring is a map-only pass over all documents.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, broadcast, col, min_by, struct, xxhash64

from firmwatch.llm.arrays import Ragged, lengths_to_offsets, make_struct_array
from firmwatch.llm.execution import document_key, map_batches, text_or_empty
from firmwatch.llm.factorization import (
    FactorizationMachine,
    SparseRows,
    fit_factorization_machine,
    sigmoid,
)
from firmwatch.llm.words import Words

WORD_BUCKETS = 2048

# Byte classes whose frequencies are used as features; all other bytes form one extra class.
_BYTE_KINDS = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" \t\r",
    b"\n",
    b".,;:'\"()-",
    b"!?",
)
_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, members in enumerate(_BYTE_KINDS) if byte in members),
        len(_BYTE_KINDS),
    )
    for byte in range(256)
)
_MAX_Z_SCORE = 6
# L2 penalties per labelled row. Word features are numerous and weak, so they are penalised more.
_WORD_PENALTY, _STATISTIC_PENALTY = 4.0, 2.0


def _compute_structure_features(words: Words) -> np.ndarray:
    """Compute byte class frequency, length and repetition features for each text."""
    kinds = np.frombuffer(
        words.data.values.tobytes().translate(_KIND_OF_BYTE), np.uint8
    )
    shape = len(words.counts), len(_BYTE_KINDS) + 1
    byte_counts = np.bincount(
        words.data.owners * shape[1] + kinds, minlength=shape[0] * shape[1]
    )
    byte_fractions = (
        byte_counts.reshape(shape) / np.maximum(words.data.lengths, 1)[:, None]
    )

    num_words = np.maximum(words.counts, 1)
    word_lengths = words.ends - words.starts
    distinct, occurrences = Ragged(words.hashes, words.offsets).tally()
    shingles = words.shingles()
    return np.column_stack(
        [
            np.sqrt(byte_fractions),
            np.log(num_words),
            1 / np.sqrt(num_words),
            np.log1p(Ragged(word_lengths, words.offsets).reduce() / num_words),
            Ragged((word_lengths <= 3).astype(int), words.offsets).reduce() / num_words,
            distinct.lengths / num_words,
            Ragged(occurrences, distinct.offsets).reduce(np.maximum) / num_words,
            shingles.tally()[0].lengths / np.maximum(shingles.lengths, 1),
        ]
    )


def describe(texts: pa.Array, metadata: pa.Array) -> pa.StructArray:
    """Extract hashed word ``buckets``, their ``counts`` and dense ``statistics`` from each text."""
    words = Words(texts)
    buckets, counts = Ragged(
        (words.hashes % WORD_BUCKETS).astype(np.int16), words.offsets
    ).tally()
    metadata_matrix = Ragged.from_lists(metadata, null=np.nan).values.reshape(
        len(texts), -1
    )
    statistics = np.hstack(
        [_compute_structure_features(words), np.arcsinh(metadata_matrix)]
    )
    return make_struct_array(
        buckets=buckets.to_lists(),
        counts=Ragged(counts.astype(np.int32), buckets.offsets).to_lists(),
        statistics=pa.array(list(statistics)),
    )


def _statistics_matrix(features: pa.StructArray) -> np.ma.MaskedArray:
    values = Ragged.from_lists(features.field("statistics")).values
    return np.ma.masked_invalid(values.reshape(len(features), -1))


def _build_feature_rows(
    features: pa.StructArray, mean: np.ndarray, std: np.ndarray
) -> SparseRows:
    """Concatenate unit-norm word frequencies, standardised statistics and a bias term per row."""
    buckets = Ragged.from_lists(features.field("buckets"))
    counts = Ragged.from_lists(features.field("counts"))
    totals = np.repeat(counts.reduce(), counts.lengths)
    word_values = np.sqrt(np.divide(counts.values, totals, dtype=np.float32))
    z_scores = (_statistics_matrix(features) - mean) / std
    clipped = z_scores.filled(0).clip(-_MAX_Z_SCORE, _MAX_Z_SCORE)
    dense = np.column_stack([clipped, np.ones(len(features))])
    insert_at = np.repeat(buckets.offsets[1:], dense.shape[1])
    dense_columns = np.tile(WORD_BUCKETS + np.arange(dense.shape[1]), len(features))
    columns = np.insert(buckets.values, insert_at, dense_columns)
    offsets = lengths_to_offsets(buckets.lengths + dense.shape[1])
    return SparseRows(
        Ragged(columns, offsets), np.insert(word_values, insert_at, dense.ravel())
    )


def _metadata_features(columns: Sequence[str]) -> Column:
    return array(*(col(name).try_cast("double") for name in columns)).cast(
        "array<double>"
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine with its metadata column names and dense feature scaling."""

    machine: FactorizationMachine
    metadata: Sequence[str]
    centre: np.ndarray
    spread: np.ndarray

    def _probabilities(self, texts: pa.Array, metadata: pa.Array) -> pa.Array:
        rows = _build_feature_rows(describe(texts, metadata), self.centre, self.spread)
        return pa.array(sigmoid(self.machine.logits(rows)))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``score``: the probability that the full ``text`` is of good quality.

        Null text is scored as empty, and null or non-finite metadata is imputed with the mean. All
        rows are preserved, and identical inputs get identical scores.
        """
        return docs.withColumn("score", self._score())

    def accept(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(self._score() >= min_score)

    def _score(self) -> Column:
        return map_batches(
            self._probabilities,
            "double",
            text_or_empty(),
            _metadata_features(self.metadata),
        )


def _sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the mean ``label`` for each of the ``max_rows`` ids with the smallest hashes.

    Pre-filtering by hash stops every partition from sending ``max_rows`` rows to a single process.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
    per_id = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
    id_hash = xxhash64("doc_id") / 2.0**64 + 0.5
    return (
        per_id.filter(id_hash * per_id.count() <= 2 * max_rows)
        .orderBy(id_hash)
        .limit(max_rows)
    )


def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], max_rows: int
) -> pa.Table:
    """Collect the ``label`` and features of at most ``max_rows`` documents, sampled by hash."""
    inputs = docs.select(
        "doc_id",
        document_key().alias("key"),
        text_or_empty().alias("text"),
        _metadata_features(metadata).alias("metadata"),
    )
    schema = "buckets array<short>, counts array<int>, statistics array<double>"
    return (
        inputs.join(broadcast(_sample_labels(labels, max_rows)), "doc_id")
        .withColumn(
            "described", map_batches(describe, schema, col("text"), col("metadata"))
        )
        .groupBy("doc_id", "label")
        .agg(min_by("described", struct("key", "metadata")).alias("described"))
        .toArrow()
        .sort_by("doc_id")
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    *,
    max_rows: int = 20_000,
    factors: int = 4,
) -> QualityModel:
    """Fit a classifier on ``labels``, which maps ``doc_id`` to a binary ``quality``.

    ``metadata`` names numeric columns of ``docs`` to use as extra features. The sample has at most
    ``max_rows`` untruncated documents, with at most 12 KB of features each. Null ids and labels
    other than 0 or 1 are ignored, multiple labels for an id are averaged, and documents are
    deduplicated by id. If no document is labelled, every score is 0.5.
    """
    sample = _collect_training_sample(docs, labels, metadata, max_rows)
    features = sample["described"].combine_chunks()
    if not len(sample):
        features = describe(pa.array([""]), pa.array([np.zeros(len(metadata))]))
    statistics = _statistics_matrix(features)
    mean = statistics.mean(axis=0).filled(0)
    std = statistics.std(axis=0).filled(1).clip(0.01)
    penalties = np.repeat(
        [_WORD_PENALTY, _STATISTIC_PENALTY, 0], [WORD_BUCKETS, len(mean), 1]
    )
    model = fit_factorization_machine(
        lambda indices: _build_feature_rows(features.take(indices), mean, std),
        sample["label"].to_numpy(),
        penalties / len(features),
        factors=factors,
    )
    return QualityModel(model, tuple(metadata), mean, std)
