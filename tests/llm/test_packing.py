"""Test bin packing against brute-force subset sums and sequences against the tokenizers library."""

import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from tokenizers import Tokenizer

from firmwatch.llm.byte_pairs import load_encoder, read_tokenizer
from firmwatch.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_bins,
)
from firmwatch.llm.queries import packed_sequences, resolve_tokenizer_path
from tests.helpers import bag, configured
from tests.llm.corpus import edge_case_text_lists, make_documents, edge_case_rows


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@pytest.fixture(scope="module")
def encoder(byte_tokenizer):
    return load_encoder(read_tokenizer(byte_tokenizer))


@settings(deadline=None, max_examples=300)
@given(texts=edge_case_text_lists)
def test_deduplicated_word_encoding_matches_tokenizers_library(library, encoder, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [row.tolist() for row in encoder.encode(pa.array(texts)).rows()] == expected


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        read_tokenizer(resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir))


@settings(deadline=None)
@given(strategies.lists(strategies.integers(1, 20), max_size=11))
def test_each_bin_minimizes_slack_given_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            longest, *others = sorted(remaining.elements(), reverse=True)
            subset_sums = {
                sum(subset)
                for n in range(len(others) + 1)
                for subset in combinations(others, n)
            }
            assert pattern <= remaining and longest in pattern
            assert sum(pattern.elements()) == longest + max(
                s for s in subset_sums if longest + s <= 20
            )
            remaining -= pattern
    assert not remaining


def test_bin_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    assert (
        sum(len(pattern) for pattern, _ in plan_bins(dict(enumerate(counts, 1)), 2048))
        < 20_000
    )


def expected_pieces(tokenizer, rows, capacity):
    for doc_id, text in rows:
        token_ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        ends = list(range(len(token_ids), 0, -capacity))[::-1]
        for piece_idx, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, piece_idx, start, end - start, np.array(
                token_ids[start:end], "<u4"
            ).tobytes()


def sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    length_by_sequence = defaultdict(int)
    pieces = packed_df.select("sequence_id", "offset", "length").collect()
    for sequence_id, offset, length in sorted(pieces):
        assert offset == length_by_sequence[sequence_id]
        length_by_sequence[sequence_id] += length
    return list(length_by_sequence.values())


def test_edge_case_rows_round_trip_through_packing(spark, byte_tokenizer, library):
    packed_df = pack_pieces(
        tokenize_and_split(
            make_documents(spark, edge_case_rows()), byte_tokenizer, 64, 0
        ),
        64,
    )
    assert max(sequence_lengths(packed_df)) == 64
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    recovered = Counter(
        (
            *row[:4],
            bytes(sequences[row.sequence_id][4 * row.offset :][: 4 * row.length]),
        )
        for row in packed_df.collect()
    )
    assert recovered == Counter(expected_pieces(library, edge_case_rows(), 64))


def test_handles_invalid_lengths_and_empty_input(spark, byte_tokenizer):
    docs_df = make_documents(spark, [(n, "") for n in (None, -1, 0, 11, 10)])
    packed_df = pack_pieces(docs_df.withColumn("length", col("doc_id")), 10)
    unassigned_rows = [(length, "extra", None, None) for length in (None, -1, 0, 11)]
    assert bag(packed_df, "length", "rank", "sequence_id", "offset") == Counter(
        [*unassigned_rows, (10, "extra", 0, 0)]
    )
    assert not pack_pieces(
        tokenize_and_split(make_documents(spark, []), byte_tokenizer, 8, 0), 8
    ).collect()


def test_identical_lengths_do_not_cause_partition_skew(spark):
    pieces_df = spark.range(9000).select(lit(3).alias("length"))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        packed_df = pack_pieces(pieces_df, 10)
        partition_counts_df = packed_df.groupBy(spark_partition_id()).agg(
            F.count("offset")
        )
        assert max(count for _, count in partition_counts_df.collect()) <= 3000
    assert sequence_lengths(packed_df) == [9] * 3000


def test_packing_is_near_optimal_on_sample_data(spark, data_dir, library):
    table = pq.read_table(f"{data_dir}/sf0.01/documents.parquet").to_pydict()
    pieces = expected_pieces(library, zip(table["doc_id"], table["text"]), 2048)
    packed_df = packed_sequences(spark, f"{data_dir}/sf0.01")
    expected = Counter((*piece[:4], zlib.crc32(piece[4])) for piece in pieces)
    assert bag(packed_df, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    lengths = sequence_lengths(packed_df)
    assert max(lengths) == 2048 and len(lengths) <= 1.005 * sum(lengths) / 2048
