"""Test BPE encoding and decoding against the sentencepiece library."""

import hashlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import expr

from firmwatch.llm.arrays import Ragged
from firmwatch.llm.piece_vocabulary import load_vocabulary, normalize_texts, read_model
from firmwatch.llm.queries import piece_round_trip
from firmwatch.llm.sentence_pieces import PieceDecoder, decode_pieces, encode_pieces
from tests.helpers import executed_plan
from tests.llm.corpus import edge_case_text_lists, make_documents, edge_case_rows


@pytest.fixture(scope="module")
def vocabulary(piece_model):
    return load_vocabulary(read_model(piece_model))


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return PieceDecoder(vocabulary)


@settings(deadline=None, max_examples=200)
@given(texts=edge_case_text_lists)
def test_batch_encode_and_per_text_merge_match_sentencepiece(vocabulary, texts):
    expected = [vocabulary.library.encode(text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_lists().to_pylist() == expected
    symbols_per_text = vocabulary.symbols(normalize_texts(pa.array(texts))).rows()
    assert [
        vocabulary.merge(symbols.tolist()) for symbols in symbols_per_text
    ] == expected


@settings(deadline=None, max_examples=300)
@given(data=strategies.data())
def test_decoding_arbitrary_token_ids_matches_sentencepiece(decoder, data):
    pieces = "<unk> <s> </s> ▁ ▁▁ ▁a a <0x20> <0xE2> <0x96> <0x81> <0xF0> <0xC3> <0xED> <0xA0>"
    token_id_strategy = strategies.sampled_from(
        decoder.library.piece_to_id(pieces.split())
    )
    rows = data.draw(
        strategies.lists(strategies.lists(token_id_strategy, max_size=8), min_size=1)
    )
    decoded = decoder.decode(Ragged.from_lists(pa.array(rows, pa.list_(pa.int32()))))
    assert decoded == [decoder.library.decode(row) if row else "" for row in rows]


def test_edge_case_rows_round_trip_without_shuffle(spark, piece_model, vocabulary):
    result_df = decode_pieces(
        encode_pieces(make_documents(spark, edge_case_rows()), piece_model), piece_model
    )
    expected = Counter()
    for doc_id, text in edge_case_rows():
        token_ids = vocabulary.library.encode(text or "", add_eos=True)
        expected[doc_id, tuple(token_ids), (text or "").replace("▁", " ")] += 1
    assert (
        Counter(
            (row.doc_id, tuple(row.ids), row.decoded) for row in result_df.collect()
        )
        == expected
    )
    assert "Exchange" not in executed_plan(result_df)


def test_decodes_null_and_out_of_range_token_ids(spark, piece_model):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([None],), ([-5, 10**6],)], "ids array<int>"
    )
    decoded = [row.decoded for row in decode_pieces(encoded_df, piece_model).collect()]
    assert decoded == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_handles_invalid_utf8_and_empty_input(spark, piece_model, vocabulary):
    invalid_utf8_df = spark.range(1).select(expr("string(X'61FF')").alias("text"))
    token_ids = (
        encode_pieces(invalid_utf8_df, piece_model, add_end=False)
        .select("ids")
        .first()
        .ids
    )
    assert token_ids == vocabulary.library.encode("a�")
    empty_df = encode_pieces(make_documents(spark, []), piece_model)
    assert not decode_pieces(empty_df, piece_model).collect()


def test_digests_match_sentencepiece_on_sample_data(spark, data_dir, vocabulary):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = set()
    for row in pq.read_table(f"{data_dir}/sf0.001/documents.parquet").to_pylist():
        token_ids = vocabulary.library.encode(row["text"], add_eos=True)
        digests = sha256_hex(" ".join(map(str, token_ids))), sha256_hex(
            vocabulary.library.decode(token_ids)
        )
        expected.add((row["doc_id"], len(token_ids), *digests))
    assert (
        set(map(tuple, piece_round_trip(spark, f"{data_dir}/sf0.001").collect()))
        == expected
    )
