from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from shardloom.llm import corpus, queries
from shardloom.llm.piece_codec import Decoder, Encoder
from shardloom.llm.piece_model import PieceModel
from shardloom.llm.tokenizer import decode_ids, encode_texts
from tests.llm import support
from tests.llm.support import create_documents_df
from tests.support.compare import get_physical_plan

FRAGMENTS = [
    *" \n\r\t▁=-*.aeint1é中😀\ufffd",
    "  ",
    " " * 15,
    "the",
    "ing",
    "<s>",
    "<0x41>",
]


@pytest.fixture(scope="module")
def model_file():
    return Path(os.environ["TOKENIZER_DIR"], corpus.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(model_file):
    return SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(model_file):
    return PieceModel.load(model_file)


@pytest.fixture(scope="module")
def encoder(model):
    return Encoder(model)


@pytest.fixture(scope="module")
def decoder(model):
    return Decoder(model)


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join)
    )
)
def test_encoding_matches_sentencepiece(encoder, library, texts):
    assert encoder(pa.array(texts, pa.binary())).to_pylist() == [
        *map(library.encode, texts)
    ]


def test_single_repeated_and_adjacent_pieces_match_sentencepiece(
    encoder, library, model
):
    pieces = [piece.text for piece in model.pieces]
    texts = [f"{a}\n{a}\n{a}{a}\n{a}{b}" for a, b in zip(pieces, pieces[7:])]
    texts += [character * n for character in " =a." for n in range(70)]
    assert encoder(pa.array(texts, pa.binary())).to_pylist() == library.encode(texts)


@settings(max_examples=500, deadline=None)
@given(
    ids=st.lists(
        st.integers(0, 3) | st.integers(120, 275) | st.sampled_from([35, 28705])
    )
)
def test_decoding_matches_sentencepiece(decoder, library, ids):
    assert decoder(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        library.decode(ids)
    ]


def test_decodes_null_empty_and_out_of_vocabulary_ids(decoder):
    token_ids = pa.array([None, [], [None], [-1, 32_000]], pa.list_(pa.int32()))
    assert decoder(token_ids).to_pylist() == ["", "", " ⁇ ", " ⁇  ⁇ "]


def test_sample_corpus_round_trips_without_shuffle(spark, sample_tables, library):
    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in support.read_sample_rows(
        sample_tables, "documents", "doc_id", "text"
    ):
        ids = library.encode(text)
        ids_csv = ",".join(map(str, ids))
        expected.append(
            (doc_id, len(ids), sha256_hex(ids_csv), sha256_hex(library.decode(ids)))
        )

    result_df = queries.sentencepiece_round_trip(spark, sample_tables)

    assert "Exchange" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == sorted(expected)


def test_edge_case_rows_round_trip(spark, model, library):
    rows = support.make_edge_case_documents()
    result = decode_ids(
        encode_texts(create_documents_df(spark, rows), model), model
    ).collect()
    assert [(row.doc_id, row.ids, row.text) for row in result] == [
        (i, library.encode(text or ""), (text or "").replace("▁", " "))
        for i, text in rows
    ]
    support.assert_columns_preserved(result[0], "ids")


def test_handles_invalid_utf8_and_empty_input(spark, model, library):
    # The text is intentionally invalid UTF-8.
    invalid_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert encode_texts(invalid_df, model).select("ids").first().ids == library.encode(
        "a\ufffdb"
    )
    assert not decode_ids(
        encode_texts(create_documents_df(spark, []), model), model
    ).collect()


def test_rejects_non_bpe_model(model_file, tmp_path):
    unigram_spec = bytes([2 << 3 | 2, 2, 3 << 3, 1])
    (tmp_path / "other.model").write_bytes(model_file.read_bytes() + unigram_spec)
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load(tmp_path / "other.model")
