from __future__ import annotations

import json
import sys
from importlib.util import find_spec
from types import SimpleNamespace
from unittest.mock import Mock

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from shardloom.encoders import DEFAULT_MODEL, HASH_64, EncoderSpec
from shardloom.encoders.hashing import term_hashes
from shardloom.encoders.pretrained import SentenceTransformerEncoder
from shardloom.operators.embedding import embed
from shardloom.sources.tables import read_table
from tests.support.brute_force import hash_embed_64, terms
from tests.support.made_up import write_tree

TEXTS = [
    None,
    "",
    "Spark data spark index",
    "ÉTÉ_книга e\u0301 ½",
    "a " * 512 + "unread",
    "b",
]


def encode(spark, texts, spec):
    docs_df = spark.createDataFrame(
        [(text,) for text in texts], "text string"
    ).coalesce(1)
    return [row.embedding for row in embed(docs_df, spec).collect()]


@pytest.mark.parametrize("batch_size", [1, 4, 128])
def test_hash_64_is_independent_of_batch_size(spark, batch_size):
    vectors = encode(spark, TEXTS, EncoderSpec(HASH_64, batch_size))
    assert vectors == [hash_embed_64(text) for text in TEXTS]
    assert {i: x for i, x in enumerate(vectors[2]) if x} == {
        21: -0.25,
        56: 0.25,
        58: -0.5,
    }


def test_hash_64_tokenizes_exactly_unicode_letters_and_numbers():
    characters = [chr(code) for code in range(0x20000) if not 0xD800 <= code < 0xE000]
    assert term_hashes(characters)[1].tolist() == [
        len(terms(char)) for char in characters
    ]


def test_half_precision_rounds_embedding(spark):
    (vector,) = encode(spark, ["spark data index"], EncoderSpec(HASH_64, float16=True))
    assert vector[56] == 0.333251953125


def test_unavailable_model_or_invalid_batch_size_fails_fast(tmp_path):
    with pytest.raises(ValueError, match="unknown model"):
        EncoderSpec("no-such-model")
    with pytest.raises(ValueError, match="holds no model"):
        EncoderSpec(HASH_64, model_dir=tmp_path)
    with pytest.raises(ValueError, match="batch_size"):
        EncoderSpec(HASH_64, batch_size=0)
    if find_spec("sentence_transformers") is None:
        with pytest.raises(ImportError, match="sentence-transformers"):
            EncoderSpec()


def test_sentence_transformer_loads_offline_on_gpu(monkeypatch):
    torch = Mock()
    sentence_transformers = SimpleNamespace(SentenceTransformer=Mock())
    monkeypatch.setitem(sys.modules, "torch", torch)
    monkeypatch.setitem(sys.modules, "sentence_transformers", sentence_transformers)
    SentenceTransformerEncoder(DEFAULT_MODEL, float16=True)
    mock_model_cls = sentence_transformers.SentenceTransformer
    mock_model_cls.assert_called_once_with(
        DEFAULT_MODEL, device="cuda:0", local_files_only=True
    )
    mock_model_cls.return_value.to.assert_called_once_with(torch.float16)


def field(field_number: int, value: int | bytes) -> bytes:
    """Encode one protobuf field. Only supports integer values and lengths below 128."""
    if isinstance(value, int):
        return bytes([field_number << 3, value])
    return bytes([field_number << 3 | 2, len(value)]) + value


@pytest.fixture
def model_dir(tmp_path):
    """Write a minimal ONNX model that embeds padding as (9, 9), "a" as (3, 0) and "b" as (0, 4)."""
    embedding_table = np.array([[9, 9], [3, 0], [0, 4]], "<f4")
    node = (
        field(1, b"t") + field(1, b"input_ids") + field(2, b"s") + field(4, b"Gather")
    )
    weights = (
        field(1, 3)
        + field(1, 2)
        + field(2, 1)
        + field(8, b"t")
        + field(9, embedding_table.tobytes())
    )
    token_ids = field(1, b"input_ids") + field(2, field(1, field(1, 7)))
    hidden_states = field(1, b"s") + field(2, field(1, field(1, 1)))
    graph = (
        field(1, node)
        + field(5, weights)
        + field(11, token_ids)
        + field(12, hidden_states)
    )
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1, "b": 2}, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    files = {
        "tiny/onnx/model.onnx": field(1, 8) + field(7, graph) + field(8, field(2, 17)),
        "tiny/tokenizer.json": tokenizer.to_str().encode(),
        "tiny/sentence_bert_config.json": b'{"max_seq_length": 2}',
    }
    return write_tree(tmp_path, files)


def test_onnx_model_mean_pools_tokens_up_to_max_seq_length(spark, model_dir):
    vectors = encode(
        spark, ["a b b", "b", None], EncoderSpec("tiny", model_dir=model_dir)
    )
    assert vectors == [[1.5, 2], [0, 4], [0, 0]]


def test_onnx_model_applies_pooling_and_normalization_config(spark, model_dir):
    configs = {
        "1_Pooling/config.json": {"pooling_mode_cls_token": True},
        "modules.json": [{"type": "sentence_transformers.models.Normalize"}],
    }
    write_tree(
        model_dir / "tiny",
        {name: json.dumps(v).encode() for name, v in configs.items()},
    )
    vectors = encode(spark, ["a b", "b"], EncoderSpec("tiny", model_dir=model_dir))
    assert vectors == [[1, 0], [0, 1]]


def test_onnx_model_respects_tokenizer_truncation(model_dir):
    original_label = EncoderSpec("tiny", model_dir=model_dir).label
    write_tree(model_dir, {"tiny/sentence_bert_config.json": b"{}"})
    text = "a " * 600 + "b " * 600
    untruncated_encoder = EncoderSpec("tiny", model_dir=model_dir).load()
    assert untruncated_encoder.encode([text])[0] == pytest.approx([1.5, 2], 1e-4)

    tokenizer = Tokenizer.from_file(str(model_dir / "tiny/tokenizer.json"))
    tokenizer.enable_truncation(800)
    tokenizer.save(str(model_dir / "tiny/tokenizer.json"))
    spec = EncoderSpec("tiny", model_dir=model_dir)
    assert spec.load().encode([text])[0] == pytest.approx([2.25, 1], 1e-4)
    assert spec.label != original_label
