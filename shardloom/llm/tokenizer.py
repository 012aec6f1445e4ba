"""SentencePiece encoding and decoding of a corpus, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shardloom.functions import evaluate_once
from shardloom.llm.columns import text_bytes
from shardloom.llm.piece_codec import Decoder, Encoder
from shardloom.llm.piece_model import PieceModel
from shardloom.llm.udfs import make_batch_udf

Codec = Callable[[pa.Array], pa.Array]


def encode_texts(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add token ``ids`` that exactly match the sentencepiece library's, without BOS or EOS tokens.

    Each row, including duplicates, is encoded independently and without truncation. Empty or null
    texts produce no tokens. An existing ``ids`` column is replaced and other columns are preserved.
    Empty input returns no rows.
    """
    encode_udf = _make_codec_udf(docs.sparkSession, Encoder, model, "array<int>")
    return docs.withColumn("ids", evaluate_once(encode_udf(text_bytes("text"))))


def decode_ids(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``ids`` into the ``text`` column. A null array decodes to an empty string.

    Control tokens produce no output, and each invalid UTF-8 byte is replaced with U+FFFD. Null or
    out-of-vocabulary IDs are decoded as the unknown token.
    """
    decode_udf = _make_codec_udf(encoded.sparkSession, Decoder, model, "string")
    return encoded.withColumn("text", decode_udf(col("ids")))


def round_trip(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Fuse ``encode_texts`` and ``decode_ids`` to use one Python worker per task instead of two."""
    round_trip_udf = _make_codec_udf(
        docs.sparkSession, _build_round_trip_codec, model, "ids array<int>, text string"
    )
    return docs.withColumn(
        "ids", evaluate_once(round_trip_udf(text_bytes("text")))
    ).withColumns({"ids": col("ids.ids"), "text": col("ids.text")})


def _build_round_trip_codec(model: PieceModel) -> Codec:
    encode, decode = Encoder(model), Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode(texts)
        return pa.StructArray.from_arrays([ids, decode(ids)], ["ids", "text"])

    return encode_and_decode


@dataclass
class _LazyCodec:
    """A broadcastable wrapper that builds its codec on first use.

    Workers cache broadcast values, so the codec's lookup tables and caches are reused across tasks.
    """

    build: Callable[[PieceModel], Codec]
    model: PieceModel

    @cached_property
    def codec(self) -> Codec:
        return self.build(self.model)


def _make_codec_udf(
    spark: SparkSession,
    factory: Callable[[PieceModel], Codec],
    model: PieceModel,
    return_type: str,
) -> Callable[[Column], Column]:
    broadcast_codec = spark.sparkContext.broadcast(_LazyCodec(factory, model))
    return make_batch_udf(
        spark, lambda values: broadcast_codec.value.codec(values), return_type
    )
