"""Output shards: tars of embedded documents that mirror the input shards in name and order.

Shard ``X.tar`` becomes ``X_embeddings.tar`` and member ``M`` becomes the record ``M.pth``. A record
is a UTF-8 JSON object, so reading one needs no tensor library and executes no code. It contains
url, document and embedding, plus the source shard and member_pos. Documents read from a table also
include doc_id, and documents batched by token budget include n_tokens and batch_no.
"""

from __future__ import annotations

import json
from collections.abc import Container, Iterator, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, struct, to_json

from shardloom.functions.names import RECORD_SUFFIX, output_shard_name, record_name
from shardloom.runtime.batches import from_matrix
from shardloom.runtime.storage import Location
from shardloom.sources.segmented_files import partition_into_segments
from shardloom.sources.tar_reader import (
    list_shards,
    read_archives,
    fail_on_corrupt_archives,
)
from shardloom.sources.tar_writer import encode_member, write_tar_segments

_RECORD_FIELDS = {
    "url": "string",
    "document": "string",
    "embedding": "array<float>",
    "shard": "string",
    "member_pos": "bigint",
}
_OPTIONAL_FIELDS = {"doc_id": "bigint", "n_tokens": "int", "batch_no": "bigint"}
_encode_json = json.JSONEncoder(ensure_ascii=False).encode


def write_embedding_shards(
    embedded_docs: DataFrame, folder: Location, shards: DataFrame | None = None
) -> DataFrame:
    """Write one output shard per input shard, and return the output_shard and n_records of each.

    ``embedded_docs`` must have shard, member_pos, member_name, url, document and embedding. Every
    ``shard`` in ``shards`` gets an output, even if empty. Other shards' outputs are unchanged.
    """
    segments = partition_into_segments(
        embedded_docs.select("member_name", *_RECORD_FIELDS), "shard", "member_pos"
    )
    output_shard = output_shard_name("shard").alias("shard")
    records = segments.select(
        output_shard,
        "segment",
        "member_pos",
        record_name("member_name").alias("member_name"),
        to_json(struct(*_RECORD_FIELDS), {"ignoreNullFields": "false"})
        .cast("binary")
        .alias("content"),
    )
    output_shards = None if shards is None else shards.select(output_shard)
    return write_tar_segments(records, folder, output_shards).toDF(
        "output_shard", "n_records"
    )


def encode_records(docs: Sequence[Any], vectors: np.ndarray) -> Iterator[bytes]:
    """Serialize records as tar members inside a task. Each document needs the ``Member`` fields."""
    # Arrow formats floats in their shortest round-trip form, and much faster than Python does.
    vector_strings = pc.binary_join(
        from_matrix(vectors).cast(pa.list_(pa.string())), ","
    ).to_pylist()
    for doc, components in zip(docs, vector_strings, strict=True):
        components = components.replace("nan", "NaN").replace("inf", "Infinity")
        url, text, shard = map(_encode_json, (doc.url, doc.text, doc.shard))
        values = url, text, f"[{components}]", shard, doc.member_pos
        fields = [
            *zip(_RECORD_FIELDS, values),
            *((name, getattr(doc, name)) for name in _OPTIONAL_FIELDS),
        ]
        json_fields = ",".join(
            f'"{name}":{value}' for name, value in fields if value is not None
        )
        yield encode_member(
            doc.member_name + RECORD_SUFFIX, f"{{{json_fields}}}".encode()
        )


def read_embedding_shards(
    spark: SparkSession, path: Location, glob: str = "*", without: Container[str] = ()
) -> DataFrame:
    """Read the records of one output shard or a directory of them, failing on corrupt shards.

    The columns are output_shard, record_pos, record_name, member_name and the record's fields.
    Output shards named in ``without`` are skipped.
    """
    listing = list_shards(path, glob)
    selected_shards = [shard for shard in listing.shards if shard[0] not in without]
    payload = expr("CAST(content AS string)")
    schema = ", ".join(
        f"{field} {data_type}"
        for field, data_type in (_RECORD_FIELDS | _OPTIONAL_FIELDS).items()
    )
    return (
        fail_on_corrupt_archives(
            read_archives(spark, listing._replace(shards=selected_shards))
        )
        .withColumn("record", from_json(payload, schema, {"mode": "FAILFAST"}))
        .selectExpr(
            "shard AS output_shard",
            "member_pos AS record_pos",
            "member_name AS record_name",
            f"left(member_name, length(member_name) - {len(RECORD_SUFFIX)}) AS member_name",
            "record.*",
        )
    )
