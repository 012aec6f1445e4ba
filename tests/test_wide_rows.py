"""Tests that Python workers process wide rows in bounded batches, regardless of partition size."""

from __future__ import annotations

import pyarrow.parquet as pq

from shardloom.encoders import HASH_64, EncoderSpec
from shardloom.operators.search import quantizer
from shardloom.plans import shard_encoding
from shardloom.plans.embed import embed_table
from shardloom.plans.vector_store import train_index
from shardloom.sources.partitioned_tables import overwrite_table

SMALL_BYTE_LIMIT = 4 << 20


def test_index_training_limits_batch_bytes_for_wide_vectors(
    spark, tmp_path, monkeypatch
):
    original_sum_arrays = quantizer.sum_arrays

    def checked_sum_arrays(df, summand, shape):
        def checked_summand(batch):
            if batch.nbytes > SMALL_BYTE_LIMIT:
                raise MemoryError(batch.nbytes)
            return summand(batch)

        return original_sum_arrays(df.coalesce(1), checked_summand, shape)

    monkeypatch.setattr(quantizer, "sum_arrays", checked_sum_arrays)
    vectors_df = spark.range(2000).selectExpr(
        "id AS vector_id",
        "id AS doc_id",
        "array_repeat(float(id % 2), 768) AS embedding",
        "false AS half_precision",
        "timestamp_seconds(0) AS embedded_at",
    )
    assert train_index(vectors_df, tmp_path, 768, n_lists=4).sizes.tolist() == [
        1000,
        1000,
    ]
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_large_table_is_written_in_small_row_groups(spark, tmp_path):
    texts_df = spark.range(0, 4000, 1, 1).selectExpr(
        "rpad(string(id), 10000, 'x') AS text"
    )

    overwrite_table(texts_df, tmp_path, "texts")

    metadata = pq.read_metadata(tmp_path / "texts" / "part-00000.parquet")
    row_counts = [
        metadata.row_group(i).num_rows for i in range(metadata.num_row_groups)
    ]
    assert sum(row_counts) == 4000 and max(row_counts) * 10_000 < 3 * SMALL_BYTE_LIMIT


def test_shard_encoding_limits_batch_bytes_for_long_texts(spark, tmp_path, monkeypatch):
    original_map_batches = shard_encoding.map_batches

    def check_size(batch):
        if batch.nbytes > SMALL_BYTE_LIMIT:
            raise MemoryError(batch.nbytes)
        return batch

    def checked_map_batches(df, func, schema):
        return original_map_batches(
            df, lambda batches: func(map(check_size, batches)), schema
        )

    monkeypatch.setattr(shard_encoding, "map_batches", checked_map_batches)
    docs_df = spark.range(0, 800, 1, 1).selectExpr(
        "id AS doc_id",
        "'data.tar' AS shard",
        "id AS member_pos",
        "string(id) AS member_name",
        "string(id) AS url",
        "rpad(string(id), 10000, 'x') AS text",
    )
    assert (
        embed_table(docs_df, EncoderSpec(HASH_64), tmp_path / "out").records().count()
        == 800
    )
