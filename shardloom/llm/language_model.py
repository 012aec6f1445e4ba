"""Counting and scoring for language models backed by an arbitrarily large parameter table.

A model splits a text into units, and the text's log probability is the sum over its units. The
most frequent units are broadcast, within a measured budget, and scored map-side. The remaining
units are looked up with a join. Texts are never shuffled, and the broadcast budget does not affect
the scores.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, islice
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from xxhash import xxh3_64_intdigest

from shardloom.llm.columns import named_struct, text_bytes
from shardloom.llm.joins import salted_join, unique_column_name
from shardloom.llm.udfs import limit_arrow_batch_size, make_batch_udf
from shardloom.operators.skew import get_broadcast_budget
from shardloom.runtime.batches import Batches, map_batches
from shardloom.runtime.workspace import checkpoint

# Long texts are split into units in chunks of this many bytes.
CHUNK_BYTES = 1 << 19

Splitter = Callable[[bytes], Iterator[pa.Array]]

# Larger blocks pre-aggregate more duplicates; smaller blocks fit in the CPU cache.
_COUNT_BLOCK_BYTES = 8 << 20
_SCORE_BLOCK_BYTES = 4 << 20
_COUNT_MERGE_THRESHOLD = 12
_END_OF_TEXT = b""
_CHUNK_PATTERN = re.compile(rb".{1,%d}\S*" % CHUNK_BYTES, re.DOTALL)


class LanguageModel(Protocol):
    @property
    def splitter(self) -> Splitter:
        """A function that runs on executors and splits a text into one or more units."""

    @property
    def seen(self) -> DataFrame:
        """The training vocabulary, with columns unit, count and log_p (base 10)."""

    def back_off(self, unseen: DataFrame) -> DataFrame:
        """Return the log_p of each distinct out-of-vocabulary ``unit``."""


def split_words(text: bytes) -> Iterator[pa.Array]:
    """Yield the ASCII-lowercased words of a text, followed by an end-of-text token."""
    *leading_chunks, last_chunk = _CHUNK_PATTERN.findall(text) or [b""]
    for chunk in leading_chunks:
        yield pa.array(chunk.lower().split(), pa.binary())
    yield pa.array([*last_chunk.lower().split(), _END_OF_TEXT], pa.binary())


@dataclass(frozen=True)
class UnigramModel:
    """A unigram model with add-one smoothing, used as a baseline for other models.

    A token seen c times has probability (c + 1) / (N + V + 1), where N is the number of training
    tokens and V is the vocabulary size. End-of-text counts as a token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int

    @classmethod
    def fit(cls, docs: DataFrame) -> UnigramModel:
        counts = checkpoint(count_units(docs, split_words, "binary"))
        return cls(
            counts, *counts.selectExpr("zeroifnull(sum(count))", "count(*)").first()
        )

    @property
    def splitter(self) -> Splitter:
        return split_words

    @property
    def seen(self) -> DataFrame:
        return self.counts.withColumn("log_p", log10((col("count") + 1) / self._mass))

    def back_off(self, unseen: DataFrame) -> DataFrame:
        return unseen.withColumn("log_p", lit(math.log10(1 / self._mass)))

    @property
    def _mass(self) -> int:
        return self.n_tokens + self.n_distinct + 1


def count_units(docs: DataFrame, splitter: Splitter, unit_type: str) -> DataFrame:
    """Count each ``unit`` across all texts, pre-aggregating in blocks before the shuffle."""

    def count_partition(batches: Batches) -> Batches:
        texts = (text for batch in batches for text in batch[0].to_pylist())
        block_counts = (
            _aggregate_counts(units)
            for _, _, units in _iter_unit_blocks(texts, splitter, _COUNT_BLOCK_BYTES)
        )
        while to_merge := list(islice(block_counts, _COUNT_MERGE_THRESHOLD)):
            yield _aggregate_counts(
                *map(pa.concat_arrays, zip(*(block.columns for block in to_merge)))
            )

    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_bytes("text").alias("text"))
    counts = map_batches(texts, count_partition, f"unit {unit_type}, count bigint")
    return counts.groupBy("unit").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, **models: LanguageModel) -> DataFrame:
    """Replace the text with one struct per named model: n_units, n_seen and log_p (base 10).

    Returns one row per input row, regardless of doc_id. Empty texts are scored on end-of-text only.
    """
    partial_scores = docs.withColumns(
        {name: _score_common_units(model) for name, model in models.items()}
    )
    row_id_col = unique_column_name(partial_scores, "row")
    rare_col = unique_column_name(partial_scores, "rest")
    # Checkpoint because the row IDs are nondeterministic and could change on recomputation.
    partial_scores = checkpoint(
        partial_scores.drop("text").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    scored = partial_scores.withColumns(
        {name: col(name).dropFields("rare") for name in models}
    )
    for name, model in models.items():
        rare_units = partial_scores.select(
            col(row_id_col).alias("row"), explode(f"{name}.rare").alias("unit")
        )
        rare_scores = _score_rare_units(rare_units, model).toDF(row_id_col, rare_col)
        total = named_struct(
            n_units=col(f"{name}.n_units"),
            n_seen=col(f"{name}.n_seen") + zeroifnull(f"{rare_col}.n_seen"),
            log_p=col(f"{name}.log_p") + zeroifnull(f"{rare_col}.log_p"),
        )
        scored = (
            scored.join(rare_scores, row_id_col, "left")
            .withColumn(name, total)
            .drop(rare_col)
        )
    return scored.drop(row_id_col)


def _iter_unit_blocks(
    texts: Iterable[bytes], splitter: Splitter, block_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    """Yield size-bounded blocks of (text index per chunk, unit count per chunk, units)."""
    text_indices, chunks, n_bytes = [], [], 0

    def build_block() -> tuple[np.ndarray, np.ndarray, pa.Array]:
        return (
            np.array(text_indices),
            np.array([*map(len, chunks)]),
            pa.concat_arrays(chunks),
        )

    for text_index, text in enumerate(texts):
        for chunk in filter(len, splitter(text)):
            text_indices.append(text_index)
            chunks.append(chunk)
            n_bytes += max(chunk.get_total_buffer_size(), 1024)
            if n_bytes >= block_bytes:
                yield build_block()
                text_indices, chunks, n_bytes = [], [], 0
    if chunks:
        yield build_block()


def _aggregate_counts(
    units: pa.Array, counts: pa.Array | None = None
) -> pa.RecordBatch:
    indices, distinct = _factorize(units)
    totals = np.bincount(indices, counts).astype(np.int64)
    return pa.record_batch([distinct, totals], ["unit", "count"])


def _factorize(units: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Dictionary-encode units as (indices, distinct values). Pandas hashes integers faster."""
    if pa.types.is_integer(units.type):
        indices, distinct = pd.factorize(units.to_numpy(), size_hint=len(units) // 8)
        return indices, pa.array(distinct)
    encoded = units.dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary


def _select_broadcast_units(seen: DataFrame) -> pa.Table:
    """Return unit and log_p for the highest frequency tiers that fit half the broadcast budget.

    Units seen only once are excluded, since broadcasting one would save just one joined row.
    """
    tiered = seen.where("count > 1").withColumn("tier", floor(log2("count")))
    n_bytes = F.sum(length(F.hex("unit")) / 2 + 12)
    remaining_bytes = get_broadcast_budget(seen.sparkSession) // 2
    min_tier = math.inf
    for tier, size in sorted(
        tiered.groupBy("tier").agg(n_bytes).collect(), reverse=True
    ):
        if size > remaining_bytes:
            break
        remaining_bytes = remaining_bytes - size
        min_tier = tier
    return (
        tiered.where(col("tier") >= min_tier)
        .select("unit", "log_p")
        .toArrow()
        .combine_chunks()
    )


def _score_common_units(model: LanguageModel) -> Column:
    """Score each text's broadcast units, and list the remaining units in the ``rare`` field."""
    spark = model.seen.sparkSession
    splitter = model.splitter
    broadcast_lookup = spark.sparkContext.broadcast(
        _UnitLookup(_select_broadcast_units(model.seen))
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        n_units, n_rare = np.zeros((2, len(texts)), np.int64)
        log_p, rare_units = np.zeros(len(texts)), []
        for text_indices, sizes, units in _iter_unit_blocks(
            texts.to_pylist(), splitter, _SCORE_BLOCK_BYTES
        ):
            unit_log_p, is_rare = broadcast_lookup.value.look_up(units)
            starts = np.cumsum(sizes) - sizes
            np.add.at(n_units, text_indices, sizes)
            np.add.at(
                n_rare, text_indices, np.add.reduceat(is_rare, starts, dtype=np.int64)
            )
            np.add.at(log_p, text_indices, np.add.reduceat(unit_log_p, starts))
            rare_units.append(units.filter(is_rare))
        offsets = np.cumsum([0, *n_rare], dtype=np.int32)
        rare_per_text = pa.ListArray.from_arrays(offsets, pa.concat_arrays(rare_units))
        return pa.StructArray.from_arrays(
            [n_units, n_units - n_rare, log_p, rare_per_text],
            ["n_units", "n_seen", "log_p", "rare"],
        )

    unit_type = model.seen.schema["unit"].dataType.simpleString()
    result_type = (
        f"n_units bigint, n_seen bigint, log_p double, rare array<{unit_type}>"
    )
    return make_batch_udf(spark, score_batch, result_type)(text_bytes("text"))


@dataclass
class _UnitLookup:
    """A unit-to-log_p lookup table. Each worker builds the index once and reuses it across tasks."""

    table: pa.Table

    def look_up(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit's log_p (zero if missing) and a mask of the missing units."""
        index, indexed_units, log_p = self._indexed
        if pa.types.is_integer(units.type):
            positions = index.get_indexer(_hash_units(units))
        else:
            indices, distinct = _factorize(units)
            matches = index.get_indexer(_hash_units(distinct))
            is_equal = pc.equal(
                indexed_units.take(pa.array(matches, mask=matches < 0)), distinct
            )
            positions = np.where(is_equal.fill_null(False), matches, -1)[indices]
        return log_p[positions], positions < 0

    @cached_property
    def _indexed(self) -> tuple[pd.Index, pa.Array, np.ndarray]:
        keys, first_indices = np.unique(
            _hash_units(self.table["unit"].combine_chunks()), return_index=True
        )
        entries = self.table.take(first_indices)
        return (
            pd.Index(keys),
            entries["unit"].combine_chunks(),
            np.append(entries["log_p"], 0.0),
        )


def _hash_units(units: pa.Array) -> np.ndarray:
    if pa.types.is_integer(units.type):
        return units.to_numpy()
    step = 1 << 16
    chunks = (
        np.asarray(units[start : start + step]) for start in range(0, len(units), step)
    )
    return np.fromiter(
        map(xxh3_64_intdigest, chain.from_iterable(chunks)), np.uint64, len(units)
    )


def _score_rare_units(rare_units: DataFrame, model: LanguageModel) -> DataFrame:
    """Aggregate (row, unit) occurrences into n_seen and log_p totals per row."""
    units = checkpoint(
        rare_units.select("unit").distinct().join(model.seen, "unit", "left")
    )
    seen = units.where("log_p IS NOT NULL").selectExpr(
        "unit", "log_p", "true AS is_seen"
    )
    unseen = model.back_off(units.where("log_p IS NULL").select("unit"))
    unit_scores = seen.unionByName(unseen.withColumn("is_seen", lit(False)))
    sums = named_struct(n_seen=count_if("is_seen"), log_p=F.sum("log_p"))
    return salted_join(rare_units, unit_scores, ["unit"]).groupBy("row").agg(sums)
