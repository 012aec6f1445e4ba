"""Byte-level prediction by partial matching (PPM) with escape method C and exclusion (Moffat, 1990).

A byte is predicted from the longest context in which it occurred in training. Each longer context
seen in training costs an escape, whose count is the number of distinct bytes that followed that
context. After an escape, those bytes are excluded from the next shorter context. Below the empty
context, the model falls back to a uniform distribution over the bytes that are not excluded.

The model is pretrained: it does not adapt during scoring, so documents are scored independently
of each other and of their order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from shardloom.llm.joins import salted_join
from shardloom.llm.language_model import CHUNK_BYTES, Splitter, count_units
from shardloom.runtime.workspace import checkpoint, stored

MAX_ORDER = 6
ESCAPE = -1

_ALPHABET_SIZE = 256
# UTF-8 never uses this byte. It pads the initial context and serves as the end-of-text symbol.
_BOUNDARY = b"\xff"


def split_grams(text: bytes, order: int) -> Iterator[pa.Array]:
    """Yield chunks of n-grams: each byte or end-of-text symbol with ``order`` bytes of context.

    Each n-gram is packed into an integer with a leading sentinel bit that encodes its length.
    """
    padded = _BOUNDARY * 7 + text.lower() + _BOUNDARY
    windows = np.ndarray(len(text) + 1, ">i8", padded, strides=1)
    sentinel_bit = 1 << 8 * (order + 1)
    for start in range(0, len(windows), CHUNK_BYTES):
        yield pa.array(
            windows[start : start + CHUNK_BYTES] & (sentinel_bit - 1) | sentinel_bit
        )


def _last_bytes_sql(packed: str, n_bytes: str) -> str:
    sentinel_bit = f"shiftleft(1L, 8 * ({n_bytes}))"
    return f"(({packed}) & ({sentinel_bit} - 1) | {sentinel_bit})"


def _explode_contexts(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into one (context, symbol) row per context length, 0 to ``order``."""
    return ngrams.selectExpr("*", f"explode(sequence(0, {order})) AS depth").selectExpr(
        "*",
        f"{_last_bytes_sql('unit >> 8', 'depth')} AS context",
        "int(unit & 255) AS symbol",
    )


@dataclass(frozen=True)
class PpmModel:
    """A context trie stored as a DataFrame, for use with ``score_texts``. Ignores ASCII case.

    ``trie`` has one row per context and symbol, including escapes, with columns depth, context,
    symbol, count and log_p. To reuse a model, write that table and read it back.
    """

    trie: DataFrame
    order: int

    @classmethod
    def fit(cls, docs: DataFrame, order: int = 5) -> PpmModel:
        """Fit on every byte of every row, including duplicates. Empty input gives a uniform model."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must be between 0 and {MAX_ORDER}")
        ngram_counts = count_units(docs, partial(split_grams, order=order), "bigint")
        grouped = _explode_contexts(ngram_counts, order).groupBy(
            "depth", "context", "symbol"
        )
        with stored(grouped.agg(F.sum("count").alias("count"))) as symbol_counts:
            return cls(checkpoint(_with_probabilities(symbol_counts)), order)

    @property
    def splitter(self) -> Splitter:
        return partial(split_grams, order=self.order)

    @property
    def seen(self) -> DataFrame:
        leaves = self.trie.filter(f"depth = {self.order} AND symbol != {ESCAPE}")
        return leaves.selectExpr("(context << 8) | symbol AS unit", "count", "log_p")

    def back_off(self, unseen: DataFrame) -> DataFrame:
        lookup_keys = _explode_contexts(unseen, self.order).selectExpr(
            "unit", "context", f"explode(array(symbol, {ESCAPE})) AS symbol"
        )
        joined = salted_join(
            lookup_keys, self.trie.drop("count"), ["context", "symbol"], "left"
        )
        backoff_steps = (
            joined.repartition("unit")
            .groupBy("unit", "depth")
            .agg(
                expr(f"max(symbol) = {ESCAPE} AS escaped"),
                expr("max_by(log_p, symbol) AS log_p"),
            )
        )
        escape_log_p = expr("zeroifnull(sum(log_p) FILTER (WHERE escaped))")
        match_log_p = expr("max_by(log_p, depth) FILTER (WHERE NOT escaped)")
        log_p = escape_log_p + coalesce(match_log_p, lit(-math.log10(_ALPHABET_SIZE)))
        return backoff_steps.groupBy("unit").agg(log_p.alias("log_p"))


def _with_probabilities(symbol_counts: DataFrame) -> DataFrame:
    """Add log_p and one escape row per context. Skew is bounded at 256 rows per key.

    A context's symbols are a subset of those of the next shorter context. Excluding them there
    scales the remaining probabilities by a constant, which is included in the escape probability.
    """
    context_window = Window.partitionBy("context")
    with_mass = symbol_counts.withColumn(
        "mass", F.sum(col("count") + 1).over(context_window)
    )
    lower_order = with_mass.selectExpr(
        "context AS shorter", "symbol", "count AS excluded", "mass AS shorter_mass"
    )
    joined = (
        with_mass.withColumn(
            "shorter",
            expr(f"if(depth > 0, {_last_bytes_sql('context', 'depth - 1')}, NULL)"),
        )
        .join(lower_order, ["shorter", "symbol"], "left")
        .fillna({"excluded": 1, "shorter_mass": _ALPHABET_SIZE})
    )
    escapes = joined.groupBy("depth", "context", "mass", "shorter_mass").agg(
        lit(ESCAPE).alias("symbol"),
        expr("count(*) AS count"),
        expr(
            "log10(count(*) / mass * shorter_mass / greatest(shorter_mass - sum(excluded), 1))"
        ).alias("log_p"),
    )
    symbols = with_mass.withColumn("log_p", expr("log10(count / mass)")).drop("mass")
    return symbols.unionByName(escapes.drop("mass", "shorter_mass"))


def bits_per_symbol(score: Column) -> Column:
    """Return a scored text's mean code length in bits per symbol, counting the end-of-text symbol."""
    return -score["log_p"] / math.log10(2) / score["n_units"]
