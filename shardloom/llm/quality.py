"""Quality filtering on text statistics: two fixed rules, then a decision list learned from labels."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    isnull,
    lit,
    when,
    xxhash64,
)

from shardloom.functions import evaluate_once
from shardloom.llm.columns import named_struct, sanitize_text
from shardloom.llm.decision_list import DecisionList
from shardloom.llm.shingles import Shingles
from shardloom.llm.udfs import make_batch_udf
from shardloom.runtime.workspace import checkpoint

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Features available to learned rules besides the word count, as (numerator, denominator) pairs.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}
_WINDOW_WORDS = 3
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = b".,;:!?"
# Removing whitespace and UTF-8 continuation bytes leaves one byte per word character.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


class TextStatistics(NamedTuple):
    """Per-text counts for a batch. Lines are split on LF, and blank lines are ignored.

    A duplicate line equals an earlier one. A repeat word is part of a word trigram that occurs
    more than once in the text. Only ASCII capitals and digits are counted.
    """

    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray
    n_lines: np.ndarray
    n_distinct_words: np.ndarray
    n_capitals: np.ndarray
    n_digits: np.ndarray
    n_punctuation: np.ndarray


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute ``TextStatistics``. Words are dictionary-encoded to save memory on long texts."""
    encoded_texts = texts.cast(pa.binary()).to_pylist()

    def count_bytes_except(excluded: bytes) -> np.ndarray:
        return np.array([len(text.translate(None, excluded)) for text in encoded_texts])

    words = Shingles.of(texts)
    n_bytes = count_bytes_except(b"")
    n_lines, n_distinct_lines = np.array([*map(_count_lines, encoded_texts)]).T
    statistics = TextStatistics(
        n_words=np.bincount(words.rows, minlength=len(texts)),
        word_chars=count_bytes_except(_NON_WORD_BYTES),
        n_symbols=n_bytes - count_bytes_except(_SYMBOLS),
        n_dup_lines=n_lines - n_distinct_lines,
        n_repeat_words=_count_repeat_words(words.in_runs(_WINDOW_WORDS)),
        n_lines=n_lines,
        n_distinct_words=words.sets()[0],
        n_capitals=n_bytes - count_bytes_except(string.ascii_uppercase.encode()),
        n_digits=n_bytes - count_bytes_except(string.digits.encode()),
        n_punctuation=n_bytes - count_bytes_except(_PUNCTUATION),
    )
    return pa.StructArray.from_arrays(statistics, TextStatistics._fields)


def _count_lines(text: bytes) -> tuple[int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines), len(set(lines))


def _count_repeat_words(shingles: Shingles) -> np.ndarray:
    keys = shingles.codes() | shingles.rows.astype(np.int64) << 32
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[inverse] > 1)
    rows = shingles.rows[starts]
    # Count only the words not covered by the previous repeated shingle in the same text.
    gaps = np.diff(starts + _WINDOW_WORDS * rows, prepend=-_WINDOW_WORDS)
    return np.bincount(rows, np.minimum(gaps, _WINDOW_WORDS), shingles.n_texts).astype(
        np.int64
    )


def _compute_statistics(docs: DataFrame) -> Column:
    result_type = ", ".join(f"{name} bigint" for name in TextStatistics._fields)
    return evaluate_once(
        make_batch_udf(docs.sparkSession, measure, result_type)(sanitize_text("text"))
    )


def _fails_fixed_rules(stats: Column) -> Column:
    too_repetitive = (
        100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
    )
    return (stats["n_words"] < MIN_WORDS) | too_repetitive


def _build_features(stats: Column) -> Column:
    ratios = {
        name: stats[numerator] / greatest(stats[denominator], lit(1))
        for name, (numerator, denominator) in _RATIOS.items()
    }
    return named_struct(n_words=stats["n_words"].cast("double"), **ratios)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> DecisionList:
    """Learn rules to reject low-quality documents that pass the fixed rules.

    ``labels`` has columns doc_id and quality, where 0 means bad. Rows with a null are ignored, and
    each document's lowest label is used. The rules are fitted to at most ``max_examples`` labelled
    documents, sampled by doc_id hash. No rules are learned unless both classes are present.
    """
    doc_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(expr("min(int(quality)) = 0 AS is_bad"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    id_hash = xxhash64("doc_id")
    sampled_labels = checkpoint(
        doc_labels.orderBy(id_hash, "doc_id").limit(max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("stats", _compute_statistics(docs))
        .where(~_fails_fixed_rules(col("stats")))
        .groupBy("doc_id", "is_bad")
        .agg(F.min(_build_features(col("stats"))).alias("features"))
        .select(id_hash.alias("order"), "is_bad", "features.*")
        .toArrow()
        .sort_by("order")
    )
    features = (
        examples.drop_columns(["order", "is_bad"]).to_pandas().to_records(index=False)
    )
    return DecisionList.learn(features, examples["is_bad"].to_numpy())


def apply_quality_rules(
    docs: DataFrame, rules: DecisionList = DecisionList()
) -> DataFrame:
    """Add ``stats``, ``base_failed``, ``rule`` and ``kept`` to each row, without a shuffle.

    A text fails the fixed rules if it has fewer than ``MIN_WORDS`` words (including null and empty
    texts) or if over ``MAX_REPEAT_PERCENT`` percent of them are repeat words. Other texts are kept
    unless a learned rule matches; ``rule`` holds the first match.

    Long texts are not truncated, and duplicate rows get the same result. Input columns with those
    four names are replaced and others pass through. Empty input produces empty output.
    """
    stats = col("stats")
    return (
        docs.withColumn("stats", _compute_statistics(docs))
        .withColumn("base_failed", _fails_fixed_rules(stats))
        .withColumn(
            "rule", when(~col("base_failed"), rules.first_match(_build_features(stats)))
        )
        .withColumn("kept", ~col("base_failed") & isnull("rule"))
    )
