"""Deduplication of passages, defined as spans of consecutive sentences (Raffel et al., 2020).

Every passage is hashed, duplicates are matched in one corpus-wide join, and all occurrences but
the first are removed. Only hashes and offsets are shuffled to find duplicates.

Copied text that starts or ends mid-sentence is detected by the complete sentences within it. If
those are below the minimum passage length, it is kept.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)
from xxhash import xxh3_128_digest

from shardloom.llm.columns import (
    let,
    merge_spans,
    named_struct,
    replace_spans,
    sanitize_text,
)
from shardloom.llm.joins import with_group_aggregates, with_lookup_column
from shardloom.llm.udfs import make_batch_udf
from shardloom.runtime.workspace import checkpoint, stored

# Matches a sentence terminator and trailing whitespace: a line break, a CJK terminator, or one of
# .!? followed by whitespace. Closing quotes and brackets belong to the sentence.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?\n。！？](?:(?<=\n)|(?<=[。！？])[」』）]*+|["'”’»)\]]*+(?=\s))\s*+"""
)
# 96 hash bits are enough to distinguish the trillions of passages in a large corpus.
_DIGEST_DTYPE = np.dtype([("high", "i8"), ("low", "i4"), ("unused", "i4")])
_PASSAGE_DTYPE = np.dtype(
    [("high", "i8"), ("low", "i4"), ("start", "i4"), ("end", "i4"), ("again", "?")]
)
_PASSAGES_TYPE = (
    "array<struct<high: bigint, low: int, start: int, end: int, again: boolean>>"
)
_MAX_RANK = 2**63 - 1


@dataclass(frozen=True)
class MinPassageLength:
    """Minimum length for a repeated passage to count as a duplicate.

    A passage needs ``sentences`` sentences and ``min_words`` words in total, since shorter ones
    recur by chance. Fewer sentences qualify if they have at least ``long_words`` words.
    """

    sentences: int = 3
    min_words: int = 12
    long_words: int = 20

    def __post_init__(self) -> None:
        if min(self.sentences, self.min_words) < 1 or self.long_words < self.min_words:
            raise ValueError(
                "lengths must be positive, and long_words at least min_words"
            )

    def shortest_from(self, word_counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the [start, stop) sentence indices of the shortest passage at each valid start."""
        word_offsets = np.concatenate([[0], word_counts]).cumsum()
        starts = np.arange(len(word_counts))
        min_stops = word_offsets.searchsorted(word_offsets[:-1] + self.min_words)
        long_stops = word_offsets.searchsorted(word_offsets[:-1] + self.long_words)
        stops = np.minimum(np.maximum(starts + self.sentences, min_stops), long_stops)
        in_bounds = stops <= len(word_counts)
        return starts[in_bounds], stops[in_bounds]


def sentence_bounds(text: str) -> list[int]:
    """Return each sentence's start offset, then the final end offset including whitespace."""
    start = len(text) - len(text.lstrip())
    bounds = [
        start,
        *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
    ]
    return bounds if bounds[-1] == len(text) else [*bounds, len(text)]


def _extract_passages(text: str, length: MinPassageLength) -> np.ndarray:
    """Hash the shortest passage starting at each sentence and the shortest ending at it.

    Together these cover every longer passage, so longer ones do not need to be hashed.
    """
    bounds = sentence_bounds(text)
    sentences = [text[start:end].encode().split() for start, end in pairwise(bounds)]
    n = len(sentences)
    word_counts = np.fromiter(map(len, sentences), np.int64, n)
    starts, stops = length.shortest_from(word_counts)
    if not len(starts):
        return np.zeros(0, _PASSAGE_DTYPE)
    rev_starts, rev_stops = length.shortest_from(word_counts[::-1])
    span_keys = np.concatenate(
        [starts * (n + 1) + stops, (n - rev_stops) * (n + 1) + n - rev_starts]
    )
    starts, stops = np.divmod(sorted(set(span_keys.tolist())), n + 1)

    normalized = [b" ".join(words) for words in sentences]
    digests = [
        xxh3_128_digest(b"\n".join(normalized[start:stop]))
        for start, stop in zip(starts.tolist(), stops.tolist())
    ]
    first_seen = {}
    hashes = np.frombuffer(b"".join(digests), _DIGEST_DTYPE)
    passages = np.zeros(len(digests), _PASSAGE_DTYPE)
    passages["high"], passages["low"] = hashes["high"], hashes["low"]
    passages["start"], passages["end"] = np.take(bounds, [starts, stops])
    passages["again"] = [
        first_seen.setdefault(digest, i) < i for i, digest in enumerate(digests)
    ]
    return passages


def _extract_passages_batch(texts: pa.Array, length: MinPassageLength) -> pa.Array:
    passages_by_text = [_extract_passages(text, length) for text in texts.to_pylist()]
    passages = np.frombuffer(
        b"".join(arr.tobytes() for arr in passages_by_text), _PASSAGE_DTYPE
    )
    structs = pa.StructArray.from_arrays(
        [passages[name].copy() for name in _PASSAGE_DTYPE.names], _PASSAGE_DTYPE.names
    )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, passages_by_text)], dtype=np.int32), structs
    )


def remove_repeated_passages(
    docs: DataFrame, length: MinPassageLength = MinPassageLength()
) -> DataFrame:
    """Remove duplicate passages from ``text``, keeping the first occurrence.

    Passages match if their sentences have the same words, ignoring ASCII whitespace differences.
    Occurrences are ordered by doc_id (nulls last), then by position in the text. Rows that share
    a doc_id are not deduplicated against each other.

    All rows are kept, even if no text remains, and null text stays null. Long texts are not
    truncated. ``removed`` holds the deleted spans as code point offsets into the original text,
    replacing any column of that name. Other columns pass through. Empty input gives empty output.
    """
    doc_key = named_struct(
        rank=coalesce(col("doc_id").cast("bigint"), lit(_MAX_RANK)),
        version=xxhash64("text"),
    )
    passages_udf = make_batch_udf(
        docs.sparkSession,
        partial(_extract_passages_batch, length=length),
        _PASSAGES_TYPE,
    )
    hashed = docs.select(
        doc_key.alias("key"), sanitize_text("text").alias("text")
    ).select("key.*", inline(passages_udf("text")))
    with stored(hashed) as passages:
        aggregates = F.min("rank").alias("first_rank"), count("*").alias("n")
        duplicates = with_group_aggregates(
            passages, ["high", "low"], *aggregates, having="n > 1"
        )
        spans = array_sort(collect_set(struct("start", "end")))
        spans_to_remove = checkpoint(
            duplicates.filter("again OR rank > first_rank")
            .groupBy(struct("rank", "version").alias("key"))
            .agg(let(spans, merge_spans).alias("value"))
        )
    docs_with_spans = with_lookup_column(docs, "removed", doc_key, spans_to_remove)
    return docs_with_spans.withColumns(
        {
            "text": replace_spans(col("text"), col("removed"), lambda span: lit("")),
            "removed": coalesce("removed", array()),
        }
    )
