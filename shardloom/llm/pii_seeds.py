"""Find occurrences of any number of seed values, in any format, in texts.

Seeds and texts are tokenized into words and single non-word characters. Every n-gram with the same
token count as a seed is hashed and joined against the seed hashes. Matching therefore ignores case
and whitespace, and a seed never matches inside a longer word.
"""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    flatten,
    get,
    inline,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    sha2,
    size,
    transform,
    unhex,
)

from shardloom.functions import array_literal
from shardloom.llm.columns import let, find_match_spans, named_struct, prefix_scan
from shardloom.llm.joins import sift
from shardloom.operators.skew import lookup
from shardloom.runtime.workspace import materialize

# These scripts are written without spaces, so each character is its own token.
_UNSPACED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)
_TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{M}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]++|\P{{IsWhite_Space}}"
)
_CHUNK_TOKENS = 256


def find_seed_occurrences(
    texts: DataFrame,
    seeds: DataFrame,
    extract_context: Callable[[Column, Column], Column],
) -> DataFrame:
    """Find occurrences of ``seeds`` (value, seed) in ``texts`` (key, text).

    Returns the key, start, end, seed and context of each match. ``extract_context`` receives a
    window of text before the match and another after it.
    """
    tokens = regexp_extract_all("value", lit(_TOKEN_PATTERN), 0)
    seed_hashes = materialize(
        seeds.groupBy(_hash_tokens(tokens).alias("key"), size(tokens).alias("n_tokens"))
        .agg(F.min("seed").alias("seed"))
        .filter("n_tokens > 0")
    )
    ngram_sizes = seed_hashes.agg(collect_set("n_tokens")).first()[0] or [1]
    windows = texts.select(
        "key",
        inline(_split_into_windows(col("text"), max(_CHUNK_TOKENS, *ngram_sizes))),
    )
    ngrams = windows.select(
        "*", inline(_extract_ngrams(col("window"), col("own"), ngram_sizes))
    )
    before = expr("concat(earlier, left(window, start))")
    candidates = sift(ngrams, col("digest"), seed_hashes)[0].select(
        "key",
        "digest",
        expr("offset + start AS start"),
        expr("offset + end AS end"),
        extract_context(before, expr("substring(window, end + 1)")).alias("context"),
    )
    matches = lookup(
        candidates,
        seed_hashes.selectExpr("key AS digest", "seed"),
        ["digest"],
        store_rows=True,
    )
    return matches.drop("digest")


def _hash_tokens(tokens: Column) -> Column:
    return unhex(sha2(lower(array_join(tokens, " ")), 256))


def _split_into_windows(text: Column, n_tokens: int) -> Column:
    """Split text into overlapping windows at token boundaries to avoid one huge token array.

    Each window is a chunk of ``own`` characters starting at ``offset``, plus the next chunk.
    """

    def build_windows(chunks: Column) -> Column:
        def make_window(end: Column, i: Column) -> Column:
            prev_chunk, chunk, next_chunk = (
                coalesce(get(chunks, i + n), lit("")) for n in (-1, 0, 1)
            )
            length = F.length(chunk)
            window_text = concat(chunk, next_chunk)
            return named_struct(
                offset=end - length, own=length, earlier=prev_chunk, window=window_text
            )

        return transform(
            prefix_scan(transform(chunks, F.length), operator.add), make_window
        )

    chunk_pattern = rf"\G(?:\p{{IsWhite_Space}}*+(?:{_TOKEN_PATTERN})){{1,{n_tokens}}}+"
    return let(regexp_extract_all(text, lit(chunk_pattern), 0), build_windows)


def _extract_ngrams(
    window: Column, chunk_length: Column, ngram_sizes: list[int]
) -> Column:
    """Return the start, end and digest of each n-gram that starts in the window's first chunk."""

    def build_ngrams(tokens: Column) -> Column:
        def make_ngram(i: Column, n: Column) -> Column:
            last = i + n - 1
            values = transform(sequence(i, last), lambda j: get(tokens, j)["value"])
            start = get(tokens, i)["start"]
            end = get(tokens, last)["end"]
            return named_struct(start=start, end=end, digest=_hash_tokens(values))

        start_tokens = F.filter(tokens, lambda token: token["start"] < chunk_length)
        sizes = array_literal(ngram_sizes, "array<int>")
        ngrams = transform(
            start_tokens, lambda _, i: transform(sizes, lambda n: make_ngram(i, n))
        )
        return F.filter(flatten(ngrams), lambda ngram: ngram["end"].isNotNull())

    return let(find_match_spans(window, _TOKEN_PATTERN), build_ngrams)
