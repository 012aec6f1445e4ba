from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest

from shardloom.llm import queries
from shardloom.llm.language_model import UnigramModel, score_texts
from shardloom.llm.ppm import PpmModel, split_grams
from tests.llm import support
from tests.llm.support import ascii_lower, create_documents_df, split_words
from tests.support.compare import assert_same_rows

END_SYMBOL = 255


class ReferencePpm:
    """Textbook PPM-C implementation that backs off to lower orders with symbol exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram, n in Counter(
            ngram for text in texts for ngram in self.grams(text)
        ).items():
            for start in range(order + 1):
                self.followers[ngram[start:-1]][ngram[-1]] += n
        self.probability = cache(self.probability)

    def grams(self, text):
        data = (
            bytes([END_SYMBOL] * self.order)
            + ascii_lower(text).encode()
            + bytes([END_SYMBOL])
        )
        return [data[i : i + self.order + 1] for i in range(len(data) - self.order)]

    def probability(self, ngram):
        p, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.followers.get(ngram[start:-1]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if ngram[-1] in counts:
                    return p * counts[ngram[-1]] / total
                p, excluded = p * len(counts) / total, excluded | set(counts)
        return p / (256 - len(excluded))

    def score(self, text):
        return math.fsum(map(math.log10, map(self.probability, self.grams(text))))


def tokenize_text(text):
    return [*split_words(ascii_lower(text)), None]


def build_unigram_scorer(texts):
    counts = Counter(token for text in texts for token in tokenize_text(text))
    denominator = counts.total() + len(counts) + 1

    def score(text):
        freqs = [counts[token] for token in tokenize_text(text)]
        return (
            len(freqs),
            sum(map(bool, freqs)),
            sum(math.log10((n + 1) / denominator) for n in freqs),
        )

    return score, counts.total()


def test_sample_corpus_scores_match_reference(spark, sample_tables):
    docs = support.read_sample_rows(sample_tables, "documents", "doc_id", "text")
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id, _ in docs}
    train_texts = [text for doc_id, text in docs if not held_out[doc_id]]
    ppm, (unigram, n_tokens) = ReferencePpm(train_texts, 5), build_unigram_scorer(
        train_texts
    )

    result = queries.ppm_scores(spark, sample_tables).select(
        "doc_id",
        "held_out",
        "train_tokens",
        "n_tokens",
        "n_known",
        "base_score",
        "score",
    )

    expected = [
        (i, held_out[i], n_tokens, *unigram(text), ppm.score(text)) for i, text in docs
    ]
    assert_same_rows(result.collect(), expected)


def test_edge_cases_match_reference_when_model_exceeds_broadcast_limit(
    spark, tiny_broadcasts
):
    rows = support.make_edge_case_documents()
    train_rows = rows[1:-1:2] + rows[-1:]
    texts = [text for _, text in train_rows]
    ppm, (unigram, _) = ReferencePpm(texts, 2), build_unigram_scorer(texts)

    train_df = create_documents_df(spark, train_rows)
    models = {"ppm": PpmModel.fit(train_df, 2), "words": UnigramModel.fit(train_df)}
    scored = score_texts(create_documents_df(spark, rows), **models).collect()

    assert_same_rows(
        [(row.doc_id, *row.words, row.ppm.log_p) for row in scored],
        [(doc_id, *unigram(text), ppm.score(text)) for doc_id, text in rows],
    )
    support.assert_columns_preserved(scored[0], "ppm")


def test_probabilities_sum_to_one_per_context_with_exclusion(spark):
    model = PpmModel.fit(
        create_documents_df(spark, [(1, "abracadabra"), (2, "cadabra bar")]), order=3
    )
    contexts = [
        next(split_grams(text, 3))[-1].as_py() >> 8 for text in (b"abr", b"xra", b"xyz")
    ]
    seen = {row.unit: row.log_p for row in model.seen.collect()}
    ngrams = {context << 8 | symbol for context in contexts for symbol in range(256)}
    unseen_df = support.create_df(spark, zip(ngrams - set(seen)), "unit bigint")

    log_p = seen | dict(model.back_off(unseen_df).collect())

    for context in contexts:
        assert sum(
            10 ** log_p[context << 8 | symbol] for symbol in range(256)
        ) == pytest.approx(1)


def test_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    models = {"ppm": PpmModel.fit(empty_df), "words": UnigramModel.fit(empty_df)}
    (row,) = score_texts(create_documents_df(spark, [(1, "ab")]), **models).collect()
    assert row.ppm == (3, 0, pytest.approx(-3 * math.log10(256)))
    assert row.words == (2, 0, 0.0)
    assert not score_texts(empty_df, words=models["words"]).collect()


def test_rejects_order_that_overflows_ngram_key(spark):
    with pytest.raises(ValueError, match="order"):
        PpmModel.fit(create_documents_df(spark, []), order=7)
