from __future__ import annotations

import math
import random
from collections import Counter
from itertools import pairwise

from shardloom.llm import queries
from shardloom.llm.sentence_dedup import (
    MinPassageLength,
    remove_repeated_passages,
    sentence_bounds,
)
from tests.llm import support
from tests.llm.support import create_documents_df, generate_text


def reference_sentence_dedup(docs, length=MinPassageLength(), max_sentences=14):
    """Deduplicate spans of up to ``max_sentences`` sentences by comparing words, not hashes."""
    first_seen, cleaned = {}, []
    for doc_id, text in sorted(
        docs, key=lambda doc: math.inf if doc[0] is None else doc[0]
    ):
        bounds = sentence_bounds(text or "")
        sentences = [text[start:end] for start, end in pairwise(bounds)]
        words = [tuple(support.split_words(sentence)) for sentence in sentences]
        seen_in_doc, duplicate_indices = set(), set()
        for first in range(len(words)):
            for stop in range(first + 1, min(first + max_sentences, len(words)) + 1):
                span = tuple(words[first:stop])
                min_words = (
                    length.min_words
                    if len(span) >= length.sentences
                    else length.long_words
                )
                if sum(map(len, span)) >= min_words:
                    if (
                        first_seen.setdefault(span, doc_id) != doc_id
                        or span in seen_in_doc
                    ):
                        duplicate_indices.update(range(first, stop))
                    seen_in_doc.add(span)
        retained = (
            sentence
            for i, sentence in enumerate(sentences)
            if i not in duplicate_indices
        )
        cleaned.append((doc_id, text and text[: bounds[0]] + "".join(retained)))
    return cleaned


def test_splits_sentences_on_punctuation_and_line_breaks():
    sentences = [
        'He said "go." ',
        "Pi is 3.14, no?!  ",
        "a line\n\n",
        "文。",
        "「次。」",
        "rest",
    ]
    text = " " + "".join(sentences)
    assert [
        text[start:end] for start, end in pairwise(sentence_bounds(text))
    ] == sentences


def test_sample_corpus_dedup_matches_reference(spark, sample_tables):
    docs = support.read_sample_rows(sample_tables, "documents", "doc_id", "text")
    result = sorted(queries.sentence_span_dedup(spark, sample_tables).collect())
    assert [row[:2] for row in result] == reference_sentence_dedup(docs)
    assert [len(row.text) + row.n_removed_chars for row in result] == [
        len(text) for _, text in sorted(docs)
    ]


def test_flags_documents_sharing_fifty_word_span_with_earlier_document(
    spark, sample_tables
):
    first_seen, duplicate_ids = {}, set()
    for doc_id, text in sorted(
        support.read_sample_rows(sample_tables, "documents", "doc_id", "text")
    ):
        words = support.split_words(text)
        for window in zip(*(words[offset:] for offset in range(50))):
            # Skip windows of a few repeated words: they fall within one sentence, not a passage.
            if (
                first_seen.setdefault(hash(window), doc_id) != doc_id
                and len(set(window)) > 5
            ):
                duplicate_ids.add(doc_id)

    flagged_df = (
        queries.sentence_span_dedup(spark, sample_tables)
        .filter("has_repeats")
        .select("doc_id")
    )

    assert duplicate_ids and not duplicate_ids - {
        row.doc_id for row in flagged_df.collect()
    }


def test_keeps_only_first_occurrence_of_passage(spark):
    passage = generate_text(60, 9)
    parts = [
        (f"{generate_text(30, 100 + i)} ", f"{generate_text(30, 500 + i)}")
        for i in range(300)
    ]
    docs = [
        (i, f"{before}{passage} {after}") for i, (before, after) in enumerate(parts)
    ]
    duplicate_doc = (300, docs[0][1].replace(" ", "  "))

    cleaned_df = remove_repeated_passages(
        create_documents_df(spark, [*docs, duplicate_doc])
    ).select("doc_id", "text")

    texts = [text for _, text in sorted(cleaned_df.collect())]
    assert texts == [docs[0][1], *map("".join, parts[1:]), ""]


def test_edge_cases_and_random_duplicates_match_reference(spark, tiny_broadcasts):
    rng = random.Random(1)
    length = MinPassageLength(sentences=3, min_words=4, long_words=6)
    sentences = ["A. ", "😀 c! ", "D e f\n", "G h i j k l? ", "M.  ", "N o. ", "P. "]
    short_docs = [
        (100 + i, "".join(rng.choices(sentences, k=i % 9))) for i in range(150)
    ]
    rows = support.make_edge_case_documents() + short_docs

    result = remove_repeated_passages(
        create_documents_df(spark, rows), length
    ).collect()

    assert Counter((r.doc_id, r.text) for r in result) == Counter(
        reference_sentence_dedup(rows, length)
    )
    support.assert_columns_preserved(result[0], "removed")


def test_empty_input_returns_no_rows(spark):
    assert not remove_repeated_passages(create_documents_df(spark, [])).collect()
