from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from shardloom.llm import minhash, queries
from shardloom.llm.hyperminhash import Sketches, sketch
from shardloom.llm.minhash import similar_text_groups
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    generate_text,
    find_connected_components,
)


def reference_groups(docs, shingle_size, threshold_pct=80):
    def get_shingles(text):
        words = support.split_words(support.ascii_lower(text))
        starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def is_near_duplicate(a, b):
        overlap = len(a & b)
        return a and 100 * overlap >= threshold_pct * (len(a) + len(b) - overlap)

    shingles = [get_shingles(text) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    roots = find_connected_components(
        (a, b) for a, b in pairs if is_near_duplicate(shingles[a], shingles[b])
    )
    rows = [
        (doc_id, len(shingles[n]), roots.get(n, n))
        for n, (doc_id, _) in enumerate(docs)
    ]
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_ids = {root: doc_id for doc_id, _, root in rows_with_id}
    return Counter(
        (i, n, min_ids.get(root), i == min_ids.get(root, "none")) for i, n, root in rows
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def build_sketches(hash_sets):
    rows = np.repeat(np.arange(len(hash_sets)), [len(hashes) for hashes in hash_sets])
    return Sketches(
        sketch(rows, np.concatenate(hash_sets), len(hash_sets)), np.bincount(rows)
    )


def random_hashes(rng, shape):
    return rng.integers(2**64, size=shape, dtype=np.uint64)


def test_sample_corpus_matches_sql(spark, sample_tables):
    expected = support.fetch_sql_rows(queries.SHINGLE_GROUPS_SQL, sample_tables)
    assert sorted(queries.minhash_groups(spark, sample_tables).collect()) == expected


def test_edge_cases_and_pairs_at_similarity_threshold(spark, tiny_broadcasts):
    rows = support.make_edge_case_documents()
    rows += [
        (20, rows[-1][1] + " one more"),
        (21, " ONE\t"),
        (22, "one two"),
        (23, "two one"),
    ]
    for n_shingles in (5, 10, 100, 1000):
        words = [f"w{n_shingles}x{n}" for n in range(n_shingles + 4)]
        n_dropped = n_shingles // 5
        texts = words, words[n_dropped:], words[: -n_dropped - 1]
        rows += [(10 * n_shingles + n, " ".join(text)) for n, text in enumerate(texts)]

    result = similar_text_groups(create_documents_df(spark, rows)).collect()

    assert Counter(result) == reference_groups(rows, 5)
    assert [
        row.kept for row in sorted(r for r in result if r.doc_id in (50, 51, 52))
    ] == [1, 0, 1]


def test_finds_pairs_in_large_buckets_that_do_not_match_the_representative(spark):
    rng = random.Random(0)
    template = generate_text(100)
    # Most of these share LSH bands, but each meets the threshold only with its own edited copy.
    variants = [apply_random_edits(template, 4, rng) for _ in range(120)]
    texts = variants + [apply_random_edits(text, 3, rng) for text in variants[::2]]
    for _ in range(30):
        texts.append(apply_random_edits(texts[-1], 4, rng))
    texts += [apply_random_edits(template, 1, rng) for _ in range(40)] + [
        variants[7]
    ] * 100
    rows = list(zip(rng.sample(range(1000), len(texts)), texts))

    result = similar_text_groups(
        create_documents_df(spark, rows), 2, percent=85, tile_slots=16
    )

    assert Counter(result.collect()) == reference_groups(rows, 2, 85)


def test_candidate_pair_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    rng = random.Random(1)
    template = generate_text(200)
    n = 3000
    rows = [(doc_id, apply_random_edits(template, 2, rng)) for doc_id in range(n)]
    pair_counts, original_sift = [], minhash.sift

    def sift_spy(docs, key, candidates):
        pair_counts.append(candidates.selectExpr("sum(size(partners))").first()[0] or 0)
        return original_sift(docs, key, candidates)

    monkeypatch.setattr(minhash, "sift", sift_spy)
    result = similar_text_groups(create_documents_df(spark, rows), shingle_words=2)

    assert result.groupBy("component_id").count().collect() == [(0, n)]
    assert sum(pair_counts) <= 3 * n


@pytest.mark.parametrize("size", [10, 200, 20_000])
def test_estimates_and_band_matches_reflect_jaccard_similarity(size):
    unions = random_hashes(np.random.default_rng(size), (300, size))
    sketches = build_sketches([*unions[:, size // 10 :], *unions[:, : -size // 10]])

    estimates = [sketches.jaccard(n, np.array([300 + n]))[0] for n in range(300)]

    assert (
        np.mean(estimates) == pytest.approx(0.8, abs=0.005) and np.std(estimates) < 0.03
    )
    register_matches = sketches.registers[:300] == sketches.registers[300:]
    assert register_matches.mean() == pytest.approx(0.8, abs=0.01)
    assert register_matches[:, :252].reshape(300, 42, 6).all(axis=2).any(axis=1).all()


def test_jaccard_corrects_for_random_register_collisions():
    sketches = build_sketches(random_hashes(np.random.default_rng(0), (300, 5000)))
    pairs = [(n, np.arange(n)) for n in range(1, 300)]
    raw = np.concatenate(
        [sketches.registers[n] == sketches.registers[others] for n, others in pairs]
    )
    corrected = np.concatenate([sketches.jaccard(*pair)[0] for pair in pairs])
    assert abs(corrected.mean()) < 0.1 * raw.mean()


def test_empty_input(spark):
    assert not similar_text_groups(create_documents_df(spark, [])).collect()
