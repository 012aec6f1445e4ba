from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from shardloom.llm import components, joins, queries
from shardloom.llm.components import connected_components
from shardloom.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import support
from tests.llm.support import (
    create_documents_df,
    generate_text,
    find_connected_components,
    create_df,
)
from tests.support.compare import get_physical_plan


def reference_fingerprint(text):
    words = support.split_words(support.ascii_lower(text))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, 1)) if words]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    return sum(
        1 << int(bit) for bit in np.flatnonzero(2 * bits.sum(axis=0) > len(hashes))
    )


def reference_close_pairs(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance]


def reference_groups(docs):
    fingerprints = [reference_fingerprint(text) for _, text in docs]
    roots = find_connected_components(reference_close_pairs(fingerprints, 3))
    rows = [(doc_id, f, roots.get(f, f)) for (doc_id, _), f in zip(docs, fingerprints)]
    rows_with_id = sorted((row for row in rows if row[0] is not None), reverse=True)
    min_id_by_root = {root: doc_id for doc_id, _, root in rows_with_id}
    return [(doc_id, f, min_id_by_root.get(root)) for doc_id, f, root in rows]


def test_sample_corpus_groups_match_reference(spark, sample_tables):
    docs = support.read_sample_rows(sample_tables, "documents", "doc_id", "text")
    expected = [
        (doc_id, f"{f:016x}", group) for doc_id, f, group in reference_groups(docs)
    ]
    assert sorted(queries.simhash_groups(spark, sample_tables).collect()) == sorted(
        expected
    )


def test_edge_case_groups_match_reference(spark):
    rows = support.make_edge_case_documents()
    result = near_duplicate_groups(create_documents_df(spark, rows)).collect()
    assert Counter((i, f % 2**64, group) for i, f, group in result) == Counter(
        reference_groups(rows)
    )


def test_keeps_exactly_one_row_per_group(spark):
    rows = support.make_edge_case_documents()
    near_duplicate = (11, rows[-1][1] + " one more word")
    result = drop_near_duplicates(
        create_documents_df(spark, [*rows, near_duplicate])
    ).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        [1, 4, 5, 6, 8, 8, None, -9, 11]
    )
    support.assert_columns_preserved(result[0])


@pytest.mark.parametrize("distance", [1, 3, 4, 7])
def test_skewed_buckets_preserve_connectivity(spark, distance):
    rng = random.Random(distance)

    def flip_random_bits(fingerprint):
        positions = rng.sample(range(8), rng.choice([distance, distance + 1]))
        return fingerprint ^ sum(
            1 << 8 * position + rng.randrange(8) for position in positions
        )

    base_hashes = [rng.getrandbits(64) for _ in range(300)]
    skewed_hashes = [base_hashes[0] ^ rng.getrandbits(11) << 53 for _ in range(300)]
    fingerprints = {
        f - 2**63
        for f in [*base_hashes, *map(flip_random_bits, base_hashes), *skewed_hashes]
    }

    fingerprints_df = create_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = link_similar_fingerprints(
        fingerprints_df, distance, piece_rows=40
    ).collect()

    assert find_connected_components(edges) == find_connected_components(
        reference_close_pairs(fingerprints, distance)
    )


@pytest.mark.parametrize("links_per_task", [10, 10_000])
def test_connected_components_of_chain_star_and_cycle_graphs(spark, links_per_task):
    chain = random.Random(0).sample(range(24), 24)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 4000)),
        *((100 + i, 100 + (i + 1) % 5) for i in range(5)),
    ]
    edges_df = create_df(
        spark, [*edges, edges[0], (70, 70), (None, 71)], "a bigint, b bigint"
    )
    expected = {
        (node, root)
        for node, root in find_connected_components(edges).items()
        if node != root
    }
    assert sorted(connected_components(edges_df, links_per_task).collect()) == sorted(
        expected
    )


def test_sorted_chain_across_partitions_converges_in_few_iterations(
    spark, monkeypatch, tiny_broadcasts
):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(500)]
    edges += [
        (rng.randrange(1000, 2000), rng.randrange(1000, 2000)) for _ in range(500)
    ]
    iterations = []
    original_contract = components._contract
    monkeypatch.setattr(
        components,
        "_contract",
        lambda *a: iterations.append(1) or original_contract(*a),
    )

    edges_df = create_df(
        spark, rng.sample(edges, len(edges)), "a bigint, b bigint"
    ).repartition(4)
    roots = connected_components(edges_df, links_at_once=200).collect()

    assert set(roots) == {
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    }
    assert 2 < len(iterations) <= 12


def test_unique_documents_are_not_shuffled(spark, request, monkeypatch):
    docs_df = create_documents_df(
        spark, [(n, generate_text(30, n % 960)) for n in range(1000)]
    )
    assert "hashpartitioning" not in get_physical_plan(drop_near_duplicates(docs_df))

    request.getfixturevalue("tiny_broadcasts")
    shuffled_row_counts = []
    original_lookup = joins.lookup

    def lookup_spy(df, *args, **kwargs):
        shuffled_row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(joins, "lookup", lookup_spy)
    assert sorted(
        row.doc_id for row in drop_near_duplicates(docs_df).collect()
    ) == list(range(960))
    assert 40 <= sum(shuffled_row_counts) < 60


def test_empty_input_returns_no_rows(spark):
    assert not near_duplicate_groups(create_documents_df(spark, [])).collect()
