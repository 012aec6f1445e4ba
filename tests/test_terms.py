from __future__ import annotations

import math

import numpy as np
import pytest
from shardloom.operators.terms.counts import compute_term_frequencies
from shardloom.operators.terms.inverted_index import TermIndex, build_posting_blocks
from shardloom.plans.page_index import PageIndex
from shardloom.sources.tables import read_table
from tests.support.compare import assert_same_rows, get_physical_plan


@pytest.fixture
def docs(spark):
    return spark.createDataFrame(
        enumerate(["a b b", "A b", "a c"]), "doc_id bigint, text string"
    )


def test_terms_are_counted_without_a_shuffle(docs):
    assert "Exchange" not in get_physical_plan(
        compute_term_frequencies(docs, ["doc_id"])
    )


def test_posting_blocks_are_independent_of_slice_count(spark, awkward_tables):
    corpus = read_table(spark, awkward_tables, "corpus_docs")
    assert_same_rows(
        *(build_posting_blocks(corpus, 16, n_slices).collect() for n_slices in (1, 7))
    )


def test_term_lookup_uses_partition_pruning(docs, tmp_path):
    postings = TermIndex.build(docs, tmp_path, block_size=2).look_up(["a", "missing"])
    assert sorted(postings.drop("bucket").collect()) == [
        ("a", 0, [0, 1], [1, 1], 3),
        ("a", 1, [2], [1], 3),
    ]
    assert "PartitionFilters: [" in get_physical_plan(
        postings
    ) and "PushedFilters: [In(term" in get_physical_plan(postings)


def test_bulk_term_lookup_uses_join(spark, docs, tmp_path):
    query_terms = spark.range(2000).selectExpr("if(id < 2, 'c', 'w' || id) AS term")
    postings = TermIndex.build(docs, tmp_path).look_up_all(query_terms)
    assert postings.drop("bucket").collect() == [("c", 0, [2], [1], 1)]


def test_page_index_refresh_writes_only_changes(spark, tmp_path):
    def refresh(pages):
        pages_df = spark.createDataFrame(pages.items(), "url string, text string")
        return dict(PageIndex.open(spark, tmp_path).refresh(pages_df).collect())

    refresh({"u": "a b", "v": "a c", "w": "d"})
    updated_pages = {"u": "a b", "v": "c c e"}
    assert refresh(updated_pages) == {"u": "keep", "v": "update", "w": "delete"}
    files_before = set(tmp_path.rglob("*"))
    assert (
        set(refresh(updated_pages).values()) == {"keep"}
        and set(tmp_path.rglob("*")) == files_before
    )
    postings = PageIndex.open(spark, tmp_path).read(only=["a", "c", "d"])
    assert sorted(postings.collect()) == [("a", "u", 1, 1), ("c", "v", 2, 1)]
    assert "PartitionFilters: [" in get_physical_plan(postings)
