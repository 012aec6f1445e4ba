"""Test each built-in query against reference SQL or a brute-force check on three datasets."""

from __future__ import annotations

import pytest

from shardloom.queries import dump, embedding, monitoring, search, shards, vectors
from tests.support import checks
from tests.support.compare import assert_same_table, run_sql

REFERENCE_SQL_BY_QUERY = {
    dump.validate_raw_tree: dump.FILE_VERDICTS_SQL,
    dump.dump_field_profile: dump.FIELD_PROFILE_SQL,
    dump.parse_json_records: dump.LINE_STATUS_SQL,
    dump.filter_nonempty_text: dump.ARTICLE_LINES_SQL,
    dump.shard_manifest: dump.MANIFEST_SQL,
    dump.assign_article_ids: dump.ARTICLE_IDS_SQL,
    dump.write_tar_shards: dump.PACKED_MEMBERS_SQL,
    dump.prepare_corpus_restart: dump.SHARD_CONTENTS_SQL,
    shards.decode_documents: shards.MEMBER_STATUS_SQL,
    shards.shard_stats: shards.SHARD_SIZES_SQL,
    shards.rebalance_shards: shards.REBALANCED_SHARDS_SQL,
    embedding.embed_documents: embedding.DOCUMENT_EMBEDDINGS_SQL,
    embedding.embed_documents_fp16: embedding.HALF_PRECISION_EMBEDDINGS_SQL,
    embedding.encoder_truncation: embedding.TRUNCATION_SQL,
    embedding.write_embedding_shards: embedding.OUTPUT_RECORDS_SQL,
    embedding.embed_corpus_restart: embedding.MEMBER_EMBEDDINGS_SQL,
    embedding.dump_to_embeddings: embedding.ARTICLE_EMBEDDINGS_SQL,
    embedding.refresh_embeddings: embedding.REFRESHED_PAGES_SQL,
    monitoring.embedding_progress: monitoring.PROGRESS_SQL,
    monitoring.embedding_run_summary: monitoring.RUN_SUMMARY_SQL,
    monitoring.shards_to_rerun: monitoring.UNFINISHED_SHARDS_SQL,
    vectors.embedding_coverage: vectors.COVERAGE_SQL,
    vectors.embedding_component_stats: vectors.COMPONENT_STATS_SQL,
    vectors.purge_vector_index: vectors.PURGED_ENTRIES_SQL,
    search.exact_search: search.EXACT_HITS_SQL,
    search.site_search: search.SITE_HITS_SQL,
    search.text_search: search.TEXT_HITS_SQL,
    search.tfidf_search: search.TERM_HITS_SQL,
    search.term_index_search: search.INDEXED_TERM_HITS_SQL,
    search.hybrid_search: search.FUSED_HITS_SQL,
    search.retrieval_quality: search.RETRIEVAL_METRICS_SQL,
    search.half_precision_search_loss: search.HALF_PRECISION_LOSS_SQL,
}

CUSTOM_CHECKS_BY_QUERY = {
    shards.validate_shards: checks.check_shard_verdicts,
    monitoring.throughput_quantiles: checks.check_rate_quantiles,
    vectors.reduce_embeddings: checks.check_projection,
    vectors.train_index: checks.check_index,
    vectors.rebalance_vector_index: checks.check_even_lists,
    vectors.train_compressed_index: checks.check_codes,
    vectors.index_centroids: checks.check_centroids,
    vectors.index_probe_recall: checks.check_probe_recall,
    search.index_search: checks.check_approximate_search,
    search.compressed_index_search: checks.check_approximate_search,
    search.related_documents: checks.check_related_by_vector,
    search.shards_to_search: checks.check_shard_search,
}

# Expected row counts on empty input for queries that always return a fixed number of rows.
EMPTY_INPUT_ROW_COUNTS = {
    vectors.index_probe_recall: 5,
}

parametrize_queries = pytest.mark.parametrize(
    "query",
    [*REFERENCE_SQL_BY_QUERY, *CUSTOM_CHECKS_BY_QUERY],
    ids=lambda query: query.__name__,
)


def verify(query, spark, tables_dir):
    result = query(spark, tables_dir).toArrow()
    if query in REFERENCE_SQL_BY_QUERY:
        assert_same_table(result, run_sql(REFERENCE_SQL_BY_QUERY[query], tables_dir))
    else:
        CUSTOM_CHECKS_BY_QUERY[query](result, tables_dir)


@parametrize_queries
def test_sample_tables(query, spark, sample_tables):
    verify(query, spark, sample_tables)


@parametrize_queries
def test_edge_case_tables_too_large_to_broadcast(
    query, spark, awkward_tables, tiny_broadcasts
):
    verify(query, spark, awkward_tables)


@parametrize_queries
def test_empty_tables(query, spark, empty_tables):
    assert len(query(spark, empty_tables).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        query, 0
    )
