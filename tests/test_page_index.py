from __future__ import annotations

from shardloom.plans.page_index import PageIndex
from tests.support.usage import get_shuffle_write_bytes


def test_read_returns_postings_for_latest_page_text_only(spark, tmp_path):
    index = PageIndex.open(spark, tmp_path, n_buckets=2)
    for pages in (
        {"u": "a b", "v": "a c", "w": "d", "x": "a"},
        {"u": "a b", "v": "c c", "x": "!"},
    ):
        index.refresh(spark.createDataFrame(pages.items(), "url string, text string"))
    assert sorted(index.read().collect()) == [
        ("a", "u", 1, 1),
        ("b", "u", 1, 1),
        ("c", "v", 2, 1),
    ]


def test_join_on_url_shuffles_refreshed_index_once(spark, tmp_path):
    index = PageIndex.open(spark, tmp_path, n_buckets=2)
    url_expr = "sha2(string(id), 256) AS url"
    for first_word in (0, 100):
        text_expr = (
            f"array_join(sequence({first_word}, {first_word + 199}), ' ') AS text"
        )
        index.refresh(spark.range(300).selectExpr(url_expr, text_expr))
    postings = index.read()
    shuffle_bytes_before = get_shuffle_write_bytes(spark)

    joined_rows = postings.join(
        spark.range(300).selectExpr(url_expr).hint("shuffle_hash"), "url"
    ).collect()

    assert len(joined_rows) == 300 * 200 and {
        (row.tf, row.df) for row in joined_rows
    } == {(1, 300)}
    assert get_shuffle_write_bytes(spark) - shuffle_bytes_before < len(joined_rows)
