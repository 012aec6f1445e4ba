"""Tests for the operators that mitigate data skew from hot keys."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.functions import desc, row_number

from shardloom.operators.ordering import (
    number_rows,
    number_rows_by_group,
    with_running_totals,
)
from shardloom.operators.reduce import sample_by_hash, sum_arrays
from shardloom.operators.skew import cogroup_in_tiles, lookup, top_k
from tests.support.compare import assert_same_rows, get_physical_plan

N_ROWS = 3000


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 400) AS key"
    )


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def max_partition_rows(df):
    return max(df.rdd.glom().map(len).collect())


@pytest.mark.parametrize(("how", "first_key"), [("inner", 0), ("left", 0), ("left", 1)])
def test_lookup_distributes_hot_key(
    spark, rows, tiny_broadcasts, fixed_partitions, how, first_key
):
    lookup_df = spark.range(first_key, 300).selectExpr(
        "id AS key", "string(id) AS value"
    )
    joined_df = lookup(rows, lookup_df, ["key"], how)
    assert_same_rows(joined_df.collect(), rows.join(lookup_df, "key", how).collect())
    assert "SortMergeJoin" in get_physical_plan(joined_df)
    assert max_partition_rows(joined_df) < N_ROWS / 6


def test_lookup_broadcasts_small_table(spark, rows):
    plan = get_physical_plan(lookup(rows, spark.range(300).toDF("key"), ["key"]))
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_row_numbering_distributes_skewed_group(rows, fixed_partitions):
    numbered_df = number_rows_by_group(rows, ["key"], ["id"], "n", block_rows=16)
    expected_col = row_number().over(Window.partitionBy("key").orderBy("id")) - 1
    assert_same_rows(
        numbered_df.select("id", "n").collect(),
        rows.select("id", expected_col).collect(),
    )
    assert max_partition_rows(numbered_df) < N_ROWS / 4


def test_running_totals_skip_nulls_and_span_blocks(spark):
    values = [
        (1, 0, 0, None),
        (1, 0, 1, 2.0),
        (1, 5, 0, None),
        (1, 7, 0, 3.0),
        (2, 0, 0, 1.0),
    ]
    df = spark.createDataFrame(values, "key int, block int, step int, value double")
    totals_df = with_running_totals(
        df, ["key"], ["block"], ["step"], {"total": "value"}, "size"
    )
    sorted_df = totals_df.orderBy("key", "block", "step").select("total", "size")
    assert sorted_df.collect() == [(0, 4), (2, 4), (2, 4), (5, 4), (1, 1)]


def test_global_row_numbering_uses_multiple_partitions(rows, fixed_partitions):
    numbered_df, n_rows = number_rows(rows, ["key", desc("id")], "n")
    sorted_rows = sorted(numbered_df.collect(), key=lambda row: (row.key, -row.id))
    assert [row.n for row in sorted_rows] == list(range(n_rows)) == list(range(N_ROWS))
    assert max_partition_rows(numbered_df) < N_ROWS / 4


@pytest.mark.parametrize("k", [2, 1200])
def test_top_k_below_and_above_window_group_limit_threshold(rows, k):
    top_df = (
        top_k(rows, ["key"], [desc("id")], k, "place")
        .filter("key = 0")
        .orderBy("place")
    )
    assert [row.id for row in top_df.collect()] == list(range(N_ROWS - 2, -1, -2))[:k]


def test_tiles_are_bounded_and_cover_each_pair_once(rows):
    def count_tile_rows(queries, candidates):
        return queries.from_pydict(
            {"n_queries": [len(queries)], "n_candidates": [len(candidates)]}
        )

    queries, candidates = (
        rows.toDF(id_col, "cell") for id_col in ("query_id", "doc_id")
    )
    schema = "n_queries bigint, n_candidates bigint"
    tile_sizes = np.array(
        cogroup_in_tiles(queries, candidates, count_tile_rows, schema, 300).collect()
    )
    assert tile_sizes.prod(axis=1).sum() == sum(
        n * n for _, n in rows.groupBy("key").count().collect()
    )
    assert tile_sizes.max() < 400


def test_sums_arrays_with_tree_reduction(spark):
    def count_and_sum(batch):
        return np.array([len(batch), batch["id"].to_numpy().sum()])

    assert sum_arrays(spark.range(0, 30, 1, 40), count_and_sum, (2,)).tolist() == [
        30,
        435,
    ]


def test_hash_sample_is_independent_of_partitioning(rows):
    sample = sample_by_hash(rows, "id", 50, N_ROWS).collect()
    assert sample == sample_by_hash(rows.coalesce(1), "id", 50, N_ROWS).collect()
    assert len(sample) == 50
